"""Accounts receivable reports in plain SQL."""

from claimloom.queries.collection_sql import EVENTS, LETTER_EVENTS, TODAY
from claimloom.queries.payments_sql import KEY

IS_RECOVERY = "acrh_event_type = 'R'"
IS_WRITE_OFF = "acrh_event_type = 'W' AND acrh_mctr_rsn = 'SWOF'"


def total(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(19, 4)"


RECEIVABLE_BALANCE_LISTING = f"""
SELECT row_number() OVER (ORDER BY acpr_create_dt DESC NULLS LAST, {KEY}) AS row_no, {KEY}, acpr_create_dt,
    acpr_payee_id, acpr_orig_amt, acpr_recov_amt, acpr_woff_amt, acpr_net_amt, acpr_sts
FROM receivables"""

WRITE_OFF_HISTORY_LISTING = f"""
SELECT row_number() OVER (ORDER BY acrh_create_dt DESC NULLS LAST, {KEY}, acrh_amt) AS row_no, {KEY},
    acrh_create_dt, acrh_amt, acpr_payee_id AS prpr_id
FROM receivable_ledger LEFT JOIN receivables USING ({KEY}) WHERE acrh_mctr_rsn = 'SWOF'"""

RECEIVABLE_AGING = f"""
SELECT coalesce(acpr_payee_id, 'none') AS prpr_id, count(*) AS receivable_count, {total("net")} AS total_net,
    {total("net", "age < 10")} AS net_0_9, {total("net", "age BETWEEN 10 AND 30")} AS net_10_30,
    {total("net", "age BETWEEN 31 AND 90")} AS net_31_90, {total("net", "age > 90")} AS net_over_90,
    {total("net", "age IS NULL")} AS net_undated, max(age)::INT AS oldest_age
FROM (SELECT *, acpr_net_amt AS net, {TODAY} - acpr_create_dt::DATE AS age FROM receivables)
WHERE acpr_sts = 'A' AND net > 0 GROUP BY prpr_id"""

RECEIVABLE_ROLL_FORWARD = f"""
WITH booked AS (SELECT * FROM receivables WHERE acpr_create_dt IS NOT NULL AND acpr_sts IS DISTINCT FROM 'V'),
movements AS (
    SELECT acpr_type, acpr_create_dt AS moved_at, 'opened' AS kind, acpr_orig_amt AS amount FROM booked
    UNION ALL
    SELECT acpr_type, acrh_create_dt, if({IS_RECOVERY}, 'recovered', 'written off'), acrh_amt
    FROM receivable_ledger SEMI JOIN booked USING ({KEY})
    WHERE acrh_create_dt IS NOT NULL AND ({IS_RECOVERY} OR {IS_WRITE_OFF})
),
months AS (
    SELECT acpr_type, date_trunc('month', moved_at)::DATE AS month, {total("amount", "kind = 'opened'")} AS opened,
        {total("amount", "kind = 'recovered'")} AS recovered, {total("amount", "kind = 'written off'")} AS written_off
    FROM movements GROUP BY 1, 2
),
closed AS (
    SELECT *, sum(opened - recovered - written_off) OVER (PARTITION BY acpr_type ORDER BY month) AS closing FROM months
)
SELECT acpr_type, month,
    (lag(closing, 1, 0) OVER (PARTITION BY acpr_type ORDER BY month))::DECIMAL(19, 4) AS opening_balance,
    opened, recovered, written_off, closing::DECIMAL(19, 4) AS closing_balance
FROM closed"""

PROVIDER_STATEMENT = f"""
WITH booked AS (SELECT * FROM receivables WHERE acpr_payee_id IS NOT NULL AND acpr_sts IS DISTINCT FROM 'V'),
entries AS (
    SELECT acpr_payee_id AS prpr_id, acpr_create_dt AS entry_dt, 'DEBT' AS entry_type, {KEY},
        coalesce(acpr_orig_amt, 0) AS amount
    FROM booked
    UNION ALL
    SELECT acpr_payee_id, acrh_create_dt, if({IS_RECOVERY}, 'RECOVERY', 'WRITE-OFF'), {KEY}, -coalesce(acrh_amt, 0)
    FROM receivable_ledger JOIN booked USING ({KEY}) WHERE {IS_RECOVERY} OR {IS_WRITE_OFF}
),
numbered AS (
    SELECT prpr_id,
        row_number() OVER (PARTITION BY prpr_id ORDER BY entry_dt NULLS FIRST, entry_type, {KEY}, amount) AS entry_no,
        * EXCLUDE (prpr_id)
    FROM entries
)
SELECT *, (sum(amount) OVER (PARTITION BY prpr_id ORDER BY entry_no))::DECIMAL(19, 4) AS balance FROM numbered"""

RECEIVABLE_BALANCES_AS_OF = f"""
WITH postings AS (SELECT * FROM receivable_ledger WHERE acrh_create_dt < '2026-07-01'),
states AS (
    SELECT {KEY}, last(status ORDER BY updt_dtm, event_seq) AS last_event,
        count(*) FILTER (status IN {LETTER_EVENTS}) AS sent
    FROM ({EVENTS}) WHERE updt_dtm < '2026-07-01' GROUP BY ALL
)
SELECT {KEY}, acpr_payee_id AS prpr_id,
    {total("acrh_amt", IS_RECOVERY)} AS recovered, {total("acrh_amt", IS_WRITE_OFF)} AS written_off,
    (coalesce(acpr_orig_amt, 0) - recovered - written_off)::DECIMAL(19, 4) AS balance,
    last_event, coalesce(sent, 0)::INT AS letters
FROM receivables LEFT JOIN postings USING ({KEY}) LEFT JOIN states USING ({KEY})
WHERE acpr_create_dt < '2026-07-01' GROUP BY {KEY}, acpr_payee_id, acpr_orig_amt, last_event, sent"""

RECOVERY_COHORT_CURVE = f"""
WITH debts AS (
    SELECT *, acpr_create_dt::DATE + horizon_days AS deadline
    FROM (SELECT *, unnest([3, 10, 30, 90]) AS horizon_days FROM receivables)
    WHERE acpr_orig_amt > 0 AND acpr_sts IS DISTINCT FROM 'V' AND deadline < {TODAY}
),
repaid AS (
    SELECT {KEY}, horizon_days, sum(acrh_amt) AS amount FROM debts JOIN receivable_ledger USING ({KEY})
    WHERE {IS_RECOVERY} AND acrh_create_dt::DATE <= deadline GROUP BY ALL
)
SELECT date_trunc('month', acpr_create_dt)::DATE AS cohort_month, acpr_type, horizon_days, count(*) AS receivable_count,
    {total("acpr_orig_amt")} AS original, {total("amount")} AS recovered, recovered / original AS recovery_rate
FROM debts LEFT JOIN repaid USING ({KEY}, horizon_days) GROUP BY 1, 2, 3"""

TOP_DEBTORS_BY_STATE = f"""
WITH debtors AS (
    SELECT coalesce((SELECT min(prpr_state) FROM providers p WHERE p.prpr_id = acpr_payee_id), 'none') AS prpr_state,
        acpr_payee_id AS prpr_id, count(*) AS receivable_count, {total("acpr_net_amt")} AS total_net
    FROM receivables WHERE acpr_sts = 'A' AND acpr_net_amt > 0 AND acpr_payee_id IS NOT NULL GROUP BY acpr_payee_id
)
SELECT prpr_state, row_number() OVER (PARTITION BY prpr_state ORDER BY total_net DESC, prpr_id)::INT AS state_rank,
    prpr_id, receivable_count, total_net, total_net / sum(total_net) OVER (PARTITION BY prpr_state) AS share_of_state
FROM debtors QUALIFY state_rank <= 10"""

STRANDED_RECEIVABLES = f"""
SELECT {KEY}, acpr_payee_id AS prpr_id, r.acpr_net_amt, CASE
    WHEN c.acpr_ref_id IS NULL THEN CASE
        WHEN (acpr_type = 'MO' OR acpr_type = 'MR' AND excd_id IN ('THS', 'VXD', 'PHI')) IS NOT TRUE
            THEN 'not collectable'
        WHEN r.acpr_net_amt < 25 THEN 'below minimum' END
    WHEN status = 'CLOSE' THEN CASE
        WHEN acpr_payee_id IS NULL THEN 'no payee'
        WHEN sum(r.acpr_net_amt) OVER (PARTITION BY acpr_payee_id, status) >= 100 THEN 'over write-off limit' END
    WHEN (status IN ('OPEN', 'REOPEN', 'HOLD')) IS NOT TRUE THEN 'dead case' END AS reason
FROM receivables r LEFT JOIN collection_cases c USING ({KEY})
WHERE acpr_sts = 'A' AND r.acpr_net_amt > 0 QUALIFY reason IS NOT NULL"""
