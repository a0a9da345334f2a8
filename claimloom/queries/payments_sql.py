"""The payment and recovery queries in plain SQL."""

from claimloom.codes import EXPLANATIONS
from claimloom.queries.adjudication_sql import RUN_TIME

KEY = "acpr_ref_id, acpr_type, acpr_sub_type"


def payment_ctes(
    claims_table: str = "claims", claim_lines_table: str = "claim_lines"
) -> str:
    """Build the CTEs for payment requests (``calls``), ``priced`` lines, ``paid`` claims and ``new_receivables``."""
    return f"""
calls AS (SELECT DISTINCT * REPLACE (upper(rtrim(clcl_id, ' ')) AS clcl_id) FROM payment_requests),
paying AS MATERIALIZED (
    SELECT * FROM calls JOIN {claims_table} USING (clcl_id) WHERE coalesce(clcl_cur_sts, '01') = '01'
    QUALIFY request_id = min(request_id) OVER (PARTITION BY clcl_id)
),
percents AS (
    SELECT clcl_id, d.cdml_seq, d.deduction_pcntg, n
    FROM (SELECT clcl_id, unnest(deductions) AS d, generate_subscripts(deductions, 1) AS n FROM paying)
    QUALIFY n = max(n) OVER (PARTITION BY clcl_id, d.cdml_seq)
),
priced AS MATERIALIZED (
    SELECT clcl_id, cdml_seq, cdml_chg_amt, n IS NOT NULL AS listed,
        round(cdml_chg_amt * deduction_pcntg * 0.01, 4) AS deducted,
        if(listed, cdml_chg_amt - deducted, l.cdml_allow)::DECIMAL(19, 4) AS cdml_allow,
        if(listed, deducted, l.cdml_disallow)::DECIMAL(19, 4) AS cdml_disallow,
        if(listed, left(excd_id, 3), l.cdml_disallow_excd) AS cdml_disallow_excd
    FROM {claim_lines_table} l JOIN paying USING (clcl_id) LEFT JOIN percents USING (clcl_id, cdml_seq)
),
paid AS MATERIALIZED (
    SELECT request_id, clcl_id, clcl_sub_type, prpr_id, excd_id, a AS total_allowed, d AS total_disallowed,
        if(c = a, a, clcl_tot_chg - d)::DECIMAL(19, 4) AS clcl_tot_payable,
        CASE WHEN c = a THEN NULL WHEN c = d THEN 'MO' ELSE 'MR' END AS acpr_type, if(c = d, '91', '02') AS clcl_cur_sts
    FROM (
        SELECT *, coalesce(clcl_tot_chg, 0) AS c,
            (SELECT coalesce(sum(cdml_allow), 0) FROM priced WHERE clcl_id = paying.clcl_id)::DECIMAL(19, 4) AS a,
            (SELECT coalesce(sum(cdml_disallow), 0) FROM priced WHERE clcl_id = paying.clcl_id)::DECIMAL(19, 4) AS d
        FROM paying
    )
),
debts AS (
    SELECT clcl_id, 'ARI' || clcl_id[4:] AS acpr_ref_id, acpr_type, clcl_sub_type AS acpr_sub_type,
        prpr_id AS acpr_payee_id, 'A' AS acpr_sts, {RUN_TIME} AS acpr_create_dt,
        total_disallowed AS acpr_orig_amt, total_disallowed AS acpr_net_amt,
        0::DECIMAL(19, 4) AS acpr_recov_amt, 0::DECIMAL(19, 4) AS acpr_woff_amt,
        left(excd_id, 3) AS excd_id, clcl_tot_payable AS clov_amt
    FROM paid WHERE acpr_type IS NOT NULL
),
new_receivables AS (
    SELECT debts.*, acpr_sub_type IS NULL OR holders > 1 AS key_conflict
    FROM debts LEFT JOIN (
        SELECT {KEY}, count(*) AS holders FROM (SELECT {KEY} FROM debts UNION ALL SELECT {KEY} FROM receivables)
        GROUP BY ALL
    ) USING ({KEY})
)"""


def recovery_ctes(
    receivables_table: str = "receivables", order: str = "received_at, payment_id"
) -> str:
    """Build the CTEs that apply payments sequentially, producing ``posted`` payments and ``recovered`` receivables."""
    return f"""
screened AS (
    SELECT *, CASE WHEN coalesce(clcl_id, '') = '' THEN 50001 WHEN coalesce(prpr_id, '') = '' THEN 50002
        WHEN coalesce(recov_amt, 0) <= 0 THEN 50003 END AS error_code
    FROM (
        SELECT DISTINCT * REPLACE (upper(rtrim(clcl_id, ' ')) AS clcl_id, upper(rtrim(prpr_id, ' ')) AS prpr_id)
        FROM recovery_payments
    )
),
queue AS MATERIALIZED (
    SELECT * EXCLUDE (error_code), row_number() OVER (PARTITION BY clcl_id, prpr_id ORDER BY {order}) AS turn
    FROM screened WHERE error_code IS NULL
),
books AS (
    SELECT clcl_id, acpr_payee_id AS prpr_id, list(r ORDER BY {KEY}) AS active
    FROM {receivables_table} r WHERE acpr_sts = 'A' GROUP BY ALL
),
played AS (
    SELECT queue.*, active FROM queue LEFT JOIN books USING (clcl_id, prpr_id) WHERE turn = 1
    UNION ALL
    SELECT queue.*, CASE
        WHEN p.recov_amt = active[1].acpr_net_amt THEN active[2:]
        WHEN p.recov_amt < active[1].acpr_net_amt THEN [struct_update(active[1],
            acpr_net_amt := (active[1].acpr_net_amt - p.recov_amt)::DECIMAL(19, 4),
            acpr_recov_amt := (coalesce(active[1].acpr_recov_amt, 0) + p.recov_amt)::DECIMAL(19, 4))] || active[2:]
        ELSE active END
    FROM played p JOIN queue ON queue.clcl_id = p.clcl_id AND queue.prpr_id = p.prpr_id AND queue.turn = p.turn + 1
),
posted AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (turn, active), active[1] AS debt,
            CASE WHEN debt IS NULL THEN 50004 WHEN coalesce(active[1].acpr_net_amt, 0) <= 0 THEN 50005
                WHEN recov_amt > active[1].acpr_net_amt THEN 50006 END AS error_code
        FROM played
        UNION ALL BY NAME SELECT * FROM screened WHERE error_code IS NOT NULL
    )
),
recovered AS MATERIALIZED (
    SELECT r.* REPLACE (
        if(repaid = acpr_net_amt, 'I', acpr_sts) AS acpr_sts,
        (acpr_net_amt - coalesce(repaid, 0))::DECIMAL(19, 4) AS acpr_net_amt,
        coalesce(acpr_recov_amt + repaid, acpr_recov_amt, repaid)::DECIMAL(19, 4) AS acpr_recov_amt
    ), coalesce(taken, 0) AS accepted_payments
    FROM {receivables_table} r LEFT JOIN (
        SELECT debt.acpr_ref_id, debt.acpr_type, debt.acpr_sub_type, sum(recov_amt) AS repaid, count(*) AS taken
        FROM posted WHERE error_code IS NULL GROUP BY ALL
    ) USING ({KEY})
)"""


CLAIM_PAYMENT = f"""
WITH {payment_ctes()}
SELECT request_id, calls.clcl_id,
    CASE WHEN paid.clcl_id IS NOT NULL THEN 'paid' WHEN calls.clcl_id IN (SELECT clcl_id FROM claims) THEN 'refused'
        ELSE 'unknown claim' END AS outcome,
    total_allowed, total_disallowed, clcl_tot_payable, acpr_type, clcl_cur_sts
FROM calls LEFT JOIN paid USING (request_id)"""

LINE_PRICING = f"""
WITH {payment_ctes()}
SELECT priced.* EXCLUDE (deducted), clcl_cur_sts AS cdml_cur_sts FROM priced JOIN paid USING (clcl_id)"""

RECEIVABLE_CREATION = f"WITH {payment_ctes()} SELECT * FROM new_receivables"

RECEIVABLE_CLAIM_LINKS = f"""
WITH {payment_ctes()}
SELECT clcl_id, {KEY}, acpr_payee_id AS prpr_id, clov_amt, acpr_create_dt AS clov_create_dt
FROM (SELECT * FROM receivables UNION ALL BY NAME SELECT * FROM new_receivables WHERE NOT key_conflict)
WHERE clcl_id IS NOT NULL"""

REQUESTED_CLAIM_LINES = f"""
SELECT *, (MAP {EXPLANATIONS})[upper(trim(cdml_disallow_excd, ' '))] AS explanation
FROM claim_lines WHERE clcl_id IN (SELECT upper(rtrim(clcl_id, ' ')) FROM payment_requests)"""

DEDUCTION_WHAT_IF = """
SELECT clcl_id, c.prpr_id, count(cdml_seq) AS line_count,
    coalesce(sum(round(cdml_chg_amt * 0.05, 4)), 0)::DECIMAL(19, 4) AS would_disallow,
    (clcl_tot_chg - would_disallow)::DECIMAL(19, 4) AS would_pay, would_disallow >= 25 AS reaches_collection_minimum
FROM claims c LEFT JOIN claim_lines USING (clcl_id)
WHERE clcl_cur_sts = '01' GROUP BY clcl_id, c.prpr_id, clcl_tot_chg"""

RECEIVABLE_OFFSET_RUN = f"""
WITH credits AS (
    SELECT clcl_id, prpr_id, p.clcl_tot_payable AS credit,
        sum(p.clcl_tot_payable) OVER (PARTITION BY prpr_id ORDER BY request_id) AS paid_to
    FROM ({CLAIM_PAYMENT}) p JOIN claims USING (clcl_id) WHERE outcome = 'paid' AND p.clcl_tot_payable > 0
),
debts AS (
    SELECT {KEY}, acpr_payee_id AS prpr_id, acpr_net_amt AS debt,
        sum(acpr_net_amt) OVER (PARTITION BY acpr_payee_id ORDER BY acpr_create_dt NULLS LAST, {KEY}) AS owed_to
    FROM receivables ANTI JOIN (
        SELECT * FROM receivable_ledger WHERE acrh_event_type = 'W' AND trim(acrh_mctr_rsn, ' ') = 'HOLD'
    ) USING (acpr_ref_id, acpr_sub_type)
    WHERE acpr_sts = 'A' AND acpr_net_amt > 0
)
SELECT clcl_id, {KEY}, prpr_id,
    (least(paid_to, owed_to) - greatest(paid_to - credit, owed_to - debt))::DECIMAL(19, 4) AS offset_amt,
    greatest(paid_to - owed_to, 0)::DECIMAL(19, 4) AS remaining_payable_amt,
    greatest(owed_to - paid_to, 0)::DECIMAL(19, 4) AS remaining_net_amt, if(owed_to <= paid_to, 'I', 'A') AS acpr_sts
FROM credits JOIN debts USING (prpr_id) WHERE paid_to - credit < owed_to AND owed_to - debt < paid_to"""

RECOVERY_POSTING = f"""
WITH RECURSIVE {recovery_ctes()}
SELECT payment_id, error_code, clcl_id, prpr_id, debt.acpr_ref_id, debt.acpr_orig_amt,
    recov_amt AS current_recovery_amt,
    (coalesce(debt.acpr_recov_amt, 0) + recov_amt)::DECIMAL(19, 4) AS total_recovered_amt,
    (debt.acpr_net_amt - recov_amt)::DECIMAL(19, 4) AS remaining_net_amt,
    if(remaining_net_amt = 0, 'I', 'A') AS acpr_status
FROM posted WHERE error_code IS NULL
UNION ALL BY NAME SELECT payment_id, error_code FROM posted WHERE error_code IS NOT NULL"""

RECOVERY_BALANCES = f"WITH RECURSIVE {recovery_ctes()} SELECT * EXCLUDE (accepted_payments) FROM recovered"

RECOVERY_LEDGER = f"""
WITH RECURSIVE {recovery_ctes()}
SELECT * FROM receivable_ledger
UNION ALL
SELECT debt.acpr_ref_id, debt.acpr_type, debt.acpr_sub_type, {RUN_TIME}, 'R', recov_amt, 'RECOVERY'
FROM posted WHERE error_code IS NULL"""

RECOVERY_ERROR_LOG = f"""
WITH RECURSIVE {recovery_ctes()}
SELECT payment_id, row_number() OVER (ORDER BY received_at, payment_id) AS run_id, 'CLCL_PROCESSING' AS job_id,
    if(error_code = 50004, 1, 2) AS step_id, error_code,
    CASE error_code
        WHEN 50004 THEN 'No active ACPR recovery record found for the Claim and Provider.'
        WHEN 50005 THEN 'ACPR recovery balance is already zero.'
        WHEN 50006 THEN 'Recovery amount cannot exceed remaining ACPR NET amount.' END AS sys_def_msg,
    {RUN_TIME} AS err_dtm
FROM posted WHERE error_code IS NULL OR error_code >= 50004
QUALIFY run_id > 0 AND error_code IS NOT NULL"""
