"""SQL implementations of the core claim reports."""

from claimloom.queries.collection_sql import EVENTS, LETTER_EVENTS
from claimloom.queries.payments_sql import KEY
from claimloom.queries.receivables_sql import total

CLAIM_TRACE = f"""
WITH known AS (
    SELECT clcl_id, if(clcl_id IN (SELECT clcl_id FROM staged_claims), 'both', 'core') AS zone,
        clcl_cur_sts, prpr_id, clcl_tot_chg,
        (SELECT count(*) FROM claim_lines l WHERE l.clcl_id = claims.clcl_id) AS line_count
    FROM claims
    UNION ALL
    SELECT clcl_id, 'staging', clcl_cur_sts, prpr_id, clcl_tot_chg, coalesce(len(lines), 0)
    FROM staged_claims ANTI JOIN claims USING (clcl_id)
),
posted AS (SELECT clcl_id, acrh_create_dt FROM receivables JOIN receivable_ledger USING ({KEY})),
sent AS (SELECT clcl_id FROM receivables JOIN ({EVENTS}) USING ({KEY}) WHERE status IN {LETTER_EVENTS})
SELECT *,
    (SELECT count(*) FROM receivables WHERE clcl_id = known.clcl_id) AS receivable_count,
    (SELECT {total("acpr_net_amt", "acpr_sts = 'A'")} FROM receivables WHERE clcl_id = known.clcl_id) AS active_net,
    (SELECT count(*) FROM posted WHERE clcl_id = known.clcl_id) AS postings,
    (SELECT max(acrh_create_dt) FROM posted WHERE clcl_id = known.clcl_id) AS last_posting_dt,
    (SELECT count(*) FROM sent WHERE clcl_id = known.clcl_id) AS letters
FROM known"""

DISALLOWANCE_BY_CODE = f"""
SELECT *, disallowed / sum(disallowed) OVER (PARTITION BY excd_id) AS share_of_code,
    row_number() OVER (PARTITION BY excd_id ORDER BY disallowed DESC, proc_cd)::INT AS rank_in_code
FROM (
    SELECT coalesce(nullif(upper(trim(cdml_disallow_excd, ' ')), ''), 'none') AS excd_id,
        coalesce(nullif(upper(trim(proc_cd, ' ')), ''), 'none') AS proc_cd,
        count(*) AS line_count, count(DISTINCT clcl_id) AS claim_count,
        {total("cdml_chg_amt")} AS charged, {total("cdml_disallow")} AS disallowed
    FROM claim_lines WHERE cdml_disallow > 0 GROUP BY 1, 2
)"""

PAID_CLAIMS_ROLLUP = f"""
SELECT coalesce(m, 'all') AS month, coalesce(n, 'all') AS network, coalesce(t, 'all') AS sub_type,
    count(*) AS claim_count, count(*) FILTER (clcl_cur_sts = '91') AS zero_paid,
        count(DISTINCT meme_id) AS member_count,
    {total("clcl_tot_chg")} AS charged, {total("clcl_tot_payable")} AS payable
FROM (
    SELECT *, coalesce(strftime(clcl_input_dt, '%Y-%m'), 'other') AS m,
        if(clcl_ntwk_ind IN ('I', 'P', 'O'), clcl_ntwk_ind, 'other') AS n,
        if(clcl_sub_type IN ('M', 'H'), clcl_sub_type, 'other') AS t
    FROM claims WHERE clcl_cur_sts IN ('02', '91')
) GROUP BY CUBE (m, n, t) HAVING count(*) > 0"""

CLAIM_LAG_TRIANGLE = f"""
SELECT *, (sum(payable) OVER so_far)::DECIMAL(19, 4) AS cumulative_payable,
    sum(claim_count) OVER so_far / sum(claim_count) OVER (PARTITION BY service_month) AS filed_share
FROM (
    SELECT date_trunc('month', clcl_low_svc_dt)::DATE AS service_month,
        greatest(date_diff('month', clcl_low_svc_dt, clcl_input_dt::DATE), 0)::INT AS lag_months,
        count(*) AS claim_count, {total("clcl_tot_payable")} AS payable
    FROM claims WHERE clcl_low_svc_dt IS NOT NULL AND clcl_input_dt IS NOT NULL GROUP BY 1, 2
) WINDOW so_far AS (PARTITION BY service_month ORDER BY lag_months)"""

PROVIDER_DISALLOWANCE_TREND = f"""
SELECT *, (sum(charged) OVER recent)::DECIMAL(19, 4) AS charged_30d,
    (sum(disallowed) OVER recent)::DECIMAL(19, 4) AS disallowed_30d,
    if(charged_30d > 0, disallowed_30d / charged_30d, NULL) AS disallowed_share_30d
FROM (
    SELECT prpr_id, cdml_input_dt::DATE AS input_date, count(*) AS line_count,
        {total("cdml_chg_amt")} AS charged, {total("cdml_disallow")} AS disallowed
    FROM claim_lines WHERE cdml_cur_sts IN ('02', '91') AND prpr_id IS NOT NULL AND cdml_input_dt IS NOT NULL
    GROUP BY 1, 2
) WINDOW recent AS (PARTITION BY prpr_id ORDER BY input_date RANGE INTERVAL 29 DAY PRECEDING)"""

DUPLICATE_SERVICE_LINES = """
SELECT clcl_id, cdml_seq, first_value(clcl_id) OVER service AS original_clcl_id, c.prpr_id, cdml_chg_amt, cdml_allow,
    (clcl_input_dt::DATE - first_value(clcl_input_dt::DATE) OVER service)::INT AS days_after
FROM claim_lines JOIN claims c USING (clcl_id)
WHERE meme_id IS NOT NULL AND c.prpr_id IS NOT NULL AND proc_cd <> ''
    AND cdml_from_dt IS NOT NULL AND cdml_to_dt IS NOT NULL AND cdml_chg_amt IS NOT NULL
WINDOW service AS (
    PARTITION BY meme_id, c.prpr_id, proc_cd, cdml_from_dt, cdml_to_dt, cdml_chg_amt
    ORDER BY clcl_input_dt NULLS LAST, clcl_id
)
QUALIFY clcl_id <> original_clcl_id"""

OVERLAPPING_HOSPITAL_CLAIMS = """
WITH stays AS (
    SELECT clcl_id, meme_id, prpr_id, clcl_low_svc_dt AS low, clcl_high_svc_dt AS high
    FROM claims WHERE clcl_sub_type = 'H' AND low <= high
),
pairs AS (
    SELECT a.*, b.clcl_id AS other, least(a.high, b.high) - greatest(a.low, b.low) + 1 AS shared
    FROM stays a JOIN stays b ON a.meme_id = b.meme_id AND a.prpr_id <> b.prpr_id WHERE shared > 0
)
SELECT clcl_id, meme_id, prpr_id, count(*) AS overlapping_claims, max(shared)::INT AS most_shared_days,
    first(other ORDER BY shared DESC, other) AS other_clcl_id
FROM pairs GROUP BY clcl_id, meme_id, prpr_id"""

PROVIDER_ELIGIBILITY_EXCEPTIONS = """
WITH periods AS (SELECT prpr_id, unnest(warnings, recursive := true) FROM providers)
SELECT * FROM (
    SELECT clcl_id, prpr_id, clcl_tot_payable, term_dt, (clcl_high_svc_dt > term_dt) IS TRUE AS after_term, (
        SELECT string_agg(DISTINCT wmds_seq_no, ',' ORDER BY wmds_seq_no) FROM periods
        WHERE periods.prpr_id = claims.prpr_id AND (prwm_eff_dt IS NULL OR prwm_eff_dt::DATE <= clcl_high_svc_dt)
            AND (prwm_term_dt IS NULL OR prwm_term_dt::DATE >= clcl_low_svc_dt)
    ) AS warning_codes
    FROM claims JOIN (SELECT prpr_id, max(prpr_term_dt) AS term_dt FROM providers GROUP BY ALL) USING (prpr_id)
    WHERE clcl_low_svc_dt IS NOT NULL AND clcl_high_svc_dt IS NOT NULL
) WHERE after_term OR warning_codes IS NOT NULL"""

EXCESSIVE_CHARGE_LINES = """
WITH services AS (SELECT * FROM claim_lines WHERE cdml_chg_amt > 0 AND proc_cd <> ''),
usual AS (
    SELECT proc_cd, count(*) AS peer_lines,
        list(cdml_chg_amt ORDER BY cdml_chg_amt)[(count(*) + 1) // 2] AS median_charge
    FROM services GROUP BY proc_cd
)
SELECT clcl_id, cdml_seq, prpr_id, proc_cd, cdml_chg_amt, peer_lines, median_charge,
    (cdml_chg_amt - median_charge)::DECIMAL(19, 4) AS excess
FROM services JOIN usual USING (proc_cd) WHERE peer_lines >= 10 AND cdml_chg_amt > 4 * median_charge"""
