"""Reference SQL for the adjudication queries. Each step is parameterized by its input tables."""

RUN_TIME = "TIMESTAMP '2026-10-01 06:00:00'"

_REJECTED_STATUSES = "('11', '12', '13', '14')"


def _reject_reason(status: str) -> str:
    return f"""CASE {status}
        WHEN '11' THEN 'Invalid member details submitted on claim'
        WHEN '12' THEN 'INVALID PROVIDER DETAILS SUBMITTED ON CLAIM'
        WHEN '13' THEN 'Service Span dates are not in same month and year'
        WHEN '14' THEN 'Provider Tax ID is incorrect for submitted Claim' END"""


INGESTED_CLAIMS = f"""
SELECT submission_id, printf('26O%07d', row_number() OVER (ORDER BY submission_id)) AS clcl_id,
    '16' AS clcl_cur_sts, {RUN_TIME} AS clcl_input_dt,
    left(clcl_sub_type, 1) AS clcl_sub_type, left(clcl_ntwk_ind, 1) AS clcl_ntwk_ind,
    left(clcl_pa_acct_no, 7) AS clcl_pa_acct_no, left(meme_first_name, 50) AS meme_first_name,
    left(meme_last_name, 50) AS meme_last_name, left(mid_init, 30) AS mid_init, birth_dt,
    list_sum([l.cdml_chg_amt FOR l IN lines])::DECIMAL(19, 4) AS clcl_tot_chg,
    list_min([l.cdml_from_dt FOR l IN lines]) AS clcl_low_svc_dt,
    list_max([l.cdml_to_dt FOR l IN lines]) AS clcl_high_svc_dt,
    [struct_pack(cdml_chg_amt := l.cdml_chg_amt, cdml_from_dt := l.cdml_from_dt, cdml_to_dt := l.cdml_to_dt,
        diag_cd := l.diag_cd, proc_cd := l.proc_cd, cdml_cur_sts := '16') FOR l IN lines] AS lines,
    providers, NULL::BIGINT AS meme_ck, NULL::BIGINT AS meme_id, NULL::TEXT AS prpr_id, NULL::TEXT[] AS reject_reasons
FROM (SELECT DISTINCT * FROM submissions)"""

CLAIM_INTAKE = f"""
SELECT * EXCLUDE (lines, providers, meme_ck, meme_id, prpr_id, reject_reasons),
    coalesce(len(lines), 0)::INT AS line_count, coalesce(len(providers), 0)::INT AS provider_count
FROM ({INGESTED_CLAIMS})"""

INTAKE_LINES = f"""
SELECT submission_id, n::INT AS cdml_seq, clcl_id, clcl_sub_type AS cdml_sub_type, clcl_ntwk_ind AS cdml_ntwk_ind,
    l.*, clcl_input_dt AS cdml_input_dt
FROM (SELECT *, unnest(lines) AS l, generate_subscripts(lines, 1) AS n FROM ({INGESTED_CLAIMS}))"""

INTAKE_PROVIDERS = f"""
SELECT submission_id, n::INT AS entry_no, clcl_id, e.*, clcl_input_dt AS clpr_dt
FROM (SELECT *, unnest(providers) AS e, generate_subscripts(providers, 1) AS n FROM ({INGESTED_CLAIMS}))"""

INTAKE_PATIENTS = f"""
SELECT submission_id, clcl_id, meme_first_name, meme_last_name, mid_init, birth_dt FROM ({INGESTED_CLAIMS})"""

CLAIM_NUMBER_SEQUENCE = """
WITH numbered AS (
    SELECT submission_id, ((9999900 + row_number() OVER (ORDER BY submission_id) - 1) % 9999999 + 1)::INT AS seq_no,
        printf('%02d%s%07d', year(received_at) % 100, left(monthname(received_at), 1), seq_no) AS clcl_id
    FROM (SELECT DISTINCT submission_id, received_at FROM submissions)
)
SELECT *, submission_id > min(submission_id) OVER (PARTITION BY clcl_id) AS reused FROM numbered"""


def _member_match(staged: str) -> str:
    return f"""
SELECT clcl_id, candidates, member.meme_ck, member.meme_id,
    if(member IS NULL, '11', '16') AS clcl_cur_sts, {_reject_reason("clcl_cur_sts")} AS rjct_reas
FROM (
    SELECT clcl_id, count(m.meme_id) AS candidates, list(m) AS namesakes,
        list(m) FILTER (nullif(left(upper(trim(m.mid_init, ' ')), 1), '') = left(upper(trim(s.mid_init, ' ')), 1))
            AS with_initial,
        CASE WHEN candidates = 1 THEN namesakes[1] WHEN len(with_initial) = 1 THEN with_initial[1] END AS member
    FROM {staged} s LEFT JOIN members m
        ON nullif(upper(trim(m.first_name, ' ')), '') = upper(trim(s.meme_first_name, ' '))
        AND nullif(upper(trim(m.last_name, ' ')), '') = upper(trim(s.meme_last_name, ' '))
        AND m.birth_dt = s.birth_dt
    WHERE s.clcl_cur_sts = '16' AND s.meme_id IS NULL
    GROUP BY clcl_id
)"""


def _npi_pairs(staged: str) -> str:
    return f"""
    SELECT clcl_id, upper(rtrim(e.clpr_type, ' ')) AS part, e.clpr_tax, p.prpr_id AS master_id, p.mctn_id
    FROM (SELECT clcl_id, unnest(s.providers) AS e FROM {staged} s)
    JOIN providers p ON upper(rtrim(p.prpr_npi, ' ')) = upper(rtrim(e.clpr_npi, ' '))"""


def _provider_match(staged: str) -> str:
    return f"""
SELECT clcl_id, billing_hits, servicing_hits,
    CASE WHEN billing_hits = 1 THEN billing_id WHEN servicing_hits = 1 THEN servicing_id END AS prpr_id,
    CASE WHEN billing_hits = 1 THEN '85' WHEN servicing_hits = 1 THEN '77' END AS matched_role,
    if(matched_role IS NULL, '12', '16') AS clcl_cur_sts, {_reject_reason("clcl_cur_sts")} AS rjct_reas
FROM (
    SELECT clcl_id, count(*) FILTER (part = '85') AS billing_hits, count(*) FILTER (part = '77') AS servicing_hits,
        min(master_id) FILTER (part = '85') AS billing_id, min(master_id) FILTER (part = '77') AS servicing_id
    FROM {staged} LEFT JOIN ({_npi_pairs(staged)}) USING (clcl_id)
    WHERE clcl_cur_sts = '16' AND meme_ck IS NOT NULL AND meme_id IS NOT NULL AND prpr_id IS NULL
    GROUP BY clcl_id
)"""


def _validation_results(reject_status: str, validation_sql: str) -> str:
    return f"""
SELECT clcl_id, if(failed, '{reject_status}', '16') AS clcl_cur_sts, {_reject_reason("clcl_cur_sts")} AS rjct_reas,
    if(failed, coalesce(len(lines), 0), 0)::INT AS lines_marked,
    failed AND list_contains(reject_reasons, rjct_reas) IS NOT TRUE AS reject_added
FROM ({validation_sql})"""


def _date_check(staged: str) -> str:
    validation_sql = f"""
    SELECT clcl_id, lines, reject_reasons, flatten([[l.cdml_from_dt, l.cdml_to_dt] FOR l IN lines]) AS dates,
        (list_count(dates) < len(dates) OR list_unique([strftime(d, '%Y-%m') FOR d IN dates]) > 1) IS TRUE AS failed
    FROM {staged} WHERE clcl_cur_sts = '16' AND meme_ck IS NOT NULL AND meme_id IS NOT NULL AND prpr_id IS NOT NULL"""
    return _validation_results("13", validation_sql)


def _tax_check(staged: str) -> str:
    validation_sql = f"""
    SELECT clcl_id, lines, reject_reasons, EXISTS (
        SELECT 1 FROM ({_npi_pairs(staged)}) pair
        WHERE pair.clcl_id = claim.clcl_id AND master_id = claim.prpr_id AND part IN ('85', '77')
            AND (coalesce(trim(clpr_tax, ' '), '') = '' OR coalesce(trim(mctn_id, ' '), '') = ''
                OR upper(trim(clpr_tax, ' ')) <> upper(trim(mctn_id, ' ')))
    ) AS failed
    FROM {staged} claim WHERE clcl_cur_sts = '16' AND meme_id IS NOT NULL AND prpr_id IS NOT NULL"""
    return _validation_results("14", validation_sql)


def _apply_check_results(staged: str, results_sql: str, *columns: str) -> str:
    updates = ", ".join(
        f"if(v.clcl_id IS NULL, s.{name}, v.{name}) AS {name}"
        for name in ("clcl_cur_sts", *columns)
    )
    return f"SELECT s.* REPLACE ({updates}) FROM {staged} s LEFT JOIN ({results_sql}) v ON s.clcl_id = v.clcl_id"


def all_checks(staged: str) -> str:
    """Build CTEs that apply the four checks to the staged claims. The last CTE, ``checked``, holds the result."""
    return f"""
with_member AS MATERIALIZED ({_apply_check_results(staged, _member_match(staged), "meme_ck", "meme_id")}),
with_provider AS MATERIALIZED ({_apply_check_results("with_member", _provider_match("with_member"), "prpr_id")}),
with_dates AS MATERIALIZED ({_apply_check_results("with_provider", _date_check("with_provider"))}),
checked AS MATERIALIZED ({_apply_check_results("with_dates", _tax_check("with_dates"))})"""


def accepted(staged: str) -> str:
    return f"""
    SELECT * FROM {staged}
    WHERE clcl_cur_sts = '16' AND meme_id IS NOT NULL AND prpr_id IS NOT NULL AND clcl_low_svc_dt <= clcl_high_svc_dt"""


def added_lines(staged: str) -> str:
    return f"""
    SELECT clcl_id, cdml_seq, clcl_sub_type AS cdml_sub_type, l.cdml_chg_amt, clcl_ntwk_ind AS cdml_ntwk_ind,
        l.cdml_from_dt, l.cdml_to_dt, l.diag_cd, l.proc_cd, prpr_id, '01' AS cdml_cur_sts,
            clcl_input_dt AS cdml_input_dt
    FROM (SELECT *, unnest(lines) AS l, generate_subscripts(lines, 1)::INT AS cdml_seq FROM ({accepted(staged)}))
    ANTI JOIN claim_lines USING (clcl_id, cdml_seq)"""


def _core_load(staged: str) -> str:
    return f"""
SELECT s.clcl_id,
    CASE WHEN s.clcl_cur_sts IN {_REJECTED_STATUSES} THEN 'rejected' WHEN a.clcl_id IS NULL THEN 'kept'
        WHEN c.clcl_id IS NULL THEN 'promoted' ELSE 'already in core' END AS outcome,
    CASE outcome WHEN 'promoted' THEN '01' WHEN 'already in core' THEN c.clcl_cur_sts
        ELSE if(s.clcl_cur_sts = '16', '15', s.clcl_cur_sts) END AS clcl_cur_sts,
    coalesce(n.added, 0)::INT AS lines_added,
    outcome = 'rejected' AND coalesce(len(s.reject_reasons), 0) = 0 AS reject_added
FROM {staged} s
LEFT JOIN ({accepted(staged)}) a ON a.clcl_id = s.clcl_id
LEFT JOIN claims c ON c.clcl_id = s.clcl_id
LEFT JOIN (SELECT clcl_id, count(*) AS added FROM ({added_lines(staged)}) GROUP BY ALL) n ON n.clcl_id = s.clcl_id"""


MEMBER_MATCH = _member_match("staged_claims")
PROVIDER_MATCH = _provider_match("staged_claims")
SERVICE_DATE_VALIDATION = _date_check("staged_claims")
TAX_ID_VALIDATION = _tax_check("staged_claims")
STAGE_TO_CORE = _core_load("staged_claims")

STAGING_LEFTOVERS = f"""
SELECT clcl_id, loaded.clcl_cur_sts,
    CASE WHEN loaded.clcl_cur_sts IS DISTINCT FROM '15' THEN 'unknown status' WHEN meme_id IS NULL THEN 'no member'
        WHEN prpr_id IS NULL THEN 'no provider'
        WHEN clcl_low_svc_dt > clcl_high_svc_dt THEN 'service ends before it starts'
        WHEN clcl_low_svc_dt <= clcl_high_svc_dt THEN 'ready to be resubmitted' ELSE 'no service dates' END AS problem,
    coalesce(len(lines), 0)::INT AS line_count, clcl_tot_chg, clcl_input_dt
FROM ({STAGE_TO_CORE}) loaded JOIN staged_claims USING (clcl_id) WHERE outcome = 'kept'"""

CORE_CLAIM_PROMOTION = f"""
SELECT * FROM claims
UNION ALL BY NAME
SELECT clcl_id, meme_ck, meme_id, clcl_sub_type, clcl_tot_chg, clcl_ntwk_ind, prpr_id, '01' AS clcl_cur_sts,
    clcl_low_svc_dt, clcl_high_svc_dt, clcl_pa_acct_no, clcl_input_dt
FROM ({accepted("staged_claims")}) ANTI JOIN claims USING (clcl_id)"""

CORE_LINE_PROMOTION = f"""
SELECT *, false AS added FROM claim_lines
UNION ALL BY NAME SELECT *, true AS added FROM ({added_lines("staged_claims")})"""

REJECT_REGISTER = f"""
WITH {all_checks("staged_claims")}
SELECT clcl_id, c.clcl_cur_sts, c.meme_ck, c.clcl_sub_type, c.clcl_tot_chg, c.prpr_id, c.clcl_pa_acct_no,
    {_reject_reason("c.clcl_cur_sts")} AS rjct_reas, s.clcl_cur_sts <> '16' AS backfilled, {RUN_TIME} AS updt_dtm
FROM checked c JOIN staged_claims s USING (clcl_id)
WHERE c.clcl_cur_sts IN {_REJECTED_STATUSES} AND CASE
    WHEN backfilled THEN coalesce(len(s.reject_reasons), 0) = 0
    ELSE c.clcl_cur_sts IN ('11', '12') OR list_contains(s.reject_reasons, rjct_reas) IS NOT TRUE END"""

STAGING_RESUME = f"""
WITH {all_checks("staged_claims")}
SELECT clcl_id, outcome, loaded.clcl_cur_sts, lines_added, c.meme_ck, c.meme_id, c.prpr_id,
    (s.clcl_cur_sts = '16' AND outcome = 'rejected') IS TRUE AS newly_rejected
FROM ({_core_load("checked")}) loaded JOIN checked c USING (clcl_id) JOIN staged_claims s USING (clcl_id)"""

_ADJUDICATED = f"""
taken_in AS MATERIALIZED ({INGESTED_CLAIMS}), {all_checks("taken_in")},
adjudicated AS (
    SELECT * REPLACE (CASE WHEN clcl_id IN (SELECT clcl_id FROM ({accepted("checked")})) THEN '01'
        WHEN clcl_cur_sts = '16' THEN '15' ELSE clcl_cur_sts END AS clcl_cur_sts)
    FROM checked
)"""

CLAIM_ADJUDICATION = f"""
WITH {_ADJUDICATED}
SELECT submission_id, clcl_id, clcl_cur_sts, meme_ck, meme_id, prpr_id, clcl_tot_chg,
    {_reject_reason("clcl_cur_sts")} AS rjct_reas
FROM adjudicated"""

ADJUDICATION_STATUS_SUMMARY = f"""
WITH {_ADJUDICATED}
SELECT clcl_cur_sts, count(*) AS claim_count, coalesce(sum(len(lines)), 0)::BIGINT AS line_count,
    coalesce(sum(clcl_tot_chg), 0)::DECIMAL(19, 4) AS total_charge,
    count(*) / (SELECT count(DISTINCT submission_id) FROM submissions) AS claim_share
FROM adjudicated GROUP BY clcl_cur_sts"""

PROVIDER_REJECT_SCORECARD = f"""
WITH {_ADJUDICATED}
SELECT coalesce(nullif(upper(trim([e.clpr_npi FOR e IN a.providers IF rtrim(e.clpr_type, ' ') = '85'][1], ' ')), ''),
        'none') AS billing_npi,
    count(*) AS submitted, count(*) FILTER (clcl_cur_sts = '01') AS accepted,
    count(*) FILTER (clcl_cur_sts = '11') AS no_member, count(*) FILTER (clcl_cur_sts = '12') AS no_provider,
    count(*) FILTER (clcl_cur_sts = '13') AS bad_dates, count(*) FILTER (clcl_cur_sts = '14') AS bad_tax_id,
    count(*) FILTER (clcl_cur_sts = '15') AS errored,
    coalesce(sum(clcl_tot_chg) FILTER (clcl_cur_sts IN {_REJECTED_STATUSES}), 0)::DECIMAL(19, 4) AS rejected_charge,
    count(*) FILTER (clcl_cur_sts IN {_REJECTED_STATUSES}) / count(*) AS reject_rate
FROM adjudicated a GROUP BY billing_npi"""

STAGING_BACKLOG_REPORT = f"""
SELECT CASE WHEN clcl_cur_sts IN {_REJECTED_STATUSES} THEN 'rejected' WHEN clcl_cur_sts = '15' THEN 'errored'
        WHEN clcl_cur_sts IS DISTINCT FROM '16' THEN 'unknown' WHEN meme_id IS NULL THEN 'member match'
        WHEN prpr_id IS NULL THEN 'provider match' ELSE 'validation' END AS queue,
    CASE WHEN age IS NULL THEN 'none' WHEN age < 2 THEN '0-1' WHEN age < 8 THEN '2-7' WHEN age < 31 THEN '8-30'
        ELSE '31+' END AS age_band,
    count(*) AS claim_count, coalesce(sum(clcl_tot_chg), 0)::DECIMAL(19, 4) AS total_charge,
    min(clcl_input_dt) AS oldest_input_dt
FROM (SELECT *, DATE '2026-10-01' - clcl_input_dt::DATE AS age FROM staged_claims) GROUP BY queue, age_band"""
