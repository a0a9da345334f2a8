"""The end-to-end pipeline, audit logs and data quality checks in plain SQL. Step descriptions are omitted."""

from claimloom.queries.adjudication_sql import (
    STAGE_TO_CORE,
    INGESTED_CLAIMS,
    accepted,
    added_lines,
    all_checks,
)
from claimloom.queries.collection_sql import (
    WRITE_OFF_RUN,
    after_write_offs,
    collection_run,
    write_offs,
)
from claimloom.queries.payments_sql import KEY, payment_ctes, recovery_ctes
from claimloom.queries.receivables_sql import IS_RECOVERY, IS_WRITE_OFF, total

CLAIM_LIFECYCLE = f"""
WITH RECURSIVE staging AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM staged_claims UNION ALL BY NAME SELECT * FROM ({INGESTED_CLAIMS}) ANTI JOIN staged_claims USING (clcl_id)
    )
), {all_checks("staging")},
core_claims AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM claims UNION ALL BY NAME
        SELECT * REPLACE ('01' AS clcl_cur_sts) FROM ({accepted("checked")}) ANTI JOIN claims USING (clcl_id)
    )
),
core_lines AS (SELECT * FROM (SELECT * FROM claim_lines UNION ALL BY NAME {added_lines("checked")})),
{payment_ctes("core_claims", "core_lines")},
booked AS MATERIALIZED (
    SELECT * FROM (SELECT * FROM receivables UNION ALL BY NAME SELECT * FROM new_receivables WHERE NOT key_conflict)
), {recovery_ctes("booked")}
SELECT * FROM (
    WITH claims AS (SELECT * FROM core_claims), {collection_run("run", "collection_cases", "recovered")},
    forgiven AS ({write_offs("run", "recovered")})
    SELECT clcl_id, coalesce(paid.clcl_cur_sts, c.clcl_cur_sts) AS clcl_cur_sts,
        if(paid.request_id IS NULL, c.clcl_tot_payable, paid.clcl_tot_payable) AS clcl_tot_payable,
        count(r.acpr_ref_id) AS receivable_count, {total("r.acpr_net_amt")} AS net_amt,
        {total("acpr_recov_amt")} AS recov_amt, {total("acpr_woff_amt")} AS woff_amt,
        count(*) FILTER (status IN ('OPEN', 'HOLD', 'REOPEN')) AS live_cases,
            coalesce(sum(letters), 0)::BIGINT AS letters
    FROM core_claims c LEFT JOIN paid USING (clcl_id) LEFT JOIN (
        SELECT final.*, status, letters
        FROM ({after_write_offs("recovered", "forgiven")}) final LEFT JOIN run USING ({KEY})
    ) r USING (clcl_id)
    GROUP BY 1, 2, 3
)"""

STEP_AUDIT_LOG = f"""
WITH counts AS (
    SELECT 1 AS run_id, [
        count(*) FILTER (s.clcl_cur_sts = '16' AND outcome = 'kept'),
        sum(len(lines)) FILTER (loaded.clcl_cur_sts = '15' AND outcome = 'kept'),
        count(*) FILTER (reject_added),
        count(*) FILTER (outcome = 'promoted'),
        sum(lines_added),
        sum(len(s.providers)) FILTER (outcome <> 'kept'),
        count(*) FILTER (outcome <> 'kept'),
        sum(len(lines)) FILTER (outcome <> 'kept'),
        count(*) FILTER (outcome <> 'kept')
    ] AS by_step
    FROM ({STAGE_TO_CORE}) loaded JOIN staged_claims s USING (clcl_id)
    UNION ALL
    SELECT 2, [forgiven FOR step IN range(5)] FROM (SELECT count(*) AS forgiven FROM ({WRITE_OFF_RUN}))
)
SELECT run_id, step_id::INT AS step_id, 'CLCL_PROCESSING' AS job_id, 'C' AS status,
    coalesce(counted, 0)::BIGINT AS rows_processed
FROM (SELECT run_id, unnest(by_step) AS counted, generate_subscripts(by_step, 1) AS step_id FROM counts)"""

CORE_TABLE_STORE = f"""
SELECT table_name, coalesce(strftime(filed_at, '%Y-%m'), 'none') AS month, count(*) AS row_count,
    count(*) - count(figure) AS null_amounts, {total("figure")} AS amount, max(filed_at) AS last_time
FROM (
    SELECT 'claims', clcl_input_dt, clcl_tot_chg FROM claims
    UNION ALL SELECT 'claim_lines', cdml_input_dt, cdml_chg_amt FROM claim_lines
    UNION ALL SELECT 'receivables', acpr_create_dt, acpr_net_amt FROM receivables
    UNION ALL SELECT 'receivable_ledger', acrh_create_dt, acrh_amt FROM receivable_ledger
) entries(table_name, filed_at, figure) GROUP BY 1, 2"""


def _violations(
    table: str, column: str, rule: str, row_key: str, condition: str, at_least: int = 1
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, {row_key}::TEXT AS row_key,
        count(*) AS row_count
    FROM {table} WHERE {condition} GROUP BY {row_key} HAVING count(*) >= {at_least}"""


def _duplicate_key_violations(table: str, column: str) -> str:
    return _violations(
        table, column, "repeated key", column, f"{column} IS NOT NULL", at_least=2
    )


def _null_violations(table: str, column: str, row_key: str) -> str:
    return _violations(table, column, "null", row_key, f"{column} IS NULL")


def _length_violations(column: str, max_length: int) -> str:
    return _violations(
        "submissions",
        column,
        "too long",
        "submission_id",
        f"length({column}) > {max_length}",
    )


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        _duplicate_key_violations("members", "meme_ck"),
        _duplicate_key_violations("members", "meme_id"),
        _duplicate_key_violations("providers", "prpr_id"),
        _duplicate_key_violations("submissions", "submission_id"),
        _violations(
            "staged_claims",
            "clcl_id",
            "key in core",
            "clcl_id",
            "clcl_id IN (SELECT clcl_id FROM claims)",
        ),
        _null_violations("members", "meme_ck", "meme_id"),
        _null_violations("claims", "clcl_sub_type", "clcl_id"),
        _null_violations("claims", "prpr_id", "clcl_id"),
        _null_violations("claims", "clcl_cur_sts", "clcl_id"),
        _length_violations("clcl_sub_type", 1),
        _length_violations("clcl_ntwk_ind", 1),
        _length_violations("clcl_pa_acct_no", 7),
        _length_violations("mid_init", 30),
        _length_violations("meme_first_name", 50),
        _length_violations("meme_last_name", 50),
    ]
)


def _constraint_checks(
    table: str, key: str, is_unique: bool = True, **max_lengths: int
) -> list[str]:
    key_columns = key.split(", ")
    row_key = f"concat_ws('/', {key})"
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return [
        *(
            [
                _violations(
                    table,
                    "/".join(key_columns),
                    "repeated key",
                    row_key,
                    key_not_null,
                    at_least=2,
                )
            ]
            if is_unique
            else []
        ),
        *(_null_violations(table, column, row_key) for column in key_columns),
        *(
            _violations(
                table, column, "too long", row_key, f"length({column}) > {limit}"
            )
            for column, limit in max_lengths.items()
        ),
    ]


_ADDRESS_MAX_LENGTHS = dict(
    prpr_add1=100, prpr_add2=100, prpr_city=50, prpr_state=10, prpr_cntry=10
)

_CHILD_TABLE_CTES = """
WITH claim_links AS (SELECT * FROM receivables WHERE clcl_id IS NOT NULL),
warnings AS (SELECT prpr_id, unnest(warnings, recursive := true) FROM providers)
"""

CORE_CONSTRAINT_VIOLATIONS = _CHILD_TABLE_CTES + " UNION ALL ".join(
    _constraint_checks(
        "claims",
        "clcl_id",
        clcl_sub_type=1,
        clcl_ntwk_ind=1,
        clcl_cur_sts=2,
        clcl_pa_acct_no=7,
    )
    + _constraint_checks(
        "claim_lines",
        "clcl_id, cdml_seq",
        cdml_sub_type=1,
        cdml_ntwk_ind=1,
        cdml_disallow_excd=7,
        diag_cd=7,
        proc_cd=7,
    )
    + [
        _violations(
            "claim_lines",
            "cdml_cur_sts",
            "too long",
            "(clcl_id || '/' || cdml_seq)",
            "length(cdml_cur_sts) > 2",
        )
    ]
    + _constraint_checks(
        "receivables", KEY, acpr_type=2, acpr_sub_type=1, acpr_sts=1, excd_id=3
    )
    + _constraint_checks(
        "receivable_ledger", KEY, is_unique=False, acrh_event_type=1, acrh_mctr_rsn=10
    )
    + _constraint_checks("collection_cases", KEY, status=20)
    + _constraint_checks(
        "providers",
        "prpr_id",
        False,
        prpr_name=100,
        prpr_npi=20,
        mctn_id=20,
        **_ADDRESS_MAX_LENGTHS,
    )
    + _constraint_checks(
        "members",
        "meme_id",
        False,
        first_name=50,
        last_name=50,
        mid_init=10,
        meme_phone=20,
    )
    + _constraint_checks("claim_links", "clcl_id, acpr_ref_id")
    + _constraint_checks("warnings", "prpr_id, wmds_seq_no")
)


def _orphan_records_sql(
    child_table: str, foreign_key: str, parent_table: str, key: str
) -> str:
    return f"""
    SELECT '{child_table}' AS child_table, '{parent_table}' AS parent_table, ({foreign_key})::TEXT AS missing_key, count(*) AS row_count
    FROM {child_table} WHERE missing_key IS NOT NULL AND ({foreign_key}) NOT IN (SELECT {key} FROM {parent_table})
    GROUP BY missing_key"""


_COMPOSITE_KEY = "acpr_ref_id || '/' || acpr_type || '/' || acpr_sub_type"

ORPHAN_RECORDS = " UNION ALL ".join(
    [
        _orphan_records_sql("claim_lines", "clcl_id", "claims", "clcl_id"),
        _orphan_records_sql("receivables", "clcl_id", "claims", "clcl_id"),
        _orphan_records_sql("claims", "meme_id", "members", "meme_id"),
        _orphan_records_sql("claims", "prpr_id", "providers", "prpr_id"),
        _orphan_records_sql("receivables", "acpr_payee_id", "providers", "prpr_id"),
        _orphan_records_sql(
            "receivable_ledger", _COMPOSITE_KEY, "receivables", _COMPOSITE_KEY
        ),
        _orphan_records_sql(
            "collection_cases", _COMPOSITE_KEY, "receivables", _COMPOSITE_KEY
        ),
    ]
)

CLAIM_TOTAL_RECONCILIATION = """
SELECT clcl_id, clcl_tot_chg, sum(cdml_chg_amt)::DECIMAL(19, 4) AS line_charge,
    line_charge IS DISTINCT FROM clcl_tot_chg AS charge_differs,
    min(cdml_from_dt) IS DISTINCT FROM clcl_low_svc_dt
        OR max(cdml_to_dt) IS DISTINCT FROM clcl_high_svc_dt AS dates_differ,
    (clcl_cur_sts IN ('02', '91')
        AND coalesce(clcl_tot_payable, 0) <> coalesce(clcl_tot_chg, 0) - coalesce(sum(cdml_disallow), 0)) IS TRUE
        AS payable_differs,
    count(*) FILTER (cdml_allow + cdml_disallow <> cdml_chg_amt) > 0 AS split_differs,
    count(cdml_seq) FILTER (cdml_cur_sts IS DISTINCT FROM clcl_cur_sts) > 0 AS status_differs
FROM claims LEFT JOIN claim_lines USING (clcl_id)
GROUP BY clcl_id, clcl_tot_chg, clcl_low_svc_dt, clcl_high_svc_dt, clcl_cur_sts, clcl_tot_payable
HAVING charge_differs OR dates_differ OR payable_differs OR split_differs OR status_differs"""

LEDGER_RECONCILIATION = f"""
SELECT {KEY}, {total("acrh_amt", IS_RECOVERY)} AS ledger_recovered,
    {total("acrh_amt", IS_WRITE_OFF)} AS ledger_written_off,
    (coalesce(acpr_recov_amt, 0) - ledger_recovered)::DECIMAL(19, 4) AS recovered_gap,
    (coalesce(acpr_woff_amt, 0) - ledger_written_off)::DECIMAL(19, 4) AS written_off_gap,
    (coalesce(acpr_orig_amt, 0) - coalesce(acpr_recov_amt, 0) - coalesce(acpr_woff_amt, 0) - coalesce(acpr_net_amt, 0))
        ::DECIMAL(19, 4) AS balance_gap
FROM receivables LEFT JOIN receivable_ledger USING ({KEY})
GROUP BY {KEY}, acpr_orig_amt, acpr_recov_amt, acpr_woff_amt, acpr_net_amt
HAVING recovered_gap <> 0 OR written_off_gap <> 0 OR balance_gap <> 0"""
