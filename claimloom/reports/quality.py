"""Data quality checks: constraint violations, orphaned foreign keys, and reconciliation of totals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    length,
    lit,
    struct,
    when,
)

from claimloom.codes import ClaimStatus
from claimloom.functions.columns import is_true
from claimloom.functions.money import money, coalesce_amount
from claimloom.operators.intake import FIELD_WIDTHS
from claimloom.operators.payment import claim_links
from claimloom.reports.receivables import ledger_totals
from claimloom.sources.tables import (
    CASES,
    CLAIM_LINES,
    CLAIMS,
    LEDGER,
    LINE_KEY,
    MEMBERS,
    PROVIDERS,
    RECEIVABLE_KEY,
    RECEIVABLES,
    STAGED_CLAIMS,
    SUBMISSIONS,
    WARNINGS,
    Table,
)


@dataclass(frozen=True)
class Constraints:
    """Database-style constraints for one table. The ``row_key`` columns identify the violating rows."""

    row_key: Sequence[str]
    # Each entry lists the columns of one unique key.
    unique: Sequence[Sequence[str]] = ()
    not_null: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)


# Constraints that matching, intake and payment depend on.
CONSTRAINTS = {
    MEMBERS: Constraints(
        ["meme_id"], unique=[["meme_ck"], ["meme_id"]], not_null=["meme_ck"]
    ),
    PROVIDERS: Constraints(["prpr_id"], unique=[["prpr_id"]]),
    CLAIMS: Constraints(
        ["clcl_id"], not_null=["clcl_sub_type", "prpr_id", "clcl_cur_sts"]
    ),
    SUBMISSIONS: Constraints(
        ["submission_id"], unique=[["submission_id"]], max_lengths=FIELD_WIDTHS
    ),
}


def _build_key_constraints(
    key: Sequence[str], *, unique: bool = True, **max_lengths: int
) -> Constraints:
    return Constraints(
        key, unique=[key] if unique else [], not_null=key, max_lengths=max_lengths
    )


# Declared keys and maximum field lengths of the stored tables. IDs have no length limit: they widen on overflow.
_ADDRESS_MAX_LENGTHS = dict(
    prpr_add1=100, prpr_add2=100, prpr_city=50, prpr_state=10, prpr_cntry=10
)
CORE_CONSTRAINTS = {
    CLAIMS: _build_key_constraints(
        CLAIMS.key, clcl_sub_type=1, clcl_ntwk_ind=1, clcl_cur_sts=2, clcl_pa_acct_no=7
    ),
    CLAIM_LINES: _build_key_constraints(
        LINE_KEY,
        cdml_sub_type=1,
        cdml_ntwk_ind=1,
        cdml_disallow_excd=7,
        diag_cd=7,
        proc_cd=7,
        cdml_cur_sts=2,
    ),
    RECEIVABLES: _build_key_constraints(
        RECEIVABLE_KEY, acpr_type=2, acpr_sub_type=1, acpr_sts=1, excd_id=3
    ),
    LEDGER: _build_key_constraints(
        RECEIVABLE_KEY, unique=False, acrh_event_type=1, acrh_mctr_rsn=10
    ),
    CASES: _build_key_constraints(RECEIVABLE_KEY, status=20),
    PROVIDERS: _build_key_constraints(
        ["prpr_id"],
        unique=False,
        prpr_name=100,
        prpr_npi=20,
        mctn_id=20,
        **_ADDRESS_MAX_LENGTHS,
    ),
    MEMBERS: _build_key_constraints(
        ["meme_id"],
        unique=False,
        first_name=50,
        last_name=50,
        mid_init=10,
        meme_phone=20,
    ),
}

CLAIM_LINKS = Table(
    "claim_links",
    RECEIVABLES.pick("clcl_id", "acpr_ref_id"),
    key=("clcl_id", "acpr_ref_id"),
)

# Maps each parent table and its key to the child tables and their foreign key columns.
FOREIGN_KEYS = {
    (CLAIMS, ("clcl_id",)): {CLAIM_LINES: ("clcl_id",), RECEIVABLES: ("clcl_id",)},
    (MEMBERS, ("meme_id",)): {CLAIMS: ("meme_id",)},
    (PROVIDERS, ("prpr_id",)): {CLAIMS: ("prpr_id",), RECEIVABLES: ("acpr_payee_id",)},
    (RECEIVABLES, RECEIVABLE_KEY): {LEDGER: RECEIVABLE_KEY, CASES: RECEIVABLE_KEY},
}


def check_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one table's constraint violations with a row count for each. Composite keys are joined with ``/``."""

    def format_key(key: Sequence[str]) -> Column:
        return concat_ws("/", *key).alias("row_key")

    def build_violation(column: str, rule: str) -> Column:
        return struct(lit(column).alias("column_name"), lit(rule).alias("rule"))

    row_checks = [
        *(when(isnull(c), build_violation(c, "null")) for c in constraints.not_null),
        *(
            when(length(c) > limit, build_violation(c, "too long"))
            for c, limit in constraints.max_lengths.items()
        ),
    ]
    results = []
    if row_checks:
        invalid_df = df.filter(coalesce(*row_checks).isNotNull())
        violations = invalid_df.select(
            explode(array(*row_checks)).alias("breach"), format_key(constraints.row_key)
        )
        results.append(violations.dropna().groupBy("breach", "row_key").count())
    for key in constraints.unique:
        duplicates = (
            df.dropna(subset=list(key)).groupBy(*key).count().filter("count > 1")
        )
        results.append(
            duplicates.select(
                build_violation("/".join(key), "repeated key").alias("breach"),
                format_key(key),
                "count",
            )
        )
    return reduce(DataFrame.unionByName, results).select(
        "breach.*", "row_key", col("count").alias("row_count")
    )


def check_tables(
    tables: Mapping[Table, DataFrame], constraints: Mapping[Table, Constraints]
) -> DataFrame:
    """Return the violations for every table in ``constraints``, tagged with ``table_name``."""
    results = (
        check_constraints(tables[table], table_constraints).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, table_constraints in constraints.items()
    )
    return reduce(DataFrame.unionByName, results)


def key_breaches(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the null key and duplicate key violations in the given tables."""
    return check_tables(
        tables, {table: _build_key_constraints(table.key) for table in tables}
    )


def core_constraint_violations(
    tables: Mapping[Table, DataFrame], warnings: DataFrame
) -> DataFrame:
    """Return violations of ``CORE_CONSTRAINTS``, plus key violations in claim links and provider warnings."""
    child_tables = {CLAIM_LINKS: claim_links(tables[RECEIVABLES]), WARNINGS: warnings}
    return check_tables(tables, CORE_CONSTRAINTS).unionByName(
        key_breaches(child_tables)
    )


def constraint_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return violations of ``CONSTRAINTS``, plus staged claims whose ID already exists in core."""
    key_conflicts = (
        tables[STAGED_CLAIMS]
        .join(tables[CLAIMS], "clcl_id", "left_semi")
        .select(
            lit(STAGED_CLAIMS.name),
            lit("clcl_id"),
            lit("key in core"),
            col("clcl_id"),
            lit(1),
        )
    )
    return check_tables(tables, CONSTRAINTS).union(key_conflicts)


def orphan_records(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the ``FOREIGN_KEYS`` values with no parent row. Keys are deduplicated on both sides before the join."""
    orphans = []
    for (parent, key), children in FOREIGN_KEYS.items():
        child_keys = (
            tables[child]
            .select(lit(child.name), *columns)
            .toDF("child_table", *key)
            .dropna()
            for child, columns in children.items()
        )
        key_counts = (
            reduce(DataFrame.unionByName, child_keys)
            .groupBy("child_table", *key)
            .count()
        )
        orphans.append(
            key_counts.join(
                tables[parent].select(*key).distinct(), list(key), "left_anti"
            ).select(
                "child_table",
                lit(parent.name).alias("parent_table"),
                concat_ws("/", *key).alias("missing_key"),
                "count",
            )
        )
    all_orphans = reduce(DataFrame.unionByName, orphans)
    return all_orphans.groupBy("child_table", "parent_table", "missing_key").agg(
        F.sum("count").alias("row_count")
    )


def claim_total_reconciliation(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Return claims whose header does not match their lines on charge, dates, payable amount or status."""
    split_mismatch = col("cdml_allow") + col("cdml_disallow") != col("cdml_chg_amt")
    # A claim's lines nearly always share a status, so also grouping by it is cheap and keeps the aggregates numeric.
    status_totals = claim_lines.groupBy("clcl_id", "cdml_cur_sts").agg(
        F.sum("cdml_chg_amt").alias("charge"),
        F.sum("cdml_disallow").alias("disallowed"),
        F.min("cdml_from_dt").alias("first_day"),
        F.max("cdml_to_dt").alias("last_day"),
        bool_or(split_mismatch).alias("bad_split"),
    )
    line_totals = status_totals.groupBy("clcl_id").agg(
        money(F.sum("charge")).alias("line_charge"),
        F.sum("disallowed").alias("disallowed"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        bool_or("bad_split").alias("bad_split"),
        count("*").alias("statuses"),
        F.max("cdml_cur_sts").alias("line_status"),
    )

    def is_mismatch(left: str, right: str) -> Column:
        return ~col(left).eqNullSafe(col(right))

    payable_mismatch = coalesce_amount("clcl_tot_payable") != coalesce_amount(
        "clcl_tot_chg"
    ) - coalesce_amount("disallowed")
    status_count = col("statuses")
    flags = {
        "charge_differs": is_mismatch("line_charge", "clcl_tot_chg"),
        "dates_differ": is_mismatch("first_day", "clcl_low_svc_dt")
        | is_mismatch("last_day", "clcl_high_svc_dt"),
        "payable_differs": is_true(
            col("clcl_cur_sts").isin(*ClaimStatus.SETTLED) & payable_mismatch
        ),
        "split_differs": is_true("bad_split"),
        "status_differs": status_count.isNotNull()
        & ((status_count > 1) | is_mismatch("line_status", "clcl_cur_sts")),
    }
    flagged_claims = claims.join(line_totals, "clcl_id", "left").withColumns(flags)
    return flagged_claims.filter(" OR ".join(flags)).select(
        "clcl_id", "clcl_tot_chg", "line_charge", *flags
    )


def ledger_reconciliation(receivables: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return receivables whose balances do not match the ledger or do not sum to the original amount."""
    recovered = coalesce_amount("acpr_recov_amt")
    written_off = coalesce_amount("acpr_woff_amt")
    variances = receivables.join(
        ledger_totals(ledger), list(RECEIVABLE_KEY), "left"
    ).select(
        *RECEIVABLE_KEY,
        coalesce_amount("recovered").alias("ledger_recovered"),
        coalesce_amount("written_off").alias("ledger_written_off"),
        money(recovered - coalesce_amount("recovered")).alias("recovered_gap"),
        money(written_off - coalesce_amount("written_off")).alias("written_off_gap"),
        money(
            coalesce_amount("acpr_orig_amt")
            - recovered
            - written_off
            - coalesce_amount("acpr_net_amt")
        ).alias("balance_gap"),
    )
    return variances.filter(
        "recovered_gap != 0 OR written_off_gap != 0 OR balance_gap != 0"
    )
