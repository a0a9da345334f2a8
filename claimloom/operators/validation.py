"""Validation checks for staged claims: member, provider, service dates, tax id and completeness.

Each check has two phases. The first performs any joins and adds result columns to the claims. ``apply_checks`` then
derives ids and a status from those results. It only updates claims in the check's queue, so checks are idempotent.

The master tables have no unique keys, and one NPI may appear on a large share of all claims. Each master is therefore
pre-aggregated to one row per join key with a match count, which avoids join fan-out.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from claimloom.codes import ClaimStatus, Role
from claimloom.functions.columns import coalesce_count, is_true
from claimloom.functions.dates import month_start
from claimloom.functions.text import normalize_code, cut, text_key
from claimloom.operators.intake import lines_with_header_status
from claimloom.operators.joins import lookup_join, semi_join_batch
from claimloom.operators.rejects import reject_failed
from claimloom.sources.scratch import materialize


@dataclass(frozen=True)
class Check:
    # Status assigned to claims that fail the check.
    status: str
    # SQL predicate on the result columns that is true when a claim fails.
    fails: str
    # Id columns that must be non-null before the check runs.
    needs: tuple[str, ...] = ()
    # Id columns populated from ``found_<id>``. Claims that already have the first one are skipped.
    fills: tuple[str, ...] = ()

    @property
    def queue(self) -> str:
        """SQL predicate that selects the staged claims eligible for this check."""
        not_null_conditions = (f"{name} IS NOT NULL" for name in self.needs)
        null_conditions = (f"{name} IS NULL" for name in self.fills[:1])
        return " AND ".join(
            [
                f"clcl_cur_sts = '{ClaimStatus.SUBMITTED}'",
                *not_null_conditions,
                *null_conditions,
            ]
        )


MEMBER = Check(
    ClaimStatus.NO_MEMBER, "found_meme_id IS NULL", fills=("meme_id", "meme_ck")
)
PROVIDER = Check(
    ClaimStatus.NO_PROVIDER,
    "found_prpr_id IS NULL",
    needs=("meme_ck", "meme_id"),
    fills=("prpr_id",),
)
SERVICE_DATES = Check(
    ClaimStatus.BAD_DATES, "bad_dates", needs=("meme_ck", "meme_id", "prpr_id")
)
TAX_ID = Check(ClaimStatus.BAD_TAX_ID, "bad_tax_id", needs=("meme_id", "prpr_id"))

_HIT_COLUMN_ROLES = {"billing_hits": Role.BILLING, "servicing_hits": Role.SERVICING}


def validate(
    staged: DataFrame, members: DataFrame, providers: DataFrame, key: str = "clcl_id"
) -> DataFrame:
    """Run the four checks in one pass and return all staged claims. The ``key`` column identifies a claim.

    Provider results are computed from each claim's few provider entries and joined back to the claim once.
    """
    provider_results = _provider_findings(staged, providers, key)
    enriched = _with_member_match(
        staged.withColumn("bad_dates", _has_bad_dates()).join(
            provider_results, key, "left"
        ),
        members,
    )
    return apply_checks(enriched, MEMBER, PROVIDER, SERVICE_DATES, TAX_ID)


def validate_stored(
    staged: DataFrame, members: DataFrame, providers: DataFrame
) -> DataFrame:
    """Like ``validate``, but for file-backed claims, where rescanning a few columns is cheap.

    Patient columns are joined to the member master separately, so the full claims with their lines are shuffled once.
    """
    # Wrapping the id in a struct makes the join null-safe. ``patient_hash`` distinguishes rows that share an id.
    claims = staged.withColumn("_claim", struct("clcl_id"))
    patient_hash = xxhash64("meme_first_name", "meme_last_name", "birth_dt", "mid_init")
    id_columns = [f"found_{name}" for name in MEMBER.fills]
    member_matches = (
        _with_member_match(claims.filter(MEMBER.queue), members)
        .groupBy("_claim")
        .agg(
            map_from_entries(
                collect_set(struct(patient_hash, struct(*id_columns)))
            ).alias("_members")
        )
    )
    provider_results = _provider_findings(
        claims.dropna(subset="clcl_id"), providers, "_claim"
    )
    enriched = claims.withColumn("bad_dates", _has_bad_dates()).join(
        provider_results, "_claim", "left"
    )
    member = try_element_at("_members", patient_hash)
    enriched = enriched.join(member_matches, "_claim", "left").withColumns(
        {name: member[name] for name in id_columns}
    )
    return apply_checks(
        enriched.drop("_claim", "_members"), MEMBER, PROVIDER, SERVICE_DATES, TAX_ID
    )


def prefilter_masters(
    claims: DataFrame, members: DataFrame, providers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter the member and provider masters to the birth dates and NPIs that appear in ``claims``."""
    npis = claims.select(explode("providers.clpr_npi").alias("_npi"))
    referenced_providers = providers.join(
        npis, normalize_code("prpr_npi") == normalize_code("_npi"), "left_semi"
    )
    return semi_join_batch(members, claims, ["birth_dt"]), referenced_providers


def match_members(staged: DataFrame, members: DataFrame) -> DataFrame:
    """Return the eligible claims, each matched to a member or rejected, with a ``candidates`` count."""
    return apply_checks(
        _with_member_match(staged.filter(MEMBER.queue), members), MEMBER
    )


def match_providers(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the eligible claims, each matched to a provider (billing, falling back to servicing) or rejected."""
    eligible = staged.filter(PROVIDER.queue)
    entries = _with_npi_match_counts(
        _provider_entries(eligible, "clcl_id"), providers, "clcl_id"
    )
    provider_results = entries.select(
        "clcl_id", *_HIT_COLUMN_ROLES, "found_prpr_id", "matched_role"
    ).distinct()
    return apply_checks(
        eligible.join(provider_results, "clcl_id", "left").fillna(
            0, list(_HIT_COLUMN_ROLES)
        ),
        PROVIDER,
    )


def check_service_dates(staged: DataFrame) -> DataFrame:
    """Return the matched claims, rejecting those with a missing line date or dates in multiple calendar months."""
    return apply_checks(
        staged.filter(SERVICE_DATES.queue).withColumn("bad_dates", _has_bad_dates()),
        SERVICE_DATES,
    )


def check_tax_ids(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the matched claims, rejecting those whose tax id for their provider's NPI does not match the master."""
    eligible = staged.filter(TAX_ID.queue)
    entries = _with_tax_id_check(_provider_entries(eligible, "clcl_id"), providers)
    mismatches = materialize(
        entries.filter("bad_tax_id").select("clcl_id", "bad_tax_id").distinct()
    )
    return apply_checks(eligible.join(mismatches, "clcl_id", "left"), TAX_ID)


def apply_checks(enriched: DataFrame, *checks: Check) -> DataFrame:
    """Apply the checks in order to claims that already have their result columns. The first failure sets the status.

    Adds ``failed``, true for rejected claims, and ``changed``, true for claims that were rejected or assigned an id.
    """
    claims = enriched.withColumns({"_rejection": lit(None), "_matched": lit(False)})
    for check in checks:
        is_eligible = expr(check.queue)
        updates = {
            name: when(is_eligible, col(f"found_{name}")).otherwise(col(name))
            for name in check.fills
        }
        updates["_rejection"] = coalesce(
            "_rejection", when(is_eligible & expr(check.fails), check.status)
        )
        if check.fills:
            updates["_matched"] = col("_matched") | is_true(is_eligible)
        claims = claims.withColumns(updates)
    failed = isnotnull("_rejection")
    status = coalesce("_rejection", "clcl_cur_sts")
    validated = claims.withColumns(
        {"clcl_cur_sts": status, "failed": failed, "changed": failed | col("_matched")}
    )
    result_columns = (f"found_{name}" for check in checks for name in check.fills)
    return reject_failed(validated.drop("_rejection", "_matched", *result_columns))


def final_validation(staged: DataFrame) -> DataFrame:
    """Mark submitted claims that are still ``incomplete`` as errored. They stay in staging and get no reject row."""
    incomplete = _is_submitted() & incomplete_reason().isNotNull()
    status = when(incomplete, ClaimStatus.ERRORED).otherwise(col("clcl_cur_sts"))
    lines = when(
        col("clcl_cur_sts") == ClaimStatus.ERRORED, lines_with_header_status()
    ).otherwise(col("lines"))
    return staged.withColumns(
        {"incomplete": incomplete, "clcl_cur_sts": status}
    ).withColumn("lines", lines)


def incomplete_reason() -> Column:
    """Return the first reason a claim cannot be promoted to core, or null if it is complete."""
    start_date = col("clcl_low_svc_dt")
    end_date = col("clcl_high_svc_dt")
    return (
        when(isnull("meme_id"), "no member")
        .when(isnull("prpr_id"), "no provider")
        .when(start_date.isNull() | end_date.isNull(), "no service dates")
        .when(start_date > end_date, "service ends before it starts")
    )


def _is_submitted() -> Column:
    return col("clcl_cur_sts").eqNullSafe(ClaimStatus.SUBMITTED)


def _with_member_match(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Match members by name and birth date. With multiple ``candidates``, the middle initial must match exactly one."""
    join_keys = ["_first", "_last", "birth_dt"]
    initial = cut(text_key("mid_init"), 1)
    normalized_members = members.withColumns(
        {"_first": text_key("first_name"), "_last": text_key("last_name")}
    )
    unique_member = when(col("rows") == 1, struct("initial", *MEMBER.fills))
    # Each list holds at most one entry per initial, regardless of how many members share the join key.
    member_lookup = (
        normalized_members.groupBy(*join_keys, initial.alias("initial"))
        .agg(
            count("*").alias("rows"),
            *(F.max(name).alias(name) for name in MEMBER.fills),
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("rows").alias("candidates"),
            collect_list(unique_member).alias("_unique"),
        )
    )
    patients = claims.withColumns(
        {"_first": text_key("meme_first_name"), "_last": text_key("meme_last_name")}
    )
    position = when(col("candidates") == 1, 1).otherwise(
        array_position("_unique.initial", initial)
    )
    member = get("_unique", position.cast("int") - 1)
    match_columns = {
        "candidates": coalesce_count("candidates"),
        **{f"found_{name}": member[name] for name in MEMBER.fills},
    }
    return (
        lookup_join(patients, member_lookup, join_keys)
        .withColumns(match_columns)
        .drop("_first", "_last", "_unique")
    )


def _provider_findings(staged: DataFrame, providers: DataFrame, key: str) -> DataFrame:
    entries = _with_npi_match_counts(
        _provider_entries(staged.filter(_is_submitted()), key), providers, key
    )
    entries = _with_tax_id_check(
        entries.withColumn("prpr_id", coalesce("prpr_id", "found_prpr_id")), providers
    )
    return entries.groupBy(key, "found_prpr_id").agg(
        bool_or("bad_tax_id").alias("bad_tax_id")
    )


def _provider_entries(claims: DataFrame, key: str) -> DataFrame:
    entries = claims.select(key, "prpr_id", inline("providers")).select(
        key,
        "prpr_id",
        normalize_code("clpr_type").alias("role"),
        normalize_code("clpr_npi").alias("npi"),
        text_key("clpr_tax").alias("tax_id"),
    )
    return entries.filter(col("role").isin(Role.BILLING, Role.SERVICING))


def _with_npi_match_counts(
    entries: DataFrame, providers: DataFrame, key: str
) -> DataFrame:
    """Add the number of master rows matching each claim's NPIs, per role. A role matches only if its count is one."""
    npi_lookup = providers.groupBy(normalize_code("prpr_npi").alias("npi")).agg(
        count("*").alias("rows"), F.max("prpr_id").alias("master_id")
    )
    # A claim's entries were exploded from a single row, so each window partition is small.
    claim_window = Window.partitionBy(key)
    role_columns = {}
    for count_column, role in _HIT_COLUMN_ROLES.items():
        has_role = col("role") == role
        role_columns[count_column] = F.sum(when(has_role, col("rows"))).over(
            claim_window
        )
        role_columns[f"id_{role}"] = F.max(when(has_role, col("master_id"))).over(
            claim_window
        )
    matches = {
        role: col(count_column) == 1 for count_column, role in _HIT_COLUMN_ROLES.items()
    }
    match_columns = {
        "found_prpr_id": coalesce(
            *(when(matched, col(f"id_{role}")) for role, matched in matches.items())
        ),
        "matched_role": coalesce(
            *(when(matched, role) for role, matched in matches.items())
        ),
    }
    return (
        lookup_join(entries, npi_lookup, "npi", "inner")
        .withColumns(role_columns)
        .withColumns(match_columns)
    )


def _with_tax_id_check(entries: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the entries for each claim's matched provider, flagging missing or mismatched tax ids as ``bad_tax_id``."""
    tax_id = col("tax_id")
    # If a provider's master rows have null or conflicting tax ids, no submitted value can match them all.
    consistent_tax_id = when(
        bool_and(tax_id.isNotNull()) & (F.min(tax_id) == F.max(tax_id)), F.min(tax_id)
    )
    master = providers.select(
        "prpr_id",
        normalize_code("prpr_npi").alias("npi"),
        text_key("mctn_id").alias("tax_id"),
    )
    tax_id_lookup = master.groupBy("prpr_id", "npi").agg(
        consistent_tax_id.alias("master_tax_id")
    )
    matched_entries = lookup_join(entries, tax_id_lookup, ["prpr_id", "npi"], "inner")
    return matched_entries.withColumn(
        "bad_tax_id", ~is_true(tax_id == col("master_tax_id"))
    )


def _has_bad_dates() -> Column:
    dates = concat("lines.cdml_from_dt", "lines.cdml_to_dt")
    # Nulls sort first, so a missing date makes this comparison null and fails the check.
    same_month = month_start(get(sort_array(dates), 0)) == month_start(array_max(dates))
    return (array_size("lines.cdml_from_dt") > 0) & ~is_true(same_month)
