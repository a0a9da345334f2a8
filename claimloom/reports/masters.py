"""Reports for maintaining member and provider master data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from claimloom.codes import Role
from claimloom.functions.money import zero_money, coalesce_amount, total
from claimloom.functions.text import normalize_code, label, null_if_empty, text_key
from claimloom.operators.components import connected_components_by_key
from claimloom.operators.joins import lookup_join
from claimloom.operators.names import (
    PERSON_KEY,
    normalize_member_names,
    fuzzy_match_names,
    normalize_patient_names,
)
from claimloom.reports.receivables import active_net_by_payee
from claimloom.sources.scratch import checkpoint
from claimloom.sources.tables import (
    CLAIM_LINES,
    CLAIMS,
    RECEIVABLES,
    STAGED_CLAIMS,
    WARNINGS,
    Table,
)

# Maps each table that references a provider to its (provider id column, amount column).
PROVIDER_ID_USES = {
    CLAIMS: ("prpr_id", "clcl_tot_chg"),
    CLAIM_LINES: ("prpr_id", "cdml_chg_amt"),
    STAGED_CLAIMS: ("prpr_id", "clcl_tot_chg"),
    RECEIVABLES: ("acpr_payee_id", "acpr_net_amt"),
    WARNINGS: ("prpr_id", None),
}


def provider_id_crosswalk(
    old_providers: DataFrame, new_providers: DataFrame, receivables: DataFrame
) -> DataFrame:
    """Map old to new provider ids by NPI for a reload, with the active receivable balance under the old ids."""

    def select_ids(providers: DataFrame, alias: str) -> DataFrame:
        return (
            providers.select(_npi("prpr_npi"), col("prpr_id").alias(alias))
            .dropna()
            .distinct()
        )

    def single_value_or_null(column: str) -> Column:
        return when(count(column) == 1, F.max(column))

    old_balances = lookup_join(
        select_ids(old_providers, "old"),
        active_net_by_payee(receivables).withColumnRenamed("prpr_id", "old"),
        "old",
    )
    old_count = count("old")
    new_count = count("new")
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "dropped")
        .when(old_count + new_count == 2, "mapped")
    )
    return (
        old_balances.unionByName(
            select_ids(new_providers, "new"), allowMissingColumns=True
        )
        .groupBy("prpr_npi")
        .agg(
            old_count.alias("old_ids"),
            new_count.alias("new_ids"),
            change_type.otherwise("ambiguous").alias("change"),
            single_value_or_null("old").alias("old_prpr_id"),
            single_value_or_null("new").alias("new_prpr_id"),
            total("active_net").alias("active_net"),
        )
    )


def provider_id_totals(
    tables: Mapping[Table, DataFrame], providers: DataFrame
) -> DataFrame:
    """Compute migration control totals per table and provider id: row count, ``moved`` row count and amount."""
    projections = (
        tables[table].select(
            lit(table.name).alias("table_name"),
            label(id_column).alias("prpr_id"),
            "moved",
            (col(amount_column) if amount_column else zero_money()).alias("amount"),
        )
        for table, (id_column, amount_column) in PROVIDER_ID_USES.items()
    )
    totals = (
        reduce(DataFrame.union, projections)
        .groupBy("table_name", "prpr_id")
        .agg(
            count("*").alias("row_count"),
            count_if("moved").alias("moved_rows"),
            total("amount").alias("amount"),
        )
    )
    master_ids = providers.select("prpr_id", lit(True).alias("in_master")).distinct()
    return lookup_join(totals, master_ids, "prpr_id").fillna(False, "in_master")


def ambiguous_npis(providers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Find NPIs that can never match because several master rows share them, and count the claims referencing them."""
    row_counts = providers.groupBy(
        _npi("prpr_npi"), "prpr_id", text_key("mctn_id").alias("tax_id")
    ).count()
    duplicate_npis = (
        row_counts.dropna(subset="prpr_npi")
        .groupBy("prpr_npi")
        .agg(
            F.sum("count").alias("master_rows"),
            array_join(sort_array(collect_set("prpr_id")), ",").alias("prpr_ids"),
            count_distinct("tax_id").alias("tax_ids"),
        )
        .filter("master_rows > 1")
    )
    claim_providers = submissions.select("submission_id", inline("providers"))
    claim_providers = claim_providers.select(
        "submission_id", _npi("clpr_npi"), normalize_code("clpr_type").alias("role")
    )
    roles = {"billing_claims": Role.BILLING, "servicing_claims": Role.SERVICING}
    claim_counts = (
        lookup_join(
            claim_providers, duplicate_npis.select("prpr_npi"), "prpr_npi", "left_semi"
        )
        .distinct()
        .groupBy("prpr_npi")
        .agg(
            *(count_if(col("role") == role).alias(name) for name, role in roles.items())
        )
    )
    return duplicate_npis.join(claim_counts, "prpr_npi", "left").fillna(0, list(roles))


def member_match_suggestions(submissions: DataFrame, members: DataFrame) -> DataFrame:
    """Suggest the closest member for each unmatched patient: same birth date and a name within edit distance 2."""
    member_names = (
        normalize_member_names(members)
        .select("meme_id", *PERSON_KEY)
        .dropna()
        .distinct()
    )
    patient_names = normalize_patient_names(submissions).dropna(subset=PERSON_KEY)
    unmatched = checkpoint(
        lookup_join(
            patient_names,
            member_names.select(*PERSON_KEY).distinct(),
            PERSON_KEY,
            "left_anti",
        )
    )

    # Pre-aggregate members by name and birth date. Members with multiple names stay separate to avoid double counting.
    members_with_aliases = (
        member_names.groupBy("meme_id")
        .agg((count("*") > 1).alias("aliased"))
        .filter("aliased")
    )
    member_counts = (
        lookup_join(member_names, members_with_aliases, "meme_id")
        .groupBy(*PERSON_KEY, when(col("aliased"), col("meme_id")).alias("apart"))
        .agg(F.min("meme_id").alias("meme_id"), count("*").alias("members"))
        .withColumnsRenamed({"first": "member_first", "last": "member_last"})
    )
    fuzzy_matches = fuzzy_match_names(unmatched, member_names)
    best_matches = (
        lookup_join(
            fuzzy_matches,
            member_counts,
            ["birth_dt", "member_first", "member_last"],
            "inner",
        )
        .select(*PERSON_KEY, "distance", "meme_id", "members")
        .distinct()
        .groupBy(*PERSON_KEY, "distance")
        .agg(F.min("meme_id").alias("meme_id"), F.sum("members").alias("tied_members"))
        .groupBy(*PERSON_KEY)
        .agg(
            *(
                min_by(name, "distance").alias(name)
                for name in ("meme_id", "distance", "tied_members")
            )
        )
    )
    return lookup_join(unmatched, best_matches, PERSON_KEY, "inner").select(
        "submission_id", "meme_id", "distance", "tied_members"
    )


def member_duplicate_clusters(members: DataFrame) -> DataFrame:
    """Cluster potential duplicate members that share a birth date, a first name, and either a last name or a phone."""
    edges = _build_match_edges(
        members,
        "meme_id",
        ["last_name", "meme_phone"],
        col("birth_dt"),
        text_key("first_name"),
    )
    return _assign_groups(
        members.select("meme_id").distinct(),
        edges,
        "cluster_id",
        count("*").alias("cluster_size"),
    )


def provider_affiliation_groups(
    providers: DataFrame, receivables: DataFrame
) -> DataFrame:
    """Group providers connected by shared NPIs or tax ids, with active balances per provider and per group."""
    balances = (
        providers.select("prpr_id")
        .distinct()
        .join(active_net_by_payee(receivables), "prpr_id", "left")
    )
    groups = _assign_groups(
        balances.withColumn("active_net", coalesce_amount("active_net")),
        _build_match_edges(providers, "prpr_id", ["prpr_npi", "mctn_id"]),
        "group_id",
        count("*").alias("group_size"),
        total("active_net").alias("group_active_net"),
    )
    return groups.select(
        "prpr_id", "group_id", "group_size", "active_net", "group_active_net"
    )


def _npi(column: str) -> Column:
    return null_if_empty(normalize_code(column)).alias("prpr_npi")


def _build_match_edges(
    master: DataFrame, id_column: str, match_any: list[str], *match_all: Column
) -> DataFrame:
    """Build (id, match key) edges for connected components.

    Rows share a key if they match on any text column in ``match_any`` and on all of ``match_all``. Nulls never match.
    """
    key_parts = master.select(
        col(id_column).alias("id"),
        *(column.alias(f"also_{index}") for index, column in enumerate(match_all)),
        posexplode(array(*map(text_key, match_any))),
    ).dropna()
    return key_parts.select("id", struct(*key_parts.drop("id").columns).alias("tie"))


def _assign_groups(
    entities: DataFrame, edges: DataFrame, group_column: str, *aggregations: Column
) -> DataFrame:
    """Add to each entity its connected component's lowest id and ``aggregations``. The first column must be the id."""
    id_column = entities.columns[0]
    components = connected_components_by_key(edges).toDF(id_column, group_column)
    labeled_entities = entities.join(components, id_column, "left").withColumn(
        group_column, coalesce(group_column, id_column)
    )
    return lookup_join(
        labeled_entities,
        labeled_entities.groupBy(group_column).agg(*aggregations),
        group_column,
        "inner",
    )
