"""Build the member and provider master tables from parsed feed rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from claimloom.functions.dates import parse_birth_date, parse_iso_date
from claimloom.functions.identifiers import placeholder_phone, provider_id
from claimloom.functions.text import cut
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import number_rows
from claimloom.sources import feeds
from claimloom.sources.tables import MEMBERS, PROVIDERS, WARNINGS

# Generated ids start at base + 1.
MEMBER_ID_BASE = 50_000
PROVIDER_NUMBER_BASE = 100
# A provider's termination date is the day they reach this age.
RETIREMENT_AGE = 65

_DEMOGRAPHIC_COLUMNS = ("first_name", "last_name", "mid_init", "birth_dt")


def build_member_master(roster: DataFrame) -> DataFrame:
    """Create one member per roster row, including duplicates, with member ids assigned in roster id order."""
    members = number_rows(
        _to_member_rows(roster),
        ["meme_ck", "file_id", "line_no"],
        "meme_id",
        MEMBER_ID_BASE,
    ).rows
    return members.withColumn("meme_phone", placeholder_phone("meme_id")).select(
        *MEMBERS.columns
    )


def merge_members(members: DataFrame, roster: DataFrame) -> DataFrame:
    """Upsert a roster into the member master, adding an ``action`` per row. Members are never renumbered or deleted."""
    incoming = feeds.get_latest_rows(_to_member_rows(roster), "meme_ck")
    demographics = struct(*_DEMOGRAPHIC_COLUMNS)

    latest = coalesce("delivered", demographics)
    action = when(latest.eqNullSafe(demographics), "unchanged").otherwise("updated")
    existing = lookup_join(
        members, incoming.select("meme_ck", demographics.alias("delivered")), "meme_ck"
    ).withColumns(
        {"action": action, **{name: latest[name] for name in _DEMOGRAPHIC_COLUMNS}}
    )

    max_id = members.agg(coalesce(F.max("meme_id"), lit(MEMBER_ID_BASE))).first()[0]
    new_members = incoming.join(
        members.select("meme_ck").distinct(), "meme_ck", "left_anti"
    )
    inserted = number_rows(
        new_members, ["meme_ck"], "meme_id", max_id
    ).rows.withColumns(
        {"meme_phone": placeholder_phone("meme_id"), "action": lit("inserted")}
    )
    return existing.drop("delivered").unionByName(inserted)


def build_provider_master(feed_lines: DataFrame, run_time: datetime) -> DataFrame:
    """Build the initial provider master. Null name parts are left empty, and the tax id uses the state's GUID."""
    month_stamp = _month_stamp(run_time)
    name = concat_ws("", "first_name", lit(" "), "last_name")
    tax_id = concat(cut("state_code", 2), lit(month_stamp), cut(upper("state_guid"), 4))
    return _provider_rows(feed_lines, month_stamp, name, tax_id)


def refresh_provider_master(feed_lines: DataFrame, run_time: datetime) -> DataFrame:
    """Rebuild the provider master. A null name part makes the name null, and the tax id uses the employee's GUID."""
    month_stamp = _month_stamp(run_time)
    name = concat("first_name", lit(" "), "last_name")
    tax_id = concat_ws("", "state_code", lit(month_stamp), cut(upper("rowguid"), 4))
    return _provider_rows(feed_lines, month_stamp, name, tax_id)


def merge_warnings(existing: DataFrame, notices: DataFrame) -> DataFrame:
    """Merge warnings into one row per provider and code, with source row counts in ``stored_entries`` and ``notices``.

    Dates come from the row with the latest effective date, then the latest termination date. A null (open-ended)
    termination date counts as the latest.
    """
    entries = existing.withColumn("new", lit(False)).unionByName(
        notices.withColumn("new", lit(True))
    )
    latest = F.max(struct("prwm_eff_dt", isnull("prwm_term_dt"), "prwm_term_dt"))
    return (
        entries.dropna(subset=list(WARNINGS.key))
        .groupBy(*WARNINGS.key)
        .agg(
            *(latest[name].alias(name) for name in ("prwm_eff_dt", "prwm_term_dt")),
            count_if(~col("new")).alias("stored_entries"),
            count_if("new").alias("notices"),
        )
    )


def provider_id_moves(crosswalk: DataFrame) -> DataFrame:
    """Return old-to-new id pairs from the ``mapped`` crosswalk rows, excluding ambiguous and unchanged ids."""
    mapped = crosswalk.filter(col("change") == "mapped").groupBy("old_prpr_id")
    unambiguous_id = when(
        F.min("new_prpr_id") == F.max("new_prpr_id"), F.min("new_prpr_id")
    )
    return mapped.agg(unambiguous_id.alias("new_prpr_id")).filter(
        "new_prpr_id != old_prpr_id"
    )


def remap_provider_ids(df: DataFrame, id_col: str, id_mapping: DataFrame) -> DataFrame:
    """Replace the provider ids in ``id_col`` using ``id_mapping``, and flag remapped rows as ``moved``."""
    joined = lookup_join(
        df, id_mapping.select(col("old_prpr_id").alias(id_col), "new_prpr_id"), id_col
    )
    updates = {
        id_col: coalesce("new_prpr_id", id_col),
        "moved": isnotnull("new_prpr_id"),
    }
    return joined.withColumns(updates).drop("new_prpr_id")


def _to_member_rows(roster: DataFrame) -> DataFrame:
    return roster.select(
        "file_id",
        "line_no",
        col("id").alias("meme_ck"),
        "first_name",
        "last_name",
        cut("midinit", 1).alias("mid_init"),
        parse_birth_date("dob").alias("birth_dt"),
    )


def _month_stamp(run_time: datetime) -> str:
    return f"{run_time:%m%y}"


def _provider_rows(
    feed_lines: DataFrame, month_stamp: str, name: Column, tax_id: Column
) -> DataFrame:
    """Inner join the five extracts into one provider row per employee and address."""

    def get_latest(feed: feeds.Feed, key: str) -> DataFrame:
        return feeds.get_latest_rows(feeds.parse_valid_rows(feed_lines, feed), key)

    employees = get_latest(feeds.EMPLOYEE, "entity_id").join(
        get_latest(feeds.CONTACT, "entity_id"), "entity_id"
    )
    states = get_latest(feeds.STATE, "state_id").withColumnRenamed(
        "rowguid", "state_guid"
    )
    addresses = lookup_join(
        get_latest(feeds.ADDRESS, "address_id"), states, "state_id", "inner"
    )
    practices = (
        feeds.parse_valid_rows(feed_lines, feeds.ENTITY_ADDRESS)
        .select("entity_id", "address_id")
        .distinct()
    )
    practices = lookup_join(
        lookup_join(practices, employees, "entity_id", "inner"),
        addresses,
        "address_id",
        "inner",
    )

    return number_rows(
        practices, ["entity_id", "address_id"], "number", PROVIDER_NUMBER_BASE
    ).rows.select(
        provider_id(month_stamp, "number").alias("prpr_id"),
        name.alias("prpr_name"),
        col("national_id").alias("prpr_npi"),
        tax_id.alias("mctn_id"),
        col("line1").alias("prpr_add1"),
        col("line2").alias("prpr_add2"),
        col("city").alias("prpr_city"),
        col("state_code").alias("prpr_state"),
        col("country_code").alias("prpr_cntry"),
        add_months(parse_iso_date("birth_date"), 12 * RETIREMENT_AGE).alias(
            "prpr_term_dt"
        ),
        array().cast(PROVIDERS.columns["warnings"]).alias("warnings"),
    )
