"""Incremental secret scanning across all file versions, deduplicated by content hash.

A blob is a text identified by its SHA-256. The ledger is an append-only Parquet table that records the rule versions
each blob has been scanned with and the match offsets; it never stores the secrets themselves. A run scans only the
(blob, rule version) pairs missing from the ledger. Ledger rows are self-contained and duplicates are harmless, so an
interrupted run is safe to retry. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    first,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from claimloom.llm.documents import join_results, text_or_empty
from claimloom.sources.files import FileSystem
from claimloom.sources.scratch import materialize_with_metric, passing_scratch

_LEDGER_SCHEMA = "blob_id string, rule_versions array<string>, findings array<struct<rule_version string, start int, end int>>"
_SECRETS_SCHEMA = "array<struct<kind string, start int, end int>>"


class Rule(NamedTuple):
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Matches whose capture group ``secret_group`` is shorter than
    ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A version ID derived from every field, so that changing a rule reapplies it to all blobs."""
        return (
            f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of common credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_for_secrets(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update the ledger and add ``blob_id`` and ``secrets`` to every row of ``file_versions``.

    Only ``text`` is required; paths, revisions or IDs may be null or duplicated and are passed through. ``secrets``
    lists the ``kind``, ``start`` and exclusive ``end`` of each full match in code points, ordered by start and then by
    position in ``rules``. It is empty, never null, for a clean, empty or null text.
    """
    update_ledger(file_versions, ledger_path, rules)
    rule_rank = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kinds = lit([rule.kind for rule in rules])
    sorted_matches = sort_array(
        collect_set(struct("start", rule_rank.alias("rank"), "end"))
    )
    secrets = transform(
        sorted_matches,
        lambda match: struct(
            element_at(kinds, match["rank"]), match["start"], match["end"]
        ),
    )
    findings = (
        read_ledger(file_versions.sparkSession, ledger_path)
        .select("blob_id", inline("findings"))
        .filter(rule_rank > 0)
        .groupBy("blob_id")
        .agg(secrets.cast(_SECRETS_SCHEMA).alias("secrets"))
    )
    return join_results(
        file_versions.withColumn("blob_id", _blob_id()),
        {"blob_id": col("blob_id")},
        findings,
        lambda result: {
            "secrets": coalesce(result["secrets"], array().cast(_SECRETS_SCHEMA))
        },
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    FileSystem(spark).create_folder(path)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(path)


def update_ledger(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger, append the results, and return the pair count."""
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("A scan needs at least one rule, and each only once")
    spark = file_versions.sparkSession
    blobs = file_versions.select(
        _blob_id().alias("blob_id"), text_or_empty().alias("text")
    )
    missing_rule_versions = array_except(
        lit([rule.version for rule in rules]), flatten(collect_set("rule_versions"))
    )
    pending = (
        blobs.select("blob_id")
        .distinct()
        .join(read_ledger(spark, ledger_path), "blob_id", "left")
        .groupBy("blob_id")
        .agg(missing_rule_versions.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )
    with passing_scratch(spark):
        pending, pair_count = materialize_with_metric(
            pending, F.sum(size("rule_versions"))
        )
        if pair_count:
            # If few blobs are pending, Spark pushes the semi join below the aggregate and shuffles only their text.
            texts = (
                blobs.groupBy("blob_id")
                .agg(first("text").alias("text"))
                .join(pending, "blob_id", "left_semi")
            )
            _scan(texts.join(pending, "blob_id"), rules).write.mode("append").parquet(
                ledger_path
            )
    return pair_count or 0


def _blob_id() -> Column:
    return sha2(text_or_empty(), 256)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one ledger row per blob. Match end offsets are the cumulative sum of gap and match lengths."""
    matches = flatten(array_compact(array(*map(_match_rule, rules))))
    cumulative_window = (
        Window.partitionBy("blob_id", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = struct("rule_version", expr("end - length").alias("start"), "end")
    return (
        blobs.select("blob_id", "rule_versions", inline_outer(matches))
        .withColumn(
            "end", F.sum(expr("gap + length")).over(cumulative_window).cast("int")
        )
        .groupBy("blob_id", "rule_versions")
        .agg(collect_list(when(col("passes"), finding)).alias("findings"))
    )


def _match_rule(rule: Rule) -> Column:
    """Return the length of each match and its preceding gap, or null if none match or the rule was already applied."""
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
        split("text", pattern).alias("gap"),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["secret"]) >= rule.min_length).alias("passes"),
        )

    should_extract = array_contains("rule_versions", rule.version) & regexp_like(
        "text", pattern
    )
    return when(should_extract, transform(matches, build_match_struct))
