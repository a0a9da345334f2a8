"""Find a member's stays that overlap across providers, and the longest overlap for each, without a pairwise self-join.

Overlaps are counted from running totals of admissions and discharges. To find the longest, a member's admission days
are recursively bisected. Two stays with different admission days fall in sibling halves at exactly one level, which
determines the later start. The overlap length then depends only on the end days, so a sweep in that order finds the
best match. Each span is processed once per level, and window sizes are bounded by the date range, not the claim count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    asc,
    col,
    collect_list,
    concat,
    dense_rank,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    length,
    row_number,
    struct,
    transform,
    when,
)

from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import checkpoint

_SPAN_KEY = ["meme_id", "low", "high"]


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return overlapping stays with their overlap count, ``most_shared_days`` and the lowest id with that overlap.

    Requires non-null ``clcl_id``, ``meme_id``, ``prpr_id`` and the day numbers ``low`` and ``high``.
    """
    multi_provider_members = (
        stays.groupBy("meme_id")
        .agg((F.min("prpr_id") != F.max("prpr_id")).alias("moves"))
        .filter("moves")
    )
    stays = checkpoint(
        lookup_join(stays, multi_provider_members, "meme_id", "left_semi")
    )
    counts = _with_overlap_count(
        _with_overlap_count(stays, stays, ["meme_id"], "all"),
        stays,
        ["meme_id", "prpr_id"],
        "own",
    )

    def rank_candidate(candidate: Column) -> Column:
        overlap_days = (
            least("high", candidate["high"]) - greatest("low", candidate["low"]) + 1
        )
        sort_key = struct(
            (-overlap_days).alias("fewer_days"), candidate["clcl_id"].alias("clcl_id")
        )
        return when(candidate["prpr_id"] != col("prpr_id"), sort_key)

    return (
        lookup_join(
            counts.filter(col("all") > col("own")),
            _overlap_candidates(stays),
            _SPAN_KEY,
            "inner",
        )
        .withColumn("best", array_min(transform("shortlist", rank_candidate)))
        .select(
            "clcl_id",
            "meme_id",
            "prpr_id",
            (col("all") - col("own")).alias("overlapping_claims"),
            (-col("best.fewer_days")).alias("most_shared_days"),
            col("best.clcl_id").alias("other_clcl_id"),
        )
    )


def _with_overlap_count(
    df: DataFrame, stays: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Add each row's overlap count within its group: stays started by ``high`` minus stays ended before ``low``."""
    events = stays.select(
        *keys, expr("stack(2, low, 1, 0, high, 0, 1) AS (day, begins, ends)")
    )
    daily = events.groupBy(*keys, "day").agg(
        F.sum("begins").alias("begins"), F.sum("ends").alias("ends")
    )
    window = Window.partitionBy(*keys).orderBy("day")
    started = daily.select(
        *keys, col("day").alias("high"), F.sum("begins").over(window).alias("begun")
    )
    ended = daily.select(
        *keys,
        col("day").alias("low"),
        (F.sum("ends").over(window) - col("ends")).alias("over")
    )
    df = lookup_join(
        lookup_join(df, started, [*keys, "high"], "inner"),
        ended,
        [*keys, "low"],
        "inner",
    )
    return df.withColumn(output_col, col("begun") - col("over")).drop("begun", "over")


def _overlap_candidates(stays: DataFrame) -> DataFrame:
    """Build a candidate list per span that contains its longest overlap regardless of which provider is excluded."""
    span_rank = row_number().over(Window.partitionBy(*_SPAN_KEY).orderBy("clcl_id"))
    admission_rank = dense_rank().over(Window.partitionBy("meme_id").orderBy("low")) - 1
    top_stays = (
        stays.groupBy(*_SPAN_KEY, "prpr_id")
        .agg(F.min("clcl_id").alias("clcl_id"))
        .withColumn("place", span_rank)
        .filter("place <= 2")
        .withColumn("admission", admission_rank)
        .withColumn(
            "levels",
            length(F.bin(F.max("admission").over(Window.partitionBy("meme_id")))),
        )
    )
    # A stay is a candidate in its own half and a probe (``asks``) in the sibling half. Level -1 covers same-day starts.
    own_half = expr("shiftright(admission, greatest(level, 0))")
    half = when(expr("asks AND level >= 0"), own_half.bitwiseXOR(1)).otherwise(own_half)
    exploded = (
        top_stays.withColumn("level", explode(expr("sequence(-1, levels - 1)")))
        .withColumn(
            "asks", explode(expr("if(place = 1, array(false, true), array(false))"))
        )
        .withColumn("half", half)
    )
    # The overlap starts on the candidate's first day if it is in the later half, otherwise on the probe's.
    start_cost = expr("if(half % 2 = 1, low, 0)")
    exploded = _with_running_top_two(exploded, desc("high"), start_cost, "outlasting")
    exploded = _with_running_top_two(
        exploded, asc("high"), start_cost - col("high"), "leaving"
    )
    candidates = flatten(collect_list(array_compact(concat("outlasting", "leaving"))))
    return (
        exploded.filter("asks").groupBy(*_SPAN_KEY).agg(candidates.alias("shortlist"))
    )


def _with_running_top_two(
    df: DataFrame, order: Column, cost: Column, output_col: str
) -> DataFrame:
    """Add the candidate with the lowest ``cost`` so far in ``order``, and the best one from a different provider.

    The runner-up is the best of all candidates that have lost a comparison to one from another provider.
    """
    window = Window.partitionBy("meme_id", "level", "half").orderBy(
        order, "asks", "clcl_id"
    )
    preceding_window, running_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    candidate = when(
        ~col("asks"), struct(cost.alias("loss"), "clcl_id", "prpr_id", "low", "high")
    )
    runner_up = when(
        candidate["prpr_id"] != col("leader.prpr_id"), greatest(candidate, "leader")
    )
    return (
        df.withColumn("leader", F.min(candidate).over(preceding_window))
        .withColumn(output_col, array("leader", F.min(runner_up).over(running_window)))
        .drop("leader")
    )
