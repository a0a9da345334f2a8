"""Collocation mining: find phrases whose words co-occur far more often than their individual frequencies predict."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
)

from claimloom.llm.phrases import frequent_phrases
from claimloom.operators.joins import lookup_join

SCORE_SCALE = 1_000_000
# Each top-k pass reduces buckets of about k * _TOP_K_FAN_IN rows to their best k.
_TOP_K_FAN_IN = 256


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    **mining_options,
) -> DataFrame:
    """Return the ``top_k`` collocations per language with 2 to ``max_words`` words and at least ``min_count`` occurrences.

    See ``frequent_phrases`` for the definition of a phrase, edge cases and the other options, and ``rank_collocations``
    for the output. A language with no qualifying phrase produces no rows.
    """
    return rank_collocations(
        frequent_phrases(docs, max_words, min_count, **mining_options),
        top_k,
        covered_percent,
    )


def rank_collocations(
    phrases: DataFrame, top_k: int = 2000, covered_percent: int = 50
) -> DataFrame:
    """Score and rank the output of ``frequent_phrases``. The input is read several times.

    A phrase with count ``a`` is split into two parts with counts ``l`` and ``r``. Its ``score`` is the minimum of the
    exact ``floor(SCORE_SCALE * a * a / (l * r))`` over all splits, with ties going to the first split. A phrase is
    dropped if a single longer phrase accounts for at least ``covered_percent`` of its occurrences. ``rank`` starts at 1
    within each ``lang``, ordered by score descending, then count descending, then the phrase's bytes.
    """
    multiword_phrases = phrases.withColumn("words", split("phrase", " ")).filter(
        "size(words) > 1"
    )
    splits = multiword_phrases.withColumn(
        "cut", explode(expr("sequence(1, size(words) - 1)"))
    ).selectExpr(
        *("lang", "phrase", "count AS a", "n", "cut"),
        "array_join(slice(words, 1, cut), ' ') AS head",
        "array_join(slice(words, cut + 1, size(words)), ' ') AS tail",
    )
    # A subphrase is at least as frequent as any phrase that contains it, so these inner joins always match.
    scored = splits
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        counts = phrases.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        scored = lookup_join(scored, counts, ["lang", part_col], "inner")
    a, left, right = (f"cast({count_col} AS decimal(19, 0))" for count_col in "alr")
    weakest_split = F.min(
        struct(
            expr(f"{a} * {a} * {SCORE_SCALE} div ({left} * {right}) AS score"),
            "cut",
            "l",
            "r",
        )
    )
    scored = (
        scored.groupBy("lang", "phrase", "a", "n")
        .agg(weakest_split.alias("weakest"))
        .select("*", "weakest.*")
    )

    # For the same reason, checking prefixes and suffixes is enough to find the most frequent containing phrase.
    coverage = splits.select(
        "lang", explode(array("head", "tail")).alias("phrase"), "a"
    )
    coverage = coverage.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    is_standalone = f"covered IS NULL OR 100 * covered < {covered_percent} * a"
    candidates = scored.join(coverage, ["lang", "phrase"], "left").filter(is_standalone)
    return _top_k_per_language(candidates, top_k, phrases.count()).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _top_k_per_language(scored: DataFrame, top_k: int, max_rows: int) -> DataFrame:
    """Select the top k rows per language over progressively fewer hash buckets, bounding the rows each task ranks."""
    num_buckets = max(max_rows // (max(top_k, 1) * _TOP_K_FAN_IN), 1)
    bucket = pmod(xxhash64("phrase"), lit(num_buckets))
    window = Window.partitionBy("lang", bucket).orderBy(
        desc("score"), desc("a"), "phrase"
    )
    ranked = scored.withColumn("rank", row_number().over(window).cast("long")).filter(
        col("rank") <= top_k
    )
    return (
        ranked
        if num_buckets == 1
        else _top_k_per_language(ranked, top_k, num_buckets * top_k)
    )
