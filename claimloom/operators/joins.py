"""Join helpers that handle skewed keys and limit shuffling when joining a batch to a large history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from claimloom.functions.columns import is_true

# Skip the Bloom filter for up to this many keys, since Spark can broadcast them directly.
FEW_KEYS = 20_000
# The Bloom filter uses one 64-bit word per four keys, up to this cap. Beyond it, the false positive rate rises.
MAX_FILTER_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup``, which has few rows per key. Null keys never match.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. That excludes two common plans: joining to an aggregate on the
    same key, and aggregating on it after the join. Prefixing the join key with its hash forces dedicated shuffles, so
    the join can always be split, and lets it sort numbers instead of ids with a common prefix. Spark still broadcasts
    ``lookup`` if it is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if mismatched_keys := [
        name for name in keys if row_types[name] != lookup_types[name]
    ]:
        raise TypeError(
            f"The keys {mismatched_keys} must have the same type on both sides, or their hashes differ"
        )
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.select(
        *(row_types if how in ("left_semi", "left_anti") else row_types | lookup_types)
    )


def upsert_rows(
    existing: DataFrame, changed: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``changed`` into ``existing``, replacing rows that match on ``key``."""
    return changed.unionByName(
        existing.join(changed.select(*key), list(key), "left_anti")
    )


def semi_join_batch(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``history`` whose key occurs in ``batch``.

    In an anti or outer join, Spark cannot broadcast the batch and would shuffle all of history. This semi join lets it
    broadcast a small batch; for a larger one, the downstream join reuses the shuffle.
    """
    return history.join(batch.select(*key), list(key), "left_semi")


def prefilter_by_batch(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` rows whose key occurs in ``batch``, without shuffling history.

    Use it before an inner join to a batch that may be too large to broadcast.
    """
    flagged = _flag_bloom_candidates(history, batch, key)
    return (
        history if flagged is None else flagged.filter("_candidate").drop("_candidate")
    )


def anti_join_batch(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``history`` whose key is not in ``batch``. Most are not shuffled, even for a large batch."""
    flagged = _flag_bloom_candidates(history, batch, key)
    if flagged is None:
        return history.join(batch.select(*key), list(key), "left_anti").select(
            *history.columns
        )
    # Use an outer join because the optimizer would push an anti join below the filter.
    batch_keys = batch.select(*key).distinct().withColumn("_named", lit(True))
    unmatched = (
        lookup_join(flagged.filter("_candidate"), batch_keys, key)
        .filter("_named IS NULL")
        .drop("_named")
    )
    return flagged.filter("NOT _candidate").unionByName(unmatched).drop("_candidate")


def _flag_bloom_candidates(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Add a ``_candidate`` flag using a Bloom filter of the batch's keys. There are no false negatives.

    Returns None if the batch is small, or if its key types differ from history's and would hash differently. The batch
    is read more than once, so it should be materialized.
    """
    keys = batch.select(*key)
    if (
        keys.dtypes != history.select(*key).dtypes
        or (key_count := keys.count()) <= FEW_KEYS
    ):
        return None
    key_hash = xxhash64(*key)
    word_index = pmod(
        shiftright(key_hash, 18), lit(min(key_count // 4 + 1, MAX_FILTER_WORDS))
    )
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = history.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return probed.select(
        *history.columns,
        is_true(col("_bits").bitwiseAND(mask) == mask).alias("_candidate"),
    )
