"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

A document is split only if it exceeds the largest capacity. Pieces are sorted by length and assigned to shards
round-robin, so every shard has a bounded size and the same length distribution. Each shard is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from claimloom.llm.documents import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    alias_columns,
)
from claimloom.llm.jobs import ship_library
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import number_rows, add_tiebreaker
from claimloom.sources.scratch import materialize

CAPACITIES = (512, 1024, 2048, 4096, 8192)
SHARD_PIECES = 20_000
_PLACEMENT_COLUMNS = ["sequence_id", "capacity", "position"]


def training_cost(capacity: int) -> float:
    """Return the cost of a sequence in tokens: fixed overhead, plus its length, plus a quadratic attention term."""
    return 64 + capacity + capacity**2 / 65_536


def pack_documents(
    docs: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    cost_fn: Callable[[int], float] = training_cost,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Build a packing plan from ``doc_id`` and ``n_tokens``. Other columns are ignored.

    Returns one row per piece: ``n_tokens`` tokens of document ``doc_id``, starting at ``first_token``, are placed at
    ``position`` in sequence ``sequence_id``, which is ``capacity`` tokens long. Every input row is packed, including
    duplicates and rows with a null id. A zero or null token count gives a zero-length piece with no sequence. Ties
    are broken by id, so the plan does not depend on how the input is partitioned.
    """
    total = greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    return _build_packing_plan(
        docs.select(col("doc_id").cast("long").alias("doc_id"), total),
        capacities,
        cost_fn,
        shard_pieces,
    )


def pack_sequences(
    docs: DataFrame,
    pad_id: int,
    capacities: Sequence[int] = CAPACITIES,
    cost_fn: Callable[[int], float] = training_cost,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Build packed token sequences from ``doc_id`` and ``token_ids``. Other columns are ignored.

    Returns one row per ``sequence_id``: its ``token_ids``, padded to ``capacity`` with ``pad_id``, and its ordered
    ``pieces``, each with ``position``, ``doc_id``, ``first_token`` and ``n_tokens`` as in ``pack_documents``.
    Duplicate rows and rows with a null id are all packed. Rows with null or empty ``token_ids`` are skipped.
    """
    key = document_key() | {"variant": xxhash64("token_ids")}
    with_lengths = docs.select(
        *alias_columns(key),
        "token_ids",
        F.size("token_ids").cast("long").alias("total"),
    )
    encoded = materialize(with_lengths.filter("total > 0"))
    plan = _build_packing_plan(
        encoded.drop("token_ids"), capacities, cost_fn, shard_pieces
    )

    def slice_tokens(offset: Column) -> Column:
        tokens = F.slice("token_ids", offset.cast("int") + 1, max(capacities))
        return struct(offset.alias("first_token"), tokens.alias("tokens"))

    piece_tokens = encoded.dropDuplicates(DOCUMENT_KEY).select(
        *DOCUMENT_KEY, inline(transform(_piece_offsets(max(capacities)), slice_tokens))
    )
    piece_struct = struct(
        "position",
        document_id(col("doc")).alias("doc_id"),
        "first_token",
        "n_tokens",
        "tokens",
    )
    padding = array_repeat(lit(pad_id), expr("int(capacity - load)"))
    return (
        lookup_join(plan, piece_tokens, [*DOCUMENT_KEY, "first_token"], "inner")
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list(piece_struct)).alias("pieces"),
            F.sum("n_tokens").alias("load"),
        )
        .select(
            "sequence_id",
            "capacity",
            concat(flatten("pieces.tokens"), padding).alias("token_ids"),
            transform("pieces", lambda piece: piece.dropFields("tokens")).alias(
                "pieces"
            ),
        )
    )


def _piece_offsets(max_capacity: int) -> Column:
    return expr(f"sequence(0L, greatest(total - 1, 0), {max_capacity}L)")


def _build_packing_plan(
    lengths: DataFrame,
    capacities: Sequence[int],
    cost_fn: Callable[[int], float],
    shard_pieces: int,
) -> DataFrame:
    """Split documents of ``total`` tokens into pieces and assign the pieces to sequences.

    All other columns must be longs. They identify the document and break ties.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError(
            "Packing needs at least one capacity, and all must be positive"
        )
    ship_library(lengths.sparkSession)
    costs = {capacity: cost_fn(capacity) for capacity in sorted(capacities)}
    max_capacity = max(capacities)
    pieces = (
        add_tiebreaker(lengths, "copy")
        .withColumn("first_token", explode(_piece_offsets(max_capacity)))
        .withColumn("n_tokens", least(expr("total - first_token"), lit(max_capacity)))
        .drop("total")
    )
    sort_keys = [
        desc("n_tokens"),
        *lengths.drop("total").columns,
        "first_token",
        "copy",
    ]
    pieces, num_pieces = number_rows(pieces, sort_keys, "rank", after=-1)
    shards = max(1, math.ceil(num_pieces / shard_pieces))
    sharded = pieces.drop("copy").repartitionById(
        shards, (col("rank") % shards).cast("int")
    )
    schema = ", ".join(
        f"{name} long" for name in [*sharded.drop("rank").columns, *_PLACEMENT_COLUMNS]
    )
    return sharded.mapInArrow(partial(_pack_shard, costs, shards), schema)


def _pack_shard(
    costs: dict[int, float], shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    pieces = pa.concat_batches(batches).sort_by("rank")
    lengths = pieces["n_tokens"].to_numpy()
    is_empty = lengths == 0
    placements = np.zeros((len(lengths), 3), np.int64)
    placements[~is_empty] = np.reshape(
        best_fit(lengths[~is_empty].tolist(), costs), (-1, 3)
    )
    placements[:, 0] = placements[:, 0] * shards + pieces["rank"][0].as_py() % shards
    plan = pieces.drop_columns("rank")
    for name, values in zip(_PLACEMENT_COLUMNS, placements.T):
        plan = plan.append_column(name, pa.array(values, mask=is_empty))
    yield plan


def best_fit(lengths: list[int], costs: dict[int, float]) -> list[tuple[int, int, int]]:
    """Return ``(bin_id, capacity, position)`` for each of ``lengths``, which must be sorted in descending order.

    Each piece goes into the open bin, of any capacity, where it leaves the least free space. If it fits in none, a new
    bin is opened at the capacity with the lowest cost per token that the remaining pieces can fill. Finally, each bin
    is resized to the cheapest capacity that holds its contents.
    """
    open_bins, loads, placements, remaining_tokens = [], [], [], sum(lengths)
    for length in lengths:
        best_index = bisect_left(open_bins, (length, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )[1]
            bin_id = len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [
        min((cost, size) for size, cost in costs.items() if size >= load)[1]
        for load in loads
    ]
    return [(bin_id, capacities[bin_id], position) for bin_id, position in placements]
