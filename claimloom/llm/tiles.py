"""Jaccard similarity self-join over size-banded tiles, using the bitmap filter of Sandes, Teodoro and Melo (2017).

Each set is a sorted array of 64-bit hashes. Similar sets have similar sizes, so a set is only compared with sets in
its own size band and the two adjacent bands. The sets of each neighbourhood and band are hash-partitioned into blocks
of bounded size, and a tile is a pair of blocks. Within a tile, each set gets a bitmap in which every element toggles
one bit. Each bit that differs between two bitmaps implies an element in the symmetric difference, which gives an upper
bound on the overlap. Exact intersections are computed only for the pairs that pass this filter.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from claimloom.llm.groups import connected_components
from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import materialize, materialize_with_metric

# Every set counts as at least this many elements towards block capacity, which bounds the number of sets per block.
_MIN_SET_WEIGHT = 256
# The first pass pairs the blocks of a band along the edges of a tree with this many children per node.
_BRANCHING_FACTOR = 8


def size_band(min_percent: int) -> Column:
    """Return the band for a set's ``size``. Bands are slightly widened so rounding cannot separate similar sets."""
    return floor(log(100 / min_percent + 0.001, "size"))


def bitmap(elements: np.ndarray, max_set_size: int) -> np.ndarray:
    """Return a set's signature as a power-of-two number of 64-bit words, with at least ``2 * max_set_size`` bits."""
    bit_counts = np.zeros(max(64, 2 << max_set_size.bit_length()), np.uint8)
    np.add.at(bit_counts, elements & len(bit_counts) - 1, np.uint8(1))
    return np.packbits(bit_counts & 1).view(np.uint64)


def is_similar(shared, both_sizes, min_percent: int):
    """Check whether an overlap of ``shared`` meets the Jaccard threshold. Accepts scalars, arrays or columns."""
    return (100 + min_percent) * shared >= min_percent * both_sizes


def find_similar_pairs(
    sets: DataFrame, min_percent: int, block_capacity: int
) -> DataFrame:
    """Return each similar pair within a neighbourhood once, as ``high``, ``low`` and ``shared``.

    ``sets`` must have a unique numeric ID ``set``, a ``neighbourhood``, a ``size`` and binary ``elements``. Each block
    holds about ``block_capacity`` elements.
    """
    members = _with_size_bands(sets, min_percent)
    tiles = _group_by_tile(
        members, _count_blocks_per_cell(members, block_capacity), _all_block_ids
    )
    return tiles.applyInArrow(
        lambda table: _Tile(min_percent, table).links(),
        "high long, low long, shared long",
    )


def find_similarity_components(
    sets: DataFrame, min_percent: int, block_capacity: int
) -> DataFrame:
    """Return the components of the similarity graph, in the output format of ``connected_components``.

    A large cluster of near-duplicates has an edge for every pair, but far fewer edges are enough to connect it. The
    first pass therefore compares each block with only a few others, which is exhaustive if no band has more than one
    block. In other neighbourhoods, the largest component so far becomes the core, and a second pass processes all
    tiles except those entirely within the core.
    """

    def find_edges(tiles: GroupedData) -> DataFrame:
        return tiles.applyInArrow(
            lambda table: _Tile(min_percent, table).groups(), "high long, low long"
        )

    members = _with_size_bands(sets, min_percent)
    cells, num_split_cells = materialize_with_metric(
        _count_blocks_per_cell(members, block_capacity), count_if(col("blocks") > 1)
    )
    components = connected_components(
        find_edges(_group_by_tile(members, cells, _tree_neighbours))
    )
    if not num_split_cells:
        return components

    pending = lookup_join(
        members,
        cells.filter("blocks > 1").select("neighbourhood"),
        "neighbourhood",
        "left_semi",
    )
    labelled = pending.join(components.toDF("set", "root"), "set", "left").withColumn(
        "group", coalesce("root", "set")
    )
    sizes = labelled.groupBy("neighbourhood", "group").count()
    cores = materialize(
        sizes.groupBy("neighbourhood").agg(
            F.max(struct("count", "group"))["group"].alias("largest")
        )
    )
    members = lookup_join(labelled, cores, "neighbourhood", "inner").withColumn(
        "core", expr("group = largest")
    )
    remaining_edges = find_edges(
        _group_by_tile(
            members,
            materialize(_count_blocks_per_cell(members, block_capacity)),
            _all_block_ids,
        )
    )
    return connected_components(remaining_edges.union(components.filter("id > root")))


def _with_size_bands(sets: DataFrame, min_percent: int) -> DataFrame:
    return sets.withColumns(
        {"band": size_band(min_percent), "group": col("set"), "core": lit(False)}
    )


def _count_blocks_per_cell(members: DataFrame, block_capacity: int) -> DataFrame:
    """Compute the number of ``blocks`` per neighbourhood and band, separately for core and non-core sets."""
    required_blocks = ceil(
        F.sum(greatest("size", lit(_MIN_SET_WEIGHT))) / block_capacity
    )
    return members.groupBy("neighbourhood", "band", "core").agg(
        least(required_blocks, count("*")).alias("blocks")
    )


def _all_block_ids() -> Column:
    return expr("if(core AND cell.core, NULL, sequence(0, cell.blocks - 1))")


def _tree_neighbours() -> Column:
    children = f"filter(sequence({_BRANCHING_FACTOR} * block + 1, {_BRANCHING_FACTOR} * (block + 1)), child -> child < cell.blocks)"
    same_band_blocks = f"array_append({children}, (block - 1) div {_BRANCHING_FACTOR})"
    return expr(
        f"CASE WHEN band = cell.band THEN {same_band_blocks} WHEN block = 0 THEN array(0L) END"
    )


def _group_by_tile(
    members: DataFrame, cells: DataFrame, select_blocks: Callable[[], Column]
) -> GroupedData:
    """Replicate each set to the tiles that pair its ``block`` with the selected blocks of each nearby ``cell``."""
    cell = struct("band", "core", "blocks").alias("cell")
    exploded_cells = cells.select(
        "neighbourhood",
        cell,
        explode(expr("sequence(band - 1, band + 1)")).alias("band"),
    )
    nearby_cells = exploded_cells.groupBy("neighbourhood", "band").agg(
        collect_list("cell").alias("cells")
    )
    num_blocks = expr(
        "filter(cells, cell -> cell.band = band AND cell.core = core)[0].blocks"
    )
    block_key = struct("band", "core", "block")
    other_key = struct("cell.band", "cell.core", col("met").alias("block"))
    return (
        lookup_join(members, nearby_cells, ["neighbourhood", "band"], "inner")
        .repartition("set")
        .withColumn("block", pmod(xxhash64("set"), num_blocks))
        .withColumn("cell", explode("cells"))
        .withColumn("met", explode(select_blocks()))
        .select(
            struct(
                "neighbourhood",
                least(block_key, other_key),
                greatest(block_key, other_key),
            )
            .cast("string")
            .alias("tile"),
            (block_key <= other_key).alias("in_rows"),
            (block_key >= other_key).alias("in_columns"),
            "set",
            "group",
            "elements",
        )
        .groupBy("tile")
    )


class _Tile:
    """The sets of a row block and a column block to compare. A diagonal tile uses the same block for both."""

    def __init__(self, min_percent: int, members: pa.Table):
        self.is_similar = partial(is_similar, min_percent=min_percent)
        self.ids = members["set"].to_numpy()
        self.known_groups = members["group"].to_numpy()
        self.rows, self.columns = (
            np.flatnonzero(members[side].to_numpy())
            for side in ("in_rows", "in_columns")
        )
        self.sets = [
            np.frombuffer(elements, np.int64)
            for elements in members["elements"].to_pylist()
        ]
        self.sizes = np.array([len(elements) for elements in self.sets])
        max_set_size = int(self.sizes.max())
        self.bitmaps = np.stack(
            [bitmap(elements, max_set_size) for elements in self.sets]
        )

    def links(self) -> pa.Table:
        edges = [np.empty((3, 0), np.int64)]
        for probe, candidates in self._pairs():
            candidates = self._candidates(probe, candidates)
            overlap, is_match = self._intersect(probe, candidates)
            probe_id = self.ids[probe]
            match_ids = self.ids[candidates[is_match]]
            edges.append(
                [
                    np.maximum(probe_id, match_ids),
                    np.minimum(probe_id, match_ids),
                    overlap[is_match],
                ]
            )
        return pa.table(list(np.concatenate(edges, axis=1)), ["high", "low", "shared"])

    def groups(self) -> pa.Table:
        """Map each non-root set to the lowest ID in its component, skipping pairs already known to be connected."""
        labels = self.known_groups.copy()
        for probe, candidates in self._pairs():
            candidates = self._candidates(
                probe, candidates[labels[candidates] != labels[probe]]
            )
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 4
                matches = batch[self._intersect(probe, batch)[1]]
                if len(matches):
                    labels_to_merge = labels[[probe, *matches]]
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                    candidates = candidates[labels[candidates] != labels[probe]]
        non_root = self.ids != labels
        return pa.table({"high": self.ids[non_root], "low": labels[non_root]})

    def _pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        on_diagonal = len(self.rows) + len(self.columns) > len(self.sets)
        for probe in self.rows:
            yield probe, self.columns[probe + 1 :] if on_diagonal else self.columns

    def _candidates(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size and bitmap filters, by ascending Hamming distance."""
        distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        probe_size = self.sizes[probe]
        sizes = self.sizes[candidates]
        max_overlap = np.minimum(
            (probe_size + sizes - distances) // 2, np.minimum(probe_size, sizes)
        )
        passes_filter = self.is_similar(max_overlap, probe_size + sizes)
        return candidates[passes_filter][np.argsort(distances[passes_filter])]

    def _intersect(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe set's intersection size with each candidate, and whether the pair meets the threshold."""
        probe_elements = self.sets[probe]
        sizes = self.sizes[candidates]
        candidate_elements = np.concatenate(
            [probe_elements[:0], *(self.sets[candidate] for candidate in candidates)]
        )
        in_probe = (
            probe_elements.take(
                np.searchsorted(probe_elements, candidate_elements), mode="clip"
            )
            == candidate_elements
        )
        overlap = np.diff(np.cumsum(in_probe)[np.cumsum(sizes) - 1], prepend=0)
        return overlap, self.is_similar(overlap, len(probe_elements) + sizes)
