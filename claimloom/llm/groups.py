"""Connected components in few passes, using partition-aware star operations (Park, Myaeng and Kang, 2016).

Nodes are partitioned by id. Each task takes the edges of one partition and merges all locally connected components,
so one pass does the work of many plain star steps. Each node is then linked to its component's minimum id within its
own partition, and only that local minimum is linked to the overall minimum. As a result, even a giant component sends
only a few edges per partition to any one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    pmod,
)

from claimloom.llm.jobs import ship_library
from claimloom.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in the long columns ``high`` and ``low`` to ``root``, the minimum id in its component."""
    ship_library(links.sparkSession)
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    high_partition, low_partition = (
        pmod(endpoint, lit(parts)) for endpoint in ("high", "low")
    )
    while True:
        by_high = links.select(high_partition.alias("part"), "high", "low").groupBy(
            "part"
        )
        merged = by_high.applyInArrow(
            lambda edges: _Graph(edges, parts).merge(), "high long, low long"
        )
        by_both = merged.withColumn(
            "part", explode(array_distinct(array(high_partition, low_partition)))
        ).groupBy("part")
        propagated = by_both.applyInArrow(
            lambda edges: _Graph(edges, parts).hand_down(),
            "high long, low long, root long, settled boolean",
        )
        observation = Observation()
        state = materialize(
            propagated.observe(
                observation, count_if(~col("settled")).alias("unsettled")
            )
        )
        if not observation.get["unsettled"]:
            return state.dropna(subset="root").select(col("high").alias("id"), "root")
        links = state.dropna(subset="low")


class _Graph:
    """One partition's subgraph. Nodes are indices into the sorted ids in ``numbers``, so they preserve id order."""

    def __init__(self, links: pa.Table, parts: int):
        self.numbers, endpoints = np.unique(
            [links["high"].to_numpy(), links["low"].to_numpy()], return_inverse=True
        )
        self.highs, self.lows = endpoints.reshape(2, -1)
        self.parts = parts
        self.is_own = self.numbers % parts == links["part"][0].as_py()
        roots = np.arange(len(self.numbers))
        while (
            (high_roots := roots[self.highs]) != (low_roots := roots[self.lows])
        ).any():
            np.minimum.at(
                roots,
                np.maximum(high_roots, low_roots),
                np.minimum(high_roots, low_roots),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        self.roots = roots

    def merge(self) -> pa.Table:
        """Reduce the edges to a spanning forest, with one edge from each non-root node to its parent."""
        lows = self._relinked(np.arange(len(self.numbers)))
        return pa.table({"high": self.numbers, "low": lows}).drop_null()

    def hand_down(self) -> pa.Table:
        """Relink the edges whose ``low`` endpoint is in this partition, and assign each local node its ``root``.

        Roots are final once all nodes are ``settled``: no node has two different parents, and none lies between a node
        from another partition and its root.
        """
        is_low_local = self.is_own[self.lows]
        lows = self._relinked(
            np.union1d(self.highs[is_low_local], self.lows[is_low_local])
        )
        parents = np.full(len(self.numbers), -1)
        parents[self.highs] = self.lows
        settled = np.ones(len(self.numbers), bool)
        settled[self.highs[parents[self.highs] != self.lows]] = False
        settled[self.lows[~self.is_own[self.highs] & (parents[self.lows] >= 0)]] = False
        roots = pa.array(self.numbers[self.roots], mask=~self.is_own)
        return pa.table(
            {"high": self.numbers, "low": lows, "root": roots, "settled": settled}
        )

    def _relinked(self, nodes: np.ndarray) -> pa.Array:
        """Return each node's new parent id, or null for roots and nodes outside ``nodes``, which must be sorted."""
        group_keys = self.roots[nodes] * self.parts + self.numbers[nodes] % self.parts
        _, first_indices, group_indices = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        local_minima = nodes[first_indices[group_indices]]
        lows = self.numbers.copy()
        lows[nodes] = self.numbers[
            np.where(local_minima == nodes, self.roots[nodes], local_minima)
        ]
        return pa.array(lows, mask=lows == self.numbers)
