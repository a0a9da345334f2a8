"""Connected components of ids linked directly or transitively through shared values.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is logarithmic in the longest path and the edge count never grows.
Every step is a partial aggregation or a splittable join, so a very large component does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct, when

from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import checkpoint


def connected_components_by_key(df: DataFrame) -> DataFrame:
    """Given rows of (``id``, ``tie``), find the components formed by ids that share a non-null ``tie``.

    Returns (``id``, ``root``) for every non-root id, where ``root`` is the minimum id in the component.
    """
    shared_keys = (
        df.groupBy("tie")
        .agg(F.min("id").alias("low"), F.max("id").alias("top"))
        .filter("low < top")
    )
    edges = (
        lookup_join(df, shared_keys, "tie", "inner")
        .filter("id > low")
        .select(col("id").alias("high"), "low")
    )
    return connected_components(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``id``, ``root``) for every non-root id, given (``high``, ``low``) edges with ``high > low``."""
    edges = checkpoint(edges.select("high", "low").distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("id", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def directed_edge(src: str, dst: str):
        return struct(col(src).alias("node"), col(dst).alias("neighbour"))

    return edges.select(
        inline(array(directed_edge("high", "low"), directed_edge("low", "high")))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
    )
    return nodes.filter("lowest < node AND degree > 1").isEmpty()


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _lowest_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its lowest neighbour."""
    joined = lookup_join(edges, _lowest_neighbours(edges, "high"), "high", "inner")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
