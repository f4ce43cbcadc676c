"""Connected components using the alternating large-star / small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from marketmart.operators.joins import lookup_join
from marketmart.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have two non-null columns of the same type. Roots have no row of their own.
    """
    endpoint_cols = edges_df.columns
    # Invariant: every edge points from the larger node to the smaller one.
    directed_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_df = materialize(directed_df.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(directed_df):
        directed_df = materialize(_small_star(materialize(_large_star(directed_df))))
    return directed_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = edges_df.groupBy(col("node").alias("_end")).agg(
        F.min("root").alias("_smallest")
    )
    joined_df = lookup_join(
        edges_df.withColumnRenamed("root", "_end"), min_neighbours_df, ["_end"]
    )
    return joined_df.select("node", coalesce("_smallest", "_end").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("_smallest"))
    source_node = when(col("root") == col("_smallest"), col("node")).otherwise(
        col("root")
    )
    joined_df = lookup_join(edges_df, min_neighbours_df, ["node"])
    return joined_df.select(
        source_node.alias("node"), col("_smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    sources_df = edges_df.select("node", lit(True).alias("is_upper"))
    targets_df = edges_df.select("root", lit(False))
    is_unconverged = (bool_or("is_upper") & (count("*") > 1)).alias("unsettled")
    return (
        sources_df.union(targets_df)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("unsettled")
        .isEmpty()
    )
