"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from dealprism.operators.joins import join_skewed
from dealprism.scratch import materialize, release


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    Roots, including isolated nodes, are omitted from the result.
    """
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        release(previous_edges)
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_skewed(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_skewed(edges, min_neighbours, "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("points_down")
    )
    return degrees.filter(col("points_down") & (col("links") > 1)).isEmpty()
