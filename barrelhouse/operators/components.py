"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, the number of edges never grows, and no step
collects a node's full adjacency list.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from barrelhouse.operators.joins import lookup_join
from barrelhouse.session import materialize


def connected_components(
    pairs_df: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    The root itself has no output row. ``store`` materializes the edges at each iteration.
    """
    src, dst = pairs_df.columns
    # Invariant: each edge points from a ``node`` to a smaller node, its current ``root``.
    edges_df = pairs_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges_df = store(edges_df.filter("node != root").distinct())
    while not _has_converged(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbor, if that is smaller than the root."""
    min_neighbors_df = (
        edges_df.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    return lookup_join(edges_df, min_neighbors_df, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root and connect its other roots to that root."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges_df, min_roots_df, ["node"])
        .select(src, "least")
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints_df = edges_df.select(posexplode(array("node", "root")).alias("end", "id"))
    nodes_df = endpoints_df.groupBy("id").agg(
        ((F.min("end") == 0) & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
