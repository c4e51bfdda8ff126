"""Connected components using alternating large-star and small-star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from cyclewatch.sources.scratch import materialize


def _relink_to_min_neighbour(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that root's minimum neighbour, if it has one with a lower id."""
    joined_df = edges.join(min_neighbours.toDF("root", "least"), "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    large_star = _relink_to_min_neighbour(edges, _min_neighbours(edges)).distinct()
    min_neighbours = _min_neighbours(large_star)
    small_star = _relink_to_min_neighbour(
        large_star.toDF("root", "node"), min_neighbours
    ).unionByName(min_neighbours)
    return small_star.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has exactly one root and no root has a root of its own."""
    node_ids = edges.select("node").union(edges.select("root").distinct())
    return node_ids.groupBy("node").count().filter(col("count") > 1).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum id in its component. Roots have no row of their own.

    `edge_list` has two id columns. The number of iterations is logarithmic in the component size,
    and no task has to hold an entire component in memory.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = edges.filter(col("node") != col("root")).distinct()
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges), "components")
    return edges
