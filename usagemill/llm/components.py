"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from usagemill.llm.documents import stored
from usagemill.llm.groups import with_group_aggregates


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots themselves get no row.

    `links` has two columns of node ids. The number of steps is polylogarithmic in the size of the
    largest component. Every step is materialized, so losing an executor recomputes only part of
    one step.
    """
    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = stored(edges.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges), "links")), "links")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("root").alias("node"), col("node").alias("root"))
    return edges.select(inline(array(struct("node", "root"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        count("*").alias("degree"), F.min("root").alias("least")
    )
    return degrees.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], F.min("root").alias("least")
    )
    return neighbours.filter("root > node").select(
        col("root").alias("node"), least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, ["node"], F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
