"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from a `node` to a smaller `parent`. Each step computes a minimum per node, which Spark partially
aggregates before the shuffle, and joins it back with hot keys salted. No task holds an entire neighborhood or
component in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from tillwise.runtime.joins import lookup_join
from tillwise.runtime.scratch import Workspace, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `(node, component)` for a two-column edge list, using each component's smallest node as its id.

    That root node is omitted from the output. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edge_list.toDF("a", "b").filter("a != b")
    with Workspace(edge_list.sparkSession, "components") as workspace:
        edges = workspace.store(
            valid_edges.selectExpr(
                "greatest(a, b) as node", "least(a, b) as parent"
            ).distinct()
        )
        while not _is_star_forest(edges):
            large_star_edges = workspace.store(_large_star(edges))
            workspace.discard(edges)
            edges = workspace.store(_small_star(large_star_edges))
            workspace.discard(large_star_edges)
        return materialize(edges.withColumnRenamed("parent", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(edges, min_parents, "parent", rereadable=True).selectExpr(
        "node", "coalesce(lowest, parent) as parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_parents = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    neighbor_edges = (
        lookup_join(edges, min_parents, "node", rereadable=True)
        .filter("parent != lowest")
        .select("parent", "lowest")
    )
    return min_parents.union(neighbor_edges).toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (node, upwards)"
    )
    is_unconverged = bool_or("upwards") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
