"""Connected components of a graph, computed in a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from cirrolake.operators.lookup import lookup_join
from cirrolake.sources.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node ID.

    Only nodes connected to another node by an edge (``a``, ``b``) are returned.

    Alternates large-star and small-star joins (Kiveris et al., 2014) until every component is a
    star. Neither step adds edges or collects adjacency lists, so high-degree nodes are safe.
    """
    directed_edges = materialize(
        _orient_edges(edges, col("a"), col("b")), sized_like=edges
    )
    while not _has_converged(directed_edges):
        directed_edges = replace_materialized(
            directed_edges, _large_star(directed_edges), sized_like=directed_edges
        )
        directed_edges = replace_materialized(
            directed_edges, _small_star(directed_edges), sized_like=directed_edges
        )
    roots = directed_edges.select("parent", "parent").distinct()
    return directed_edges.union(roots).toDF("node", "component")


def _orient_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Direct edges from the larger ``node`` to the smaller ``parent``, dropping self-loops and duplicates."""
    return (
        edges.where(a != b)
        .select(greatest(a, b).alias("node"), least(a, b).alias("parent"))
        .distinct()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("parent").alias("least"), count("*").alias("parents")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).select(col("node").alias("parent"), "least")
    return _orient_edges(
        lookup_join(edges, grandparents, ["parent"], "left"),
        col("node"),
        coalesce("least", "parent"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), ["node"], demand="parents")
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return _orient_edges(joined, child, col("least"))


def _has_converged(edges: DataFrame) -> bool:
    """Return true if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("roles")
    )
    return role_counts.where(col("roles") > 1).count() == 0
