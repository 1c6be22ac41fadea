"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, given a two-column edge list.

    The smallest node of a component has no row, and edges with a null endpoint are ignored. No step
    increases the edge count or collects a node's neighbours: minima are computed by aggregation,
    and high-degree nodes are salted in the joins to handle skew.
    """
    id_columns = edges.columns
    edges = edges.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("parent")
    )
    edges = materialize(edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return attach(edges, parent=min_grandparents).selectExpr(
        "node", "nvl(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    return (
        attach(edges, node=_min_parents(edges))
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, is_child, is_parent)"
    )
    role_counts = roles.groupBy("id").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("n")
    )
    return role_counts.filter("n > 1").count() == 0
