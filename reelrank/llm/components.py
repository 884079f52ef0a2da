"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

An edge always points from a ``node`` to a smaller ``parent``. Each step uses a partial aggregate and a join instead
of collecting adjacency lists, so arbitrarily large components are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.steps import materialize_ids, prepare_for_skew_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every id connected to a smaller id in the two-column edge list ``pairs``.

    Each component is labelled with its smallest id, which has no row itself. Self-loops and edges with a null
    endpoint are ignored.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "parent"
    )
    edges = materialize_ids(
        pairs.select(*endpoints).filter("node != parent").distinct()
    )
    while not _has_converged(edges):
        edges = materialize_ids(_small_star(_large_star(edges)))
    return edges.toDF("id", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    joined = edges.join(_min_parents(edges).toDF("parent", "lowest"), "parent", "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_edges = edges.join(_min_parents(edges), "node").select(
        F.explode(F.array("node", "parent")), "lowest"
    )
    return new_edges.toDF("node", "parent").filter("node != parent").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1, meaning that every component is a star."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("degree")
    )
    return degrees.filter("has_parent = 1 and degree > 1").count() == 0
