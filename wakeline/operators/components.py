"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, posexplode

from wakeline.operators.lookup import Lookup
from wakeline.sources.workspace import cut_lineage


def reduce_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a ``piece`` to a smaller ``parent`` until each points to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which shorten a path by a constant factor per iteration.
    """

    def with_min_parent(df: DataFrame) -> DataFrame:
        return Lookup.of(
            df.groupBy("piece").agg(F.min("parent").alias("lowest")), ["piece"]
        ).join_onto(df)

    while not _is_star_forest(edges):
        bidirectional = with_min_parent(edges.union(edges.select("parent", "piece")))
        large_star = bidirectional.filter("parent > piece").selectExpr(
            "parent AS piece", "least(piece, lowest) AS parent"
        )
        joined = with_min_parent(large_star)
        small_star = joined.select(
            explode(array("piece", "parent")).alias("piece"),
            col("lowest").alias("parent"),
        )
        edges = cut_lineage(small_star.filter("piece != parent").distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "piece")).alias("has_parent", "piece")
    )
    nodes = endpoints.groupBy("piece").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return nodes.filter("has_parent = 1 AND links > 1").isEmpty()
