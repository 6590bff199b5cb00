"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize_summary, stores_only_result


@stores_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``vertex`` of a two-column edge list to its ``root``, the smallest vertex in its component.

    Vertices with only self-loops are omitted. Each step aggregates and joins without collecting adjacency lists, so
    high-degree vertices are not a bottleneck. In practice the number of steps is logarithmic in the longest path.
    """
    oriented_edges = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    edges = materialize_summary(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = _large_star(_small_star(edges))
    roots = materialize_summary(edges.select("low").distinct())
    return edges.union(roots.select("low", "low")).toDF("vertex", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    joined = join_lookup(
        edges, _min_neighbours(edges), {"vertex": F.col("high")}, spread="low"
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return materialize_summary(
        joined.select(high.alias("high"), F.col("least").alias("low")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    joined = join_lookup(
        edges, _min_neighbours(edges), {"vertex": F.col("low")}, "left", spread="high"
    )
    return materialize_summary(
        joined.select("high", F.coalesce("least", "low").alias("low")).distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_summary(
        edges.groupBy(F.col("high").alias("vertex")).agg(F.min("low").alias("least"))
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every vertex has either only larger neighbours or a single neighbour that is smaller."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "vertex")
    )
    star_counts = endpoints.groupBy("vertex").agg(
        (F.sum("is_high") + F.max(1 - F.col("is_high"))).alias("ties")
    )
    return not star_counts.filter(F.col("ties") > 1).count()
