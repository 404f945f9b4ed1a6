"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from wattloom.runtime import Store


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where("is_high = 1 AND degree > 1").count() == 0


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return each ``doc_id`` with the minimum ID in its component as ``component_id``.

    ``edges`` must be materialized and satisfy ``low < high``. The minimum node of each component is omitted.
    Neighbors are only aggregated and joined, never collected into lists. Both sides of each join are materialized,
    which lets Spark split the edges of a high-degree node across tasks.
    """

    def find_min_neighbors(df: DataFrame) -> DataFrame:
        return store(df.groupBy("high").agg(F.min("low").alias("least")))

    while not _is_star_forest(edges):
        large_star_edges = edges.join(
            find_min_neighbors(edges).withColumnRenamed("high", "low"), "low", "left"
        )
        large_star_edges = store(
            large_star_edges.select(coalesce("least", "low").alias("low"), "high")
        )
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        with_min_neighbor = large_star_edges.join(
            find_min_neighbors(large_star_edges), "high"
        )
        edges = store(
            with_min_neighbor.select(
                col("least").alias("low"), new_high.alias("high")
            ).distinct()
        )
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))
