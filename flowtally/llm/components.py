"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.session import fresh_folder


def saved(table: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared checkpoint folder and read again, which cuts its lineage."""
    path = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _linked_to_least(links: DataFrame) -> DataFrame:
    """Each node's neighbours, linked to the least of the node and its neighbours.

    The least neighbour is a map-side combined minimum that joins back, so a node with a large share
    of all links is never gathered in one place.
    """
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = both.join(least, F.col("a") == F.col("node"))
    return moved.select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")).union(
        least.select(F.col("node"), F.col("low"))
    ).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component_id (its least node) of every node that the links (a, b) touch.

    Every round links neighbours to the least node around them, which halves the distances within a
    component, until each node is linked to the least one alone. No links give an empty table.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        # In a forest of stars a node either has one link to its star's centre or is a centre.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("leads"))
        roles = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("parents").alias("parents"), F.max("leads").alias("leads"))
        if roles.where("parents + leads > 1").isEmpty():
            break
        links = saved(_linked_to_least(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())
