"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.storage import checkpointed


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links every ``a`` and its neighbours ``b`` to the smallest of them."""
    smallest = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    return edges.join(smallest, F.col("a") == F.col("hub")).withColumn("low", F.least("a", "low"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node that a link names.

    ``links`` has two id columns ``a`` and ``b``. The component is the smallest
    id that can be reached. Each round shortens all paths at once, so rounds
    grow with the logarithm of the longest path; hubs are pre-aggregated.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = _to_smallest(larger)
        edges = checkpointed(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smaller.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
