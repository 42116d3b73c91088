"""Connected components of a large graph, by rounds of linking neighbours to the smallest of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm.tables import Workspace


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each `a`, link it and its `b`s to the smallest of all; every step is an aggregation or a join by key."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    both = links.join(least, "a")
    return both.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """`a`, `b`: every node with an edge and the smallest node of its component. `edges` has `a` and `b`, ids in any order."""
    links = work.store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = _to_smallest(links.unionAll(turned))
        after = work.store(_to_smallest(large))
        now = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        work.drop(links)
        links = after
        if now == seen:
            break
        seen = now
    return links.unionAll(links.select("b", "b").distinct())
