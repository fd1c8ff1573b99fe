"""Connected components of a graph given as links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.session import materialize

#: Links for each task, and the fewest tasks. Rounds are many, so tasks without work would cost most of their time.
LINKS_PER_TASK, LEAST_TASKS = 100_000, 8


def _star(links: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Link each node's neighbours (larger or smaller ones) to the least of them and itself.

    ``links`` has every link once, ``a`` > ``b``.
    """
    if larger:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    joined = near.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select("b", "least").union(joined.select("a", "least")).toDF("a", "b")
    return out.where("a > b").coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has two bigint columns, ``a`` and ``b``; their order and repeats don't matter, and
    links with a NULL or to oneself are ignored. Each round halves long chains, and ends in a
    checkpoint, so a lost executor costs one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"),
                         (F.col("a") != F.col("b")).alias("other")).where("other")
    links = materialize(links.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    tasks = max(LEAST_TASKS, links.count() // LINKS_PER_TASK)
    links, state = links.coalesce(tasks), None
    while True:
        links = materialize(_star(_star(links, True, tasks), False, tasks))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
