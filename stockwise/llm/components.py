"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest id around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.filter("b > a").join(smallest, F.col("a") == F.col("node")).select(
        F.col("b").alias("a"), F.col("least").alias("b")
    ).filter("a != b")


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``a > b`` holds in every link."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(smallest, F.col("a") == F.col("node")).filter("b != least").select(
        F.col("b").alias("a"), F.col("least").alias("b")
    )
    return moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component, which names it.

    Alternates two steps that pull links towards the smallest id until
    nothing changes; the number of links never grows, and each round starts
    from a written table.
    """
    links = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = written(_small_star(_large_star(links)), "links")
