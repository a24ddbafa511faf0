"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.corpus import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", "root")).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """(a, b): every linked node a with the smallest node b of its component, except b itself.

    ``links`` holds pairs (a, b) of longs in any direction. The two star steps alternate until nothing
    changes, which takes a number of rounds that grows with the logarithm of the component's size; each
    round is written to ``folder``. A node with many links is spread by Spark's skew handling, since each
    step is a grouped minimum and a join.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark, step = None, 0
    while True:
        links = stored(links, folder, f"round-{step}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == mark or not state[0]:
            return links
        mark, step = state, step + 1
        links = _small_star(_large_star(links))
