"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each linked node that isn't its component's smallest id.

    ``links`` has 64-bit columns ``a`` and ``b``. Every round points each node, and then its
    neighbours, at the smallest id among them; the number of rounds grows with the logarithm
    of a component's size. Only a row count and a checksum reach the driver.
    """
    stars = checkpointed(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("node <> root").distinct())
    seen = _state(stars)
    while True:
        stars = checkpointed(_small_star(_large_star(stars)))
        now = _state(stars)
        if now == seen:
            return stars
        seen = now


def _state(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return tuple(row)


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = stars.select("node", "root").union(stars.select("root", "node"))
    low = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
    return (both.where("root > node").join(low, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .where("node <> root").distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = stars.groupBy("node").agg(F.min("root").alias("low"))
    moved = stars.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return (moved.union(low.select("node", F.col("low").alias("root")))
            .where("node <> root").distinct())
