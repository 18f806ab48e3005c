"""Chains of rows that point to the next one, followed to their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_ends(links: DataFrame) -> DataFrame:
    """Where the way from each link leads: (start, last, steps), NULL for last and steps if it
    never ends.

    ``links`` has start and next, one row for each start. Every round joins the ways found so
    far to each other and doubles their length, so chains of a million links take 20 rounds. If
    a chain is longer than that, one of its later parts ends in the round. So when a round ends
    none, those left run in circles.
    """
    ways = links.select("start", F.col("next").alias("last"), F.lit(1).alias("steps"))
    # The way is open while its last row has a link itself.
    ways = _open(ways, links).checkpoint()
    left, before = ways.where("open").count(), None
    while left and left != before:
        onward = ways.select(F.col("start").alias("last"), F.col("last").alias("new_last"),
                             F.col("steps").alias("more"), F.col("open").alias("still_open"))
        ways = ways.join(onward, "last", "left").select(
            "start", F.coalesce("new_last", "last").alias("last"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("still_open", F.lit(False)).alias("open")).checkpoint()
        left, before = ways.where("open").count(), left
    ended = ~F.col("open")
    return ways.select("start", F.when(ended, F.col("last")).alias("last"),
                       F.when(ended, F.col("steps")).alias("steps"))


def _open(ways: DataFrame, links: DataFrame) -> DataFrame:
    starts = links.select(F.col("start").alias("last"), F.lit(True).alias("open"))
    return ways.join(starts, "last", "left").select(
        "start", "last", "steps", F.coalesce("open", F.lit(False)).alias("open"))
