"""Differences between two snapshots of a table whose rows have no key and may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """What turns ``first`` into ``second``: each row to add or withdraw, with its copies.

    Equal rows count, and NULL equals NULL. Both snapshots are summed up in one grouping, so a
    row that repeats a million times is one partial sum for each task.
    """
    columns = first.columns
    both = first.withColumn("_copies", F.lit(-1)).unionByName(second.withColumn("_copies", F.lit(1)))
    more = F.sum("_copies")
    return (both.groupBy(*columns).agg(more.alias("_more")).where(F.col("_more") != 0)
            .select(*columns, F.when(F.col("_more") > 0, "add").otherwise("withdraw").alias("change"),
                    F.abs("_more").alias("copies")))


def apply_difference(first: DataFrame, changes: DataFrame) -> DataFrame:
    """``first`` with the rows of :func:`difference` added and withdrawn."""
    columns = first.columns
    signed = F.when(F.col("change") == "add", F.col("copies")).otherwise(-F.col("copies"))
    both = first.withColumn("_copies", F.lit(1).cast("long")).unionByName(
        changes.select(*columns, signed.alias("_copies")))
    counted = both.groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    return counted.select(*columns, F.explode(
        F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_one")).drop("_one")
