"""Questions about intervals of days, answered without pairing them up.

How many of a site's free gaps hold a given leave? Joining gaps and leaves on the site alone makes
as many rows as there are pairs, and a busy site holds a good part of both. Here each gap is counted
once in every range of 1, 2, 4, 8, ... days that its first day falls into. The days before a given
one are made up of at most ``BITS`` such ranges. So a question looks up a few sums, found by an
equi-join, and the work grows with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrail.functions.dates import lit_date

BITS = 16  # days from 1970 to 2149; later ones count as the last
FAR_AWAY = "9999-12-31"


def _day(date: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.unix_date(date), F.lit(2 ** BITS - 1)))


def holding_gaps(gaps: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """How many gaps hold each span of days, and the greatest ``value`` among these.

    ``gaps`` has ``key``, after and before, the busy days around it (before is NULL when the gap
    never ends), and value. ``spans`` has ``key``, date_from and date_to. A gap holds a span of
    its key when after < date_from and date_to < before. Returns ``key``, date_from, date_to, n
    and value, one row for each different span.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("level")
    cell = [key, "level", "cell"]
    summed = (
        gaps.select(key, "before", "value", _day(F.col("after")).alias("day"), level)
        .select(key, "level", F.expr("shiftright(day, level)").alias("cell"), "value",
                F.coalesce("before", lit_date(FAR_AWAY)).alias("at"))
        .groupBy(*cell, "at").agg(F.count("*").alias("n"), F.max("value").alias("value")))
    # Each bit set in a day's number stands for one range of the days before it.
    asked = (
        spans.select(key, "date_from", "date_to").distinct()
        .select("*", _day(F.col("date_from")).alias("day"), level)
        .where(F.expr("shiftright(day, level) % 2 = 1"))
        .select(key, "date_from", "date_to", "level", F.expr("shiftright(day, level) - 1").alias("cell")))
    questions = asked.select(*cell, F.col("date_to").alias("at")).distinct()
    # At most one row for each day and side meets in a window, however many gaps there are.
    later = (Window.partitionBy(*cell).orderBy(F.desc("at"), F.desc("asked"))
             .rowsBetween(Window.unboundedPreceding, 0))
    answers = (
        summed.withColumn("asked", F.lit(0)).unionByName(
            questions.withColumn("asked", F.lit(1)), allowMissingColumns=True)
        .select(*cell, "at", "asked", F.sum("n").over(later).alias("n"),
                F.max("value").over(later).alias("value"))
        .where("asked = 1").withColumnRenamed("at", "date_to"))
    return (asked.join(answers, [*cell, "date_to"])
            .groupBy(key, "date_from", "date_to")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.max("value").alias("value")))
