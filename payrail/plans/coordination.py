"""Coordination hours: movements, intervals and running balances.

HR records every change of a person's coordination hours as a signed movement: hours that open,
and negative ones when they end, in whole or in part. A closing movement names its opening.

* :func:`coordination_intervals` turns the log into intervals with absolute hours: an
  opening is an open-ended interval, a closing runs from the latest opening before it to
  its own day, and openings that a closing row points to are dropped.
* :func:`coordination_balance` folds the log into balance intervals (see its notes).
* :func:`close_open_coordination` gives classified coordination rows that have no end a
  configured end date.

Plan shape. Movements come from one filtered scan of the records.
Intervals use a window partitioned by (person, cycle). The balance is a sequential fold, so
it runs per (person, cycle) with ``aggregate`` over that key's sorted movements, inside the
JVM; a key's movements are the openings and closings of one person's coordination posts,
a few per year, so no group grows with the size of the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.plans.params import WINDOW_END, WINDOW_START
from payrail.sources.tables import Tables

COORDINATION_SUBJECT = 75
HOURS = "decimal(11,2)"


def coordination_movements(records: DataFrame) -> DataFrame:
    """Signed movement log of coordination hours.

    Columns: assignment_id (the record's number), person_id, pay_cycle (0 when blank),
    movement_date, hours (signed), closes (the record whose opening a closing row points to).
    """
    return records.where(F.col("kind") == "coordination").select(
        F.col("record_id").alias("assignment_id"), "person_id",
        F.coalesce("pay_cycle", F.lit(0)).alias("pay_cycle"), F.col("moved_on").alias("movement_date"),
        F.col("signed_hours").cast(HOURS).alias("hours"), F.col("opening_id").alias("closes"))


def intervals_of(movements: DataFrame) -> DataFrame:
    """Intervals with absolute hours from a signed movement log (see the module notes)."""
    order = Window.partitionBy("person_id", "pay_cycle").orderBy(
        "movement_date", F.col("hours").desc(), "assignment_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_start = F.last(F.when(F.col("hours") >= 0, F.col("movement_date")),
                        ignorenulls=True).over(order)
    rows = movements.withColumn("last_start", last_start)
    closed = movements.where(F.col("closes").isNotNull()).select(
        F.col("closes").alias("assignment_id")).distinct()
    openings = (rows.where(F.col("hours") >= 0)
                .join(closed, "assignment_id", "left_anti")
                .select("person_id", "pay_cycle", "assignment_id",
                        F.col("movement_date").alias("interval_from"),
                        F.lit(None).cast("date").alias("interval_to"), "hours"))
    closings = rows.where(F.col("hours") < 0).select(
        "person_id", "pay_cycle", "assignment_id", F.col("last_start").alias("interval_from"),
        F.col("movement_date").alias("interval_to"), F.abs("hours").cast(HOURS).alias("hours"))
    return openings.unionByName(closings)


def coordination_intervals(spark: SparkSession, root) -> DataFrame:
    """Coordination-hour intervals of every person and pay cycle."""
    src = Tables.of(spark, root)
    return intervals_of(coordination_movements(src.table("hr_records")))


def _state(start: Column, balance: Column, is_open: Column, out: Column) -> Column:
    return F.struct(start.cast("date").alias("start"), balance.cast(HOURS).alias("balance"),
                    is_open.alias("open"), out.alias("out"))


def balance_of(movements: DataFrame) -> DataFrame:
    """Balance intervals of a signed movement log, per person and pay cycle.

    Movements are taken in date order (openings before closings on one day). The first
    movement opens a balance, whatever its sign. Each later movement emits the current
    interval up to its own date with the current balance; a positive new balance reopens
    the next day, zero clears the state (the next movement opens again), and a negative
    one leaves the state unchanged. A balance still open at the end is emitted open-ended.
    """
    piece = "struct<interval_from:date,interval_to:date,balance:decimal(11,2)>"
    empty = F.array().cast(f"array<{piece}>")

    def step(acc, m):
        emitted = F.concat(acc["out"], F.array(F.struct(
            acc["start"].alias("interval_from"), m["movement_date"].alias("interval_to"),
            acc["balance"].alias("balance")).cast(piece)))
        new = (acc["balance"] + m["hours"]).cast(HOURS)
        return F.when(~acc["open"], _state(m["movement_date"], m["hours"], F.lit(True), acc["out"])) \
            .when(new > 0, _state(F.date_add(m["movement_date"], 1), new, F.lit(True), emitted)) \
            .when(new == 0, _state(F.lit(None), F.lit(0), F.lit(False), emitted)) \
            .otherwise(_state(acc["start"], acc["balance"], F.lit(True), emitted))

    def finish(acc):
        tail = F.array(F.struct(acc["start"].alias("interval_from"),
                                F.lit(None).cast("date").alias("interval_to"),
                                acc["balance"].alias("balance")).cast(piece))
        return F.when(acc["open"] & (acc["balance"] != 0), F.concat(acc["out"], tail)) \
            .otherwise(acc["out"])

    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("movement_date"), (F.col("hours") < 0).alias("is_close"), F.col("assignment_id"),
        F.col("hours"))))
    folded = F.aggregate(ordered, _state(F.lit(None), F.lit(0), F.lit(False), empty), step, finish)
    return (movements.groupBy("person_id", "pay_cycle").agg(folded.alias("pieces"))
            .select("person_id", "pay_cycle", F.inline("pieces")))


def coordination_balance(spark: SparkSession, root) -> DataFrame:
    """Coordination-hour balance intervals of every person and pay cycle."""
    src = Tables.of(spark, root)
    daily = coordination_movements(src.table("hr_records")).groupBy(
        "person_id", "pay_cycle", "movement_date").agg(
        F.min("assignment_id").alias("assignment_id"), F.sum("hours").cast(HOURS).alias("hours"))
    return balance_of(daily)


def close_open_coordination(spark: SparkSession, root, close_on=None,
                            window_start=WINDOW_START, window_end=WINDOW_END) -> DataFrame:
    """Classified coordination rows with no end, given the configured end date.

    ``close_on`` defaults to the last day of the run's school year (28 or 29 February).
    """
    from payrail.functions.dates import lit_date, school_year_start_of
    from payrail.plans.teaching import classify_teaching_hours

    if close_on is None:
        start = school_year_start_of(window_start)
        close_on = dt.date(start.year + 1, 3, 1) - dt.timedelta(days=1)
    rows = classify_teaching_hours(spark, root, window_start, window_end)
    return rows.where((F.col("subject_code") == COORDINATION_SUBJECT)
                      & F.col("seg_to").isNull()).select(
        "job_id", "assignment_id", "person_id", "kind", "seg_from",
        lit_date(close_on).alias("seg_to"), "hours", "end_reason")


# DuckDB statement stating what coordination_intervals returns.
COORDINATION_INTERVALS_SQL = """
WITH m AS (
  SELECT record_id AS assignment_id, person_id, coalesce(pay_cycle, 0) AS pay_cycle,
         moved_on AS movement_date, CAST(signed_hours AS DECIMAL(11,2)) AS hours, opening_id AS closes
  FROM hr_records WHERE kind = 'coordination')
SELECT person_id, pay_cycle, assignment_id, movement_date AS interval_from,
       CAST(NULL AS DATE) AS interval_to, hours
FROM m
WHERE hours >= 0
  AND assignment_id NOT IN (SELECT closes FROM m WHERE closes IS NOT NULL)
UNION ALL
SELECT c.person_id, c.pay_cycle, c.assignment_id,
       (SELECT max(o.movement_date) FROM m o
        WHERE o.person_id IS NOT DISTINCT FROM c.person_id AND o.pay_cycle = c.pay_cycle AND o.hours >= 0
          AND o.movement_date <= c.movement_date) AS interval_from,
       c.movement_date AS interval_to, CAST(abs(c.hours) AS DECIMAL(11,2)) AS hours
FROM m c WHERE c.hours < 0
"""
