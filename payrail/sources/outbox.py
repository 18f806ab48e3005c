"""Publishing feed rows: the outbox, the quarantine and the period log.

A feed run is published in three writes, in this order:

1. staged rows are conformed to the payroll layout (:mod:`payrail.sources.layout`), and those
   that still break a rule go to the quarantine table;
2. the rows that fit go to the feed's outbox table;
3. the run's period row goes to the period log.

Rows land in a partition of their run and attempt, and the period row, kept by feed and run,
names the attempt that counts. Readers take only its rows (:func:`published_rows`): a run that
failed half-way stays invisible, and a repeated run replaces its rows, even by none. Feeds may
share a ``run_id``. This assumes one writer per target at a time.

A run may also hand over the rows of source tables that it changed (settled claims, say). They are
recorded before the period row, so rows and changes become visible together, and
:func:`state_before` gives the table that the next run starts from
(see :mod:`payrail.sources.states`).

Paths are folders on shared storage; nothing here removes files it did not write.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.dates import lit_ts
from payrail.operators.temporal import latest_per_key
from payrail.plans.checks import broken_rule
from payrail.sources.layout import conform
from payrail.sources.states import (
    changes_of, merge_changes, record_changes, table_after,
)
from payrail.sources.tables import read_if_written

def with_rule(rows: DataFrame, feed: str) -> DataFrame:
    """Staged rows with ``rule``, the first payroll-layout rule they break (NULL if none)."""
    start, end = (F.col(c) if c in rows.columns else F.lit(None).cast("date")
                  for c in ("start_date", "end_date"))
    return rows.withColumn("rule", broken_rule(
        F.lit(feed), F.col("doc_number"), F.col("period_year").cast("string"),
        F.col("period_month").cast("string"), F.col("quantity"), start, end))


def _write_run(df: DataFrame, path: str, feed: str, run_id: str) -> None:
    """Write a feed run's partition of a table, in place of an earlier attempt's."""
    (df.withColumn("feed", F.lit(feed)).withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "run_id").parquet(path))


def _write_attempt(df: DataFrame, path: str, run_id: str, attempt: str) -> None:
    (df.withColumn("run_id", F.lit(run_id)).withColumn("attempt", F.lit(attempt))
     .write.mode("append").partitionBy("run_id", "attempt").parquet(path))


def write_rows(rows: DataFrame, target: str, feed: str, run_id: str) -> str:
    """Write a run's rows to the feed's outbox and quarantine; returns the attempt's name.

    The staged rows are computed once and reused by the two writes. Nothing reads them until
    :func:`log_period` names the attempt.
    """
    attempt = f"attempt-{uuid.uuid4().hex}"
    staged = with_rule(conform(rows), feed).checkpoint(eager=True)
    _write_attempt(staged.where(F.col("rule").isNotNull()), f"{target}/quarantine/{feed}",
                   run_id, attempt)
    _write_attempt(staged.where(F.col("rule").isNull()).drop("rule"), f"{target}/outbox/{feed}",
                   run_id, attempt)
    return attempt


def publish(rows: DataFrame, target: str, feed: str, run_id: str, window_start,
            window_end, period_feed: str | None = None,
            changes: Mapping[str, DataFrame] | None = None) -> None:
    """Publish one run of a feed under ``target`` (a folder holding the feed's tables).

    ``target/outbox/<feed>``, ``target/quarantine/<feed>``, ``target/state/<table>`` for each
    of ``changes`` and ``target/periods`` are written. The period row carries ``period_feed``
    (default: the feed), so a restatement can be logged under its own code without moving the
    feed's cursor.
    """
    attempt = write_rows(rows, target, feed, run_id)
    for name, changed in (changes or {}).items():
        record_changes(changed, target, name, attempt)
    log_period(rows.sparkSession, target, period_feed or feed, run_id, window_start,
               window_end, attempt, list(changes or ()))


def log_period(spark: SparkSession, target: str, feed: str, run_id: str, window_start,
               window_end, attempt: str, states: Sequence[str] = ()) -> None:
    """Append (or, on a retry, replace) the run's period row, which makes its rows visible.

    Each run gets a sequence number one above the highest logged so far (a retry keeps its
    own), which orders runs for readers; one writer per target is assumed.
    """
    logged = read_if_written(spark, f"{target}/periods")
    if logged is None:
        seq = F.lit(1).cast("bigint")
    else:
        seq = F.coalesce(
            logged.where((F.col("run_id") == run_id) & (F.col("feed") == feed))
            .agg(F.max("seq")).scalar(),
            logged.agg(F.max("seq") + 1).scalar(), F.lit(1)).cast("bigint")
    period = spark.range(1).select(
        lit_ts(window_start).alias("window_start"), lit_ts(window_end).alias("window_end"),
        seq.alias("seq"), F.lit(attempt).alias("attempt"),
        F.array(*map(F.lit, states)).cast("array<string>").alias("states")).checkpoint(eager=True)
    _write_run(period, f"{target}/periods", feed, run_id)


def periods_before(spark: SparkSession, target: str, feed: str, run_id: str) -> DataFrame | None:
    """The periods logged before a run, or all if it is new. None while nothing is logged."""
    logged = read_if_written(spark, f"{target}/periods")
    if logged is None:
        return None
    own = logged.where((F.col("feed") == feed) & (F.col("run_id") == run_id)) \
        .agg(F.min("seq")).scalar()
    return logged.where(F.coalesce(F.col("seq") < own, F.lit(True)))


def runs_that_changed(logged: DataFrame | None, name: str) -> dict[str, int]:
    """Attempts of the logged runs that changed a source table, with their order."""
    if logged is None:
        return {}
    return {row["attempt"]: row["seq"] for row in logged.where(F.array_contains("states", name))
            .select("attempt", "seq").collect()}


def state_before(table: DataFrame, target: str, name: str, feed: str, run_id: str) -> DataFrame:
    """A source table as the runs before this one left it.

    A repeated run so starts from the same rows as its first attempt.
    """
    earlier = periods_before(table.sparkSession, target, feed, run_id)
    return table_after(table, target, name, runs_that_changed(earlier, name))


def recorded_changes(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Every change that a logged run made to a source table, with the run's ``run_id``."""
    logged = spark.read.parquet(f"{target}/periods")
    changes = changes_of(spark, target, name, runs_that_changed(logged, name))
    return changes.join(logged.select("seq", F.col("run_id").cast("string")), "seq").drop("seq")


def merge_state(spark: SparkSession, target: str, name: str) -> None:
    """Merge the changes that all logged runs made to a source table, to keep reading it cheap."""
    logged = read_if_written(spark, f"{target}/periods")
    merge_changes(spark, target, name, runs_that_changed(logged, name))


def discard_pending(spark: SparkSession, target: str, feed: str, docs: DataFrame,
                    run_id: str) -> None:
    """Retire the pending rows of the given documents (``docs.doc_number``) that runs
    logged before ``run_id`` published, by appending discard markers: published files are
    never rewritten or removed, and :func:`published_rows` leaves the retired rows out."""
    markers = docs.select(F.col("doc_number").cast("string")).distinct()
    _write_run(markers, f"{target}/discards", feed, run_id)


# Codes under which some runs of a feed are logged, so that its own cursor stays where it is:
# restatements of classroom hours, and early-month deductions.
OTHER_CODES = {"dd": ["dr"], "mu": ["md"]}


def logged_runs(spark: SparkSession, target: str, feed: str) -> DataFrame | None:
    """(run_id, attempt, seq) of the feed's logged runs, under any of its codes."""
    periods = read_if_written(spark, f"{target}/periods")
    if periods is None:
        return None
    return (periods.where(F.col("feed").isin(feed, *OTHER_CODES.get(feed, [])))
            .select("run_id", "attempt", "seq"))


# Feeds whose runs may publish an earlier row anew, and the column that tells which row it is.
REVISED_BY = {"mu": "outbox_id"}


def published_rows(spark: SparkSession, target: str, feed: str, table: str = "outbox",
                   without_run: str | None = None) -> DataFrame | None:
    """The feed's rows of logged runs, without rows retired by a discard marker of a later run.

    Of a row that later runs revised, only the last version is returned. ``table`` may name the
    quarantine instead, and ``without_run`` a run to look past. None while the feed has no rows.
    """
    logged = logged_runs(spark, target, feed)
    rows = read_if_written(spark, f"{target}/{table}/{feed}")
    if logged is None or rows is None:
        return None
    if without_run is not None:
        logged = logged.where(F.col("run_id") != without_run)
    # Partition values may be read back as numbers.
    rows = (rows.withColumn("run_id", F.col("run_id").cast("string"))
            .withColumn("attempt", F.col("attempt").cast("string"))
            .join(logged.withColumn("run_id", F.col("run_id").cast("string")),
                  ["run_id", "attempt"], "inner").drop("attempt"))
    if feed in REVISED_BY:
        rows = latest_per_key(rows, [REVISED_BY[feed]], ["seq"])
    markers = read_if_written(spark, f"{target}/discards")
    if markers is None:
        return rows.drop("seq")
    # A marker counts only once its run is logged, and retires rows of earlier runs.
    marks = (markers.where(F.col("feed") == feed).withColumn("run_id", F.col("run_id").cast("string"))
             .join(logged.select(F.col("run_id").cast("string").alias("run_id"),
                                 F.col("seq").alias("d_seq")), "run_id", "inner")
             .select(F.col("doc_number").alias("d_doc"), "d_seq"))
    retired = (F.col("doc_number") == F.col("d_doc")) & (F.col("seq") < F.col("d_seq"))
    if "processed_date" in rows.columns:
        retired = retired & F.col("processed_date").isNull()
    return rows.join(marks, retired, "left_anti").drop("seq")
