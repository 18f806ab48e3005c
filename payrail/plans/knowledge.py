"""What was known when: HR's tables as they stood at a moment, by their registration times.

Rows hold for some days (from start to end) and are known from some moment on (their
registration). An end that was registered later wasn't known before, so the row was still open.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.dates import is_open, lit_date, lit_ts
from payrail.operators.snapshots import difference
from payrail.plans.params import sql_date, sql_ts
from payrail.plans.teaching import leave_segments, qualifying_leaves
from payrail.sources import outbox
from payrail.sources.tables import Tables, read_if_written

# Example day whose hours are compared, and the moments at which they were known.
HOURS_DAY = dt.date(2020, 6, 15)
HOURS_KNOWN = (dt.datetime(2020, 6, 16), dt.datetime(2021, 3, 1))

# Example school year of the segments, and the moments of their two snapshots.
YEAR_START, CAP = dt.date(2020, 3, 1), dt.date(2021, 3, 1)
SNAPSHOTS = (dt.datetime(2020, 7, 15), dt.datetime(2020, 8, 15))

# Code under which sent differences are logged.
CHANGES_FEED = "dc"


def known_end(value: Column, registered: Column, moment) -> Column:
    """An end as known at ``moment``: NULL while its registration was still to come."""
    return F.when(registered.isNull() | (registered < lit_ts(moment)), value)


def hours_as_known(spark: SparkSession, root, day=HOURS_DAY, first=HOURS_KNOWN[0],
                   second=HOURS_KNOWN[1]) -> DataFrame:
    """Each person's weekly hours on ``day`` as known at two moments, and what explains a change.

    added and removed are the assignments that count only at the second or only at the first.
    """
    src = Tables.of(spark, root)

    def counts(moment) -> Column:
        end = known_end(F.col("valid_to"), F.col("end_registered_at"), moment)
        return (F.col("registered_at") < lit_ts(moment)) & (is_open(end) | (end >= lit_date(day)))

    people = src.jobs.where(F.col("annulled") == 0).select("job_id", "person_id")
    held = (src.assignments.where((F.col("annulled") == 0) & (F.col("valid_from") <= lit_date(day)))
            .select("assignment_id", "job_id", "weekly_hours", counts(first).alias("before"),
                    counts(second).alias("after"))
            .where(F.col("before") | F.col("after")).join(people, "job_id"))

    def hours(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("weekly_hours"))), F.lit(0)) \
            .cast("decimal(18,2)")

    def only(this: str, other: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(this) & ~F.col(other), F.col("assignment_id"))))

    return held.groupBy("person_id").agg(
        hours("before").alias("hours_first"), hours("after").alias("hours_second"),
        only("after", "before").alias("added"), only("before", "after").alias("removed"))


def segments_known(spark: SparkSession, root, moment, year_start=YEAR_START, cap=CAP) -> DataFrame:
    """The paid classroom segments of a school year as HR knew them at ``moment``."""
    src = Tables.of(spark, root)
    jobs = src.jobs.where(F.col("hire_registered_at") < lit_ts(moment)).withColumns({
        c: known_end(F.col(c), F.col("end_registered_at"), moment) for c in ("end_date", "end_reason")})
    then = src.with_frames(jobs=jobs, leaves=src.leaves.where(
        F.col("registered_at") < lit_ts(moment)))
    own = jobs.where((F.col("start_date") >= lit_date(year_start)) & (F.col("start_date") < lit_date(cap)))
    segments = leave_segments(own, qualifying_leaves(then, own.select("job_id")))
    return segments.join(own.select("job_id", "person_id", "site_id"), "job_id").select(
        "person_id", "site_id", "seg_from", "seg_to", "end_reason")


def teaching_changes(spark: SparkSession, root, first=SNAPSHOTS[0], second=SNAPSHOTS[1]) -> DataFrame:
    """Segments to add and to withdraw between two moments, so that payroll gets only these."""
    return difference(segments_known(spark, root, first), segments_known(spark, root, second))


def run_teaching_changes(spark: SparkSession, root, target: str, run_id: str, moment) -> DataFrame:
    """Send what changed since the last logged run, and keep the snapshot for the next one.

    The first run adds everything. A repeated run compares with the same snapshot as its first
    attempt and replaces what that sent. Returns the run's changes as written.
    """
    earlier = outbox.periods_before(spark, target, CHANGES_FEED, run_id)
    last = earlier and (earlier.where(F.col("feed") == CHANGES_FEED).orderBy(F.desc("seq"))
                        .select("attempt", "window_end").first())
    attempt = f"attempt-{uuid.uuid4().hex}"
    folder = f"{target}/segments"
    segments_known(spark, root, moment).write.parquet(f"{folder}/snapshots/{attempt}")
    snapshot = spark.read.parquet(f"{folder}/snapshots/{attempt}")
    before = (spark.read.parquet(f"{folder}/snapshots/{last['attempt']}") if last
              else snapshot.limit(0))
    difference(before, snapshot).write.parquet(f"{folder}/changes/attempt={attempt}")
    outbox.log_period(spark, target, CHANGES_FEED, run_id, last["window_end"] if last else moment,
                      moment, attempt)
    return spark.read.parquet(f"{folder}/changes/attempt={attempt}")


def sent_changes(spark: SparkSession, target: str) -> DataFrame | None:
    """The changes of all logged runs, in the order ``seq`` in which they apply."""
    changes = read_if_written(spark, f"{target}/segments/changes")
    logged = outbox.logged_runs(spark, target, CHANGES_FEED)
    if changes is None or logged is None:
        return None
    return changes.join(logged.select("attempt", "seq"), "attempt").drop("attempt")


def _hours_known_sql(moment) -> str:
    return f"""(a.registered_at < {sql_ts(moment)} AND (a.valid_to IS NULL
      OR a.valid_to = DATE '1000-01-01' OR a.valid_to >= {sql_date(HOURS_DAY)}
      OR a.end_registered_at >= {sql_ts(moment)}))"""


# DuckDB statement stating what hours_as_known returns for the example day.
HOURS_AS_KNOWN_SQL = f"""
WITH h AS (
  SELECT a.assignment_id, j.person_id, a.weekly_hours, {_hours_known_sql(HOURS_KNOWN[0])} AS f,
         {_hours_known_sql(HOURS_KNOWN[1])} AS s
  FROM assignments a JOIN jobs j ON j.job_id = a.job_id
  WHERE a.annulled = 0 AND j.annulled = 0 AND a.valid_from <= {sql_date(HOURS_DAY)})
SELECT person_id,
       CAST(sum(CASE WHEN f THEN weekly_hours ELSE 0 END) AS DECIMAL(18,2)) AS hours_first,
       CAST(sum(CASE WHEN s THEN weekly_hours ELSE 0 END) AS DECIMAL(18,2)) AS hours_second,
       coalesce(list(assignment_id ORDER BY assignment_id) FILTER (WHERE s AND NOT f), []) AS added,
       coalesce(list(assignment_id ORDER BY assignment_id) FILTER (WHERE f AND NOT s), []) AS removed
FROM h WHERE f OR s GROUP BY person_id
"""
