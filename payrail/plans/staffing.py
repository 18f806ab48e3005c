"""Who can stand in for a leave, and who really works in each post.

Both jobs follow people through several jobs. Substitutes are searched without pairing a site's
leaves with its former substitutes (:mod:`payrail.operators.intervals`), and substitutes who are
replaced in turn are followed in rounds that double the distance (:mod:`payrail.operators.chains`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.functions.dates import from_sentinel, is_open, lit_date
from payrail.functions.text import code
from payrail.operators.chains import chain_ends
from payrail.operators.intervals import FAR_AWAY, holding_gaps
from payrail.operators.temporal import latest_per_key
from payrail.plans.params import sql_date
from payrail.session import ensure_checkpoint_dir
from payrail.sources.tables import Tables

SUBSTITUTE = "S"

# Example day on which the posts' real workers are looked up.
WORK_DAY = dt.date(2020, 10, 15)


def leave_spans(leaves: DataFrame, jobs: DataFrame) -> DataFrame:
    """(leave_id, site_id, date_from, date_to) of each leave with known bounds.

    A leave starts the day after its registration. It lasts until its substitute's job ends or,
    if that is open, until the holder's job was planned to end.
    """
    holders = jobs.select(F.col("job_id").alias("holder_job_id"), "site_id",
                          from_sentinel(F.col("planned_end")).alias("planned_end"))
    substitutes = jobs.select(F.col("job_id").alias("substitute_job_id"),
                              from_sentinel(F.col("end_date")).alias("ended"))
    return (leaves.join(holders, "holder_job_id").join(substitutes, "substitute_job_id", "left")
            .select("leave_id", "site_id", F.date_add(F.to_date("registered_at"), 1).alias("date_from"),
                    F.coalesce("ended", "planned_end").alias("date_to"))
            .where(F.col("date_from") <= F.col("date_to")))


def free_gaps(jobs: DataFrame) -> DataFrame:
    """(person_id, after, before): the time between and after each person's jobs.

    after and before are the busy days around a gap; before is NULL when no job follows.
    """
    far = lit_date(FAR_AWAY)
    ordered = Window.partitionBy("person_id").orderBy("start_date", "end_date")
    busy = jobs.select("person_id", "start_date", F.coalesce("end_date", far).alias("end_date"))
    so_far = F.max("end_date").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    gaps = busy.select("person_id", so_far.alias("after"),
                       F.lead("start_date").over(ordered).alias("before"))
    return gaps.where((F.col("after") < far) & (
        F.col("before").isNull() | (F.date_add("after", 1) < F.col("before"))))


def available_substitutes(spark: SparkSession, root) -> DataFrame:
    """For each leave, how many former substitutes of its site are free, and whom to call first.

    The first to call is the free one whose last job as a substitute there ended most recently.
    """
    src = Tables.of(spark, root)
    spans = leave_spans(src.leaves, src.jobs)
    jobs = src.jobs.where(F.col("annulled") == 0).select(
        "person_id", "site_id", "start_date", from_sentinel(F.col("end_date")).alias("end_date"),
        "tenure")
    served = jobs.where((code(F.col("tenure")) == SUBSTITUTE) & F.col("end_date").isNotNull())
    former = served.groupBy("site_id", "person_id").agg(F.min("end_date").alias("after")).select(
        "site_id", "after", F.lit(None).cast("date").alias("before"), F.lit(None).cast("int")
        .alias("value"))
    gaps = free_gaps(jobs.join(served.select("person_id"), "person_id", "left_semi"))
    # A person's gaps and jobs are few, so this join stays small.
    free = (gaps.join(served.select("person_id", "site_id", "end_date"), "person_id")
            .where(F.col("end_date") <= F.col("after"))
            .groupBy("site_id", "person_id", "after", "before").agg(F.max("end_date").alias("last"))
            .select("site_id", "after", "before",
                    F.struct("last", (-F.col("person_id")).alias("minus_id")).alias("value")))
    place = ["site_id", "date_from", "date_to"]
    known = holding_gaps(former, spans, "site_id").select(*place, F.col("n").alias("candidates"))
    found = holding_gaps(free, spans, "site_id").select(
        *place, F.col("n").alias("free"), (-F.col("value.minus_id")).alias("person_id"))
    return spans.join(known, place, "left").join(found, place, "left").select(
        "leave_id", *place, F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.coalesce("free", F.lit(0)).alias("free"), "person_id")


def actual_post_holders(spark: SparkSession, root, day=WORK_DAY) -> DataFrame:
    """Who works in each post on ``day``: the holder, or the last of a chain of substitutes.

    Where substitutes replace each other in a circle, no one can be named.
    """
    src = Tables.of(spark, root)
    ensure_checkpoint_dir(spark)
    live = src.jobs.where(
        (F.col("annulled") == 0) & (F.col("start_date") <= lit_date(day))
        & (is_open(F.col("end_date")) | (F.col("end_date") >= lit_date(day)))
    ).select("job_id", "post_id", "person_id", "tenure")
    columns = ["leave_id", "holder_job_id", "substitute_job_id", "registered_at"]
    leaves = src.leaves.select(*columns).unionByName(
        src.table("hr_records").where(F.col("kind") == "relief").select(*columns))
    current = leaves.where(F.to_date("registered_at") < lit_date(day)).join(
        live.select(F.col("job_id").alias("substitute_job_id")), "substitute_job_id", "left_semi")
    links = latest_per_key(current, ["holder_job_id"], [
        "registered_at", "leave_id", "substitute_job_id"]).select(
        F.col("holder_job_id").alias("start"), F.col("substitute_job_id").alias("next"))
    ends = chain_ends(links).select(F.col("start").alias("job_id"), "last", "steps")
    held = (live.where(code(F.col("tenure")) != SUBSTITUTE).select("job_id", "post_id")
            .join(ends.withColumn("replaced", F.lit(True)), "job_id", "left"))
    worker = F.when(F.col("replaced"), F.col("last")).otherwise(F.col("job_id"))
    people = live.select(F.col("job_id").alias("worker_job_id"), "person_id")
    return (held.withColumn("worker_job_id", worker).join(people, "worker_job_id", "left")
            .select("job_id", "post_id", "worker_job_id", "person_id",
                    F.when(F.col("replaced"), F.col("steps")).otherwise(0).alias("steps"),
                    F.col("worker_job_id").isNull().alias("circular")))


# DuckDB statements stating what the jobs above return, pair by pair and step by step.
AVAILABLE_SUBSTITUTES_SQL = """
WITH j AS (
  SELECT job_id, person_id, site_id, annulled, upper(trim(tenure)) AS tenure, start_date,
         nullif(end_date, DATE '1000-01-01') AS end_date,
         nullif(planned_end, DATE '1000-01-01') AS planned_end FROM jobs),
spans AS (
  SELECT l.leave_id, h.site_id, CAST(l.registered_at AS DATE) + 1 AS date_from,
         coalesce(s.end_date, h.planned_end) AS date_to
  FROM leaves l JOIN j h ON h.job_id = l.holder_job_id
  LEFT JOIN j s ON s.job_id = l.substitute_job_id),
served AS (
  SELECT p.leave_id, c.person_id, max(c.end_date) AS last
  FROM spans p JOIN j c ON c.site_id = p.site_id AND c.annulled = 0 AND c.tenure = 'S'
    AND c.end_date < p.date_from
  WHERE p.date_from <= p.date_to GROUP BY p.leave_id, c.person_id),
busy AS (
  SELECT DISTINCT v.leave_id, v.person_id
  FROM served v JOIN spans p ON p.leave_id = v.leave_id
  JOIN j b ON b.person_id = v.person_id AND b.annulled = 0 AND b.start_date <= p.date_to
    AND (b.end_date IS NULL OR b.end_date >= p.date_from)),
told AS (
  SELECT v.leave_id, v.person_id, v.last, b.person_id IS NULL AS is_free
  FROM served v LEFT JOIN busy b ON b.leave_id = v.leave_id AND b.person_id = v.person_id),
best AS (
  SELECT leave_id, person_id,
         row_number() OVER (PARTITION BY leave_id ORDER BY last DESC, person_id) AS place
  FROM told WHERE is_free),
counts AS (
  SELECT leave_id, count(*) AS candidates, sum(CASE WHEN is_free THEN 1 ELSE 0 END) AS free
  FROM told GROUP BY leave_id)
SELECT p.leave_id, p.site_id, p.date_from, p.date_to, coalesce(c.candidates, 0) AS candidates,
       coalesce(c.free, 0) AS free, b.person_id
FROM spans p LEFT JOIN counts c ON c.leave_id = p.leave_id
LEFT JOIN best b ON b.leave_id = p.leave_id AND b.place = 1
WHERE p.date_from <= p.date_to
"""

ACTUAL_POST_HOLDERS_SQL = f"""
WITH RECURSIVE live AS (
  SELECT job_id, post_id, person_id, upper(trim(tenure)) AS tenure FROM jobs
  WHERE annulled = 0 AND start_date <= {sql_date(WORK_DAY)}
    AND (end_date IS NULL OR end_date = DATE '1000-01-01' OR end_date >= {sql_date(WORK_DAY)})),
both_kinds AS (
  SELECT leave_id, holder_job_id, substitute_job_id, registered_at FROM leaves
  UNION ALL
  SELECT leave_id, holder_job_id, substitute_job_id, registered_at FROM hr_records
  WHERE kind = 'relief'),
ranked AS (
  SELECT holder_job_id, substitute_job_id,
         row_number() OVER (PARTITION BY holder_job_id ORDER BY registered_at DESC,
                            leave_id DESC NULLS LAST, substitute_job_id DESC) AS place
  FROM both_kinds WHERE CAST(registered_at AS DATE) < {sql_date(WORK_DAY)}
    AND substitute_job_id IN (SELECT job_id FROM live)),
links AS (
  SELECT holder_job_id, substitute_job_id FROM ranked
  WHERE place = 1 AND holder_job_id IS NOT NULL),
way AS (
  SELECT job_id, post_id, job_id AS reached, 0 AS steps FROM live WHERE tenure <> 'S'
  UNION ALL
  SELECT w.job_id, w.post_id, l.substitute_job_id, w.steps + 1
  FROM way w JOIN links l ON l.holder_job_id = w.reached WHERE w.steps < 50),
ends AS (SELECT * FROM way WHERE reached NOT IN (SELECT holder_job_id FROM links))
SELECT j.job_id, j.post_id, e.reached AS worker_job_id, p.person_id, e.steps, e.reached IS NULL AS circular
FROM live j LEFT JOIN ends e ON e.job_id = j.job_id LEFT JOIN live p ON p.job_id = e.reached
WHERE j.tenure <> 'S'
"""
