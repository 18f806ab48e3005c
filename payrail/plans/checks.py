"""Data-quality checks that gate the feeds before they run.

Each check is a DataFrame job. Counting checks return one row ``(check_name, violations,
blocking)``; listing checks return the offending rows, and the feed is blocked when any row
exists. :func:`feed_prechecks` gathers every check into one row per feed and check, which is
what a scheduler reads before starting a feed.

Plan shape. Every check is a filter on raw columns (pushed into the Parquet scan), at most
one equi-join on a key and one aggregate. Counts are global aggregates whose partial sums
are combined map-side, so a hot site or job costs nothing extra; listing checks shuffle
only on their join key, and a site holding a third of all rows becomes one AQE-split
partition rather than one task. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.audit import is_json
from payrail.functions.dates import lit_date, month_before, school_year_start_of
from payrail.functions.text import strip_ws
from payrail.plans.params import AS_OF, SENTINEL, WINDOW_END, sql_date
from payrail.sources.tables import Tables

# Interim and substitute jobs started after this day must have their end registered.
END_REGISTRATION_FROM = dt.date(2018, 3, 1)
# Jobs whose vacancy is from this year on are checked against termination annulments.
STALE_END_FROM_YEAR = 2019
# Grades mapped per school category; every other grade maps through a category-free row.
CATEGORY_GRADES = (3000, 3100)
# Months before as_of's month in which pending absences need a payroll roster.
ROSTER_LOOKBACK_MONTHS = 6

# Largest absolute quantity each feed's payroll layout holds.
QUANTITY_LIMIT = {
    "dd": 99.99, "di": 99.99, "he": 99.99, "vi": 99.99, "mu": 99.99,
    "ia": 99999.99, "ce": 99999.99,
}


def _one_row(counted: DataFrame, name: str, blocks: bool) -> DataFrame:
    """``counted`` has one row with ``violations``; add the name and the blocking flag."""
    return counted.select(
        F.lit(name).alias("check_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        ((F.coalesce(F.col("violations"), F.lit(0)) > 0) & F.lit(blocks)).alias("blocking"),
    )


def _grade_filter(col: Column, mapped_grades) -> Column:
    return F.lit(True) if mapped_grades is None else col.isin(*mapped_grades)


def _active_on(day) -> Column:
    return ((F.col("annulled") == 0) & (F.col("valid_from") <= lit_date(day))
            & (F.col("valid_to").isNull() | (F.col("valid_to") >= lit_date(day))))


def missing_end_registration(spark: SparkSession, root, mapped_grades=None) -> DataFrame:
    """Warn: unmigrated interim and substitute jobs with no registration of their end."""
    src = Tables.of(spark, root)
    counted = src.jobs.agg(F.count_if(
        F.col("tenure").isin("I", "S") & F.col("end_registered_at").isNull()
        & (F.col("start_date") > lit_date(END_REGISTRATION_FROM))
        & F.col("migrated_lot").isNull()
        & _grade_filter(F.col("grade_id"), mapped_grades)
    ).alias("violations"))
    return _one_row(counted, "missing_end_registration", blocks=False)


def stale_end_registration(spark: SparkSession, root) -> DataFrame:
    """Block: jobs whose end registration is missing or older than their latest annulment
    of a termination (an annulled termination must be registered again)."""
    src = Tables.of(spark, root)
    latest = (
        src.annulments.where((F.col("kind") == "CESE_DESIGNACION") & is_json(F.col("payload")))
        .groupBy("annulled_key").agg(F.max("registered_at").alias("annulled_at"))
    )
    jobs = src.jobs.where((F.col("vacancy_year") >= STALE_END_FROM_YEAR)
                          & F.col("migrated_lot").isNull()).select(
        F.col("job_id").cast("string").alias("annulled_key"), "end_registered_at")
    counted = jobs.join(latest, "annulled_key", "inner").agg(F.count_if(
        F.col("end_registered_at").isNull()
        | (F.to_date("end_registered_at") < F.to_date("annulled_at"))
    ).alias("violations"))
    return _one_row(counted, "stale_end_registration", blocks=True)


def unmapped_sites(spark: SparkSession, root, as_of=AS_OF, mapped_grades=None) -> DataFrame:
    """Block: sites with active assignments in mapped grades but no payroll site code."""
    src = Tables.of(spark, root)
    jobs = src.jobs.where(_grade_filter(F.col("grade_id"), mapped_grades)).select("job_id")
    active = (src.assignments.where(_active_on(as_of))
              .join(jobs, "job_id", "left_semi")
              .groupBy("site_id").agg(F.count("*").alias("active_assignments")))
    mapped = src.sites.where(F.col("payroll_code").isNotNull()).select("site_id")
    return active.join(mapped, "site_id", "left_anti").select(
        "site_id", F.col("active_assignments").cast("bigint"))


def missing_position_number(spark: SparkSession, root, as_of=AS_OF) -> DataFrame:
    """Warn: active permanent or interim assignments whose job has no position number."""
    src = Tables.of(spark, root)
    jobs = src.jobs.where(F.col("tenure").isin("E", "I") & F.col("position_number").isNull()) \
        .select("job_id", "tenure")
    return (src.assignments.where(_active_on(as_of)).select("assignment_id", "job_id")
            .join(jobs, "job_id", "inner")
            .select("assignment_id", "job_id", "tenure"))


def carried_over_leaves(spark: SparkSession, root, as_of=AS_OF) -> DataFrame:
    """Block: unmigrated live leaves from before the school year that run into it."""
    src = Tables.of(spark, root)
    year_start = lit_date(school_year_start_of(as_of))
    substitutes = src.jobs.where(
        (F.col("annulled") == 0)
        & (F.col("end_date").isNull() | (F.col("end_date") == lit_date(SENTINEL))
           | (F.col("end_date") >= year_start))
    ).select(F.col("job_id").alias("substitute_job_id"))
    working_holders = src.assignments.where(
        (F.col("annulled") == 0)
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= lit_date(as_of)))
    ).select(F.col("job_id").alias("holder_job_id")).distinct()
    return (
        src.leaves.where(F.col("migrated_lot").isNull()
                         & (F.to_date("registered_at") < year_start))
        .join(substitutes, "substitute_job_id", "left_semi")
        .join(working_holders, "holder_job_id", "left_semi")
        .select("leave_id", "holder_job_id", "substitute_job_id")
    )


def absences_without_roster(spark: SparkSession, root, as_of=AS_OF) -> DataFrame:
    """Block the deduction feed: recent site-months with pending deductible absences and no
    payroll roster to price them against."""
    src = Tables.of(spark, root)
    first = F.add_months(F.trunc(lit_date(as_of), "month"), -ROSTER_LOOKBACK_MONTHS)
    end = F.trunc(lit_date(as_of), "month")
    pending = (
        src.absences.where((F.col("state") == "P") & (F.col("cause_factor") == 1)
                           & (F.col("start_date") >= first) & (F.col("start_date") < end))
        .select("absence_id", "site_id",
                F.year("start_date").alias("year"), F.month("start_date").alias("month"))
        # Rows that arrive twice are copies: count each absence once.
        .groupBy("site_id", "year", "month")
        .agg(F.count_distinct("absence_id").alias("pending"))
    )
    # Distinct site-months first: the roster shrinks map-side to one row per key, so a
    # busy site's roster rows do not all travel to one task of the anti join.
    roster = src.roster.select("site_id", F.col("roster_year").alias("year"),
                               F.col("roster_month").alias("month")).distinct()
    return pending.join(roster, ["site_id", "year", "month"], "left_anti").select(
        "site_id", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("pending").cast("bigint"))


def _as_int(col: Column) -> Column:
    return strip_ws(col).try_cast("int")


def month_already_sent(spark: SparkSession, root, feed: str = "ia",
                       window_end=WINDOW_END) -> DataFrame:
    """Rows already in the outbox for the target month of the transit or election feed.

    Blocks ``ia``; for ``ce`` it only warns, since corrections of a month are valid there.
    """
    src = Tables.of(spark, root)
    year, month = month_before(window_end)
    counted = src.payroll_outbox.where(F.col("feed") == feed).agg(F.count_if(
        (_as_int(F.col("period_year")) == year) & (_as_int(F.col("period_month")) == month)
    ).alias("violations"))
    return counted.select(
        F.lit(feed).alias("feed"),
        F.col("violations").cast("bigint").alias("violations"),
        ((F.col("violations") > 0) & F.lit(feed == "ia")).alias("blocking"),
    )


def broken_rule(feed: Column, doc_number: Column, period_year: Column, period_month: Column,
                quantity: Column, start_date: Column, end_date: Column) -> Column:
    """The first payroll-layout rule a staged outbox row breaks, or NULL when it fits."""
    limit = None
    for name, value in QUANTITY_LIMIT.items():
        limit = (F.when(feed == name, F.lit(value)) if limit is None
                 else limit.when(feed == name, F.lit(value)))
    month_ok = period_month.rlike(r"^[0-9]+\z") & period_month.try_cast("int").between(1, 12)
    sentinel = lit_date(SENTINEL)
    return (
        F.when(~F.coalesce(doc_number.rlike(r"^[0-9]{7,9}\z"), F.lit(False)), F.lit("doc"))
        .when(~F.coalesce(period_year.rlike(r"^[0-9]{4}\z") & month_ok, F.lit(False)),
              F.lit("period"))
        .when(F.abs(quantity) > limit, F.lit("quantity"))
        .when(start_date.isNotNull() & end_date.isNotNull() & (start_date != sentinel)
              & (end_date != sentinel) & (end_date < start_date), F.lit("dates"))
    )


def with_layout_rule(outbox: DataFrame) -> DataFrame:
    """The staged rows with ``rule``: the first layout rule broken, NULL when the row fits."""
    return outbox.withColumn("rule", broken_rule(
        F.col("feed"), F.col("doc_number"), F.col("period_year"), F.col("period_month"),
        F.col("quantity"), F.col("start_date"), F.col("end_date")))


def outbox_validation(spark: SparkSession, root) -> DataFrame:
    """Outbox rows that do not fit the payroll layout, with the first rule each breaks."""
    src = Tables.of(spark, root)
    return (with_layout_rule(src.payroll_outbox)
            .where(F.col("rule").isNotNull())
            .select("outbox_id", "rule"))


def grade_category_violations(grade_map: DataFrame) -> DataFrame:
    """Mapping rows of grades outside the category-mapped ones that carry a category."""
    return grade_map.where(~F.col("grade_id").isin(*CATEGORY_GRADES)
                           & F.col("category").isNotNull())


def invalid_grade_categories(grade_map: DataFrame) -> DataFrame:
    """Block: one count row over a (grade_id, category, ...) mapping table."""
    counted = grade_category_violations(grade_map).agg(F.count("*").alias("violations"))
    return _one_row(counted, "invalid_grade_categories", blocks=True)


def recorded_grade_categories(spark: SparkSession, root) -> DataFrame:
    """:func:`invalid_grade_categories` over the grades recorded with HR."""
    return invalid_grade_categories(Tables.of(spark, root).table("hr_records")
                                    .where(F.col("kind") == "grade"))


def _listing(rows: DataFrame, name: str, blocks: bool) -> DataFrame:
    return _one_row(rows.agg(F.count("*").alias("violations")), name, blocks)


def feed_prechecks(spark: SparkSession, root, as_of=AS_OF, window_end=WINDOW_END,
                   mapped_grades=None, grade_map: DataFrame | None = None) -> DataFrame:
    """Every pre-check of every feed: one row per feed and check.

    ``blocking`` is true when the check failed and it stops its feed; a feed runs only when
    none of its rows block. The classroom-hours, overtime and per-diem feeds have no checks.
    """
    src = Tables.of(spark, root)
    parts = [
        ("di", missing_end_registration(spark, src, mapped_grades)),
        ("di", stale_end_registration(spark, src)),
        ("di", _listing(unmapped_sites(spark, src, as_of, mapped_grades), "unmapped_sites", True)),
        ("di", _listing(missing_position_number(spark, src, as_of),
                        "missing_position_number", False)),
        ("di", _listing(carried_over_leaves(spark, src, as_of), "carried_over_leaves", True)),
        ("mu", _listing(absences_without_roster(spark, src, as_of),
                        "absences_without_roster", True)),
    ]
    if grade_map is not None:
        parts.append(("di", invalid_grade_categories(grade_map)))
    for feed in ("ia", "ce"):
        parts.append((feed, month_already_sent(spark, src, feed, window_end).select(
            F.lit("month_already_sent").alias("check_name"), "violations", "blocking")))
    out = None
    for feed, frame in parts:
        frame = frame.select(F.lit(feed).alias("feed"), "check_name", "violations", "blocking")
        out = frame if out is None else out.unionByName(frame)
    return out


# DuckDB statements stating what the checks return for the example run.
_AS_OF = sql_date(AS_OF)
_YEAR_START = sql_date(school_year_start_of(AS_OF))
_TARGET = month_before(WINDOW_END)
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

MISSING_END_REGISTRATION_SQL = """
SELECT 'missing_end_registration' AS check_name,
       CAST(count(*) FILTER (WHERE tenure IN ('I', 'S') AND end_registered_at IS NULL
            AND start_date > DATE '2018-03-01' AND migrated_lot IS NULL) AS BIGINT) AS violations,
       false AS blocking
FROM jobs
"""

INVALID_GRADE_CATEGORIES_SQL = """
SELECT 'invalid_grade_categories' AS check_name, CAST(count(*) AS BIGINT) AS violations,
       count(*) > 0 AS blocking
FROM hr_records WHERE kind = 'grade' AND grade_id NOT IN (3000, 3100) AND category IS NOT NULL
"""

STALE_END_REGISTRATION_SQL = f"""
WITH latest AS (
  SELECT annulled_key, max(registered_at) AS annulled_at FROM annulments
  WHERE kind = 'CESE_DESIGNACION' AND payload IS NOT NULL
    AND json_valid({_TRIM.format('payload')}) AND {_TRIM.format('payload')} <> ''
  GROUP BY annulled_key),
hits AS (
  SELECT count(*) AS n FROM jobs j JOIN latest l ON CAST(j.job_id AS VARCHAR) = l.annulled_key
  WHERE j.vacancy_year >= 2019 AND j.migrated_lot IS NULL
    AND (j.end_registered_at IS NULL OR CAST(j.end_registered_at AS DATE) < CAST(l.annulled_at AS DATE)))
SELECT 'stale_end_registration' AS check_name, CAST(n AS BIGINT) AS violations, n > 0 AS blocking
FROM hits
"""

UNMAPPED_SITES_SQL = f"""
SELECT a.site_id, CAST(count(*) AS BIGINT) AS active_assignments
FROM assignments a
WHERE a.annulled = 0 AND a.valid_from <= {_AS_OF} AND (a.valid_to IS NULL OR a.valid_to >= {_AS_OF})
  AND EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = a.job_id)
  AND NOT EXISTS (SELECT 1 FROM sites s WHERE s.site_id = a.site_id AND s.payroll_code IS NOT NULL)
GROUP BY a.site_id
"""

MISSING_POSITION_NUMBER_SQL = f"""
SELECT a.assignment_id, a.job_id, j.tenure
FROM assignments a JOIN jobs j ON j.job_id = a.job_id
WHERE a.annulled = 0 AND a.valid_from <= {_AS_OF} AND (a.valid_to IS NULL OR a.valid_to >= {_AS_OF})
  AND j.tenure IN ('E', 'I') AND j.position_number IS NULL
"""

CARRIED_OVER_LEAVES_SQL = f"""
SELECT l.leave_id, l.holder_job_id, l.substitute_job_id
FROM leaves l JOIN jobs s ON s.job_id = l.substitute_job_id
WHERE l.migrated_lot IS NULL AND s.annulled = 0
  AND CAST(l.registered_at AS DATE) < {_YEAR_START}
  AND (s.end_date IS NULL OR s.end_date = DATE '1000-01-01' OR s.end_date >= {_YEAR_START})
  AND EXISTS (SELECT 1 FROM assignments a WHERE a.job_id = l.holder_job_id AND a.annulled = 0
              AND (a.valid_to IS NULL OR a.valid_to >= {_AS_OF}))
"""

ABSENCES_WITHOUT_ROSTER_SQL = f"""
WITH p AS (
  SELECT DISTINCT absence_id, site_id, CAST(year(start_date) AS INTEGER) AS year,
         CAST(month(start_date) AS INTEGER) AS month
  FROM absences
  WHERE state = 'P' AND cause_factor = 1
    AND start_date >= date_trunc('month', {_AS_OF}) - INTERVAL 6 MONTH
    AND start_date < date_trunc('month', {_AS_OF}))
SELECT site_id, year, month, CAST(count(*) AS BIGINT) AS pending
FROM p
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.site_id = p.site_id
                  AND r.roster_year = p.year AND r.roster_month = p.month)
GROUP BY site_id, year, month
"""

MONTH_ALREADY_SENT_SQL = f"""
SELECT 'ia' AS feed, CAST(count(*) AS BIGINT) AS violations, count(*) > 0 AS blocking
FROM payroll_outbox
WHERE feed = 'ia'
  AND TRY_CAST({_TRIM.format('period_year')} AS INTEGER) = {_TARGET[0]}
  AND TRY_CAST({_TRIM.format('period_month')} AS INTEGER) = {_TARGET[1]}
"""

OUTBOX_VALIDATION_SQL = """
WITH r AS (
  SELECT outbox_id,
    CASE
      WHEN doc_number IS NULL OR NOT regexp_full_match(doc_number, '[0-9]{7,9}') THEN 'doc'
      WHEN period_year IS NULL OR NOT regexp_full_match(period_year, '[0-9]{4}')
           OR period_month IS NULL OR NOT regexp_full_match(period_month, '[0-9]+')
           OR TRY_CAST(period_month AS INTEGER) NOT BETWEEN 1 AND 12 THEN 'period'
      WHEN abs(quantity) > CASE WHEN feed IN ('ia', 'ce') THEN 99999.99
                                WHEN feed IN ('dd', 'di', 'he', 'vi', 'mu') THEN 99.99 END
           THEN 'quantity'
      WHEN start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <> DATE '1000-01-01'
           AND end_date <> DATE '1000-01-01' AND end_date < start_date THEN 'dates'
    END AS rule
  FROM payroll_outbox)
SELECT outbox_id, rule FROM r WHERE rule IS NOT NULL
"""
