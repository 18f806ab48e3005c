"""Transit-benefit (``ia``) and election-pay (``ce``) feeds.

Transit: a transit pass is a taxable benefit. For each pass holder the feed counts commuting
days in the target month (the month before the run window's end) from the weekly hours and
class weekdays of the holder's assignments at the pass's site, prices them at a daily rate
and sends a plus and a minus entry that net to zero.

Election pay: people choose cash or time off for election duty, in versions. The feed pays
the newest unsent cash choice when it differs from the last one sent, and reverses the last
cash choice sent when it was replaced.

Plan shape. Passes of one month are a filtered scan of the claims; they meet assignments
and jobs through equi-joins on (person, site) and job, so each shuffle is keyed by person
and grows with the data, never by a broadcast of an unbounded side. Per-person totals are
partial aggregates combined map-side. Election versions are ordered inside a window
partitioned by (election, person): one election holding a third of all rows still spreads
over as many partitions as it has people.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.dates import lit_date, month_before
from payrail.operators.temporal import latest_per_key, previous_matching
from payrail.operators.updates import update_from
from payrail.plans.params import SENTINEL, WINDOW_END
from payrail.sources.tables import Tables

TRANSIT_PASS = 3
TRANSIT_DAILY_RATE = 12
TRANSIT_PLUS_CODE = "740016"
TRANSIT_MINUS_CODE = "740017"
# Below this many weekly hours commuting days follow the hours; from it on, a full week.
FULL_WEEK_HOURS = 20
HOURS_PER_DAY = "6.5"
FULL_WEEK_DAYS = 5

# Example transit run: the window ending on 1 August prices July's passes.
TRANSIT_WINDOW_END = dt.datetime(2020, 8, 1)

ELECTION_PAY_CODE = "643275"
# Elections count only when held before this day of the month before the window's end.
ELECTION_CUTOFF_DAY = 20
CASH = "dinero"
TIME_OFF = "licencia"
ATTENDANCE = "asistencia"
DUTY = "actuacion"


def weeks_in_month(month: Column) -> Column:
    """Teaching weeks of a calendar month: 0 in January, 3.25 in April and September,
    2.17 in July and 4.34 otherwise (school holidays shorten those months)."""
    return (F.when(month == 1, F.lit(0).cast("decimal(5,2)"))
            .when(month.isin(4, 9), F.lit("3.25").cast("decimal(5,2)"))
            .when(month == 7, F.lit("2.17").cast("decimal(5,2)"))
            .otherwise(F.lit("4.34").cast("decimal(5,2)")))


def class_weekdays_of(assignments: DataFrame) -> DataFrame:
    """(assignment_id, weekday) for each distinct weekday code of each live assignment."""
    return (assignments.where(F.col("annulled") == 0)
            .select("assignment_id",
                    F.explode(F.array_distinct(F.col("class_days"))).alias("weekday"))
            .where(F.col("weekday").isNotNull()))


def class_weekdays(spark: SparkSession, root) -> DataFrame:
    """Weekdays on which each live assignment teaches."""
    src = Tables.of(spark, root)
    return class_weekdays_of(src.assignments)


def _target(window_end) -> tuple[int, int]:
    return month_before(window_end)


def pass_holders(claims: DataFrame, year: int, month: int) -> DataFrame:
    """(person_id, site_id) of live passes with trips issued in the month."""
    return (claims.where((F.col("comp_type") == TRANSIT_PASS)
                         & (F.col("claim_year") == year) & (F.col("claim_month") == month)
                         & (F.col("annulled_on").isNull()
                            | (F.col("annulled_on") == lit_date(SENTINEL)))
                         & (F.col("quantity") > 0))
            .select("person_id", "site_id").distinct())


def with_further_passes(claims: DataFrame, hr_records: DataFrame) -> DataFrame:
    """The monthly claims, and the passes that other offices issued."""
    return claims.unionByName(hr_records.where(F.col("kind") == "pass").select(*claims.columns))


def taxable_days_of(claims: DataFrame, jobs: DataFrame, assignments: DataFrame,
                    year: int, month: int, count_hours_once: bool = False) -> DataFrame:
    """Commuting days in (year, month) for each pass holder with a counted assignment.

    ``H`` adds an assignment's weekly hours once per class-day entry (once when it has
    none), as the payroll rule does; with ``count_hours_once`` each assignment's hours
    count once. ``D`` counts the distinct class weekdays.
    """
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    last = F.last_day(first)
    holders = pass_holders(claims, year, month)
    live_jobs = (jobs.where(F.col("annulled") == 0).select("job_id", "person_id")
                 .join(holders.select("person_id"), "person_id", "left_semi"))
    counted = (
        assignments.where((F.col("annulled") == 0)
                          & (F.col("valid_from").isNull() | (F.col("valid_from") <= last))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") >= first)))
        .select("assignment_id", "job_id", "site_id", "weekly_hours", "class_days")
        .join(live_jobs, "job_id", "inner")
        .join(holders, ["person_id", "site_id"], "left_semi")
    )
    # One row per class-day entry (one row with no day when the list is empty or NULL):
    # summing weekly hours over these rows adds them once per entry, and the distinct
    # days are a plain count; both aggregate map-side, nothing is gathered per person.
    per_entry = counted.select("person_id", "weekly_hours",
                               F.posexplode_outer("class_days").alias("pos", "day"))
    counted_hours = (F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.col("weekly_hours"))
                     if count_hours_once else F.col("weekly_hours"))
    per_person = per_entry.groupBy("person_id").agg(
        F.sum(counted_hours).cast("decimal(9,2)").alias("weekly_hours"),
        F.count_distinct("day").alias("weekdays"),
    )
    h = F.col("weekly_hours")
    by_hours = F.when(h < FULL_WEEK_HOURS, F.ceil(h / F.lit(HOURS_PER_DAY).cast("decimal(3,1)"))) \
        .otherwise(F.lit(FULL_WEEK_DAYS))
    base = F.greatest(F.col("weekdays").cast("decimal(10,0)"), by_hours.cast("decimal(10,0)"))
    return per_person.select(
        "person_id", "weekly_hours", F.col("weekdays").cast("int"),
        F.floor(base * weeks_in_month(F.lit(month))).cast("int").alias("days"),
    )


def taxable_days(spark: SparkSession, root, window_end=TRANSIT_WINDOW_END) -> DataFrame:
    """Commuting days in the target month for each transit pass holder."""
    src = Tables.of(spark, root)
    year, month = _target(window_end)
    return taxable_days_of(src.monthly_claims, src.jobs, src.assignments, year, month)


def transit_benefit_feed(spark: SparkSession, root, window_end=TRANSIT_WINDOW_END,
                         daily_rate=TRANSIT_DAILY_RATE) -> DataFrame:
    """Taxable value of transit passes: a plus and a minus entry per holder, netting to 0."""
    src = Tables.of(spark, root)
    year, month = _target(window_end)
    days = taxable_days_of(src.monthly_claims, src.jobs, src.assignments, year, month)
    amount = (F.col("days") * F.lit(daily_rate)).cast("decimal(9,2)")
    entries = F.array(
        F.struct(F.lit(TRANSIT_PLUS_CODE).alias("pay_code"), amount.alias("amount")),
        F.struct(F.lit(TRANSIT_MINUS_CODE).alias("pay_code"),
                 (-amount).cast("decimal(9,2)").alias("amount")),
    )
    return days.select(
        "person_id", F.lit(year).alias("period_year"), F.lit(month).alias("period_month"),
        "days", F.inline(entries),
    ).select("person_id", "period_year", "period_month", "pay_code", "days", "amount")


def _norm(col: Column) -> Column:
    return F.lower(F.trim(col))


def _rate(duty: Column, attendance: Column, duty_rate: Column) -> Column:
    return F.when(duty == ATTENDANCE, attendance).when(duty == DUTY, duty_rate)


def election_changes(options: DataFrame, window_end=WINDOW_END) -> DataFrame:
    """Per (election, person): the latest option and the last option sent before it."""
    year, month = _target(window_end)
    cutoff = F.make_date(F.lit(year), F.lit(month), F.lit(ELECTION_CUTOFF_DAY))
    version = F.struct(
        "option_id", _norm(F.col("duty_type")).alias("duty"),
        _norm(F.col("compensation")).alias("comp"), "sent_at",
        "rate_attendance", "rate_duty", "election_date",
    )
    keys = ["election_id", "person_id"]
    versions = (options.where(F.col("election_date") < cutoff)
                .select(*keys, "option_id", version.alias("v")))
    sent = previous_matching(keys, ["option_id"], F.col("v.sent_at").isNotNull(), F.col("v"))
    return (latest_per_key(versions.withColumn("sent", sent), keys, ["option_id"])
            .select(*keys, F.col("v").alias("latest"), "sent"))


def election_rows(changes: DataFrame) -> DataFrame:
    """Pay and reversal rows of :func:`election_changes`."""
    latest, sent = F.col("latest"), F.col("sent")
    differs = ~(latest["duty"].eqNullSafe(sent["duty"]) & latest["comp"].eqNullSafe(sent["comp"]))
    pay = (latest["comp"] == CASH) & latest["sent_at"].isNull() & (sent.isNull() | differs)
    reverse = (sent.isNotNull() & (sent["comp"] == CASH)
               & (latest["sent_at"].isNull() | (latest["comp"] == TIME_OFF)) & differs)
    pay_rate = _rate(latest["duty"], latest["rate_attendance"], latest["rate_duty"])
    reverse_rate = _rate(sent["duty"], sent["rate_attendance"], sent["rate_duty"])
    rows = F.array(
        F.when(pay & pay_rate.isNotNull(), F.struct(
            F.lit("pay").alias("kind"), latest["option_id"].alias("option_id"),
            pay_rate.cast("decimal(9,2)").alias("amount"))),
        F.when(reverse & reverse_rate.isNotNull(), F.struct(
            F.lit("reversal").alias("kind"), sent["option_id"].alias("option_id"),
            (-reverse_rate).cast("decimal(9,2)").alias("amount"))),
    )
    day = latest["election_date"]
    return (
        changes.select("election_id", "person_id", day.alias("election_date"),
                       F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r"))
        .select("election_id", "person_id", F.col("r.kind").alias("kind"),
                F.col("r.option_id").alias("option_id"),
                F.year("election_date").alias("period_year"),
                F.month("election_date").alias("period_month"),
                F.lit(ELECTION_PAY_CODE).alias("pay_code"), F.col("r.amount").alias("amount"))
    )


def election_pay_feed(spark: SparkSession, root, window_end=WINDOW_END,
                      published_reversals: DataFrame | None = None) -> DataFrame:
    """Price changes in election-duty choices as pay and reversal rows.

    ``published_reversals`` (election_id, person_id, option_id) lists reversals that earlier
    runs already sent; they are not sent again, so a change from cash to time off is
    reversed once.
    """
    src = Tables.of(spark, root)
    rows = election_rows(election_changes(src.election_options, window_end))
    if published_reversals is not None:
        seen = published_reversals.select("election_id", "person_id", "option_id") \
            .withColumn("kind", F.lit("reversal"))
        rows = rows.join(seen, ["election_id", "person_id", "option_id", "kind"], "left_anti")
    return rows


def paid_options(rows: DataFrame, run_time) -> DataFrame:
    """The options that ``rows`` pay, as sent at ``run_time``."""
    return (rows.where(F.col("kind") == "pay").select("option_id").distinct()
            .withColumn("sent_at", F.lit(str(run_time)).cast("timestamp_ntz")))


def stamp_sent_options(options: DataFrame, rows: DataFrame, run_time) -> DataFrame:
    """The options table's next state: options paid by ``rows`` get ``sent_at = run_time``."""
    return update_from(options, paid_options(rows, run_time), ["option_id"], {"sent_at": "sent_at"})


# DuckDB statements stating what the feeds return for the example run.
_TARGET = month_before(TRANSIT_WINDOW_END)
_WEEKS = {1: "0", 4: "3.25", 9: "3.25", 7: "2.17"}.get(_TARGET[1], "4.34")
_ELECTION_TARGET = month_before(WINDOW_END)

CLASS_WEEKDAYS_SQL = """
SELECT DISTINCT assignment_id, d AS weekday
FROM (SELECT assignment_id, unnest(class_days) AS d FROM assignments WHERE annulled = 0)
WHERE d IS NOT NULL
"""

_TAXABLE_CTE = f"""
WITH holders AS (
  SELECT DISTINCT person_id, site_id FROM monthly_claims
  WHERE comp_type = 3 AND claim_year = {_TARGET[0]} AND claim_month = {_TARGET[1]}
    AND (annulled_on IS NULL OR annulled_on = DATE '1000-01-01') AND quantity > 0),
counted AS (
  SELECT j.person_id, a.assignment_id, a.weekly_hours, a.class_days
  FROM assignments a JOIN jobs j ON j.job_id = a.job_id
  WHERE a.annulled = 0 AND j.annulled = 0
    AND (a.valid_from IS NULL OR a.valid_from <= last_day(make_date({_TARGET[0]}, {_TARGET[1]}, 1)))
    AND (a.valid_to IS NULL OR a.valid_to >= make_date({_TARGET[0]}, {_TARGET[1]}, 1))
    AND EXISTS (SELECT 1 FROM holders h WHERE h.person_id = j.person_id AND h.site_id = a.site_id)),
hours AS (
  SELECT person_id,
         CAST(sum(weekly_hours * greatest(coalesce(len(class_days), 0), 1)) AS DECIMAL(9,2)) AS h
  FROM counted GROUP BY person_id),
wdays AS (
  SELECT p.person_id, count(DISTINCT d.day) AS d
  FROM (SELECT DISTINCT person_id FROM counted) p
  LEFT JOIN (SELECT person_id, unnest(class_days) AS day FROM counted) d
    ON d.person_id = p.person_id
  GROUP BY p.person_id),
taxable AS (
  SELECT h.person_id, h.h AS weekly_hours, CAST(w.d AS INTEGER) AS weekdays,
         CAST(floor(greatest(CAST(w.d AS DECIMAL(10,0)),
                             CASE WHEN h.h < 20 THEN CAST(ceil(h.h / 6.5) AS DECIMAL(10,0))
                                  ELSE 5 END) * {_WEEKS}) AS INTEGER) AS days
  FROM hours h JOIN wdays w ON w.person_id = h.person_id)
"""

TAXABLE_DAYS_SQL = _TAXABLE_CTE + "SELECT person_id, weekly_hours, weekdays, days FROM taxable"

TRANSIT_BENEFIT_FEED_SQL = _TAXABLE_CTE + f"""
SELECT person_id, {_TARGET[0]} AS period_year, {_TARGET[1]} AS period_month,
       '740016' AS pay_code, days, CAST(12 * days AS DECIMAL(9,2)) AS amount FROM taxable
UNION ALL
SELECT person_id, {_TARGET[0]}, {_TARGET[1]}, '740017', days,
       CAST(-12 * days AS DECIMAL(9,2)) FROM taxable
"""

ELECTION_PAY_FEED_SQL = f"""
WITH o AS (
  SELECT election_id, person_id, option_id, lower(trim(duty_type)) AS duty,
         lower(trim(compensation)) AS comp, sent_at, rate_attendance, rate_duty, election_date
  FROM election_options
  WHERE election_date < make_date({_ELECTION_TARGET[0]}, {_ELECTION_TARGET[1]}, 20)),
latest AS (
  SELECT * FROM o WHERE NOT EXISTS (
    SELECT 1 FROM o o2 WHERE o2.election_id = o.election_id AND o2.person_id = o.person_id
      AND o2.option_id > o.option_id)),
pairs AS (
  SELECT l.*, s.option_id AS s_id, s.duty AS s_duty, s.comp AS s_comp,
         s.rate_attendance AS s_att, s.rate_duty AS s_rduty
  FROM latest l LEFT JOIN o s
    ON s.election_id = l.election_id AND s.person_id = l.person_id AND s.option_id < l.option_id
   AND s.sent_at IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM o s2 WHERE s2.election_id = l.election_id
        AND s2.person_id = l.person_id AND s2.sent_at IS NOT NULL
        AND s2.option_id < l.option_id AND s2.option_id > s.option_id))
SELECT election_id, person_id, 'pay' AS kind, option_id,
       CAST(year(election_date) AS INTEGER) AS period_year,
       CAST(month(election_date) AS INTEGER) AS period_month, '643275' AS pay_code,
       CAST(CASE duty WHEN 'asistencia' THEN rate_attendance WHEN 'actuacion' THEN rate_duty END
            AS DECIMAL(9,2)) AS amount
FROM pairs
WHERE comp = 'dinero' AND sent_at IS NULL
  AND (s_id IS NULL OR duty IS DISTINCT FROM s_duty OR comp IS DISTINCT FROM s_comp)
  AND duty IN ('asistencia', 'actuacion')
UNION ALL
SELECT election_id, person_id, 'reversal', s_id,
       CAST(year(election_date) AS INTEGER), CAST(month(election_date) AS INTEGER), '643275',
       CAST(-(CASE s_duty WHEN 'asistencia' THEN s_att WHEN 'actuacion' THEN s_rduty END)
            AS DECIMAL(9,2))
FROM pairs
WHERE s_id IS NOT NULL AND s_comp = 'dinero' AND (sent_at IS NULL OR comp = 'licencia')
  AND (duty IS DISTINCT FROM s_duty OR comp IS DISTINCT FROM s_comp)
  AND s_duty IN ('asistencia', 'actuacion')
"""
