"""Person position reports: appointments, HR assignments, payroll roster and hours in force.

These answer "what does this person hold, and for how many hours" from three sides: the
appointment rows sent to payroll, the HR assignments with their leaves, and the monthly
payroll roster. They run for everyone at once; ``docs`` narrows a report to the requested
documents at the scan.

Plan shape. Per-person lists (leave notes, roster months) are aggregated on the smallest
key that carries them (the holder job, the roster position) *before* the join to the
wider side, so the join moves one row per key. Timelines aggregate their day deltas per
(person, day) first: the window that runs the balance then holds at most one row per
distinct change day of a person, whatever the number of source rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.functions.dates import (
    SENTINEL, as_date, from_sentinel, lit_date, school_year_start_of,
)
from payrail.functions.text import digits_only
from payrail.operators.temporal import ordered_join
from payrail.plans.params import AS_OF, RESERVATION_STATUS, sql_date
from payrail.sources.tables import Tables

# Appointment statuses that reserve a post; plus this offset, they cancel the reservation.
RESERVING_STATUSES = (2, 3, 4, 5, 6, 7, 9)
CANCELLED_OFFSET = 100
# End reason of an appointment that was annulled.
ANNULLED_REASON = 99
HELD_COLUMNS = ("doc_number", "site_code", "position_number", "pay_cycle", "quantity",
                "start_date", "end_date", "end_reason", "tombstone")
# Positions that ended earlier are not reported.
POSITIONS_SINCE = dt.date(2019, 3, 1)
TERMINATION_STATUS = 8
# Leave causes noted on an HR assignment.
NOTED_LEAVE_CAUSES = (6, 7, 15, 16, 17, 20, 39, 40, 42, 43, 162)
COORDINATION_SUBJECT = 75
# Example school year of the hours timeline.
TIMELINE_YEAR = 2020


def _docs_filter(col: Column, docs) -> Column:
    docs = [str(d) for d in (docs or ())]
    return F.lit(True) if not docs else digits_only(col).isin(*docs)


def _date_text(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd")


def _range_text(frm: Column, to: Column) -> Column:
    return F.concat(F.coalesce(_date_text(frm), F.lit("")), F.lit(" - "),
                    F.coalesce(_date_text(to), F.lit("")))


def _status_label() -> Column:
    """What an appointment row says, in words."""
    status = F.col("status")
    return (F.when(F.col("end_reason") == ANNULLED_REASON, "annulled")
            .when(status == TERMINATION_STATUS, "ended")
            .when(status.isin(*RESERVING_STATUSES), "reserved")
            .when((status - CANCELLED_OFFSET).isin(*RESERVING_STATUSES), "reservation cancelled")
            .otherwise("appointed"))


def appointment_history(spark: SparkSession, root, as_of=AS_OF, docs=()) -> DataFrame:
    """Appointment rows sent to payroll that are open or end this school year or later.

    Hours are the row's quantity rounded to two decimals. Rows with a status above 1 other
    than a termination carry the reserved date range as text.
    """
    src = Tables.of(spark, root)
    first_year = school_year_start_of(as_of).year
    end = from_sentinel(F.col("end_date"))
    rows = src.payroll_outbox.where(
        (F.col("feed") == "di") & _docs_filter(F.col("doc_number"), docs)
        & (end.isNull() | (F.year(end) >= first_year)))
    reserving = (F.col("status") > 1) & (F.col("status") != TERMINATION_STATUS)
    return rows.select(
        "outbox_id", "doc_number", "job_id", "site_code", "position_number", "pay_cycle",
        "status", "start_date", end.alias("end_date"), "end_reason",
        F.round(F.col("quantity"), 2).cast("decimal(9,2)").alias("hours"),
        F.when(reserving, _range_text(F.col("start_date"), end)).alias("reserved_range"),
        _status_label().alias("label"),
        "load_date", "processed_date", "result",
    )


def leave_notes(jobs: DataFrame, leaves: DataFrame, as_of) -> DataFrame:
    """Per holder job, its noted leaves as one text ordered by start: 'cause 6: from - to'.

    A leave runs from the day after its date (not before the holder's start) to its
    substitute's end, else the holder's end. Inverted ranges, ranges with neither end,
    annulled substitutes and substitutes who ended before their vacancy was published or
    before the school year's first calendar year are left out.
    """
    first_year = school_year_start_of(as_of).year
    holders = jobs.select(F.col("job_id").alias("holder_job_id"),
                          F.col("start_date").alias("S"), from_sentinel(F.col("end_date")).alias("E"))
    subs = jobs.where(F.col("annulled") == 0).select(
        F.col("job_id").alias("substitute_job_id"),
        from_sentinel(F.col("end_date")).alias("R"),
        F.to_date("vacancy_published_at").alias("published"))
    noted = (
        leaves.where(F.col("cause_id").isin(*NOTED_LEAVE_CAUSES))
        .join(subs, "substitute_job_id", "inner")
        .join(holders, "holder_job_id", "inner")
        .select("holder_job_id", "leave_id", "cause_id", "R", "published",
                F.greatest(F.col("S"), F.date_add(F.to_date("registered_at"), 1)).alias("n_from"),
                F.coalesce(F.col("R"), F.col("E")).alias("n_to"))
        .where(~(F.col("n_from").isNull() & F.col("n_to").isNull())
               & ~F.coalesce(F.col("n_to") < F.col("n_from"), F.lit(False))
               & ~F.coalesce(F.col("R") < F.col("published"), F.lit(False))
               & ~F.coalesce(F.year("R") < first_year, F.lit(False)))
    )
    text = F.concat(F.lit("cause "), F.col("cause_id").cast("string"), F.lit(": "),
                    _range_text(F.col("n_from"), F.col("n_to")))
    return noted.groupBy(F.col("holder_job_id").alias("job_id")).agg(
        ordered_join(text, F.struct("n_from", "leave_id"), "; ").alias("leave_notes"))


def hr_positions(spark: SparkSession, root, as_of=AS_OF, docs=()) -> DataFrame:
    """HR assignments in force this school year, with label, hours and ordered leave notes."""
    src = Tables.of(spark, root)
    year_start = lit_date(school_year_start_of(as_of))
    people = src.people.where(_docs_filter(F.col("doc_number"), docs)).select(
        "person_id", digits_only(F.col("doc_number")).alias("doc_number"))
    jobs = src.jobs.where(F.col("annulled") == 0).select(
        "job_id", "person_id", "post_id", "tenure", "position_number")
    assignments = src.assignments.where(
        (F.col("annulled") == 0) & (F.col("valid_from") <= lit_date(as_of))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= year_start)))
    label = F.when(F.col("subject_id").isNotNull(),
                   F.concat(F.lit("subject "), F.col("subject_id").cast("string"))) \
        .otherwise(F.concat(F.lit("post "), F.col("post_id").cast("string")))
    return (
        assignments.join(jobs, "job_id", "inner")
        .join(people, "person_id", "inner")
        .join(leave_notes(src.jobs, src.leaves, as_of), "job_id", "left")
        .select("person_id", "doc_number", "assignment_id", "job_id", "site_id",
                label.alias("label"), F.trim("tenure").alias("tenure"), "position_number",
                F.col("weekly_hours").cast("decimal(9,2)").alias("weekly_hours"),
                "valid_from", "valid_to", "leave_notes")
    )


def _held_and_reserved(outbox: DataFrame, docs=()) -> tuple[DataFrame, DataFrame]:
    """Each job's newest appointment row, and its reservations that no later row cancels.

    Rows that payroll gave an unknown result don't count. Statuses of reservations, and the
    same plus 100 for their cancellations, tell the rows apart; any other status, and none, is
    an appointment. Open ends come as NULL.
    """
    rows = outbox.where(
        (F.col("feed") == "di") & F.col("job_id").isNotNull()
        & (F.col("result").isNull() | F.col("result").isin("", "OK", "ERROR", "PE"))
        & _docs_filter(F.col("doc_number"), docs)
    ).withColumn("end_date", from_sentinel(F.col("end_date")))
    reserving = F.coalesce(F.col("status").isin(*RESERVING_STATUSES), F.lit(False))
    cancelling = F.coalesce((F.col("status") - CANCELLED_OFFSET).isin(*RESERVING_STATUSES),
                            F.lit(False))
    held = (rows.where(~reserving & ~cancelling).groupBy("job_id")
            .agg(F.max_by(F.struct(*HELD_COLUMNS), "outbox_id").alias("held"))
            .select("job_id", "held.*"))
    # One group holds a reservation's rows and its cancellations: no join is needed.
    reserved = (
        rows.where(reserving | cancelling)
        .withColumn("cancels", cancelling)
        .withColumn("status", F.when(F.col("cancels"), F.col("status") - CANCELLED_OFFSET)
                    .otherwise(F.col("status")))
        .groupBy("job_id", "start_date", "status")
        .agg(F.max(F.when(F.col("cancels"), F.col("outbox_id"))).alias("cancelled"),
             F.collect_set(F.when(~F.col("cancels"), F.struct("outbox_id", "end_date"))).alias("sent"))
        .select("job_id", "start_date", "status", "cancelled", F.explode("sent").alias("one"))
        .where(F.col("cancelled").isNull() | (F.col("one.outbox_id") > F.col("cancelled")))
        .select("job_id", "status", "start_date", F.col("one.end_date").alias("end_date")))
    return held, reserved


def _covers(day: Column) -> Column:
    """Whether a row's dates hold the day; a missing date is open."""
    return (F.coalesce(F.col("start_date") <= day, F.lit(True))
            & F.coalesce(F.col("end_date") >= day, F.lit(True)))


def _withdrawn() -> Column:
    """Whether an appointment row takes the appointment back."""
    return (F.coalesce(F.col("end_reason") == ANNULLED_REASON, F.lit(False))
            | F.coalesce(F.col("tombstone") != 0, F.lit(False)))


def payroll_positions(spark: SparkSession, root, as_of=AS_OF, docs=(),
                      since=POSITIONS_SINCE) -> DataFrame:
    """Each job's appointment as payroll has it, with hours and notes on its reservations.

    Appointments taken back, or ended before ``since``, are left out. A note tells status and
    dates of a reservation that is open or ends in the year of ``as_of`` or later.
    """
    src = Tables.of(spark, root)
    held, reserved = _held_and_reserved(src.payroll_outbox, docs)

    def text(date: str) -> Column:
        return F.coalesce(_date_text(F.col(date)), F.lit(SENTINEL.isoformat()))

    note = F.concat(F.col("status").cast("string"), F.lit(": "), text("start_date"), F.lit(" a "),
                    text("end_date"))
    notes = (reserved.where(F.coalesce(F.year("end_date") >= as_date(as_of).year, F.lit(True)))
             .groupBy("job_id").agg(F.sort_array(F.collect_set(note)).alias("notes")))
    current = held.where(~_withdrawn() & F.coalesce(F.col("end_date") >= lit_date(since),
                                                    F.lit(True)))
    return current.join(notes, "job_id", "left").select(
        "job_id", "doc_number", "site_code", "position_number", "pay_cycle",
        from_sentinel(F.col("start_date")).alias("start_date"), "end_date",
        F.col("quantity").cast("decimal(9,2)").alias("hours"),
        F.coalesce("notes", F.array().cast("array<string>")).alias("notes"))


def hours_in_force(appointments: DataFrame, day) -> DataFrame:
    """Hours in force on ``day`` per document and pay cycle, and per document with no cycle.

    A job counts with its newest appointment row, if that covers the day and isn't taken back,
    unless a reservation that stands covers the day too. A missing cycle counts as 0.
    """
    held, reserved = _held_and_reserved(appointments)
    in_force = (held.where(_covers(lit_date(day)) & ~_withdrawn())
                .join(reserved.where(_covers(lit_date(day))), "job_id", "left_anti")
                .withColumn("pay_cycle", F.coalesce("pay_cycle", F.lit(0))))
    return (in_force.rollup("doc_number", "pay_cycle")
            .agg(F.sum("quantity").cast("decimal(19,2)").alias("hours"),
                 F.grouping("doc_number").alias("everyone"))
            .where("everyone = 0").drop("everyone"))


def active_hours_by_cycle(spark: SparkSession, root, day=AS_OF) -> DataFrame:
    """Hours in force on ``day`` per pay cycle and in total, from the appointments sent."""
    return hours_in_force(Tables.of(spark, root).payroll_outbox, day)


def roster_reconciliation(spark: SparkSession, root) -> DataFrame:
    """Who works somewhere without being on the payroll roster of the month, and the reverse.

    Live assignments and roster rows are compared by document, site and month, for the months
    of the roster. Only combinations of one side come out, HR's with their weekly hours. Each
    assignment gives a row for each roster month it covers, so months need no range join. It
    finds its person first, as it is one row until then.
    """
    src = Tables.of(spark, root)
    key = ["person_doc", "site_id", "year", "month"]
    payroll = src.roster.select("person_doc", "site_id", F.col("roster_year").alias("year"),
                                F.col("roster_month").alias("month")).distinct()
    month_start = F.make_date("year", "month", F.lit(1))
    months = payroll.select("year", "month").distinct()
    bounds = months.agg(F.min(month_start).alias("first"), F.max(month_start).alias("last"))
    digits = digits_only(F.col("doc_number"))
    people = src.people.where(F.length(digits).between(1, 18)).select(
        "person_id", digits.cast("long").alias("person_doc"))
    jobs = src.jobs.where("annulled = 0").select("job_id", "person_id")
    first = F.greatest(F.trunc("valid_from", "month"), bounds.select("first").scalar())
    last = F.least(F.coalesce(F.trunc(from_sentinel(F.col("valid_to")), "month"),
                              bounds.select("last").scalar()), bounds.select("last").scalar())
    hr = (
        src.assignments.where("annulled = 0")
        .select("job_id", "site_id", "weekly_hours", first.alias("first"), last.alias("last"))
        .where("first <= last")
        .join(jobs.join(people, "person_id"), "job_id")
        .withColumn("at", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
        .withColumns({"year": F.year("at"), "month": F.month("at")})
        # One row for each calendar month of the roster, whatever its size.
        .join(F.broadcast(months), ["year", "month"], "left_semi")
        # Dealt out first, or the tasks that join would hold every month of their assignments.
        .repartition(*key).groupBy(*key).agg(F.sum("weekly_hours").cast("decimal(18,2)").alias("weekly_hours")))
    both = hr.withColumn("in_hr", F.lit(True)).join(
        payroll.withColumn("in_payroll", F.lit(True)), key, "full_outer")
    return both.where("in_hr IS NULL OR in_payroll IS NULL").select(
        *key, F.when(F.col("in_hr"), "hr").otherwise("payroll").alias("side"), "weekly_hours")


def hours_at_hire_of(jobs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Weekly hours each job starts with: its live assignments starting on its start day."""
    starts = jobs.select("job_id", F.col("start_date").alias("valid_from"))
    return (assignments.where(F.col("annulled") == 0)
            .select("job_id", "valid_from", "weekly_hours")
            .join(starts, ["job_id", "valid_from"], "inner")
            .groupBy("job_id")
            .agg(F.sum("weekly_hours").cast("decimal(9,2)").alias("hours")))


def hours_at_hire(spark: SparkSession, root) -> DataFrame:
    src = Tables.of(spark, root)
    return hours_at_hire_of(src.jobs, src.assignments)


def _deltas(person: Column, frm: Column, to: Column, hours: Column, kind: str) -> list[Column]:
    """+hours on the first day and -hours the day after the last, tagged with a kind."""
    cols = {"total": F.lit(0), "reserved": F.lit(0), "coordination": F.lit(0)}
    start = dict(cols, **{kind: hours})
    stop = dict(cols, **{kind: -hours})
    return [F.struct(frm.alias("day"), *[v.alias(k) for k, v in start.items()]),
            F.struct(F.date_add(to, 1).alias("day"), *[v.alias(k) for k, v in stop.items()])]


def hours_timeline_of(jobs: DataFrame, assignments: DataFrame, leaves: DataFrame,
                      school_year: int) -> DataFrame:
    """Total, reserved and coordination hours per sub-period of one school year.

    The year runs from 1 March to the last day of February. Each live assignment adds its
    weekly hours over its validity clipped to the year; coordination assignments (subject
    75) add to the coordination line too. While a holder is on a leave that reserves the
    post and a live substitute covers it, the holder's assignment hours over the leave
    (from the day after the leave's date to the substitute's end) are reserved hours.
    A sub-period is a maximal run of days with the same three figures.
    """
    y0 = dt.date(school_year, 3, 1)
    y1 = dt.date(school_year + 1, 3, 1) - dt.timedelta(days=1)
    live_jobs = jobs.where(F.col("annulled") == 0).select("job_id", "person_id")
    a = (assignments.where((F.col("annulled") == 0) & (F.col("valid_from") <= lit_date(y1))
                           & (F.col("valid_to").isNull() | (F.col("valid_to") >= lit_date(y0))))
         .join(live_jobs, "job_id", "inner")
         .select("person_id", "job_id", "assignment_id", "subject_id",
                 F.col("weekly_hours").cast("decimal(9,2)").alias("h"),
                 F.greatest(F.col("valid_from"), lit_date(y0)).alias("a_from"),
                 F.least(F.coalesce(F.col("valid_to"), lit_date(y1)), lit_date(y1)).alias("a_to"))
         .where(F.col("a_from") <= F.col("a_to")))
    subs = jobs.where(F.col("annulled") == 0).select(
        F.col("job_id").alias("substitute_job_id"), from_sentinel(F.col("end_date")).alias("R"))
    reserving = (leaves.where(F.col("cause_id").isin(*RESERVATION_STATUS))
                 .join(subs, "substitute_job_id", "inner")
                 .select(F.col("holder_job_id").alias("job_id"),
                         F.date_add(F.to_date("registered_at"), 1).alias("l_from"),
                         F.coalesce(F.col("R"), lit_date(y1)).alias("l_to")))
    # A job's overlapping or adjoining leaves reserve its hours once.
    by_start = Window.partitionBy("job_id").orderBy("l_from", "l_to")
    reached = F.max("l_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    reserving = (
        reserving.where(F.col("l_from") <= F.col("l_to"))
        .withColumn("apart", F.coalesce(F.col("l_from") > F.date_add(reached, 1), F.lit(True)))
        .withColumn("stretch", F.sum(F.col("apart").cast("int")).over(by_start.rowsBetween(
            Window.unboundedPreceding, Window.currentRow)))
        .groupBy("job_id", "stretch")
        .agg(F.min("l_from").alias("l_from"), F.max("l_to").alias("l_to")))
    reserved = (a.join(reserving, "job_id", "inner")
                .select("person_id", "h",
                        F.greatest("a_from", "l_from").alias("r_from"),
                        F.least("a_to", "l_to").alias("r_to"))
                .where(F.col("r_from") <= F.col("r_to")))
    deltas = (
        a.select("person_id", F.explode(F.array(
            *_deltas(F.col("person_id"), F.col("a_from"), F.col("a_to"), F.col("h"), "total")))
            .alias("d"))
        .unionByName(
            a.where(F.col("subject_id") == COORDINATION_SUBJECT).select("person_id", F.explode(
                F.array(*_deltas(F.col("person_id"), F.col("a_from"), F.col("a_to"), F.col("h"),
                                 "coordination"))).alias("d")))
        .unionByName(
            reserved.select("person_id", F.explode(F.array(
                *_deltas(F.col("person_id"), F.col("r_from"), F.col("r_to"), F.col("h"),
                         "reserved"))).alias("d")))
        .select("person_id", "d.*")
        .groupBy("person_id", "day")
        .agg(*[F.sum(k).alias(k) for k in ("total", "reserved", "coordination")])
        .where((F.col("total") != 0) | (F.col("reserved") != 0) | (F.col("coordination") != 0)
               | (F.col("day") > lit_date(y1)))
    )
    w = Window.partitionBy("person_id").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        deltas.select(
            "person_id", F.col("day").alias("period_from"),
            F.date_sub(F.lead("day").over(w), 1).alias("period_to"),
            *[F.sum(k).over(running).cast("decimal(11,2)").alias(f"{k}_hours")
              for k in ("total", "reserved", "coordination")])
        .where((F.col("period_from") <= lit_date(y1)) & F.col("period_to").isNotNull()
               & (F.col("period_to") >= F.col("period_from")))
    )


def hours_timeline(spark: SparkSession, root, school_year=TIMELINE_YEAR) -> DataFrame:
    """Hours per sub-period of one school year, per person."""
    src = Tables.of(spark, root)
    return hours_timeline_of(src.jobs, src.assignments, src.leaves, school_year)


def payroll_grades(src: Tables) -> DataFrame:
    """(grade_id, category, payroll_grade): HR's grades in payroll's terms."""
    return src.table("hr_records").where(F.col("kind") == "grade").select(
        "grade_id", "category", "payroll_grade")


def grade_by_category(spark: SparkSession, root) -> DataFrame:
    """Payroll grade of every job, by the school category at its hire where grades have one."""
    src = Tables.of(spark, root)
    # 0 says that no category was set.
    categories = src.table("hr_records").where(
        (F.col("kind") == "category") & (F.col("category") != 0)).select("job_id", "category")
    jobs = src.jobs.select("job_id", "grade_id").join(categories, "job_id", "left")
    return grade_by_category_of(jobs, payroll_grades(src))


def grade_by_category_of(jobs: DataFrame, grade_map: DataFrame,
                         category_grades=(3000, 3100)) -> DataFrame:
    """Payroll grade of each job from a mapping table (grade_id, category, payroll_grade).

    Grades in ``category_grades`` map by the job's school category (the lowest payroll grade
    of any category when the job has none); every other grade maps through its row with no
    category. Jobs with no matching row get a NULL payroll grade.
    """
    by_category = grade_map.where(F.col("category").isNotNull()).select(
        "grade_id", F.col("category").alias("job_category"), "payroll_grade")
    any_category = grade_map.where(F.col("category").isNotNull()).groupBy("grade_id").agg(
        F.min("payroll_grade").alias("any_grade"))
    plain = grade_map.where(F.col("category").isNull()).groupBy("grade_id").agg(
        F.min("payroll_grade").alias("plain_grade"))
    j = jobs.select("job_id", "grade_id", F.col("category").alias("job_category"))
    in_category = F.col("grade_id").isin(*category_grades)
    return (
        j.join(by_category, ["grade_id", "job_category"], "left")
        .join(any_category, "grade_id", "left")
        .join(plain, "grade_id", "left")
        .select("job_id", "grade_id", F.col("job_category").alias("category"),
                F.when(in_category & F.col("job_category").isNotNull(), F.col("payroll_grade"))
                .when(in_category, F.col("any_grade"))
                .otherwise(F.col("plain_grade")).alias("payroll_grade"))
    )


# DuckDB statements stating what the reports return for the example run.
GRADE_BY_CATEGORY_SQL = """
WITH m AS (SELECT grade_id, category, payroll_grade FROM hr_records WHERE kind = 'grade'),
c AS (SELECT job_id, category FROM hr_records WHERE kind = 'category' AND category <> 0)
SELECT j.job_id, j.grade_id, c.category,
       CASE WHEN j.grade_id NOT IN (3000, 3100) THEN
              (SELECT min(payroll_grade) FROM m WHERE m.grade_id = j.grade_id AND m.category IS NULL)
            WHEN c.category IS NULL THEN
              (SELECT min(payroll_grade) FROM m WHERE m.grade_id = j.grade_id AND m.category IS NOT NULL)
            ELSE (SELECT min(payroll_grade) FROM m
                  WHERE m.grade_id = j.grade_id AND m.category = c.category) END AS payroll_grade
FROM jobs j LEFT JOIN c ON c.job_id = j.job_id
"""

HOURS_AT_HIRE_SQL = """
SELECT j.job_id, CAST(sum(a.weekly_hours) AS DECIMAL(9,2)) AS hours
FROM jobs j JOIN assignments a ON a.job_id = j.job_id AND a.valid_from = j.start_date
WHERE a.annulled = 0
GROUP BY j.job_id
"""

# Newest appointment of each job, and the reservations that stand.
_HELD_SQL = """
rows_ AS (
  SELECT * REPLACE (nullif(end_date, DATE '1000-01-01') AS end_date) FROM payroll_outbox
  WHERE feed = 'di' AND job_id IS NOT NULL
    AND (result IS NULL OR result IN ('', 'OK', 'ERROR', 'PE'))),
held AS (
  SELECT * FROM rows_
  WHERE coalesce(status NOT IN (2, 3, 4, 5, 6, 7, 9, 102, 103, 104, 105, 106, 107, 109), true)
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY outbox_id DESC) = 1),
reserved AS (
  SELECT r.* FROM rows_ r WHERE r.status IN (2, 3, 4, 5, 6, 7, 9) AND NOT EXISTS (
    SELECT 1 FROM rows_ c WHERE c.job_id = r.job_id AND c.status = r.status + 100
      AND c.start_date IS NOT DISTINCT FROM r.start_date AND c.outbox_id > r.outbox_id))"""

ACTIVE_HOURS_BY_CYCLE_SQL = f"""
WITH {_HELD_SQL},
f AS (
  SELECT doc_number, coalesce(pay_cycle, 0) AS pay_cycle, quantity FROM held h
  WHERE {sql_date(AS_OF)} BETWEEN coalesce(start_date, DATE '1000-01-01')
                              AND coalesce(end_date, DATE '9999-12-31')
    AND end_reason IS DISTINCT FROM 99 AND coalesce(tombstone, 0) = 0
    AND NOT EXISTS (
      SELECT 1 FROM reserved r WHERE r.job_id = h.job_id
        AND {sql_date(AS_OF)} BETWEEN coalesce(r.start_date, DATE '1000-01-01')
                                  AND coalesce(r.end_date, DATE '9999-12-31')))
SELECT doc_number, pay_cycle, CAST(sum(quantity) AS DECIMAL(19,2)) AS hours
FROM f GROUP BY doc_number, pay_cycle
UNION ALL
SELECT doc_number, NULL, CAST(sum(quantity) AS DECIMAL(19,2)) FROM f GROUP BY doc_number
"""

_FIRST_YEAR = school_year_start_of(AS_OF).year

APPOINTMENT_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN end_date = DATE '1000-01-01' THEN NULL ELSE end_date END AS open_end
  FROM payroll_outbox WHERE feed = 'di')
SELECT outbox_id, doc_number, job_id, site_code, position_number, pay_cycle, status,
       start_date, open_end AS end_date, end_reason,
       CAST(round(quantity, 2) AS DECIMAL(9,2)) AS hours,
       CASE WHEN status > 1 AND status <> 8
            THEN coalesce(strftime(start_date, '%Y-%m-%d'), '') || ' - '
                 || coalesce(strftime(open_end, '%Y-%m-%d'), '') END AS reserved_range,
       CASE WHEN end_reason = 99 THEN 'annulled' WHEN status = 8 THEN 'ended'
            WHEN status IN (2, 3, 4, 5, 6, 7, 9) THEN 'reserved'
            WHEN status IN (102, 103, 104, 105, 106, 107, 109) THEN 'reservation cancelled'
            ELSE 'appointed' END AS label,
       load_date, processed_date, result
FROM r WHERE open_end IS NULL OR year(open_end) >= {_FIRST_YEAR}
"""

PAYROLL_POSITIONS_SQL = f"""
WITH {_HELD_SQL},
notes AS (
  SELECT job_id, list_sort(list(DISTINCT status || ': '
      || coalesce(strftime(start_date, '%Y-%m-%d'), '1000-01-01') || ' a '
      || coalesce(strftime(end_date, '%Y-%m-%d'), '1000-01-01'))) AS notes
  FROM reserved WHERE end_date IS NULL OR year(end_date) >= {AS_OF.year} GROUP BY job_id)
SELECT job_id, doc_number, site_code, position_number, pay_cycle,
       nullif(start_date, DATE '1000-01-01') AS start_date, end_date,
       CAST(quantity AS DECIMAL(9,2)) AS hours, coalesce(notes, []) AS notes
FROM held LEFT JOIN notes USING (job_id)
WHERE end_reason IS DISTINCT FROM 99 AND coalesce(tombstone, 0) = 0
  AND (end_date IS NULL OR end_date >= {sql_date(POSITIONS_SINCE)})
"""

_YEAR_START = sql_date(school_year_start_of(AS_OF))

HR_POSITIONS_SQL = f"""
WITH subs AS (
  SELECT job_id AS substitute_job_id,
         CASE WHEN end_date = DATE '1000-01-01' THEN NULL ELSE end_date END AS r,
         CAST(vacancy_published_at AS DATE) AS published
  FROM jobs WHERE annulled = 0),
holders AS (
  SELECT job_id AS holder_job_id, start_date AS s,
         CASE WHEN end_date = DATE '1000-01-01' THEN NULL ELSE end_date END AS e
  FROM jobs),
noted AS (
  SELECT l.holder_job_id, l.leave_id, l.cause_id, x.r, x.published,
         greatest(h.s, CAST(l.registered_at AS DATE) + 1) AS n_from, coalesce(x.r, h.e) AS n_to
  FROM leaves l JOIN subs x ON x.substitute_job_id = l.substitute_job_id
  JOIN holders h ON h.holder_job_id = l.holder_job_id
  WHERE l.cause_id IN ({", ".join(str(c) for c in NOTED_LEAVE_CAUSES)})),
notes AS (
  SELECT holder_job_id AS job_id,
         string_agg('cause ' || CAST(cause_id AS VARCHAR) || ': '
                    || coalesce(strftime(n_from, '%Y-%m-%d'), '') || ' - '
                    || coalesce(strftime(n_to, '%Y-%m-%d'), ''), '; '
                    ORDER BY n_from, leave_id) AS leave_notes
  FROM noted
  WHERE NOT (n_from IS NULL AND n_to IS NULL) AND NOT coalesce(n_to < n_from, false)
    AND NOT coalesce(r < published, false) AND NOT coalesce(year(r) < {_FIRST_YEAR}, false)
  GROUP BY holder_job_id)
SELECT j.person_id, regexp_replace(p.doc_number, '[^0-9]', '', 'g') AS doc_number,
       a.assignment_id, a.job_id, a.site_id,
       CASE WHEN a.subject_id IS NOT NULL THEN 'subject ' || CAST(a.subject_id AS VARCHAR)
            ELSE 'post ' || CAST(j.post_id AS VARCHAR) END AS label,
       trim(j.tenure) AS tenure, j.position_number,
       CAST(a.weekly_hours AS DECIMAL(9,2)) AS weekly_hours, a.valid_from, a.valid_to,
       n.leave_notes
FROM assignments a JOIN jobs j ON j.job_id = a.job_id AND j.annulled = 0
JOIN people p ON p.person_id = j.person_id
LEFT JOIN notes n ON n.job_id = a.job_id
WHERE a.annulled = 0 AND a.valid_from <= {sql_date(AS_OF)}
  AND (a.valid_to IS NULL OR a.valid_to >= {_YEAR_START})
"""

ROSTER_RECONCILIATION_SQL = """
WITH payroll AS (
  SELECT DISTINCT person_doc, site_id, roster_year AS year, roster_month AS month FROM roster),
months AS (SELECT DISTINCT year, month, make_date(year, month, 1) AS day FROM payroll),
people_ AS (
  SELECT person_id, regexp_replace(doc_number, '[^0-9]', '', 'g') AS digits FROM people),
hr AS (
  SELECT CAST(p.digits AS BIGINT) AS person_doc, a.site_id, m.year, m.month,
         CAST(sum(a.weekly_hours) AS DECIMAL(18,2)) AS weekly_hours
  FROM assignments a JOIN jobs j ON j.job_id = a.job_id AND j.annulled = 0
  JOIN people_ p ON p.person_id = j.person_id AND length(p.digits) BETWEEN 1 AND 18
  JOIN months m ON a.valid_from <= last_day(m.day)
    AND (a.valid_to IS NULL OR a.valid_to = DATE '1000-01-01' OR a.valid_to >= m.day)
  WHERE a.annulled = 0 GROUP BY ALL)
SELECT person_doc, site_id, year, month, 'hr' AS side, weekly_hours
FROM hr ANTI JOIN payroll USING (person_doc, site_id, year, month)
UNION ALL
SELECT person_doc, site_id, year, month, 'payroll', NULL
FROM payroll ANTI JOIN hr USING (person_doc, site_id, year, month)
"""
