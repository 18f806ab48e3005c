"""Non-classroom appointments feed (``di``): typed appointment events in registration order.

Seven kinds of event come out of the HR tables for one run window:

=========================  ================================  ======  ============================
event                      registration tested on            status  dates
=========================  ================================  ======  ============================
hire                       assignment registered             1       job start, job end
termination                job end registered                8       job start, job end
annulment                  annulment registered              NULL    audit start, audit start
reservation                leave updated                     2..9    day after leave, sub. end
reservation cancelled      substitute's annulment            102..   day after leave, audit end
extension start / end      assignment (end) registered       1       extension validity
=========================  ================================  ======  ============================

Every branch reads one shared *base*: assignments joined to their job, restricted to the
hour pay scale and to posts whose function the feed covers. Jobs and assignments are both
large and grow with the data, so that join is a shuffle join on ``job_id``; the window
filters sit on the scans (registration times are plain columns) and are pushed to Parquet.
Annulments and leaves of one window are small, but nothing assumes it: every join here is an
equi-join that AQE may turn into a broadcast when the runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.audit import is_json, parsed_payload, payload_date
from payrail.functions.dates import (
    from_sentinel, in_window, is_open, lit_date, to_sentinel,
)
from payrail.functions.text import try_int
from payrail.operators.temporal import number_within_key
from payrail.plans.params import (
    EPOCH, EXCLUDED_POST_FUNCTION, EXTENSION_FUNCTION, RESERVATION_STATUS, WINDOW_END,
    WINDOW_START, sql_date, sql_ts,
)
from payrail.sources.tables import Tables

HIRE_STATUS = 1
TERMINATION_STATUS = 8
ANNULMENT_END_REASON = 99
CANCELLED_OFFSET = 100


def reservation_status(cause: Column) -> Column:
    """Reservation status sent for a leave cause; NULL for causes that reserve nothing."""
    expr = None
    for cause_id, status in RESERVATION_STATUS.items():
        expr = (F.when(cause == cause_id, F.lit(status)) if expr is None
                else expr.when(cause == cause_id, F.lit(status)))
    return expr


def recode_end_reason(col: Column) -> Column:
    """End reason 150 is sent as 34."""
    return F.when(col == 150, F.lit(34)).otherwise(col)


def covered_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs the feed covers: hour pay scale, post function other than the excluded one."""
    return jobs.where((F.col("pay_scale") == "H")
                      & (F.col("post_function_id") != EXCLUDED_POST_FUNCTION))


def appointment_base(src: Tables, job_ids: DataFrame | None = None) -> DataFrame:
    """Assignments of covered jobs, with the job's columns prefixed ``job_``.

    Branches whose window filter sits on one side of the join (hires on the assignment's
    registration, terminations on the job's) need nothing more: that side shrinks at the
    scan and AQE broadcasts it. Branches whose window rows meet the base only through a
    later join or aggregate (annulments, reservations, extension post hours) pass
    ``job_ids`` (a frame with ``job_id``): the assignments are reduced by a semi-join
    against that small id set first, so the base join never covers the whole tables.
    """
    jobs = covered_jobs(src.jobs)
    assignments = src.assignments
    if job_ids is not None:
        ids = job_ids.select("job_id").where(F.col("job_id").isNotNull())
        assignments = assignments.join(ids, "job_id", "left_semi")
    jobs = jobs.select(
        "job_id", "person_id",
        F.col("post_function_id"), F.col("start_date").alias("job_start"),
        F.col("end_date").alias("job_end"), F.col("end_reason").alias("job_end_reason"),
        F.col("hire_registered_at"), F.col("end_registered_at").alias("job_end_registered_at"),
        F.col("position_number"), F.col("tenure"), F.col("site_id").alias("job_site_id"),
        F.col("annulled").alias("job_annulled"),
    )
    return assignments.join(jobs, "job_id", "inner")


def own_function(base: DataFrame) -> DataFrame:
    return base.where(F.col("function_id") == F.col("post_function_id"))


def hire_events(spark: SparkSession, root, window_start=WINDOW_START,
                window_end=WINDOW_END, epoch=EPOCH) -> DataFrame:
    """New appointments: own-function assignments registered in the window (status 1)."""
    src = Tables.of(spark, root)
    rows = own_function(appointment_base(src)).where(
        in_window(F.col("registered_at"), window_start, window_end)
        & (F.col("job_start") >= lit_date(epoch))
        & (F.col("valid_from") >= lit_date(epoch))
    )
    return rows.select(
        "assignment_id", "job_id",
        F.lit(HIRE_STATUS).alias("status"),
        F.col("job_start").alias("date_from"),
        from_sentinel(F.col("job_end")).alias("date_to"),
        F.col("weekly_hours").cast("decimal(5,2)").alias("post_hours"),
        F.col("weekly_hours").cast("decimal(5,2)").alias("assigned_hours"),
        F.when(F.col("position_number").isNotNull(), 2).otherwise(5).alias("category"),
        F.when(F.col("tenure") == "E", 1).when(F.col("tenure") == "I", 2).otherwise(3)
        .alias("tenure_code"),
        F.col("registered_at").alias("sort_time"),
    )


def termination_events(spark: SparkSession, root, window_start=WINDOW_START,
                       window_end=WINDOW_END, epoch=EPOCH) -> DataFrame:
    """Terminations registered in the window of jobs hired earlier (status 8)."""
    src = Tables.of(spark, root)
    epoch_d = lit_date(epoch)
    rows = own_function(appointment_base(src)).where(
        in_window(F.col("job_end_registered_at"), window_start, window_end)
        & ~F.coalesce(in_window(F.col("hire_registered_at"), window_start, window_end),
                      F.lit(False))
        & (is_open(F.col("job_end")) | (F.col("job_end") >= epoch_d))
        & (is_open(F.col("valid_to")) | (F.col("valid_to") >= epoch_d))
    )
    hours = F.coalesce(F.col("job_hours"), F.col("weekly_hours")).cast("decimal(5,2)")
    return rows.select(
        "assignment_id", "job_id",
        F.lit(TERMINATION_STATUS).alias("status"),
        F.col("job_start").alias("date_from"),
        from_sentinel(F.col("job_end")).alias("date_to"),
        hours.alias("post_hours"),
        hours.alias("assigned_hours"),
        recode_end_reason(F.col("job_end_reason")).alias("end_reason"),
        F.col("job_end_registered_at").alias("sort_time"),
    )


def _window_annulments(src: Tables, window_start, window_end) -> DataFrame:
    """Appointment annulments registered in the window whose audit image is valid JSON."""
    return (
        src.annulments
        .where((F.col("kind") == "DESIGNACION")
               & in_window(F.col("registered_at"), window_start, window_end))
        .where(is_json(F.col("payload")))
        .withColumn("image", parsed_payload(F.col("payload")))
        .withColumn("annulled_job_id", try_int(F.col("annulled_key")))
    )


def annulment_events(spark: SparkSession, root, window_start=WINDOW_START,
                     window_end=WINDOW_END, epoch=EPOCH) -> DataFrame:
    """Annulled appointments of the window (:func:`annulled_appointments`), without hours."""
    return annulled_appointments(Tables.of(spark, root), window_start, window_end, epoch).drop(
        "post_hours", "assigned_hours")


def annulled_appointments(src: Tables, window_start, window_end, epoch) -> DataFrame:
    """Zero-length appointments rebuilt from the audit image of jobs annulled in the window.

    One row per job: its latest annulment (registration time, then id) and its least
    own-function or extension assignment, with that assignment's hours.
    """
    annulled = (
        _window_annulments(src, window_start, window_end)
        .withColumn("image_start", payload_date(F.col("image"), "start_date"))
        .where(F.col("image_start").isNotNull() & F.col("annulled_job_id").isNotNull())
        .groupBy(F.col("annulled_job_id").alias("job_id"))
        .agg(F.max_by(F.struct("annulment_id", "registered_at", "image_start"),
                      F.struct("registered_at", "annulment_id")).alias("a"))
    )
    assignment = (
        appointment_base(src, annulled)
        .where((F.col("job_start") >= lit_date(epoch))
               & ((F.col("function_id") == F.col("post_function_id"))
                  | (F.col("function_id") == EXTENSION_FUNCTION)))
        .groupBy("job_id").agg(F.min(F.struct("assignment_id", "weekly_hours")).alias("least"))
        .select("job_id", "least.*")
    )
    return annulled.join(assignment, "job_id", "inner").select(
        "job_id",
        F.col("a.annulment_id").alias("annulment_id"),
        "assignment_id",
        F.lit(None).cast("int").alias("status"),
        F.lit(ANNULMENT_END_REASON).alias("end_reason"),
        F.col("a.image_start").alias("date_from"),
        F.col("a.image_start").alias("date_to"),
        F.col("a.registered_at").alias("sort_time"),
        F.col("weekly_hours").alias("post_hours"), F.col("weekly_hours").alias("assigned_hours"),
    )


def _holder_rows(src: Tables, holder_ids: DataFrame) -> DataFrame:
    """Own-function assignments with hours of the given holders' covered jobs: the posts
    their leaves can reserve."""
    ids = holder_ids.select(F.col("holder_job_id").alias("job_id"))
    return own_function(appointment_base(src, ids)).where(F.col("weekly_hours") > 0).select(
        F.col("job_id").alias("holder_job_id"), "assignment_id",
        F.col("valid_from").alias("S"), "valid_to", "weekly_hours",
    )


def _leave_day(leave_time: Column, start: Column) -> Column:
    """The leave's date, falling back to the assignment start when unregistered."""
    return F.coalesce(F.to_date(leave_time), start)


def reservation_events(spark: SparkSession, root, window_start=WINDOW_START,
                       window_end=WINDOW_END, epoch=EPOCH) -> DataFrame:
    """A holder's post is reserved while a substitute covers a leave updated in the window."""
    src = Tables.of(spark, root)
    leaves = (
        src.leaves
        .where(in_window(F.col("updated_at"), window_start, window_end))
        .withColumn("status", reservation_status(F.col("cause_id")))
        .where(F.col("status").isNotNull())
    )
    substitutes = src.jobs.select(F.col("job_id").alias("substitute_job_id"),
                                  F.col("end_date").alias("R"))
    rows = (
        leaves.join(substitutes, "substitute_job_id", "inner")
        .join(_holder_rows(src, leaves), "holder_job_id", "inner")
        .withColumn("L", _leave_day(F.col("registered_at"), F.col("S")))
        .where((F.col("R") >= lit_date(epoch)) & (F.col("R") > F.col("S"))
               & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("L"))))
    )
    return rows.select(
        "leave_id", "assignment_id",
        F.col("holder_job_id").alias("job_id"),
        F.col("status").cast("int"),
        F.greatest(F.date_add(F.col("L"), 1), F.col("S")).alias("date_from"),
        F.col("R").alias("date_to"),
        F.col("weekly_hours").cast("decimal(5,2)").alias("post_hours"),
        F.col("weekly_hours").cast("decimal(5,2)").alias("assigned_hours"),
        F.col("updated_at").alias("sort_time"),
    )


def reservation_cancellations(spark: SparkSession, root, window_start=WINDOW_START,
                              window_end=WINDOW_END) -> DataFrame:
    """Cancelled reservations of the window (:func:`cancelled_reservations`), without hours."""
    return cancelled_reservations(Tables.of(spark, root), window_start, window_end).drop(
        "job_id", "post_hours", "assigned_hours")


def cancelled_reservations(src: Tables, window_start, window_end) -> DataFrame:
    """Undo a reservation when the covering substitute's appointment is annulled."""
    annulled = _window_annulments(src, window_start, window_end).select(
        "annulment_id", F.col("annulled_job_id").alias("substitute_job_id"),
        F.col("registered_at").alias("annulled_at"),
        payload_date(F.col("image"), "end_date").alias("image_end"),
    )
    leaves = (
        src.leaves.withColumn("status", reservation_status(F.col("cause_id")))
        .where(F.col("status").isNotNull())
        .select("leave_id", "holder_job_id", "substitute_job_id", "registered_at", "status")
    )
    covering = annulled.join(leaves, "substitute_job_id", "inner")
    rows = (
        covering
        .join(_holder_rows(src, covering), "holder_job_id", "inner")
        .withColumn("L", _leave_day(F.col("registered_at"), F.col("S")))
    )
    return rows.select(
        "annulment_id", "leave_id", "assignment_id",
        (F.col("status") + CANCELLED_OFFSET).cast("int").alias("status"),
        F.greatest(F.date_add(F.col("L"), 1), F.col("S")).alias("date_from"),
        F.col("image_end").alias("date_to"),
        F.col("annulled_at").alias("sort_time"),
        F.col("holder_job_id").alias("job_id"),
        F.col("weekly_hours").alias("post_hours"), F.col("weekly_hours").alias("assigned_hours"),
    )


def extension_events(spark: SparkSession, root, window_start=WINDOW_START,
                     window_end=WINDOW_END, epoch=EPOCH) -> DataFrame:
    """Extra weekly hours on a post (start) and their end, with post and total hours."""
    src = Tables.of(spark, root)
    touched = src.assignments.where(
        (F.col("function_id") == EXTENSION_FUNCTION)
        & (in_window(F.col("registered_at"), window_start, window_end)
           | in_window(F.col("end_registered_at"), window_start, window_end)))
    base = appointment_base(src, touched)
    post_hours = (
        own_function(base).groupBy("job_id")
        .agg(F.min_by("weekly_hours", "assignment_id").alias("post_hours"))
    )
    ext = (
        base.where((F.col("function_id") == EXTENSION_FUNCTION)
                   & (F.col("valid_from") >= lit_date(epoch)))
        .join(post_hours, "job_id", "left")
    )
    starts = ext.where(in_window(F.col("registered_at"), window_start, window_end)) \
        .withColumn("kind", F.lit("start")).withColumn("sort_time", F.col("registered_at"))
    ends = ext.where(in_window(F.col("end_registered_at"), window_start, window_end)
                     & (F.col("end_registered_at") != F.col("registered_at"))) \
        .withColumn("kind", F.lit("end")).withColumn("sort_time", F.col("end_registered_at"))
    return starts.unionByName(ends).select(
        "assignment_id", "kind", "job_id",
        F.lit(HIRE_STATUS).alias("status"),
        F.col("valid_from").alias("date_from"),
        F.col("valid_to").alias("date_to"),
        F.col("post_hours").cast("decimal(5,2)").alias("post_hours"),
        (F.col("post_hours") + F.col("weekly_hours")).cast("decimal(6,2)").alias("assigned_hours"),
        "sort_time",
    )


def normalise_events(events: DataFrame) -> DataFrame:
    """Payroll form of appointment events.

    Open dates become the sentinel (an end stays NULL when the end reason is 99 or NULL),
    reason 150 is sent as 34, and rows without post hours are dropped.
    """
    keep_null_end = F.col("end_reason").isNull() | (F.col("end_reason") == ANNULMENT_END_REASON)
    return (
        events.where(F.col("post_hours").isNotNull() & (F.col("post_hours") != 0))
        .withColumn("date_to", F.when(keep_null_end, F.col("date_to"))
                    .otherwise(to_sentinel(F.col("date_to"))))
        .withColumn("date_from", to_sentinel(F.col("date_from")))
        .withColumn("end_reason", recode_end_reason(F.col("end_reason")))
    )


def normalise_appointments(spark: SparkSession, root, window_start=WINDOW_START,
                           window_end=WINDOW_END, epoch=EPOCH) -> DataFrame:
    """Termination events in payroll form."""
    events = termination_events(spark, root, window_start, window_end, epoch)
    return normalise_events(events).select(
        "assignment_id", "job_id", "status", "date_from", "date_to", "post_hours", "end_reason")


# Order of the kinds within one registration time, so the log order is repeatable.
EVENT_KINDS = ("hire", "extension_start", "reservation", "extension_end",
               "reservation_cancelled", "termination", "annulment")

_LOG_COLUMNS = {
    "job_id": "bigint", "assignment_id": "bigint", "leave_id": "bigint",
    "annulment_id": "bigint", "status": "int", "date_from": "date", "date_to": "date",
    "post_hours": "decimal(5,2)", "assigned_hours": "decimal(6,2)", "end_reason": "int",
    "category": "int", "tenure_code": "int", "sort_time": "timestamp_ntz",
}


def _as_log(df: DataFrame, kind: str) -> DataFrame:
    cols = [F.lit(kind).alias("kind")]
    for name, dtype in _LOG_COLUMNS.items():
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def appointment_events(spark: SparkSession, root, window_start=WINDOW_START,
                       window_end=WINDOW_END, epoch=EPOCH) -> DataFrame:
    """All seven event kinds of the window in one frame, duplicates removed."""
    src = Tables.of(spark, root)
    ext = extension_events(src.spark, src, window_start, window_end, epoch)
    branches = [
        _as_log(hire_events(src.spark, src, window_start, window_end, epoch), "hire"),
        _as_log(termination_events(src.spark, src, window_start, window_end, epoch),
                "termination"),
        _as_log(annulled_appointments(src, window_start, window_end, epoch), "annulment"),
        _as_log(reservation_events(src.spark, src, window_start, window_end, epoch),
                "reservation"),
        _as_log(cancelled_reservations(src, window_start, window_end), "reservation_cancelled"),
        _as_log(ext.where(F.col("kind") == "start"), "extension_start"),
        _as_log(ext.where(F.col("kind") == "end"), "extension_end"),
    ]
    union = branches[0]
    for b in branches[1:]:
        union = union.unionByName(b)
    return union.distinct()


def _kind_rank(col: Column) -> Column:
    expr = None
    for i, k in enumerate(EVENT_KINDS):
        expr = F.when(col == k, F.lit(i)) if expr is None else expr.when(col == k, F.lit(i))
    return expr


# Columns of an event's job that payroll rows carry along.
_JOB_COLUMNS = ("site_id", "position_number", "pay_cycle")


def appointment_event_log(spark: SparkSession, root, window_start=WINDOW_START,
                          window_end=WINDOW_END, epoch=EPOCH) -> DataFrame:
    """All appointment events of the window, ordered by registration, with sequence numbers.

    ``seq`` numbers a person's events in registration order (ties broken by kind and ids);
    a higher ``seq`` is newer. Every "newer than" question payroll asks is within one
    person, so the numbering is per person: no global sort, and rows are numbered per
    (person, hour) and offset by the person's earlier hours, so even a person with a great
    many events in one window spreads over many tasks. ``log_order`` is the registration time,
    person and ``seq``, a total order over the whole log.
    """
    return _numbered_events(Tables.of(spark, root), window_start, window_end, epoch).drop(
        *_JOB_COLUMNS)


def _numbered_events(src: Tables, window_start, window_end, epoch) -> DataFrame:
    events = appointment_events(src.spark, src, window_start, window_end, epoch)
    persons = src.jobs.select("job_id", "person_id", *_JOB_COLUMNS)
    order = [F.col("sort_time"), _kind_rank(F.col("kind")), F.col("job_id"),
             F.col("assignment_id"), F.col("leave_id"), F.col("annulment_id"), F.col("status"),
             F.col("date_from"), F.col("date_to")]
    # The window's events feed both the numbering and its per-hour counts: a reliable
    # checkpoint computes the seven branches once (and cuts their lineage).
    located = events.join(persons, "job_id", "left").checkpoint(eager=True)
    numbered = number_within_key(located, ["person_id"],
                                 F.date_trunc("hour", F.col("sort_time")), order)
    return (
        numbered
        .withColumn("log_order", F.struct("sort_time", "person_id", "seq"))
        .select("person_id", "seq", "kind", *_LOG_COLUMNS, "log_order", *_JOB_COLUMNS)
    )


def placed_events(src: Tables, window_start, window_end, epoch=EPOCH) -> DataFrame:
    """The window's events with hours, with site and payroll's code of their assignment's site."""
    sites = src.sites.where(F.col("payroll_code").isNotNull()).select(
        "site_id", F.trim("payroll_code").alias("site_code"))
    places = src.assignments.select("assignment_id", "site_id").distinct()
    return (appointment_events(src.spark, src, window_start, window_end, epoch)
            .where(F.col("post_hours") != 0)
            .join(places, "assignment_id", "inner").join(sites, "site_id", "left"))


def sited_events(src: Tables, window_start, window_end, epoch=EPOCH) -> DataFrame:
    """The window's events with hours, at the payroll site of their assignment.

    Open ends are NULL. Events at sites that payroll doesn't know, and of posts without hours,
    are left out.
    """
    return (
        placed_events(src, window_start, window_end, epoch).where(F.col("site_code").isNotNull())
        .select("kind", "assignment_id", "leave_id", "annulment_id", "job_id", "site_code",
                "status", "date_from", from_sentinel(F.col("date_to")).alias("date_to"),
                F.col("assigned_hours").alias("hours"))
        .replace("reservation_cancelled", "cancellation", "kind")
    )


def restatement_rows(src: Tables, placed: DataFrame, load_date) -> DataFrame:
    """Payroll rows of :func:`placed_events`, one for each event at a site that payroll knows.

    ``log_order`` is the order of registration, in which payroll takes them.
    """
    jobs = src.jobs.select("job_id", "person_id", "position_number", "pay_cycle")
    return (
        normalise_events(placed.where(F.col("site_code").isNotNull())).join(jobs, "job_id")
        .select("person_id", "job_id", "assignment_id", "leave_id", "annulment_id", "site_code",
                "position_number", "pay_cycle", "status", F.col("date_from").alias("start_date"),
                F.col("date_to").alias("end_date"), "end_reason", "post_hours", "assigned_hours",
                "kind", F.struct("sort_time", _kind_rank(F.col("kind")).alias("rank"), "job_id",
                                 "assignment_id").alias("log_order"),
                lit_date(load_date).alias("load_date"), F.lit("PE").alias("result"))
    )


def appointments_feed(spark: SparkSession, root, window_start=WINDOW_START,
                      window_end=WINDOW_END, epoch=EPOCH, load_date=None) -> DataFrame:
    """Whole ``di`` feed: the window's events in payroll form, as pending outbox rows.

    Events are normalised (sentinel dates, recoded reasons, no zero-hour rows), given the
    person's document and the site's payroll code, and stamped pending with the load date.
    Jobs at sites that payroll does not know are left out, as the unmapped-sites check
    reports them before a run.
    """
    src = Tables.of(spark, root)
    load = load_date if load_date is not None else window_end
    log = _numbered_events(src, window_start, window_end, epoch)
    sites = src.sites.where(F.col("payroll_code").isNotNull()).select(
        "site_id", F.trim(F.col("payroll_code")).alias("site_code"))
    people = src.people.select("person_id", "doc_country", "doc_type",
                               F.regexp_replace("doc_number", r"[^0-9]", "").alias("doc_number"))
    rows = (
        normalise_events(log)
        .join(sites, "site_id", "inner")
        .join(people, "person_id", "inner")
    )
    return rows.select(
        F.lit("di").alias("feed"), "doc_country", "doc_type", "doc_number", "job_id",
        "site_code", "position_number", "pay_cycle", "status",
        F.col("date_from").alias("start_date"), F.col("date_to").alias("end_date"),
        "end_reason", "post_hours", "assigned_hours", "kind", "seq",
        lit_date(load).alias("load_date"),
        F.lit("PE").alias("result"),
    )


_W = (sql_ts(WINDOW_START), sql_ts(WINDOW_END))
_EPOCH = sql_date(EPOCH)
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_BASE = """
    (SELECT a.*, j.person_id, j.post_function_id, j.start_date AS job_start, j.end_date AS job_end,
            j.end_reason AS job_end_reason, j.hire_registered_at,
            j.end_registered_at AS job_end_registered_at, j.position_number, j.tenure
     FROM assignments a JOIN jobs j ON j.job_id = a.job_id
     WHERE j.pay_scale = 'H' AND j.post_function_id <> 100)
"""
_STATUS_CASE = ("CASE cause_id " + " ".join(f"WHEN {c} THEN {s}" for c, s in RESERVATION_STATUS.items())
                + " END")

# DuckDB statements stating what the jobs above return for the example run.
HIRE_EVENTS_SQL = f"""
SELECT assignment_id, job_id, 1 AS status, job_start AS date_from,
       CASE WHEN job_end = DATE '1000-01-01' THEN NULL ELSE job_end END AS date_to,
       CAST(weekly_hours AS DECIMAL(5,2)) AS post_hours, CAST(weekly_hours AS DECIMAL(5,2)) AS assigned_hours,
       CASE WHEN position_number IS NOT NULL THEN 2 ELSE 5 END AS category,
       CASE tenure WHEN 'E' THEN 1 WHEN 'I' THEN 2 ELSE 3 END AS tenure_code,
       registered_at AS sort_time
FROM {_BASE} b
WHERE function_id = post_function_id
  AND registered_at >= {_W[0]} AND registered_at < {_W[1]}
  AND job_start >= {_EPOCH} AND valid_from >= {_EPOCH}
"""

TERMINATION_EVENTS_SQL = f"""
SELECT assignment_id, job_id, 8 AS status, job_start AS date_from,
       CASE WHEN job_end = DATE '1000-01-01' THEN NULL ELSE job_end END AS date_to,
       CAST(coalesce(job_hours, weekly_hours) AS DECIMAL(5,2)) AS post_hours,
       CAST(coalesce(job_hours, weekly_hours) AS DECIMAL(5,2)) AS assigned_hours,
       CASE WHEN job_end_reason = 150 THEN 34 ELSE job_end_reason END AS end_reason,
       job_end_registered_at AS sort_time
FROM {_BASE} b
WHERE function_id = post_function_id
  AND job_end_registered_at >= {_W[0]} AND job_end_registered_at < {_W[1]}
  AND NOT (hire_registered_at IS NOT NULL AND hire_registered_at >= {_W[0]} AND hire_registered_at < {_W[1]})
  AND (job_end IS NULL OR job_end = DATE '1000-01-01' OR job_end >= {_EPOCH})
  AND (valid_to IS NULL OR valid_to = DATE '1000-01-01' OR valid_to >= {_EPOCH})
"""

_ANNULMENTS = f"""
    (SELECT annulment_id, registered_at, TRY_CAST({_TRIM.format('annulled_key')} AS BIGINT) AS key_id,
            {_TRIM.format('payload')} AS body
     FROM annulments
     WHERE kind = 'DESIGNACION' AND registered_at >= {_W[0]} AND registered_at < {_W[1]}
       AND payload IS NOT NULL AND json_valid({_TRIM.format('payload')}))
"""

ANNULMENT_EVENTS_SQL = f"""
WITH a AS (
  SELECT *, TRY_CAST(json_extract_string(body, '$.start_date') AS DATE) AS image_start FROM {_ANNULMENTS} x
), latest AS (
  SELECT * FROM a WHERE image_start IS NOT NULL AND key_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM a b WHERE b.key_id = a.key_id AND b.image_start IS NOT NULL
                    AND (b.registered_at > a.registered_at
                         OR (b.registered_at = a.registered_at AND b.annulment_id > a.annulment_id)))
), asg AS (
  SELECT job_id, min(assignment_id) AS assignment_id FROM {_BASE} b
  WHERE job_start >= {_EPOCH} AND (function_id = post_function_id OR function_id = 100006)
  GROUP BY job_id
)
SELECT l.key_id AS job_id, l.annulment_id, asg.assignment_id, CAST(NULL AS INTEGER) AS status,
       99 AS end_reason, l.image_start AS date_from, l.image_start AS date_to, l.registered_at AS sort_time
FROM latest l JOIN asg ON asg.job_id = l.key_id
"""

_HOLDERS = f"""
    (SELECT job_id AS holder_job_id, assignment_id, valid_from AS S, valid_to, weekly_hours
     FROM {_BASE} b WHERE function_id = post_function_id AND weekly_hours > 0)
"""

RESERVATION_EVENTS_SQL = f"""
WITH l AS (
  SELECT lv.*, {_STATUS_CASE} AS status, sj.end_date AS R
  FROM leaves lv JOIN jobs sj ON sj.job_id = lv.substitute_job_id
  WHERE lv.updated_at >= {_W[0]} AND lv.updated_at < {_W[1]}
), r AS (
  SELECT l.*, h.*, coalesce(CAST(l.registered_at AS DATE), h.S) AS Ld
  FROM l JOIN {_HOLDERS} h ON h.holder_job_id = l.holder_job_id
  WHERE l.status IS NOT NULL
)
SELECT leave_id, assignment_id, holder_job_id AS job_id, CAST(status AS INTEGER) AS status,
       greatest(CAST(Ld + INTERVAL 1 DAY AS DATE), S) AS date_from, R AS date_to,
       CAST(weekly_hours AS DECIMAL(5,2)) AS post_hours, CAST(weekly_hours AS DECIMAL(5,2)) AS assigned_hours,
       updated_at AS sort_time
FROM r
WHERE R >= {_EPOCH} AND R > S AND (valid_to IS NULL OR valid_to >= Ld)
"""

RESERVATION_CANCELLATIONS_SQL = f"""
WITH a AS (
  SELECT annulment_id, key_id, registered_at AS annulled_at,
         TRY_CAST(json_extract_string(body, '$.end_date') AS DATE) AS image_end
  FROM {_ANNULMENTS} x
), l AS (
  SELECT leave_id, holder_job_id, substitute_job_id, registered_at, {_STATUS_CASE} AS status FROM leaves
)
SELECT a.annulment_id, l.leave_id, h.assignment_id, CAST(l.status + 100 AS INTEGER) AS status,
       greatest(CAST(coalesce(CAST(l.registered_at AS DATE), h.S) + INTERVAL 1 DAY AS DATE), h.S) AS date_from,
       a.image_end AS date_to, a.annulled_at AS sort_time
FROM a JOIN l ON l.substitute_job_id = a.key_id
       JOIN {_HOLDERS} h ON h.holder_job_id = l.holder_job_id
WHERE l.status IS NOT NULL
"""

EXTENSION_EVENTS_SQL = f"""
WITH base AS {_BASE},
post AS (
  SELECT job_id, weekly_hours AS post_hours FROM base b
  WHERE function_id = post_function_id
    AND assignment_id = (SELECT min(assignment_id) FROM base c
                         WHERE c.job_id = b.job_id AND c.function_id = c.post_function_id)
),
ext AS (
  SELECT e.*, p.post_hours FROM base e LEFT JOIN post p ON p.job_id = e.job_id
  WHERE e.function_id = 100006 AND e.valid_from >= {_EPOCH}
)
SELECT assignment_id, 'start' AS kind, job_id, 1 AS status, valid_from AS date_from, valid_to AS date_to,
       CAST(post_hours AS DECIMAL(5,2)) AS post_hours,
       CAST(post_hours + weekly_hours AS DECIMAL(6,2)) AS assigned_hours, registered_at AS sort_time
FROM ext WHERE registered_at >= {_W[0]} AND registered_at < {_W[1]}
UNION ALL
SELECT assignment_id, 'end' AS kind, job_id, 1 AS status, valid_from AS date_from, valid_to AS date_to,
       CAST(post_hours AS DECIMAL(5,2)) AS post_hours,
       CAST(post_hours + weekly_hours AS DECIMAL(6,2)) AS assigned_hours, end_registered_at AS sort_time
FROM ext WHERE end_registered_at >= {_W[0]} AND end_registered_at < {_W[1]}
  AND end_registered_at <> registered_at
"""

NORMALISE_APPOINTMENTS_SQL = f"""
WITH t AS ({TERMINATION_EVENTS_SQL})
SELECT assignment_id, job_id, status, coalesce(date_from, DATE '1000-01-01') AS date_from,
       CASE WHEN end_reason IS NULL OR end_reason = 99 THEN date_to
            ELSE coalesce(date_to, DATE '1000-01-01') END AS date_to,
       post_hours, CASE WHEN end_reason = 150 THEN 34 ELSE end_reason END AS end_reason
FROM t WHERE post_hours IS NOT NULL AND post_hours <> 0
"""
