"""Classroom-hours feed (``dd``): rebuild changed people's school year of paid segments.

A run looks at one window. It finds the people whose classroom history changed in it
(jobs that started, ended or were registered; jobs annulled; leaves that started, were
edited or whose substitute ended), rebuilds every current-year job of those people as paid
segments around their qualifying leaves, classifies the segments and publishes them as
pending payroll rows. Post-steps then retract accepted rows at sites the new snapshot no
longer has and trim rows payroll must not receive.

Plan shape. The change sets are filters on registration and effective dates that reach the
Parquet scans; they are unioned and de-duplicated per person (never collected to the
driver) and meet the jobs through a semi-join. Leave neighbours are computed per holder job
with a window partitioned by job *before* any join with assignments, so repeated
assignment rows cannot corrupt ``lead``. Each leave then emits its segments through one
``inline(filter(array(...)))`` instead of a union of four scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.functions.dates import (
    as_date, from_sentinel, in_date_window, in_window, lit_date, month_start_after,
    school_year_start_of, strict_greatest,
)
from payrail.functions.text import digits_only, try_int
from payrail.plans.params import (
    AS_OF, PAID_LEAVE_CAUSES, SPLITTING_CAUSES, WINDOW_END, WINDOW_START, sql_date, sql_ts,
)
from payrail.sources.tables import Tables

WORKED_REASON = 50      # end reason of a worked segment cut short by a leave
PAID_LEAVE_REASON = 66  # end reason of a paid-leave segment
ANNULLED_REASON = 99
CATCH_ALL_SUBJECT = 151
COORDINATION_SUBJECT = 75

# Paid leave is charged to a special subject or site, by cause.
PAID_LEAVE_SUBJECT = {162: 162}
PAID_LEAVE_SITE = {16: 8902, 17: 8901}

# Unbroken rows: subject codes replaced, and the tenure forced with the first one.
UNBROKEN_SUBJECT_SWAP = {90: 75, 98: 77}

# Function groups force tenure 'I' and a subject; later groups win.
FUNCTION_GROUP_SUBJECT = ((1, 80), (8, 150), (7, 57), (5, 68), (9, 45), (10, 75))

# The site whose pending rows are removed after each run, unless the subject is the catch-all.
EXCLUDED_SITE = "8007"

# Example run of the post-steps: a day with pending classroom-hours rows.
POST_STEP_AS_OF = dt.date(2021, 1, 26)


def run_bounds(window_start, window_end) -> tuple[dt.date, dt.date]:
    """(year_start, cap): school-year start of the window, first day after its last month."""
    return school_year_start_of(window_start), month_start_after(window_end)


def _functions_filter(col: Column, teaching_functions) -> Column:
    return F.lit(True) if teaching_functions is None else col.isin(*teaching_functions)


def current_year_jobs(jobs: DataFrame, window_start, window_end) -> DataFrame:
    year_start, cap = run_bounds(window_start, window_end)
    return jobs.where((F.col("start_date") >= lit_date(year_start))
                      & (F.col("start_date") < lit_date(cap)))


def changed_teaching_jobs(spark: SparkSession, root, window_start=WINDOW_START,
                          window_end=WINDOW_END, teaching_functions=None) -> DataFrame:
    """Current-year classroom jobs that started, ended or were registered in the window."""
    src = Tables.of(spark, root)
    touched = (
        in_date_window(F.col("start_date"), window_start, window_end)
        | in_date_window(F.col("end_date"), window_start, window_end)
        | in_window(F.col("hire_registered_at"), window_start, window_end)
        | in_window(F.col("end_registered_at"), window_start, window_end)
    )
    return (
        current_year_jobs(src.jobs, window_start, window_end)
        .where(F.col("person_id").isNotNull()
               & _functions_filter(F.col("post_function_id"), teaching_functions)
               & F.coalesce(touched, F.lit(False)))
        .select("job_id", "person_id")
    )


def annulled_teaching_jobs(spark: SparkSession, root, window_start=WINDOW_START,
                           window_end=WINDOW_END, teaching_functions=None) -> DataFrame:
    """Classroom jobs whose appointment was annulled in the window (one row per annulment)."""
    src = Tables.of(spark, root)
    annulments = src.annulments.where(
        (F.col("kind") == "DESIGNACION")
        & in_window(F.col("registered_at"), window_start, window_end)
    ).select("annulment_id", try_int(F.col("annulled_key")).alias("job_id"), "registered_at")
    jobs = src.jobs.where(F.col("person_id").isNotNull()
                          & _functions_filter(F.col("post_function_id"), teaching_functions))
    return annulments.join(jobs.select("job_id", "person_id"), "job_id", "inner").select(
        "annulment_id", "job_id", "person_id", "registered_at")


def _leave_roles(src: Tables, leaves: DataFrame | None = None) -> DataFrame:
    """Each leave with its holder and substitute jobs (leaves without a substitute drop out)."""
    holder = src.jobs.select(
        F.col("job_id").alias("holder_job_id"), "person_id",
        F.col("start_date").alias("holder_start"), F.col("end_date").alias("holder_end"),
        F.col("annulled").alias("holder_annulled"))
    substitute = src.jobs.select(
        F.col("job_id").alias("substitute_job_id"),
        F.col("end_date").alias("substitute_end"),
        F.col("end_registered_at").alias("substitute_end_registered_at"),
        F.col("annulled").alias("substitute_annulled"))
    leaves = src.leaves if leaves is None else leaves
    return (leaves.join(holder, "holder_job_id", "inner")
            .join(substitute, "substitute_job_id", "inner"))


def _window_leave_candidates(src: Tables, window_start, window_end) -> DataFrame:
    """The leaves that can qualify as changed in the window: the leave's update or date, its
    holder's start (the later of date and start is one of the two), or its substitute's end or
    end registration lies in it. A superset of the changed leaves, from one scan of them."""
    def in_win(col: Column) -> Column:
        return F.coalesce(in_date_window(col, window_start, window_end), F.lit(False))

    started = src.jobs.where(in_win(F.col("start_date"))).select(
        F.col("job_id").alias("holder_job_id"), F.lit(True).alias("_started")).distinct()
    ended = src.jobs.where(in_win(F.col("end_date")) | in_win(F.to_date("end_registered_at"))).select(
        F.col("job_id").alias("substitute_job_id"), F.lit(True).alias("_ended")).distinct()
    return (src.leaves.join(started, "holder_job_id", "left").join(ended, "substitute_job_id", "left")
            .where(in_win(F.to_date("updated_at")) | in_win(F.to_date("registered_at"))
                   | F.col("_started").isNotNull() | F.col("_ended").isNotNull())
            .drop("_started", "_ended"))


def changed_leaves(spark: SparkSession, root, window_start=WINDOW_START,
                   window_end=WINDOW_END) -> DataFrame:
    """Leaves that started, were edited or whose substitute ended in the window."""
    src = Tables.of(spark, root)
    start = strict_greatest(F.to_date("registered_at"), F.col("holder_start"))
    touched = (
        in_date_window(start, window_start, window_end)
        | in_date_window(F.to_date("updated_at"), window_start, window_end)
        | in_date_window(F.col("substitute_end"), window_start, window_end)
        | in_date_window(F.to_date("substitute_end_registered_at"), window_start, window_end)
    )
    # Only candidate leaves meet the two job joins; the exact test below decides.
    candidates = _window_leave_candidates(src, window_start, window_end)
    return (
        _leave_roles(src, candidates)
        .where((F.col("holder_annulled") == 0)
               & (F.col("holder_end").isNull() | (F.col("holder_end") > F.col("holder_start")))
               & F.coalesce(touched, F.lit(False)))
        .select("leave_id", "holder_job_id", "person_id", "cause_id")
    )


def affected_people(spark: SparkSession, root, window_start=WINDOW_START,
                    window_end=WINDOW_END, teaching_functions=None, docs=()) -> DataFrame:
    """People whose classroom history is rebuilt this run, with the first reason found."""
    src = Tables.of(spark, root)
    sources = [
        changed_teaching_jobs(src.spark, src, window_start, window_end, teaching_functions)
        .select("person_id", F.lit(1).alias("rank")),
        annulled_teaching_jobs(src.spark, src, window_start, window_end, teaching_functions)
        .select("person_id", F.lit(2).alias("rank")),
        changed_leaves(src.spark, src, window_start, window_end)
        .select("person_id", F.lit(3).alias("rank")),
    ]
    docs = [str(d) for d in (docs or ())]
    if docs:
        sources.append(src.people.where(digits_only(F.col("doc_number")).isin(*docs))
                       .select("person_id", F.lit(4).alias("rank")))
    union = sources[0]
    for s in sources[1:]:
        union = union.unionByName(s)
    return union.groupBy("person_id").agg(F.min("rank").alias("rank")).select(
        "person_id",
        F.element_at(F.array(*[F.lit(x) for x in ("job", "annulment", "leave", "request")]),
                     F.col("rank")).alias("source"),
    )


def qualifying_leaves(src: Tables, job_ids: DataFrame | None = None) -> DataFrame:
    """Leaves that split their holder's job, with their neighbours in registration order.

    ``next`` is the least other leave (by time, then id) registered at or after this one.
    Among leaves registered at the same instant, the first points at the second and the
    others point back at the first. ``job_ids`` limits the work to those holder jobs; the
    neighbour window is partitioned by job, so the kept jobs' results do not change.
    """
    live_substitutes = src.jobs.where(F.col("annulled") == 0).select(
        F.col("job_id").alias("substitute_job_id"), F.col("end_date").alias("R"))
    candidates = src.leaves
    if job_ids is not None:
        candidates = candidates.join(
            job_ids.select(F.col("job_id").alias("holder_job_id")),
            "holder_job_id", "left_semi")
    leaves = (
        candidates.where(F.col("cause_id").isin(*SPLITTING_CAUSES)
                         & F.col("registered_at").isNotNull())
        .join(live_substitutes, "substitute_job_id", "inner")
        .select("leave_id", F.col("holder_job_id").alias("job_id"), "cause_id",
                "registered_at", F.to_date("registered_at").alias("L"), "R")
    )
    order = Window.partitionBy("job_id").orderBy("registered_at", "leave_id")
    tie = Window.partitionBy("job_id", "registered_at")
    return (
        leaves
        .withColumn("_lead", F.lead(F.struct("leave_id", "L")).over(order))
        .withColumn("_tie_first", F.min_by(F.struct("leave_id", "L"), "leave_id").over(tie))
        .withColumn("_first", F.row_number().over(order) == 1)
        .withColumn("_next", F.when(F.col("_tie_first.leave_id") == F.col("leave_id"),
                                    F.col("_lead")).otherwise(F.col("_tie_first")))
        .select("leave_id", "job_id", "cause_id", "registered_at", "L", "R",
                F.col("_next.L").alias("N"), F.col("_next").isNotNull().alias("has_next"),
                F.col("_first").alias("is_first"))
    )


def _segment(kind: str, frm: Column, to: Column, reason: Column, emit: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), frm.alias("seg_from"), to.alias("seg_to"),
                    reason.cast("int").alias("end_reason"),
                    F.coalesce(emit, F.lit(False)).alias("emit"))


def leave_segments(jobs: DataFrame, leaves: DataFrame, keep_open_tail: bool = False
                   ) -> DataFrame:
    """Paid segments of jobs split around their qualifying leaves (see the module notes).

    ``jobs`` needs job_id, start_date, end_date, planned_end, end_reason and annulled;
    ``leaves`` is :func:`qualifying_leaves`. A holder with no end date gets no segment
    after the last leave, as payroll expects; ``keep_open_tail`` emits it open-ended.
    """
    j = jobs.select("job_id", F.col("start_date").alias("S"),
                    from_sentinel(F.col("end_date")).alias("E"), "planned_end",
                    F.col("end_reason").alias("job_reason"), "annulled")
    unbroken = j.join(leaves.select("job_id").distinct(), "job_id", "left_anti").select(
        "job_id", F.lit("unbroken").alias("kind"), F.lit(None).cast("bigint").alias("leave_id"),
        F.col("S").alias("seg_from"), F.col("E").alias("seg_to"),
        F.col("job_reason").cast("int").alias("end_reason"),
        F.lit(None).cast("int").alias("cause_id"))
    after_sub = F.date_add(F.col("R"), 1)
    resume = F.greatest(F.col("S"), after_sub)
    paid_from = F.greatest(F.col("S"), F.date_add(F.col("L"), 1))
    paid_to = F.coalesce(F.col("R"), F.col("planned_end"))
    segs = (
        leaves.join(j.where(F.col("annulled") == 0), "job_id", "inner")
        .select("job_id", "leave_id", "cause_id", F.explode(F.filter(F.array(
            _segment("before", F.col("S"), F.col("L"), F.lit(WORKED_REASON),
                     F.col("is_first") & (F.col("S") < F.col("L"))),
            _segment("between", resume, F.col("N"), F.lit(WORKED_REASON),
                     F.col("has_next") & (after_sub < F.col("N"))),
            _segment("after", resume, F.col("E"), F.col("job_reason"),
                     ~F.col("has_next") & ((after_sub < F.col("E"))
                                           | (F.lit(keep_open_tail) & F.col("E").isNull()
                                              & after_sub.isNotNull()))),
            _segment("paid", paid_from, paid_to, F.lit(PAID_LEAVE_REASON),
                     F.col("cause_id").isin(*PAID_LEAVE_CAUSES) & (paid_from <= paid_to)),
        ), lambda s: s["emit"])).alias("seg"))
        .select("job_id", F.col("seg.kind").alias("kind"), "leave_id",
                F.col("seg.seg_from").alias("seg_from"), F.col("seg.seg_to").alias("seg_to"),
                F.col("seg.end_reason").alias("end_reason"), F.col("cause_id").cast("int"))
    )
    return unbroken.unionByName(segs)


def leave_split_segments(spark: SparkSession, root, window_start=WINDOW_START,
                         window_end=WINDOW_END) -> DataFrame:
    """Every current-year job split into paid segments around its holder's leaves."""
    src = Tables.of(spark, root)
    jobs = current_year_jobs(src.jobs, window_start, window_end)
    return leave_segments(jobs, qualifying_leaves(src))


def _recode(col: Column, mapping: dict) -> Column | None:
    expr = None
    for key, value in mapping.items():
        expr = F.when(col == key, F.lit(value)) if expr is None else expr.when(col == key, F.lit(value))
    return expr


def group_subjects(function_groups: DataFrame) -> DataFrame:
    """The subject that each function (``member_id``) forces: its last listed group decides."""
    ranked = function_groups.sparkSession.createDataFrame(
        [(rank, *pair) for rank, pair in enumerate(FUNCTION_GROUP_SUBJECT)],
        "rank int, group_id int, group_subject int")
    return (function_groups.join(ranked, "group_id", "inner")
            .groupBy(F.col("function_id").alias("member_id"))
            .agg(F.max_by("group_subject", "rank").alias("group_subject")))


def classify_segments(segments: DataFrame, src: Tables, function_groups: DataFrame | None = None,
                      posts: DataFrame | None = None, live_only: bool = True,
                      replace_catch_all: bool = False) -> DataFrame:
    """Classroom-hours rows of segments: hours, subject, tenure, site and end reason.

    Each segment meets the assignments on its job's own seat (a seat with two class groups
    gives two rows with full hours), annulled ones only without ``live_only``. Override rules, in order:

    1. unbroken rows: subject 90 becomes 75 with tenure I, 98 becomes 77;
    2. paid leave: cause 162 charges subject 162, causes 16 and 17 sites 8902 and 8901;
    3. a missing subject takes the post's subject, else the catch-all 151; with
       ``replace_catch_all`` an assignment's own 151 does too;
    4. function groups force tenure I and their subject, later groups winning;
    5. ended coordination (75) rows end with reason 50 when no group matched, annulled
       jobs end with 99, and a missing reason is 0.

    ``function_groups`` (group_id, function_id) lists each group's functions; ``posts``
    (post_id, subject_id) gives the post's subject where known.
    """
    jobs = src.jobs.select("job_id", "person_id", "post_id", "seat_id",
                           F.col("site_id").alias("job_site_id"), F.col("tenure").alias("job_tenure"),
                           "pay_cycle", F.col("annulled").alias("job_annulled"))
    assignments = src.assignments
    if live_only:
        assignments = assignments.where(F.col("annulled") == 0)
    assignments = assignments.select(
        "job_id", "assignment_id", F.col("seat_id").alias("a_seat_id"), "site_id", "function_id",
        "subject_id", "weekly_hours", "job_hours")
    rows = (
        segments.join(jobs, "job_id", "inner")
        .join(assignments, "job_id", "inner")
        .where(F.col("a_seat_id") == F.col("seat_id"))
    )
    if posts is not None:
        rows = rows.join(posts.select("post_id", F.col("subject_id").alias("post_subject")),
                         "post_id", "left")
    else:
        rows = rows.withColumn("post_subject", F.lit(None).cast("int"))
    unbroken = F.col("kind") == "unbroken"
    subject = F.when(unbroken, F.coalesce(_recode(F.col("subject_id"), UNBROKEN_SUBJECT_SWAP),
                                          F.col("subject_id"))).otherwise(F.col("subject_id"))
    tenure = F.when(unbroken & (F.col("subject_id") == 90), F.lit("I")).otherwise(F.col("job_tenure"))
    paid = F.col("kind") == "paid"
    subject = F.when(paid & F.col("cause_id").isin(*PAID_LEAVE_SUBJECT),
                     _recode(F.col("cause_id"), PAID_LEAVE_SUBJECT)).otherwise(subject)
    if replace_catch_all:
        subject = F.nullif(subject, F.lit(CATCH_ALL_SUBJECT))
    subject = F.coalesce(subject, F.col("post_subject"), F.lit(CATCH_ALL_SUBJECT))
    matched = F.lit(False)
    if function_groups is not None:
        rows = rows.join(group_subjects(function_groups), F.col("function_id") == F.col("member_id"),
                         "left")
        matched = F.col("group_subject").isNotNull()
        subject = F.coalesce("group_subject", subject)
        tenure = F.when(matched, F.lit("I")).otherwise(tenure)
    reason = F.col("end_reason")
    reason = F.when(~matched & (subject == COORDINATION_SUBJECT) & F.col("seg_to").isNotNull(),
                    F.lit(WORKED_REASON)).otherwise(reason)
    reason = F.when(F.col("job_annulled") == 1, F.lit(ANNULLED_REASON)).otherwise(reason)
    reason = F.coalesce(reason, F.lit(0))
    site_override = F.when(paid, _recode(F.col("cause_id"), PAID_LEAVE_SITE))
    return rows.select(
        "job_id", "kind", "leave_id", "assignment_id", "person_id", "job_site_id",
        site_override.cast("string").alias("site_override"),
        subject.cast("int").alias("subject_code"), tenure.alias("tenure"), "pay_cycle",
        F.col("weekly_hours").cast("decimal(5,2)").alias("hours"),
        "seg_from", "seg_to", reason.cast("int").alias("end_reason"), "site_id", "job_hours",
    )


def classify_teaching_hours(spark: SparkSession, root, window_start=WINDOW_START,
                            window_end=WINDOW_END, function_groups: DataFrame | None = None
                            ) -> DataFrame:
    """Classified classroom-hours rows of every current-year job's segments."""
    src = Tables.of(spark, root)
    segments = leave_split_segments(src.spark, src, window_start, window_end)
    return classify_segments(segments, src, function_groups).drop("site_id", "job_hours")


def teaching_rows(src: Tables, people: DataFrame, window_start, window_end, load_date,
                  drop_same_window: bool = True) -> DataFrame:
    """Pending ``dd`` outbox rows rebuilding the whole school year of the given people.

    Each row carries the hours of its job link and the payroll code of the assignment's site.
    """
    year_start, cap = run_bounds(window_start, window_end)
    jobs = current_year_jobs(src.jobs, window_start, window_end).join(
        people.select("person_id").distinct(), "person_id", "left_semi")
    if drop_same_window:
        changed = changed_teaching_jobs(src.spark, src, window_start, window_end).select("job_id")
        annulled = annulled_teaching_jobs(src.spark, src, window_start, window_end) \
            .select("job_id").distinct()
        both = changed.join(annulled, "job_id", "left_semi").distinct()
        jobs = jobs.join(both, "job_id", "left_anti")
    segments = leave_segments(jobs, qualifying_leaves(src, jobs.select("job_id")))
    classified = classify_segments(segments, src, src.function_groups, src.posts, live_only=False)
    sites = src.sites.where(F.col("payroll_code").isNotNull()).select(
        "site_id", F.trim("payroll_code").alias("mapped_code"))
    people_docs = src.people.select("person_id", "doc_country", "doc_type",
                                    digits_only(F.col("doc_number")).alias("doc_number"))
    rows = (
        classified.join(sites, "site_id", "inner")
        .where((F.col("seg_to").isNull() | (F.col("seg_to") >= F.col("seg_from")))
               & (F.col("seg_from") < lit_date(cap))
               & (F.col("job_hours") > 0))
        .join(people_docs, "person_id", "inner")
    )
    return rows.select(
        F.lit("dd").alias("feed"), "person_id", "doc_country", "doc_type", "doc_number",
        "job_id", F.coalesce("site_override", "mapped_code").alias("site_code"),
        "subject_code", "pay_cycle", "tenure", F.col("job_hours").alias("quantity"),
        F.col("seg_from").alias("start_date"), F.col("seg_to").alias("end_date"),
        "end_reason", F.lit(0).alias("tombstone"), lit_date(load_date).alias("load_date"),
        F.lit(None).cast("date").alias("processed_date"), F.lit("PE").alias("result"),
        "kind", "leave_id", "assignment_id",
    )


def teaching_hours_feed(spark: SparkSession, root, window_start=WINDOW_START,
                        window_end=WINDOW_END, load_date=None, docs=(),
                        teaching_functions=None) -> DataFrame:
    """Whole ``dd`` feed: rebuild the school year of everyone affected by the window."""
    src = Tables.of(spark, root)
    people = affected_people(src.spark, src, window_start, window_end, teaching_functions, docs)
    load = as_date(load_date if load_date is not None else window_end)
    return teaching_rows(src, people, window_start, window_end, load)


def teaching_hours_restatement(spark: SparkSession, root, as_of=AS_OF, docs=None) -> DataFrame:
    """Re-run the ``dd`` feed for named people over the replay span; no period is logged.

    ``docs`` are document digit strings. Without them, the people restated are those
    whose newest classroom-hours rows payroll rejected and nothing has superseded.
    """
    from payrail.plans.periods import replay_span
    from payrail.plans.reports import teaching_errors

    src = Tables.of(spark, root)
    span = replay_span(src.spark, src, as_of).where(F.col("feed") == "dd")
    if docs is None:
        requested = teaching_errors(src.spark, src).select("doc_number").distinct()
    else:
        requested = src.spark.createDataFrame([(str(d),) for d in docs], "doc_number string")
    people = src.people.join(
        requested, digits_only(src.people["doc_number"]) == requested["doc_number"], "left_semi"
    ).select("person_id")
    # The span is one row per feed; its bounds become literals only after this one-row
    # lookup, which keeps partition pruning and scan filters available to the rebuild.
    bounds = span.select("span_start", "span_end").first()
    if bounds is None:
        return teaching_rows(src, people.where(F.lit(False)), WINDOW_START, WINDOW_END, as_of)
    return teaching_rows(src, people, bounds["span_start"], bounds["span_end"], as_of)


def last_logged_month_limit(periods: DataFrame) -> DataFrame:
    """One row: the first day of the month after the latest ``dd`` window end."""
    return periods.where(F.col("feed") == "dd").agg(
        F.add_months(F.trunc(F.to_date(F.max("window_end")), "month"), 1).alias("limit"))


def trim_pending_teaching(spark: SparkSession, root, as_of=POST_STEP_AS_OF,
                          excluded_site=EXCLUDED_SITE) -> DataFrame:
    """Today's pending ``dd`` rows to delete: inverted, after the last logged month, or at
    the excluded site (unless the subject is the catch-all)."""
    src = Tables.of(spark, root)
    candidates = src.payroll_outbox.where(
        (F.col("feed") == "dd") & F.col("processed_date").isNull()
        & (F.col("load_date") == lit_date(as_of)))
    limit = last_logged_month_limit(src.periods).select("limit").scalar()
    return (candidates.select("outbox_id", trim_reason(limit, excluded_site).alias("reason"))
            .where(F.col("reason").isNotNull()))


def trim_reason(limit: Column, excluded_site=EXCLUDED_SITE) -> Column:
    """Why a pending classroom-hours row must not reach payroll, or NULL: 'inverted' dates,
    'late' (starts on or after ``limit``), or 'site' (the excluded site, unless the subject
    is the catch-all)."""
    return (
        F.when(F.col("end_date") < F.col("start_date"), F.lit("inverted"))
        .when(F.col("start_date") >= limit, F.lit("late"))
        .when(at_excluded_site(excluded_site), F.lit("site"))
    )


def at_excluded_site(excluded_site=EXCLUDED_SITE) -> Column:
    """Whether a row sits at the excluded site with a subject other than the catch-all."""
    return ((F.trim("site_code") == excluded_site)
            & (F.col("subject_code").isNull() | (F.col("subject_code") != CATCH_ALL_SUBJECT)))


def vacated_site_tombstones(spark: SparkSession, root, as_of=POST_STEP_AS_OF,
                            docs=()) -> DataFrame:
    """Tombstones retracting accepted ``dd`` rows at sites missing from today's snapshot.

    A person's accepted rows of this school year at a (document, site) with no pending row
    today are copied as pending tombstones, when the person was requested or has pending
    rows today. Repeated accepted rows give repeated tombstones.
    """
    outbox = Tables.of(spark, root).payroll_outbox.where(F.col("feed") == "dd")
    today = outbox.where(F.col("processed_date").isNull() & (F.col("load_date") == lit_date(as_of)))
    requested = spark.createDataFrame([(str(d),) for d in docs or ()], "doc_number string")
    return tombstones(outbox, today, as_of, requested).drop("quantity")


def tombstones(outbox: DataFrame, today: DataFrame, as_of, requested: DataFrame) -> DataFrame:
    """Tombstones for accepted rows of ``outbox`` at sites that ``today``'s rows left out, for
    people with rows today and those ``requested`` (doc_number)."""
    accepted = outbox.where((F.col("feed") == "dd") & (F.col("result") == "OK")
                            & (F.col("tombstone") == 0)
                            & (F.col("load_date") >= lit_date(school_year_start_of(as_of)))
                            & (F.col("load_date") <= lit_date(as_of)))
    in_scope = today.select("doc_number").unionByName(requested.select("doc_number"))
    vacated = accepted.join(today.select("doc_number", "site_code"), ["doc_number", "site_code"],
                            "left_anti").join(in_scope, "doc_number", "left_semi")
    return vacated.select(
        F.col("outbox_id").alias("source_outbox_id"), "doc_number", "site_code",
        "subject_code", "start_date", "end_date", F.lit(ANNULLED_REASON).alias("end_reason"),
        F.lit(1).alias("tombstone"), F.lit("PE").alias("result"),
        lit_date(as_of).alias("load_date"), "quantity")


def late_registered_jobs(spark: SparkSession, root, window_start=WINDOW_START,
                         window_end=WINDOW_END) -> DataFrame:
    """Hires and terminations effective before the window but registered inside it."""
    src = Tables.of(spark, root)
    ws = lit_date(as_date(window_start))
    jobs = src.jobs
    hires = jobs.where(in_window(F.col("hire_registered_at"), window_start, window_end)
                       & (F.col("start_date") < ws)).select(
        "job_id", F.lit("hire").alias("kind"), "person_id",
        F.col("start_date").alias("effective_date"),
        F.col("hire_registered_at").alias("registered_at"), "annulled")
    ends = jobs.where(in_window(F.col("end_registered_at"), window_start, window_end)
                      & F.col("end_date").isNotNull() & (F.col("end_date") != lit_date("1000-01-01"))
                      & (F.col("end_date") < ws)).select(
        "job_id", F.lit("end").alias("kind"), "person_id",
        F.col("end_date").alias("effective_date"),
        F.col("end_registered_at").alias("registered_at"), "annulled")
    return hires.unionByName(ends).select(
        "job_id", "kind", "person_id", "effective_date", "registered_at",
        F.datediff(F.to_date("registered_at"), F.col("effective_date")).cast("int").alias("late_days"),
        F.col("annulled").cast("int"))


def corrections_only(spark: SparkSession, root, window_start=WINDOW_START,
                     window_end=WINDOW_END) -> DataFrame:
    """People with a back-dated hire or termination registered in the window, and how many
    such jobs each has: a run limited to them only sends corrections."""
    src = Tables.of(spark, root)
    late = late_registered_jobs(src.spark, src, window_start, window_end)
    return late.groupBy("person_id").agg(F.count_distinct("job_id").alias("count"))


def late_leave_segments(spark: SparkSession, root, window_start=WINDOW_START,
                        window_end=WINDOW_END) -> DataFrame:
    """Leaves registered in the window but effective before it: their segments change
    history that payroll already has."""
    src = Tables.of(spark, root)
    ws = lit_date(as_date(window_start))
    substitutes = src.jobs.select(F.col("job_id").alias("substitute_job_id"),
                                  F.col("end_date").alias("sub_end"),
                                  F.col("end_registered_at").alias("sub_end_registered_at"))
    rows = src.leaves.join(substitutes, "substitute_job_id", "left")
    first = F.coalesce(in_window(F.col("updated_at"), window_start, window_end)
                       & (F.to_date("registered_at") < ws), F.lit(False))
    second = F.coalesce(in_window(F.col("sub_end_registered_at"), window_start, window_end)
                        & (F.col("sub_end") < ws), F.lit(False))
    late_days = F.when(first, F.datediff(F.to_date("updated_at"), F.to_date("registered_at"))) \
        .otherwise(F.datediff(F.to_date("sub_end_registered_at"), F.col("sub_end")))
    return rows.where(first | second).select("leave_id", "holder_job_id",
                                             late_days.cast("int").alias("late_days"))


def truncate_at_leave(spark: SparkSession, root) -> DataFrame:
    """End each job the day before its holder's latest registered leave (older rule)."""
    src = Tables.of(spark, root)
    latest = (src.leaves.where(F.col("registered_at").isNotNull())
              .groupBy(F.col("holder_job_id").alias("job_id"))
              .agg(F.max_by(F.struct("leave_id", "registered_at"),
                            F.struct("registered_at", "leave_id")).alias("l")))
    return latest.join(src.jobs.select("job_id"), "job_id", "inner").select(
        "job_id", F.col("l.leave_id").alias("leave_id"),
        F.date_sub(F.to_date("l.registered_at"), 1).alias("new_end"))


def holder_resumptions(spark: SparkSession, root, window_start=WINDOW_START,
                       window_end=WINDOW_END, causes=(6, 39, 43)) -> DataFrame:
    """Restart a holder's paid segment the day after the substitute covering a leave ends.

    For leaves of the listed causes whose live substitute ended because the holder came back (HR
    records these returns), the holder resumes the day after the latest such substitute end, up
    to the holder's own end.
    """
    src = Tables.of(spark, root)
    returns = src.table("hr_records").where(F.col("kind") == "return").select(
        F.col("substitute_job_id").alias("job_id"))
    subs = src.jobs.join(returns, "job_id", "left_semi").where(
        (F.col("annulled") == 0) & (F.col("start_date") < F.col("end_date"))).select(
        F.col("job_id").alias("substitute_job_id"), F.col("end_date").alias("sub_end"))
    latest = (src.leaves.where(F.col("cause_id").isin(*causes))
              .join(subs, "substitute_job_id", "inner")
              .where(F.col("sub_end").isNotNull() & (F.col("sub_end") != lit_date("1000-01-01")))
              .groupBy(F.col("holder_job_id").alias("job_id"))
              .agg(F.max_by(F.struct("leave_id", "sub_end"),
                            F.struct("sub_end", "leave_id")).alias("l")))
    jobs = current_year_jobs(src.jobs, window_start, window_end).select(
        "job_id", "start_date", from_sentinel(F.col("end_date")).alias("E"), "end_reason")
    rows = latest.join(jobs, "job_id", "inner").select(
        "job_id", F.col("l.leave_id").alias("leave_id"),
        F.greatest(F.col("start_date"), F.date_add("l.sub_end", 1)).alias("resume_from"),
        F.col("E").alias("resume_to"), F.col("end_reason").cast("int"))
    return rows.where(F.col("resume_to").isNull() | (F.col("resume_to") >= F.col("resume_from")))


_W = (sql_ts(WINDOW_START), sql_ts(WINDOW_END))
_WD = (sql_date(WINDOW_START), sql_date(WINDOW_END))
_Y, _CAP = (sql_date(d) for d in run_bounds(WINDOW_START, WINDOW_END))
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

# DuckDB statements stating what the jobs above return for the example run.
CHANGED_TEACHING_JOBS_SQL = f"""
SELECT job_id, person_id FROM jobs
WHERE person_id IS NOT NULL AND start_date >= {_Y} AND start_date < {_CAP}
  AND ((start_date >= {_WD[0]} AND start_date < {_WD[1]})
    OR (end_date >= {_WD[0]} AND end_date < {_WD[1]})
    OR (hire_registered_at >= {_W[0]} AND hire_registered_at < {_W[1]})
    OR (end_registered_at >= {_W[0]} AND end_registered_at < {_W[1]}))
"""

ANNULLED_TEACHING_JOBS_SQL = f"""
SELECT a.annulment_id, j.job_id, j.person_id, a.registered_at
FROM annulments a JOIN jobs j ON j.job_id = TRY_CAST({_TRIM.format('a.annulled_key')} AS BIGINT)
WHERE a.kind = 'DESIGNACION' AND a.registered_at >= {_W[0]} AND a.registered_at < {_W[1]}
  AND j.person_id IS NOT NULL
"""

CHANGED_LEAVES_SQL = f"""
SELECT l.leave_id, l.holder_job_id, h.person_id, l.cause_id
FROM leaves l JOIN jobs h ON h.job_id = l.holder_job_id JOIN jobs s ON s.job_id = l.substitute_job_id
WHERE h.annulled = 0 AND (h.end_date IS NULL OR h.end_date > h.start_date)
  AND ((CASE WHEN l.registered_at IS NULL THEN NULL
             ELSE greatest(CAST(l.registered_at AS DATE), h.start_date) END >= {_WD[0]}
        AND CASE WHEN l.registered_at IS NULL THEN NULL
             ELSE greatest(CAST(l.registered_at AS DATE), h.start_date) END < {_WD[1]})
    OR (CAST(l.updated_at AS DATE) >= {_WD[0]} AND CAST(l.updated_at AS DATE) < {_WD[1]})
    OR (s.end_date >= {_WD[0]} AND s.end_date < {_WD[1]})
    OR (CAST(s.end_registered_at AS DATE) >= {_WD[0]} AND CAST(s.end_registered_at AS DATE) < {_WD[1]}))
"""

AFFECTED_PEOPLE_SQL = f"""
WITH s AS (
  SELECT person_id, 1 AS r FROM ({CHANGED_TEACHING_JOBS_SQL}) a
  UNION ALL SELECT person_id, 2 FROM ({ANNULLED_TEACHING_JOBS_SQL}) b
  UNION ALL SELECT person_id, 3 FROM ({CHANGED_LEAVES_SQL}) c
)
SELECT person_id, CASE min(r) WHEN 1 THEN 'job' WHEN 2 THEN 'annulment' WHEN 3 THEN 'leave'
                   ELSE 'request' END AS source
FROM s GROUP BY person_id
"""

_CAUSES = ", ".join(str(c) for c in SPLITTING_CAUSES)
LEAVE_SPLIT_SEGMENTS_SQL = f"""
WITH yj AS (
  SELECT job_id, start_date AS S, CASE WHEN end_date = DATE '1000-01-01' THEN NULL ELSE end_date END AS E,
         planned_end, end_reason, annulled
  FROM jobs WHERE start_date >= {_Y} AND start_date < {_CAP}
), q AS (
  SELECT l.leave_id, l.holder_job_id AS job_id, l.cause_id, l.registered_at,
         CAST(l.registered_at AS DATE) AS L, s.end_date AS R
  FROM leaves l JOIN jobs s ON s.job_id = l.substitute_job_id AND s.annulled = 0
  WHERE l.cause_id IN ({_CAUSES}) AND l.registered_at IS NOT NULL
), nx AS (
  SELECT q.*,
    (SELECT arg_min(n.L, struct_pack(t := n.registered_at, i := n.leave_id)) FROM q n
      WHERE n.job_id = q.job_id AND n.leave_id <> q.leave_id AND n.registered_at >= q.registered_at) AS N,
    EXISTS (SELECT 1 FROM q n WHERE n.job_id = q.job_id AND n.leave_id <> q.leave_id
            AND n.registered_at >= q.registered_at) AS has_next,
    NOT EXISTS (SELECT 1 FROM q p WHERE p.job_id = q.job_id AND (p.registered_at < q.registered_at
                OR (p.registered_at = q.registered_at AND p.leave_id < q.leave_id))) AS is_first
  FROM q
), lj AS (SELECT * FROM nx JOIN yj USING (job_id) WHERE yj.annulled = 0)
SELECT job_id, 'unbroken' AS kind, CAST(NULL AS BIGINT) AS leave_id, S AS seg_from, E AS seg_to,
       end_reason, CAST(NULL AS INTEGER) AS cause_id
FROM yj WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.job_id = yj.job_id)
UNION ALL
SELECT job_id, 'before', leave_id, S, L, 50, cause_id FROM lj WHERE is_first AND S < L
UNION ALL
SELECT job_id, 'between', leave_id, greatest(S, CAST(R + 1 AS DATE)), N, 50, cause_id FROM lj
WHERE has_next AND CAST(R + 1 AS DATE) < N
UNION ALL
SELECT job_id, 'after', leave_id, greatest(S, CAST(R + 1 AS DATE)), E, end_reason, cause_id FROM lj
WHERE NOT has_next AND CAST(R + 1 AS DATE) < E
UNION ALL
SELECT job_id, 'paid', leave_id, greatest(S, CAST(L + 1 AS DATE)), coalesce(R, planned_end), 66, cause_id
FROM lj WHERE cause_id IN (16, 17, 162) AND greatest(S, CAST(L + 1 AS DATE)) <= coalesce(R, planned_end)
"""

_POST_DAY = sql_date(POST_STEP_AS_OF)
TRIM_PENDING_TEACHING_SQL = f"""
WITH lim AS (
  SELECT CAST(date_trunc('month', max(window_end)) + INTERVAL 1 MONTH AS DATE) AS lim
  FROM periods WHERE feed = 'dd'
), c AS (
  SELECT o.outbox_id,
         CASE WHEN o.end_date < o.start_date THEN 'inverted'
              WHEN o.start_date >= lim.lim THEN 'late'
              WHEN trim(o.site_code) = '{EXCLUDED_SITE}' AND (o.subject_code IS NULL OR o.subject_code <> 151)
              THEN 'site' END AS reason
  FROM payroll_outbox o, lim
  WHERE o.feed = 'dd' AND o.processed_date IS NULL AND o.load_date = {_POST_DAY}
)
SELECT outbox_id, reason FROM c WHERE reason IS NOT NULL
"""

VACATED_SITE_TOMBSTONES_SQL = f"""
SELECT a.outbox_id AS source_outbox_id, a.doc_number, a.site_code, a.subject_code, a.start_date, a.end_date,
       99 AS end_reason, 1 AS tombstone, 'PE' AS result, {_POST_DAY} AS load_date
FROM payroll_outbox a
WHERE a.feed = 'dd' AND a.result = 'OK' AND a.tombstone = 0
  AND a.load_date >= {sql_date(school_year_start_of(POST_STEP_AS_OF))} AND a.load_date <= {_POST_DAY}
  AND NOT EXISTS (SELECT 1 FROM payroll_outbox t WHERE t.feed = 'dd' AND t.processed_date IS NULL
                  AND t.load_date = {_POST_DAY} AND t.doc_number = a.doc_number AND t.site_code = a.site_code)
  AND EXISTS (SELECT 1 FROM payroll_outbox t WHERE t.feed = 'dd' AND t.processed_date IS NULL
              AND t.load_date = {_POST_DAY} AND t.doc_number = a.doc_number)
"""

LATE_REGISTERED_JOBS_SQL = f"""
SELECT job_id, 'hire' AS kind, person_id, start_date AS effective_date, hire_registered_at AS registered_at,
       CAST(date_diff('day', start_date, CAST(hire_registered_at AS DATE)) AS INTEGER) AS late_days, annulled
FROM jobs WHERE hire_registered_at >= {_W[0]} AND hire_registered_at < {_W[1]} AND start_date < {_WD[0]}
UNION ALL
SELECT job_id, 'end', person_id, end_date, end_registered_at,
       CAST(date_diff('day', end_date, CAST(end_registered_at AS DATE)) AS INTEGER), annulled
FROM jobs WHERE end_registered_at >= {_W[0]} AND end_registered_at < {_W[1]}
  AND end_date IS NOT NULL AND end_date <> DATE '1000-01-01' AND end_date < {_WD[0]}
"""

CORRECTIONS_ONLY_SQL = f"""
SELECT person_id, count(*) AS count FROM jobs
WHERE (hire_registered_at >= {_W[0]} AND hire_registered_at < {_W[1]} AND start_date < {_WD[0]})
   OR (end_registered_at >= {_W[0]} AND end_registered_at < {_W[1]}
       AND end_date IS NOT NULL AND end_date <> DATE '1000-01-01' AND end_date < {_WD[0]})
GROUP BY person_id
"""

LATE_LEAVE_SEGMENTS_SQL = f"""
SELECT l.leave_id, l.holder_job_id,
       CAST(CASE WHEN l.updated_at >= {_W[0]} AND l.updated_at < {_W[1]}
                      AND CAST(l.registered_at AS DATE) < {_WD[0]}
                 THEN date_diff('day', CAST(l.registered_at AS DATE), CAST(l.updated_at AS DATE))
                 ELSE date_diff('day', s.end_date, CAST(s.end_registered_at AS DATE)) END AS INTEGER) AS late_days
FROM leaves l LEFT JOIN jobs s ON s.job_id = l.substitute_job_id
WHERE (l.updated_at >= {_W[0]} AND l.updated_at < {_W[1]} AND CAST(l.registered_at AS DATE) < {_WD[0]})
   OR (s.end_registered_at >= {_W[0]} AND s.end_registered_at < {_W[1]} AND s.end_date < {_WD[0]})
"""

TRUNCATE_AT_LEAVE_SQL = """
SELECT l.holder_job_id AS job_id, l.leave_id, CAST(CAST(l.registered_at AS DATE) - 1 AS DATE) AS new_end
FROM leaves l JOIN jobs j ON j.job_id = l.holder_job_id
WHERE l.registered_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM leaves m WHERE m.holder_job_id = l.holder_job_id AND m.registered_at IS NOT NULL
                  AND (m.registered_at > l.registered_at
                       OR (m.registered_at = l.registered_at AND m.leave_id > l.leave_id)))
"""

_YS, _CAP = run_bounds(WINDOW_START, WINDOW_END)

HOLDER_RESUMPTIONS_SQL = f"""
WITH subs AS (
  SELECT job_id, end_date AS sub_end FROM jobs WHERE annulled = 0 AND start_date < end_date
    AND job_id IN (SELECT substitute_job_id FROM hr_records WHERE kind = 'return')),
cand AS (
  SELECT l.holder_job_id AS job_id, l.leave_id, s.sub_end
  FROM leaves l JOIN subs s ON s.job_id = l.substitute_job_id
  WHERE l.cause_id IN (6, 39, 43) AND s.sub_end IS NOT NULL AND s.sub_end <> DATE '1000-01-01'),
latest AS (
  SELECT * FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM cand d WHERE d.job_id = c.job_id
      AND (d.sub_end > c.sub_end OR (d.sub_end = c.sub_end AND d.leave_id > c.leave_id)))),
rows AS (
  SELECT j.job_id, l.leave_id, greatest(j.start_date, l.sub_end + 1) AS resume_from,
         CASE WHEN j.end_date = DATE '1000-01-01' THEN NULL ELSE j.end_date END AS resume_to,
         CAST(j.end_reason AS INTEGER) AS end_reason
  FROM latest l JOIN jobs j ON j.job_id = l.job_id
  WHERE j.start_date >= {sql_date(_YS)} AND j.start_date < {sql_date(_CAP)})
SELECT * FROM rows WHERE resume_to IS NULL OR resume_to >= resume_from
"""
