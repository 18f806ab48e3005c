"""Feed runs: compute a feed, publish its rows and record what they settle in source tables.

Each ``run_*`` function performs one run of one feed against a target folder on shared
storage (see :mod:`payrail.sources.outbox`): pre-checks that block the feed stop the run
before anything is written; the feed's rows are published under ``run_id`` together with the
changed states of the source rows that the feed settles. Each run starts from the periods and
states that earlier runs left in the target (:func:`continued`), and from the given tables
where there are none yet. Retrying a run with the same ``run_id`` replaces what it wrote.

The only values brought to the driver are one-row check counts and windows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.functions.dates import as_datetime, lit_ts, month_before
from payrail.functions.text import digits_only
from payrail.operators.updates import delete_where
from payrail.plans import appointments, benefits, checks, claims, deductions, periods, teaching
from payrail.plans.checks import QUANTITY_LIMIT
from payrail.session import ensure_checkpoint_dir
from payrail.sources import outbox
from payrail.sources.layout import REQUIRED, payroll_rows
from payrail.sources.tables import Tables

# Claim feeds: their rows, and the kind of claims that they settle.
CLAIM_FEEDS = {"he": (claims.overtime_feed, claims.OVERTIME),
               "vi": (claims.per_diem_feed, claims.PER_DIEM)}

# Example dates of consecutive claim runs, one of them repeated.
CYCLE_DATES = (dt.date(2021, 5, 5), dt.date(2021, 5, 12), dt.date(2021, 5, 12),
               dt.date(2021, 6, 12))

# Example dates of runs whose changes to claims are listed.
HISTORY_DATES = (dt.date(2020, 7, 15), dt.date(2020, 8, 15), dt.date(2020, 9, 15))

# Example day of a restatement.
RESTATED_ON = dt.date(2021, 2, 20)


class FeedBlocked(RuntimeError):
    """A pre-check that blocks the feed failed; nothing was written."""


def _published(spark: SparkSession, target: str, feed: str, run_id: str) -> DataFrame | None:
    """What other runs of the feed have published: a repeated run doesn't count itself."""
    return outbox.published_rows(spark, target, feed, without_run=run_id)


def continued(spark: SparkSession, root, target: str, feed: str, run_id: str, *names: str
              ) -> Tables:
    """The tables with those of ``names`` as the runs before this one left them."""
    src = Tables.of(spark, root)
    frames = {name: outbox.state_before(src.table(name), target, name, feed, run_id)
              for name in names if name != "periods"}
    logged = outbox.periods_before(spark, target, feed, run_id) if "periods" in names else None
    if logged is not None:
        top = src.periods.agg(F.coalesce(F.max("period_id"), F.lit(0))).scalar()
        frames["periods"] = src.periods.unionByName(logged.select(
            (top + F.col("seq")).alias("period_id"), "feed", "window_start", "window_end"))
    return src.with_frames(**frames)


def _pending(rows: DataFrame, load_date) -> DataFrame:
    """Rows stamped as waiting for payroll since ``load_date``."""
    return (rows.withColumn("load_date", F.lit(as_datetime(load_date).date()))
            .withColumn("result", F.lit("PE")))


def _block_on(check_rows: DataFrame, feed: str, check_name: str) -> None:
    """Raise when any row of a check's result has ``blocking`` set."""
    if check_rows.where(F.col("blocking")).limit(1).count():
        raise FeedBlocked(f"{feed}: pre-check {check_name} failed")


def _run_claims(feed: str, spark: SparkSession, root, target: str, run_id: str, window_start,
                window_end, as_of) -> None:
    src = continued(spark, root, target, feed, run_id, "monthly_claims")
    rows_of, comp_type = CLAIM_FEEDS[feed]
    outbox.publish(
        _pending(payroll_rows(rows_of(spark, src, as_of), src.people, as_of), as_of), target, feed, run_id, window_start,
        window_end,
        changes={"monthly_claims": claims.changed_claims(spark, src, as_of, [comp_type])})


def run_overtime(spark: SparkSession, root, target: str, run_id: str, window_start,
                 window_end, as_of) -> None:
    """Overtime run: pending rows and the claims' next state. Other claims stay open."""
    _run_claims("he", spark, root, target, run_id, window_start, window_end, as_of)


def run_per_diem(spark: SparkSession, root, target: str, run_id: str, window_start,
                 window_end, as_of) -> None:
    """Per-diem run: pending rows and the claims' next state. Other claims stay open."""
    _run_claims("vi", spark, root, target, run_id, window_start, window_end, as_of)


def claims_run_cycle(spark: SparkSession, root, dates=CYCLE_DATES) -> DataFrame:
    """Run both claim feeds on each of ``dates`` in turn, and report what each run sent.

    Every run takes its window and its claims from what the runs before it left. A run whose
    window would be empty is refused and writes nothing. ``rows`` counts all rows handed over,
    those that the layout check holds back included.
    """
    target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/claim-runs-{uuid.uuid4().hex}"
    windows = []
    for number, day in enumerate(dates, 1):
        for feed in CLAIM_FEEDS:
            run_id = f"run-{number}"
            src = continued(spark, root, target, feed, run_id, "periods")
            due = periods.next_run_windows(spark, src, day).where(F.col("feed") == feed).first()
            if due is None:
                continue
            if not due["refused"]:
                _run_claims(feed, spark, root, target, run_id, due["window_start"],
                            due["window_end"], day)
            windows.append((feed, number, run_id, due["window_start"], due["window_end"],
                            due["refused"]))
    runs = spark.createDataFrame(
        windows, "feed string, run int, run_id string, window_start timestamp_ntz, "
                 "window_end timestamp_ntz, refused boolean")
    sent = spark.createDataFrame([], "feed string, run_id string, quantity decimal(9,2)")
    for feed in CLAIM_FEEDS:
        for table in ("outbox", "quarantine"):
            rows = outbox.published_rows(spark, target, feed, table)
            if rows is not None:
                sent = sent.unionByName(rows.select(F.lit(feed).alias("feed"), "run_id", "quantity"))
    totals = sent.groupBy("feed", "run_id").agg(F.count("*").alias("rows"),
                                                F.sum("quantity").alias("quantity"))
    return runs.join(totals, ["feed", "run_id"], "left").select(
        "feed", "run", "window_start", "window_end", "refused",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("quantity", F.lit(0)).cast("decimal(18,2)").alias("quantity"))


def claim_state_history(spark: SparkSession, root, dates=HISTORY_DATES) -> DataFrame:
    """Run both claim feeds on each of ``dates``, and report the claims that each run changed.

    Every run starts from the claims as the runs before left them, and records only those that
    it changes. The changes of the first two runs are merged before the third reads them.
    """
    target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/claim-history-{uuid.uuid4().hex}"
    src = Tables.of(spark, root)
    src = src.with_frames(monthly_claims=src.monthly_claims.where(
        F.col("comp_type").isin(claims.OVERTIME, claims.PER_DIEM)))
    for number, day in enumerate(dates, 1):
        for feed in CLAIM_FEEDS:
            _run_claims(feed, spark, src, target, f"run-{number}", claims.closing_cutoff(day), day,
                        day)
        if number == 2:
            outbox.merge_state(spark, target, "monthly_claims")
    return outbox.recorded_changes(spark, target, "monthly_claims").select(
        F.regexp_extract("run_id", r"\d+", 0).cast("int").alias("run"), "claim_id", "old_state",
        F.col("state").alias("new_state"), "sent_on")


def run_absence_deductions(spark: SparkSession, root, target: str, run_id: str,
                           window_start, window_end, as_of, forced: bool = False) -> None:
    """Deduction run: blocked by absences without a roster; rows and absence states.

    Earlier rows that the run links to a refund or sets to error are published anew under their
    outbox id. On days 1 to 9 only amendments are claimed and the period is logged as ``md``,
    so the regular cursor stays where it is.
    """
    feed = "md" if as_datetime(as_of).day <= deductions.AMENDMENTS_ONLY_UNTIL_DAY else "mu"
    src = continued(spark, root, target, feed, run_id, "absences")
    if not forced:
        _block_on(checks.absences_without_roster(spark, src, as_of)
                  .select(F.lit(True).alias("blocking")), "mu", "absences_without_roster")
    earlier = _published(spark, target, "mu", run_id)
    if earlier is not None:
        given = src.payroll_outbox
        src = src.with_frames(payroll_outbox=given.join(
            earlier.select("outbox_id"), "outbox_id", "left_anti").unionByName(
                earlier.withColumn("feed", F.lit("mu")).select(*given.columns)))
    matched = deductions.claimed_matches(src, as_of)
    after = deductions.deduction_outbox(spark, src, as_of, matched=matched)
    settled = (deductions.absence_state_transitions(spark, src, as_of, matched=matched)
               .where(F.col("new_state") != F.col("old_state"))
               .select("absence_id", "old_state", F.col("new_state").alias("state"), "sent_on"))
    rows = payroll_rows(after.where("changed").drop("changed"), src.people, as_of)
    outbox.publish(rows, target, "mu", run_id, window_start, window_end,
                   period_feed=feed, changes={"absences": settled})


def run_transit_benefit(spark: SparkSession, root, target: str, run_id: str, window_start,
                        window_end, forced: bool = False) -> None:
    """Transit run: blocked when the target month already has transit rows, in the payroll
    outbox or among this target's published runs."""
    src = Tables.of(spark, root)
    earlier = None if forced else _published(spark, target, "ia", run_id)
    if not forced:
        _block_on(checks.month_already_sent(spark, src, "ia", window_end), "ia",
                  "month_already_sent")
    if earlier is not None:
        year, month = month_before(window_end)
        sent = ((F.col("period_year").cast("int") == year)
                & (F.col("period_month").cast("int") == month))
        _block_on(earlier.where(sent).select(F.lit(True).alias("blocking")), "ia",
                  "month_already_sent")
    rows = payroll_rows(benefits.transit_benefit_feed(spark, src, window_end), src.people, window_end)
    outbox.publish(_pending(rows, window_end), target, "ia", run_id, window_start, window_end)


def run_election_pay(spark: SparkSession, root, target: str, run_id: str, window_start,
                     window_end, run_time) -> None:
    """Election run: reversals published by earlier runs are not sent again; options paid
    in this run are stamped sent with ``run_time``."""
    src = continued(spark, root, target, "ce", run_id, "election_options")
    earlier = _published(spark, target, "ce", run_id)
    reversals = None if earlier is None else earlier.where(F.col("kind") == "reversal")
    rows = benefits.election_pay_feed(spark, src, window_end, reversals).checkpoint(eager=True)
    outbox.publish(
        _pending(payroll_rows(rows, src.people, run_time), run_time), target, "ce", run_id, window_start, window_end,
        changes={"election_options": benefits.paid_options(rows, run_time)})


def feed_next_states(spark: SparkSession, root, as_of=deductions.AS_OF) -> DataFrame:
    """Old and new state of every claim, absence and election option, had all feeds run."""
    src = Tables.of(spark, root)
    moved = claims.claim_next_states(src.monthly_claims, src.people, as_of).select(
        F.lit("claim").alias("source"), F.col("claim_id").alias("id"), "old_state", "new_state")
    absences = deductions.absence_state_transitions(spark, src, as_of).select(
        F.lit("absence").alias("source"), F.col("absence_id").alias("id"), "old_state",
        "new_state")
    paid = benefits.election_pay_feed(spark, src, as_of)
    after = benefits.stamp_sent_options(
        src.election_options.withColumn("was_sent", F.col("sent_at").isNotNull()), paid,
        as_datetime(as_of))

    def named(sent):
        return F.when(sent, F.lit("sent")).otherwise(F.lit("pending"))

    options = after.select(
        F.lit("option").alias("source"), F.col("option_id").alias("id"),
        named(F.col("was_sent")).alias("old_state"),
        named(F.col("sent_at").isNotNull()).alias("new_state"))
    return moved.unionByName(absences).unionByName(options)


def _after_steps(src: Tables, new: DataFrame, as_of, window_end, requested: DataFrame
                 ) -> DataFrame:
    """The rows to publish of a rebuilt classroom-hours year, in three steps.

    1. Rebuilt rows that are inverted or start after the month of the last window are dropped.
    2. Accepted rows of the school year at sites missing from a person's new snapshot are
       retracted by pending tombstones, with their own dates, open ends included.
    3. Rows at the excluded site are dropped.
    """
    logged = src.periods.select("feed", "window_end").unionByName(
        src.spark.range(1).select(F.lit("dd").alias("feed"),
                                  lit_ts(window_end).alias("window_end")))
    limit = teaching.last_logged_month_limit(logged).select("limit").scalar()
    reason = F.coalesce(teaching.trim_reason(limit), F.lit(""))
    # The tombstones look the rebuilt rows up twice; the year is rebuilt only once.
    fitting = new.where(~reason.isin("inverted", "late")).checkpoint()
    tombstones = teaching.tombstones(src.payroll_outbox, fitting, as_of, requested)
    rows = fitting.unionByName(tombstones.withColumns({
        "feed": F.lit("dd"), "kind": F.lit("tombstone")}), allowMissingColumns=True)
    return delete_where(rows, teaching.at_excluded_site())


def _documents(spark: SparkSession, docs) -> DataFrame:
    """The ``doc_number`` of each of ``docs``, digit strings."""
    return spark.createDataFrame([(str(d),) for d in docs], "doc_number string")


def run_teaching_hours(spark: SparkSession, root, target: str, run_id: str, window_start,
                       window_end, as_of, docs=()) -> None:
    """Classroom-hours run with its post-steps (:func:`_after_steps`) before publishing."""
    src = continued(spark, root, target, "dd", run_id, "periods")
    new = teaching.teaching_hours_feed(spark, src, window_start, window_end, load_date=as_of,
                                       docs=docs)
    rows = _after_steps(src, new, as_of, window_end, _documents(spark, docs))
    outbox.publish(payroll_rows(rows, src.people, as_of), target, "dd", run_id, window_start, window_end)


def run_appointments(spark: SparkSession, root, target: str, run_id: str, window_start,
                     window_end, as_of, mapped_grades=None, grade_map=None) -> None:
    """Appointments run: blocked by its pre-checks; the window's events as pending rows.

    Open end dates go out as the payroll's sentinel date. ``mapped_grades`` and ``grade_map``
    tell the pre-checks which grades payroll knows.
    """
    src = Tables.of(spark, root)
    _block_on(checks.feed_prechecks(spark, src, as_of, window_end, mapped_grades, grade_map)
              .where(F.col("feed") == "di"), "di", "appointment pre-checks")
    rows = appointments.appointments_feed(spark, src, window_start, window_end,
                                          load_date=as_datetime(as_of).date())
    outbox.publish(payroll_rows(rows, src.people, as_of), target, "di", run_id, window_start,
                   window_end)


def _span(spark: SparkSession, src: Tables, feed: str, as_of) -> tuple:
    """Start and end of the feed's replay span; an empty one where nothing was logged."""
    row = periods.replay_span(spark, src, as_of).where(F.col("feed") == feed).first()
    return (row["span_start"], row["span_end"]) if row else (as_datetime(as_of),) * 2


def restated_appointments(spark: SparkSession, root, as_of=RESTATED_ON) -> DataFrame:
    """Every appointment event of the replay span, at the assignment's payroll site."""
    src = Tables.of(spark, root)
    return appointments.sited_events(src, *_span(spark, src, "di", as_of))


def run_appointments_restatement(spark: SparkSession, root, target: str, run_id: str, as_of
                                 ) -> DataFrame:
    """Send all appointments of the replay span again; unprocessed earlier rows are retired.

    Returns the sites that payroll has no code for, with the number of events left out there.
    """
    src = continued(spark, root, target, "di", run_id, "periods")
    start, end = _span(spark, src, "di", as_of)
    earlier = _published(spark, target, "di", run_id)
    if earlier is not None:
        outbox.discard_pending(spark, target, "di", earlier.select("doc_number"), run_id)
    placed = appointments.placed_events(src, start, end).checkpoint()
    rows = appointments.restatement_rows(src, placed, as_datetime(as_of).date())
    outbox.publish(payroll_rows(rows, src.people, as_of), target, "di", run_id, start, end)
    return placed.where(F.col("site_code").isNull()).groupBy("site_id").agg(
        F.count("*").alias("events"))


def _restated_rows(spark: SparkSession, src: Tables, as_of, requested: DataFrame, span: tuple
                   ) -> DataFrame:
    people = src.people.join(
        requested, digits_only(src.people["doc_number"]) == requested["doc_number"], "left_semi")
    rows = teaching.teaching_rows(src, people, *span, as_of)
    return _after_steps(src, rows, as_of, span[1], requested)


def _requested(src: Tables, docs) -> DataFrame:
    """The ``doc_number`` of ``docs``, or of everyone."""
    if docs is None:
        return src.people.select(digits_only(F.col("doc_number")).alias("doc_number")).distinct()
    return _documents(src.spark, docs)


def restated_teaching_hours(spark: SparkSession, root, as_of=RESTATED_ON, docs=None) -> DataFrame:
    """What a restatement of classroom hours publishes, for ``docs`` or else for everyone."""
    src = Tables.of(spark, root)
    requested = _requested(src, docs)
    rows = _restated_rows(spark, src, as_of, requested, _span(spark, src, "dd", as_of))
    return rows.select(
        "kind", "job_id", "leave_id", "assignment_id", "source_outbox_id", "doc_number",
        "site_code", "subject_code", F.col("quantity").cast("decimal(9,2)").alias("quantity"),
        "start_date", "end_date")


def run_teaching_restatement(spark: SparkSession, root, target: str, run_id: str, as_of,
                             docs=None) -> None:
    """Restate named people's classroom-hours year over the replay span of logged periods.

    Their pending rows from earlier runs are retired with discard markers, the rebuilt rows
    are published, and the run is logged under the restatement code, so the feed's own
    cursor (its last logged window) does not move. ``docs`` are document digit strings;
    without them everyone is restated.
    """
    src = continued(spark, root, target, "dr", run_id, "periods")
    requested = _requested(src, docs)
    span = _span(spark, src, "dd", as_of)
    outbox.discard_pending(spark, target, "dd", requested, run_id)
    rows = _restated_rows(spark, src, as_of, requested, span)
    outbox.publish(payroll_rows(rows, src.people, as_of), target, "dd", run_id, *span,
                   period_feed="dr")


def run_every_feed(spark: SparkSession, root, target: str, run_id: str, as_of) -> DataFrame:
    """One forced run of all seven feeds up to the start of ``as_of``, whatever the checks say.

    Classroom hours and appointments are restated for everyone. Returns the sites left out, as
    :func:`run_appointments_restatement` does.
    """
    src, end = Tables.of(spark, root), as_datetime(as_of)
    window = (dt.datetime(*month_before(end), 1), end)
    run_teaching_restatement(spark, src, target, run_id, as_of)
    left_out = run_appointments_restatement(spark, src, target, run_id, as_of)
    for feed in CLAIM_FEEDS:
        _run_claims(feed, spark, src, target, run_id, *window, as_of)
    run_absence_deductions(spark, src, target, run_id, *window, as_of, forced=True)
    passes = benefits.with_further_passes(src.monthly_claims, src.table("hr_records"))
    run_transit_benefit(spark, src.with_frames(monthly_claims=passes), target, run_id, *window,
                        forced=True)
    run_election_pay(spark, src, target, run_id, *window, end)
    return left_out


def full_payroll_run(spark: SparkSession, root, as_of=deductions.AS_OF) -> DataFrame:
    """What one forced run of all feeds publishes and quarantines, in the payroll layout."""
    target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/payroll-run-{uuid.uuid4().hex}"
    run_every_feed(spark, root, target, "run", as_of)
    result = None
    for feed in QUANTITY_LIMIT:
        for table in ("outbox", "quarantine"):
            rows = outbox.published_rows(spark, target, feed, table)
            if rows is None:
                continue
            if feed == "mu":  # earlier rows that the run revised are not new ones
                rows = rows.where("is_new")
            rule = F.col("rule") if table == "quarantine" else F.lit(None).cast("string")
            rows = rows.select(F.lit(feed).alias("feed"), *[F.col(c) for c in REQUIRED],
                               F.lit(table).alias("destination"), rule.alias("rule"))
            result = rows if result is None else result.unionByName(rows)
    return result.select("feed", "doc_number", "period_year", "period_month", "pay_code", "quantity",
                         "destination", "rule")


# DuckDB statement stating what feed_next_states returns for the example run.
FEED_NEXT_STATES_SQL = f"""
SELECT 'claim' AS source, claim_id AS id, old_state, new_state
FROM ({claims.CLAIM_STATE_TRANSITIONS_SQL})
UNION ALL
SELECT 'claim', claim_id, state, CASE state WHEN 'X' THEN 'R' ELSE state END
FROM monthly_claims WHERE comp_type IS NULL OR comp_type NOT IN (1, 2)
UNION ALL
SELECT 'absence', a.absence_id, a.state,
       CASE WHEN m.matched THEN 'E' WHEN NOT m.matched OR a.state = 'X' THEN 'R' ELSE a.state END
FROM (SELECT DISTINCT absence_id, state FROM absences) a
LEFT JOIN (WITH {deductions.DUE_ABSENCES} SELECT * FROM ({deductions.ROSTER_MATCH_SQL})) m
  ON m.absence_id = a.absence_id
UNION ALL
SELECT 'option', option_id, CASE WHEN sent_at IS NULL THEN 'pending' ELSE 'sent' END,
       CASE WHEN sent_at IS NULL AND option_id NOT IN (
              SELECT option_id FROM ({benefits.ELECTION_PAY_FEED_SQL}) WHERE kind = 'pay')
            THEN 'pending' ELSE 'sent' END
FROM election_options
"""
