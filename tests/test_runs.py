"""Feed runs block on their checks, publish once per run and never repeat a reversal.

The election options below are made up for the test.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrail.plans import benefits, runs
from payrail.sources import outbox
from payrail.sources.tables import Tables


def test_transit_blocks_when_month_was_sent(spark, sf001):
    target = tempfile.mkdtemp(prefix="runs-test-")
    window = (dt.datetime(2020, 7, 1), benefits.TRANSIT_WINDOW_END)
    # The payroll outbox already holds transit rows for July 2020.
    with pytest.raises(runs.FeedBlocked):
        runs.run_transit_benefit(spark, sf001, target, "r1", *window)
    # Without them the run publishes; a second run of the same month is then blocked by
    # the rows this target already holds.
    src = Tables.of(spark, sf001)
    src = src.with_frames(payroll_outbox=src.payroll_outbox.where(F.col("feed") != "ia"))
    runs.run_transit_benefit(spark, src, target, "r1", *window)
    published = outbox.published_rows(spark, target, "ia")
    assert published.count() == benefits.transit_benefit_feed(spark, src).count()
    with pytest.raises(runs.FeedBlocked):
        runs.run_transit_benefit(spark, src, target, "r2", *window)


def test_election_reversal_is_sent_once(spark):
    ts = dt.datetime(2020, 1, 1)
    options = spark.createDataFrame(
        [(1, 1, 2, "actuacion", "dinero", ts), (2, 1, 2, "actuacion", "licencia", None)],
        "option_id long, election_id long, person_id long, duty_type string, "
        "compensation string, sent_at timestamp_ntz").withColumns({
            "election_date": F.lit(dt.date(2020, 3, 15)),
            "rate_attendance": F.lit(Decimal("100.00")),
            "rate_duty": F.lit(Decimal("250.00"))})
    people = spark.createDataFrame([(2, "UY", "CI", "1.234.567-8")], "person_id long,"
                                   " doc_country string, doc_type string, doc_number string")
    src = Tables.from_frames(spark, election_options=options, people=people)
    target = tempfile.mkdtemp(prefix="runs-test-")
    window = (dt.datetime(2020, 4, 1), dt.datetime(2020, 5, 1))
    for run_id in ("r1", "r1", "r2"):  # the first run is repeated
        runs.run_election_pay(spark, src, target, run_id, *window, dt.datetime(2020, 5, 1, 8))
    rows = outbox.published_rows(spark, target, "ce").collect()
    assert [(r.run_id, r.kind, float(r.amount), r.result) for r in rows] == [
        ("r1", "reversal", -250.0, "PE")]


def test_teaching_run_publishes_trimmed_rows_once(spark, sf001):
    target = tempfile.mkdtemp(prefix="runs-test-")
    window = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1))
    as_of = dt.date(2020, 7, 1)
    for _ in range(2):
        runs.run_teaching_hours(spark, sf001, target, "r1", *window, as_of)
    published = outbox.published_rows(spark, target, "dd")
    assert published.count() > 0
    rebuilt = published.where(F.col("tombstone") == 0)
    assert rebuilt.where(F.col("end_date") < F.col("start_date")).count() == 0
    assert published.where((F.trim("site_code") == "8007")
                           & ~F.coalesce(F.col("subject_code") == 151, F.lit(False))).count() == 0
    new = runs.teaching.teaching_hours_feed(
        spark, sf001, *window, load_date=as_of).count()
    assert published.where(F.col("tombstone") == 0).count() <= new


def test_appointments_run_blocks_on_failed_checks(spark, sf001):
    target = tempfile.mkdtemp(prefix="runs-test-")
    with pytest.raises(runs.FeedBlocked):
        runs.run_appointments(spark, sf001, target, "r1", dt.datetime(2020, 6, 1),
                              dt.datetime(2020, 7, 1), dt.date(2020, 7, 1))


def test_overtime_run_publishes_rows_and_settles_claims(spark, sf001):
    target = tempfile.mkdtemp(prefix="runs-test-")
    as_of = dt.date(2020, 7, 15)
    runs.run_overtime(spark, sf001, target, "r1", dt.datetime(2020, 6, 1),
                      dt.datetime(2020, 7, 1), as_of)
    published = outbox.published_rows(spark, target, "he")
    computed = runs.claims.overtime_feed(spark, sf001, as_of)
    quarantined = spark.read.parquet(f"{target}/quarantine/he")
    assert published.count() + quarantined.count() == computed.count()
    assert published.count() > quarantined.count()
    before = Tables.of(spark, sf001).monthly_claims
    states = outbox.state_before(before, target, "monthly_claims", "he", "next")
    assert states.count() == before.count()
    # Earlier claimed rows are rejected, and the run's claims are sent.
    assert states.where(F.col("state") == "E").count() > before.where(F.col("state") == "E").count()
    runs.run_per_diem(spark, sf001, target, "r1", dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1),
                      as_of)
    states = outbox.state_before(before, target, "monthly_claims", "he", "next")
    assert states.where(F.col("state") == "R").count() >= before.where(
        F.col("state").isin("X", "R")).count()
    moved = runs.claims.claim_next_states(before, Tables.of(spark, sf001).people, as_of)
    expected = moved.select("claim_id", F.col("new_state").alias("state"), "sent_on")
    assert states.select("claim_id", "state", "sent_on").exceptAll(expected).count() == 0
    # Only changed claims are written.
    assert spark.read.parquet(f"{target}/state/monthly_claims/changes").count() == moved.where(
        "old_state <> new_state").count()


def test_overtime_run_leaves_per_diem_claims_to_their_own_run(spark, sf001):
    target = tempfile.mkdtemp(prefix="runs-test-")
    window, as_of = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1)), dt.date(2020, 7, 15)
    runs.run_overtime(spark, sf001, target, "r1", *window, as_of)
    states = outbox.state_before(Tables.of(spark, sf001).monthly_claims, target, "monthly_claims",
                                 "he", "next")
    after = Tables.of(spark, sf001).with_frames(monthly_claims=states)
    assert runs.claims.overtime_feed(spark, after, as_of).count() == 0
    due = runs.claims.per_diem_feed(spark, sf001, as_of).count()
    assert runs.claims.per_diem_feed(spark, after, as_of).count() == due > 0


def test_open_ended_rows_at_vacated_sites_are_retracted(spark, sf001):
    target = tempfile.mkdtemp(prefix="runs-test-")
    src = Tables.of(spark, sf001)
    window, as_of = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1)), dt.date(2020, 7, 1)
    rebuilt = runs.teaching.teaching_hours_feed(spark, src, *window, load_date=as_of)
    doc = rebuilt.groupBy("doc_number").count().orderBy("doc_number").first()["doc_number"]
    # An accepted row, made up for the test, at a site that the person has left.
    accepted = src.payroll_outbox.where("feed = 'dd'").limit(1).withColumns({
        "outbox_id": F.lit(10**12), "doc_number": F.lit(doc), "site_code": F.lit("left"),
        "result": F.lit("OK"), "tombstone": F.lit(0), "load_date": F.lit(dt.date(2020, 5, 1)),
        "processed_date": F.lit(dt.date(2020, 5, 2)), "end_date": F.lit(dt.date(1000, 1, 1))})
    src = src.with_frames(payroll_outbox=src.payroll_outbox.unionByName(accepted))
    runs.run_teaching_hours(spark, src, target, "r1", *window, as_of)
    runs.run_teaching_restatement(spark, src, target, "r2", as_of, [doc])
    rows = outbox.published_rows(spark, target, "dd").where("site_code = 'left'").collect()
    assert {(r.tombstone, r.end_date) for r in rows} == {(1, dt.date(1000, 1, 1))}
    assert "r2" in {r.run_id for r in rows}


def test_appointments_feed_has_all_kinds_of_events(spark, sf001):
    log = runs.appointments.appointment_event_log(spark, sf001)
    sent = runs.appointments.normalise_events(log).groupBy("kind").count().collect()
    assert {r.kind for r in sent} == set(runs.appointments.EVENT_KINDS)


def test_teachers_unmatched_causes_keep_their_state(spark, sf001):
    moves = runs.deductions.absence_state_transitions(spark, sf001)
    kept = Tables.of(spark, sf001).absences.where(
        "staff_type in ('DI', 'DD') and cause_code = 'ATD' and state = 'P'")
    rows = moves.join(kept.select("absence_id"), "absence_id", "left_semi")
    assert rows.count() > 0 and rows.where("new_state <> 'P'").count() == 0


def test_deduction_run_blocks_without_roster(spark, sf001):
    target = tempfile.mkdtemp(prefix="runs-test-")
    with pytest.raises(runs.FeedBlocked):
        runs.run_absence_deductions(spark, sf001, target, "r1", dt.datetime(2020, 6, 1),
                                    dt.datetime(2020, 7, 1), dt.date(2020, 7, 15))


def test_restatement_retires_earlier_pending_rows(spark, sf001):
    target = tempfile.mkdtemp(prefix="runs-test-")
    window = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1))
    runs.run_teaching_hours(spark, sf001, target, "r1", *window, dt.date(2020, 7, 1))
    first = outbox.published_rows(spark, target, "dd")
    doc = first.groupBy("doc_number").count().orderBy(F.desc("count"), "doc_number") \
        .first()["doc_number"]
    others_before = first.where(F.col("doc_number") != doc).count()

    runs.run_teaching_restatement(spark, sf001, target, "r2", dt.date(2020, 7, 15), [doc])
    after = outbox.published_rows(spark, target, "dd")
    assert after.where((F.col("doc_number") == doc) & (F.col("run_id") == "r1")).count() == 0
    assert after.where((F.col("doc_number") == doc) & (F.col("run_id") == "r2")).count() > 0
    assert after.where((F.col("doc_number") != doc) & (F.col("run_id") == "r1")).count() == \
        others_before

    # A later regular run is newer than the restatement: its rows for the person stay.
    runs.run_teaching_hours(spark, sf001, target, "r3", dt.datetime(2020, 7, 1),
                            dt.datetime(2020, 8, 1), dt.date(2020, 8, 1), docs=[doc])
    latest = outbox.published_rows(spark, target, "dd")
    assert latest.where((F.col("doc_number") == doc) & (F.col("run_id") == "r3")).count() > 0
    # The restatement does not move the feed's cursor.
    logged = spark.read.parquet(f"{target}/periods")
    assert sorted(r.run_id for r in logged.where(F.col("feed") == "dd").collect()) == ["r1", "r3"]
    assert [r.seq for r in logged.orderBy("seq").collect()] == [1, 2, 3]


def test_consecutive_claim_runs_pay_every_claim_once(spark, sf001):
    last = runs.CYCLE_DATES[-1]
    sent = {r.feed: r for r in runs.claims_run_cycle(spark, sf001).groupBy("feed").agg(
        F.sum("quantity").alias("quantity"), F.sum(F.col("refused").cast("int")).alias("refused"),
        F.count("*").alias("runs")).collect()}
    for feed, (rows_of, _) in runs.CLAIM_FEEDS.items():
        due = rows_of(spark, sf001, last).agg(F.sum("quantity")).first()[0]
        assert (sent[feed].quantity, sent[feed].refused, sent[feed].runs) == (due, 1, 4)


def test_deduction_runs_revise_earlier_rows(spark, sf001):
    src = Tables.of(spark, sf001)
    window, as_of = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1)), dt.date(2020, 7, 15)
    # Sites with months that can't be priced yet would block the run.
    blocked = runs.checks.absences_without_roster(spark, src, as_of).select("site_id")
    src = src.with_frames(absences=src.absences.join(blocked, "site_id", "left_anti"))
    target = tempfile.mkdtemp(prefix="runs-test-")
    expected = runs.deductions.deduction_outbox(spark, src, as_of).where("changed")
    rows = sorted((r.outbox_id, r.result) for r in expected.collect())
    assert rows and any(not r.is_new for r in expected.collect())
    for _ in range(2):  # the run is repeated
        runs.run_absence_deductions(spark, src, target, "r1", *window, as_of)
        published = outbox.published_rows(spark, target, "mu")
        assert sorted((r.outbox_id, r.result) for r in published.collect()) == rows
    # The next run claims nothing again, and no row has two versions.
    runs.run_absence_deductions(spark, src, target, "r2", *window, as_of)
    published = outbox.published_rows(spark, target, "mu").collect()
    assert sorted((r.outbox_id, r.result) for r in published) == rows


def test_deduction_run_matches_the_roster_once(spark, sf001, tmp_path, monkeypatch):
    calls, match = [], runs.deductions.match_roster
    monkeypatch.setattr(runs.deductions, "match_roster",
                        lambda *given: calls.append(given) or match(*given))
    runs.run_absence_deductions(spark, sf001, str(tmp_path), "r1", dt.datetime(2020, 6, 1),
                                dt.datetime(2020, 7, 1), dt.date(2020, 7, 15), forced=True)
    assert len(calls) == 1


def test_restated_appointments_are_the_events_of_the_span(spark, sf001):
    rows = runs.restated_appointments(spark, sf001)
    assert {r.kind for r in rows.select("kind").distinct().collect()} == {
        "hire", "termination", "annulment", "reservation", "cancellation", "extension_start",
        "extension_end"}
    span = runs.periods.replay_span(spark, sf001, runs.RESTATED_ON).where("feed = 'di'").first()
    hires = runs.appointments.hire_events(spark, sf001, span.span_start, span.span_end)
    sites = Tables.of(spark, sf001).sites.where("payroll_code is not null").select("site_id")
    places = Tables.of(spark, sf001).assignments.join(sites, "site_id", "left_semi")
    expected = hires.where("post_hours > 0").join(places, "assignment_id", "left_semi")
    assert rows.where("kind = 'hire'").count() == expected.count() > 0
    assert rows.where("date_to = date'1000-01-01'").count() == 0


def test_restatement_covers_only_the_named_people(spark, sf001):
    everyone = runs.restated_teaching_hours(spark, sf001)
    docs = [r.doc_number for r in everyone.where("kind = 'tombstone'").select("doc_number")
            .distinct().orderBy("doc_number").limit(2).collect()]
    named = runs.restated_teaching_hours(spark, sf001, docs=docs)
    expected = everyone.where(F.col("doc_number").isin(docs))
    assert sorted(map(str, named.collect())) == sorted(map(str, expected.collect()))
    assert len(docs) == 2


def test_rebuilt_year_is_computed_once_for_rows_and_tombstones(spark, tmp_path, monkeypatch):
    day = dt.date(2020, 4, 1)
    row = ("dd", "OK", 0, day, "11", "0101", 151, day, None, 4)
    columns = ("feed string, result string, tombstone int, load_date date, doc_number string, "
               "site_code string, subject_code int, start_date date, end_date date, quantity int")
    spark.createDataFrame([row], columns).write.parquet(f"{tmp_path}/rebuilt")
    accepted = spark.createDataFrame([(1, *row), (2, *row[:5], "0202", *row[6:])],
                                     f"outbox_id long, {columns}")
    logged = spark.createDataFrame([("dd", dt.datetime(2020, 4, 9))],
                                   "feed string, window_end timestamp_ntz")
    read = []

    def spy(outbox, today, *others):
        read.extend(today.inputFiles())
        return tombstones(outbox, today, *others)

    tombstones = runs.teaching.tombstones
    monkeypatch.setattr(runs.teaching, "tombstones", spy)
    rows = runs._after_steps(
        Tables.from_frames(spark, periods=logged, payroll_outbox=accepted),
        spark.read.parquet(f"{tmp_path}/rebuilt"), dt.date(2020, 5, 1), dt.datetime(2020, 5, 1),
        spark.createDataFrame([], "doc_number string"))
    assert sorted((x["kind"] or "", x["site_code"]) for x in rows.collect()) == [
        ("", "0101"), ("tombstone", "0202")]
    assert read == []
