"""Hand-worked cases: small made-up inputs whose expected results were worked out from the
payroll rules by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrail.plans import benefits, claims, coordination, deductions, teaching
from payrail.sources.tables import Tables

D = dt.date
E = D(2020, 2, 28)

JOB_SCHEMA = ("job_id long, person_id long, post_id long, seat_id long, site_id long, "
              "tenure string, pay_cycle int, annulled int, start_date date, end_date date, "
              "planned_end date, end_reason int")
ASSIGNMENT_SCHEMA = ("job_id long, assignment_id long, seat_id long, function_id int, "
                     "subject_id int, weekly_hours decimal(5,2), annulled int, site_id long, "
                     "job_hours decimal(5,2)")
LEAVE_SCHEMA = ("leave_id long, holder_job_id long, substitute_job_id long, cause_id int, "
                "registered_at timestamp_ntz")


def _segments(spark, leaves, holder_end=E):
    """Split job 1 (2019-03-01 to ``holder_end``) around ``leaves`` of (cause, date, R)."""
    jobs = [(1, 7, 70, 700, 10, "E", 1, 0, D(2019, 3, 1), holder_end, E, 10)]
    rows = []
    for i, (cause, day, sub_end) in enumerate(leaves, start=1):
        jobs.append((100 + i, 8, 70, 700, 10, "S", 1, 0, D(2019, 1, 1), sub_end, None, 66))
        rows.append((i, 1, 100 + i, cause, dt.datetime.combine(day, dt.time(9))))
    src = Tables.from_frames(spark, jobs=spark.createDataFrame(jobs, JOB_SCHEMA),
                             leaves=spark.createDataFrame(rows, LEAVE_SCHEMA))
    holder = src.jobs.where(F.col("job_id") == 1)
    segs = teaching.leave_segments(holder, teaching.qualifying_leaves(src))
    return src, segs, sorted((r.seg_from, r.seg_to, r.end_reason) for r in segs.collect())


def d(month, day, year=2019):
    return D(year, month, day)


@pytest.mark.parametrize("leaves,holder_end,expected", [
    ([], E, [(d(3, 1), E, 10)]),
    ([(6, d(5, 10), d(6, 20))], E, [(d(3, 1), d(5, 10), 50), (d(6, 21), E, 10)]),
    ([(162, d(5, 10), d(6, 20))], E,
     [(d(3, 1), d(5, 10), 50), (d(5, 11), d(6, 20), 66), (d(6, 21), E, 10)]),
    ([(6, d(5, 10), d(6, 20)), (6, d(8, 1), d(8, 15))], E,
     [(d(3, 1), d(5, 10), 50), (d(6, 21), d(8, 1), 50), (d(8, 16), E, 10)]),
    ([(6, d(3, 1), d(6, 20))], E, [(d(6, 21), E, 10)]),
    ([(16, d(5, 10), None)], E, [(d(3, 1), d(5, 10), 50), (d(5, 11), E, 66)]),
    ([(6, d(5, 10), d(6, 20))], None, [(d(3, 1), d(5, 10), 50)]),
    ([(6, d(5, 10), d(9, 30)), (6, d(6, 1), d(6, 15))], E,
     [(d(3, 1), d(5, 10), 50), (d(6, 16), E, 10)]),
], ids=["no-leave", "unpaid", "paid", "two-leaves", "day-one", "open-paid", "open-job",
        "nested"])
def test_leave_splitting(spark, leaves, holder_end, expected):
    assert _segments(spark, leaves, holder_end)[2] == expected


def test_leaves_at_the_same_instant_point_at_each_other(spark):
    src, _, _ = _segments(spark, [])
    jobs = src.jobs.unionByName(spark.createDataFrame(
        [(101, 8, 70, 700, 10, "S", 1, 0, D(2019, 1, 1), d(6, 20), None, 66),
         (102, 8, 70, 700, 10, "S", 1, 0, D(2019, 1, 1), d(7, 1), None, 66)], JOB_SCHEMA))
    same = dt.datetime(2019, 5, 10, 9)
    leaves = spark.createDataFrame([(1, 1, 101, 6, same), (2, 1, 102, 6, same)], LEAVE_SCHEMA)
    src = Tables.from_frames(spark, jobs=jobs, leaves=leaves)
    segs = teaching.leave_segments(jobs.where(F.col("job_id") == 1),
                                   teaching.qualifying_leaves(src))
    assert [(r.seg_from, r.seg_to, r.end_reason) for r in segs.collect()] == \
        [(d(3, 1), d(5, 10), 50)]


def test_paid_leave_is_charged_to_its_subject_or_site(spark):
    for cause, subject, site in ((162, 162, None), (16, None, "8902"), (17, None, "8901")):
        src, segs, _ = _segments(spark, [(cause, d(5, 10), d(6, 20))])
        assignments = spark.createDataFrame(
            [(1, 11, 700, 5, 33, Decimal("20.00"), 0, 1, None)], ASSIGNMENT_SCHEMA)
        src = src.with_frames(assignments=assignments)
        paid = teaching.classify_segments(segs, src).where(F.col("kind") == "paid").collect()[0]
        assert (paid.subject_code, paid.site_override) == (subject or 33, site)


def _claims(spark, rows):
    return spark.createDataFrame(
        [(i, 1, 1, 2019, m, Decimal(q), mv, "P", None, None, None, None, None)
         for i, (m, q, mv) in enumerate(rows, start=1)],
        "claim_id long, person_id long, comp_type int, claim_year int, claim_month int, "
        "quantity decimal(6,2), movement_type string, state string, header_id long, "
        "header_kind string, sent_on date, site_id long, annulled_on date")


@pytest.mark.parametrize("as_of,expected", [
    (D(2019, 8, 10), {"06": 7.0}), (D(2019, 8, 11), {"06": 7.0, "07": 5.0})])
def test_overtime_months_close_after_the_grace_days(spark, as_of, expected):
    people = spark.createDataFrame([(1, "UY", "CI", "12345678")],
                                   "person_id long, doc_country string, doc_type string, "
                                   "doc_number string")
    src = Tables.from_frames(spark, people=people, monthly_claims=_claims(
        spark, [(3, "4", "N"), (6, "10", "N"), (6, "3", "E"), (7, "5", "N")]))
    got = {r.period_month: float(r.quantity) for r in claims.overtime_feed(spark, src, as_of).collect()}
    assert got == expected


def _matched(spark, rows):
    return spark.createDataFrame(
        rows, "absence_id long, staff_type string, site_id long, matched boolean, "
              "a_weekly_hours decimal(5,2), unit string, quantity decimal(5,2), "
              "cause_code string, movement_type string, start_date date")


def test_hour_and_day_deductions(spark):
    sites = spark.createDataFrame([(10, None, None), (20, D(2019, 1, 1), None)],
                                  "site_id long, saturday_from date, saturday_to date")
    day = D(2019, 5, 6)
    matched = _matched(spark, [
        (1, "ND", 10, True, Decimal(20), "D", Decimal(1), "INJ", "N", day),
        (2, "ND", 20, True, Decimal(20), "D", Decimal(1), "INJ", "N", day),   # Saturday site
        (3, "ND", 10, True, Decimal(20), "D", Decimal(1), "SA", "N", day),
        (4, "ND", 10, True, Decimal(20), "H", Decimal(3), "INJ", "E", day),   # amendment
        (5, "DI", 10, True, Decimal(20), "H", Decimal(2), "INJ", "N", day),   # hours only
        (6, "ND", 10, False, Decimal(20), "D", Decimal(1), "INJ", "N", day),  # no roster row
    ])
    spans = spark.createDataFrame([("ND", day, day)],
                                  "staff_type string, span_from date, span_to date")
    hours = {r.absence_id: float(r.amount)
             for r in deductions.hours_from_matches(matched, sites, spans).collect()}
    assert hours == {1: 4.0, 2: 3.0, 3: 8.0, 4: -3.0}
    days = {r.absence_id: float(r.amount) for r in deductions.days_from_matches(matched).collect()}
    assert days == {5: 1.0}


def _outbox(spark, rows):
    return spark.createDataFrame(
        rows, "outbox_id long, feed string, doc_number string, position_number int, "
              "site_code string, period_year string, period_month string, pay_code string, "
              "unit string, quantity decimal(9,2), source_absence_id long, "
              "original_absence_id long, load_date date, processed_date date, result string")


def test_refund_links_to_the_newest_equal_charge(spark):
    today = D(2019, 6, 1)
    attrs = ("1234567", 5, "0101", "2019", "5", "81117", "H")
    ob = _outbox(spark, [(1, "mu", *attrs, Decimal(4), 11, None, D(2019, 5, 1), None, "OK"),
                         (2, "mu", *attrs, Decimal(4), 12, None, D(2019, 5, 2), None, "OK"),
                         (3, "mu", *attrs, Decimal(-4), 13, None, today, None, "PE")])
    link = deductions.refund_links(ob, today).collect()[0]
    assert (link.outbox_id, link.ref_id, link.matched_by) == (3, 2, "attributes")


@pytest.mark.parametrize("hours,flagged", [(48, False), (49, True)])
def test_excess_deductions(spark, hours, flagged):
    ob = _outbox(spark, [
        (1, "mu", "1234567", 5, "0101", "2019", "5", "81131", "D", Decimal(40), 1, None,
         D(2019, 6, 1), None, "PE"),
        (2, "mu", "1234567", 5, "0101", "2019", "5", "81117", "H", Decimal(hours), 2, None,
         D(2019, 6, 1), None, "PE")])
    assert deductions.excess_flags(ob).count() == (2 if flagged else 0)


@pytest.mark.parametrize("month,hours,days,expected_days", [
    (5, "10", None, 8), (5, "10", ["LUN", "MAR"], 21), (7, "20", None, 10), (1, "20", None, 0)])
def test_transit_days(spark, month, hours, days, expected_days):
    claims_df = spark.createDataFrame([(1, 3, 2019, month, Decimal(1), 10, None)],
                                      "person_id long, comp_type int, claim_year int, "
                                      "claim_month int, quantity decimal(6,2), site_id long, "
                                      "annulled_on date")
    jobs = spark.createDataFrame([(11, 1, 0)], "job_id long, person_id long, annulled int")
    assignments = spark.createDataFrame(
        [(101, 11, 10, 0, Decimal(hours), D(2019, 1, 1), None, days)],
        "assignment_id long, job_id long, site_id long, annulled int, "
        "weekly_hours decimal(5,2), valid_from date, valid_to date, class_days array<string>")
    row = benefits.taxable_days_of(claims_df, jobs, assignments, 2019, month).collect()[0]
    assert row.days == expected_days


def test_coordination_balance_example(spark):
    moves = spark.createDataFrame(
        [(1, 7, 0, d(3, 1), Decimal(4)), (2, 7, 0, d(4, 10), Decimal(2)),
         (3, 7, 0, d(6, 1), Decimal(-6))],
        "assignment_id long, person_id long, pay_cycle int, movement_date date, "
        "hours decimal(11,2)")
    got = sorted((r.interval_from, r.interval_to, float(r.balance))
                 for r in coordination.balance_of(moves).collect())
    assert got == [(d(3, 1), d(4, 10), 4.0), (d(4, 11), d(6, 1), 6.0)]


def _appointment_world(spark):
    """A holder (job 1, 40 own hours plus an 8-hour extension) whose cause-16 leave of
    2019-05-10 is covered by substitute job 2 until 2019-06-20; the substitute's
    appointment is later annulled, and an annulment of job 1 carries a cut-off image."""
    ts = dt.datetime
    jobs = spark.createDataFrame([
        (1, 7, 5, "H", D(2019, 3, 1), None, None, ts(2019, 2, 20), None, 123, "E", 10, 0),
        (2, 8, 5, "H", D(2019, 5, 10), D(2019, 6, 20), 10, ts(2019, 5, 9), None, None, "S",
         10, 0),
    ], "job_id long, person_id long, post_function_id int, pay_scale string, start_date date, "
       "end_date date, end_reason int, hire_registered_at timestamp_ntz, "
       "end_registered_at timestamp_ntz, position_number int, tenure string, site_id long, "
       "annulled int")
    assignments = spark.createDataFrame([
        (11, 1, 5, Decimal(40), None, D(2019, 3, 1), None, ts(2019, 2, 20), None, 0),
        (12, 1, 100006, Decimal(8), None, D(2019, 5, 1), D(2019, 12, 31), ts(2019, 4, 20),
         None, 0),
    ], "assignment_id long, job_id long, function_id int, weekly_hours decimal(5,2), "
       "job_hours decimal(5,2), valid_from date, valid_to date, registered_at timestamp_ntz, "
       "end_registered_at timestamp_ntz, annulled int")
    leaves = spark.createDataFrame([(1, 1, 2, 16, ts(2019, 5, 10, 9), ts(2019, 5, 12))],
                                   "leave_id long, holder_job_id long, substitute_job_id long, "
                                   "cause_id int, registered_at timestamp_ntz, "
                                   "updated_at timestamp_ntz")
    annulments = spark.createDataFrame([
        (1, "2", "DESIGNACION", ts(2019, 7, 5),
         '{"start_date": "2019-05-10", "end_date": "2019-06-20"}'),
        (2, " 1", "DESIGNACION", ts(2019, 7, 6), '{"start_date": "2019-0'),  # cut off
    ], "annulment_id long, annulled_key string, kind string, registered_at timestamp_ntz, "
       "payload string")
    return Tables.from_frames(spark, jobs=jobs, assignments=assignments, leaves=leaves,
                              annulments=annulments)


def test_reservation_then_its_cancellation(spark):
    from payrail.plans import appointments

    src = _appointment_world(spark)
    epoch = D(2019, 3, 1)
    reserved = appointments.reservation_events(
        spark, src, dt.datetime(2019, 5, 1), dt.datetime(2019, 6, 1), epoch).collect()
    assert [(r.status, r.date_from, r.date_to) for r in reserved] == [(4, d(5, 11), d(6, 20))]
    cancelled = appointments.reservation_cancellations(
        spark, src, dt.datetime(2019, 7, 1), dt.datetime(2019, 8, 1)).collect()
    assert [(r.status, r.date_from, r.date_to) for r in cancelled] == [(104, d(5, 11), d(6, 20))]
    assert appointments.annulment_events(
        spark, src, dt.datetime(2019, 7, 1), dt.datetime(2019, 8, 1), epoch).count() == 0


def test_extension_hours(spark):
    from payrail.plans import appointments

    src = _appointment_world(spark)
    ext = appointments.extension_events(
        spark, src, dt.datetime(2019, 4, 1), dt.datetime(2019, 5, 1), D(2019, 3, 1)).collect()
    assert [(r.kind, float(r.post_hours), float(r.assigned_hours)) for r in ext] == \
        [("start", 40.0, 48.0)]


def test_coordination_reason_only_without_a_function_group(spark):
    src, segs, _ = _segments(spark, [])
    assignments = spark.createDataFrame(
        [(1, 11, 700, 5, 75, Decimal("10.00"), 0, 1, None)], ASSIGNMENT_SCHEMA)
    src = src.with_frames(assignments=assignments)
    plain = teaching.classify_segments(segs, src).collect()[0]
    # Function 5 is in two groups: the last listed one gives the subject.
    groups = spark.createDataFrame([(1, 5), (10, 5), (2, 5)], "group_id int, function_id int")
    grouped = teaching.classify_segments(segs, src, function_groups=groups).collect()[0]
    # An ended coordination row ends with reason 50; when a function group set the subject,
    # the job's own reason stays.
    assert (plain.subject_code, plain.end_reason) == (75, 50)
    assert (grouped.subject_code, grouped.tenure, grouped.end_reason) == (75, "I", 10)


def _deduction_world(spark, weekly_hours):
    day = D(2020, 5, 4)
    absences = spark.createDataFrame(
        [(1, 1, None, 7, 11, 10, "ND", "INJ", "I", 1, "N", "P", "D", Decimal(1), None, day, day,
          None, dt.datetime(2020, 5, 5)),
         (2, 2, None, 7, 11, 10, "ND", "INJ", "I", 1, "N", "P", "D", Decimal(1), None,
          D(2019, 11, 4), D(2019, 11, 4), None, dt.datetime(2019, 11, 5))],  # old absence
        "absence_id long, request_id long, original_absence_id long, person_id long, "
        "assignment_id long, site_id long, staff_type string, cause_code string, "
        "cause_kind string, cause_factor int, movement_type string, state string, unit string, "
        "quantity decimal(5,2), pay_cycle int, start_date date, end_date date, sent_on date, "
        "registered_at timestamp_ntz")
    sites = spark.createDataFrame([(10, "0101", "Site", [201911, 202005], None, None)],
                                  "site_id long, payroll_code string, site_name string, "
                                  "closed_months array<int>, saturday_from date, "
                                  "saturday_to date")
    roster = spark.createDataFrame(
        [(10, 12345678, 2020, 5, 1, 1, "0101", 55, "151", "E"),
         (10, 12345678, 2019, 11, 1, 1, "0101", 55, "151", "E")],
        "site_id long, person_doc long, roster_year int, roster_month int, roster_type int, "
        "pay_cycle int, inst_code string, position_number int, subject_code string, "
        "tenure string")
    people = spark.createDataFrame([(7, "1234567-8")], "person_id long, doc_number string")
    assignments = spark.createDataFrame([(11, 21, Decimal(weekly_hours))],
                                        "assignment_id long, job_id long, "
                                        "weekly_hours decimal(5,2)")
    jobs = spark.createDataFrame([(21, 10, 1)], "job_id long, site_id long, pay_cycle int")
    return Tables.from_frames(spark, absences=absences, sites=sites, roster=roster,
                              people=people, assignments=assignments, jobs=jobs)


def test_zero_hour_absence_is_sent_without_a_row(spark):
    as_of = D(2020, 6, 15)
    src = _deduction_world(spark, 0)
    claimed = deductions.eligible_rows(src.absences, src.sites, as_of)
    rows = deductions.deduction_rows(deductions.match_roster(claimed, src), src.sites,
                                     deductions.batch_spans(claimed), as_of)
    assert rows.count() == 0
    states = {r.absence_id: r.new_state
              for r in deductions.absence_state_transitions(spark, src, as_of).collect()}
    assert states == {1: "E", 2: "P"}
    priced = deductions.deduction_rows(
        deductions.match_roster(claimed, _deduction_world(spark, 20)), src.sites,
        deductions.batch_spans(claimed), as_of).collect()
    assert [(r.doc_number, float(r.quantity)) for r in priced] == [("12345678", 4.0)]


def test_shared_match_prices_and_settles_copies_and_unknown_people(spark):
    """One match serves rows and states; copies count once and a missing person is rejected."""
    as_of = D(2020, 6, 15)
    src = _deduction_world(spark, 20)
    due = src.absences.where("absence_id = 1")
    unknown = due.withColumns({"absence_id": F.lit(3).cast("long"),
                               "person_id": F.lit(None).cast("long"),
                               "assignment_id": F.lit(None).cast("long")})
    src = src.with_frames(absences=src.absences.unionByName(due).unionByName(unknown))
    matched = deductions.claimed_matches(src, as_of)
    assert sorted((r.absence_id, r.matched) for r in matched.collect()) == [(1, True), (3, False)]
    rows = deductions.deduction_rows(matched, src.sites, deductions.batch_spans(matched), as_of)
    assert [(r.source_absence_id, float(r.quantity)) for r in rows.collect()] == [(1, 4.0)]
    for given in (None, matched):
        moves = deductions.absence_state_transitions(spark, src, as_of, matched=given).collect()
        assert sorted((r.absence_id, r.new_state) for r in moves) == [(1, "E"), (2, "P"), (3, "R")]


def test_forced_ids_bypass_the_age_limit(spark):
    src = _deduction_world(spark, 20)
    as_of = D(2020, 6, 15)
    plain = {r.absence_id for r in deductions.eligible_rows(src.absences, src.sites, as_of)
             .collect()}
    forced = {r.absence_id for r in deductions.eligible_rows(src.absences, src.sites, as_of,
                                                             force_ids=(2,)).collect()}
    assert (plain, forced) == ({1}, {1, 2})


def test_leave_notes_order_and_skips(spark):
    from payrail.plans import positions

    ts = dt.datetime
    jobs = spark.createDataFrame([
        (1, D(2020, 3, 1), None, None),
        (2, D(2020, 1, 1), D(2020, 6, 30), ts(2019, 12, 1)),   # covers the second leave
        (3, D(2020, 1, 1), D(2020, 4, 20), ts(2019, 12, 1)),   # covers the first leave
        (4, D(2020, 1, 1), D(2020, 9, 1), ts(2019, 12, 1)),    # annulled substitute
        (5, D(2018, 1, 1), D(2019, 5, 1), ts(2017, 12, 1)),    # ended before the year
    ], "job_id long, start_date date, end_date date, vacancy_published_at timestamp_ntz") \
        .withColumn("annulled", F.when(F.col("job_id") == 4, 1).otherwise(0))
    leaves = spark.createDataFrame([
        (10, 1, 2, 6, ts(2020, 5, 1, 9)),
        (11, 1, 3, 16, ts(2020, 4, 1, 9)),
        (12, 1, 4, 6, ts(2020, 7, 1, 9)),
        (13, 1, 5, 6, ts(2019, 4, 1, 9)),
        (14, 1, 2, 99, ts(2020, 8, 1, 9)),   # cause not noted
    ], "leave_id long, holder_job_id long, substitute_job_id long, cause_id int, "
       "registered_at timestamp_ntz")
    notes = positions.leave_notes(jobs, leaves, D(2020, 7, 15)).collect()
    assert [(r.job_id, r.leave_notes) for r in notes] == [
        (1, "cause 16: 2020-04-02 - 2020-04-20; cause 6: 2020-05-02 - 2020-06-30")]
