"""Rules checked on small inputs built here, including odd rows the tables may lack.

Every person, document, claim and outbox row below is made up for the test.
"""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrail.plans import (
    benefits, checks, coordination, person_records, positions, reports, teaching,
)
from payrail.sources.tables import Tables

D = dt.date


def test_layout_rules_first_broken_rule_wins(spark):
    rows = [
        (1, "dd", "1234567", "2020", "6", Decimal("5.00"), D(2020, 1, 1), D(2020, 2, 1)),
        (2, "dd", "12345", "2020", "6", Decimal("5.00"), None, None),            # short doc
        (3, "dd", " 1234567", "2020", "6", Decimal("5.00"), None, None),         # blank in doc
        (4, "he", "1234567", "20", "6", Decimal("5.00"), None, None),            # short year
        (5, "he", "1234567", "2020", "13", Decimal("5.00"), None, None),         # bad month
        (6, "mu", "1234567", "2020", "06", Decimal("-100.00"), None, None),      # over 99.99
        (7, "ia", "1234567", "2020", "06", Decimal("-100.00"), None, None),      # fits ia
        (8, "di", "1234567", "2020", "6", Decimal("1.00"), D(2020, 5, 1), D(2020, 4, 1)),
        (9, "di", "1234567", "2020", "6", Decimal("1.00"), D(2020, 5, 1), D(1000, 1, 1)),
        (10, "dd", "12", "20", "6", Decimal("500.00"), D(2020, 5, 1), D(2020, 4, 1)),
    ]
    df = spark.createDataFrame(rows, "outbox_id long, feed string, doc_number string, "
                               "period_year string, period_month string, quantity decimal(9,2), "
                               "start_date date, end_date date")
    got = dict(checks.with_layout_rule(df).select("outbox_id", "rule").collect())
    assert got == {1: None, 2: "doc", 3: "doc", 4: "period", 5: "period", 6: "quantity",
                   7: None, 8: "dates", 9: None, 10: "doc"}


WEEKS = {1: 0.0, 4: 3.25, 9: 3.25, 7: 2.17}


def brute_days(assignments, month):
    hours = sum(h * max(len(days or []), 1) for h, days in assignments)
    distinct = len({d for _, days in assignments for d in (days or []) if d is not None})
    base = max(distinct, math.ceil(hours / 6.5) if hours < 20 else 5)
    return math.floor(Decimal(str(base)) * Decimal(str(WEEKS.get(month, 4.34))))


def test_taxable_days_match_brute_force(spark):
    claims = spark.createDataFrame([
        (1, 3, 2020, 7, Decimal("10"), 10, None),
        (2, 3, 2020, 7, Decimal("4"), 10, D(1000, 1, 1)),
        (3, 3, 2020, 7, Decimal("4"), 10, D(2020, 7, 3)),    # annulled pass
        (4, 3, 2020, 7, Decimal("0"), 10, None),             # no trips
        (5, 3, 2020, 7, Decimal("2"), 10, None),
        (5, 3, 2020, 7, Decimal("2"), 10, None),             # same pass twice
    ], "person_id long, comp_type int, claim_year int, claim_month int, "
       "quantity decimal(6,2), site_id long, annulled_on date")
    jobs = spark.createDataFrame([(11, 1, 0), (12, 2, 0), (13, 3, 0), (14, 4, 0), (15, 5, 0),
                                  (16, 5, 1)],
                                 "job_id long, person_id long, annulled int")
    assignments = spark.createDataFrame([
        (101, 11, 10, 0, Decimal("4.50"), D(2020, 1, 1), None, ["LUN", "MAR", "MAR"]),
        (102, 11, 10, 0, Decimal("3.00"), D(2020, 7, 31), D(2020, 9, 1), []),
        (103, 11, 99, 0, Decimal("9.00"), D(2020, 1, 1), None, ["VIE"]),        # other site
        (104, 12, 10, 0, Decimal("30.00"), D(2020, 1, 1), None, None),
        (105, 13, 10, 0, Decimal("5.00"), D(2020, 1, 1), None, ["LUN"]),
        (106, 14, 10, 0, Decimal("5.00"), D(2020, 1, 1), None, ["LUN"]),
        (107, 15, 10, 0, Decimal("2.00"), D(2020, 1, 1), D(2020, 7, 1), ["JUE", "VIE"]),
        (108, 15, 10, 1, Decimal("8.00"), D(2020, 1, 1), None, ["SAB"]),       # annulled
        (109, 16, 10, 0, Decimal("8.00"), D(2020, 1, 1), None, ["SAB"]),       # annulled job
        (110, 15, 10, 0, Decimal("8.00"), D(2020, 8, 1), None, ["SAB"]),       # after month
    ], "assignment_id long, job_id long, site_id long, annulled int, weekly_hours decimal(5,2), "
       "valid_from date, valid_to date, class_days array<string>")
    got = {r.person_id: (float(r.weekly_hours), r.weekdays, r.days) for r in
           benefits.taxable_days_of(claims, jobs, assignments, 2020, 7).collect()}
    expected_1 = [(4.5, ["LUN", "MAR", "MAR"]), (3.0, [])]
    expected_5 = [(2.0, ["JUE", "VIE"])]
    assert set(got) == {1, 2, 5}
    assert got[1] == (16.5, 2, brute_days(expected_1, 7))
    assert got[2] == (30.0, 0, brute_days([(30.0, None)], 7))
    assert got[5] == (4.0, 2, brute_days(expected_5, 7))


def test_transit_entries_net_to_zero(spark, sf001):
    rows = benefits.transit_benefit_feed(spark, sf001)
    totals = rows.groupBy("person_id").agg(F.sum("amount").alias("t"), F.count("*").alias("n"))
    assert totals.where((F.col("t") != 0) | (F.col("n") != 2)).count() == 0


def test_election_pay_and_reversal(spark):
    ts = dt.datetime(2020, 1, 1)
    opts = spark.createDataFrame([
        # person 1: first cash choice, unsent: paid
        (1, 1, 1, "asistencia", "dinero", None),
        # person 2: cash sent, then time off: the sent cash is reversed
        (2, 1, 2, "actuacion", "dinero", ts), (3, 1, 2, "actuacion", " Licencia", None),
        # person 3: cash sent, then the same choice again: nothing
        (4, 1, 3, "asistencia", "dinero", ts), (5, 1, 3, " ASISTENCIA ", "dinero", None),
        # person 4: cash attendance sent, then cash duty unsent: pay new, reverse old
        (6, 1, 4, "asistencia", "dinero", ts), (7, 1, 4, "actuacion", "dinero", None),
        # person 5: unknown duty type: no row
        (8, 1, 5, None, "dinero", None),
        # person 6: latest is already sent: nothing
        (9, 1, 6, "asistencia", "dinero", ts),
    ], "option_id long, election_id long, person_id long, duty_type string, "
       "compensation string, sent_at timestamp_ntz")
    opts = opts.withColumns({"election_date": F.lit(D(2020, 3, 15)),
                             "rate_attendance": F.lit(Decimal("100.00")),
                             "rate_duty": F.lit(Decimal("250.00"))})
    changes = benefits.election_changes(opts, dt.datetime(2020, 5, 1))
    got = sorted((r.person_id, r.kind, r.option_id, float(r.amount))
                 for r in benefits.election_rows(changes).collect())
    assert got == [(1, "pay", 1, 100.0), (2, "reversal", 2, -250.0),
                   (4, "pay", 7, 250.0), (4, "reversal", 6, -100.0)]


def brute_balance(moves):
    out, state = [], None
    for day, hours in sorted(moves, key=lambda m: (m[0], m[1] < 0)):
        if state is None:
            state = (day, hours)
            continue
        start, bal = state
        out.append((start, day, bal))
        new = bal + hours
        if new > 0:
            state = (day + dt.timedelta(days=1), new)
        elif new == 0:
            state = None
    if state is not None and state[1] != 0:
        out.append((state[0], None, state[1]))
    return out


def test_coordination_balance_matches_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for person in range(1, 30):
        moves = []
        for i in range(rng.randint(1, 7)):
            day = D(2020, 3, 1) + dt.timedelta(days=rng.randint(0, 300))
            hours = Decimal(rng.choice([-8, -4, -2, 2, 4, 8, 12]))
            if any(m[0] == day and (m[1] < 0) == (hours < 0) for m in moves):
                continue  # one opening and one closing per day keep the order total
            moves.append((day, hours))
            rows.append((person * 100 + i, person, 0, day, hours))
        expected[person] = brute_balance(moves)
    df = spark.createDataFrame(rows, "assignment_id long, person_id long, pay_cycle int, "
                               "movement_date date, hours decimal(11,2)")
    got = {}
    for r in coordination.balance_of(df).collect():
        got.setdefault(r.person_id, []).append((r.interval_from, r.interval_to, r.balance))
    for person, pieces in expected.items():
        assert sorted(got.get(person, []), key=str) == sorted(pieces, key=str), person


def test_coordination_intervals_drop_closed_openings(spark):
    rows = [(1, "open", 7, 0, D(2020, 3, 1), Decimal("4"), None),
            (1, "close", 7, 0, D(2020, 6, 30), Decimal("-4"), 1),
            (2, "open", 7, 0, D(2020, 5, 1), Decimal("6"), None)]
    df = spark.createDataFrame(rows, "assignment_id long, kind string, person_id long, "
                               "pay_cycle int, movement_date date, hours decimal(11,2), "
                               "closes long")
    got = sorted((r.assignment_id, r.interval_from, r.interval_to, float(r.hours))
                 for r in coordination.intervals_of(df).collect())
    # The closing runs from the latest opening before it (2020-05-01), as the rule says.
    assert got == [(1, D(2020, 5, 1), D(2020, 6, 30), 4.0), (2, D(2020, 5, 1), None, 6.0)]


APPOINTMENT_ROWS = ("outbox_id long, doc_number string, job_id long, status int, pay_cycle int, "
                    "quantity decimal(9,2), start_date date, end_date date, tombstone int")


def appointment_rows(spark, rows):
    return spark.createDataFrame(rows, APPOINTMENT_ROWS).withColumns({
        "feed": F.lit("di"), "result": F.lit("OK"), "end_reason": F.lit(None).cast("int"),
        "site_code": F.lit("0101"), "position_number": F.lit(1)})


def test_hours_in_force_skips_reserved_and_tombstones(spark):
    df = appointment_rows(spark, [
        (1, "111", 10, 1, 2, Decimal("10"), D(2020, 1, 1), None, 0),
        (2, "111", 10, 8, 2, Decimal("10"), D(2020, 1, 1), D(2020, 12, 31), 0),  # newest wins
        (3, "111", 11, 1, None, Decimal("5"), D(2020, 1, 1), D(1000, 1, 1), 0),  # open, cycle 0
        (4, "111", 12, 1, 3, Decimal("7"), D(2020, 1, 1), None, 0),
        (5, "111", 12, 2, 3, Decimal("7"), D(2020, 7, 1), D(2020, 8, 1), 0),     # reserved
        (6, "111", 13, 1, 4, Decimal("9"), D(2020, 1, 1), None, 1),              # tombstone
        (7, "111", 14, 1, 5, Decimal("3"), D(2020, 8, 1), None, 0),              # later
        (8, "111", 15, 1, 1, Decimal("4"), D(2020, 1, 1), None, 0),
        (9, "111", 15, 4, 1, Decimal("4"), D(2020, 7, 1), None, 0),
        (10, "111", 15, 104, 1, Decimal("4"), D(2020, 7, 1), D(2020, 7, 2), 0),  # frees the post
    ])
    rows = positions.hours_in_force(df, D(2020, 7, 15)).collect()
    assert {r.pay_cycle: float(r.hours) for r in rows} == {0: 5.0, 1: 4.0, 2: 10.0, None: 19.0}


def test_payroll_positions_note_standing_reservations(spark):
    from payrail.sources.tables import Tables

    df = appointment_rows(spark, [
        (1, "111", 10, 1, 2, Decimal("8"), D(2020, 1, 1), D(1000, 1, 1), 0),
        (2, "111", 10, 4, 2, Decimal("8"), D(2020, 5, 2), D(2020, 6, 30), 0),
        (3, "111", 10, 2, 2, Decimal("8"), D(2020, 7, 1), None, 0),
        (4, "111", 10, 2, 2, Decimal("8"), D(2019, 7, 1), D(2019, 8, 1), 0),  # an earlier year
        (5, "111", 10, 3, 2, Decimal("8"), D(2020, 9, 1), None, 0),
        (6, "111", 10, 103, 2, Decimal("8"), D(2020, 9, 1), None, 0),         # cancels the last
        (7, "222", 11, 1, 2, Decimal("8"), D(2018, 1, 1), D(2018, 5, 1), 0),  # long over
    ])
    row, = positions.payroll_positions(spark, Tables.from_frames(spark, payroll_outbox=df),
                                       D(2020, 7, 15)).collect()
    assert (row.job_id, float(row.hours), row.end_date) == (10, 8.0, None)
    assert row.notes == ["2: 2020-07-01 a 1000-01-01", "4: 2020-05-02 a 2020-06-30"]


def test_audit_image_must_be_one_json_value(spark):
    from payrail.functions.audit import is_json, parsed_payload, payload_text

    rows = spark.createDataFrame([('{"a":1}',), ('{"a":1} x',), ('{"a":1}, 2',), (' {"a":1}\n',),
                                  ("",), (None,), ('{"a":',), ("1] [2",)], "p string")
    got = rows.select(is_json(F.col("p")).alias("ok"),
                      payload_text(parsed_payload(F.col("p")), "a").alias("a")).collect()
    assert [(r.ok, r.a) for r in got] == [(True, "1"), (False, None), (False, None), (True, "1"),
                                          *[(False, None)] * 4]


def test_layout_rejects_a_trailing_newline(spark):
    from payrail.plans.checks import broken_rule

    rows = spark.createDataFrame([("1234567", "2020", "6"), ("1234567\n", "2020", "6"),
                                  ("1234567", "2020\n", "6"), ("1234567", "2020", "6\n")],
                                 "d string, y string, m string")
    none = F.lit(None).cast("date")
    got = rows.select(broken_rule(F.lit("he"), F.col("d"), F.col("y"), F.col("m"), F.lit(1), none,
                                  none).alias("rule")).collect()
    assert [r.rule for r in got] == [None, "doc", "period", "period"]


def test_process_progress(spark):
    t = dt.datetime(2021, 1, 6, 12, 0, 0)
    rows = [("a", 1, 0, 5, 10, t, t - dt.timedelta(seconds=100), None),
            ("b", 1, 0, 5, 10, t, t - dt.timedelta(seconds=601), None),
            ("c", 1, 0, 0, 10, t, None, None),
            ("d", 1, 1, 5, 10, t, t, None),                      # cancelled
            ("e", 1, 0, 10, 10, t, t, t),                        # finished
            ("f", 2, 0, 1, 0, t, t, None)]                       # other state
    df = spark.createDataFrame(rows, "process_id string, state int, cancelled int, done long, "
                               "total long, started_at timestamp_ntz, updated_at timestamp_ntz, "
                               "finished_at timestamp_ntz")
    got = {r.process_id: (r.percent_text, r.stalled)
           for r in person_records.process_progress_of(df, t).collect()}
    assert got == {"a": ("50.00%", False), "b": ("50.00%", True), "c": ("0.00%", True)}


def test_grade_by_category(spark):
    grade_map = spark.createDataFrame(
        [(3000, 1, 30001), (3000, 2, 30002), (3000, None, 30000), (4100, None, 41000),
         (4100, 2, 41002)], "grade_id int, category int, payroll_grade int")
    jobs = spark.createDataFrame([(1, 3000, 2), (2, 3000, None), (3, 4100, 2), (4, 5300, 1)],
                                 "job_id long, grade_id int, category int")
    got = {r.job_id: r.payroll_grade
           for r in positions.grade_by_category_of(jobs, grade_map).collect()}
    assert got == {1: 30002, 2: 30001, 3: 41000, 4: None}
    bad = checks.invalid_grade_categories(grade_map).collect()[0]
    assert (bad.violations, bad.blocking) == (1, True)


def test_open_tail_and_hours_once_options(spark):
    from payrail.plans import teaching

    jobs = spark.createDataFrame([(1, D(2020, 3, 1), None, None, 10, 0)],
                                 "job_id long, start_date date, end_date date, "
                                 "planned_end date, end_reason int, annulled int")
    leaves = spark.createDataFrame(
        [(9, 1, 6, dt.datetime(2020, 4, 1), D(2020, 4, 1), D(2020, 4, 30), None, False, True)],
        "leave_id long, job_id long, cause_id int, registered_at timestamp_ntz, L date, "
        "R date, N date, has_next boolean, is_first boolean")
    kinds = {r.kind: (r.seg_from, r.seg_to) for r in
             teaching.leave_segments(jobs, leaves).collect()}
    assert kinds == {"before": (D(2020, 3, 1), D(2020, 4, 1))}
    kinds = {r.kind: (r.seg_from, r.seg_to) for r in
             teaching.leave_segments(jobs, leaves, keep_open_tail=True).collect()}
    assert kinds["after"] == (D(2020, 5, 1), None)

    claims = spark.createDataFrame([(1, 3, 2020, 5, Decimal("1"), 10, None)],
                                   "person_id long, comp_type int, claim_year int, "
                                   "claim_month int, quantity decimal(6,2), site_id long, "
                                   "annulled_on date")
    jobs2 = spark.createDataFrame([(11, 1, 0)], "job_id long, person_id long, annulled int")
    assignments = spark.createDataFrame(
        [(101, 11, 10, 0, Decimal("4.00"), D(2020, 1, 1), None, ["LUN", "MAR", "MIE"])],
        "assignment_id long, job_id long, site_id long, annulled int, "
        "weekly_hours decimal(5,2), valid_from date, valid_to date, class_days array<string>")
    many = benefits.taxable_days_of(claims, jobs2, assignments, 2020, 5).collect()[0]
    once = benefits.taxable_days_of(claims, jobs2, assignments, 2020, 5,
                                    count_hours_once=True).collect()[0]
    assert (float(many.weekly_hours), float(once.weekly_hours)) == (12.0, 4.0)


def test_feed_prechecks_agree_with_each_check(spark, sf001):
    rows = {(r.feed, r.check_name): (r.violations, r.blocking)
            for r in checks.feed_prechecks(spark, sf001).collect()}
    assert set(f for f, _ in rows) == {"di", "mu", "ia", "ce"}
    assert rows[("di", "unmapped_sites")][0] == checks.unmapped_sites(spark, sf001).count()
    assert rows[("di", "carried_over_leaves")][0] == \
        checks.carried_over_leaves(spark, sf001).count()
    assert rows[("mu", "absences_without_roster")][0] == \
        checks.absences_without_roster(spark, sf001).count()
    for warning in ("missing_end_registration", "missing_position_number"):
        assert rows[("di", warning)][1] is False
    assert rows[("ce", "month_already_sent")][1] is False
    for (feed, name), (violations, blocking) in rows.items():
        if name in ("unmapped_sites", "carried_over_leaves", "absences_without_roster",
                    "stale_end_registration") or (feed, name) == ("ia", "month_already_sent"):
            assert blocking == (violations > 0), (feed, name)


@pytest.mark.parametrize("page", [1, 3, 50, 51])
def test_deep_pages_number_only_their_ranges(spark, monkeypatch, page):
    monkeypatch.setattr(reports, "PAGE_RANGE", 7)
    day = lambda n: None if n % 5 == 0 else dt.date(2020, 1, 1 + n % 3)
    rows = [(n, day(n), f"t{n}") for n in range(500)]
    found = reports.sorted_page(spark.createDataFrame(rows, "id long, day date, note string"),
                                "day", "id", page, 10)
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or dt.date.min).toordinal(), r[0]))
    expected = [(k, *r) for k, r in enumerate(order, 1)][(page - 1) * 10:page * 10]
    assert [tuple(r) for r in found.collect()] == expected


def test_own_catch_all_subject_gives_way_to_the_posts(spark, sf001):
    src = Tables.of(spark, sf001)
    segments = teaching.leave_split_segments(spark, src)
    both = [teaching.classify_segments(segments, src, posts=src.posts, replace_catch_all=x)
            for x in (False, True)]
    kept, replaced = (x.where("subject_code = 151").count() for x in both)
    assert 0 < replaced < kept and both[0].count() == both[1].count()
