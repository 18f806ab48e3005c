"""The hours timeline against a day-by-day brute force on random made-up people."""

import datetime as dt
import random
from decimal import Decimal

from payrail.plans import positions

YEAR = 2020
Y0, Y1 = dt.date(YEAR, 3, 1), dt.date(YEAR + 1, 2, 28)


def day(n):
    return Y0 + dt.timedelta(days=n)


def brute(assignments, jobs, leaves, subs):
    """Per person, maximal runs of days with equal (total, reserved, coordination)."""
    live_jobs = {j: p for j, p, annulled in jobs if not annulled}
    daily = {}
    n_days = (Y1 - Y0).days + 1
    for a_id, job, hours, subject, frm, to, annulled in assignments:
        if annulled or job not in live_jobs:
            continue
        person = daily.setdefault(live_jobs[job], [[0, 0, 0] for _ in range(n_days)])
        for i in range(n_days):
            d = day(i)
            if frm <= d and (to is None or d <= to):
                person[i][0] += hours
                if subject == 75:
                    person[i][2] += hours
                for holder, sub, cause, when in leaves:
                    r_end, r_annulled = subs[sub]
                    if holder != job or r_annulled or cause not in (6, 16, 17, 39, 40, 41, 43):
                        continue
                    if when.date() + dt.timedelta(days=1) <= d <= (r_end or Y1):
                        person[i][1] += hours
    out = {}
    for person, days in daily.items():
        runs, start = [], 0
        for i in range(1, n_days + 1):
            if i == n_days or days[i] != days[start]:
                runs.append((day(start), day(i - 1), *days[start]))
                start = i
        out[person] = runs
    return out


def test_timeline_matches_day_by_day(spark):
    rng = random.Random(5)
    jobs, assignments, leaves, subs = [], [], [], {}
    for person in range(1, 16):
        for j in range(rng.randint(1, 3)):
            job = person * 10 + j
            jobs.append((job, person, int(rng.random() < 0.1)))
            for k in range(rng.randint(1, 3)):
                frm = day(rng.randint(-60, 300))
                to = rng.choice([None, frm + dt.timedelta(days=rng.randint(0, 200))])
                assignments.append((job * 10 + k, job, rng.choice([2, 4, 10]),
                                    rng.choice([75, 33, None]), frm, to,
                                    int(rng.random() < 0.1)))
            if rng.random() < 0.5:
                sub = 9000 + job
                subs[sub] = (rng.choice([None, day(rng.randint(50, 330))]),
                             int(rng.random() < 0.2))
                leaves.append((job, sub, rng.choice([6, 16, 99]),
                               dt.datetime.combine(day(rng.randint(0, 250)), dt.time(9))))
    jobs_df = spark.createDataFrame(
        jobs + [(s, 0, a) for s, (_, a) in subs.items()], "job_id long, person_id long, annulled int"
    ).join(spark.createDataFrame([(s, r) for s, (r, _) in subs.items()] or [(0, None)],
                                 "job_id long, end_date date"), "job_id", "left")
    assignments_df = spark.createDataFrame(
        [(a, j, Decimal(h), s, f, t, an) for a, j, h, s, f, t, an in assignments],
        "assignment_id long, job_id long, weekly_hours decimal(5,2), subject_id int, "
        "valid_from date, valid_to date, annulled int")
    leaves_df = spark.createDataFrame(
        [(i, h, s, c, w) for i, (h, s, c, w) in enumerate(leaves, start=1)],
        "leave_id long, holder_job_id long, substitute_job_id long, cause_id int, "
        "registered_at timestamp_ntz")
    got = {}
    for r in positions.hours_timeline_of(jobs_df, assignments_df, leaves_df, YEAR).collect():
        got.setdefault(r.person_id, []).append(
            (r.period_from, r.period_to, float(r.total_hours), float(r.reserved_hours),
             float(r.coordination_hours)))
    expected = brute(assignments, jobs, leaves, subs)
    compared = [r for runs in expected.values() for r in runs]
    assert any(r[3] for r in compared) and any(r[4] for r in compared)  # both lines exercised
    for person, runs in expected.items():
        want = [(a, b, float(t), float(r), float(c)) for a, b, t, r, c in runs]
        # Days before the first change carry nothing and are not reported.
        want = [w for w in want if not (w[2] == w[3] == w[4] == 0 and w[0] == Y0)]
        have = sorted(got.get(person, []))
        assert [h for h in have if h[2:] != (0.0, 0.0, 0.0)] == \
            [w for w in want if w[2:] != (0.0, 0.0, 0.0)], person
