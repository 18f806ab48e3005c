"""Leave splitting against a brute-force version of the rules, on random made-up jobs
with ties, nested and open-ended leaves, annulled holders and non-splitting causes."""

import datetime as dt
import random

from payrail.plans import teaching
from payrail.sources.tables import Tables

SPLITTING = {6, 7, 15, 16, 17, 39, 42, 43, 162}
PAID = {16, 17, 162}
BASE = dt.date(2019, 3, 1)


def day(n):
    return BASE + dt.timedelta(days=n)


def brute_segments(job, leaves):
    """Segments of one job from the rules, in plain Python."""
    job_id, start, end, planned, reason, annulled = job
    q = sorted((t, lid, cause, t.date(), r) for lid, cause, t, r, live in leaves
               if cause in SPLITTING and t is not None and live)
    if not q:
        return {("unbroken", None, start, end, reason)}
    if annulled:
        return set()
    out = set()
    for i, (t, lid, cause, leave_day, r) in enumerate(q):
        later = [x for x in q if x[1] != lid and x[0] >= t]
        nxt = min(later) if later else None
        resume = max(start, r + dt.timedelta(days=1)) if r is not None else None
        if i == 0 and start < leave_day:
            out.add(("before", lid, start, leave_day, 50))
        if nxt is not None:
            if r is not None and r + dt.timedelta(days=1) < nxt[3]:
                out.add(("between", lid, resume, nxt[3], 50))
        elif r is not None and end is not None and r + dt.timedelta(days=1) < end:
            out.add(("after", lid, resume, end, reason))
        if cause in PAID:
            frm = max(start, leave_day + dt.timedelta(days=1))
            to = r if r is not None else planned
            if to is not None and frm <= to:
                out.add(("paid", lid, frm, to, 66))
    return out


def test_segments_match_the_rules(spark):
    rng = random.Random(11)
    jobs, subs, leaves, expected = [], [], [], {}
    leave_id = sub_id = 0
    for job_id in range(1, 301):
        start = day(rng.randint(0, 60))
        end = rng.choice([None, day(rng.randint(200, 360)), day(rng.randint(30, 120))])
        planned = rng.choice([None, day(365)])
        annulled = int(rng.random() < 0.1)
        jobs.append((job_id, start, end, planned, 10, annulled))
        mine = []
        times = [dt.datetime.combine(day(rng.randint(0, 300)), dt.time(rng.choice([8, 9])))
                 for _ in range(3)]
        for _ in range(rng.randint(0, 4)):
            leave_id += 1
            sub_id += 1
            cause = rng.choice([6, 6, 16, 162, 17, 99, 43])
            t = rng.choice(times + [None]) if rng.random() < 0.9 else None
            r = rng.choice([None, day(rng.randint(0, 330))])
            live = rng.random() < 0.9
            subs.append((100000 + sub_id, None, r, None, 66, 0 if live else 1))
            leaves.append((leave_id, job_id, 100000 + sub_id, cause, t))
            mine.append((leave_id, cause, t, r, live))
        expected[job_id] = brute_segments(jobs[-1], mine)
    schema = ("job_id long, start_date date, end_date date, planned_end date, "
              "end_reason int, annulled int")
    job_df = spark.createDataFrame(jobs + subs, schema)
    leave_df = spark.createDataFrame(leaves, "leave_id long, holder_job_id long, "
                                     "substitute_job_id long, cause_id int, "
                                     "registered_at timestamp_ntz")
    src = Tables.from_frames(spark, jobs=job_df, leaves=leave_df)
    holders = job_df.where(job_df.job_id <= 300)
    got = {}
    for r in teaching.leave_segments(holders, teaching.qualifying_leaves(src)).collect():
        got.setdefault(r.job_id, set()).add(
            (r.kind, r.leave_id, r.seg_from, r.seg_to, r.end_reason))
    for job_id, segs in expected.items():
        assert got.get(job_id, set()) == segs, job_id
