"""Chains and gaps against plain walks and comparisons over made-up rows."""

import datetime as dt
import random

from payrail.operators.chains import chain_ends
from payrail.operators.intervals import holding_gaps


def test_chains_of_any_length_and_circles(spark):
    pairs = [(n, n + 1) for n in range(70)] + [(100, 101), (101, 102), (102, 100), (103, 100),
                                               (110, 110), (120, 121)]
    links = spark.createDataFrame(pairs, "start long, next long")
    rows = {r.start: (r.last, r.steps) for r in chain_ends(links).collect()}
    assert rows == {n: (70, 70 - n) for n in range(70)} | {
        n: (None, None) for n in (100, 101, 102, 103, 110)} | {120: (121, 1)}
    assert chain_ends(links.limit(0)).count() == 0


def test_gaps_that_hold_a_span(spark):
    make, first = random.Random(3), dt.date(2019, 12, 20)
    day = lambda n: first + dt.timedelta(n)
    gaps = [(make.randint(1, 2), day(a := make.randint(0, 60)),
             None if make.random() < 0.3 else day(a + make.randint(1, 40)), make.randint(1, 99))
            for _ in range(200)]
    spans = [(make.randint(1, 3), day(a := make.randint(0, 70)), day(a + make.randint(0, 20)))
             for _ in range(80)]
    found = {tuple(r)[:3]: (r.n, r.value) for r in holding_gaps(
        spark.createDataFrame(gaps, "site long, after date, before date, value int"),
        spark.createDataFrame(spans, "site long, date_from date, date_to date"), "site").collect()}
    for site, start, end in set(spans):
        held = [v for s, a, b, v in gaps if s == site and a < start and (b is None or end < b)]
        assert found[site, start, end] == (len(held), max(held, default=None))
