"""The payroll roster against live assignments, over made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from payrail.plans import positions
from payrail.sources.tables import Tables

MARCH, MAY = dt.date(2020, 3, 15), dt.date(2020, 5, 4)


@pytest.fixture
def src(spark):
    """A roster of March and May; person 2 comes twice, job 3 has no person, job 4 is annulled."""
    assignments = [(1, 10, Decimal(10), MARCH, None), (1, 10, Decimal(5), MAY, MAY),
                   (1, None, Decimal(3), MAY, None), (1, 40, None, MAY, None),
                   (2, 30, Decimal(4), MAY, None), (3, 30, Decimal(6), MARCH, None),
                   (4, 30, Decimal(7), MARCH, None)]
    return Tables.from_frames(
        spark,
        people=spark.createDataFrame([(1, "1.234"), (2, "77"), (2, "77"), (3, "none")],
                                     "person_id long, doc_number string"),
        jobs=spark.createDataFrame([(1, 1, 0), (2, 2, 0), (3, None, 0), (4, 1, 1)],
                                   "job_id long, person_id long, annulled int"),
        assignments=spark.createDataFrame(
            [(*row, 0) for row in assignments],
            "job_id long, site_id long, weekly_hours decimal(5,2), valid_from date, "
            "valid_to date, annulled int"),
        roster=spark.createDataFrame(
            [(10, 1234, 2020, 3), (10, 1234, 2020, 3), (20, 1234, 2020, 5),
             (None, 1234, 2020, 5), (None, 1234, 2020, 5), (20, None, 2020, 5)],
            "site_id long, person_doc long, roster_year int, roster_month int"))


def test_missing_sites_and_repeated_rows(spark, src):
    """A missing site or document equals no other; repeated people count as often as they come."""
    rows = [tuple(r) for r in positions.roster_reconciliation(spark, src).collect()]
    assert sorted(rows, key=str) == sorted([
        (1234, 10, 2020, 5, "hr", Decimal(15)), (1234, None, 2020, 5, "hr", Decimal(3)),
        (1234, 40, 2020, 5, "hr", None), (77, 30, 2020, 5, "hr", Decimal(8)),
        (1234, 20, 2020, 5, "payroll", None), (1234, None, 2020, 5, "payroll", None),
        (None, 20, 2020, 5, "payroll", None)], key=str)


def test_an_empty_roster_has_no_months(spark, src):
    src = src.with_frames(roster=src.roster.limit(0))
    assert positions.roster_reconciliation(spark, src).count() == 0


def test_assignments_find_their_person_before_months_multiply_them(spark, sf001):
    df = positions.roster_reconciliation(spark, sf001)
    above, *below = df._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")
    assert len(below) == 1
    assert "Join Inner" not in above and below[0].count("Join Inner") == 2
