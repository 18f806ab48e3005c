"""Publishing is retry-safe, quarantines misfits and hides runs that were never logged.

The outbox rows are made up for the test.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from payrail.sources import layout, outbox

SCHEMA = "doc_number string, period_year string, period_month string, quantity decimal(9,2), pay_code string"


def test_publish_twice_adds_nothing_and_quarantines(spark):
    target = tempfile.mkdtemp(prefix="outbox-test-")
    rows = spark.createDataFrame([("1234567", "2020", "06", Decimal("3.00"), "613013"),
                                  ("12", "2020", "06", Decimal("3.00"), "613013"),
                                  ("7654321", "2020", "6", Decimal("150.00"), "613013")], SCHEMA)
    window = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1))
    for _ in range(2):
        outbox.publish(rows, target, "he", "run-1", *window)
    published = outbox.published_rows(spark, target, "he")
    assert [r.doc_number for r in published.collect()] == ["1234567"]
    quarantined = outbox.published_rows(spark, target, "he", "quarantine")
    assert sorted(r.rule for r in quarantined.collect()) == ["doc", "quantity"]
    assert spark.read.parquet(f"{target}/periods").count() == 1


def test_unlogged_run_is_invisible(spark):
    target = tempfile.mkdtemp(prefix="outbox-test-")
    rows = spark.createDataFrame([("1234567", "2020", "06", Decimal("3.00"), "613013")], SCHEMA)
    outbox.publish(rows, target, "he", "run-1", dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1))
    # A second run that wrote its rows but failed before logging its period.
    outbox.write_rows(rows, target, "he", "run-2")
    assert outbox.published_rows(spark, target, "he").count() == 1


def test_a_repeated_run_replaces_its_rows_even_by_none(spark):
    target = tempfile.mkdtemp(prefix="outbox-test-")
    rows = spark.createDataFrame([("1234567", "2020", "06", Decimal("3.00"), "613013")], SCHEMA)
    window = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1))
    outbox.publish(rows, target, "he", "run-1", *window)
    outbox.publish(rows.limit(0), target, "he", "run-1", *window)
    assert outbox.published_rows(spark, target, "he").count() == 0


def test_feeds_may_share_a_run_id(spark):
    target = tempfile.mkdtemp(prefix="outbox-test-")
    rows = spark.createDataFrame([("1234567", "2020", "06", Decimal("3.00"), "613013")], SCHEMA)
    for feed in ("he", "vi"):
        outbox.publish(rows, target, feed, "2020-07", dt.datetime(2020, 6, 1),
                       dt.datetime(2020, 7, 1))
    assert [outbox.published_rows(spark, target, x).count() for x in ("he", "vi")] == [1, 1]
    assert outbox.published_rows(spark, target, "ce") is None


def test_incomplete_rows_stop_the_run(spark, tmp_path):
    rows = spark.createDataFrame([("1234567", "2020", "06", Decimal("3.00"), "613013")], SCHEMA)
    for column in layout.REQUIRED:
        with pytest.raises(ValueError, match=column):
            outbox.publish(rows.drop(column), str(tmp_path), "ia", "r", dt.datetime(2020, 6, 1),
                           dt.datetime(2020, 7, 1))
    assert outbox.published_rows(spark, str(tmp_path), "ia") is None


def test_amounts_get_documents_and_periods(spark, tmp_path):
    people = spark.createDataFrame([(1, "UY", "CI", "1.234.567-8"), (2, "UY", "CI", "none")],
                                   "person_id long, doc_country string, doc_type string, doc_number string")
    amounts = spark.createDataFrame([(1, 2020, 7, "740016", Decimal("60.00")),
                                     (2, 2020, 7, "740016", Decimal("60.00")),
                                     (3, 2020, 7, "740016", Decimal("60.00"))],
                                    "person_id long, period_year int, period_month int, pay_code string,"
                                    " amount decimal(9,2)")
    outbox.publish(layout.payroll_rows(amounts, people, "2020-08-01"), str(tmp_path), "ia", "r",
                   dt.datetime(2020, 7, 1), dt.datetime(2020, 8, 1))
    row, = outbox.published_rows(spark, str(tmp_path), "ia").collect()
    assert (row.doc_number, row.period_year, row.period_month, row.pay_code, row.quantity) == (
        "12345678", "2020", "07", "740016", Decimal("60.00"))
    row, = outbox.published_rows(spark, str(tmp_path), "ia", "quarantine").collect()
    assert (row.person_id, row.doc_number, row.rule) == (2, "", "doc")
