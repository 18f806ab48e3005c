"""A forced run of all feeds publishes what the single jobs compute, and repeats without change."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payrail.plans import benefits, claims, deductions, runs
from payrail.sources import outbox
from payrail.sources.tables import Tables

AS_OF = dt.date(2020, 7, 15)


@pytest.fixture(scope="module")
def published(spark, sf001):
    return runs.full_payroll_run(spark, sf001).cache()


def amounts(rows, column="quantity"):
    return Counter(float(r[0] or 0) for r in rows.select(column).collect())


def test_every_row_is_published_or_quarantined(spark, sf001, published):
    src, people = Tables.of(spark, sf001), Tables.of(spark, sf001).people.select("person_id")
    more = benefits.with_further_passes(src.monthly_claims, src.table("hr_records"))
    expected = {
        "dd": amounts(runs.restated_teaching_hours(spark, src, AS_OF)),
        "di": amounts(runs.restated_appointments(spark, src, AS_OF), "hours"),
        "he": amounts(claims.overtime_feed(spark, src, AS_OF)),
        "vi": amounts(claims.per_diem_feed(spark, src, AS_OF)),
        "mu": amounts(deductions.deduction_outbox_after_run(spark, src, AS_OF).where("outbox_id is null")),
        "ia": amounts(benefits.transit_benefit_feed(spark, src.with_frames(monthly_claims=more), AS_OF)
                      .join(people, "person_id"), "amount"),
        "ce": amounts(benefits.election_pay_feed(spark, src, AS_OF).join(people, "person_id"), "amount")}
    for feed, wanted in expected.items():
        assert amounts(published.where(F.col("feed") == feed)) == wanted, feed
        assert wanted, feed


def test_rows_are_complete(published):
    assert published.where("doc_number is null or length(period_month) <> 2 or pay_code is null"
                           " or period_year is null").count() == 0
    assert published.where("(destination = 'quarantine') <> (rule is not null)").count() == 0
    assert published.where("destination = 'outbox' and length(doc_number) not between 7 and 9").count() == 0


def test_restated_appointments_are_sent_once(spark, sf001, tmp_path):
    target = str(tmp_path)
    expected = runs.restated_appointments(spark, sf001, AS_OF).count()
    for run_id in ("r1", "r1", "r2"):  # the first run is repeated; the second retires its rows
        left_out = runs.run_appointments_restatement(spark, sf001, target, run_id, AS_OF)
        rows = [outbox.published_rows(spark, target, "di", t) for t in ("outbox", "quarantine")]
        assert sum(x.count() for x in rows if x is not None) == expected
        assert {r.run_id for r in rows[0].select("run_id").distinct().collect()} == {run_id}
    unknown = Tables.of(spark, sf001).sites.where("payroll_code is null").select("site_id")
    assert left_out.count() > 0 and left_out.join(unknown, "site_id", "left_anti").count() == 0


def test_appointments_run_publishes_once_checks_pass(spark, sf001, tmp_path):
    src, target = Tables.of(spark, sf001), str(tmp_path)
    window, day = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1)), dt.date(2020, 7, 1)
    # What the checks complain of is mended for the test.
    src = src.with_frames(
        sites=src.sites.withColumn("payroll_code", F.coalesce("payroll_code", F.lit("9999"))),
        leaves=src.leaves.where("registered_at >= '2020-03-01'"),
        annulments=src.annulments.where("kind <> 'CESE_DESIGNACION'"))
    expected = runs.appointments.appointments_feed(spark, src, *window, load_date=day)
    for _ in range(2):  # the run is repeated
        runs.run_appointments(spark, src, target, "r1", *window, day)
    sent = [outbox.published_rows(spark, target, "di", x) for x in ("outbox", "quarantine")]
    assert sum(x.count() for x in sent if x is not None) == expected.count() > 0
    assert sent[0].where("result <> 'PE' or load_date <> date'2020-07-01'").count() == 0
    assert [r.feed for r in spark.read.parquet(f"{target}/periods").collect()] == ["di"]
