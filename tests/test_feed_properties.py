"""Invariants of the whole feeds on the sf0.01 tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from payrail.functions.dates import month_start_after
from payrail.plans import appointments, deductions, teaching
from payrail.plans.params import WINDOW_END
from payrail.sources.tables import Tables


def test_event_log_numbers_each_person_in_registration_order(spark, sf001):
    log = appointments.appointment_event_log(spark, sf001)
    per_person = log.groupBy("person_id").agg(F.count("*").alias("n"), F.min("seq").alias("lo"),
                                              F.max("seq").alias("hi"),
                                              F.count_distinct("seq").alias("distinct"))
    assert per_person.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))
                            | (F.col("distinct") != F.col("n"))).count() == 0
    w = Window.partitionBy("person_id").orderBy("seq")
    out_of_order = log.withColumn("prev", F.lag("sort_time").over(w)).where(
        F.col("prev") > F.col("sort_time"))
    assert out_of_order.count() == 0 and log.count() > 0


def test_classroom_rows_follow_the_output_rules(spark, sf001):
    rows = teaching.teaching_hours_feed(spark, sf001)
    cap = month_start_after(WINDOW_END)
    assert rows.count() > 0
    assert rows.where((F.col("quantity") <= 0)
                      | (F.col("start_date") >= F.lit(cap))
                      | (F.col("end_date") < F.col("start_date"))
                      | F.col("site_code").isNull() | F.col("doc_number").isNull()).count() == 0
    sites = Tables.of(spark, sf001).sites.where(F.col("payroll_code").isNotNull()) \
        .select(F.trim("payroll_code").alias("site_code"))
    mapped_or_paid = rows.join(sites, "site_code", "left_anti").where(
        ~F.col("site_code").isin("8901", "8902"))
    assert mapped_or_paid.count() == 0


def test_new_deduction_rows_have_unique_ids_and_earlier_refund_links(spark, sf001):
    rows = deductions.absence_deductions_feed(spark, sf001)
    assert rows.count() == rows.select("outbox_id").distinct().count() > 0
    top = Tables.of(spark, sf001).payroll_outbox.agg(F.max("outbox_id")).first()[0]
    assert rows.where(F.col("outbox_id") <= top).count() == 0
    assert rows.where(F.col("ref_id").isNotNull() & (F.col("ref_id") >= F.col("outbox_id"))
                      ).count() == 0
    assert rows.where(F.col("result").isin("PE", "ERROR")).count() == rows.count()
