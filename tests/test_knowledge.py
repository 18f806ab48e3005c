"""Differences between snapshots rebuild the later one, and consecutive runs send each once."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from payrail.operators.snapshots import apply_difference, difference
from payrail.plans import knowledge
from payrail.sources.tables import Tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_difference_counts_repeated_rows(spark):
    first = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "a int, b string")
    second = spark.createDataFrame([(1, None), (2, "b"), (2, "b"), (2, "b"), (4, None)], "a int, b string")
    changes = difference(first, second)
    assert rows(changes) == Counter([(1, None, "withdraw", 1), (3, "c", "withdraw", 1),
                                     (2, "b", "add", 2), (4, None, "add", 1)])
    assert rows(apply_difference(first, changes)) == rows(second)


def test_changes_turn_one_snapshot_into_the_next(spark, sf001):
    first, second = (knowledge.segments_known(spark, sf001, x) for x in knowledge.SNAPSHOTS)
    changes = knowledge.teaching_changes(spark, sf001)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"add", "withdraw"}
    assert rows(apply_difference(first, changes)) == rows(second)


def test_end_registered_later_is_still_open(spark):
    day, late = dt.date(2020, 5, 1), dt.datetime(2020, 9, 1)
    jobs = spark.createDataFrame([(1, 7, 3, dt.date(2020, 3, 2), day, 5, 0, dt.datetime(2020, 3, 1), late)],
                                 "job_id long, person_id long, site_id long, start_date date, end_date date,"
                                 " end_reason int, annulled int, hire_registered_at timestamp_ntz,"
                                 " end_registered_at timestamp_ntz").withColumn("planned_end", F.lit(day))
    leaves = spark.createDataFrame([], "leave_id long, holder_job_id long, substitute_job_id long,"
                                       " cause_id int, registered_at timestamp_ntz")
    src = Tables.from_frames(spark, jobs=jobs, leaves=leaves)
    row, = knowledge.segments_known(spark, src, late).collect()
    assert (row.seg_to, row.end_reason) == (None, None)
    row, = knowledge.segments_known(spark, src, late + dt.timedelta(1)).collect()
    assert (row.seg_to, row.end_reason) == (day, 5)


def test_repeated_run_sends_the_same_changes(spark, sf001, tmp_path):
    target, (first, second) = str(tmp_path), knowledge.SNAPSHOTS
    knowledge.run_teaching_changes(spark, sf001, target, "r1", first)
    for _ in range(2):
        sent = rows(knowledge.run_teaching_changes(spark, sf001, target, "r2", second))
        assert sent == rows(knowledge.teaching_changes(spark, sf001))
    logged = knowledge.sent_changes(spark, target).where("seq = 2").drop("seq")
    assert rows(logged) == sent
