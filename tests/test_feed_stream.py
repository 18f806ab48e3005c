"""Incremental classroom-hours runs publish each touched person once per batch, and a
restart with no new rows publishes nothing."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from payrail.plans import teaching
from payrail.sources import outbox
from payrail.sources.tables import Tables
from payrail.streaming import feeds
from tests.oracle import rows_of_spark

WINDOW = (dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1))


def test_stream_rebuilds_touched_people(spark, sf001):
    work = tempfile.mkdtemp(prefix="feed-stream-test-")
    src = Tables.of(spark, sf001)
    jobs = src.jobs.where(F.col("start_date") >= F.lit(dt.date(2020, 3, 1)))
    first = jobs.where(F.col("person_id") % 2 == 0)
    second = jobs.where(F.col("person_id") % 2 == 1)
    assert first.count() > 0 and second.count() > 0
    first.write.parquet(f"{work}/changes/jobs")
    src.leaves.limit(0).write.parquet(f"{work}/changes/leaves")
    src.annulments.limit(0).write.parquet(f"{work}/changes/annulments")
    target, ckpt = f"{work}/target", f"{work}/checkpoint"

    def run():
        feeds.start_teaching_hours_stream(
            spark, src, target, ckpt, *WINDOW, jobs_path=f"{work}/changes/jobs",
            leaves_path=f"{work}/changes/leaves",
            annulments_path=f"{work}/changes/annulments").awaitTermination()

    run()
    second.write.mode("append").parquet(f"{work}/changes/jobs")
    run()
    run()  # nothing new: no further run
    published = outbox.published_rows(spark, target, "dd")
    runs = sorted(r.run_id for r in published.select("run_id").distinct().collect())
    assert runs == ["stream-00000000", "stream-00000001"]
    for run_id, part in (("stream-00000000", first), ("stream-00000001", second)):
        people = part.select("person_id").distinct()
        expected = teaching.teaching_rows(src, people, *WINDOW, load_date=WINDOW[1],
                                          drop_same_window=False)
        got = published.where(F.col("run_id") == run_id).drop("run_id")
        assert sorted(rows_of_spark(got.select(*expected.columns))[0], key=repr) == \
            sorted(rows_of_spark(expected)[0], key=repr)


def test_annulments_touch_their_job_person(spark, sf001):
    src = Tables.of(spark, sf001)
    annulled = src.annulments.where(F.col("kind") == "DESIGNACION").limit(5)
    touched = feeds.touched_people(src.jobs.limit(0), src.leaves.limit(0), src.jobs, annulled)
    expected = teaching.annulled_teaching_jobs(spark, src, "2000-01-01", "2100-01-01") \
        .join(annulled.select("annulment_id"), "annulment_id", "left_semi") \
        .select("person_id")
    assert sorted(r.person_id for r in touched.collect()) == \
        sorted(r.person_id for r in expected.collect())
