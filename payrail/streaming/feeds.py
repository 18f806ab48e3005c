"""Incremental classroom-hours runs driven by arriving job and leave rows.

The batch feed needs a person's whole school year, so a stream cannot compute it row by
row. Instead, new rows of the jobs, leaves and annulments tables are read as file streams
and reduced to the people they touch (a leave touches its holder's person and an
annulment its job's person, found through stream-static joins with jobs); each
micro-batch then rebuilds those people's school year with the batch feed over the full
tables and publishes it.

Each micro-batch is published under ``run_id = stream-<batch id>``. Structured Streaming
replays a batch after a failure with the same id and the same input files, so the replay
rewrites the same run partition: nothing is lost and nothing is published twice. No
watermark is needed (and the tables' timestamps have no zone, which watermarks reject):
late-registered rows simply arrive in a later batch and rebuild their person again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrail.functions.text import try_int
from payrail.plans import teaching
from payrail.sources import outbox
from payrail.sources.layout import payroll_rows
from payrail.sources.tables import Tables, stream_table


def touched_people(jobs_stream: DataFrame, leaves_stream: DataFrame, jobs: DataFrame,
                   annulments_stream: DataFrame | None = None) -> DataFrame:
    """Person ids touched by arriving job rows, by arriving leaves (via the holder) and by
    arriving appointment annulments (via the annulled job)."""
    from_jobs = jobs_stream.select("person_id")
    owners = jobs.select("job_id", "person_id")
    from_leaves = leaves_stream.select(F.col("holder_job_id").alias("job_id")) \
        .join(owners, "job_id", "inner").select("person_id")
    touched = from_jobs.unionByName(from_leaves)
    if annulments_stream is not None:
        touched = touched.unionByName(
            annulments_stream.where(F.col("kind") == "DESIGNACION")
            .select(try_int(F.col("annulled_key")).alias("job_id"))
            .join(owners, "job_id", "inner").select("person_id"))
    return touched.where(F.col("person_id").isNotNull())


def start_teaching_hours_stream(spark: SparkSession, root, target: str, checkpoint_path: str,
                                window_start, window_end, jobs_path: str | None = None,
                                leaves_path: str | None = None,
                                annulments_path: str | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Rebuild and publish the school year of every person touched by new job or leave rows.

    ``root`` holds the full tables the rebuild reads; ``jobs_path``, ``leaves_path`` and
    ``annulments_path`` are the folders (or files) whose new files are the changes, by
    default the tables themselves. ``window_start`` and ``window_end`` fix the school year and the last month
    sent, as for a batch run.
    """
    src = Tables.of(spark, root)
    jobs_path = jobs_path or f"{src.root}/jobs.parquet"
    leaves_path = leaves_path or f"{src.root}/leaves.parquet"
    annulments_path = annulments_path or f"{src.root}/annulments.parquet"
    people = touched_people(stream_table(spark, jobs_path, schema=src.jobs.schema),
                            stream_table(spark, leaves_path, schema=src.leaves.schema),
                            src.jobs,
                            stream_table(spark, annulments_path, schema=src.annulments.schema))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("person_id").distinct()
        # Opened anew for each batch: a frame opened earlier doesn't see files added since.
        now = Tables.of(spark, root)
        rows = teaching.teaching_rows(now, touched, window_start, window_end,
                                      load_date=window_end, drop_same_window=False)
        outbox.publish(payroll_rows(rows, now.people, window_end), target, "dd",
                       f"stream-{batch_id:08d}", window_start, window_end)

    writer = (people.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(publish_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
