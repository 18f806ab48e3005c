"""Results of sent payroll rows, kept current while payroll's answers arrive (Structured Streaming).

Answers arrive late, repeatedly and in any order. The stream's state holds the answer ids seen and,
for each sent row, the number of its answers and the one that decides: the latest, then the one of
the highest id. Each micro-batch appends the rows it changed, with what holds from then on. So a
batch that is repeated after a failure says the same again, and readers take the last word on each
row (:func:`sent_results`).

Answers that match no sent row go to a quarantine, by a stream of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrail.functions.text import code
from payrail.session import ensure_checkpoint_dir
from payrail.sources.tables import Tables, read_if_written, stream_table

DECISIVE = ("OK", "ERROR")


def deciding_answers(answers: DataFrame) -> DataFrame:
    """For each outbox_id its number of answers and the deciding one; for streams and tables."""
    told = answers.withColumn("result", code(F.col("result"))).where(F.col("result").isin(*DECISIVE))
    return (told.dropDuplicates(["answer_id"]).groupBy("outbox_id")
            .agg(F.count("*").alias("answers"),
                 F.max(F.struct("answered_at", "answer_id", "result", "message")).alias("last")))


def start_answers_stream(spark: SparkSession, answers_path: str, outbox: DataFrame, target: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Follow the answer files under ``answers_path`` and keep results under ``target``.

    ``outbox`` holds all rows ever sent. Returns the two queries, for results and quarantine.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{target}/results/batch={batch_id}")

    def set_apart(batch: DataFrame, batch_id: int) -> None:
        (batch.join(outbox.select("outbox_id"), "outbox_id", "left_anti")
         .write.mode("append").parquet(f"{target}/quarantine/batch={batch_id}"))

    rows = stream_table(spark, answers_path, max_files_per_trigger)
    writers = [deciding_answers(rows).writeStream.outputMode("update").foreachBatch(keep)
               .option("checkpointLocation", f"{checkpoint_path}/results"),
               rows.writeStream.foreachBatch(set_apart)
               .option("checkpointLocation", f"{checkpoint_path}/quarantine")]
    return [(x.trigger(availableNow=True) if available_now else x).start() for x in writers]


def sent_results(spark: SparkSession, outbox: DataFrame, target: str) -> DataFrame:
    """Every sent row with the result that payroll's answers so far give it.

    A row without answers keeps its own result, message and date.
    """
    own = outbox.select("outbox_id", "result", "message", "processed_date")
    told = read_if_written(spark, f"{target}/results")
    if told is None:
        return own.withColumn("answers", F.lit(0).cast("bigint"))
    last = told.groupBy("outbox_id").agg(
        F.max_by(F.struct("answers", "last"), "batch").alias("told"))
    answered = F.col("told").isNotNull()

    def either(new, old):
        return F.when(answered, new).otherwise(old)

    return own.join(last, "outbox_id", "left").select(
        "outbox_id", either(F.col("told.last.result"), F.col("result")).alias("result"),
        either(F.col("told.last.message"), F.col("message")).alias("message"),
        either(F.to_date("told.last.answered_at"), F.col("processed_date")).alias("processed_date"),
        F.coalesce("told.answers", F.lit(0)).cast("bigint").alias("answers"))


def unmatched_answers(spark: SparkSession, target: str) -> DataFrame | None:
    """The answers that match no sent row, each once. None while there are none."""
    rows = read_if_written(spark, f"{target}/quarantine")
    return rows if rows is None else rows.drop("batch").dropDuplicates(["answer_id"])


def payroll_answers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over all answers of a table folder, and read every sent row's result."""
    work = f"{ensure_checkpoint_dir(spark).rstrip('/')}/answers-{uuid.uuid4().hex}"
    outbox = Tables.of(spark, root).payroll_outbox
    for query in start_answers_stream(spark, f"{str(root).rstrip('/')}/payroll_answers.parquet", outbox,
                                      work, f"{work}/checkpoint"):
        query.awaitTermination()
    return sent_results(spark, outbox, work)


# DuckDB statement stating what the results are once all answers have arrived.
PAYROLL_ANSWERS_SQL = """
WITH told AS (
  SELECT DISTINCT answer_id, outbox_id, answered_at, upper(trim(result)) AS result, message
  FROM payroll_answers WHERE upper(trim(result)) IN ('OK', 'ERROR')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY outbox_id ORDER BY answered_at DESC, answer_id DESC) AS place,
         count(*) OVER (PARTITION BY outbox_id) AS answers
  FROM told WHERE outbox_id IS NOT NULL)
SELECT o.outbox_id, CASE WHEN r.place = 1 THEN r.result ELSE o.result END AS result,
       CASE WHEN r.place = 1 THEN r.message ELSE o.message END AS message,
       CASE WHEN r.place = 1 THEN CAST(r.answered_at AS DATE) ELSE o.processed_date END AS processed_date,
       coalesce(r.answers, 0) AS answers
FROM payroll_outbox o LEFT JOIN ranked r ON r.outbox_id = o.outbox_id AND r.place = 1
"""
