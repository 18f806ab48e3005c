"""Net monthly claim totals kept current as claim rows arrive (Structured Streaming).

The claims table is read as a stream of files. Each claim counts once, however often its
row is delivered: ``dropDuplicates`` on ``claim_id`` keeps the ids seen in the state store.
A streaming aggregation keeps, per (person, comp type, year, month), the net quantity
(amendments subtracted) and the number of claims; in ``update`` mode each micro-batch
hands over only the keys it changed, with their absolute totals.

The sink updates a Parquet table in place per key: the table is partitioned by claim year
and month, and each batch rewrites only the partitions it touched (dynamic partition
overwrite), merging its keys into the rows already there. Because batch outputs are
absolute totals, not increments, re-running a batch after a failure writes the same rows
again; together with the checkpointed offsets and state, a restart neither loses nor
double-counts a claim.

State: the de-duplication state holds every claim id and the aggregation state every key;
both are spread over the shuffle partitions. On a cluster, use the RocksDB state store
provider so the state lives on local disk rather than in executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrail.operators.ledger import signed_quantity
from payrail.sources.tables import read_if_written, stream_table

KEYS = ["person_id", "comp_type", "claim_year", "claim_month"]
PARTITIONS = ["claim_year", "claim_month"]


def claim_rows_stream(spark: SparkSession, table_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The claims table as a stream of its files."""
    return stream_table(spark, table_path, max_files_per_trigger)


def net_claim_totals(claims: DataFrame) -> DataFrame:
    """Net quantity and claim count per key; works on a stream or a static frame."""
    return (claims.dropDuplicates(["claim_id"])
            .groupBy(*KEYS)
            .agg(F.sum(signed_quantity("quantity", F.col("movement_type") == "E"))
                 .cast("decimal(12,2)").alias("net"),
                 F.count("*").alias("rows")))


def upsert_by_key(results_path: str):
    """A ``foreachBatch`` function merging each batch's keys into the results table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # its keys are used three times
        changed = batch.select(*KEYS, "net", F.col("rows").cast("bigint"))
        touched = changed.select(*PARTITIONS).distinct()
        current = read_if_written(spark, results_path)
        if current is not None:
            kept = (current.join(touched, PARTITIONS, "left_semi")
                    .join(changed.select(*KEYS), KEYS, "left_anti")
                    .select(*KEYS, "net", "rows"))
            # Cut the lineage from the files about to be overwritten.
            changed = kept.unionByName(changed).checkpoint(eager=True)
        (changed.write.mode("overwrite").partitionBy(*PARTITIONS)
         .option("partitionOverwriteMode", "dynamic").parquet(results_path))
        batch.unpersist()

    return write


def start_claim_totals(spark: SparkSession, table_path: str, results_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has arrived and stops."""
    totals = net_claim_totals(claim_rows_stream(spark, table_path, max_files_per_trigger))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(upsert_by_key(results_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_claims_stream(spark: SparkSession, root: str,
                          work_dir: str | None = None) -> DataFrame:
    """Run the stream over a table folder's claims until caught up and read the totals.

    ``work_dir`` holds the results table and the stream checkpoint; by default a new
    folder under the session's checkpoint directory, which is shared storage on a cluster.
    """
    if work_dir is None:
        base = spark.conf.get("spark.checkpoint.dir", None) or \
            spark.sparkContext.getCheckpointDir()
        if not base:
            raise ValueError("set spark.checkpoint.dir or pass work_dir")
        work_dir = f"{base.rstrip('/')}/claims-stream-{uuid.uuid4().hex}"
    results, checkpoint = f"{work_dir}/totals", f"{work_dir}/checkpoint"
    query = start_claim_totals(spark, f"{str(root).rstrip('/')}/monthly_claims.parquet",
                               results, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(results).select(*KEYS, "net", "rows")


# DuckDB statement stating what the final totals are.
MONTHLY_CLAIMS_STREAM_SQL = """
WITH once AS (
  SELECT * FROM monthly_claims
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY claim_id) = 1)
SELECT person_id, comp_type, claim_year, claim_month,
       CAST(sum(CASE WHEN movement_type = 'E' THEN -quantity ELSE quantity END) AS DECIMAL(12,2)) AS net,
       CAST(count(*) AS BIGINT) AS rows
FROM once GROUP BY person_id, comp_type, claim_year, claim_month
"""
