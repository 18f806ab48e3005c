"""SparkSession settings the jobs are tuned for.

On a cluster the session comes from the platform; ``build_session`` is for local runs and
tests. It keeps the UI off, pins the session time zone (all data is local time without
zone), enables adaptive execution for runtime re-planning and skew splitting, and sets a
checkpoint folder only when the cluster did not name one.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (claim ids seen, totals per key) on local disk rather than the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "payrail", master: str = "local[*]",
                  shuffle_partitions: int = 8) -> SparkSession:
    builder = SparkSession.builder.appName(app).master(master)
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the session's setting, or a fresh one on a local master.

    Executors of a cluster can't read each other's local folders, so there an unset folder is
    an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="payrail-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured
