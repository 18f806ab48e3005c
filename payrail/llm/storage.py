"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.session import ensure_checkpoint_dir


LIBRARY = str(Path(__file__).resolve().parents[2])


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder. Python workers on this machine get the library's own path."""
    environment = spark.sparkContext.environment
    if LIBRARY not in environment.get("PYTHONPATH", "").split(":"):
        environment["PYTHONPATH"] = f"{LIBRARY}:{environment.get('PYTHONPATH', '')}".rstrip(":")
    return spark.read.parquet(f"{root}/{name}.parquet")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, and read from there.

    Later reads survive lost executors and don't repeat the work. Unlike a checkpoint, the
    table is compressed, read by column, and tells the optimizer its size.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` of ``rows``, chosen by a hash of their doc_id, for fitting a model.

    A share of about twice as many is taken first: what tasks hand on doesn't grow with their
    number. The choice doesn't depend on partitions.
    """
    share = max(1, rows.count() // (2 * most))
    order = F.xxhash64("doc_id")
    return (rows.where(F.pmod(order, F.lit(share)) == 0)
            .orderBy(order, *rows.columns).limit(most))
