"""Source tables as feed runs leave them: the given table, and the changes that runs recorded.

A run settles some rows of a source table (claims it sent, say). It records only those rows, by
their key and with the columns that changed, as ``<target>/state/<table>/changes``. A reader puts
the newest change of each row over the given table, so the table's own owner may go on adding and
correcting rows.

:func:`merge_changes` sums up the changes of many runs as one per row. Merges and changes are never
rewritten. A reader takes the largest merge that holds only runs it may see, and the other runs'
changes; so a merge changes no reader's view, and every earlier state of the table stays readable.

What is brought to the driver is one small row for each run and merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.sources.tables import read_if_written

# Tables that runs settle, with the key of their rows. Rows that share a key are copies.
KEYS = {"monthly_claims": "claim_id", "absences": "absence_id", "election_options": "option_id"}

# Attempts of runs with the order in which they were logged.
Runs = Mapping[str, int]


def record_changes(changes: DataFrame, target: str, name: str, attempt: str) -> None:
    """Write the rows of a table that a run changed: their key and new column values.

    Columns named ``old_*`` say what was there before; readers of the table ignore them.
    """
    changes.write.parquet(f"{target}/state/{name}/changes/attempt={attempt}")


def changes_of(spark: SparkSession, target: str, name: str, runs: Runs) -> DataFrame:
    """The recorded changes of some runs, with the order ``seq`` in which these were logged."""
    order = spark.createDataFrame(list(runs.items()), "attempt string, seq long")
    return (spark.read.parquet(f"{target}/state/{name}/changes")
            .where(F.col("attempt").isin(*runs)).join(order, "attempt").drop("attempt"))


def _usable_merge(spark: SparkSession, target: str, name: str, runs: Runs):
    """The merge of most runs among those that hold only the first of ``runs``.

    A run that was repeated since has another attempt, so merges of its old one don't count.
    """
    merges = read_if_written(spark, f"{target}/state/{name}/merges")
    usable = [x for x in (merges.collect() if merges is not None else [])
              if set(x["attempts"]) == {a for a, seq in runs.items() if seq <= x["seq"]}]
    return max(usable, key=lambda x: len(x["attempts"]), default=None)


def net_changes(spark: SparkSession, target: str, name: str, runs: Runs) -> DataFrame:
    """The newest change of each row after ``runs``, as its key and a struct ``new``."""
    key = KEYS[name]
    merge = _usable_merge(spark, target, name, runs)
    later = {a: seq for a, seq in runs.items() if merge is None or seq > merge["seq"]}
    parts = []
    if later:
        rows = changes_of(spark, target, name, later)
        new = [c for c in rows.columns if c not in (key, "seq") and not c.startswith("old_")]
        parts.append(rows.select(key, "seq", F.struct(*new).alias("new")))
    if merge is not None:
        merged = spark.read.parquet(f"{target}/state/{name}/merged/{merge['version']}")
        parts.append(merged.select(key, F.lit(merge["seq"]).alias("seq"), "new"))
    if len(parts) == 1 and merge is not None:
        return parts[0].drop("seq")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(key).agg(F.max_by("new", "seq").alias("new"))


def table_after(table: DataFrame, target: str, name: str, runs: Runs) -> DataFrame:
    """``table`` as it stands after ``runs``: changed columns of changed rows, all else as given."""
    if not runs:
        return table
    key = KEYS[name]
    changes = net_changes(table.sparkSession, target, name, runs)
    columns = changes.schema["new"].dataType.names
    return table.join(changes, key, "left").select(*[
        F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c) for c in table.columns])


def merge_changes(spark: SparkSession, target: str, name: str, runs: Runs) -> None:
    """Sum up the changes of ``runs``, all that are logged, for later readers."""
    held = _usable_merge(spark, target, name, runs)
    if not runs or held is not None and len(held["attempts"]) == len(runs):
        return
    version = uuid.uuid4().hex
    net_changes(spark, target, name, runs).write.parquet(f"{target}/state/{name}/merged/{version}")
    # Only this row, written last, makes readers see the merge.
    spark.createDataFrame([(version, max(runs.values()), list(runs))],
                          "version string, seq long, attempts array<string>") \
        .coalesce(1).write.mode("append").parquet(f"{target}/state/{name}/merges")
