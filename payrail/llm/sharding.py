"""Shards of bounded size by extendible hashing.

A shard is a prefix of hash bits. It splits on the next bit only while it holds more than its
byte limit, so the directory is deep where there is much data and shallow elsewhere, and a
document moves only when its own shard splits. The first ``KEY_BITS`` bits come from the key:
rows with one key stay together until their shard must split, and then spread by the bits of
the whole row, however many they are.

The splits are found on sums of bytes per prefix, not on rows: a few bits at a time for all
shards that are still too large. Documents are written with all their columns, a folder for
each shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.storage import scratch_folder, table, written

SHARD_BYTES = 64 << 20
HASH_BITS = 63
KEY_BITS = 40
BITS_AT_ONCE = 6
FOLDER = "bits-"  # keeps Spark from reading a folder's bits as a number


def _hash_bits(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _prefix(bits: Column, of: int | Column, n: int | Column) -> Column:
    """The first ``n`` of ``of`` bits."""
    return F.call_function("shiftright", bits, (F.lit(of) - F.lit(n)).cast("int"))


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _directories(rows: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """The shards of ``rows`` (bytes, code), as (bits, directory) for each round of splits.

    A directory holds (cell, shard): all rows whose code begins with the ``bits`` of a cell
    belong to its shard. Later rounds only hold cells that no earlier one has placed.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    first, depth = 0, min(HASH_BITS, (total // limit).bit_length() + BITS_AT_ONCE)
    found: list[tuple[int, DataFrame]] = []
    pending = rows.select("bytes", "code")
    while True:
        pending = pending.withColumn("cell", _prefix(F.col("code"), HASH_BITS, depth))
        cells = (pending.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
                 .withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(depth))))
                 .withColumn("prefix", _prefix(F.col("cell"), depth, F.col("depth"))))
        fitting = (cells.groupBy("depth", "prefix")
                   .agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
                   .where((F.col("bytes") <= limit) | (F.col("n") == 1) |
                          (F.col("depth") == HASH_BITS)))
        widest = F.min(F.struct("depth", "prefix"))
        directory = written(
            cells.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"])
            .groupBy("cell").agg(widest.alias("at"))
            .select("cell", F.when(F.col("at.depth") == 0, "").otherwise(
                F.lpad(F.bin("at.prefix"), F.col("at.depth"), F.lit("0"))).alias("shard")),
            "shard-directory")
        found.append((depth, directory))
        pending = pending.join(directory, "cell", "left_anti")
        if depth == HASH_BITS or pending.isEmpty():
            return found
        first, depth = depth + 1, min(HASH_BITS, depth + BITS_AT_ONCE)


def write_shards(docs: DataFrame, folder: str, key: str = "doc_id", limit: int = SHARD_BYTES,
                 column: str = "shard") -> DataFrame:
    """Write every row of ``docs`` (``key``, text, ...) to its shard; returns the written rows.

    ``folder`` must not exist yet. Each shard is a folder in it, named by its bits, and no bits
    where everything fits into one. The texts of a shard take at most ``limit`` bytes, unless it
    is one larger document. The result has the columns of ``docs`` and then the shard's folder,
    as ``column``, with underscores before the name while ``docs`` has a column of that name.
    Null texts take no bytes; null keys hash alike and spread like any other large key.
    """
    taken = {name.lower() for name in docs.columns}
    while column.lower() in taken:
        column = f"_{column}"
    low = HASH_BITS - KEY_BITS
    # The row's number tells repeated rows apart; writing the rows keeps it as it is.
    rest = F.shiftright(_hash_bits(key, "text", F.monotonically_increasing_id()), KEY_BITS)
    high = F.shiftleft(F.shiftright(_hash_bits(key), low), low)
    rows = written(docs.select(F.struct("*").alias("doc"), _text_bytes().alias("bytes"),
                               high.bitwiseOR(rest).alias("code")), "unsharded")
    placed, shard = rows.drop("bytes"), F.lit(None).cast("string")
    for n, (depth, directory) in enumerate(_directories(rows, limit)):
        directory = directory.toDF(f"cell{n}", f"shard{n}")
        placed = placed.join(directory, _prefix(F.col("code"), HASH_BITS, depth)
                             == F.col(f"cell{n}"), "left")
        shard = F.coalesce(shard, f"shard{n}")
    result = placed.select("doc.*", F.concat(F.lit(FOLDER), shard).alias(column))
    # Rows of a shard meet in few tasks, so that it has few files; no task gets too many.
    result.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(folder)
    return docs.sparkSession.read.schema(result.schema).parquet(folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` written in shards of 64 MiB of text: each one's size, shard and depth."""
    shards = write_shards(table(spark, root, "documents"), scratch_folder(spark, "shards"))
    bits = F.substring(shards.columns[-1], len(FOLDER) + 1, HASH_BITS)
    return shards.select("doc_id", _text_bytes().alias("bytes"), bits.alias("shard"),
                         F.length(bits).alias("depth"))
