"""Benchmark passages in training documents, found by winnowed fingerprints.

Texts are compared as words with A-Z lower-cased. An item's windows are its runs of ``SPAN``
words; an item with fewer words is one window. Every document word inside an occurrence of a
window is hit.

Of the hashes of all runs of ``GRAM`` words, winnowing keeps the smallest of each ``SPAN -
GRAM + 1`` neighbours, about a third. Two texts that share ``SPAN`` words share that
neighbourhood and so its smallest hash: the fingerprints miss no shared span. Documents that
share a fingerprint with an item are read again, and their hits extended to all windows.
Items shorter than ``SPAN`` words are looked up whole, by each length that occurs.

All of it is DataFrame expressions. The optimizer broadcasts the benchmark's fingerprints, or
the ids of suspects, where their size allows it, and else shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.storage import checkpointed, table, written
from payrail.llm.windows import lower_ascii, run_minima, runs, word_hashes

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 10
GRAM = 6


def _words(text: str) -> Column:
    return word_hashes(lower_ascii(F.col(text)), SEPARATORS)


def _fingerprints() -> Column:
    """The smallest of each neighbourhood of hashes in the column ``grams``."""
    return run_minima("grams", SPAN - GRAM + 1)


def _windows(n: int) -> Column:
    """(run, start, end) of each run of ``n`` words."""
    return F.transform(runs("words", n), lambda run, i: F.struct(
        run.alias("run"), i.alias("start"), (i + n).alias("end")))


def _covered(spans: Column) -> Column:
    """Number of words in the union of sorted (start, end) spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda done, x: F.struct(
        (done["n"] + F.greatest(x["end"] - F.greatest(x["start"], done["end"]), F.lit(0)))
        .alias("n"), F.greatest(x["end"], done["end"]).alias("end")), lambda done: done["n"])


def _hits(texts: DataFrame, items: DataFrame, short: list[int]) -> DataFrame:
    """Spans and items found in each text; ``texts`` has (text_hash, words)."""
    none = F.array().cast("array<struct<run:bigint,start:int,end:int>>")
    held = F.concat(F.when(F.size("words") >= SPAN, _windows(SPAN)).otherwise(none),
                    *[F.when(F.size("words") == n, _windows(n)).otherwise(none) for n in short])
    wanted = (items.select("item_id", F.explode(held).alias("x"))
              .select("item_id", "x.run", (F.col("x.end") - F.col("x.start")).alias("n")).distinct())
    there = (texts.select("text_hash", F.explode(F.concat(
        *[_windows(n) for n in [*short, SPAN]])).alias("x"))
        .select("text_hash", "x.*", (F.col("x.end") - F.col("x.start")).alias("n")))
    return (there.join(wanted, ["run", "n"]).groupBy("text_hash")
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
                 F.sort_array(F.collect_set("item_id")).alias("items")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hits of the items of ``benchmark`` (item_id, text) in each row of ``docs`` (doc_id, text).

    Returns doc_id, text_hash, n_words, n_hit (words hit), items (ids, as text and sorted, of
    the items with a window there), spans (start and end word of each window found) and
    contaminated. Null and empty texts have no words and no hits. Each row has its own result,
    also where rows repeat; an item that repeats counts once. Equal texts are examined once.
    """
    items = checkpointed(benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                                          _words("text").alias("words")).where("size(words) > 0"))
    # At most nine lengths, whatever the benchmark's size.
    short = sorted(row.n for row in items.select(F.size("words").alias("n"))
                   .where(F.col("n") < SPAN).distinct().collect())
    prints = items.withColumn("grams", runs("words", GRAM)).select(_fingerprints().alias("prints"))
    for n in short:
        prints = prints.union(items.where(F.size("words") == n).select(runs("words", n)))
    prints = prints.select(F.explode("prints").alias("print")).distinct()

    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text")
                        .alias("words")).withColumn("grams", runs("words", GRAM)))
    scanned = rows.select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.posexplode_outer(F.array_distinct(F.concat(
            _fingerprints(), *[runs("words", n) for n in short]))).alias("at", "print"))
    # Equal rows fall together here; each has one first fingerprint (or the null of none).
    documents = written(
        scanned.join(prints.withColumn("shared", F.lit(True)), "print", "left")
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(F.count(F.when(F.coalesce("at", F.lit(0)) == 0, 1)).alias("rows"),
             F.coalesce(F.max("shared"), F.lit(False)).alias("suspect")), "fingerprints")
    suspects = written(documents.where("suspect").select("text_hash").distinct(), "suspects")
    texts = (docs.select(F.xxhash64("text").alias("text_hash"), "text").join(suspects, "text_hash")
             .groupBy("text_hash").agg(F.first("text").alias("text"))
             .select("text_hash", _words("text").alias("words")))
    return (documents.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .join(_hits(texts, items, short), "text_hash", "left")
            .select("doc_id", "text_hash", "n_words",
                    F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans",
                    F.col("spans").isNotNull().alias("contaminated")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of ``benchmark``, and the items they are of."""
    found = find_benchmark_passages(table(spark, root, "documents"),
                                    table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def without_contaminated(docs: DataFrame, benchmark: DataFrame,
                         least_words: int = 1) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of a benchmark item.

    Items of fewer than ``least_words`` words are left aside: common phrases condemn no document.
    """
    items = benchmark.where(F.size(_words("text")) >= least_words)
    found = (find_benchmark_passages(docs, items).where("contaminated")
             .select(F.col("text_hash").alias("_found")).distinct())
    return docs.join(found, F.xxhash64(docs["text"]) == found["_found"], "left_anti")
