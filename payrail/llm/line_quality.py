"""Quality rules on lines that many documents of one source repeat.

Every line is normalised (lower case, digits as 0, single blanks) and hashed. Where more than
``MOST_DOCUMENTS`` documents of a source hold a line, it is boilerplate: it is removed from
the text, and a document that loses more than ``MOST_REMOVED`` percent of its characters is
depleted and rejected. Base rules reject texts that are very short or repeat themselves.

Copies of a document also share their lines, but are a matter for deduplication. So near copies
count as one holder of a line. Each document keeps a sketch, the smallest hashes of its five-word
windows. Several independent minima of the sketch lead it to the first documents that it may be a
copy of, and the two sketches then tell how similar they are. Pages that are mostly boilerplate
share many windows too, but stay under the similarity of copies, and count one by one.

All of it is DataFrame expressions. Lines are counted by source and line after a partial count
in each task, so that a source with a third of all rows is spread over its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.storage import checkpointed, table
from payrail.llm.windows import runs

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5
MOST_DOCUMENTS = 20
LEAST_LINE = 20
MOST_REMOVED = 80
SKETCH = 256
MINIMA = 8
# Percent of similarity from which documents are copies: as it is where sketches hold all windows,
# and less two standard errors where they are a sample.
COPIES, SAMPLED_COPIES = 80, 75


def _line_hashes(text: Column) -> Column:
    """(hash, characters) of each normalised line of a text, in order."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[0-9]+", "0"),
                             r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.struct(
        F.xxhash64(F.trim(line)).alias("line"), F.length(line).cast("long").alias("chars")))


def _measures(docs: DataFrame) -> DataFrame:
    """Base measures, line hashes and the sketch of each row, in one pass over the texts."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        F.col("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), text.alias("text"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = words.select(
        "doc_id", "source", _line_hashes(F.col("text")).alias("hashes"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("words"))
    windows = hashed.withColumn("windows", runs("words", WINDOW))
    ordered = windows.withColumn("ordered", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    repeated = ordered.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda one, k: (
            (one["x"] == F.get("ordered", k - 1)["x"]) |
            (one["x"] == F.get("ordered", k + 1)["x"])).eqNullSafe(True)),
        lambda one: one["i"])))
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda one, following: F.least(
            F.coalesce(following - one, F.lit(WINDOW)), F.lit(WINDOW)).cast("long")),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return repeated.select(
        "doc_id", "source", "hashes", "word_chars", "n_symbols", "n_dup_lines",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        # The upper half of each hash is enough to tell windows apart, and keeps their order.
        F.transform(
            F.when(F.size("windows") == 0, F.array(F.xxhash64("words"))).otherwise(F.slice(
                F.sort_array(F.array_distinct("windows")), 1, SKETCH)),
            lambda x: F.shiftright(x, 32).cast("int")).alias("sketch")).withColumn(
        "minima", F.array(*[F.array_min(F.transform("sketch", lambda x: F.xxhash64(x, F.lit(k))))
                            for k in range(MINIMA)]))


def _similar(one: str, other: str) -> Column:
    """Whether two sketches are those of near copies."""
    whole = F.greatest(F.size(one), F.size(other)) < SKETCH
    union = F.slice(F.sort_array(F.array_union(one, other)), F.lit(1),
                    F.when(whole, 2 * SKETCH).otherwise(SKETCH))
    shared = F.size(F.array_intersect(F.array_intersect(one, other), union))
    return 100 * shared >= F.when(whole, COPIES).otherwise(SAMPLED_COPIES) * F.size(union)


def _originals(measures: DataFrame, holders: DataFrame) -> DataFrame:
    """(source, id, original) of each of ``holders`` (source, id) that is a near copy of another."""
    marks = (measures.select("source", "id", "minima").join(holders, ["source", "id"])
             .select("source", "id", F.posexplode("minima").alias("k", "mark")))
    firsts = marks.groupBy("source", "k", "mark").agg(F.min("id").alias("original"))
    pairs = checkpointed(marks.join(firsts, ["source", "k", "mark"]).where("original < id")
                         .select("source", "id", "original").distinct())
    paired = pairs.select("source", "id").union(pairs.select("source", "original")).distinct()
    sketches = checkpointed(
        measures.select("source", "id", "sketch").join(paired, ["source", "id"])
        .groupBy("source", "id").agg(F.min("sketch").alias("sketch")))
    originals = sketches.select("source", F.col("id").alias("original"),
                                F.col("sketch").alias("original_sketch"))
    return (pairs.join(sketches, ["source", "id"]).join(originals, ["source", "original"])
            .where(_similar("sketch", "original_sketch"))
            .groupBy("source", "id").agg(F.min("original").alias("original")))


def _frequent_lines(measures: DataFrame, most: int, least_line: int) -> DataFrame:
    """(id, line, chars) of the boilerplate lines that each document holds.

    Most lines are rare, so those that occur too seldom in all are dropped first. Only the others
    are summed up by document, to count how many documents hold them.
    """
    occurrences = (measures.select("id", "source", F.explode("hashes").alias("one"))
                   .select("id", "source", "one.line", "one.chars")
                   .where(F.col("chars") >= least_line))
    common = occurrences.groupBy("source", "line").agg(F.count("*").alias("n")).where(
        F.col("n") > most)
    # Dealt out anew, or all documents with one very common line would be summed up in one task.
    lines = (occurrences.join(common.drop("n"), ["source", "line"])
             .repartition("id", "source", "line")
             .groupBy("id", "source", "line").agg(F.sum("chars").alias("chars")))
    # Counting chars, which are never null, lets both uses of the lines share one shuffle.
    counts = lines.groupBy("source", "line").agg(F.count("chars").alias("n")).where(
        F.col("n") > most)
    held = checkpointed(lines.join(counts.drop("n"), ["source", "line"]))
    originals = _originals(measures, held.select("source", "id").distinct())
    different = (held.join(originals, ["source", "id"], "left")
                 .select("source", "line", F.coalesce("original", "id").alias("original")).distinct()
                 .groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") > most))
    return held.join(different.drop("n"), ["source", "line"])


def judge_documents(docs: DataFrame, most: int = MOST_DOCUMENTS, least_line: int = LEAST_LINE,
                    most_removed: int = MOST_REMOVED) -> DataFrame:
    """Measures and verdict of each row of ``docs`` (doc_id, source, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    removed_lines (hashes of the boilerplate lines), removed_chars and kept. A null text has no
    words and fails; a null source counts as an empty one. Rows that share a doc_id count as
    one document for line counts, and rows without one likewise.
    """
    measures = checkpointed(_measures(docs.select("doc_id", "source", "text")).withColumn(
        "id", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    removed = "removed_chars"
    lines = (_frequent_lines(measures, most, least_line)
             .groupBy("id")
             .agg(F.collect_set("line").alias("removed_lines"), F.sum("chars").alias(removed)))
    # Characters of all lines, for the share that boilerplate takes.
    total = F.aggregate("hashes", F.lit(0).cast("long"), lambda t, x: t + x["chars"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = (measures.withColumn("total", total).drop("hashes", "sketch", "minima", "source")
              .join(lines, "id", "left"))
    depleted = 100 * F.coalesce(removed, F.lit(0)) > most_removed * F.col("total")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "removed_lines",
        F.coalesce(removed, F.lit(0)).alias(removed), (~failed & ~depleted).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of the ``documents`` table."""
    return judge_documents(table(spark, root, "documents")).drop("removed_lines")


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and boilerplate lines; its columns stay.

    ``n_chars``, where there is one, is the length of the new text. Rows that share a doc_id
    stay only if each of them is kept.
    """
    verdicts = (judge_documents(docs).groupBy("doc_id")
                .agg(F.min("kept").alias("kept"), F.first("removed_lines").alias("removed"))
                .where("kept").withColumnRenamed("doc_id", "id"))
    # As one column, the document's own columns can't clash with the ones made here.
    rows = docs.select(F.struct("*").alias("doc")).join(
        verdicts, F.col("doc.doc_id").eqNullSafe(F.col("id")))
    lines = F.arrays_zip(F.split("doc.text", "\n").alias("raw"),
                         _line_hashes(F.col("doc.text")).alias("h"))
    text = F.when(F.size("removed") > 0, F.array_join(F.transform(
        F.filter(lines, lambda x: ~F.array_contains("removed", x["h"]["line"])),
        lambda x: x["raw"]), "\n")).otherwise(F.col("doc.text"))
    shorter = rows.withColumn("text", text)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return shorter.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
