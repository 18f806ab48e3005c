"""Near-duplicate documents: MinHash banding with sequential Bayesian verification.

Documents link when the Jaccard similarity of their sets of distinct five-word shingles
reaches a threshold, and each connected group of linked documents is one component. Steps:

1. One pass over the texts keeps each document's set size, a hash of its set, and a MinHash
   signature. Documents with equal sets form a class with one representative.
2. Representatives that agree on a whole band of their signature meet in a bucket. There the
   signatures are compared batch by batch; a pair is dropped as soon as the posterior
   probability that it reaches the threshold falls under ``MISS``.
3. Texts of the pairs that survive are brought together by group, and links are confirmed on
   the full shingle sets. Two documents similar to the threshold share no band with
   probability 5e-5 at most; lower thresholds take more bands for it.

Inside a bucket or group a search walks from document to document and looks only at those not
reached yet, so a group of n copies costs about n comparisons and gives n - 1 links, not all
pairs. A bucket or group over ``BLOCK`` documents (or ``BLOCK_SHINGLES`` shingles) is cut into
parts, and each pair of parts is searched on its own, so that no task holds a whole group and
no link between two parts is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.components import connected_components
from payrail.llm.shingles import MinHash, shingle_set
from payrail.llm.storage import checkpointed, table

BANDS, ROWS = 21, 6
UNMET = 5e-5
BATCH = 42
MISS = 1e-3
BLOCK = 1_024
BLOCK_SHINGLES = 1_500_000


def bands_for(percent: int) -> int:
    """Bands with which a pair at the threshold shares none with probability ``UNMET`` at most."""
    bands = BANDS
    while (1 - (percent / 100) ** ROWS) ** bands > UNMET:
        bands += 1
    return bands


def least_agreements(percent: int, hashes: int = BANDS * ROWS, batch: int = BATCH,
                     miss: float = MISS) -> list[tuple[int, int]]:
    """(hashes compared, agreements needed to go on) after each batch.

    With a uniform prior the similarity after m agreements of n has a Beta(m+1, n-m+1)
    posterior. One-byte codes also agree by chance, once in 256.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    reached = grid >= percent / 100 + (1 - percent / 100) / 256
    limits = []
    for n in range(batch, hashes + 1, batch):
        for m in range(n + 1):
            logs = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(logs - logs.max())
            if density[reached].sum() >= miss * density.sum():
                break
        limits.append((n, m))
    return limits


def _likely(one: np.ndarray, others: np.ndarray, limits: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the signatures that may still be similar to ``one`` after all batches."""
    left = np.arange(len(others))
    agreed = np.zeros(len(others), np.int64)
    done = 0
    for n, least in limits:
        agreed = agreed + (others[left, done:n] == one[done:n]).sum(axis=1)
        keep = agreed >= least
        left, agreed, done = left[keep], agreed[keep], n
    return left


def _walk(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what ``linked(i, candidates)`` connects, each item reached once."""
    left = np.arange(n)
    while len(left) > 1:
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            found = linked(one, left)
            if len(found):
                yield from ((one, int(x)) for x in left[found])
                waiting.extend(left[found].tolist())
                left = np.delete(left, found)


def _sketches(docs: DataFrame, percent: int) -> DataFrame:
    hasher = MinHash(bands_for(percent), ROWS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, codes, bands = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                if not len(shingles):
                    sets.append(0)
                    codes.append(None)
                    bands.append(None)
                    continue
                signature = hasher.signature(shingles)
                sets.append(int(np.add.reduce(shingles * (shingles >> np.uint64(7) | np.uint64(1)))
                                .view(np.int64)))
                codes.append(hasher.codes(signature).tobytes())
                bands.append(hasher.band_keys(signature))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(codes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "codes", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, codes binary, bands array<long>")


def _in_blocks(members: DataFrame) -> DataFrame:
    """One row for each member and pair of parts (``lo``, ``hi``) of its group to search.

    ``members`` has an ``id`` and the number of ``parts`` that its group is cut into.
    """
    return (members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
            .drop("parts", "own", "other"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The ids and the other field of each collected group."""
    for batch in batches:
        for members in batch.column("members"):
            fields = members.values.flatten()
            yield fields[0].to_numpy(), fields[1]


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                      names=["a", "b"])


def _likely_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between representatives that share a band and survive the posterior bounds."""
    limits = least_agreements(percent, bands_for(percent) * ROWS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple[int, int]] = []
        for ids, codes in _groups(batches):
            rows = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(ids), -1)
            pairs.extend((int(ids[i]), int(ids[j])) for i, j in _walk(
                len(ids), lambda one, left: _likely(rows[one], rows[left], limits)))
            if len(pairs) > 50_000:
                yield _edges(pairs)
                pairs = []
        yield _edges(pairs)

    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = buckets.join(
        sizes.select("bucket", F.ceil(F.col("n") / BLOCK).alias("parts")), "bucket")
    return (_in_blocks(shared).join(classes.select("id", "codes"), "id")
            .groupBy("bucket", "lo", "hi")
            .agg(F.collect_list(F.struct("id", "codes")).alias("members"))
            .where(F.size("members") > 1).select("members")
            .mapInArrow(compare, "a long, b long"))


def _confirmed_links(texts: DataFrame, percent: int) -> DataFrame:
    """Links on full shingle sets; ``texts`` has (group, lo, hi, id, text)."""
    limits = least_agreements(percent, bands_for(percent) * ROWS)
    hasher = MinHash(bands_for(percent), ROWS)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _groups(batches):
            sets = [shingle_set(text.as_py()) for text in texts]
            codes = np.stack([hasher.codes(hasher.signature(x)) for x in sets])

            def linked(one: int, left: np.ndarray) -> np.ndarray:
                found = []
                for k in _likely(codes[one], codes[left], limits):
                    a, b = sets[one], sets[left[k]]
                    small, large = (a, b) if len(a) <= len(b) else (b, a)
                    if 100 * len(small) < percent * len(large):
                        continue
                    at = np.searchsorted(large, small)
                    at[at == len(large)] = 0
                    both = int((large[at] == small).sum())
                    if 100 * both >= percent * (len(a) + len(b) - both):
                        found.append(k)
                return np.array(found, np.int64)

            yield _edges([(int(ids[i]), int(ids[j])) for i, j in _walk(len(ids), linked)])

    return (texts.groupBy("group", "lo", "hi")
            .agg(F.collect_list(F.struct("id", "text")).alias("members"))
            .where(F.size("members") > 1).select("members")
            .mapInArrow(confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at least ``percent`` similarity
    reach; ``kept`` marks that document. Texts without words (null, empty, white space) link
    with nothing and are kept. A row without ``doc_id`` takes part in no link and is kept,
    with a null component. Other columns of ``docs`` are ignored.
    """
    sketches = checkpointed(_sketches(docs, percent))
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = full.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("id"))
    classes = checkpointed(
        full.join(firsts, ["set_hash", "n_shingles"]).where("doc_id = id")
        .select("id", "n_shingles", "codes", "bands").dropDuplicates(["id"]))
    likely = connected_components(_likely_links(classes, percent))
    groups = likely.select("node", "root").union(
        likely.select(F.col("root").alias("node"), "root").distinct())
    members = checkpointed(
        groups.join(classes.select(F.col("id").alias("node"), "n_shingles"), "node")
        .select(F.col("node").alias("id"), F.col("root").alias("group"), "n_shingles"))
    sizes = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("id"), "text")
             .join(_in_blocks(members.join(sizes, "group")), "id"))
    roots = connected_components(_confirmed_links(texts, percent))
    labels = (firsts.join(roots, firsts["id"] == roots["node"], "left")
              .select("set_hash", "n_shingles", F.coalesce("root", "id").alias("label")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_hash")
            .join(labels, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(table(spark, root, "documents"))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each component; its other columns stay as they are.

    Rows that share a doc_id are parts of one document. It goes only if every part is a copy of
    other documents, and of parts with equal texts one stays.
    """
    dropped = (near_duplicates(docs, percent).groupBy("doc_id").agg(F.max("kept").alias("kept"))
               .where("not kept").select("doc_id"))
    # Dealt out by doc_id, texts are moved once for both the comparison and the join.
    named = (docs.where("doc_id is not null").repartition("doc_id")
             .dropDuplicates(["doc_id", "text"]))
    return named.join(dropped, "doc_id", "left_anti").select(docs.columns).unionByName(
        docs.where("doc_id is null"))
