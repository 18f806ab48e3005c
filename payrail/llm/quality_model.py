"""Text quality by an additive model whose parts can be read: lookup tables per measure and pair.

Each text gives a dozen measures. Each measure is cut into bins, and the model holds a table with
one number for each bin, and for the pairs of measures that interact most, one for each pair of
coarser bins. A score is the logistic of the sum of a text's entries. The tables are learned by
cyclic boosting: measures take turns, and each turn adds a small step from a tree of up to four
leaves on that measure alone; pairs then do the same on what is left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.storage import bounded_sample, checkpointed, table

MEASURES = ["log_words", "word_length", "distinct_words", "distinct_lines", "words_per_line",
            "top_word", "signs", "digits", "capitals", "sentence_ends", "short_words", "accents"]
SIGNS = re.compile(r"[#*$%&|<>{}\[\]\\^~=_@]")
ENDS = re.compile(r"[.!?](?=\s|$)")
DIGITS = re.compile(r"[0-9]")
CAPITALS = re.compile(r"[A-Z]")

SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 6, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.1
LEAST_LEAF = 20
ACCEPTED = 0.7


def measure(text: str | None) -> list[float]:
    """The measures of a whole text; one without words has zeros."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    lines, n, chars = text.split("\n"), len(words), len(text)
    kinds = Counter(words)
    plain = sum(map(len, words))
    return [float(np.log1p(n)), plain / n, len(kinds) / n, len(set(lines)) / len(lines),
            n / len(lines), max(kinds.values()) / n, len(SIGNS.findall(text)) / n, len(DIGITS.findall(text)) / n,
            len(CAPITALS.findall(text)) / n, len(ENDS.findall(text)) / n,
            sum(len(x) <= 3 for x in words) / n, len(text.encode("utf-8", "replace")) / chars - 1]


@dataclass
class AdditiveModel:
    """Bin edges of each measure, a table for each, and a table for each chosen pair."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    base: float = 0.0
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right")
                         for edges, column in zip(self.edges, x.T)])

    def coarse(self, bins: np.ndarray) -> np.ndarray:
        """Bins for pairs: neighbouring ones joined."""
        sizes = np.array([len(x) for x in self.tables])[:, None]
        return bins * PAIR_BINS // sizes

    def scores(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = self.base + sum(values[b] for values, b in zip(self.tables, bins))
        coarse = self.coarse(bins)
        for (i, j), values in self.pairs.items():
            total = total + values[coarse[i] * PAIR_BINS + coarse[j]]
        return 1 / (1 + np.exp(-total))


def _step(bins: np.ndarray, n: int, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What a tree of up to four leaves adds in each of ``n`` ordered bins."""
    sums, weights, rows = (np.bincount(bins, x, n) for x in (slope, weight, np.ones(len(bins))))

    def split(lo: int, hi: int) -> int | None:
        """The best place to cut bins lo..hi, if both sides have rows enough."""
        left = [np.cumsum(x[lo:hi])[:-1] for x in (sums, weights, rows)]
        right = [x[lo:hi].sum() - y for x, y in zip((sums, weights, rows), left)]
        fits = (left[2] >= LEAST_LEAF) & (right[2] >= LEAST_LEAF)
        if not fits.any():
            return None
        gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
        return lo + 1 + int(np.where(fits, gain, -1).argmax())

    leaves = [(0, n)]
    for _ in range(2):
        cuts = [split(lo, hi) for lo, hi in leaves]
        leaves = [part for (lo, hi), at in zip(leaves, cuts)
                  for part in ([(lo, hi)] if at is None else [(lo, at), (at, hi)])]
    added = np.zeros(n)
    for lo, hi in leaves:
        added[lo:hi] = sums[lo:hi].sum() / (weights[lo:hi].sum() + 1)
    return RATE * added


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn from measures and 0/1 labels. With one label only, every score is its share."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x)
             else np.empty(0) for column in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges],
                          float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    bins = model.bins(x)
    total = np.full(len(y), model.base)

    def boost(values: np.ndarray, where: np.ndarray) -> None:
        guess = 1 / (1 + np.exp(-total))
        added = _step(where, len(values), y - guess, guess * (1 - guess))
        values += added
        total[:] += added[where]

    for _ in range(ROUNDS):
        for values, where in zip(model.tables, bins):
            boost(values, where)

    coarse = model.coarse(bins)
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(bins)), 2)}
    left = y - 1 / (1 + np.exp(-total))

    def gain(where: np.ndarray) -> float:
        return float((np.bincount(where, left) ** 2 / (np.bincount(where) + LEAST_LEAF)).sum())

    for pair in sorted(cells, key=lambda p: -gain(cells[p]))[:PAIRS]:
        model.pairs[pair] = np.zeros(PAIR_BINS ** 2)
    for _ in range(PAIR_ROUNDS):
        for pair, values in model.pairs.items():
            boost(values, cells[pair])
    return model


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, measures) for each row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [measure(x.as_py()) for x in batch.column("text")], pa.list_(pa.float64()))],
                names=["doc_id", "measures"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, measures array<double>")


def held_out() -> Column:
    """Rows kept from learning: a quarter, by a checksum of the id. A null id is never one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs`` (doc_id, text).

    The model learns from up to ``sample`` rows of ``labels`` (doc_id, quality) that aren't held
    out, chosen by a hash of their id; null labels are left out. Only the text's measures enter
    a score. Empty and null texts are scored like any other; without labels all scores are 0.5.
    """
    rows = checkpointed(measured(docs))
    known = bounded_sample(
        labels.where("quality is not null and doc_id is not null").where(~held_out())
        .select("doc_id", "quality").distinct(), sample)
    learned = rows.join(known, "doc_id").select("measures", "quality").toPandas()
    x = np.array(learned["measures"].tolist(), float).reshape(-1, len(MEASURES))
    model = fit(x, learned["quality"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("measures").flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(values), pa.float64())],
                names=["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from ``labels``."""
    return score_quality(table(spark, root, "documents"), table(spark, root, "labels"))
