"""Secrets in texts: three patterns, and a small character network for what they miss.

The patterns find assigned passwords and tokens, access key ids and long hexadecimal strings.
Every other run of 16 or more key-like characters with a digit in it is a candidate, and the
network judges it together with the characters around it. The network is a one-dimensional
convolution over character classes with separate maxima for the candidate and its context on
either side, in numpy. It slides over long candidates piece by piece, so that a key at the end of
a path counts like any other.

It learns from labelled findings: made-up keys of many shapes and their harmless look-alikes,
candidates of the documents themselves, and what the patterns find there. Its scores are calibrated
on held-out findings, and its threshold is the most precise that still finds ``RECALL`` of the
secrets among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.made_up_keys import HARMLESS, KEYS, examples
from payrail.llm.spans import Span, SpanIndex, by_rule, count_kind, find_spans, listed
from payrail.llm.storage import checkpointed, table

KINDS = ["assign", "access", "hex", "learned"]
LEARNED = 3
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
PART = re.compile(r"[A-Za-z0-9+_-]{16,}")
DIGIT = re.compile(r"[0-9]")

RECALL = 0.98
SAMPLE_DOCUMENTS = 20_000
SAMPLE_FINDINGS = 4_000
MADE_UP_FINDINGS = 4_000

BEFORE, INSIDE, AFTER = 24, 48, 24
REGIONS = [slice(0, BEFORE), slice(BEFORE, BEFORE + INSIDE),
           slice(BEFORE + INSIDE, BEFORE + INSIDE + AFTER)]
WIDTH, FILTERS = 4, 16
# Classes of characters: hexadecimal letters and digits apart from others, then signs.
CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
           "=:", "\"'`", "+/", "-_", ".", "@", " \t\n", "()[]{}<>", ",;!?"]
OTHER, NOTHING = len(CLASSES), len(CLASSES) + 1
_CODES = np.full(128, OTHER, np.int8)
for _number, _characters in enumerate(CLASSES):
    _CODES[[ord(x) for x in _characters]] = _number


def rule_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind."""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += [(0, *x.span(), True) for x in ASSIGN.finditer(text) if len(x[1]) >= 6]
    if "AKIA" in text:
        spans += [(1, *x.span(), True) for x in ACCESS.finditer(text) if len(x[0]) >= 20]
    if DIGIT.search(text) or HEX.search(text):
        spans += [(2, *x.span(), True) for x in HEX.finditer(text)]
    return sorted(spans, key=lambda x: (x[1], x[0]))


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of key-like characters with a digit among them."""
    if not DIGIT.search(text):
        return []
    return [x.span() for x in CANDIDATE.finditer(text) if DIGIT.search(x[0])]


def pieces(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Spans of up to ``INSIDE`` characters that cover a candidate, each half over the next.

    In a longer one, each long part between separators is a piece of its own as well, so that
    what stands around a key doesn't hide it.
    """
    last = max(start, end - INSIDE)
    spans = [(at, min(end, at + INSIDE)) for at in [*range(start, last, INSIDE // 2), last]]
    if last > start:
        spans += [(x.start(), min(x.end(), x.start() + INSIDE)) for x in PART.finditer(text, start, end)]
    return spans


def _classes(text: str, length: int) -> np.ndarray:
    codes = np.full(length, NOTHING, np.int8)
    raw = np.frombuffer(text.encode("ascii", "replace"), np.uint8)[:length]
    codes[:len(raw)] = _CODES[raw]
    return codes


def windows(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Character classes before each piece of a candidate (nearest first), inside and after it."""
    return np.array([np.concatenate([
        _classes(text[max(0, a - BEFORE):a][::-1], BEFORE),
        _classes(text[a:min(b, a + INSIDE)], INSIDE),
        _classes(text[b:b + AFTER], AFTER)]) for a, b in spans])


@dataclass
class CharacterNetwork:
    """Filters by position and class, the output's weights, and calibration."""

    filters: np.ndarray  # (regions, WIDTH, classes, FILTERS)
    bias: np.ndarray  # (regions, FILTERS)
    output: np.ndarray  # (regions * FILTERS + 1,)
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def _hidden(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest answer of each filter in each region, and where it was."""
        tops, places = [], []
        for region, columns in enumerate(REGIONS):
            part = x[:, columns]
            n = part.shape[1] - WIDTH + 1
            answers = sum(self.filters[region, k][part[:, k:k + n]] for k in range(WIDTH))
            place = answers.argmax(axis=1)
            top = np.take_along_axis(answers, place[:, None], 1)[:, 0] + self.bias[region]
            tops.append(np.maximum(top, 0))
            places.append(place)
        return np.concatenate([*tops, np.ones((len(x), 1))], axis=1), places

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._hidden(x)[0] @ self.output

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(x) + self.shift, -30, 30)))

    def learn(self, x: np.ndarray, y: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch."""
        hidden, places = self._hidden(x)
        error = (1 / (1 + np.exp(-np.clip(hidden @ self.output, -30, 30))) - y) / len(y)
        back = error[:, None] * self.output[:-1] * (hidden[:, :-1] > 0)
        self.output -= rate * (hidden.T @ error)
        for region, (place, columns) in enumerate(zip(places, REGIONS)):
            part = x[:, columns]
            slope = back[:, region * FILTERS:(region + 1) * FILTERS]
            self.bias[region] -= rate * slope.sum(axis=0)
            for k in range(WIDTH):
                np.subtract.at(self.filters[region, k], (np.take_along_axis(part, place + k, 1),
                                                         np.arange(FILTERS)), rate * slope)


def train(x: np.ndarray, y: np.ndarray, recall: float = RECALL, epochs: int = 40
          ) -> CharacterNetwork:
    """A calibrated network from labelled windows of both kinds.

    A random fourth of the findings is held out for calibration and for the threshold.
    """
    random, n = np.random.default_rng(0), len(REGIONS)
    network = CharacterNetwork(random.normal(0, 0.3, (n, WIDTH, NOTHING + 1, FILTERS)),
                               np.zeros((n, FILTERS)), random.normal(0, 0.3, n * FILTERS + 1))
    held = random.permutation(len(y)) % 4 == 3
    mine, labels = x[~held], y[~held].astype(float)
    for epoch in range(epochs):
        for part in np.array_split(random.permutation(len(mine)), max(1, len(mine) // 64)):
            network.learn(mine[part], labels[part], 0.5 / (1 + epoch / 10))
    logits, truth = network.logits(x[held]), y[held].astype(float)
    for _ in range(500):  # logistic calibration
        error = 1 / (1 + np.exp(-np.clip(network.scale * logits + network.shift, -30, 30))) - truth
        network.scale -= 0.05 * float((error * logits).mean())
        network.shift -= 0.05 * float(error.mean())
    scores = network.scores(x[held])
    secrets = np.sort(scores[truth == 1])
    highest = secrets[int((1 - recall) * len(secrets))]
    # Below it, as far as no harmless finding lies between, precision is the same.
    harmless = scores[(truth == 0) & (scores < highest)].max(initial=0)
    network.threshold = float(highest + harmless) / 2
    return network


def labelled_findings(docs: DataFrame, most: int = SAMPLE_FINDINGS) -> tuple[np.ndarray, np.ndarray]:
    """Windows of up to ``most`` candidates of ``docs``, and whether a pattern found them.

    Up to half are secrets, from all documents, so that rare ones are enough in a large table.
    Harmless ones come from about ``SAMPLE_DOCUMENTS`` documents with chosen hashes.
    """
    share = max(1, docs.count() // SAMPLE_DOCUMENTS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for text, chosen in zip(*(x.to_pylist() for x in batch.columns)):
                secret = rule_spans(text)
                if secret or chosen:
                    found = SpanIndex(secret)
                    spans = [(a, b, found.meet(a, b)) for x in candidates(text)
                             for a, b in pieces(text, *x)]
                    spans = [x for x in spans if x[2] or chosen]
                    rows += [x.tobytes() for x in windows(text, [x[:2] for x in spans])]
                    labels += [x[2] for x in spans]
            yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.binary()),
                                              "secret": pa.array(labels, pa.bool_())})

    found = checkpointed(
        docs.where("text is not null")
        .select("text", (F.pmod(F.xxhash64("text"), F.lit(share)) == 0).alias("chosen"))
        .mapInArrow(find, "x binary, secret boolean").distinct())
    numbers = {row.secret: row["count"] for row in found.groupBy("secret").count().collect()}
    order, sample = F.xxhash64("x"), []
    for secret, number in sorted(numbers.items()):
        # About twice as many are taken first: what tasks hand on doesn't grow with their number.
        some = F.pmod(order, F.lit(max(1, number // most))) == 0
        sample += (found.where(F.col("secret") == secret).where(some)
                   .orderBy(order, "x").limit(most // 2).collect())
    x = np.array([np.frombuffer(row.x, np.int8) for row in sample], np.int8).reshape(
        -1, REGIONS[-1].stop)
    return x, np.array([row.secret for row in sample], bool)


def secret_spans(texts: list[str], network: CharacterNetwork) -> list[list[Span]]:
    """Spans of each text, by start and then kind; the network judges all candidates at once."""
    spans = [rule_spans(x) for x in texts]
    found = [SpanIndex(x) for x in spans]
    open_ = [(k, a, b, piece) for k, text in enumerate(texts) for a, b in candidates(text)
             if not found[k].meet(a, b) for piece in pieces(text, a, b)]
    secrets = set()
    for at in range(0, len(open_), 2_000):
        part = open_[at:at + 2_000]
        scores = network.scores(np.concatenate([windows(texts[k], [x]) for k, _, _, x in part]))
        secrets.update(x[:3] for x, score in zip(part, scores) if score >= network.threshold)
    for k, a, b in secrets:
        spans[k].append((LEARNED, a, b, False))
    return [sorted(x, key=lambda x: (x[1], x[0])) for x in spans]


def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text), in code points, ends exclusive.

    Each span has its kind (a position in ``KINDS``) and whether a pattern found it. Null and
    empty texts have none.
    """
    return find_spans(docs, lambda: lambda texts: secret_spans(texts, network))


def made_up_findings(number: int = MADE_UP_FINDINGS, kinds: Sequence[str] = (*KEYS, *HARMLESS)
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Windows of made-up candidates, and whether they are keys."""
    rows, labels = [], []
    for text, start, end, is_key in examples(number, kinds):
        parts = pieces(text, start, end)
        rows.append(windows(text, parts))
        labels += [is_key] * len(parts)
    return np.concatenate(rows), np.array(labels, bool)


def learned_network(docs: DataFrame, kinds: Sequence[str] = (*KEYS, *HARMLESS)) -> CharacterNetwork:
    """The network that made-up findings and those of ``docs`` teach."""
    x, y = labelled_findings(docs)
    made, truth = made_up_findings(kinds=kinds)
    return train(np.concatenate([made, x]), np.concatenate([truth, y]))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    docs = table(spark, root, "documents")
    return find_secrets(docs, learned_network(docs)).select(
        "doc_id", *[count_kind(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:LEARNED])],
        F.sha2(listed(by_rule(), KINDS), 256).alias("base_sha256"),
        listed("spans", KINDS).alias("spans"))
