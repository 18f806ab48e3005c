r"""Byte-level BPE with a local rank file: whole texts to token ids, and ids to raw bytes.

The tiktoken library splits a text into words by a pattern and merges each word's bytes by rank.
Its pattern search needs stack for each blank of a run, and fails in very long ones. So a long
text is cut first, where a word begins whatever stands around it: before each run of blanks, and
before the last blank of a run, which may belong to the next word. The ids are those of the whole
text.

Token ids are decoded to bytes, not to text, as a token may hold a part of a character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.encoding import default_tokenizer
from payrail.llm.storage import table

# The pattern that the rank files were made with.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# What \s means in that pattern; Python's \s has four more characters.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
NOT_BLANK = BLANK.replace("[", "[^")

CUT_FROM = 50_000  # characters
LONG_RUN = re.compile(rf"{BLANK}{{1000,}}(?:\Z|(?={BLANK}))")
WORD_END = re.compile(f"(?<={NOT_BLANK})(?={BLANK})")
IDS_AT_ONCE = 100_000


def blocks(text: str) -> Iterator[tuple[str, bool]]:
    """The text in parts that can be encoded one by one, and whether a part is one run of blanks."""
    if len(text) <= CUT_FROM:
        yield text, False
        return
    at = 0
    for run in [*LONG_RUN.finditer(text), None]:
        stop = run.start() if run else len(text)
        while at < stop:
            cut = WORD_END.search(text, at + CUT_FROM, stop)
            end = cut.start() if cut else stop
            yield text[at:end], False
            at = end
        if run:
            yield run.group(), True
            at = run.end()


class BytePairs:
    """Encodes and decodes by one rank file. ``markers`` are tokens of their own, and get the ids
    after the highest rank."""

    def __init__(self, ranks: bytes, markers: tuple[str, ...] = ()) -> None:
        merges = {base64.b64decode(word): int(rank)
                  for word, rank in map(bytes.split, ranks.splitlines())}
        self.markers = {x: n for n, x in enumerate(markers, max(merges.values()) + 1)}
        self.words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=merges,
                                       special_tokens=self.markers)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=merges,
                                        special_tokens={})
        self.lengths = np.zeros(max(merges.values()) + 1 + len(markers), np.int64)
        for word, n in [*merges.items(), *((x.encode(), n) for x, n in self.markers.items())]:
            self.lengths[n] = len(word)

    def encode(self, text: str) -> np.ndarray:
        found = [self.blanks.encode_to_numpy(part, disallowed_special=()) if blank else
                 self.words.encode_to_numpy(part, allowed_special="all") for part, blank in
                 blocks(text)]
        return found[0] if len(found) == 1 else np.concatenate(found)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.words.decode_bytes(ids[at:at + IDS_AT_ONCE].tolist())
                        for at in range(0, len(ids), IDS_AT_ONCE))


@lru_cache(maxsize=4)
def byte_pairs(ranks: bytes, markers: tuple[str, ...] = ()) -> BytePairs:
    """One encoder for each rank file and Python worker."""
    return BytePairs(ranks, markers)


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    """A column of id arrays, without a Python object for each id."""
    ends = np.cumsum([0, *map(len, ids)])
    values = np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) for each row of ``docs`` (doc_id, text), in no order.

    A null or empty text has no ids. Control strings have no meaning: they are ordinary text.
    Repeated rows are encoded each, and a null doc_id stays null.
    """
    ranks = Path(ranks_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_one = byte_pairs(ranks).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [encode_one(text.as_py() or "") for text in rows.column("text")]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), id_lists(ids)],
                                                 names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for; a null list has none.

    An id that the rank file lacks is an error.
    """
    ranks = Path(ranks_path).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_one = byte_pairs(ranks).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found = [decode_one(x.values.to_numpy()) if x.is_valid else b""
                         for x in rows.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("ids"), pa.array(found, pa.binary())],
                    names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids array<int>, decoded binary")


def document_encodings(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Checksums of each document's token ids, and of the bytes decoded from them.

    The rank file is ``byte_bpe_multi_50k.tiktoken`` of the folder in TOKENIZER_DIR unless a path
    is given.
    """
    path = ranks_path or default_tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(table(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
