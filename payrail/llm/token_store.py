"""Token ids in binary files with fast access to single documents.

Documents are written in ascending order of doc_id, a file for each task. Each document is one
zstandard frame, compressed with a dictionary that all files share, so that short documents
compress well and are read without their neighbours. A file holds, in this order::

    b"TOKSTORE"                                  8 bytes
    the documents' frames                        one after the other
    index: offsets, id counts and doc_ids        three arrays of signed 64-bit integers
    the dictionary's SHA-256                     32 bytes
    documents, bytes per id, index position      three signed 64-bit integers

All integers are little-endian. A null doc_id is stored as the smallest 64-bit integer. The
dictionary lies beside the files, under its hash. A manifest, one row for each file, says which
files are valid: a task that runs twice writes two files, and only the one that it reported
counts.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.llm.encoding import default_tokenizer, encoder, tokenizer_definition
from payrail.llm.storage import bounded_sample, checkpointed, scratch_folder, table

MAGIC = b"TOKSTORE"
TAIL = "<32sqqq"
NO_ID = -(1 << 63)
END_ID = 1
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 4_000
DICTIONARY_BYTES = 64 * 1_024
MANIFEST = "part bigint, path string, documents bigint, tokens bigint"


# Names that Spark's file systems have for stores which Arrow knows by another.
ARROW_NAMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def arrow_uri(folder: str) -> str:
    """A folder that Spark knows by a path or URI, as the URI by which Arrow opens it.

    Arrow takes the credentials of object stores from the environment, not from Spark's settings.
    """
    for name, other in ARROW_NAMES.items():
        if folder.startswith(name):
            return other + folder.removeprefix(name).lstrip("/")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder."""
    return fs.FileSystem.from_uri(arrow_uri(folder))


def train_dictionary(docs: DataFrame, definition: str, width: int) -> bytes:
    """A zstandard dictionary from the id arrays of ``SAMPLE_DOCUMENTS`` documents.

    Of a longer document, ``SAMPLE_CHARACTERS`` characters from a place that its doc_id's hash
    picks are taken, so the sample's size is bounded. A sample that is too small to train on is
    the dictionary itself. It is empty only where no document has text.
    """
    beyond = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0))
    start = (F.pmod(F.xxhash64("doc_id"), beyond + 1) + 1).cast("int")
    excerpts = docs.where(F.length("text") > 0).select(
        "doc_id", F.col("text").substr(start, F.lit(SAMPLE_CHARACTERS)).alias("text"))
    sample = bounded_sample(excerpts, SAMPLE_DOCUMENTS).collect()
    texts = pa.array([row.text for row in sample], pa.string())
    arrays = [np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
              for ids in encoder(definition).encode_all(texts)]
    size = min(DICTIONARY_BYTES, sum(map(len, arrays)) // 8)
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str,
                 end_id: int = END_ID) -> DataFrame:
    """Write the ids of every row of ``docs`` (doc_id, text) to ``folder``; returns the manifest.

    Each document is followed by ``end_id``; a null or empty text is that id alone. Rows are
    ordered by doc_id, nulls first, and then by a hash of the text, so rows that share a doc_id
    may be spread over files. ``folder`` must be one that all executors reach.
    """
    definition = tokenizer_definition(tokenizer_path)
    width = 2 if encoder(definition).tokenizer.get_vocab_size() <= 1 << 16 else 4
    shared = train_dictionary(docs, definition, width)
    digest = hashlib.sha256(shared).digest()
    system, path = _place(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{digest.hex()}.dictionary") as out:
        out.write(shared)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(definition).encode_all
        compressor = zstandard.ZstdCompressor(dict_data=_dictionary(shared))
        part = TaskContext.get().partitionId()
        system, path = _place(folder)
        name = f"{path}/{part:08d}-{uuid.uuid4().hex}.tokens"
        offsets, counts, ids_of = [], [], []
        with system.open_output_stream(name) as out:
            out.write(MAGIC)
            at = len(MAGIC)
            for batch in batches:
                for doc_id, found in zip(batch.column("doc_id").to_pylist(),
                                         encode_all(batch.column("text"))):
                    ids = np.frombuffer(found, "<u4")
                    frame = compressor.compress(np.append(ids, end_id).astype(f"<u{width}")
                                                .tobytes())
                    out.write(frame)
                    offsets.append(at)
                    counts.append(len(ids) + 1)
                    ids_of.append(NO_ID if doc_id is None else doc_id)
                    at += len(frame)
            out.write(np.array([offsets, counts, ids_of], "<i8").tobytes())
            out.write(struct.pack(TAIL, digest, len(offsets), width, at))
        yield pa.RecordBatch.from_pydict({
            "part": [part], "path": [name], "documents": [len(offsets)], "tokens": [sum(counts)]})

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("order"))
    ordered = rows.repartitionByRange("doc_id", "order").sortWithinPartitions("doc_id", "order")
    return checkpointed(ordered.select("doc_id", "text").mapInArrow(write, MANIFEST))


class TokenFile:
    """Reads one file; ``ids(k)`` reads and unpacks only the k-th document."""

    def __init__(self, folder: str, path: str) -> None:
        system, place = _place(folder)
        self.file = system.open_input_file(path)
        size = self.file.size()
        tail = struct.calcsize(TAIL)
        digest, n, self.width, at = struct.unpack(TAIL, self.file.read_at(tail, size - tail))
        index = np.frombuffer(self.file.read_at(24 * n, at), "<i8").reshape(3, n)
        self.offsets, self.counts, self.doc_ids = index
        self.ends = np.append(self.offsets[1:], at)
        with system.open_input_stream(f"{place}/{digest.hex()}.dictionary") as source:
            shared = source.read()
        if hashlib.sha256(shared).digest() != digest:
            raise ValueError(f"the dictionary of {path} has changed")
        self.unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(shared)).decompress

    def ids(self, k: int) -> np.ndarray:
        frame = self.file.read_at(int(self.ends[k] - self.offsets[k]), int(self.offsets[k]))
        return np.frombuffer(self.unpack(frame), f"<u{self.width}").astype("<u4")


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files of ``manifest``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["path"])
                starts = row["before"] + np.cumsum(file.counts) - file.counts
                for at in range(0, len(starts), 500):
                    these = range(at, min(at + 500, len(starts)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([None if x == NO_ID else x for x in
                                  file.doc_ids[at:at + 500].tolist()], pa.int64()),
                        pa.array(starts[at:at + 500]), pa.array(file.counts[at:at + 500]),
                        pa.array([file.ids(k).tobytes() for k in these], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    # One row for each file: a running sum over them is small however large the files are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    return (files.repartition(max(1, manifest.count()), "part")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def stored_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None
                     ) -> DataFrame:
    """All ``documents`` written as token files to the shared folder, and read back from them.

    The tokenizer is ``word_bpe_49k.json`` of the folder in TOKENIZER_DIR unless a path is given.
    """
    path = tokenizer_path or default_tokenizer("word_bpe_49k.json")
    folder = scratch_folder(spark, "token-files")
    manifest = write_tokens(table(spark, root, "documents"), folder, path)
    return read_tokens(manifest, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
