"""Documents packed into token sequences of a fixed length, with a bounded number open.

Each task reads its documents once and keeps at most ``OPEN`` sequences open. A document's
pieces go where they leave the least room. When none has room, the fullest open sequence is
topped up with the start of the piece and emitted, so that only documents at such a seam are
cut. What a task has left is closed up to one partial sequence; these leftovers, one for each
task, are merged in the same way by groups of tasks. Padding remains in one sequence of each
group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.encoding import default_tokenizer, encoder, tokenizer_definition
from payrail.llm.storage import table, written

LENGTH = 2_048
OPEN = 64
END_ID = 1
MERGED_TASKS = 512
ID_BYTES = 4

PIECE = "struct<doc_id:bigint,start:bigint,length:bigint,offset:bigint,doc_tokens:bigint>"
SEQUENCES = f"sequence_id bigint, ids binary, pieces array<{PIECE}>, open boolean"
ARROW_PIECES = pa.list_(pa.struct([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "offset", "doc_tokens")]))


@dataclass
class Sequence:
    """A sequence being filled: its ids, and (doc_id, start, length, offset, doc_tokens)."""

    ids: bytearray = field(default_factory=bytearray)
    pieces: list[tuple[int | None, int, int, int, int]] = field(default_factory=list)

    def add(self, doc_id: int | None, start: int, ids: memoryview, doc_tokens: int) -> None:
        at, n = len(self.ids) // ID_BYTES, len(ids) // ID_BYTES
        self.ids += ids
        self.pieces.append((doc_id, start, n, at, doc_tokens))


class Packer:
    """Online best-fit packing with at most ``most`` open sequences of ``length`` tokens."""

    def __init__(self, length: int, most: int) -> None:
        self.length, self.most = length, most
        self.rooms: list[tuple[int, int]] = []  # (free tokens, number) of open sequences, sorted
        self.open: dict[int, Sequence] = {}
        self.numbers = 0

    def _put(self, at: int | None, piece: tuple) -> Iterator[Sequence]:
        """Place a piece in the open sequence at a position of ``rooms``, or in a new one."""
        room, number = (self.length, self.numbers) if at is None else self.rooms.pop(at)
        if at is None:
            self.numbers += 1
            self.open[number] = Sequence()
        self.open[number].add(*piece)
        room -= len(piece[2]) // ID_BYTES
        if room:
            insort(self.rooms, (room, number))
        else:
            yield self.open.pop(number)

    def place(self, doc_id: int | None, start: int, ids: memoryview,
              doc_tokens: int) -> Iterator[Sequence]:
        """Place ids of one document; yields the sequences that this fills."""
        while len(ids):
            n = len(ids) // ID_BYTES
            at = bisect_left(self.rooms, (n, -1))
            if at < len(self.rooms):
                take, where = n, at
            elif n >= self.length or len(self.rooms) < self.most:
                take, where = min(n, self.length), None
            else:
                take, where = self.rooms[0][0], 0
            yield from self._put(where, (doc_id, start, ids[:take * ID_BYTES], doc_tokens))
            start, ids = start + take, ids[take * ID_BYTES:]

    def close(self) -> Iterator[Sequence]:
        """Move what is open into as few sequences as possible; the last may be partial."""
        left = sorted(self.open.values(), key=lambda x: -len(x.ids))
        self.rooms, self.open, self.most = [], {}, 1
        for sequence in left:
            yield from place_again(self, sequence.ids, sequence.pieces)
        yield from self.open.values()


def place_again(packer: Packer, ids: bytes, pieces: list[tuple]) -> Iterator[Sequence]:
    for doc_id, start, length, offset, doc_tokens in pieces:
        part = memoryview(bytes(ids[offset * ID_BYTES:(offset + length) * ID_BYTES]))
        yield from packer.place(doc_id, start, part, doc_tokens)


def _batches(sequences: Iterator[Sequence], length: int, first: int) -> Iterator[pa.RecordBatch]:
    """Batches of up to 1,000 sequences, numbered from ``first``."""
    rows: list[tuple[int, Sequence]] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([n for n, _ in rows], pa.int64()),
            pa.array([bytes(x.ids) for _, x in rows], pa.binary()),
            pa.array([[dict(zip(("doc_id", "start", "length", "offset", "doc_tokens"), p))
                       for p in x.pieces] for _, x in rows], ARROW_PIECES),
            pa.array([len(x.ids) < length * ID_BYTES for _, x in rows], pa.bool_())],
            names=["sequence_id", "ids", "pieces", "open"])

    for number, sequence in enumerate(sequences, first):
        rows.append((number, sequence))
        if len(rows) == 1_000:
            yield batch()
            rows = []
    yield batch()


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH,
                   most_open: int = OPEN, end_id: int = END_ID) -> DataFrame:
    """Token sequences that hold every row of ``docs`` (doc_id, text), each ended by ``end_id``.

    Returns sequence_id, ids (little-endian unsigned 32-bit, without padding) and pieces: for
    each piece its doc_id, its start in the document, length, offset in the sequence, and the
    document's number of tokens. A null or empty text is its end id alone. Rows that repeat
    are packed each; a null doc_id stays null. No rows give no sequences.
    """
    definition = tokenizer_definition(tokenizer_path)
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, packer = encoder(definition).encode_all, Packer(length, most_open)

        def sequences() -> Iterator[Sequence]:
            for batch in batches:
                for doc_id, found in zip(batch.column("doc_id").to_pylist(),
                                         encode_all(batch.column("text"))):
                    ids = memoryview(found + end)
                    yield from packer.place(doc_id, 0, ids, len(ids) // ID_BYTES)
            yield from packer.close()

        yield from _batches(sequences(), length, TaskContext.get().partitionId() << 32)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, most_open)

        def sequences() -> Iterator[Sequence]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from place_again(packer, row["ids"],
                                           [tuple(x.values()) for x in row["pieces"]])
            yield from packer.close()

        # Numbers that no task of the first pass gives.
        yield from _batches(sequences(), length, -(TaskContext.get().partitionId() + 1) << 32)

    packed = written(docs.select(F.col("doc_id").cast("long"), "text")
                     .mapInArrow(pack, SEQUENCES), "sequences")
    left = packed.where("open")
    groups = -(-left.count() // MERGED_TASKS)
    merged = left.repartition(max(1, groups), "sequence_id").mapInArrow(merge, SEQUENCES)
    return packed.where("not open").union(merged).drop("open")


def pieces_of(sequences: DataFrame) -> DataFrame:
    """One row for each piece of ``sequences``, with a checksum of its ids."""
    first, size = F.col("piece.offset") * ID_BYTES + 1, F.col("piece.length") * ID_BYTES
    return (sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
            .select("piece.doc_id", "piece.start", "piece.length",
                    F.crc32(F.substring("ids", first.cast("int"), size.cast("int")))
                    .alias("ids_crc32"), "piece.doc_tokens", "sequence_id", "piece.offset"))


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None
                     ) -> DataFrame:
    """The pieces of all ``documents``, packed into sequences of 2,048 tokens.

    The tokenizer is ``byte_bpe_50k.json`` of the folder in TOKENIZER_DIR unless a path is given.
    """
    path = tokenizer_path or default_tokenizer("byte_bpe_50k.json")
    return pieces_of(pack_documents(table(spark, root, "documents"), path))
