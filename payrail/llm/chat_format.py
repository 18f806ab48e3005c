r"""Conversations as token ids with a loss mask over the assistant's texts.

A conversation is rendered whole, ``<|turn|>role<|text|>text<|end|>`` for each turn, and encoded
once. The markers are tokens of their own, so no token spans a marker and a text. The mask comes
from offsets: the sorted spans of the assistant's texts are searched for each token's span. A
byte-level token stands for a fixed number of bytes, so running sums of them are the offsets.

Texts can't forge a marker: a backslash is put before the bar of every ``<|`` in them, and one
more where backslashes stand there already. Reading back takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.llm.byte_pairs import CUT_FROM, BytePairs, byte_pairs, id_lists
from payrail.llm.encoding import default_tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKERS = (TURN, TEXT, END)
LEARNED_ROLE = "assistant"
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
ROWS_AT_ONCE = 64


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def chat_encoder(ranks: bytes) -> BytePairs:
    return byte_pairs(ranks, MARKERS)


def encode_whole(encoder: BytePairs, rendered: str) -> np.ndarray:
    """The ids of a rendered conversation. Only a long one is taken apart, at its markers."""
    if len(rendered) <= CUT_FROM:
        return encoder.encode(rendered)
    return np.concatenate([encoder.encode(x) for x in re.split(r"(<\|\w+\|>)", rendered)])


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation, and the spans of the texts to learn in its UTF-8 bytes."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = f"{TURN}{escape(turn['role'] or '')}{TEXT}"
        text = escape(turn["text"] or "")
        start = at + len(head.encode())
        at = start + len(text.encode())
        if turn["role"] == LEARNED_ROLE and text:
            spans.append((start, at))
        parts += [head, text, END]
        at += len(END)
    return "".join(parts), spans


def mask_of(ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token meets one of the sorted spans; tokens follow each other without gaps."""
    if not spans or not len(ends):
        return np.zeros(len(ends), bool)
    begins, stops = np.array(spans).T
    before = np.searchsorted(begins, ends) - 1  # the last span that begins before the token ends
    return (before >= 0) & (np.append(0, ends[:-1]) < stops[before])


def format_conversations(turns: DataFrame, ranks_path: str) -> DataFrame:
    """(conv_id, input_ids, loss_mask) for each conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; rows are ordered by turn, and by role and text
    where turns repeat. Null roles and texts count as empty. Repeated rows are turns of their
    own, and rows without conv_id form one conversation. ``ranks_path`` names the rank file
    of a byte-level BPE; the markers take the ids after its highest.
    """
    ranks = Path(ranks_path).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_encoder(ranks)
        for batch in in_slices(batches):
            ids, masks = [], []
            for turns in batch.column("turns"):
                rendered, spans = render(turns.as_py())
                ids.append(encode_whole(encoder, rendered))
                masks.append(mask_of(np.cumsum(encoder.lengths[ids[-1]]), spans))
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), id_lists(ids), pa.array(masks, pa.list_(pa.bool_()))],
                names=["conv_id", "input_ids", "loss_mask"])

    whole = (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    return whole.mapInArrow(encode, "conv_id long, input_ids array<int>, loss_mask array<boolean>")


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few conversations, so that few are held as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def read_conversations(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """The turns and the learned texts that token ids and masks stand for.

    Returns conv_id, turns (role and text), learned (each unbroken stretch under the mask) and
    formatted_chars, from the columns of ``format_conversations``.
    """
    ranks = Path(ranks_path).read_bytes()

    def read(encoder: BytePairs, ids: np.ndarray, mask: np.ndarray
             ) -> tuple[list[dict], list[str], int]:
        whole = encoder.decode(ids)
        text = whole.decode()
        turns = []
        for turn in text.split(TURN)[1:]:
            role, _, rest = turn.partition(TEXT)
            turns.append({"role": unescape(role), "text": unescape(rest.removesuffix(END))})
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
        starts = np.append(0, np.cumsum(encoder.lengths[ids]))  # of the tokens, in bytes
        learned = [unescape(whole[a:b].decode()) for a, b in starts[edges].reshape(-1, 2).tolist()]
        return turns, learned, len(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_encoder(ranks)
        for batch in in_slices(batches):
            rows = [read(encoder, ids.values.to_numpy(),
                         mask.values.to_numpy(zero_copy_only=False))
                    for ids, mask in zip(batch.column("input_ids"), batch.column("loss_mask"))]
            turns, learned, chars = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array(turns, TURNS),
                pa.array(learned, pa.list_(pa.string())), pa.array(chars, pa.int64())],
                names=["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.mapInArrow(decode, "conv_id long, turns array<struct<role:string,text:string>>,"
                                        " learned array<string>, formatted_chars long")


def conversation_digests(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Checksums of each conversation's turns and learned text, read back from its tokens.

    The rank file is ``byte_bpe_50k.tiktoken`` of the folder in TOKENIZER_DIR unless a path is
    given.
    """
    path = ranks_path or default_tokenizer("byte_bpe_50k.tiktoken")
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read_conversations(format_conversations(turns, path), path).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")
