"""Byte-level BPE against the tiktoken library on whole texts, and round trips."""

import base64
import hashlib
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from payrail.llm import byte_pairs
from payrail.llm.encoding import default_tokenizer
from tests.llm.conftest import prose

RANKS = Path(default_tokenizer("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def whole():
    """The library's own encoding of a text in one go."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.open("rb"))}
    return tiktoken.Encoding("whole", pat_str=byte_pairs.WORDS, mergeable_ranks=merges,
                             special_tokens={}).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(["a", "don't", "é", "漢", "7", "!", " ", "\n", "\t", "\x1c", "\xa0",
                                 "  ", "　", "<|", " " * 6]), max_size=60).map("".join))
def test_cut_texts_equal_whole_ones(whole, text):
    encoder = byte_pairs.byte_pairs(RANKS.read_bytes())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_pairs, "CUT_FROM", 3)
        patch.setattr(byte_pairs, "LONG_RUN", byte_pairs.re.compile(
            byte_pairs.LONG_RUN.pattern.replace("1000", "4")))
        ids = encoder.encode(text)
        assert ids.tolist() == whole(text)
        assert encoder.decode(ids) == text.encode()


def test_very_long_runs(whole):
    encoder = byte_pairs.byte_pairs(RANKS.read_bytes())
    for run in (" ", "\n", "a", "漢字"):
        text = f"start {run * 400_000} end"
        assert encoder.decode(encoder.encode(text)) == text.encode()
    text = prose(40_000, 1)
    assert encoder.encode(text).tolist() == whole(text)


def test_documents(spark, odd_documents, whole):
    encoded = byte_pairs.encode_texts(odd_documents, str(RANKS))
    rows = byte_pairs.decode_ids(encoded, str(RANKS)).collect()
    wanted = sorted((r.doc_id or 0, whole(r.text or "")) for r in odd_documents.collect())
    assert sorted((r.doc_id or 0, list(r.ids)) for r in rows) == wanted
    assert sorted(bytes(r.decoded) for r in rows) == sorted(
        (r.text or "").encode() for r in odd_documents.collect())
    assert byte_pairs.encode_texts(odd_documents.limit(0), str(RANKS)).count() == 0


def test_digests(spark, documents, whole, tmp_path):
    texts = ["It's 3 o'clock", None, "", "漢字 é\n\n x"]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in byte_pairs.document_encodings(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = whole(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
