"""Token ids of whole texts, with the tokenizers library and a memory of frequent words.

A column of texts is cut into words as bytes, and each different word of some megabytes is looked
up once. The library encodes those that aren't remembered.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORDS_KEPT = 300_000  # about 50 MB, and as much for the older half
LONGEST_KEPT = 64
NEW_AT_ONCE = 1_000
BYTES_AT_ONCE = 4_000_000

# Latin and Cyrillic letters, but for the one whose lower case is a letter and a mark.
LETTERS = [x for x in map(chr, range(0x482))
           if re.fullmatch("[A-Za-zÀ-ÖØ-öø-įı-ʯЀ-ҁ]", x)]
WORD = re.compile(f"([ \n]?)([{''.join(LETTERS)}]+)")

# What a byte of UTF-8 text begins. Bytes that may begin white space or a control character have
# no kind, nor have those inside a character.
LETTER, SIGN, GAP, VISIBLE = 1, 2, 3, 4
KINDS = np.zeros(256, np.uint8)
KINDS[0xC3:0xE1] = KINDS[0xE4:] = KINDS[list(b"0123456789'")] = VISIBLE
KINDS[[ord(x) for x in LETTERS if x.isascii()]] = LETTER
KINDS[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = SIGN
KINDS[list(b" \n")] = GAP

# Whether a word starts before or after a byte, by 8 times its kind and the kind of the next.
BEFORE, AFTER = np.zeros((2, 64), bool)
BEFORE[[8 * GAP + LETTER, 8 * GAP + SIGN, 8 * GAP + VISIBLE]] = True
AFTER[[8 * LETTER + SIGN, 8 * SIGN + LETTER]] = True
# Whether two bytes are a letter.
WIDE_LETTER = np.zeros(1 << 16, bool)
WIDE_LETTER[[int.from_bytes(x.encode(), "big") for x in LETTERS if not x.isascii()]] = True


def word_bounds(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bounds of the words in texts that lie one after the other, given the texts' bounds.

    A word starts at a blank or line end before a visible character, and between letters and
    signs other than the apostrophe. Where that isn't certain from two characters, nothing is cut.
    """
    kinds = KINDS[text]
    pairs = 8 * kinds
    pairs[:-1] += kinds[1:]
    last = bounds[1:] - 1
    pairs[last] = 8 * kinds[last]
    starts = np.zeros(len(text) + 1, bool)
    starts[:-1] = BEFORE[pairs]
    starts[1:] |= AFTER[pairs]
    signs = np.flatnonzero((kinds[2:] == SIGN) & (text[1:-1] >= 0x80)) + 2
    starts[signs] |= WIDE_LETTER[text[signs - 2].astype(int) << 8 | text[signs - 1]]
    starts[bounds] = True
    return np.flatnonzero(starts)


def tokenizer_definition(path: str) -> str:
    """The JSON text of a tokenizer file, which travels to the tasks with their function."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def encoder(definition: str) -> "Encoder":
    """One encoder for each definition and Python worker; tasks of a worker share its memory."""
    return Encoder(definition)


class Encoder:
    """Ids of a text as little-endian 32-bit bytes, equal to encoding it in one go.

    Both supported kinds of tokenizer (byte-level BPE, whose words begin with their blank, and
    BPE that drops white space) start a new word wherever ``word_bounds`` cuts. So the ids of each
    word are looked up, or found and remembered. When ``WORDS_KEPT`` words are held, they become
    the older half, from which words still in use move back.

    A new word of letters alone stays whole and changes letter by letter until the library's BPE
    model merges it. So it is spelled here and given to the model itself, which takes a third of
    the time. All other new words go through every step of the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.spelling = str.maketrans({x: self._spelled(x) for x in LETTERS})
        # What precedes a word's letters: as the model gets it, and ids of its own.
        self.leads = {"": ("", b""), " ": (self._spelled(" a")[:-1], b""),
                      "\n": ("", *self._ids(["\n"]))}

    def _spelled(self, text: str) -> str:
        """A text of one word as the model gets it."""
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        (word, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return word

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        found, others = {}, []
        for word in words:
            if parts := WORD.fullmatch(word):
                lead, before = self.leads[parts[1]]
                tokens = self.model.tokenize(lead + parts[2].translate(self.spelling))
                found[word] = before + struct.pack(f"<{len(tokens)}I", *[x.id for x in tokens])
            else:
                others.append(word)
        for at in range(0, len(others), NEW_AT_ONCE):
            some = others[at:at + NEW_AT_ONCE]
            found.update(zip(some, self._ids(some)))
        return found

    def _known(self, words: list[str]) -> list[bytes]:
        """Ids of different words, which are remembered."""
        ids = [*map(self.newer.get, words)]
        if None not in ids:
            return ids
        found = {word: self.older.get(word) for word, known in zip(words, ids) if known is None}
        found |= self._encoded([word for word, known in found.items() if known is None])
        if len(self.newer) >= WORDS_KEPT:
            self.older, self.newer = self.newer, {}
        self.newer.update((word, x) for word, x in found.items() if len(word) <= LONGEST_KEPT)
        return [found[word] if known is None else known for word, known in zip(words, ids)]

    def _joined(self, text: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
        """Ids of each of the texts between ``bounds``."""
        cuts = word_bounds(text, bounds)
        words = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(text)).dictionary_encode()
        known = self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(known, pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(cuts, bounds)].tolist()
        for start, end in zip(ends, ends[1:]):
            yield data[start:end].to_pybytes()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a column, about ``BYTES_AT_ONCE`` at a time; null has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset:][:len(texts) + 1]
        first = 0
        while first < len(texts):
            start = bounds[first]
            most = np.searchsorted(bounds, start + BYTES_AT_ONCE, "right") - 1
            last = min(max(first + 1, int(most)), len(texts))
            if size := int(bounds[last] - start):
                yield from self._joined(np.frombuffer(data, np.uint8, size, start),
                                        bounds[first:last + 1] - start)
            else:
                yield from [b""] * (last - first)
            first = last

    def encode(self, text: str | None) -> bytes:
        ids, = self.encode_all(pa.array([text], pa.string()))
        return ids


def default_tokenizer(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
