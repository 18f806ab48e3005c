"""Word shingles of a text as sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

WORDS_AT_ONCE = 100_000
SHINGLES_AT_ONCE = 2_048


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as texts have needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            both = []
            for base in (BASE, BASE_INVERSE):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                both.append(np.multiply.accumulate(factors))
            self.up, self.down = both
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _span_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, joined by single blanks."""
    text = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _powers.upto(len(text) + 1)
    prefix = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_CODES[text] * up[:-1], out=prefix[1:])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    first, last = starts[: len(words) - width + 1], ends[width - 1:]
    return mix((prefix[last] - prefix[first]) * down[first])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words of a text, A-Z lower-cased.

    Words are separated by ASCII white space. A text with fewer words has its whole word
    sequence as its one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    parts = [_span_hashes(words[at:at + WORDS_AT_ONCE + width - 1], width)
             for at in range(0, len(words) - width + 1, WORDS_AT_ONCE)]
    return np.unique(np.concatenate(parts))


class MinHash:
    """Signatures of ``rows * bands`` hash functions; equal seeds give equal signatures."""

    def __init__(self, bands: int, rows: int) -> None:
        self.bands, self.rows = bands, rows
        seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
        self.factors = (seeds[::2] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        self.shifts = (seeds[1::2] >> np.uint64(32)).astype(np.uint32)[:, None]
        self.band_factors = mix(np.arange(1000, 1000 + bands * rows, dtype=np.uint64)).reshape(
            bands, rows) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        lows = [(self.factors * values[at:at + SHINGLES_AT_ONCE] + self.shifts).min(axis=1)
                for at in range(0, len(values), SHINGLES_AT_ONCE)]
        return lows[0] if len(lows) == 1 else np.min(lows, axis=0)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        rows = signature.reshape(self.bands, self.rows).astype(np.uint64)
        return mix((rows * self.band_factors).sum(axis=1)).view(np.int64)

    @staticmethod
    def codes(signature: np.ndarray) -> np.ndarray:
        """One byte of each hash: enough to estimate agreement at a quarter of the size."""
        return (mix(signature.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)
