"""Words of whole texts as numpy arrays of 64-bit hashes, computed a block of texts at a time.

A word is a run of ASCII letters, ASCII digits and any non-ASCII characters; A-Z count as a-z, and the capitals
from U+00C0 to U+00DE as their small letters.  The hash of
a word is a polynomial over its UTF-8 bytes modulo 2**64, read off one running sum over the block, so the
cost per word does not include any Python call.  Two different words share a hash with a chance of about
2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.  Peak memory is about 80 times this.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[65:91] = _IS_WORD[128:] = True

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a block of texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers 0 to ``n`` and its inverses, modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, 1 << 16)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, whatever the spans' lengths."""
    up, down = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    terms = sums[1:]
    np.add(values, 1, out=terms, casting="unsafe")
    terms *= up[: len(values)]
    np.cumsum(terms, out=terms)
    return mix((sums[ends] - sums[starts]) * down[starts])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and where each text begins in them; nulls are empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into blocks of at most ``limit`` bytes, or of one longer text."""
    at, ends = 0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def words(texts: pa.Array) -> Words:
    """Words of every text of one block."""
    data, bounds = utf8(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    small = _LOWER[data]
    capitals = np.flatnonzero(data[:-1] == 0xC3) + 1  # the second byte of U+00C0 to U+00FF
    small[capitals[(data[capitals] < 0x9F) & (data[capitals] != 0x97)]] += 32
    return Words(span_hashes(small, starts, ends), np.searchsorted(starts, bounds))


def word_hash(word: str) -> int:
    """Hash of one word, as :func:`words` gives it."""
    return int(words(pa.array([word])).hashes[0])
