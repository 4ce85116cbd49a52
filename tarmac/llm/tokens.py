"""Token ids of whole texts under a byte-level BPE vocabulary, computed a block of texts at a time.

The vocabulary's file is read by the ``tokenizers`` library.  Byte-level BPE first cuts a text into pieces
(a word with the space before it, a number, a run of signs, white space) and then merges within each piece,
so the ids of a text are those of its pieces, one after another.  Here numpy finds the pieces of a whole
block, and the model only sees pieces that are not in a table of recent ones.  Texts that contain one of the
vocabulary's added tokens, such as an end-of-text mark, are encoded by the library itself.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tarmac.llm.words import span_hashes, utf8

#: Slots of the table of recent pieces, and ids it may hold before it starts anew; together about 150 MB.
CACHE_SLOTS = 1 << 22
CACHE_IDS = 1 << 24

_SIGN, _LETTER, _NUMBER, _SPACE = 0, 1, 2, 3
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _SIGN) for c in range(sys.maxunicode + 1)), np.uint8)
    table[_WHITE_SPACE] = _SPACE
    return table


def _byte_names() -> dict[int, str]:
    """Printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


def piece_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces begin in the code points of several texts (text ``i`` begins at ``bounds[i]``)."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    first = np.zeros(n + 3, bool)  # first code point of a text; also marks the end of the last one
    first[bounds[bounds < n]] = True
    first[n:] = True
    space = kind == _SPACE
    begins = first[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = codes[:-1] == 0x20
    begins &= space | first[:n] | ~after_blank  # a blank belongs to the piece after it
    last = np.zeros(n, bool)  # the last white space before other text stands apart from those before it
    last[:-1] = space[:-1] & ~space[1:] & ~first[1:n]
    begins |= last
    # 's 't 're 've 'm 'll 'd are pieces where a piece begins with the apostrophe
    quotes = np.flatnonzero((codes == 0x27) & begins)
    if len(quotes):
        padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quotes + 1]
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        long &= ~first[quotes + 1] & ~first[quotes + 2]
        for found, length in ((short, 2), (long, 3)):
            begins[quotes[found] + 1] = False
            ends = quotes[found] + length
            begins[ends[ends < n]] = True
    return np.flatnonzero(begins)


class Ids(NamedTuple):
    """Token ids of a block of texts: ``ids[bounds[i]:bounds[i + 1]]`` are those of text ``i``."""

    ids: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Ids of texts under the byte-level BPE vocabulary in ``path``, as the library gives them without special tokens around."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._tokenizer, self._model, self._names = tokenizer, tokenizer.model, _byte_names()
        self._added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(CACHE_SLOTS, np.uint64)
        self._from = np.zeros(CACHE_SLOTS, np.int32)
        self._size = np.zeros(CACHE_SLOTS, np.int32)
        self._pool, self._used = np.zeros(1 << 20, np.uint32), 0

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of new pieces into the pool; return where they begin there and their numbers."""
        found = [[t.id for t in self._model.tokenize(p.encode().decode("latin-1").translate(self._names))] for p in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        end = self._used + int(sizes.sum())
        if end > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros(max(len(self._pool), end - len(self._pool)), np.uint32)])
        self._pool[self._used : end] = [i for ids in found for i in ids]
        begins = self._used + np.cumsum(sizes) - sizes
        self._used = end
        return begins, sizes

    def encode(self, texts: pa.Array) -> Ids:
        """Ids of every text of one block; a null text has none."""
        marked = np.zeros(len(texts), bool)
        for token in self._added:
            marked |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_pieces(texts)
        others = self._encode_pieces(pc.if_else(pa.array(marked), pa.scalar("", texts.type), texts))
        at = np.flatnonzero(marked)
        found = [self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids for i in at.tolist()]
        sizes = np.diff(others.bounds)
        sizes[at] = [len(ids) for ids in found]
        ids = np.insert(others.ids, np.repeat(others.bounds[at], sizes[at]), np.concatenate(found))
        return Ids(ids, np.concatenate([[0], np.cumsum(sizes)]))

    def _encode_pieces(self, texts: pa.Array) -> Ids:
        data, bounds = utf8(texts)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        bounds = heads[bounds]
        starts = piece_starts(codes, bounds)
        ends = np.append(starts[1:], len(codes))
        keys = span_hashes(codes, starts, ends)
        if self._used > CACHE_IDS:
            self._forget()
        slots = (keys & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        begins, sizes = self._from[slots].astype(np.int64), self._size[slots].astype(np.int64)
        missing = np.flatnonzero((self._keys[slots] != keys) | (sizes == 0))
        if len(missing):
            _, one, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            one = missing[one]
            text = codes.tobytes().decode("utf-32-le")
            new_begins, new_sizes = self._learn([text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)])
            begins[missing], sizes[missing] = new_begins[inverse], new_sizes[inverse]
            self._keys[slots[one]], self._from[slots[one]], self._size[slots[one]] = keys[one], new_begins, new_sizes
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._pool[np.repeat(begins - before[:-1], sizes) + np.arange(before[-1])]
        return Ids(ids, before[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a vocabulary, with its table of recent pieces."""
    return Encoder(path)
