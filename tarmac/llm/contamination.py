"""Benchmark passages in training documents, found by spaced-seed hashing.

A spaced seed is a fixed mask over a window of words that ignores some positions, so a hit survives changed
words at those positions.  The seeds of the benchmark and of the documents are joined on their hashes; each hit
fixes how a benchmark item lies on a document, and the words around it are then compared one by one, allowing
for substitutions.

The benchmark goes to the executors in blocks of bounded size, one after another, and each block is held against all
documents.  So documents are never shuffled, and no executor holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.words import blocks, powers, words
from tarmac.operators.relational import sized_broadcast

#: Masks over windows of words; 1 marks the positions that must agree.  Any passage that counts (see :func:`contaminated`)
#: has a window that agrees with one of them, wherever its changed words stand.
MASKS = ("1111011", "110010111", "1110100011", "10101111", "11011101")
#: Bytes of benchmark text that are sent to the executors at once.
BLOCK_BYTES = 4 << 20
#: Fewer words than this say too little to call a text contaminated.
LEAST_WORDS = 8
#: So many words in place are enough, however long the item is.
ENOUGH_WORDS = 13

_FOUND = "array<struct<item_id: long, first_word: long, n_words: long, n_same: long>>"
_SHIFT = np.uint64(64 - 20)


def _seeds(hashes: np.ndarray, masks: tuple[str, ...]) -> Iterator[np.ndarray]:
    """For each mask, the hash of the marked words of every window."""
    weighed = [hashes * factor for factor in powers(max(map(len, masks)) + 1)[0][1 : max(map(len, masks)) + 1]]
    for mask in masks:
        n = max(0, len(hashes) - len(mask) + 1)
        total = np.full(n, int(mask, 2), np.uint64)
        for i in (i for i, c in enumerate(mask) if c == "1" and n):
            total += weighed[i][i : i + n]
        yield total


class SeedIndex:
    """Seeds of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        found = words(pa.array(texts, pa.string()))
        self.ids, self.hashes, self.bounds = ids, found.hashes, found.bounds
        sizes = np.diff(found.bounds)
        keys, places = [], []
        for mask, seeds in zip(MASKS, _seeds(found.hashes, MASKS), strict=True):
            at = np.arange(len(seeds))
            item = np.searchsorted(found.bounds, at, side="right") - 1
            inside = (at + len(mask) <= found.bounds[item + 1]) & (sizes[item] >= LEAST_WORDS)
            keys.append(seeds[inside])
            places.append(at[inside])
        key, place = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(key, kind="stable")
        self.keys, self.places = key[order], place[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.keys >> _SHIFT] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct pairs (where an item would begin among ``hashes``, item)."""
        pairs = [np.zeros((0, 2), np.int64)]
        for seeds in _seeds(hashes, MASKS) if len(self.keys) else ():
            at = np.flatnonzero(self.filter[(seeds >> _SHIFT).view(np.int64)])
            low = np.searchsorted(self.keys, seeds[at])
            real = self.keys[np.minimum(low, len(self.keys) - 1)] == seeds[at]
            at, low = at[real], low[real]
            count = np.searchsorted(self.keys, seeds[at], side="right") - low
            places = self.places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            item = np.searchsorted(self.bounds, places, side="right") - 1
            pairs.append(np.stack([np.repeat(at, count) - (places - self.bounds[item]), item], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)

    def overlap(self, text: np.ndarray, begin: int, item: int) -> tuple[int, int, int] | None:
        """Stretch of an item laid on a text at word ``begin``: its first word there, words, words that agree.

        Of the stretches where over four words in five agree, it is the one with most words that do.
        """
        own = self.hashes[self.bounds[item] : self.bounds[item + 1]]
        cut = max(0, -begin)
        same = text[max(begin, 0) : begin + len(own)] == own[cut : cut + max(0, len(text) - max(begin, 0))]
        enough = max(min(ENOUGH_WORDS, -(-len(own) * 4 // 5)), LEAST_WORDS * 4 // 5)
        if np.count_nonzero(same) < enough:
            return None
        sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])  # a stretch counts if the sum rises over it
        agreed = np.concatenate([[0], np.cumsum(same)])
        # the first place from which the sum rises to each end
        starts = np.minimum(np.searchsorted(-np.minimum.accumulate(sums), -sums, side="right"), np.arange(len(sums)))
        end = int(np.argmax(agreed - agreed[starts]))
        inside = starts[end] + np.flatnonzero(same[starts[end] : end])
        if len(inside) < enough:
            return None
        start, end = int(inside[0]), int(inside[-1]) + 1
        return max(begin, 0) + start, end - start, len(inside)


def _search(index) -> object:
    def search(texts: pa.Array) -> pa.Array:
        seeds, rows = index.value, []
        for _, block in blocks(texts):
            found = words(block)
            hits = seeds.hits(found.hashes)
            by_text: dict[int, dict[int, tuple[int, int, int]]] = {}
            # a hit belongs to the text that holds the middle of the item laid on it, or a neighbour it reaches into
            sizes = np.diff(seeds.bounds)[hits[:, 1]] if len(hits) else np.zeros(0, np.int64)
            first = np.searchsorted(found.bounds, np.maximum(hits[:, 0], 0), side="right") - 1
            last = np.searchsorted(found.bounds, np.minimum(hits[:, 0] + sizes, len(found.hashes)) - 1, side="right") - 1
            for (begin, item), a, b in zip(hits.tolist(), first.tolist(), last.tolist(), strict=True):
                for text in range(a, b + 1):
                    own = found.hashes[found.bounds[text] : found.bounds[text + 1]]
                    best = seeds.overlap(own, begin - int(found.bounds[text]), item) if len(own) else None
                    known = by_text.setdefault(text, {}).get(item)
                    if best and (known is None or best[2] > known[2]):
                        by_text[text][item] = best
            rows += [[(seeds.ids[i], *x) for i, x in sorted(by_text.get(t, {}).items())] for t in range(len(block))]
        names = ("item_id", "first_word", "n_words", "n_same")
        return pa.array([[dict(zip(names, x, strict=True)) for x in row] for row in rows], pa.list_(pa.struct([(n, pa.int64()) for n in names])))

    return search


def _benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int):
    """Blocks of the benchmark, each of about ``block_bytes`` bytes of text."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(n)) == i).distinct().sort("id", "text").toArrow()
        yield SeedIndex(rows.column("id").to_pylist(), rows.column("text").to_pylist())


def _found(docs: DataFrame, index: SeedIndex, text: Column) -> tuple[Broadcast, Column]:
    """Passages of one block of the benchmark in each text, and the block as sent to the executors."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return shared, F.arrow_udf(_search(shared), _FOUND)(text)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", into: str = "benchmark_overlaps", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text as column ``into``, in place of any column of this name.

    Each overlap has ``item_id, first_word, n_words, n_same``: where it begins in the text (in words from 0), its
    length and how many words agree.  It counts if at least 13 words, or four fifths of a shorter item, agree in a
    stretch where over four words in five do.  Case and punctuation don't matter.  Items under eight words are
    never found; null items and null or empty texts have no overlap, nor has anything with an empty benchmark.
    """
    text = F.col(f"`{text_col}`").cast("string")
    parts = _benchmark_blocks(benchmark, item_id_col, item_text_col, block_bytes)
    first, second = next(parts), next(parts, None)
    if second is None:
        return docs.withColumn(into, _found(docs, first, text)[1])
    # each block has a job of its own, of which only the texts with passages are kept, by two hashes
    keys, tables = [F.xxhash64(text).alias("_one"), F.xxhash64(F.lit(1), text).alias("_other")], []
    for index in chain((first, second), parts):
        shared, found = _found(docs, index, text)
        tables.append(stored(docs.select(*keys, found.alias("_found")).where(F.size("_found") > 0).distinct()))
        shared.destroy()
    together = reduce(DataFrame.unionByName, tables).groupBy("_one", "_other").agg(F.array_sort(F.flatten(F.collect_list("_found"))).alias("_found"))  # at most one list per block
    joined = docs.withColumns({"_one": keys[0], "_other": keys[1]}).join(sized_broadcast(together), ["_one", "_other"], "left")
    return joined.withColumn(into, F.coalesce("_found", F.array().cast(_FOUND))).drop("_one", "_other", "_found")
