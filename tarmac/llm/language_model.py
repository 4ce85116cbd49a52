"""Documents scored by the cross-entropy difference of two n-gram models.

A target model is learnt from chosen documents and a background model from all of them.  Both predict each byte of a
text from the four before it, over one shared vocabulary of five-byte sequences and with the same smoothing, so the
mean difference of their losses says how much a text is like the target rather than like the corpus.

All documents are counted: every task first sums what it reads, so the shuffle carries one row per sequence and task.
Tasks score with a table of the most frequent sequences; the others stay in Spark and are joined with the texts that
have them, so the result doesn't depend on the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import blocks, utf8
from tarmac.operators.relational import checkpointed

#: Most sequences that each task holds in memory; rarer ones are joined.
TABLE_ENTRIES = 2_000_000
#: Weight of the uniform distribution in each prediction, in observations.
SMOOTHING = 8.0

_SLOTS = 22
_MERGE = 1 << 22


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every five-byte sequence of a block as a number, and how many each text has."""
    data, bounds = utf8(texts)
    n = max(0, len(data) - 4)
    keys = np.zeros(n, np.int64)
    for i in range(5 if n else 0):
        keys <<= 8
        keys |= data[i : i + n]
    inside = np.ones(n, bool)
    for i in range(4):
        edges = bounds[1:-1] - 1 - i  # sequences that run on into the next text
        inside[edges[(edges >= 0) & (edges < n)]] = False
    sizes = np.maximum(np.diff(bounds) - 4, 0)
    if inside.sum() != sizes.sum():  # texts under five bytes: their sequences run over several texts
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        inside = owner[:n] == owner[4:]
    return keys[inside], sizes


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, axis=0) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0

    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts[:, 0]), pa.array(counts[:, 1])], names=["key", "n", "n_target"])

    for batch in batches:
        for at, block in blocks(batch.column("text")):
            flags = batch.column("target").slice(at, len(block)).to_numpy(zero_copy_only=False)
            keys, sizes = _sequences(block)
            tagged = np.sort(keys << 1 | np.repeat(flags, sizes))
            first = np.flatnonzero(np.append(True, tagged[1:] != tagged[:-1])) if len(tagged) else np.zeros(0, np.int64)
            number = np.diff(np.append(first, len(tagged)))
            key = tagged[first]
            parts.append((key >> 1, np.stack([number, number * (key & 1)], axis=1)))
            held += len(first)
            if held > _MERGE:
                parts = [_summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))]
                held = len(parts[0][0])
                if held > _MERGE // 2:
                    yield rows(*parts.pop())
                    held = 0
    if parts:
        yield rows(*_summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts])))


class LossDifference:
    """Background loss minus target loss of each given sequence, and of unseen bytes after each of their contexts.

    ``context_n`` and ``context_target`` are the counts of all sequences with the same context.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, n_target: np.ndarray, context_n: np.ndarray, context_target: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order], np.stack([n[order], n_target[order]], axis=1).astype(float)
        context = keys >> 8
        first = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(keys) else np.zeros(0, np.int64)
        every = np.stack([context_n[order], context_target[order]], axis=1).astype(float)
        totals = every[first]
        self.contexts = context[first]
        self.unseen = np.log((totals[:, 0] + SMOOTHING) / (totals[:, 1] + SMOOTHING))
        p = (counts + SMOOTHING / 256) / (every + SMOOTHING)
        values = np.log(p[:, 1] / p[:, 0])
        # a table by hash for nearly all entries, a sorted list for those whose slot is taken
        slots = self._slots(keys)
        self.table, self.values = np.full(1 << _SLOTS, -1, np.int64), np.zeros(1 << _SLOTS)
        by_count = np.argsort(counts[:, 0], kind="stable")
        self.table[slots[by_count]], self.values[slots[by_count]] = keys[by_count], values[by_count]
        rest = self.table[slots] != keys
        self.rest, self.rest_values = keys[rest], values[rest]

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each sequence is one of the given ones."""
        held = self.table[self._slots(keys)] == keys
        missed = np.flatnonzero(~held)
        if len(self.rest) and len(missed):
            at = np.minimum(np.searchsorted(self.rest, keys[missed]), len(self.rest) - 1)
            held[missed] = self.rest[at] == keys[missed]
        return held

    def of(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        out = self.values[slots]
        for known, values, sought in ((self.contexts, self.unseen, keys >> 8), (self.rest, self.rest_values, keys)):
            missed = np.flatnonzero(self.table[slots] != keys)
            if known is self.contexts:
                out[missed] = 0.0
            if len(known) and len(missed):
                at = np.minimum(np.searchsorted(known, sought[missed]), len(known) - 1)
                real = known[at] == sought[missed]
                out[missed[real]] = values[at[real]]
        return out


class Models(NamedTuple):
    """Loss differences of the most frequent sequences, and the counts of all if there are more."""

    frequent: LossDifference
    counts: DataFrame | None


def learn(docs: DataFrame, target: Column, text_col: str = "text", table_entries: int = TABLE_ENTRIES) -> Models:
    """Models of the documents where ``target`` is true and of all documents."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
    sums = [F.sum("n").alias("n"), F.sum("n_target").alias("n_target")]
    single = checkpointed(texts.mapInArrow(_count, "key long, n long, n_target long").groupBy("key").agg(*sums))
    contexts = single.groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum("n").alias("context_n"), F.sum("n_target").alias("context_target"))
    counts = checkpointed(single.withColumn("context", F.shiftright("key", 8)).join(contexts, "context"))
    # the smallest power of two from which on the entries fit into the table
    levels = counts.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect()  # at most 63 rows
    least, entries = 1 << 62, 0
    for level in levels:
        entries += level["count"]
        if entries > table_entries:
            break
        least = 1 << (level["digits"] - 1)
    kept = counts.where(F.col("n") >= least).toArrow()  # at most `table_entries` rows
    frequent = LossDifference(*(kept.column(c).to_numpy() for c in ("key", "n", "n_target", "context_n", "context_target")))
    return Models(frequent, counts if entries > table_entries else None)


def _rare_values(keys: DataFrame, counts: DataFrame) -> DataFrame:
    """``key, value``: loss difference of each of the distinct ``keys``, by the counts of all sequences."""
    contexts = counts.select("context", "context_n", "context_target").distinct()
    known = keys.join(counts.select("key", "n", "n_target"), "key", "left").withColumn("context", F.shiftright("key", 8))
    n, n_target = (F.coalesce(c, F.lit(0)) + SMOOTHING / 256 for c in ("n", "n_target"))
    value = F.log(n_target / (F.col("context_target") + SMOOTHING)) - F.log(n / (F.col("context_n") + SMOOTHING))
    return known.join(contexts, "context").select("key", value.alias("value"))


def scores(docs: DataFrame, models: Models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of each row: mean loss difference per byte; over 0 for texts like the target, 0 for empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(models.frequent)
    complete = models.counts is None

    def score(texts: pa.Array) -> pa.Array:
        totals, numbers, rare = [np.zeros(0)], [np.zeros(0, np.int64)], [pa.array([], pa.list_(pa.int64()))]
        for _, block in blocks(texts):
            keys, sizes = _sequences(block)
            values, ends = shared.value.of(keys), np.cumsum(sizes)
            others = np.zeros(0, np.int64) if complete else np.flatnonzero(~shared.value.holds(keys))
            values[others] = 0.0
            sums = np.concatenate([[0.0], np.cumsum(values)])
            totals.append(sums[ends] - sums[ends - sizes])
            numbers.append(sizes)
            cuts = np.searchsorted(others, np.concatenate([[0], ends]))
            rare.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(keys[others], pa.int64())))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(totals)), pa.array(np.concatenate(numbers), pa.int64()), pa.concat_arrays(rare)], names=["total", "size", "rare"])

    found = F.arrow_udf(score, "struct<total: double, size: long, rare: array<long>>")(F.col(text_col).cast("string"))
    rows = docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
    if not complete:
        rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
        sought = rows.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("times"))
        values = _rare_values(sought.select("key").distinct(), models.counts)
        others = sought.join(values, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("value")).alias("others"))
        rows = rows.join(others, "row", "left").withColumn("total", F.col("total") + F.coalesce("others", F.lit(0.0)))
    return rows.select("doc_id", (F.col("total") / F.greatest("size", F.lit(1))).alias("score"))
