"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The learner keeps a rate per coordinate and drives most weights to exactly zero, so the model is a short list
of weights that is sent to every executor.  Its size is bounded by the number of hash buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import blocks, mix, words

#: Buckets that features are hashed to.
BUCKETS = 1 << 20
#: About so many labelled documents are learnt from; with more labels, a fixed pseudo-random part of them.
MAX_EXAMPLES = 16_000

_ALPHA, _BETA, _L1, _L2 = 1.0, 1.0, 3.0, 1.0
_SECOND, _SKIPPED = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word, word pair and pair with one word skipped, of one block."""
    found = words(texts)
    h, owner = found.hashes, found.owner()
    pairs = mix(h[:-1] + h[1:] * _SECOND)[owner[:-1] == owner[1:]]
    skips = mix(h[:-2] + h[2:] * _SKIPPED)[owner[:-2] == owner[2:]]
    buckets = np.concatenate([h, pairs, skips]) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int32), np.concatenate([owner, owner[:-1][owner[:-1] == owner[1:]], owner[:-2][owner[:-2] == owner[2:]]])


def _distinct(buckets: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets, and where those of text ``i`` begin."""
    keys = np.sort(owner.astype(np.int64) << 32 | buckets)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys & 0xFFFFFFFF).astype(np.int32), np.searchsorted(keys >> 32, np.arange(n + 1))


def _feature_lists(texts: pa.Array) -> pa.Array:
    parts = []
    for _, block in blocks(texts):
        buckets, bounds = _distinct(*_features(block), len(block))
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(buckets)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def ftrl(examples: Iterator[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after one pass over ``(buckets, label)``; the last weight is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= _L1, 0.0, (np.sign(zi) * _L1 - zi) / ((_BETA + np.sqrt(ni)) / _ALPHA + _L2))

    for buckets, label in examples:
        at = np.append(buckets, BUCKETS)
        zi, ni = z[at], n[at]
        w = weights(zi, ni)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        squared = gradient * gradient
        z[at] = zi + gradient - (np.sqrt(ni + squared) - np.sqrt(ni)) / _ALPHA * w
        n[at] = ni + squared
    return weights(z, n)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def examples() -> Iterator[tuple[np.ndarray, int]]:
        for batch in batches:
            lists = batch.column("features")
            for i, label in enumerate(batch.column("label").to_pylist()):
                yield lists[i].values.to_numpy(), label

    weights = ftrl(examples())
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array(weights[kept], pa.float64())], names=["bucket", "weight"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Weights learnt from the labelled documents, one per bucket and a bias.

    Labels that are null are ignored; of several labels of one document the largest counts.  About
    ``max_examples`` documents are learnt from at most, chosen by a hash of their id; their features go through
    one task in a fixed order.  Without labels all weights are zero.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    share = min(1.0, max_examples / max(1, known.count()))
    order = F.xxhash64("id", F.lit("order"))
    chosen = known.where(F.pmod(order, F.lit(1_000_000)) < round(1_000_000 * share)).select("id", "label", order.alias("place"))
    examples = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(chosen), "id")  # at most about max_examples rows
        .select("label", "place", F.arrow_udf(_feature_lists, "array<int>")("text").alias("features"))
        .repartition(1)
        .sortWithinPartitions("place")
    )
    found = examples.select("label", "features").mapInArrow(_learn, "bucket int, weight double").toArrow()
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[found.column("bucket").to_numpy()] = found.column("weight").to_numpy()
    return weights


def scorer(docs: DataFrame, weights: np.ndarray):
    """Function of a text column: the chance, from 0 to 1, that a text is toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        w, parts = shared.value, [np.zeros(0)]
        for _, block in blocks(texts):
            buckets, owner = _features(block)
            used = w[buckets] != 0
            buckets, bounds = _distinct(buckets[used], owner[used], len(block))
            sums = np.concatenate([[0.0], np.cumsum(w[buckets], dtype=np.float64)])
            parts.append(1 / (1 + np.exp(-np.clip(sums[bounds[1:]] - sums[bounds[:-1]] + w[BUCKETS], -30, 30))))
        return pa.array(np.concatenate(parts))

    return F.arrow_udf(score, "double")


def toxicity(text: str | Column, docs: DataFrame, labels: DataFrame, **columns: str) -> Column:
    """Score column for the texts of ``docs``, by a model learnt from ``labels`` (see :func:`train`)."""
    return scorer(docs, train(docs, labels, **columns))(F.col(text).cast("string") if isinstance(text, str) else text)
