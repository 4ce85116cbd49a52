"""Groups of near copies that only resemble their origin, and recall against all pairs."""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm.near_duplicates import _first_pairs, _pairs_apart, _summary, near_duplicate_classes


def _words(rng, n: int) -> list[str]:
    return ["".join(rng.choice(list("abcdefghij"), rng.integers(3, 9))) for _ in range(n)]


@pytest.mark.parametrize(("copies", "changes", "least"), [(4000, 2, 1.0), (300, 10, 0.95)])
def test_large_group_around_one_origin(spark, copies, changes, least):
    # made up: every copy has other words changed; with ten of 120, copies don't resemble each other
    rng = np.random.default_rng(3)
    origin = _words(rng, 120)
    texts = []
    for i in range(copies):
        copy = list(origin)
        for at in rng.choice(120, changes, replace=False):
            copy[at] = f"changed{i}"
        texts.append((i, " ".join(copy)))
    docs = spark.createDataFrame([*texts, (copies, " ".join(origin))], "doc_id long, text string")
    largest = near_duplicate_classes(docs).toPandas()["class_size"].max()
    assert largest >= least * (copies + 1)


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(40):
        base = _words(rng, int(rng.integers(60, 200)))
        for share in (0, 0.01, 0.03, 0.06, 0.1, 0.3):
            copy = [f"new{rng.integers(10**6)}" if rng.random() < share else w for w in base]
            at = int(rng.integers(len(copy)))
            texts.append(copy[:at] + _words(rng, int(share * 30)) + copy[at:])
    classes = dict(near_duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).select("doc_id", "class_id").collect())
    found = linked = 0
    for i, a in enumerate(texts):
        for j in range(i // 6 * 6, i):
            kept = sum(b.size for b in SequenceMatcher(None, texts[j], a, autojunk=False).get_matching_blocks())
            if kept / (len(a) + len(texts[j]) - kept) >= 0.8:
                linked += 1
                found += classes[i] == classes[j]
        assert all(classes[i] != classes[j] for j in range(i // 6 * 6))
    assert linked > 200 and found >= 0.95 * linked


def test_links_inside_a_bucket_of_other_texts(spark):
    # made up: all texts share a long passage; besides it, each resembles only one other, without a common run of five words
    rng = np.random.default_rng(7)
    passage = _words(rng, 170)
    texts = []
    for i in range(40):
        own = _words(rng, 30)
        changed = [f"new{i}x{at}" if at % 5 == 0 else w for at, w in enumerate(own)]
        texts += [(2 * i, " ".join(passage + own)), (2 * i + 1, " ".join(passage + changed))]
    classes = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.class_size) for r in classes} == {(i, i // 2 * 2, 2) for i in range(80)}


def test_all_pairs_of_a_bucket_of_three_meet(spark):
    # the smallest node is the most central one too
    shared = spark.createDataFrame([(7, 1, 3, 30), (7, 2, 3, 20), (7, 3, 3, 10)], "key long, node long, size long, rank long")
    assert {tuple(r) for r in _first_pairs(shared).collect()} == {(1, 2), (1, 3), (2, 3)}


def test_long_texts_of_a_bucket_that_differ_in_frequent_words_need_no_alignment(spark):
    # made up: a common passage of 500 words, then 150 frequent ones, each of them an even number of times
    rng = np.random.default_rng(11)
    passage, frequent = _words(rng, 500), _words(rng, 60)
    texts = [" ".join(passage + list(np.repeat(rng.choice(frequent, 5, replace=False), 30))) for _ in range(60)]
    texts += [text + " end" for text in texts[:3]]
    found = _summary(pa.array(texts)).to_pylist()
    summaries = spark.createDataFrame([(i, s["n_words"], bytearray(s["bits"])) for i, s in enumerate(found)], "node long, n_words long, bits binary")
    apart = spark.createDataFrame([(7, i, i, len(texts)) for i in range(len(texts))], "key long, node long, class_id long, size long")
    pairs = {(r.first, r.node) for r in _pairs_apart(apart, summaries, 100).collect()}
    assert {(0, 60), (1, 61), (2, 62)} <= pairs and len(pairs) < 200  # of 1,953
