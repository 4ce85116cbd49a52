"""Corpus operators on small made-up texts, against brute force, round trips and held-out labels."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import language_model, toxicity
from tarmac.llm.contamination import contaminated
from tarmac.llm.licenses import TEMPLATES, find_licences
from tarmac.llm.near_duplicates import near_duplicate_classes
from tarmac.llm.packing import fill_windows, pack_documents
from tarmac.llm.quality import judge_quality, text_measures, without_lines
from tarmac.llm.tokens import Encoder
from tarmac.llm.words import word_hash, words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts with unusual content.
ODD = [None, "", " ", "\n\n", "a", "A b", "Ünï ÜNÏ", "x" * 3000, "one two three four five six " * 300, "one two three four five six " * 300, "日本語 テスト", "!!! ???", "\u0000 z"]


def _docs(spark, texts, **columns):
    rows = [(i, t, "host", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").withColumns({k: F.lit(v) for k, v in columns.items()})


def _random_text(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(3, 9))) for _ in range(n))


@given(st.lists(st.text(alphabet=st.sampled_from("aÉé1 .-'_\n日"), max_size=12), min_size=1, max_size=6))
@settings(max_examples=100, deadline=None)
def test_words_match_the_pattern(texts):
    found = words(pa.array(texts))
    for i, text in enumerate(texts):
        expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        assert found.hashes[found.bounds[i] : found.bounds[i + 1]].tolist() == [word_hash(w) for w in expected]


@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("ab's'tllre  \n\t1!"), st.characters(codec="utf-8")), max_size=15), min_size=1, max_size=5))
@example(["a b", "a <|endoftext|> b", "", "<|endoftext|><|endoftext|>", "it's"])  # made up for the test
@settings(max_examples=100, deadline=None)
def test_ids_equal_those_of_the_tokenizer(texts):
    reference = Tokenizer.from_file(VOCABULARY)
    found = ENCODER.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert found.ids[found.bounds[i] : found.bounds[i + 1]].tolist() == reference.encode(text, add_special_tokens=False).ids


ENCODER = Encoder(VOCABULARY)


@given(st.lists(st.integers(1, 31), max_size=60))
def test_windows_are_full_and_hold_every_token_once(lengths):
    full, left = fill_windows([(n, i, 0) for i, n in enumerate(lengths)], (32, 16, 8), last=True)
    assert not left
    seen = sorted((key, start, n) for size, inside in full for key, start, n in inside)
    assert all(sum(n for _, _, n in inside) == size and size & (size - 1) == 0 for size, inside in full)
    for key, total in enumerate(lengths):
        at = 0
        for _, start, n in (s for s in seen if s[0] == key):
            assert start == at
            at += n
        assert at == total


def test_packing_keeps_every_id(spark):
    docs = _docs(spark, ODD, length="clash", start="clash")
    rows = pack_documents(docs).orderBy("doc_id", "start").collect()
    reference = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(ODD):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    assert pack_documents(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    texts = [_random_text(rng, 40) + (" nasty insult" if i % 4 == 0 else "") for i in range(600)]
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None)], "doc_id long, toxic int")
    scores = dict(docs.select("doc_id", toxicity.toxicity("text", docs, labels)).collect())
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    assert docs.select(toxicity.toxicity("text", docs, labels.limit(0))).distinct().count() == 1


def test_texts_that_only_resemble_their_origin_are_one_class(spark):
    # made up: two separate words are changed per copy, which leaves 0.84 to the origin and 0.70 between copies
    rng = np.random.default_rng(3)
    origin = _random_text(rng, 120).split()
    texts = []
    for i in range(40):
        copy = list(origin)
        for at in rng.choice(20, 2, replace=False) * 6:
            copy[at + 2] = f"changed{i}"
        texts.append(" ".join(copy))
    found = near_duplicate_classes(_docs(spark, [*texts, " ".join(origin)]))
    assert found.select("class_id", "class_size").distinct().collect() == [(0, 41)]


def test_near_duplicates_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    texts = [*ODD]
    for _ in range(25):
        base = _random_text(rng, 150).split()
        for edits in (0, 0, 1, 2, 40):
            copy = list(base)
            for at in rng.integers(0, 150, edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in near_duplicate_classes(_docs(spark, texts, node=1, key=2)).collect()}
    assert len(rows) == len(texts)

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    sets = [shingles(t) for t in texts]
    for i in range(len(ODD), len(texts)):
        for j in range(len(ODD), i):
            similarity = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
            if similarity >= 0.8:
                assert rows[i].class_id == rows[j].class_id
            if similarity < 0.3:
                assert rows[i].class_id != rows[j].class_id
    assert rows[8].class_id == rows[9].class_id == 8 and rows[0].class_id == rows[1].class_id == 0
    assert near_duplicate_classes(_docs(spark, ODD).limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_benchmark_passages_are_found_with_changed_words(spark, block_bytes):
    rng = np.random.default_rng(3)
    items = [_random_text(rng, n) for n in (9, 20, 40, 3)]
    changed = items[2].split()
    changed[7] = changed[20] = "other"
    texts = [*ODD, f"{_random_text(rng, 30)} {items[1].upper()}. {_random_text(rng, 30)}", " ".join(changed), items[0], items[3], _random_text(rng, 500), items[1]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    found = contaminated(_docs(spark, texts), benchmark, block_bytes=block_bytes).select("doc_id", F.explode("benchmark_overlaps").alias("o")).select("doc_id", "o.*").collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_same) for r in found} == {(n, 1): (30, 20, 20), (n + 1, 2): (0, 40, 38), (n + 2, 0): (0, 9, 9), (n + 5, 1): (0, 20, 20)}
    assert contaminated(_docs(spark, texts), benchmark.limit(0)).where(F.size("benchmark_overlaps") > 0).count() == 0


def test_short_passages_are_found_wherever_words_are_changed(spark):
    rng = np.random.default_rng(7)
    items = {n: _random_text(rng, n).split() for n in (8, 9, 10, 11, 12, 15, 20)}
    texts, expected = [], set()
    for n, item in items.items():
        for places in [*combinations(range(n), 1), *combinations(range(n), 2)]:
            stretches = ((b - a, sum(a <= p < b for p in places)) for a in range(n) for b in range(a + 1, n + 1))
            if any(size - off >= max(6, min(13, -(-n * 4 // 5))) and (size - off) * 5 > size * 4 for size, off in stretches):
                expected.add((len(texts), n))
            texts.append(" ".join(["before", *("changed" if i in places else w for i, w in enumerate(item)), "after"]))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = contaminated(_docs(spark, texts), benchmark).select("doc_id", F.explode("benchmark_overlaps.item_id").alias("n")).collect()
    assert {tuple(r) for r in found} == expected


def test_licences(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = [*ODD, "Released under the MIT License. The MIT license", f"x y {notice} z", "Licensed under CC BY-NC 4.0.", "a license of mit"]
    docs = _docs(spark, texts, labels="clash")
    rows = docs.select("doc_id", find_licences(docs).alias("f")).select("doc_id", "f.*").orderBy("doc_id").collect()[len(ODD) :]
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in rows] == [(2, 3, 6, ["mit"]), (0, None, None, ["mit"]), (0, None, None, ["cc-by-nc"]), (0, None, None, [])]


def test_every_notice_of_a_text_is_found(spark):
    # made up: each document carries all notices, so none of their words is rare
    notices = {label: text for label, _, text in TEMPLATES}
    docs = _docs(spark, [f"{i} " + " and ".join(notices.values()) for i in range(3)])
    rows = docs.select(find_licences(docs).alias("f")).select("f.*").collect()
    assert [r.labels for r in rows] == [sorted(notices)] * 3


def test_quality_measures_and_boilerplate(spark):
    rng = np.random.default_rng(4)
    menu = "Home About Contact Imprint"
    texts = [*ODD, "a b c d e f a b c d e x\na\na", *(f"{menu}\n{_random_text(rng, 12)}\n{menu}" for _ in range(30)), *["same text of ten words that many copies have here\nagain"] * 30, f"{menu}\n{menu}\n{menu} "]
    docs = _docs(spark, texts, boilerplate="clash")
    m = docs.where(F.col("doc_id") == len(ODD)).select(text_measures(F.col("text")).alias("m")).select("m.*").first()
    assert tuple(m) == (14, 14, 0, 1, 10)
    rows = judge_quality(docs, line_limit=10).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    menus = rows[len(ODD) + 1 : len(ODD) + 31]
    assert all(r.kept and r.own_words == 12 and len(r.boilerplate) == 1 for r in menus)
    assert all(r.kept and not r.boilerplate for r in rows[-31:-1])  # copies are no boilerplate
    cleaned = docs.where(F.col("doc_id") == menus[0].doc_id).select(without_lines(F.col("text"), F.array(F.lit(menus[0].boilerplate[0])))).first()[0]
    assert cleaned == texts[menus[0].doc_id].split("\n")[1]


def test_all_lines_of_a_template_are_boilerplate(spark):
    rng = np.random.default_rng(6)
    template = [_random_text(rng, 4) for _ in range(20)]
    pages = ["\n".join([*template, *(_random_text(rng, 5) for _ in range(3))]) for _ in range(30)]
    rows = judge_quality(_docs(spark, pages), line_limit=10).collect()
    assert all(len(r.boilerplate) == 20 and r.own_words == 15 for r in rows)


def test_language_model_tells_held_out_texts_apart(spark):
    rng = np.random.default_rng(5)
    other = lambda: " ".join("".join(rng.choice(list("pqrstuvwxy"), 6)) for _ in range(60))
    texts = [_random_text(rng, 60) if i % 2 else other() for i in range(300)]
    docs = _docs(spark, [*texts, *ODD])
    model = language_model.learn(docs, (F.col("doc_id") < 200) & (F.col("doc_id") % 2 == 1))
    scores = dict(language_model.scores(docs, model).collect())
    assert min(scores[i] for i in range(201, 300, 2)) > max(scores[i] for i in range(200, 300, 2))
    assert scores[300] == scores[301] == 0.0


def test_language_model_scores_do_not_depend_on_the_table(spark):
    rng = np.random.default_rng(8)
    docs = _docs(spark, [*(_random_text(rng, 40) for _ in range(60)), *ODD])
    learnt = docs.where("doc_id >= 10")  # the others have sequences and contexts that were never counted
    whole, part, none = (dict(language_model.scores(docs, language_model.learn(learnt, F.col("doc_id") % 2 == 1, table_entries=n)).collect()) for n in (10**6, 500, 0))
    assert len(whole) == 60 + len(ODD) and any(whole.values())
    assert part == pytest.approx(whole) and none == pytest.approx(whole)
