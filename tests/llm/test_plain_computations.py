"""Corpus operators on stored documents and pages, against the same results worked out one by one in plain Python."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm.licenses import PHRASES, TEMPLATES, find_licences
from tarmac.llm.quality import judge_quality
from tarmac.llm.warc import captured_payloads, read_archives, write_archives


@pytest.fixture(scope="module")
def documents(spark, root):
    return spark.read.parquet(f"{root}/sf0.01/documents.parquet")


def _lines(text: str) -> list[str]:
    return [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]


def _plain_quality(rows, limit: int, share: float) -> dict[int, tuple]:
    key = lambda x: re.sub("[0-9]+", "0", x.strip(" \t\r\x0b\x0c").lower())
    texts, users = defaultdict(set), defaultdict(set)
    for r in rows:
        texts[r.source].add(r.text)
        for line in _lines(r.text):
            users[r.source, key(line)].add(r.text)
    frequent = {k for k, v in users.items() if len(v) > limit and len(v) > share * len(texts[k[0]])}
    out = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        removed = [x for x in _lines(r.text) if (r.source, key(x)) in frequent]
        own = len(words) - sum(len(re.findall(r"[^\x20\x09-\x0D]+", x)) for x in removed)
        failed = len(words) < 10 or 5 * len(repeated) > len(words)
        kept = not failed and (not removed or 2 * own >= len(words))
        out[r.doc_id] = (len(words), len(repeated), len(_lines(r.text)) - len(set(_lines(r.text))), own, failed, kept)
    return out


def test_quality_verdicts(spark, documents):
    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 7))
    # made-up pages of one host: a long common line, and few or many words of their own
    footer = " ".join(word() for _ in range(12))
    pages = [(10_000 + i, f"{footer}\n" + " ".join(word() for _ in range(4 if i % 2 else 40)), "made-up") for i in range(40)]
    docs = documents.select("doc_id", "text", "source").unionByName(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    found = {r.doc_id: (r.n_words, r.n_repeat_words, r.n_dup_lines, r.own_words, r.base_failed, r.kept) for r in judge_quality(docs, line_limit=2).collect()}
    assert found == _plain_quality(docs.collect(), 2, 0.05)
    assert [found[i][-2:] for i in (10_000, 10_001)] == [(False, True), (False, False)]  # the method alone rejects the second


def test_licence_notices(spark, documents):
    rng = np.random.default_rng(10)
    notices = []
    for i in range(300):  # notices with changed words between other text, made up for the test
        _, _, text = TEMPLATES[i % len(TEMPLATES)]
        own = [w if rng.random() > 0.25 else "other" for w in text.split()]
        notices.append((10_000 + i, " ".join(["the of"] * int(rng.integers(4)) + own + ["software and"] * int(rng.integers(4)))))
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(notices, "doc_id long, text string"))
    found = dict(docs.select("doc_id", find_licences(docs).alias("f")).select("doc_id", "f.labels").collect())
    seen = 0
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        joined = f" {' '.join(words)} "
        labels = {label for phrase, label in PHRASES.items() if f" {phrase} " in joined}
        for label, key, text in TEMPLATES:
            template = text.split()
            for begin in range(-len(template), len(words)) if f" {key} " in joined else ():
                at = [begin + q for q, w in enumerate(template) if 0 <= begin + q < len(words) and words[begin + q] == w]
                inside = f" {' '.join(words[max(begin, 0) : begin + len(template)])} "
                if len(at) >= 0.6 * len(template) and f" {key} " in inside:
                    labels.add(label)
        assert found[r.doc_id] == sorted(labels), r
        seen += bool(labels)
    assert seen > 50


def test_page_payloads(spark, root, tmp_path):
    pages = spark.read.parquet(f"{root}/sf0.001/pages.parquet").select("page_id", "url", "html")
    pages = pages.unionByName(pages.limit(5)).unionByName(pages.limit(5)).unionByName(spark.createDataFrame([(-1, None, None), (-2, "http://a/", "")], pages.schema))
    write_archives(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").cast("binary").alias("payload")), str(tmp_path / "w"))
    found = captured_payloads(read_archives(spark, str(tmp_path / "w"))).collect()
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = {}
    for page_id, payload in sorted(rows):
        first.setdefault(payload, page_id)
    digest = lambda x: base64.b32encode(hashlib.sha1(x).digest()).decode()
    assert Counter((r.capture_id, r.payload_bytes, r.payload_digest) for r in found) == Counter((i, len(p), digest(p)) for i, p in rows)
    payloads = {digest(p): i for p, i in first.items()}
    assert all(r.refers_to == (payloads[r.payload_digest] if r.record_type == "revisit" else None) for r in found)
    assert Counter(r.payload_digest for r in found if r.record_type == "response") == Counter(payloads.keys())


def test_one_of_several_equal_documents_stays(spark, documents, root):
    docs = documents.limit(50).unionByName(documents.limit(1)).unionByName(documents.limit(1))
    kept = corpus_pipeline.distinct(spark, docs, f"{root}/sf0.01")
    assert kept.count() == kept.select("doc_id").distinct().count() > 40
    assert corpus_pipeline.quality_rules(spark, docs.drop("n_chars"), f"{root}/sf0.01").columns == [c for c in docs.columns if c != "n_chars"]
