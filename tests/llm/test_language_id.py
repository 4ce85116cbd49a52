"""Language models against a plain computation with dictionaries, and on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import language_id
from tarmac.llm.jobs import languages

#: Made-up texts of two invented languages.
TEXTS = {"aa": ["Banana bandana, ban!", "A ban and a band", "nada 12 nada"], "bb": ["Züge über Züge", "über Brücken", "trüb"]}


def _letters(text: str) -> str:
    return "".join(c.lower() if c.isalpha() else " " for c in text)


def _symbols(text: str) -> str:
    words = _letters(text).split()
    return " " * 4 + " ".join(words) + (" " if words and not text[-1].isalpha() else "")


def _plain_bits(texts: list[str], letters: int, text: str) -> float:
    """Bits per character by the definition of interpolated Kneser-Ney smoothing."""
    counts = {5: Counter(s[i - 4 : i + 1] for s in map(_symbols, texts) for i in range(4, len(s)))}
    for k in (4, 3, 2, 1):
        counts[k] = Counter(s[1:] for s in counts[k + 1])
    totals, kinds, discount = defaultdict(int), Counter(), {}
    for k, c in counts.items():
        for s, n in c.items():
            totals[k, s[:-1]] += n
            kinds[k, s[:-1]] += 1
        ones, twos = (sum(n == x for n in c.values()) for x in (1, 2))
        discount[k] = min(0.9, max(0.1, ones / max(1, ones + 2 * twos)))

    def p(s: str) -> float:
        k = len(s)
        lower = p(s[1:]) if k > 1 else 1 / letters
        total = totals.get((k, s[:-1]), 0)
        return (max(counts[k][s] - discount[k], 0) + discount[k] * kinds[k, s[:-1]] * lower) / total if total else lower

    s = _symbols(text)
    return -sum(math.log2(p(s[i - 4 : i + 1])) for i in range(4, len(s))) / (len(s) - 4)


@pytest.mark.parametrize("text", ["Banana über", "  zzz", "a", "BAN, ban."])
def test_bits_follow_the_definition(text):
    names = sorted(TEXTS)
    batch = pa.RecordBatch.from_arrays([pa.array([x for x in names for _ in TEXTS[x]]), pa.array([t for x in names for t in TEXTS[x]])], names=["lang", "text"])
    rows = pa.Table.from_batches(language_id._count([batch]))
    lang = np.array([names.index(x) for x in rows["lang"].to_pylist()])
    models = language_id.CharacterModels(lang, [rows[f"h{k}"].to_numpy().view(np.uint64) for k in range(1, 6)], rows["n"].to_numpy(), names)
    letters = len({c for x in names for t in TEXTS[x] for c in _symbols(t)[4:]}) + 1
    found, sizes = models.bits(pa.array(["1 2", text, None]))
    assert sizes.tolist() == [0, len(_symbols(text)) - 4, 0]
    assert found[1] == pytest.approx([_plain_bits(TEXTS[x], letters, text) for x in names], rel=1e-5)


def test_held_out_documents(spark, root):
    found = languages(spark, f"{root}/sf0.01").join(spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(found) > 250
    assert (found["lang_pred"] == found["lang"]).mean() > 0.98
    assert found["accepted"].mean() > 0.9 and found["score"].between(0, 1).all()


def test_unusual_texts(spark):
    texts = [None, "", "123 --- !", "über " * 60_000, "Banana", "Banana", "日本語" * 50]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labelled = spark.createDataFrame([(i, x, t) for i, (x, t) in enumerate([(x, t) for x in TEXTS for t in TEXTS[x] * 9] + [(None, "x"), ("cc", None), ("dd", "")])], "doc_id long, lang string, text string")
    identifier = language_id.learn(labelled)
    found = [r[0] for r in docs.coalesce(1).select(language_id.identify(docs, identifier)).collect()]
    assert [r["lang"] for r in found][:6] == ["und", "und", "und", "bb", "aa", "aa"]
    assert found[4] == found[5] and not found[6]["accepted"] and found[0]["score"] == 0.0
    nothing = language_id.learn(labelled.limit(0))
    assert {r[0]["lang"] for r in docs.select(language_id.identify(docs, nothing)).collect()} == {"und"}
    assert docs.limit(0).select(language_id.identify(docs, identifier)).count() == 0
