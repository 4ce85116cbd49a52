"""Distances between sources against SQL that compares all terms of all sources."""

from __future__ import annotations

from importlib import resources

import duckdb

from tarmac.llm.source_divergence import source_divergence

STATEMENT = resources.files("tarmac.llm").joinpath("source_divergence.sql").read_text(encoding="utf-8")

#: Made-up documents: null columns, a source without terms, a term in several chunks of one document, a repeated row.
ROWS = [
    ("en", "a", "The the, THE! cat"), ("en", "a", "the dog-dog cat"), ("en", "b", "dog (the) bird"), ("en", "b", "dog cat x bird"), ("en", "c", "123 --- \n"), ("en", "c", None),
    ("de", "a", "Übung übung Straße"), ("de", "b", "Übung Straße"), ("de", "b", "Übung"), ("de", "b", "Übung"),
    (None, None, "lone lone lone"), (None, "a", None), ("fr", None, "un deux"), ("fr", "", "un-un un"), ("fr", "z", "un"),
    ("en", "long", "the cat " * 30_000), ("en", "long", "x" * 200_000),
]


def _expected(table) -> list[tuple]:
    with duckdb.connect() as con:
        con.register("documents", table)
        return sorted(con.sql(STATEMENT).fetchall())


def test_distances_equal_those_over_all_terms(spark):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in ROWS], "lang string, source string, text string, term string, n int")
    assert sorted(map(tuple, source_divergence(docs).collect())) == _expected(docs.toArrow())
    assert source_divergence(docs.limit(0)).count() == 0


def test_distances_of_a_corpus(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    assert sorted(map(tuple, source_divergence(docs).collect())) == _expected(docs.select("lang", "source", "text").toArrow())
