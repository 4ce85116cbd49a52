"""Each pipeline stage on documents with nulls, repeated rows and columns whose names the operators use too."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stage_on_unusual_rows(spark, root, number):
    folder = f"{root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    empty_rows = docs.limit(2).withColumns({name: F.lit(None).cast(kind) for name, kind in docs.dtypes})
    clashing = {"id": F.lit(1), "boilerplate": F.lit("x"), "benchmark_overlaps": F.lit(2), "host": F.lit("y")}
    unusual = docs.unionByName(docs.limit(5)).unionByName(empty_rows).withColumns(clashing)
    stage = corpus_pipeline.STAGES[number][1]
    kept = stage(spark, unusual, folder)
    assert kept.count() > 0
    assert stage(spark, unusual.limit(0), folder).count() == 0
    if number < len(corpus_pipeline.STAGES) - 1:
        assert kept.columns == unusual.columns
        assert kept.select("id", "benchmark_overlaps").distinct().collect() == [(1, 2)]


def test_one_text_stays_of_two_that_only_share_a_common_passage_with_others(spark):
    # made up: each text resembles one other; they have no run of five words in common that the rest lacks
    passage = [f"common{i}" for i in range(170)]
    texts = []
    for i in range(40):
        own = [f"own{i}x{at}" for at in range(30)]
        changed = [f"new{i}x{at}" if at % 5 == 0 else w for at, w in enumerate(own)]
        texts += [(2 * i, " ".join(passage + own)), (2 * i + 1, " ".join(passage + changed))]
    kept = corpus_pipeline.distinct(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 80, 2))
