"""Pipeline from raw documents to packed training sequences.

Each stage gets what the stage before it kept, written as Parquet and read again, and returns the columns of
``documents``; the last returns the packed pieces.  Run all of it with :func:`run`.

Documents are told apart by ``doc_id``.  Rows without one go in the first stage; rows that share one are judged
together, stay if any of them passes, and are cut down to one with the near duplicates.  Null texts count as empty and fail the quality rules.  An empty table
gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.contamination import contaminated
from tarmac.llm.jobs import TOXIC
from tarmac.llm.near_duplicates import near_duplicate_classes
from tarmac.llm.packing import pack_documents
from tarmac.llm.quality import judge_quality, without_lines
from tarmac.llm.toxicity import toxicity
from tarmac.operators.relational import checkpointed
from tarmac.session import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their host."""
    verdicts = judge_quality(docs).where("kept").groupBy("doc_id").agg(F.first("boilerplate").alias("boilerplate"))
    kept = docs.alias("d").join(verdicts.alias("v"), F.col("d.doc_id") == F.col("v.doc_id"))
    text = without_lines(F.col("d.text"), F.col("v.boilerplate"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return kept.select(*(changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns))


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not called toxic."""
    score = toxicity("text", docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score < TOXIC)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    firsts = near_duplicate_classes(docs).select(F.col("class_id").alias("doc_id")).distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").select(*docs.columns)
    repeated = checkpointed(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    one = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(F.struct(*(F.col(f"`{c}`") for c in docs.columns)), F.coalesce("text", F.lit(""))).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(one.select("row.*"))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contaminated(docs, benchmark, into="_overlaps").where(F.size("_overlaps") == 0).drop("_overlaps")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", harmless),
    ("near duplicates", distinct),
    ("benchmark decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result to the session's shared folder."""
    root = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
