"""The corpus operators as jobs over a folder of tables, each ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality, toxic``),
``benchmark`` (``item_id, text``), ``pages`` (``page_id, url, html``) and ``embeddings`` (``vec_id, embedding``) as
Parquet datasets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import language_id, language_model, whitening
from tarmac.llm.chat import format_chats, parse_chat, unescape
from tarmac.llm.contamination import contaminated
from tarmac.llm.licenses import find_licences
from tarmac.llm.near_duplicates import near_duplicate_classes
from tarmac.llm.packing import pack_documents
from tarmac.llm.quality import judge_quality
from tarmac.llm.source_divergence import source_divergence
from tarmac.llm.toxicity import toxicity
from tarmac.llm.url_rules import judge_urls
from tarmac.operators.relational import sized_broadcast

#: A text is called toxic from this score on.
TOXIC = 0.3
#: Hosts and beginnings of paths with their verdicts.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _held_out() -> Column:
    """A fixed quarter of the documents, whose labels are not learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity("text", docs, labels.where(~_held_out())).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicate_classes(_table(spark, source_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its place there."""
    found = contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_overlaps").alias("overlap")).select("doc_id", "overlap.*")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, source_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = _table(spark, source_dir, "documents")
    found = docs.select("doc_id", find_licences(docs).alias("found")).select("doc_id", "found.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_quality(_table(spark, source_dir, "documents")).drop("boilerplate")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much every document is like those labelled as good, rather than like the corpus."""
    labels = _table(spark, source_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"))
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = language_model.learn(docs.join(sized_broadcast(labels.where("good = 1")), "doc_id", "left"), F.col("good") == 1)
    return language_model.scores(docs, model)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations rendered as training text, read back and summed up in digests.

    ``turns_sha256`` covers role and text of every turn as parsed, ``loss_chars`` and ``loss_sha256`` the text under
    the loss mask.
    """
    chats = format_chats(turns).select("conv_id", "formatted", "identical", parse_chat(F.col("formatted")).alias("turns"), F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "identical",
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(_table(spark, source_dir, "documents"))


def source_wording(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(_table(spark, source_dir, "documents"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the leading principal components, one row for each of them.

    Entries are first rounded down to a grid of 1/64; those beyond 2**46 count as that far out.  Vectors that are null,
    have null or infinite entries, or another length than most are left out.  Without variance there are no components
    and thus no rows.
    """
    table = _table(spark, source_dir, "embeddings")
    vectors = table.where(whitening.usable(F.col("embedding")))
    length = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    on_grid = lambda c: F.floor(F.greatest(F.least(c.cast("double") * 64, F.lit(2.0**52)), F.lit(-(2.0**52)))) + 1_000_000
    vectors = vectors.where(F.size("embedding") == (length["length"] if length else 0)).select("vec_id", F.transform("embedding", on_grid).alias("x"))

    model = whitening.learn(vectors, "x")
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    placed = vectors.select("vec_id", whitening.squared_deviation("x", model.sums).alias("deviation"), whitening.whitened("x", model).alias("places"))
    check = whitening.covariance(placed, "places", whitening.sum_up(placed, "places"))
    shares = F.array(*(F.lit(float(v / model.variance)) for v in model.values))
    rows = placed.select("vec_id", "deviation", F.posexplode("places").alias("place", "whitened")).withColumns({
        "component": F.col("place") + 1,
        "n": F.lit(model.sums.n).cast("long"),
        "explained": F.get(shares, F.col("place")),
        "identity_error": F.lit(float(np.abs(check - np.eye(len(check))).max())),
    })
    return rows.select(*columns)


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.identify(docs, language_id.learn(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits", "found.accepted")
