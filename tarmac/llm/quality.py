"""Quality rules for documents, with line frequencies counted across the documents of each host.

Lines that stand in a large part of the different documents of one host are boilerplate.  They are removed, and documents
that mostly consist of them are rejected, as are documents that repeat themselves.  All work is done by
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import checkpointed, sized_broadcast

#: A line is boilerplate if over this part of the different documents of its host have it, and over so many of them.
LINE_SHARE = 0.05
LINE_LIMIT = 10
#: A document is depleted if boilerplate leaves it less than this part of its words.
LEAST_OWN_WORDS = 0.5
#: Documents need so many words, and at most this share of them in repeated five-word windows.
LEAST_WORDS = 10
MOST_REPEATED = 0.2

_BLANKS = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words that stand in a five-word window which the text has more than once; ``words`` as an array.

    Windows are compared by 64-bit hashes.
    """

    def covered(windows: Column) -> Column:
        def of_sorted(w: Column) -> Column:
            repeated = F.filter(w, lambda x, i: (F.get(w, i - 1)["h"] == x["h"]) | (F.get(w, i + 1)["h"] == x["h"]))
            places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
            return _let(places, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(5)), F.lit(5)).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b))

        return _let(F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), of_sorted)

    def of_words(w: Column) -> Column:
        last = F.size(w) - 4
        hashes = F.transform(F.slice(w, 1, F.greatest(last, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2), F.get(w, i + 3), F.get(w, i + 4)))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))

    return _let(words, of_words)


def text_measures(text: Column) -> Column:
    """Measures of one text as a struct; a null text counts as empty.

    ``n_words`` (runs without white space), ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one) and ``n_repeat_words`` (words in repeated five-word windows).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, _BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
        )

    return _let(words, measures)


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, outer blanks and digits."""
    return F.xxhash64(F.regexp_replace(F.lower(F.btrim(line, F.lit(" \t\r\x0b\x0c"))), "[0-9]+", "0"))


def _frequent_lines(facts: DataFrame, limit: int, share: float) -> DataFrame:
    """``host, line`` of the lines that over ``limit`` different documents and over ``share`` of those of the host have.

    Copies of a document must not make its lines look frequent, so documents with the same text count once.
    """
    hosts = facts.select("host", "copy").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all"))
    lines = facts.select("host", "copy", F.explode(F.array_distinct("lines.line")).alias("line")).distinct()
    counted = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > limit)
    return counted.join(sized_broadcast(hosts), "host").where(F.col("documents") > share * F.col("all")).select("host", "line")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", line_limit: int = LINE_LIMIT, line_share: float = LINE_SHARE) -> DataFrame:
    """One row per document with its measures and verdict.

    Returns ``doc_id``, the measures of :func:`text_measures`, ``base_failed`` (under ten words, or over a fifth of
    the words repeated), ``boilerplate`` (hashes of the lines to remove), ``own_words`` (words left without them) and
    ``kept``: false for documents that failed or are depleted.  A null host is a host of its own; null and empty
    texts have no words and fail; repeated rows each get their row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(_line_hash(x).alias("line"), _n_words(x).cast("int").alias("words")))
    facts = checkpointed(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("copy"), text_measures(text).alias("m"), lines.alias("lines"))
        .select("doc_id", "host", "copy", "m.*", "lines")
    )
    frequent = checkpointed(_frequent_lines(facts, line_limit, line_share))
    found = (
        facts.select("doc_id", "host", F.explode(F.array_distinct("lines.line")).alias("line"))
        .join(frequent, ["host", "line"])
        .groupBy("doc_id", "host").agg(F.collect_set("line").alias("boilerplate"))  # at most the lines of one document
    )
    removed = F.aggregate(F.filter("lines", lambda x: F.array_contains("boilerplate", x["line"])), F.lit(0).cast("long"), lambda a, x: a + x["words"])
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        facts.join(found, facts["doc_id"].eqNullSafe(found["doc_id"]) & (facts["host"] == found["host"]), "left")
        .select(facts["*"], F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"))
        .withColumn("own_words", F.col("n_words") - removed)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ((F.size("boilerplate") == 0) | (F.col("own_words") >= LEAST_OWN_WORDS * F.col("n_words"))))
        .drop("host", "copy", "lines")
    )


def without_lines(text: Column, boilerplate: Column) -> Column:
    """``text`` without the lines whose hashes are in ``boilerplate``."""
    return F.when(F.size(boilerplate) == 0, text).otherwise(F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(boilerplate, _line_hash(x))), "\n"))
