"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule names a host and the beginning of a path, and fits the host with all its subdomains.  Written with the host
reversed (``org.example`` before the path), the URLs that a rule fits form one interval of the sorted keys, and the
intervals of two rules are either nested or apart.  Rules and URLs are sorted together and swept once: every rule
opens and closes a level, and the last rule opened at the current level is the innermost one that fits.

The URLs are dealt over the partitions by a hash, each with its own copy of the rules, so a host with most of the
URLs is spread like any other and no list of rules has to fit into memory.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RULE = "struct<length: int, rule: string, verdict: string>"


def url_host(url: Column) -> Column:
    """Host of a URL: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of a URL: after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null or where there is none."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _key(labels: Column, path: Column) -> Column:
    """Sort key: the host's labels from the last to the first, then the path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("\0"), path).cast("binary")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in place of columns of these names.

    ``rules`` has ``host, path, verdict``.  The longest rule that fits (host and path together) decides; of equal
    rules with different verdicts the last in the alphabet, so ``block`` before ``allow``.  Where none fits, or the
    URL is null or has no ``://``, ``rule`` is null and the verdict is ``default``.  Repeated rows keep their places.
    """
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fit = (
        rules.where("host is not null and host != ''").groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
        .withColumn("labels", F.split("host", r"\."))
        .withColumn("rule", F.concat("host", "path"))
    )
    labels, longest = fit.agg(F.coalesce(F.max(F.size("labels")), F.lit(1)), F.coalesce(F.max(F.length("path")), F.lit(0))).first()
    urls = pages.withColumns({"host": url_host(F.col(f"`{url_col}`")), "path": url_path(F.col(f"`{url_col}`"))})

    # each different host and beginning of a path once, under every parent domain that a rule could name
    host_labels = F.split("host", r"\.")
    begins = urls.select("host", F.left("path", F.lit(longest)).alias("begin")).distinct()
    points = begins.select(
        F.pmod(F.xxhash64("host", "begin"), F.lit(partitions).cast("long")).alias("part"), "host", "begin",
        F.explode(F.sequence(F.lit(1), F.least(F.size(host_labels), F.lit(labels)))).alias("n"),
    ).select("part", _key(F.slice(host_labels, -F.col("n"), F.col("n")), F.col("begin")).alias("key"), F.lit(1).alias("turn"), F.lit(0).alias("step"), F.lit(None).cast(_RULE).alias("rule"), "host", "begin")
    opened = fit.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(partitions - 1).cast("long"))).alias("part"),
        _key(F.col("labels"), F.col("path")).alias("key"),
        F.struct(F.length("rule").alias("length"), "rule", "verdict").cast(_RULE).alias("rule"),
    )
    nobody = [F.lit(None).cast("string").alias(c) for c in ("host", "begin")]
    events = (
        points.unionByName(opened.select("part", "key", F.lit(0).alias("turn"), F.lit(1).alias("step"), "rule", *nobody))
        # the byte FF follows every character, so this ends the interval of all keys that begin with the rule's
        .unionByName(opened.select("part", F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(0).alias("turn"), F.lit(-1).alias("step"), F.lit(None).cast(_RULE).alias("rule"), *nobody))
    )
    so_far = (Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("level", F.sum("step").over(Window.partitionBy("part").orderBy("key", "turn").rowsBetween(*so_far))).withColumn(
        "active", F.last("rule", ignorenulls=True).over(Window.partitionBy("part", "level").orderBy("key", "turn").rowsBetween(*so_far))
    )
    judged = swept.where("turn = 1 and level > 0").groupBy("host", "begin").agg(F.max("active").alias("fit"))
    return (
        urls.alias("u")
        .join(judged.alias("j"), (F.col("u.host") == F.col("j.host")) & (F.left(F.col("u.path"), F.lit(longest)) == F.col("j.begin")), "left")
        .select(*(F.col(f"u.`{c}`") for c in urls.columns if c not in ("rule", "verdict")), F.col("j.fit.rule").alias("rule"), F.coalesce("j.fit.verdict", F.lit(default)).alias("verdict"))
    )
