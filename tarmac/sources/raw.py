"""Readers for raw extracts: every column is text, named after its header.

Extracts are either delimited text (as published) or their landed copies in
Parquet.  Each file is read on its own and files are then aligned by header
name, because a single multi-path read aligns columns by position and would
silently swap values when two extracts order their headers differently.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.versions import current_version


class MissingHeadersError(ValueError):
    """A raw extract lacks headers its load needs; raised before anything is written."""


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read delimited files with a header row; every column is a nullable string.

    No schema inference: types are decided by the loads.  ``escape='"'`` keeps a
    quoted field with doubled quotes in one piece, and a byte-order mark before
    the header is dropped.  Quoted fields may hold line breaks.  A file that has any is
    read by one task; all others are split between tasks, however large they are.
    """
    options = {"header": True, "sep": sep, "quote": '"', "escape": '"', "inferSchema": False, "mode": "PERMISSIVE"}
    reader = spark.read.options(**options)
    broken = broken_rows(spark, path)
    whole, others = ([file for file, odd in broken.items() if odd == wanted] for wanted in (True, False))
    if not whole:
        return reader.csv(path)
    rows = spark.read.options(**options, multiLine=True).csv(whole)
    return rows.unionByName(reader.csv(others)) if others else rows


def broken_rows(spark: SparkSession, path: str) -> dict[str, bool]:
    """Whether a quoted field of a delimited file goes on in the next line: then some line has an odd number of quotes."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    odd = F.regexp_count("value", F.lit('"')) % 2 == 1
    return {unquote(r["file"]): r["odd"] for r in lines.groupBy("file").agg(F.bool_or(odd).alias("odd")).collect()}  # a row per file


def read_semicolon_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``;``-separated extract (movement reports, airports, states)."""
    return read_delimited(spark, path, ";")


def read_comma_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``,``-separated extract (vehicle listings); headers may contain dots."""
    return read_delimited(spark, path, ",")


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract ``name`` from ``source_dir``.

    ``name.parquet`` is read as landed text columns; ``name.csv`` as a
    ``;``-separated extract when no Parquet copy is given.
    """
    base = f"{source_dir.rstrip('/')}/{name}"
    if name.endswith(".csv"):
        return read_semicolon_csv(spark, base)
    df = spark.read.parquet(current_version(spark, f"{base}.parquet"))
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def missing_headers(df: DataFrame, required: list[str] | tuple[str, ...]) -> list[str]:
    present = set(df.columns)
    return [h for h in required if h not in present]


def require_headers(df: DataFrame, required: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """Fail fast, naming the missing headers, before any plan can write."""
    missing = missing_headers(df, required)
    if missing:
        raise MissingHeadersError(f"{table}: missing required headers {missing}")
    return df


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Append extracts by column name; duplicates stay, differing column sets fail."""
    return reduce(DataFrame.unionByName, dfs)


def header_report(spark: SparkSession, tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """One row per table and required header with whether the header is present.

    Only the schemas are inspected; no data is read.
    """
    rows = [
        (table, header, header in set(tables[table].columns))
        for table, headers in required.items()
        for header in headers
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")
