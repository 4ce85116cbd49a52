"""Data-quality steps: repeated rows, column profiles, spelling variants, orphan keys.

All of them aggregate before they shuffle (partial aggregation per map task),
so a value that fills a third of a table still sends at most one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import squeeze_upper, strip_accents
from tarmac.operators.relational import sized_broadcast


#: Bits that mark the hashes of repeated rows: 32 MB on every task, however many rows there are.
MARKS = 1 << 28


def maybe_repeated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that may occur more than once in ``columns``: all that do, and a few others.

    Only a hash per row is shuffled to find them.
    """
    place = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in columns]), F.lit(MARKS)) + 1
    hashes = df.select(F.xxhash64(*[F.col(f"`{c}`") for c in columns]).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    marked = hashes.where("_n > 1").select((F.pmod("_hash", F.lit(MARKS)) + 1).alias("_place"))
    marks = marked.groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    placed = df.withColumn("_place", place).withColumn("_bucket", F.bitmap_bucket_number("_place")).withColumn("_bit", F.bitmap_bit_position("_place"))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = placed.join(F.broadcast(marks), "_bucket").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return found.select(*[F.col(f"`{c}`") for c in df.columns])


def repeated_rows(df: DataFrame, columns: Sequence[str], out_names: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows that occur at least twice, compared on ``columns`` as exact values.

    NULL equals NULL here (grouping semantics).  ``copies`` is the number of
    occurrences.  ``out_names`` renames the compared columns in the output.
    Rows that occur once are left out before whole rows are shuffled.
    """
    names = list(out_names) if out_names else list(columns)
    grouped = maybe_repeated(df, columns).groupBy([F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)]).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") >= 2)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, empty strings and distinct non-NULL values of every text column.

    The table is unpivoted to ``(column, value)`` and counted per distinct pair
    first, so the second aggregation only sees each column's distinct values.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    none = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n long")
    per_value = per_value.unionByName(none)  # so that an empty table has its columns too
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.count("value").cast("bigint").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "empties", "distinct_values")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`column_profile` of several tables, one row per table and column."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


def spelling_variants(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """Stored spellings that fold to the same name as another spelling.

    Each exact spelling is counted first (``count_name``); only the distinct
    spellings are folded (trim, single spaces, upper case, accents removed), so
    the Python step sees a few hundred values, not the fact rows.
    """
    spellings = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("spelling")).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    folded = spellings.withColumn("normalized_name", strip_accents(squeeze_upper("spelling")))
    per_name = Window.partitionBy("normalized_name")
    return (
        folded.withColumn("_spellings", F.count(F.lit(1)).over(per_name))
        .where(F.col("_spellings") >= 2)
        .select("normalized_name", "spelling", count_name)
    )


def unmatched_keys(
    facts: DataFrame,
    key: Column,
    dim_keys: DataFrame,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate ``facts`` by ``key`` and keep keys absent from ``dim_keys`` (one column ``k``).

    The facts are aggregated first, so the anti-join only sees distinct keys;
    a NULL key never matches and forms its own group.
    """
    grouped = facts.groupBy(key.alias("k")).agg(*measures)
    known = sized_broadcast(dim_keys.select("k").distinct())
    return grouped.join(known, "k", "left_anti")


__all__ = [
    "column_profile",
    "profile_tables",
    "repeated_rows",
    "spelling_variants",
    "unmatched_keys",
]
