"""Monthly passenger profiles per key, built with one aggregation.

A profile is the twelve monthly sums of one calendar year, computed as twelve
conditional sums in a single grouped aggregation (partial aggregation on every
task, one shuffle), rather than by joining a month grid back to monthly totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = list(range(1, 13))


def month_column(m: int) -> str:
    return f"m{m:02d}"


def monthly_profile(df: DataFrame, key: str, date_col: str, measure: str, year: int) -> DataFrame:
    """One row per ``key`` with rows in ``year``: ``m01`` .. ``m12`` (0 for empty months) and ``total``."""
    d = F.col(date_col)
    in_year = df.where(F.year(d) == F.lit(year))
    sums = [
        F.coalesce(F.sum(F.when(F.month(d) == F.lit(m), F.col(measure))), F.lit(0)).cast("bigint").alias(month_column(m))
        for m in MONTHS
    ]
    wide = in_year.groupBy(key).agg(*sums)
    total = sum((F.col(month_column(m)) for m in MONTHS[1:]), F.col(month_column(1)))
    return wide.withColumn("total", total)


def profile_to_rows(profile: DataFrame, keep: Sequence[str], months: Sequence[int] = MONTHS) -> DataFrame:
    """Turn ``m01`` .. ``m12`` columns into rows ``(mes, pasajeros)``, keeping ``keep`` columns."""
    cells = F.array(
        *[F.struct(F.lit(m).alias("mes"), F.col(month_column(m)).alias("pasajeros")) for m in months]
    )
    return profile.select(*keep, F.inline(cells))


def peak_month(profile: DataFrame) -> Column:
    """Struct (value, -month) of the busiest month; the earlier month wins a tie."""
    return F.greatest(*[F.struct(F.col(month_column(m)).alias("v"), F.lit(-m).alias("neg_mes")) for m in MONTHS])


def low_month(profile: DataFrame) -> Column:
    """Struct (value, month) of the quietest month; the earlier month wins a tie."""
    return F.least(*[F.struct(F.col(month_column(m)).alias("v"), F.lit(m).alias("mes")) for m in MONTHS])


def season_index(months: Sequence[int]) -> Column:
    """Mean monthly index of the given months relative to the average month (1.0 = flat)."""
    part = sum((F.col(month_column(m)) for m in months[1:]), F.col(month_column(months[0])))
    return (part / F.lit(len(months))) / (F.col("total") / F.lit(12.0))
