"""Bounded-memory summaries for very large inputs.

Distinct counts, quantiles and frequent items use Spark's built-in sketches (HyperLogLog++,
Greenwald-Khanna and a frequent-items sketch).  All are aggregate buffers of fixed size that each task
fills from its own rows and that are merged after the shuffle, so a group
holding a third of all rows costs one small buffer per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the Greenwald-Khanna quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Items that a frequent-items sketch counts at once; counts are off by at most 3.5 in so many of all rows.
ITEMS_TRACKED = 10_000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: str | Column, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(c, list(probabilities), accuracy)


def approx_median(c: str | Column, accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(c, 0.5, accuracy)


def frequent_items(c: str, tracked: int = ITEMS_TRACKED) -> Column:
    """The most frequent values of column ``c`` as an array of ``item, count``, with estimated counts."""
    return F.expr(f"approx_top_k(`{c}`, {tracked}, {tracked})")
