"""Daily prices suggested from comparable vehicles.

The model is a table of mean prices at three levels of detail: make; make and model; make, model, type and year.
From the second level on a mean is drawn towards that of the level above, the more so the fewer vehicles it has, so a
single odd price moves little.  On the vehicles it was learnt from, no level fits worse than the one above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.relational import checkpointed, sized_broadcast

LEVELS = (("make",), ("make", "model"), ("make", "model", "type", "year"))
KEYS = LEVELS[-1]
#: Number of vehicles that the mean of the level above counts as.
PRIOR = 3.0


def learn_daily_rates(rentals: DataFrame) -> DataFrame:
    """The price model: ``level, make, model, type, year, rate``.

    Level 0 is one row with the mean of all prices.  NULL attributes are values of their own.  Without any price the
    model is empty.
    """
    priced = rentals.where(F.col("rate_daily").isNotNull())
    groups = checkpointed(priced.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("rate_daily").alias("total")))
    rate = None
    for level, keys in enumerate(LEVELS, 1):
        within = Window.partitionBy(*keys)
        n, total = F.sum("n").over(within), F.sum("total").over(within)
        groups = groups.withColumn(f"rate{level}", total / n if rate is None else (total + PRIOR * F.col(rate)) / (n + PRIOR))
        rate = f"rate{level}"

    types = {c: rentals.schema[c].dataType for c in KEYS}
    model = groups.agg((F.sum("total") / F.sum("n")).alias("rate")).where("rate is not null").select(
        F.lit(0).alias("level"), *(F.lit(None).cast(types[c]).alias(c) for c in KEYS), "rate"
    )
    for level, keys in enumerate(LEVELS, 1):
        means = groups.groupBy(*keys).agg(F.first(f"rate{level}").alias("rate"))
        model = model.unionByName(means.select(F.lit(level).alias("level"), *((F.col(c) if c in keys else F.lit(None).cast(types[c])).alias(c) for c in KEYS), "rate"))
    return model


def suggest_daily_rates(listings: DataFrame, model: DataFrame) -> DataFrame:
    """``listings`` with ``suggested_rate``, taken from the most detailed level of ``model`` that knows the vehicle."""
    overall = model.where("level = 0").select("rate").first()
    found = listings
    for level, keys in enumerate(LEVELS, 1):
        means = model.where(F.col("level") == level).select(*(F.col(c).alias(f"_{c}{level}") for c in keys), F.col("rate").alias(f"_rate{level}"))
        found = found.join(sized_broadcast(means), [F.col(c).eqNullSafe(F.col(f"_{c}{level}")) for c in keys], "left")
    rate = F.coalesce(*(F.col(f"_rate{level}") for level in range(len(LEVELS), 0, -1)), F.lit(overall and overall["rate"]).cast("double"))
    return found.select(*(F.col(f"`{c}`") for c in listings.columns), rate.alias("suggested_rate"))
