"""Held-out accuracy of the fuel-type imputation against the majority-fuel baseline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.jobs import common as c
from tarmac.plans import rentals as rt


def test_imputation_beats_guessing_the_commonest_fuel(spark, root):
    rentals = c.rentals(spark, os.path.join(root, "sf0.01")).withColumn("_row", F.monotonically_increasing_id())
    known = rentals.where(F.col("fuelType").isin(*rt.KNOWN_FUELS))
    _, held_out = known.randomSplit([0.8, 0.2], seed=11)
    held_ids = held_out.select("_row")
    masked = rentals.join(held_ids.withColumn("_hide", F.lit(True)), "_row", "left").withColumn(
        "fuelType", F.when(F.col("_hide"), F.lit(None)).otherwise(F.col("fuelType"))
    )
    # The prediction depends only on make and model, so one row per pair carries it.
    predictions = (
        rt.missing_fuel_type_imputation(masked.drop("_row", "_hide"))
        .groupBy("make", "model")
        .agg(F.first("predicted_fuel").alias("predicted_fuel"))
    )
    truth = held_out.select("make", "model", "fuelType")
    scored = truth.join(predictions, ["make", "model"], "left")
    total = scored.count()
    assert total > 100
    correct = scored.where(F.col("predicted_fuel") == F.col("fuelType")).count()
    commonest = truth.groupBy("fuelType").count().agg(F.max("count")).first()[0]
    print(f"held-out accuracy {correct / total:.3f} vs commonest fuel {commonest / total:.3f}")
    assert correct >= commonest
