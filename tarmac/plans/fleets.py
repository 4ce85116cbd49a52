"""Vehicle models that owners hold together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import checkpointed

#: A set of models is listed if so many owners, and so many in a hundred, hold it completely.
LEAST_OWNERS = 3
LEAST_PERCENT = 2


def models_held_together(rentals: DataFrame, least_owners: int = LEAST_OWNERS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``models, size, owners, lift`` of every set of two or more models that enough owners hold.

    ``lift`` says how many times as many owners hold the set as would if models were held independently.
    """
    held = rentals.where(F.col("owner_id").isNotNull() & F.col("make").isNotNull() & F.col("model").isNotNull())
    fleets = checkpointed(held.groupBy("owner_id").agg(F.collect_set(F.concat_ws(" ", "make", "model")).alias("models")))
    owners = fleets.count()
    least = max(least_owners, -(-owners * least_percent // 100))
    sets = checkpointed(FPGrowth(itemsCol="models", minSupport=min(1.0, (least - 0.5) / max(owners, 1))).fit(fleets).freqItemsets.where(F.col("freq") >= least))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("model"), (F.col("freq") / owners).alias("share"))
    joined = sets.where(F.size("items") > 1).select(F.array_join(F.array_sort("items"), " + ").alias("models"), F.size("items").alias("size"), F.col("freq").alias("owners"), F.explode("items").alias("model"))
    return joined.join(single, "model").groupBy("models", "size", "owners").agg(F.product("share").alias("by_chance")).select("models", "size", "owners", (F.col("owners") / owners / F.col("by_chance")).alias("lift"))
