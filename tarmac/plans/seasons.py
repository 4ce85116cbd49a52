"""Season shapes of airports: clustering of yearly passenger profiles and a tourist flag.

Both start from one row per airport holding its twelve monthly passenger sums
of a full calendar year (one grouped aggregation), turned into shares of the
year so that airports of very different size compare by shape alone.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import checkpointed
from tarmac.operators import seasonal
from tarmac.operators.relational import sized_broadcast

# Southern-hemisphere holiday seasons: summer (December to February) and winter (July and August).
SUMMER_MONTHS = (12, 1, 2)
WINTER_MONTHS = (7, 8)


def _shares(flights: DataFrame, year: int) -> DataFrame:
    rows = flights.where(F.col("aeropuerto").isNotNull())
    profile = seasonal.monthly_profile(rows, "aeropuerto", "fecha", "pasajeros", year).where(F.col("total") > 0)
    shares = {f"share_{m:02d}": F.col(seasonal.month_column(m)) / F.col("total") for m in seasonal.MONTHS}
    return profile.withColumns(shares).withColumns(
        {
            "summer_index": seasonal.season_index(SUMMER_MONTHS),
            "winter_index": seasonal.season_index(WINTER_MONTHS),
        }
    )


def season_label(summer: Column, winter: Column, threshold: float) -> Column:
    """``summer`` or ``winter`` when that holiday season's months average ``threshold`` x the average month, else ``flat``."""
    return (
        F.when((summer >= threshold) & (summer >= winter), F.lit("summer"))
        .when(winter >= threshold, F.lit("winter"))
        .otherwise(F.lit("flat"))
    )


def airport_season_clusters(flights: DataFrame, year: int = 2021, k: int = 3, seed: int = 7, threshold: float = 1.2) -> DataFrame:
    """Cluster airports by the shape of their monthly passenger shares (k-means on 12 shares).

    Each cluster is named after its centre's shape: ``summer`` or ``winter``
    when the centre's holiday-season months average at least ``threshold``
    times its average month, else ``flat``.  Output per airport: ``cluster``,
    ``season`` (the cluster's name), its own ``summer_index`` and
    ``winter_index``, and passengers in ``year``.
    """
    shares = checkpointed(_shares(flights, year))  # one row per airport, read three times
    features = VectorAssembler(inputCols=[f"share_{m:02d}" for m in seasonal.MONTHS], outputCol="features")
    data = features.transform(shares)
    n = data.count()
    if n == 0:
        return data.select(
            "aeropuerto",
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("string").alias("season"),
            "summer_index",
            "winter_index",
            F.col("total").alias("pasajeros"),
        )
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    assigned = model.transform(data)
    # Name each cluster from its centre: the k centres are the model, not data.
    names = []
    for i, centre in enumerate(model.clusterCenters()):
        summer = sum(centre[m - 1] for m in SUMMER_MONTHS) / len(SUMMER_MONTHS) * 12
        winter = sum(centre[m - 1] for m in WINTER_MONTHS) / len(WINTER_MONTHS) * 12
        label = "summer" if summer >= threshold and summer >= winter else "winter" if winter >= threshold else "flat"
        names.append((i, label))
    labels = assigned.sparkSession.createDataFrame(names, "cluster int, season string")
    return assigned.join(F.broadcast(labels), "cluster").select(
        "aeropuerto",
        F.col("cluster").cast("int").alias("cluster"),
        "season",
        "summer_index",
        "winter_index",
        F.col("total").alias("pasajeros"),
    )


def tourist_airport_flag(flights: DataFrame, airports: DataFrame, year: int = 2021, threshold: float = 1.2) -> DataFrame:
    """Flag airports whose traffic peaks in a holiday season, the mark of a tourist destination.

    An airport is ``tourist`` when its summer (Dec-Feb) or winter (Jul-Aug)
    months average at least ``threshold`` times its average month of ``year``;
    ``season`` says which (``flat`` otherwise).  City and province come from the
    airport list (the smallest non-NULL value when a code is listed twice).
    """
    shares = _shares(flights, year)
    places = sized_broadcast(
        airports.groupBy("aeropuerto").agg(F.min("ref").alias("ciudad"), F.min("provincia").alias("provincia"))
    )
    label = season_label(F.col("summer_index"), F.col("winter_index"), threshold)
    return shares.join(places, "aeropuerto", "left").select(
        "aeropuerto",
        "ciudad",
        "provincia",
        F.col("total").alias("pasajeros"),
        "summer_index",
        "winter_index",
        label.alias("season"),
        (label != F.lit("flat")).alias("tourist"),
    )
