"""Journeys of several flights, in which each flight leaves after the one before has landed."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import checkpointed


def earliest_arrivals(legs: DataFrame, start: str) -> DataFrame:
    """``fecha, aeropuerto, arrival_at, flights`` of every airport that a journey from ``start`` reaches on a day.

    All flights of a journey take off on that day.  ``arrival_at`` is the earliest final landing, ``flights`` the fewest
    flights that reach it.  Round ``k`` finds what ``k`` flights reach earlier than fewer do, so it only continues from
    airports that the round before has improved; days and airports spread over all tasks.
    """
    known = F.col("origin").isNotNull() & F.col("destination").isNotNull() & F.col("takeoff_at").isNotNull() & F.col("landing_at").isNotNull()
    flights = checkpointed(
        legs.where(known)
        .groupBy(F.to_date("takeoff_at").alias("fecha"), "origin", "destination", "takeoff_at")
        .agg(F.min("landing_at").alias("landing_at"))
    )
    first = flights.where(F.col("origin") == start).select("fecha", F.lit(start).alias("aeropuerto"), F.col("fecha").cast("timestamp_ntz").alias("arrival_at"))
    latest = first.distinct()
    reached = latest.withColumn("flights", F.lit(0))
    for number in count(1):
        here = latest.select("fecha", F.col("aeropuerto").alias("origin"), F.col("arrival_at").alias("ready_at"))
        landed = (
            flights.join(here, ["fecha", "origin"])
            .where(F.col("takeoff_at") >= F.col("ready_at"))
            .groupBy("fecha", F.col("destination").alias("aeropuerto"))
            .agg(F.min("landing_at").alias("landed_at"))
        )
        both = checkpointed(reached.join(landed, ["fecha", "aeropuerto"], "full"))
        earlier = F.col("landed_at").isNotNull() & (F.col("arrival_at").isNull() | (F.col("landed_at") < F.col("arrival_at")))
        latest = both.where(earlier).select("fecha", "aeropuerto", F.col("landed_at").alias("arrival_at"))
        if latest.isEmpty():
            return reached.where(F.col("aeropuerto") != start)
        reached = both.select(
            "fecha",
            "aeropuerto",
            F.when(earlier, F.col("landed_at")).otherwise(F.col("arrival_at")).alias("arrival_at"),
            F.when(earlier, F.lit(number)).otherwise(F.col("flights")).alias("flights"),
        )
