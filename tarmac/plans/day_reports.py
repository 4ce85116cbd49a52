"""Published flight reports from a summary per day, so that an update reads changed days only.

The summary has one row per day, airport, airline, aircraft and kind of movement.  Its sums add up over days, so the
reports need nothing else of the movements, and the summary of a day depends on that day alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans import flights as fl

#: Column of the summary that says how many movements a row stands for.
MOVEMENTS = "movements"


def day_summary(flights: DataFrame) -> DataFrame:
    """Movements and passengers per day and everything that the reports group or filter by; no date is one day."""
    return flights.groupBy("aeropuerto", "aerolinea_nombre", "aeronave", "tipo_de_movimiento", "fecha").agg(
        F.count(F.lit(1)).alias(MOVEMENTS), F.sum("pasajeros").cast("bigint").alias("pasajeros")
    ).select("aeropuerto", "aerolinea_nombre", "aeronave", "tipo_de_movimiento", MOVEMENTS, "pasajeros", "fecha")


def flight_reports(summary: DataFrame, airports: DataFrame) -> DataFrame:
    """The rows of five published reports in one table: ``report, name, ciudad, anho, mes, value``.

    ``name`` is the airline, aircraft or airport of a row and ``value`` the report's last column; what a report does not
    have is NULL.
    """
    reports = {
        "flights_in_period": (fl.flights_in_period(summary, counted=MOVEMENTS), None),
        "airline_passengers": (fl.airline_passengers(summary), None),
        "top_airlines": (fl.top_airlines(summary), "aerolinea"),
        "top_aircraft_non_departures": (fl.top_aircraft(summary, airports, counted=MOVEMENTS), "aeronave"),
        "airport_seasonality": (fl.airport_seasonality(summary, airports), "aeropuerto"),
    }

    def rows(report: str, found: DataFrame, name: str | None) -> DataFrame:
        def own(column: str | None, kind: str):
            return F.col(column).cast(kind) if column in found.columns else F.lit(None).cast(kind)

        return found.select(
            F.lit(report).alias("report"), own(name, "string").alias("name"), own("ciudad", "string").alias("ciudad"),
            own("anho", "int").alias("anho"), own("mes", "int").alias("mes"), F.col(found.columns[-1]).cast("bigint").alias("value"),
        )

    return reduce(DataFrame.unionByName, [rows(report, *found) for report, found in reports.items()])
