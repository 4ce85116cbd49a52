"""The published reports of both domains, run together over the stored tables after a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs import common as c
from tarmac.jobs import flights, rentals
from tarmac.sources.warehouse import Warehouse

REPORTS_DB = "reports"
PUBLISHED = (
    flights.flights_in_period,
    flights.airline_passengers,
    flights.departure_routes,
    flights.top_airlines,
    flights.top_aircraft_non_departures,
    flights.airport_seasonality,
    rentals.green_trips,
    rentals.bottom_states,
    rentals.top_models,
    rentals.top_green_cities,
    rentals.avg_reviews_by_fuel,
    rentals.trips_by_fuel,
    rentals.trips_by_model_year,
)


def published_reports_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stored tables, then keep every published report as a table of ``reports``.

    With ``stored`` as ``source_dir`` nothing is loaded: the reports run over the tables as they are.  One row per
    report: its number of rows and the sum of its last column.
    """
    if source_dir != c.STORED:
        flights.flight_load_partitioned(spark, source_dir)
        flights.airport_details_load(spark, source_dir)
        rentals.car_rental_analytics_load(spark, source_dir)
    kept = Warehouse(spark, REPORTS_DB)
    sums = []
    for report in PUBLISHED:
        rows = kept.save_overwrite(report(spark, c.STORED), report.__name__)
        total = F.sum(F.col(rows.columns[-1]).cast("double"))
        sums.append(rows.agg(F.count(F.lit(1)).alias("rows"), total.alias("total")).select(F.lit(report.__name__).alias("report"), "rows", "total"))
    return reduce(DataFrame.unionByName, sums)
