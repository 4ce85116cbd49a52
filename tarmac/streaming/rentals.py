"""Streaming rental loads: listings joined to the static state list, running fuel totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs import common as c
from tarmac.plans import rentals as rt
from tarmac.streaming import sources as st

RENTAL_SCHEMA = (
    "state string, fuelType string, rating int, renterTripsTaken int, reviewCount int, city string, country string, "
    "latitude float, longitude float, owner_id int, rate_daily int, make string, model string, type string, year int, "
    "geo_point int, geo_shape string, georef_year int, OCS int, ONS string, iso_3166_3_ac string, FIPS string, GNIS int"
)
FUEL_SCHEMA = "fuelType string, total_rent bigint"


def _rental_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arriving listings, cleaned and joined to the state list read once as a static table."""
    listings = rt.clean_vehicles(st.raw_stream(spark, source_dir, c.LISTINGS, rt.VEHICLE_HEADERS))
    return rt.rental_analytics(listings, c.states(spark, source_dir))


def streaming_rentals_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each arriving listing, cleaned and joined exactly as the batch load does, to the rental table."""
    path = st.output_path(spark, c.RENTALS_DB, "car_rental_analytics_stream", source_dir)
    st.append_to_files(_rental_stream(spark, source_dir), path, st.checkpoint_path(spark, c.RENTALS_DB, "rentals_load", source_dir))
    return st.registered(spark, c.RENTALS_DB, path, RENTAL_SCHEMA)


def streaming_fuel_trip_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running trips per known fuel type (NULL and empty fuel excluded)."""
    rows = _rental_stream(spark, source_dir)
    known = rows.where(F.col("fuelType").isNotNull() & (F.col("fuelType") != F.lit("")))
    totals = known.groupBy("fuelType").agg(F.sum("renterTripsTaken").cast("bigint").alias("total_rent"))
    path = st.output_path(spark, c.RENTALS_DB, "fuel_trip_totals_stream", source_dir)
    st.replace_totals(totals, path, st.checkpoint_path(spark, c.RENTALS_DB, "fuel_trip_totals", source_dir))
    return st.registered(spark, c.RENTALS_DB, path, FUEL_SCHEMA)
