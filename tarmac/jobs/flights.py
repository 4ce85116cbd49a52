"""Flight-domain jobs: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs import common as c
from tarmac.jobs.common import AIRPORT_TABLE, MONTHLY_TABLE
from tarmac.operators.quality import profile_tables
from tarmac.plans import flights as fl
from tarmac.plans import rentals as rt
from tarmac.plans import periods, seasons
from tarmac.plans.journeys import earliest_arrivals
from tarmac.plans.legs import flight_legs as pair_movements
from tarmac.sources.landing import land, land_raw
from tarmac.sources.published import read_published
from tarmac.sources.raw import header_report, require_headers
from tarmac.sources.warehouse import export_csv, read_csv_export

FLIGHT_TABLE = "flight_movements"
AIRLINE_TABLE = "airlines"
DAILY_TABLE = "flight_movements_by_day"
REJECTS_TABLE = "flight_load_rejects"
SEASONALITY_EXPORT = "airport_seasonality"
SEASONALITY_SCHEMA = "aeropuerto string, ciudad string, anho int, mes int, pasajeros bigint"


# ------------------------------------------------------------------------ loads


def flight_movements_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both movement extracts into ``flights.flight_movements`` (replacing data and schema)."""
    clean = c.flights(spark, source_dir)
    return c.flight_warehouse(spark).save_overwrite(clean, FLIGHT_TABLE)


def airport_details_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the airfield list into ``flights.airport_details``."""
    return c.flight_warehouse(spark).save_overwrite(c.airports(spark, source_dir), AIRPORT_TABLE)


def flight_load_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean flight table partitioned by ``anho`` and ``mes``; a rerun replaces every partition."""
    clean = fl.with_year_month(c.flights(spark, source_dir))
    stored = c.flight_warehouse(spark).save_overwrite(clean, MONTHLY_TABLE, partition_by=["anho", "mes"])
    return stored.select(*fl.FLIGHT_COLUMNS, "anho", "mes")


def flight_table_day_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the 2021 load by day, then merge the 2022 load: it replaces every day it contains.

    The table is partitioned by ``fecha``; the merge is a dynamic partition
    overwrite, so days absent from the newer extract are never touched and
    merging the same extract again changes nothing.
    """
    store_flight_days(spark, c.raw(spark, source_dir, c.FLIGHT_EXTRACTS[0]))
    return merge_flight_days(spark, c.raw(spark, source_dir, c.FLIGHT_EXTRACTS[1]))


def store_flight_days(spark: SparkSession, extract: DataFrame, table: str = DAILY_TABLE) -> DataFrame:
    """Start the daily table ``table`` anew from a raw movement extract."""
    return c.flight_warehouse(spark).save_overwrite(fl.clean_flights([extract]), table, partition_by=["fecha"])


def merge_flight_days(spark: SparkSession, extract: DataFrame, table: str = DAILY_TABLE) -> DataFrame:
    """Merge a raw movement extract into the stored daily table: it replaces the days it contains, and no others."""
    newer = fl.clean_flights([extract])
    merged = c.flight_warehouse(spark).replace_partitions(newer.select(*[col for col in fl.FLIGHT_COLUMNS if col != "fecha"], "fecha"), table, ["fecha"])
    return merged.select(*fl.FLIGHT_COLUMNS)


def flight_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of dropped or repaired raw movements beside the flight table."""
    extracts = {name: c.raw(spark, source_dir, name) for name in c.FLIGHT_EXTRACTS}
    rejects = fl.load_rejects(extracts).select(
        "source", "reason", *[F.col(h).alias(h) for h in fl.MOVEMENT_HEADERS]
    )
    return c.flight_warehouse(spark).save_overwrite(rejects, REJECTS_TABLE)


def raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all five raw extracts, untyped, replacing the previous copies; rows per source."""
    sources = {name: c.raw(spark, source_dir, name) for name in c.RAW_TABLES}
    return land_raw(spark, sources, c.landing_dir(spark))


def flights_daily_refresh(spark: SparkSession, source_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Daily full reload of the flight domain: land the raw extracts, then replace both tables.

    The tables are built from the landed copies, so the load reads exactly what
    was landed, also while other runs land or load.  A rerun after a stop at any point
    leaves the same two tables as one clean run.  The headers of all extracts are
    checked before anything is written.
    """
    sources = {name: c.raw(spark, source_dir, name) for name in (*c.FLIGHT_EXTRACTS, c.AIRPORT_LIST)}
    return _table_counts(_replace_tables(spark, sources, landing_dir))


def flights_refresh_from_files(spark: SparkSession, source_dir: str, landing_dir: str | None = None) -> DataFrame:
    """:func:`flights_daily_refresh` from the published CSV files, ``<name>.csv`` in ``source_dir``; the flight table."""
    sources = {name: read_published(spark, name, f"{source_dir}/{name}.csv") for name in (*c.FLIGHT_EXTRACTS, c.AIRPORT_LIST)}
    return _replace_tables(spark, sources, landing_dir)[FLIGHT_TABLE].select(*fl.FLIGHT_COLUMNS)


def _replace_tables(spark: SparkSession, sources: dict[str, DataFrame], landing_dir: str | None) -> dict[str, DataFrame]:
    landing = (landing_dir or c.landing_dir(spark)).rstrip("/")
    for name, df in sources.items():
        require_headers(df, fl.AIRPORT_HEADERS if name == c.AIRPORT_LIST else fl.MOVEMENT_HEADERS, name)
    landed = land(spark, sources, landing)
    wh = c.flight_warehouse(spark)
    stored_flights = wh.save_overwrite(fl.clean_flights([landed[name] for name in c.FLIGHT_EXTRACTS]), FLIGHT_TABLE)
    stored_airports = wh.save_overwrite(fl.clean_airports(landed[c.AIRPORT_LIST]), AIRPORT_TABLE)
    return {FLIGHT_TABLE: stored_flights, AIRPORT_TABLE: stored_airports}


def _table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def seasonality_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the seasonality report as CSV with a header, then read the export back."""
    report = fl.airport_seasonality(c.flights(spark, source_dir), c.airports(spark, source_dir))
    path = f"{c.export_dir(spark)}/{SEASONALITY_EXPORT}"
    export_csv(report, path, order=["aeropuerto", "anho", "mes", "ciudad"])
    return read_csv_export(spark, path, SEASONALITY_SCHEMA)


def raw_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every raw extract carries the headers its load reads."""
    tables = {name: c.raw(spark, source_dir, name) for name in c.RAW_TABLES}
    required = {
        "movements_2021": fl.MOVEMENT_HEADERS,
        "movements_2022": fl.MOVEMENT_HEADERS,
        "airport_details": fl.AIRPORT_HEADERS,
        "car_listings": rt.VEHICLE_HEADERS,
        "state_georef": rt.STATE_HEADERS,
    }
    return header_report(spark, tables, required)


def raw_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, empty strings and distinct values of every raw column of all five extracts."""
    return profile_tables({name: c.raw(spark, source_dir, name) for name in c.RAW_TABLES})


# ------------------------------------------------------------------------ reports


def flights_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.flights_in_period(c.flights(spark, source_dir))


def airline_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airline_passengers(c.flights(spark, source_dir))


def departure_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.departure_routes(c.flights(spark, source_dir), c.airports(spark, source_dir))


def top_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.top_airlines(c.flights(spark, source_dir))


def top_named_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.top_airlines(c.flights(spark, source_dir), exclude_unnamed=True)


def top_aircraft_non_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.top_aircraft(c.flights(spark, source_dir), c.airports(spark, source_dir))


def top_departure_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.top_aircraft(
        c.flights(spark, source_dir),
        c.airports(spark, source_dir),
        provinces=fl.BUENOS_AIRES_ANY,
        departures=True,
        count_name="despegues",
    )


def airport_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airport_seasonality(c.flights(spark, source_dir), c.airports(spark, source_dir))


def unmatched_movement_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.unmatched_movement_airports(c.flights(spark, source_dir), c.airports(spark, source_dir))


def duplicate_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.duplicate_movements(c.raw_extracts(spark, source_dir))


def daily_airport_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.daily_airport_movements(c.flights(spark, source_dir))


def monthly_airline_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.monthly_airline_passengers(c.flights(spark, source_dir))


def route_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.route_passengers(c.flights(spark, source_dir))


def busiest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.busiest_routes(c.flights(spark, source_dir), c.airports(spark, source_dir))


def hourly_movement_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.hourly_movement_profile(c.flights(spark, source_dir))


def province_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.province_passengers(c.flights(spark, source_dir), c.airports(spark, source_dir))


def airport_traffic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airport_traffic_summary(c.flights(spark, source_dir), c.airports(spark, source_dir))


def takeoff_landing_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.takeoff_landing_balance(c.flights(spark, source_dir))


def flight_class_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.flight_class_summary(c.flights(spark, source_dir))


def monthly_passengers_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.monthly_passengers_yoy(c.flights(spark, source_dir))


def aircraft_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.aircraft_by_airport(c.flights(spark, source_dir))


def airline_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airline_name_variants(c.flights(spark, source_dir))


def province_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.province_name_variants(c.airports(spark, source_dir))


def warehouse_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.preview(c.flights(spark, source_dir))


def approx_distinct_aircraft_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.approx_distinct_aircraft_by_airport(c.flights(spark, source_dir))


def approx_passenger_quantiles_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.approx_passenger_quantiles_by_airline(c.flights(spark, source_dir))


def approx_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.approx_top_routes(c.flights(spark, source_dir))


def airport_reachability_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airport_reachability_hops(spark, c.flights(spark, source_dir))


def airport_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airport_network_components(spark, c.flights(spark, source_dir))


def airport_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airport_pagerank(spark, c.flights(spark, source_dir))


def seasonality_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.seasonality_index(c.flights(spark, source_dir))


def peak_low_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.peak_low_months(c.flights(spark, source_dir))


def airline_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airline_monthly_share(c.flights(spark, source_dir))


def passenger_forecast_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.passenger_forecast_by_airport(c.flights(spark, source_dir))


def airport_season_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasons.airport_season_clusters(c.flights(spark, source_dir))


def tourist_airport_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasons.tourist_airport_flag(c.flights(spark, source_dir), c.airports(spark, source_dir))


def weekday_movement_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.weekday_movement_profile(c.flights(spark, source_dir))


def airline_route_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airline_route_concentration(c.flights(spark, source_dir))


def route_monthly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.route_monthly_traffic(c.flights(spark, source_dir))


def airport_peak_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airport_peak_hour(c.flights(spark, source_dir))


def flight_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.flight_load_audit({name: c.raw(spark, source_dir, name) for name in c.FLIGHT_EXTRACTS})


def airline_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store ``flights.airlines``, which maps every airline spelling to one airline."""
    return c.flight_warehouse(spark).save_overwrite(fl.airline_dimension(c.flights(spark, source_dir)), AIRLINE_TABLE)


def airport_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.airport_reporting_gaps(c.raw_extracts(spark, source_dir))


def passenger_km_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return fl.passenger_km_by_airline(c.flights(spark, source_dir), c.airports(spark, source_dir))


def flight_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    return pair_movements(c.flights(spark, source_dir))


def earliest_arrivals_from_aer(spark: SparkSession, source_dir: str) -> DataFrame:
    """When a traveller from Aeroparque could reach each airport, day by day."""
    return earliest_arrivals(flight_legs(spark, source_dir), "AER")


def airport_traffic_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.airport_traffic_periods(c.flights(spark, source_dir))
