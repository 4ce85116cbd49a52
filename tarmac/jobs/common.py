"""Shared readers of the raw extracts and default output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import flights as fl
from tarmac.plans import rentals as rt
from tarmac.session import warehouse_dir
from tarmac.sources.raw import read_raw_table
from tarmac.sources.warehouse import Warehouse

FLIGHT_EXTRACTS = ("movements_2021", "movements_2022")
AIRPORT_LIST = "airport_details"
LISTINGS = "car_listings"
STATE_LIST = "state_georef"
RAW_TABLES = (*FLIGHT_EXTRACTS, AIRPORT_LIST, LISTINGS, STATE_LIST)

FLIGHTS_DB = "flights"
RENTALS_DB = "rentals"
AIRPORT_TABLE = "airport_details"
MONTHLY_TABLE = "flight_movements_by_month"
RENTAL_TABLE = "car_rental_analytics"

#: In place of a folder of raw extracts: reports then read the stored tables of the last load.
STORED = "stored"


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, source_dir, name)


def raw_extracts(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [raw(spark, source_dir, name) for name in FLIGHT_EXTRACTS]


def flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean domestic movements, computed from both raw extracts or read from the table stored by month."""
    if source_dir == STORED:
        return flight_warehouse(spark).stored(MONTHLY_TABLE)
    return fl.clean_flights(raw_extracts(spark, source_dir))


def airports(spark: SparkSession, source_dir: str) -> DataFrame:
    if source_dir == STORED:
        return flight_warehouse(spark).stored(AIRPORT_TABLE)
    return fl.clean_airports(raw(spark, source_dir, AIRPORT_LIST))


def vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.clean_vehicles(raw(spark, source_dir, LISTINGS))


def states(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.clean_states(raw(spark, source_dir, STATE_LIST))


def rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental warehouse rows, computed from the raw listings and state list or read from the stored table."""
    if source_dir == STORED:
        return rental_warehouse(spark).stored(RENTAL_TABLE)
    return rt.rental_analytics(vehicles(spark, source_dir), states(spark, source_dir))


def flight_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, FLIGHTS_DB)


def rental_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, RENTALS_DB)


def landing_dir(spark: SparkSession) -> str:
    """Default landing area: ``landing`` under the warehouse root."""
    return f"{warehouse_dir(spark)}/landing"


def export_dir(spark: SparkSession) -> str:
    """Default folder of CSV exports: ``exports`` under the warehouse root."""
    return f"{warehouse_dir(spark)}/exports"
