"""Rental-domain jobs: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs import common as c
from tarmac.jobs.common import RENTAL_TABLE
from tarmac.plans import flights as fl
from tarmac.plans import fleets, nearby, positions, prices
from tarmac.plans import rentals as rt
from tarmac.session import shared_dir
from tarmac.sources.landing import land
from tarmac.sources.published import read_published
from tarmac.sources.raw import require_headers

PRICE_TABLE = "daily_rate_model"
REJECTS_TABLE = "rental_load_rejects"


class ReportCheckFailed(AssertionError):
    """A law tying two published reports together does not hold."""


# ------------------------------------------------------------------------ loads


def vehicle_listings_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return c.vehicles(spark, source_dir)


def state_georef_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return c.states(spark, source_dir)


def car_rental_analytics_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store ``rentals.car_rental_analytics`` (replacing data and schema)."""
    return c.rental_warehouse(spark).save_overwrite(c.rentals(spark, source_dir), RENTAL_TABLE)


def rentals_daily_refresh(spark: SparkSession, source_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Daily full reload of the rental domain: land both raw extracts, then replace the table.

    The headers of both extracts are checked before anything is written.
    """
    sources = {name: c.raw(spark, source_dir, name) for name in (c.LISTINGS, c.STATE_LIST)}
    stored = _replace_table(spark, sources, landing_dir)
    return stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(RENTAL_TABLE).alias("table_name"), "rows")


def rentals_refresh_from_files(spark: SparkSession, source_dir: str, landing_dir: str | None = None) -> DataFrame:
    """:func:`rentals_daily_refresh` from the published CSV files, ``<name>.csv`` in ``source_dir``; the rental table."""
    return _replace_table(spark, {name: read_published(spark, name, f"{source_dir}/{name}.csv") for name in (c.LISTINGS, c.STATE_LIST)}, landing_dir)


def _replace_table(spark: SparkSession, sources: dict[str, DataFrame], landing_dir: str | None) -> DataFrame:
    landing = (landing_dir or c.landing_dir(spark)).rstrip("/")
    require_headers(sources[c.LISTINGS], rt.VEHICLE_HEADERS, c.LISTINGS)
    require_headers(sources[c.STATE_LIST], rt.STATE_HEADERS, c.STATE_LIST)
    landed = land(spark, sources, landing)
    table = rt.rental_analytics(rt.clean_vehicles(landed[c.LISTINGS]), rt.clean_states(landed[c.STATE_LIST]))
    return c.rental_warehouse(spark).save_overwrite(table, RENTAL_TABLE)


def rental_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of listings left out of the rental table, beside it."""
    rejects = rt.load_rejects(c.raw(spark, source_dir, c.LISTINGS), c.states(spark, source_dir))
    return c.rental_warehouse(spark).save_overwrite(rejects, REJECTS_TABLE)


def unmatched_listing_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.unmatched_listing_states(c.vehicles(spark, source_dir), c.states(spark, source_dir))


def duplicate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.duplicate_listings(c.raw(spark, source_dir, c.LISTINGS))


# ------------------------------------------------------------------------ reports


def green_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.green_trips(c.rentals(spark, source_dir))


def bottom_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.bottom_states(c.rentals(spark, source_dir))


def top_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.top_models(c.rentals(spark, source_dir))


def top_green_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.top_green_cities(c.rentals(spark, source_dir))


def top_green_city_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.top_green_cities(c.rentals(spark, source_dir), by_state=True)


def avg_reviews_by_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.avg_reviews_by_fuel(c.rentals(spark, source_dir))


def trips_by_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.trips_by_fuel(c.rentals(spark, source_dir))


def trips_by_model_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.trips_by_model_year(c.rentals(spark, source_dir))


def state_trip_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.state_trip_ranking(c.rentals(spark, source_dir))


def trips_by_make(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.trips_by_make(c.rentals(spark, source_dir))


def rate_by_vehicle_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.rate_by_vehicle_type(c.rentals(spark, source_dir))


def daily_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.daily_rate_by_state(c.rentals(spark, source_dir))


def owner_fleet_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.owner_fleet_sizes(c.rentals(spark, source_dir))


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.rating_distribution(c.rentals(spark, source_dir))


def fuel_mix_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.fuel_mix_by_state(c.rentals(spark, source_dir))


def state_listing_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.state_listing_coverage(c.states(spark, source_dir), c.rentals(spark, source_dir))


def vehicle_age_by_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.vehicle_age_by_fuel(c.rentals(spark, source_dir))


def missing_fuel_type_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.missing_fuel_type_imputation(c.rentals(spark, source_dir))


def approx_daily_rate_median_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.approx_daily_rate_median_by_state(c.rentals(spark, source_dir))


def approx_distinct_owners_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.approx_distinct_owners_by_state(c.rentals(spark, source_dir))


# ------------------------------------------------------------------------ guard


def report_consistency(flights: DataFrame, rentals: DataFrame) -> DataFrame:
    """Two laws between published reports, as rows ``check_name, left_value, right_value, holds``.

    * ``airline_in_top_airlines``: the main airline's passengers equal its row
      in the top-airlines ranking;
    * ``green_within_fuel_totals``: green trips of well-rated vehicles do not
      exceed the electric plus hybrid trips of the per-fuel report.

    The four values are tagged and folded into one row by a global
    aggregation (no join), then laid out as two rows.
    """
    v = F.col("v")
    tagged = (
        fl.airline_passengers(flights).select(F.lit("a_left").alias("tag"), F.col("pasajeros").alias("v"))
        .unionByName(
            fl.top_airlines(flights)
            .where(F.col("aerolinea") == F.lit(fl.MAIN_AIRLINE))
            .select(F.lit("a_right").alias("tag"), F.col("pasajeros").alias("v"))
        )
        .unionByName(rt.green_trips(rentals).select(F.lit("g_left").alias("tag"), F.col("rent_count").alias("v")))
        .unionByName(
            rt.trips_by_fuel(rentals)
            .where(F.col("fuelType").isin(*rt.GREEN_FUELS))
            .select(F.lit("g_right").alias("tag"), F.col("total_rent").alias("v"))
        )
    )
    folded = tagged.groupBy().agg(
        *[F.max(F.when(F.col("tag") == t, v)).alias(t) for t in ("a_left", "a_right", "g_left")],
        F.coalesce(F.sum(F.when(F.col("tag") == "g_right", v)), F.lit(0)).alias("g_right"),
    )
    a_left, a_right, g_left, g_right = (F.col(t) for t in ("a_left", "a_right", "g_left", "g_right"))
    checks = F.array(
        F.struct(
            F.lit("airline_in_top_airlines").alias("check_name"),
            a_left.cast("bigint").alias("left_value"),
            a_right.cast("bigint").alias("right_value"),
            F.coalesce(a_left.isNotNull() & a_right.isNotNull() & (a_left == a_right), F.lit(False)).alias("holds"),
        ),
        F.struct(
            F.lit("green_within_fuel_totals").alias("check_name"),
            g_left.cast("bigint").alias("left_value"),
            g_right.cast("bigint").alias("right_value"),
            (F.coalesce(g_left, F.lit(0)) <= g_right).alias("holds"),
        ),
    )
    return folded.select(F.inline(checks))


def report_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run both checks and fail when one does not hold; returns the materialised check rows."""
    shared_dir(spark)
    checks = report_consistency(c.flights(spark, source_dir), c.rentals(spark, source_dir)).checkpoint(eager=True)
    ensure_checks_hold(checks)
    return checks


def ensure_checks_hold(checks: DataFrame) -> None:
    """Raise :class:`ReportCheckFailed` naming every check whose ``holds`` is not true."""
    failed = [row["check_name"] for row in checks.where(~F.coalesce(F.col("holds"), F.lit(False))).collect()]
    if failed:
        raise ReportCheckFailed(f"report checks failed: {failed}")


def green_share_by_make(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.green_share_by_make(c.rentals(spark, source_dir))


def owner_fleet_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.owner_fleet_by_state(c.rentals(spark, source_dir))


def rental_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.load_audit(c.raw(spark, source_dir, c.LISTINGS), c.states(spark, source_dir))


def listing_state_from_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return positions.listing_state_from_position(c.vehicles(spark, source_dir), c.states(spark, source_dir))


def daily_rate_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a daily price for every vehicle; the learned prices are kept in ``rentals.daily_rate_model``."""
    rentals = c.rentals(spark, source_dir)
    model = c.rental_warehouse(spark).save_overwrite(prices.learn_daily_rates(rentals), PRICE_TABLE)
    listings = rentals.select("owner_id", "state", "make", "model", "type", "year", "fuelType", "rating", "rate_daily")
    return prices.suggest_daily_rates(listings, model)


def models_held_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleets.models_held_together(c.rentals(spark, source_dir))


def comparable_listings_nearby(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearby.comparable_listings_nearby(c.rentals(spark, source_dir))
