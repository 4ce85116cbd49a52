"""Vehicle-rental domain: loads of the listings and state list, and their reports.

"Rentals" or "trips" always means ``SUM(renterTripsTaken)``, never a row count.
The listings have no rental date: ``year`` is the year of manufacture.  "Green"
means fuel type ``hybrid`` or ``electric`` after the load's lower-casing.

Every report takes the clean rental table (``car_rental_analytics``) and returns
a DataFrame; reading and writing stay in :mod:`tarmac.jobs`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.casts import plain_float, rounded_int, truncated_int
from tarmac.operators import sketches
from tarmac.operators.cleaning import TableSpec
from tarmac.operators.quality import repeated_rows, unmatched_keys
from tarmac.operators.relational import bottom_k, checkpointed, sized_broadcast, sum_if, top_k

# Raw listing headers and their clean names, in raw order.
VEHICLE_RENAMES = {
    "fuel_type": "fuelType",
    "rating": "rating",
    "renter_trips_taken": "renterTripsTaken",
    "review_count": "reviewCount",
    "location_city": "city",
    "location_country": "country",
    "location_latitude": "latitude",
    "location_longitude": "longitude",
    "location_state": "state",
    "owner_id": "owner_id",
    "rate_daily": "rate_daily",
    "vehicle_make": "make",
    "vehicle_model": "model",
    "vehicle_type": "type",
    "vehicle_year": "year",
}
VEHICLE_HEADERS = list(VEHICLE_RENAMES)

# Raw state-list headers and their clean names, in raw order (``area_type`` is dropped).
STATE_RENAMES = {
    "geo_point": "geo_point",
    "geo_shape": "geo_shape",
    "ref_year": "georef_year",
    "official_code_state": "OCS",
    "official_name_state": "ONS",
    "iso_3166_3_area_code": "iso_3166_3_ac",
    "area_type": "area_type",
    "usps_state_code": "state",
    "state_fips_code": "FIPS",
    "state_gnis_code": "GNIS",
}
STATE_HEADERS = list(STATE_RENAMES)

GREEN_FUELS = ("hybrid", "electric")
KNOWN_FUELS = ("gasoline", "electric", "hybrid", "diesel")
EXCLUDED_STATES = ("TX",)

VEHICLE_SPEC = TableSpec(
    name="car_listings",
    required=VEHICLE_HEADERS,
    renames=VEHICLE_RENAMES,
    converters={
        "rating": rounded_int,
        "renterTripsTaken": truncated_int,
        "reviewCount": truncated_int,
        "owner_id": truncated_int,
        "rate_daily": truncated_int,
        "year": truncated_int,
        "latitude": plain_float,
        "longitude": plain_float,
    },
)

STATE_SPEC = TableSpec(
    name="state_georef",
    required=STATE_HEADERS,
    renames=STATE_RENAMES,
    converters={
        "geo_point": truncated_int,
        "georef_year": truncated_int,
        "OCS": truncated_int,
        "GNIS": truncated_int,
    },
    drops=("area_type",),
)

TRIPS = "renterTripsTaken"


# --------------------------------------------------------------------------- loads


def clean_vehicles(raw: DataFrame) -> DataFrame:
    """Listings renamed and typed: rating rounded half away from zero, counts truncated, text unchanged."""
    return VEHICLE_SPEC.apply(raw)


def clean_states(raw: DataFrame) -> DataFrame:
    """State list renamed and typed; codes with leading zeros become ints, ``area_type`` is dropped."""
    return STATE_SPEC.apply(raw)


def rental_analytics(vehicles: DataFrame, states: DataFrame, excluded: Sequence[str] = EXCLUDED_STATES) -> DataFrame:
    """The rental warehouse table: rated vehicles outside the excluded states, with their state's attributes.

    Inner join on the exact state code (the state list is a fixed-size
    dimension, broadcast after a size check), then unrated rows drop, the fuel
    type is lower-cased and excluded states drop.  Column order: ``state``, the
    other vehicle columns, the other state columns.
    """
    joined = vehicles.join(sized_broadcast(states), "state", "inner")
    rated = joined.where(F.col("rating").isNotNull() & ~F.col("state").isin(*excluded))
    return rated.withColumn("fuelType", F.lower("fuelType"))


def load_rejects(raw_vehicles: DataFrame, states: DataFrame, excluded: Sequence[str] = EXCLUDED_STATES) -> DataFrame:
    """Raw listings that yield no rental row, each with its first reason.

    ``unknown_state`` (no exact match in the state list, NULL included), then
    ``unrated`` (rating not a number), then ``excluded_state``.  Values stay raw
    text under the clean names.
    """
    codes = sized_broadcast(states.select(F.col("state").alias("_code")).distinct())
    raw = raw_vehicles.select(*[F.col(r).alias(c) for r, c in VEHICLE_RENAMES.items()])
    marked = raw.join(codes, raw["state"] == codes["_code"], "left")
    reason = (
        F.when(F.col("_code").isNull(), F.lit("unknown_state"))
        .when(rounded_int("rating").isNull(), F.lit("unrated"))
        .when(F.col("state").isin(*excluded), F.lit("excluded_state"))
    )
    return marked.select(reason.alias("reason"), *VEHICLE_RENAMES.values()).where(F.col("reason").isNotNull())


def unmatched_listing_states(vehicles: DataFrame, states: DataFrame) -> DataFrame:
    """Listing state codes missing from the state list (NULL included), with vehicles and trips lost by the join."""
    measures = [F.count(F.lit(1)).alias("vehicles"), F.sum(TRIPS).cast("bigint").alias("trips")]
    lost = unmatched_keys(vehicles, F.col("state"), states.select(F.col("state").alias("k")), measures)
    return lost.select(F.col("k").alias("state"), "vehicles", "trips")


def duplicate_listings(raw_vehicles: DataFrame) -> DataFrame:
    """Raw listings occurring at least twice, compared as exact text, under clean names with ``copies``."""
    return repeated_rows(raw_vehicles, VEHICLE_HEADERS, list(VEHICLE_RENAMES.values()))


# ------------------------------------------------------------------- headline reports


def green_trips(rentals: DataFrame, fuels: Sequence[str] = GREEN_FUELS, min_rating: int = 4) -> DataFrame:
    """Trips in green vehicles with a rounded rating of at least ``min_rating``."""
    rows = rentals.where(F.col("fuelType").isin(*fuels) & (F.col("rating") >= F.lit(min_rating)))
    return rows.agg(F.sum(TRIPS).cast("bigint").alias("rent_count"))


def bottom_states(rentals: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the fewest trips (NULL sums first; ties to the smaller code)."""
    totals = rentals.groupBy("state").agg(F.sum(TRIPS).cast("bigint").alias("rent_number"))
    return bottom_k(totals, "rent_number", k, ["state"])


def top_models(rentals: DataFrame, k: int = 10) -> DataFrame:
    """The k (model, make) pairs with most trips."""
    totals = rentals.groupBy("model", "make").agg(F.sum(TRIPS).cast("bigint").alias("rent_count"))
    return top_k(totals, "rent_count", k, ["model", "make"])


def top_green_cities(rentals: DataFrame, fuels: Sequence[str] = GREEN_FUELS, k: int = 5, by_state: bool = False) -> DataFrame:
    """The k cities with most green trips; with ``by_state`` equal names in different states stay apart."""
    keys = ["city", "state"] if by_state else ["city"]
    totals = (
        rentals.where(F.col("fuelType").isin(*fuels))
        .groupBy(*keys)
        .agg(F.sum(TRIPS).cast("bigint").alias("ecologic_vehicles"))
    )
    return top_k(totals, "ecologic_vehicles", k, keys)


def avg_reviews_by_fuel(rentals: DataFrame) -> DataFrame:
    """Mean review count per fuel type as stored (NULL fuel is a group)."""
    return rentals.groupBy(F.col("fuelType").alias("fueltype")).agg(F.avg("reviewCount").alias("avg_reviews"))


def trips_by_fuel(rentals: DataFrame) -> DataFrame:
    """Trips per known fuel type (NULL and empty excluded), largest first."""
    rows = rentals.where(F.col("fuelType").isNotNull() & (F.col("fuelType") != F.lit("")))
    totals = rows.groupBy("fuelType").agg(F.sum(TRIPS).cast("bigint").alias("total_rent"))
    return totals.orderBy(F.desc_nulls_last("total_rent"), F.asc("fuelType"))


def trips_by_model_year(rentals: DataFrame, min_year: int = 2010) -> DataFrame:
    """Trips per year of manufacture from ``min_year`` on, oldest first."""
    rows = rentals.where(F.col("year") >= F.lit(min_year))
    return rows.groupBy("year").agg(F.sum(TRIPS).cast("bigint").alias("rent_per_year")).orderBy("year")


# ------------------------------------------------------------------- fleet reports


def state_trip_ranking(rentals: DataFrame) -> DataFrame:
    """Vehicles and trips per state with a competition rank by trips (ties share a rank).

    The rank window runs over the per-state rows, whose number is bounded by
    the fixed-size state list, not by the listing volume.
    """
    totals = rentals.groupBy("state", F.col("ONS").alias("ons")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum(TRIPS).cast("bigint").alias("trips")
    )
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("trips")))
    return totals.withColumn("trip_rank", F.when(F.col("trips").isNotNull(), rank).cast("int"))


def trips_by_make(rentals: DataFrame) -> DataFrame:
    """Vehicles, trips and mean rounded rating per make (exact text; NULL is a group)."""
    return rentals.groupBy("make").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum(TRIPS).cast("bigint").alias("trips"),
        F.avg("rating").alias("avg_rating"),
    )


def rate_by_vehicle_type(rentals: DataFrame) -> DataFrame:
    """Vehicles and the mean, lowest and highest daily price per vehicle type (NULL prices ignored)."""
    return rentals.groupBy("type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("rate_daily").alias("avg_rate"),
        F.min("rate_daily").alias("min_rate"),
        F.max("rate_daily").alias("max_rate"),
    )


def daily_rate_by_state(rentals: DataFrame) -> DataFrame:
    """Vehicles, mean daily price and mean rating per state."""
    return rentals.groupBy("state").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("rate_daily").alias("avg_rate"), F.avg("rating").alias("avg_rating")
    )


def owner_fleet_sizes(rentals: DataFrame) -> DataFrame:
    """Listings, trips and number of distinct states per owner (repeated listings count twice)."""
    return rentals.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum(TRIPS).cast("bigint").alias("trips"),
        F.count_distinct("state").alias("states"),
    )


def rating_distribution(rentals: DataFrame) -> DataFrame:
    """Vehicles and trips per rounded rating."""
    return rentals.groupBy("rating").agg(F.count(F.lit(1)).alias("vehicles"), F.sum(TRIPS).cast("bigint").alias("trips"))


def fuel_mix_by_state(rentals: DataFrame) -> DataFrame:
    """Trips per fuel type and state, with the green (electric + hybrid) share."""
    fuel = F.col("fuelType")
    named = {f"{f}_trips": sum_if(fuel == F.lit(f), F.col(TRIPS)) for f in KNOWN_FUELS}
    other = sum_if(fuel.isNull() | ~fuel.isin(*KNOWN_FUELS), F.col(TRIPS))
    totals = rentals.groupBy("state").agg(*[c.alias(n) for n, c in named.items()], other.alias("other_trips"))
    everything = sum((F.col(n) for n in list(named)[1:]), F.col(list(named)[0])) + F.col("other_trips")
    green = F.col("electric_trips") + F.col("hybrid_trips")
    return totals.select(
        "state", "gasoline_trips", "electric_trips", "hybrid_trips", "diesel_trips", "other_trips",
        F.when(everything != 0, green / everything).alias("green_share"),
    )


def state_listing_coverage(states: DataFrame, rentals: DataFrame) -> DataFrame:
    """Every row of the state list with its vehicles and trips in the rental table (0 when none)."""
    per_state = rentals.groupBy("state").agg(F.count(F.lit(1)).alias("vehicles"), F.sum(TRIPS).alias("trips"))
    joined = states.select("state", F.col("ONS").alias("ons")).join(per_state, "state", "left")
    return joined.select(
        "state",
        "ons",
        F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
    )


def vehicle_age_by_fuel(rentals: DataFrame) -> DataFrame:
    """Vehicles and trips per year of manufacture and fuel type as stored (NULLs form their own groups)."""
    return rentals.groupBy("year", "fuelType").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum(TRIPS).cast("bigint").alias("trips")
    )


def missing_fuel_type_imputation(rentals: DataFrame, fuels: Sequence[str] = KNOWN_FUELS) -> DataFrame:
    """Predict the fuel of vehicles listed without one (NULL or empty).

    The prediction is the most frequent known fuel among vehicles of the same
    make and model, else of the same make, else NULL; frequency ties go to the
    alphabetically smaller fuel.  Training counts are aggregated per
    (make, model, fuel) once and kept, so both rankings read one row per fuel
    and model, never the listings themselves.
    """
    fuel = F.col("fuelType")
    training = rentals.where(fuel.isin(*fuels))
    by_model = checkpointed(training.groupBy("make", "model", "fuelType").agg(F.count(F.lit(1)).alias("n")))
    by_make = by_model.groupBy("make", "fuelType").agg(F.sum("n").alias("n"))

    def best(counts: DataFrame, keys: list[str], out: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("fuelType"))
        ranked = counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
        return ranked.select(*keys, F.col("fuelType").alias(out))

    missing = rentals.where(fuel.isNull() | (fuel == F.lit(""))).select("owner_id", "make", "model", "year", "state")
    # Exact-text matches: a NULL make or model has no peers.  The picks hold one
    # row per model or make, so they are broadcast when their size is proven small.
    model_pick = sized_broadcast(best(by_model, ["make", "model"], "_model_fuel"))
    make_pick = sized_broadcast(best(by_make, ["make"], "_make_fuel"))
    out = missing.join(model_pick, ["make", "model"], "left").join(make_pick, ["make"], "left")
    return out.select(
        "owner_id", "make", "model", "year", "state", F.coalesce("_model_fuel", "_make_fuel").alias("predicted_fuel")
    )


def approx_daily_rate_median_by_state(rentals: DataFrame) -> DataFrame:
    """Exact vehicles and an approximate median daily price per state (rank error about n / 10,000)."""
    return rentals.groupBy("state").agg(
        F.count(F.lit(1)).alias("vehicles"), sketches.approx_median("rate_daily").alias("approx_median_rate")
    )


def approx_distinct_owners_by_state(rentals: DataFrame) -> DataFrame:
    """Exact vehicles and an approximate number of distinct owners per state (about 1% relative error)."""
    return rentals.groupBy("state").agg(
        F.count(F.lit(1)).alias("vehicles"), sketches.approx_distinct("owner_id").alias("approx_owners")
    )


def green_share_by_make(rentals: DataFrame, fuels: Sequence[str] = GREEN_FUELS) -> DataFrame:
    """Vehicles per make, how many are green (hybrid or electric), and the green share of its vehicles and trips."""
    green = F.col("fuelType").isin(*fuels)
    totals = rentals.groupBy("make").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(F.when(green, F.lit(1))).alias("green_vehicles"),
        F.sum(TRIPS).cast("bigint").alias("trips"),
        sum_if(green, F.col(TRIPS)).alias("green_trips"),
    )
    return totals.select(
        "make",
        "vehicles",
        "green_vehicles",
        (F.col("green_vehicles") / F.col("vehicles")).alias("green_vehicle_share"),
        "trips",
        "green_trips",
        F.when(F.col("trips") != 0, F.col("green_trips") / F.col("trips")).alias("green_trip_share"),
    )


def owner_fleet_by_state(rentals: DataFrame, min_fleet: int = 10) -> DataFrame:
    """Professional fleets per state: owners listing at least ``min_fleet`` vehicles overall.

    Listings are counted per (state, owner) first; each owner's fleet size is
    the sum over its states (a window over one row per owner and state).  Per state: distinct owners, fleet
    owners, vehicles and trips in total and in fleets, and the fleets' share of
    the trips.  A NULL owner is no owner.
    """
    per_owner_state = rentals.groupBy("state", "owner_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum(TRIPS).alias("trips")
    )
    fleet_size = F.sum("vehicles").over(Window.partitionBy("owner_id"))
    flagged = per_owner_state.withColumn("_fleet", F.col("owner_id").isNotNull() & (fleet_size >= F.lit(min_fleet)))
    totals = flagged.groupBy("state").agg(
        F.count("owner_id").alias("owners"),
        F.count(F.when(F.col("_fleet"), F.lit(1))).alias("fleet_owners"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
        sum_if(F.col("_fleet"), F.col("vehicles")).alias("fleet_vehicles"),
        F.sum("trips").cast("bigint").alias("trips"),
        sum_if(F.col("_fleet"), F.col("trips")).alias("fleet_trips"),
    )
    return totals.withColumn(
        "fleet_trip_share", F.when(F.col("trips") != 0, F.col("fleet_trips") / F.col("trips"))
    )


def load_audit(raw_vehicles: DataFrame, states: DataFrame, excluded: Sequence[str] = EXCLUDED_STATES) -> DataFrame:
    """One row for the listing extract: rows read, rows behind each reject reason, and rows the load keeps.

    Reasons follow :func:`load_rejects` (first reason wins).  Kept rows count
    listings, so ``raw_rows = kept_listings + unknown_state + unrated +
    excluded_state``; ``table_rows`` is what the rental table receives, which
    is larger when a state is listed twice.
    """
    codes = states.groupBy(F.col("state").alias("_code")).agg(F.count(F.lit(1)).alias("_matches"))
    raw = raw_vehicles.select(F.col("location_state").alias("state"), F.col("rating"))
    marked = raw.join(sized_broadcast(codes), raw["state"] == codes["_code"], "left")
    unknown = F.col("_code").isNull()
    unrated = ~unknown & rounded_int("rating").isNull()
    excluded_state = ~unknown & ~unrated & F.col("state").isin(*excluded)
    kept = ~unknown & ~unrated & ~excluded_state
    return marked.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(unknown, F.lit(1))).alias("unknown_state"),
        F.count(F.when(unrated, F.lit(1))).alias("unrated"),
        F.count(F.when(excluded_state, F.lit(1))).alias("excluded_state"),
        F.count(F.when(kept, F.lit(1))).alias("kept_listings"),
        F.coalesce(F.sum(F.when(kept, F.col("_matches"))), F.lit(0)).cast("bigint").alias("table_rows"),
    )
