"""Air-traffic domain: loads of the movement reports and airfield list, and their reports.

Grain: one row per airport *movement* (a take-off or a landing seen at one
airport), not per flight, so a flight reported by both of its airports counts
twice wherever all movement types are counted.  "Domestic" means the movement's
classification is exactly ``Doméstico`` after the unaccented ``Domestico`` is
repaired.

Every report takes clean DataFrames (the flight table and the airport table)
and returns a DataFrame; reading and writing stay in :mod:`tarmac.jobs`.
Filters name clean columns, so when the flight table is read from the
partitioned warehouse copy they prune partitions and reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.casts import day_first_date, hour_of_day, plain_float, truncated_int
from tarmac.functions.text import strip_accents
from tarmac.operators import graph, seasonal, sketches
from tarmac.operators.cleaning import TableSpec
from tarmac.operators.quality import repeated_rows, spelling_variants
from tarmac.operators.relational import (
    checkpointed,
    count_if,
    filter_date_range,
    join_role_playing,
    sized_broadcast,
    sum_if,
    top_k,
)
from tarmac.sources.raw import require_headers, union_by_name

# Headers of the movement reports, in the order of the 2021 extract.
MOVEMENT_HEADERS = [
    "fecha",
    "hora_utc",
    "clase_de_vuelo",
    "clasificacion_vuelo",
    "tipo_de_movimiento",
    "aeropuerto",
    "origen_destino",
    "aerolinea_nombre",
    "aeronave",
    "pasajeros",
    "calidad_dato",
]
# Headers the airport load reads or drops.
AIRPORT_HEADERS = ["local", "oaci", "ref", "provincia", "elev", "distancia_ref", "inhab", "fir"]

DOMESTIC = "Doméstico"
# Spellings accepted as domestic: the accented value and its unaccented variant.
DOMESTIC_SPELLINGS = ("Domestico", DOMESTIC)
TAKEOFF = "Despegue"
LANDING = "Aterrizaje"
MAIN_AIRLINE = "AEROLINEAS ARGENTINAS SA"
# Codes of the two Buenos Aires hubs (Aeroparque and Ezeiza).
HUBS = ("AER", "EZE")
# Province spellings of Buenos Aires as written in the reports' filter, and with the accent.
BUENOS_AIRES = ("BUENOS AIRES", "CIUDAD AUTONOMA DE BUENOS AIRES")
BUENOS_AIRES_ANY = ("BUENOS AIRES", "CIUDAD AUTONOMA DE BUENOS AIRES", "CIUDAD AUTÓNOMA DE BUENOS AIRES")
# Markers of a missing airline or aircraft name.
UNNAMED = ("", "0")

LOAD_START, LOAD_END = "2021-01-01", "2022-06-30"

FLIGHT_COLUMNS = [
    "fecha",
    "horaUTC",
    "clase_de_vuelo",
    "clasificacion_vuelo",
    "tipo_de_movimiento",
    "aeropuerto",
    "origen_destino",
    "aerolinea_nombre",
    "aeronave",
    "pasajeros",
]

FLIGHT_SPEC = TableSpec(
    name="movements",
    required=MOVEMENT_HEADERS,
    renames={"hora_utc": "horaUTC"},
    converters={
        "fecha": day_first_date,
        "pasajeros": truncated_int,
        "clasificacion_vuelo": lambda c: F.when(c == F.lit("Domestico"), F.lit(DOMESTIC)).otherwise(c),
    },
    drops=("calidad_dato",),
    fills={"pasajeros": 0},
)

AIRPORT_SPEC = TableSpec(
    name="airport_details",
    required=AIRPORT_HEADERS,
    renames={"local": "aeropuerto", "oaci": "oac"},
    converters={"elev": plain_float, "distancia_ref": plain_float},
    drops=("inhab", "fir"),
    fills={"distancia_ref": (0.0, "float")},
)


# --------------------------------------------------------------------------- loads


def is_domestic(c: str = "clasificacion_vuelo"):
    """Raw classification that the load keeps: exactly ``Doméstico`` or ``Domestico`` (NULL is not)."""
    return F.col(c).isin(*DOMESTIC_SPELLINGS)


def raw_movements(extracts: Sequence[DataFrame]) -> DataFrame:
    """The needed columns of all extracts, aligned by header name, after checking their headers."""
    aligned = []
    for i, df in enumerate(extracts):
        require_headers(df, MOVEMENT_HEADERS, f"movement extract {i + 1}")
        aligned.append(df.select(*MOVEMENT_HEADERS))
    return union_by_name(aligned)


def clean_flights(extracts: Sequence[DataFrame]) -> DataFrame:
    """The clean table of domestic airport movements.

    Keeps domestic rows (the filter names a raw column, so it reaches the scan),
    parses ``fecha`` (day-first, two-digit day and month; anything else NULL),
    converts ``pasajeros`` with the truncating integer rule and fills NULL with 0,
    renames ``hora_utc`` to ``horaUTC`` and drops ``calidad_dato``.  No date
    filter: the extracts chosen decide the period.
    """
    raw = raw_movements(extracts)
    return FLIGHT_SPEC.apply(raw.where(is_domestic()))


def clean_airports(raw: DataFrame) -> DataFrame:
    """The airport dimension: ``local``/``oaci`` renamed, ``elev``/``distancia_ref`` as float.

    ``distancia_ref`` NULL (or not a number) becomes 0; ``inhab`` and ``fir``
    are dropped; every other column passes through unchanged as text.
    """
    return AIRPORT_SPEC.apply(raw)


def with_year_month(flights: DataFrame) -> DataFrame:
    """Adds ``anho`` and ``mes`` (NULL when ``fecha`` is NULL), the partition columns of the stored table."""
    return flights.withColumns({"anho": F.year("fecha"), "mes": F.month("fecha")})


def load_rejects(extracts: dict[str, DataFrame]) -> DataFrame:
    """Raw movements the load drops or silently repairs, one row per reason.

    ``not_domestic``: the row is dropped.  For kept rows, ``bad_date`` when a
    non-NULL ``fecha`` does not parse, and ``bad_passengers`` when a non-NULL
    ``pasajeros`` is not a valid count and became 0.  Values stay raw text.
    """
    tagged = union_by_name(
        [df.select(F.lit(name).alias("source"), *[F.col(c) for c in MOVEMENT_HEADERS]) for name, df in extracts.items()]
    )
    kept = is_domestic()
    reasons = F.array(
        F.when(~kept | kept.isNull(), F.lit("not_domestic")),
        F.when(kept & F.col("fecha").isNotNull() & day_first_date("fecha").isNull(), F.lit("bad_date")),
        F.when(kept & F.col("pasajeros").isNotNull() & truncated_int("pasajeros").isNull(), F.lit("bad_passengers")),
    )
    return tagged.select(
        "source",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        *[F.col(c) for c in MOVEMENT_HEADERS],
    )


# ------------------------------------------------------------------- headline reports


def _movements(counted: str | None) -> Column:
    """Number of movements: rows, or the sum of column ``counted`` where a row stands for several movements."""
    return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint") if counted else F.count(F.lit(1))


def flights_in_period(flights: DataFrame, start: str = "2021-12-01", end: str = "2022-01-31", counted: str | None = None) -> DataFrame:
    """Number of movements (take-offs and landings, repeats included) dated within [start, end]."""
    return filter_date_range(flights, "fecha", start, end).agg(_movements(counted).alias("vuelos"))


def airline_passengers(
    flights: DataFrame, airline: str = MAIN_AIRLINE, start: str = LOAD_START, end: str = LOAD_END
) -> DataFrame:
    """Passengers of one airline (exact name) within [start, end]; NULL when no row matches."""
    rows = filter_date_range(flights, "fecha", start, end).where(F.col("aerolinea_nombre") == F.lit(airline))
    return rows.agg(F.sum("pasajeros").cast("bigint").alias("pasajeros"))


def departure_routes(flights: DataFrame, airports: DataFrame, start: str = "2022-01-01", end: str = "2022-06-30") -> DataFrame:
    """Every take-off in [start, end] with the cities of both airports, newest first.

    Both airports must be in the airport list (a code listed twice yields one
    row per match).  Sorted by date, then time of day as text, descending.
    """
    takeoffs = filter_date_range(flights, "fecha", start, end).where(F.col("tipo_de_movimiento") == F.lit(TAKEOFF))
    routes = join_role_playing(
        takeoffs,
        airports,
        "aeropuerto",
        {
            "salida": ("aeropuerto", {"aeropuerto": "aeropuerto_salida", "ref": "ciudad_salida"}),
            "arribo": ("origen_destino", {"aeropuerto": "aeropuerto_arribo", "ref": "ciudad_arribo"}),
        },
    )
    # The trailing sort keys only break ties; they also spread a busy day and
    # minute over several range partitions of the sort.
    return routes.select(
        "fecha", "horaUTC", "aeropuerto_salida", "ciudad_salida", "aeropuerto_arribo", "ciudad_arribo", "pasajeros"
    ).orderBy(
        F.desc("fecha"),
        F.desc("horaUTC"),
        F.asc_nulls_first("aeropuerto_salida"),
        F.asc_nulls_first("aeropuerto_arribo"),
        F.asc_nulls_first("pasajeros"),
        F.asc_nulls_first("ciudad_salida"),
        F.asc_nulls_first("ciudad_arribo"),
    )


def top_airlines(
    flights: DataFrame,
    start: str = LOAD_START,
    end: str = LOAD_END,
    k: int = 10,
    exclude_unnamed: bool = False,
) -> DataFrame:
    """Airlines (exact names) with most passengers within [start, end].

    With ``exclude_unnamed`` rows without an airline name (NULL, empty or ``0``)
    are left out first.  Ties at the cut go to the smaller name, NULL first.
    """
    rows = filter_date_range(flights, "fecha", start, end)
    if exclude_unnamed:
        rows = rows.where(F.col("aerolinea_nombre").isNotNull() & ~F.col("aerolinea_nombre").isin(*UNNAMED))
    totals = rows.groupBy(F.col("aerolinea_nombre").alias("aerolinea")).agg(
        F.sum("pasajeros").cast("bigint").alias("pasajeros")
    )
    return top_k(totals, "pasajeros", k, ["aerolinea"])


def top_aircraft(
    flights: DataFrame,
    airports: DataFrame,
    provinces: Sequence[str] = BUENOS_AIRES,
    start: str = LOAD_START,
    end: str = LOAD_END,
    k: int = 10,
    departures: bool = False,
    count_name: str = "count",
    counted: str | None = None,
) -> DataFrame:
    """Named aircraft models with most movements at airports of the given provinces.

    ``departures=False`` counts every movement except take-offs (NULL type
    excluded); ``departures=True`` counts take-offs only.  Provinces match as
    exact text.  A code listed twice in the airport list counts each match.
    """
    kind = F.col("tipo_de_movimiento")
    rows = filter_date_range(flights, "fecha", start, end).where(
        F.col("aeronave").isNotNull() & (F.col("aeronave") != F.lit("0"))
    )
    rows = rows.where(kind == F.lit(TAKEOFF)) if departures else rows.where(kind != F.lit(TAKEOFF))
    places = airports.where(F.col("provincia").isin(*provinces)).select("aeropuerto")
    # Pre-aggregate per airport and model before the join: the join then sees
    # distinct (airport, model) pairs instead of movements.
    per_airport = rows.groupBy("aeropuerto", "aeronave").agg(_movements(counted).alias("n"))
    joined = per_airport.join(sized_broadcast(places), "aeropuerto")
    totals = joined.groupBy("aeronave").agg(F.sum("n").cast("bigint").alias(count_name))
    return top_k(totals, count_name, k, ["aeronave"])


def airport_seasonality(flights: DataFrame, airports: DataFrame, excluded: Sequence[str] = HUBS, k: int = 9) -> DataFrame:
    """Monthly passengers of the k busiest airports other than the excluded hubs.

    The ranking covers all movements, all dates, by airport code; a ranked code
    missing from the airport list then yields no rows (the slot is not refilled).
    Movements are summed per airport and month once, and both the ranking and
    the report are computed from those few rows.
    """
    # One row per airport and month: small, read by both the ranking and the
    # report, so it is materialised once and the movements are scanned once.
    monthly = checkpointed(
        flights.where(F.col("aeropuerto").isNotNull())
        .groupBy("aeropuerto", F.year("fecha").alias("anho"), F.month("fecha").alias("mes"))
        .agg(F.sum("pasajeros").alias("pasajeros"))
    )
    totals = monthly.where(~F.col("aeropuerto").isin(*excluded)).groupBy("aeropuerto").agg(
        F.sum("pasajeros").alias("total")
    )
    ranked = top_k(totals, "total", k, ["aeropuerto"]).select("aeropuerto")
    cities = airports.select("aeropuerto", F.col("ref").alias("ciudad"))
    report = monthly.join(F.broadcast(ranked), "aeropuerto", "left_semi").join(sized_broadcast(cities), "aeropuerto")
    return (
        report.groupBy("aeropuerto", "ciudad", "anho", "mes")
        .agg(F.sum("pasajeros").cast("bigint").alias("pasajeros"))
        .orderBy(*(F.asc_nulls_first(c) for c in ("aeropuerto", "anho", "mes", "ciudad")))
    )


# ------------------------------------------------------------------ traffic reports


def daily_airport_movements(flights: DataFrame) -> DataFrame:
    """Movements, take-offs, landings and passengers per airport and day."""
    kind = F.col("tipo_de_movimiento")
    return flights.groupBy("aeropuerto", "fecha").agg(
        F.count(F.lit(1)).alias("movements"),
        count_if(kind == F.lit(TAKEOFF)).alias("takeoffs"),
        count_if(kind == F.lit(LANDING)).alias("landings"),
        F.sum("pasajeros").cast("bigint").alias("pasajeros"),
    )


def monthly_airline_passengers(flights: DataFrame) -> DataFrame:
    """Passengers and movements per airline (exact name) and calendar month."""
    return flights.groupBy(
        "aerolinea_nombre", F.year("fecha").alias("anho"), F.month("fecha").alias("mes")
    ).agg(F.sum("pasajeros").cast("bigint").alias("pasajeros"), F.count(F.lit(1)).alias("movements"))


def route_passengers(flights: DataFrame) -> DataFrame:
    """Take-offs and passengers per directed airport pair; each flight counts once."""
    return (
        flights.where(F.col("tipo_de_movimiento") == F.lit(TAKEOFF))
        .groupBy(F.col("aeropuerto").alias("origin"), F.col("origen_destino").alias("destination"))
        .agg(F.count(F.lit(1)).alias("departures"), F.sum("pasajeros").cast("bigint").alias("pasajeros"))
    )


def busiest_routes(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The k routes between listed airports with most passengers, with both cities.

    Route totals are not multiplied by codes listed twice: both ends are tested
    with semi-joins.  A code's city is its smallest non-NULL ``ref``.
    """
    routes = route_passengers(flights)
    codes = sized_broadcast(airports.select("aeropuerto").distinct())
    known = routes.join(codes.withColumnRenamed("aeropuerto", "origin"), "origin", "left_semi").join(
        codes.withColumnRenamed("aeropuerto", "destination"), "destination", "left_semi"
    )
    top = top_k(known, "pasajeros", k, ["origin", "destination"])
    cities = airports.groupBy("aeropuerto").agg(F.min("ref").alias("city"))
    cities = sized_broadcast(cities)
    out = top.join(cities.select(F.col("aeropuerto").alias("origin"), F.col("city").alias("origin_city")), "origin", "left")
    out = out.join(
        cities.select(F.col("aeropuerto").alias("destination"), F.col("city").alias("destination_city")), "destination", "left"
    )
    return out.select("origin", "origin_city", "destination", "destination_city", "departures", "pasajeros").orderBy(
        F.desc("pasajeros"), "origin", "destination"
    )


def hourly_movement_profile(flights: DataFrame) -> DataFrame:
    """Movements and passengers per UTC hour of day; malformed or missing times form one NULL group."""
    return flights.groupBy(hour_of_day("horaUTC").alias("hour")).agg(
        F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("pasajeros")
    )


def province_passengers(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Movements and passengers per province (exact text) of the airport where they happened."""
    per_airport = flights.groupBy("aeropuerto").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").alias("pasajeros")
    )
    joined = per_airport.join(sized_broadcast(airports.select("aeropuerto", "provincia")), "aeropuerto")
    return joined.groupBy("provincia").agg(
        F.sum("movements").cast("bigint").alias("movements"), F.sum("pasajeros").cast("bigint").alias("pasajeros")
    )


def airport_traffic_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every row of the airport list with its movements and passengers (0 when none)."""
    per_airport = flights.groupBy("aeropuerto").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").alias("pasajeros")
    )
    joined = airports.select("aeropuerto", "ref", "provincia").join(per_airport, "aeropuerto", "left")
    return joined.select(
        "aeropuerto",
        "ref",
        "provincia",
        F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements"),
        F.coalesce("pasajeros", F.lit(0)).cast("bigint").alias("pasajeros"),
    )


def takeoff_landing_balance(flights: DataFrame) -> DataFrame:
    """Monthly take-offs against landings per airport; ``balance`` = take-offs - landings."""
    kind = F.col("tipo_de_movimiento")
    counted = flights.groupBy("aeropuerto", F.year("fecha").alias("anho"), F.month("fecha").alias("mes")).agg(
        count_if(kind == F.lit(TAKEOFF)).alias("takeoffs"), count_if(kind == F.lit(LANDING)).alias("landings")
    )
    return counted.withColumn("balance", F.col("takeoffs") - F.col("landings"))


def flight_class_summary(flights: DataFrame) -> DataFrame:
    """Movements, passengers and empty movements per flight class."""
    return flights.groupBy("clase_de_vuelo").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("pasajeros").cast("bigint").alias("pasajeros"),
        count_if(F.col("pasajeros") == F.lit(0)).alias("zero_passenger_movements"),
    )


def aircraft_by_airport(flights: DataFrame) -> DataFrame:
    """Movements of each named aircraft model at each airport."""
    named = flights.where(F.col("aeronave").isNotNull() & (F.col("aeronave") != F.lit("0")))
    return named.groupBy("aeropuerto", "aeronave").agg(F.count(F.lit(1)).alias("movements"))


def monthly_passengers_yoy(flights: DataFrame, base_year: int = 2021, months: Sequence[int] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Passengers per airport and month in ``base_year`` and the year after, with the growth ratio."""
    year, month = F.year("fecha"), F.month("fecha")
    rows = flights.where(
        F.col("aeropuerto").isNotNull() & year.isin(base_year, base_year + 1) & month.isin(*months)
    )
    before, after = f"pasajeros_{base_year}", f"pasajeros_{base_year + 1}"
    grouped = rows.groupBy("aeropuerto", month.alias("mes")).agg(
        sum_if(year == F.lit(base_year), F.col("pasajeros")).alias(before),
        sum_if(year == F.lit(base_year + 1), F.col("pasajeros")).alias(after),
    )
    return grouped.withColumn(
        "growth", F.when(F.col(before) != 0, F.col(after) / F.col(before))
    )


def airline_monthly_share(flights: DataFrame) -> DataFrame:
    """Each airline's share of the month's passengers.

    The month total comes from a window over the already aggregated
    (month, airline) rows, so each window partition holds one month's airlines.
    """
    monthly = (
        flights.where(F.col("fecha").isNotNull())
        .groupBy(F.year("fecha").alias("anho"), F.month("fecha").alias("mes"), "aerolinea_nombre")
        .agg(F.sum("pasajeros").cast("bigint").alias("pasajeros"))
    )
    month_total = F.sum("pasajeros").over(Window.partitionBy("anho", "mes"))
    return monthly.withColumn("share", F.when(month_total != 0, F.col("pasajeros") / month_total))


# --------------------------------------------------------------- data-quality reports


def unmatched_movement_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes in ``aeropuerto`` or ``origen_destino`` missing from the airport list, with their traffic.

    Both roles come from one pass over the movements: each row is read once and
    contributes one (role, code) cell per role before the aggregation.
    """
    cells = flights.select(
        F.inline(
            F.array(
                F.struct(F.lit("aeropuerto").alias("role"), F.col("aeropuerto").alias("code"), F.col("pasajeros")),
                F.struct(F.lit("origen_destino").alias("role"), F.col("origen_destino").alias("code"), F.col("pasajeros")),
            )
        )
    )
    per_code = cells.groupBy("role", "code").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("pasajeros")
    )
    known = sized_broadcast(airports.select(F.col("aeropuerto").alias("code")).distinct())
    return per_code.join(known, "code", "left_anti").select("role", "code", "movements", "pasajeros")


def duplicate_movements(extracts: Sequence[DataFrame]) -> DataFrame:
    """Raw movement rows occurring at least twice across both extracts, with ``copies``."""
    return repeated_rows(raw_movements(extracts), MOVEMENT_HEADERS)


def airline_name_variants(flights: DataFrame) -> DataFrame:
    """Airline spellings that fold (case, spaces, accents) to the same name as another spelling."""
    return spelling_variants(flights, "aerolinea_nombre", "movements")


def province_name_variants(airports: DataFrame) -> DataFrame:
    """Province spellings in the airport list that fold to the same name as another spelling."""
    return spelling_variants(airports, "provincia", "airports")


def preview(flights: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows under an ascending sort on every column, NULLs first (a repeatable preview)."""
    return flights.orderBy(*[F.asc_nulls_first(c) for c in flights.columns]).limit(n)


# ------------------------------------------------------------------ approximate reports


def approx_distinct_aircraft_by_airport(flights: DataFrame) -> DataFrame:
    """Exact movements and approximate distinct named aircraft models per airport."""
    named = F.when(F.col("aeronave").isNotNull() & (F.col("aeronave") != F.lit("0")), F.col("aeronave"))
    return flights.groupBy("aeropuerto").agg(
        F.count(F.lit(1)).alias("movements"), sketches.approx_distinct(named).alias("approx_aircraft")
    )


def approx_passenger_quantiles_by_airline(flights: DataFrame) -> DataFrame:
    """Exact movements and approximate median / 90th percentile of passengers per airline."""
    q = sketches.approx_quantiles("pasajeros", [0.5, 0.9])
    return (
        flights.groupBy("aerolinea_nombre")
        .agg(F.count(F.lit(1)).alias("movements"), q.alias("q"))
        .select("aerolinea_nombre", "movements", F.col("q")[0].alias("approx_p50"), F.col("q")[1].alias("approx_p90"))
    )


def approx_top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent take-off routes, estimated in one pass with bounded memory.

    Each task keeps a frequent-items sketch of its take-offs, and only these sketches are merged, however many routes
    there are.  Counts are off by less than 0.1% of all take-offs, and exact while all routes fit into the sketch.  Ties
    go to the smaller origin, then destination.
    """
    route = F.to_json(F.array("aeropuerto", "origen_destino"))
    tracked = takeoff_rows(flights).select(route.alias("route")).agg(sketches.frequent_items("route").alias("found"))
    codes = F.from_json("item", "array<string>")
    counts = tracked.select(F.inline("found")).select(codes[0].alias("origin"), codes[1].alias("destination"), F.col("count").alias("approx_departures"))
    return top_k(counts, "approx_departures", k, ["origin", "destination"])


# -------------------------------------------------------------------- network reports


def takeoff_rows(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("tipo_de_movimiento") == F.lit(TAKEOFF))


def airport_reachability_hops(spark: SparkSession, flights: DataFrame, origin: str = "AER") -> DataFrame:
    """Fewest take-off legs from ``origin`` to every reachable airport (``origin`` itself at 0)."""
    edges = graph.directed_edges(takeoff_rows(flights), "aeropuerto", "origen_destino")
    hops = graph.shortest_hops(spark, edges, origin)
    return hops.select(F.col("node").alias("aeropuerto"), F.col("hops").cast("int").alias("hops"))


def _code_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (aeropuerto, origen_destino) pairs with their row count, materialised once.

    Their number is bounded by the square of the number of airport codes, not
    by the number of movements; nodes and edges are both derived from it.
    """
    return checkpointed(
        rows.groupBy(F.col("aeropuerto").alias("a"), F.col("origen_destino").alias("b")).agg(
            F.count(F.lit(1)).alias("n")
        )
    )


def _pair_nodes(pairs: DataFrame) -> DataFrame:
    codes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    return codes.where(F.col("node").isNotNull()).distinct()


def airport_network_components(spark: SparkSession, flights: DataFrame) -> DataFrame:
    """Connected groups of airports linked by any movement; ``component`` is the group's smallest code."""
    pairs = _code_pairs(flights)
    edges = graph.directed_edges(pairs, "a", "b", drop_self_loops=False)
    comps = graph.connected_components(spark, _pair_nodes(pairs), edges)
    return comps.select(F.col("node").alias("aeropuerto"), "component", "component_size")


def airport_pagerank(spark: SparkSession, flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports on the take-off network, each route weighted by its number of take-offs."""
    pairs = _code_pairs(takeoff_rows(flights))
    weights = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst"), F.col("n").cast("double").alias("weight")
    )
    ranks = graph.pagerank(spark, _pair_nodes(pairs), weights, damping=damping)
    return ranks.select(F.col("node").alias("aeropuerto"), "rank")


# -------------------------------------------------------------------- seasonal reports


def _year_profile(flights: DataFrame, year: int) -> DataFrame:
    rows = flights.where(F.col("aeropuerto").isNotNull())
    return seasonal.monthly_profile(rows, "aeropuerto", "fecha", "pasajeros", year).where(F.col("total") > 0)


def seasonality_index(flights: DataFrame, year: int = 2021) -> DataFrame:
    """Twelve rows per airport with passengers in ``year``: monthly passengers and index vs the average month."""
    rows = seasonal.profile_to_rows(_year_profile(flights, year), ["aeropuerto", "total"])
    return rows.select(
        "aeropuerto",
        "mes",
        "pasajeros",
        (F.col("pasajeros") / (F.col("total") / F.lit(12.0))).alias("seasonal_index"),
    )


def peak_low_months(flights: DataFrame, year: int = 2021) -> DataFrame:
    """Busiest and quietest month of ``year`` per airport; ties go to the earlier month."""
    profile = _year_profile(flights, year)
    peak, low = seasonal.peak_month(profile), seasonal.low_month(profile)
    return profile.select(
        "aeropuerto",
        (-peak["neg_mes"]).cast("int").alias("peak_mes"),
        peak["v"].alias("peak_pasajeros"),
        low["mes"].cast("int").alias("low_mes"),
        low["v"].alias("low_pasajeros"),
    )


def passenger_forecast_by_airport(flights: DataFrame, base_year: int = 2021) -> DataFrame:
    """July-December forecast for the year after ``base_year``.

    Each month's ``base_year`` passengers are scaled by the airport's growth of
    January-June (next year over ``base_year``); airports without traffic in
    either half-year get no forecast.
    """
    year, month = F.year("fecha"), F.month("fecha")
    rows = flights.where(F.col("aeropuerto").isNotNull() & year.isin(base_year, base_year + 1))
    sums = [
        sum_if((year == base_year) & (month <= 6), F.col("pasajeros")).alias("h1_base"),
        sum_if((year == base_year + 1) & (month <= 6), F.col("pasajeros")).alias("h1_next"),
    ] + [
        sum_if((year == base_year) & (month == m), F.col("pasajeros")).alias(seasonal.month_column(m))
        for m in range(7, 13)
    ]
    wide = rows.groupBy("aeropuerto").agg(*sums).where((F.col("h1_base") > 0) & (F.col("h1_next") > 0))
    wide = wide.withColumn("growth", F.col("h1_next") / F.col("h1_base"))
    long = seasonal.profile_to_rows(wide, ["aeropuerto", "growth"], months=range(7, 13))
    return long.select(
        "aeropuerto",
        F.lit(base_year + 1).cast("int").alias("anho"),
        F.col("mes").cast("int").alias("mes"),
        (F.col("pasajeros") * F.col("growth")).cast("double").alias("forecast"),
    )


# ------------------------------------------------------------------ added reports


def weekday_movement_profile(flights: DataFrame) -> DataFrame:
    """Movements, take-offs and passengers per ISO day of week (1 = Monday .. 7 = Sunday).

    Rows without a date form one NULL group.  Sizes staffing and slot planning
    by weekday the way ``hourly_movement_profile`` does by hour.
    """
    weekday = ((F.dayofweek("fecha") + F.lit(5)) % F.lit(7) + F.lit(1)).alias("weekday")
    return flights.groupBy(weekday).agg(
        F.count(F.lit(1)).alias("movements"),
        count_if(F.col("tipo_de_movimiento") == F.lit(TAKEOFF)).alias("takeoffs"),
        F.sum("pasajeros").cast("bigint").alias("pasajeros"),
    )


def airline_route_concentration(flights: DataFrame) -> DataFrame:
    """Per airline: take-off routes flown, passengers, and the share carried on its busiest route.

    Take-offs are summed per (airline, route) first; the per-airline window then
    sees one row per route the airline flies.  The busiest route is the one with
    most passengers, ties to the smaller origin, then destination (NULL first).
    ``top_route_share`` is NULL when the airline carried no passengers.
    """
    per_route = takeoff_rows(flights).groupBy(
        "aerolinea_nombre", F.col("aeropuerto").alias("origin"), F.col("origen_destino").alias("destination")
    ).agg(F.sum("pasajeros").cast("bigint").alias("pasajeros"))
    order = Window.partitionBy("aerolinea_nombre").orderBy(
        F.desc("pasajeros"), F.asc_nulls_first("origin"), F.asc_nulls_first("destination")
    )
    ranked = per_route.withColumn("_r", F.row_number().over(order))
    return ranked.groupBy("aerolinea_nombre").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("pasajeros").cast("bigint").alias("pasajeros"),
        F.max(F.when(F.col("_r") == 1, F.col("origin"))).alias("top_origin"),
        F.max(F.when(F.col("_r") == 1, F.col("destination"))).alias("top_destination"),
        F.max(F.when(F.col("_r") == 1, F.col("pasajeros"))).alias("top_route_pasajeros"),
    ).withColumn(
        "top_route_share",
        F.when(F.col("pasajeros") != 0, F.col("top_route_pasajeros") / F.col("pasajeros")),
    )


def route_monthly_traffic(flights: DataFrame) -> DataFrame:
    """Take-offs and passengers per directed route and calendar month (NULL date: NULL year and month)."""
    return (
        takeoff_rows(flights)
        .groupBy(
            F.col("aeropuerto").alias("origin"),
            F.col("origen_destino").alias("destination"),
            F.year("fecha").alias("anho"),
            F.month("fecha").alias("mes"),
        )
        .agg(F.count(F.lit(1)).alias("departures"), F.sum("pasajeros").cast("bigint").alias("pasajeros"))
    )


def airport_peak_hour(flights: DataFrame) -> DataFrame:
    """Each airport's busiest UTC hour by movements (ties to the earlier hour) and its share of the day.

    Only movements with a well-formed time count.  Movements are first counted
    per airport and hour, so the per-airport window sees at most 24 rows.
    """
    per_hour = (
        flights.select("aeropuerto", hour_of_day("horaUTC").alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("aeropuerto", "hour")
        .agg(F.count(F.lit(1)).alias("movements"))
    )
    airport = Window.partitionBy("aeropuerto")
    ranked = per_hour.withColumns(
        {
            "_r": F.row_number().over(airport.orderBy(F.desc("movements"), F.asc("hour"))),
            "timed_movements": F.sum("movements").over(airport),
        }
    )
    return ranked.where(F.col("_r") == 1).select(
        "aeropuerto",
        F.col("hour").alias("peak_hour"),
        F.col("movements").alias("peak_movements"),
        F.col("timed_movements").cast("bigint").alias("timed_movements"),
        (F.col("movements") / F.col("timed_movements")).alias("peak_share"),
    )


def flight_load_audit(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per raw extract: rows read, rows the load keeps, and rows behind each reject reason.

    One pass with conditional counts per extract (the reasons of
    :func:`load_rejects`): ``not_domestic`` rows are dropped, ``bad_date`` and
    ``bad_passengers`` count kept rows whose date became NULL or whose
    passenger count became 0.  ``raw_rows = kept_rows + not_domestic``.
    """
    tagged = union_by_name(
        [df.select(F.lit(name).alias("source"), *[F.col(c) for c in MOVEMENT_HEADERS]) for name, df in extracts.items()]
    )
    kept = F.coalesce(is_domestic(), F.lit(False))
    counts = tagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(kept).alias("kept_rows"),
        count_if(~kept).alias("not_domestic"),
        count_if(kept & F.col("fecha").isNotNull() & day_first_date("fecha").isNull()).alias("bad_date"),
        count_if(kept & F.col("pasajeros").isNotNull() & truncated_int("pasajeros").isNull()).alias("bad_passengers"),
    )
    names = counts.sparkSession.createDataFrame([(name,) for name in extracts], "source string")
    return names.join(counts, "source", "left").na.fill(0)  # an empty extract has its row of zeros


# ------------------------------------------------------------ airlines and coverage


def airline_dimension(flights: DataFrame) -> DataFrame:
    """Every stored airline spelling with the name of its airline: the most frequent of its spellings.

    Case, accents, spaces, punctuation and remarks in brackets don't tell airlines apart.  A spelling made of nothing
    else is an airline of its own.  Missing names (NULL, blank or ``0``) are left out.
    """
    name = F.col("aerolinea_nombre")
    spellings = (
        flights.where(name.rlike(r"(?U)\S") & (name != F.lit("0")))
        .groupBy(name.alias("spelling"))
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("pasajeros").cast("bigint").alias("pasajeros"))
    )
    folded = F.regexp_replace(strip_accents(F.upper(F.regexp_replace("spelling", r"\([^)]*\)", ""))), r"[^\p{L}\p{Nd}]", "")
    keyed = spellings.withColumn("_folded", folded)
    same_airline = Window.partitionBy("_folded", F.when(F.col("_folded") == "", F.col("spelling")))
    first = F.min(F.struct((-F.col("movements")).alias("n"), F.col("spelling"))).over(same_airline)
    return keyed.select("spelling", first["spelling"].alias("airline"), "movements", "pasajeros")


def airport_reporting_gaps(extracts: Sequence[DataFrame]) -> DataFrame:
    """Stretches of days without any reported movement between an airport's first and last day.

    All raw movements count, international ones included.  The window sees one row per airport and day.
    """
    days = raw_movements(extracts).select("aeropuerto", day_first_date("fecha").alias("day")).where("aeropuerto is not null and day is not null").distinct()
    before = F.lag("day").over(Window.partitionBy("aeropuerto").orderBy("day"))
    missing = F.datediff("day", "before") - 1
    return (
        days.withColumn("before", before)
        .where(missing > 0)
        .select("aeropuerto", F.date_add("before", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"), missing.cast("bigint").alias("days"))
    )


def passenger_km_by_airline(flights: DataFrame, airports: DataFrame, radius_km: float = 6371.0) -> DataFrame:
    """Take-offs per airline, those with both positions known, and their passengers times great-circle kilometres.

    Take-offs are summed per airline and route first, so positions are joined to routes, not to movements.  An airport
    listed with several positions has the one with the smallest latitude, then longitude.
    """
    routes = (
        flights.where(F.col("tipo_de_movimiento") == F.lit(TAKEOFF))
        .groupBy("aerolinea_nombre", "aeropuerto", "origen_destino")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("pasajeros").alias("pasajeros"))
    )
    spot = F.struct(plain_float("latitud", "double").alias("lat"), plain_float("longitud", "double").alias("lon"))
    spots = airports.select("aeropuerto", spot.alias("p")).where("p.lat is not null and p.lon is not null").groupBy("aeropuerto").agg(F.min("p").alias("p"))
    spots = sized_broadcast(spots)
    located = routes.join(spots.select("aeropuerto", F.col("p").alias("a")), "aeropuerto", "left").join(
        spots.select(F.col("aeropuerto").alias("origen_destino"), F.col("p").alias("b")), "origen_destino", "left"
    )
    lat1, lat2 = F.radians("a.lat"), F.radians("b.lat")
    half_chord = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(F.col("b.lon") - F.col("a.lon")) / 2), 2)
    km = 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), half_chord)))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    return located.groupBy("aerolinea_nombre").agg(
        F.sum("n").cast("bigint").alias("departures"),
        F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).cast("bigint").alias("located_departures"),
        F.coalesce(F.sum(F.when(both, F.col("pasajeros") * km)), F.lit(0.0)).alias("passenger_km"),
    )
