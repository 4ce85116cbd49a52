"""The nearest comparable vehicles of every listing: a nearest-neighbour join in space.

Positions are points on the unit sphere, and cubes of space are halved until each holds few vehicles of a model.  A
vehicle first meets those in its own cube.  The farthest of the nearest bounds how far others can be, so it then meets only
the cubes that this distance reaches.  No model, city or position is ever held against itself as a whole.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.relational import checkpointed, sized_broadcast
from tarmac.plans.rentals import VEHICLE_RENAMES

# Ship the search to the workers by value, so that tasks run without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_KM = 6371.0
NEIGHBOURS = 5
#: Vehicles of one model in a cube, beyond which it is divided.
CUBE_ROWS = 1000
#: Vehicles that are searched in one call, about: many cubes together.
GROUP_ROWS = 20_000
#: The smallest cubes are halved so many times; they are about six metres wide, so few positions fit into one.
FINEST = 21
#: Cubes are halved so many times at once.
STEP = 3

MODEL = ["make", "model"]
PLACE = [*MODEL, "latitude", "longitude"]
POINT = ["x", "y", "z"]
CUBE = [*MODEL, "level", "cx", "cy", "cz"]


def _finest(value: Column) -> Column:
    """Number of the smallest cube along one axis."""
    return F.greatest(F.lit(0), F.least(F.lit((1 << FINEST) - 1), F.floor((value + 1) * (1 << (FINEST - 1))))).cast("int")


def _at_level(number: Column, level: Column) -> Column:
    """Number of the cube of ``level`` that holds a smallest cube."""
    return F.floor(number / F.pow(F.lit(2.0), FINEST - level)).cast("int")


def _side(level: Column) -> Column:
    return F.lit(2.0) / F.pow(F.lit(2.0), level)


def _cube_numbers(places: pa.Table, vehicles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 for the cubes of both tables, equal where all of ``CUBE`` is."""
    cubes = pa.concat_tables([places.select(CUBE), vehicles.select(CUBE)])
    numbers = np.zeros(len(cubes), np.int64)
    for c in CUBE:
        codes = cubes[c].combine_chunks().dictionary_encode().indices.to_numpy()
        numbers = np.unique(numbers * len(cubes) + codes, return_inverse=True)[1]
    return numbers[: len(places)], numbers[len(places) :]


def _nearest(searching: DataFrame, priced: DataFrame, number: int, groups: int) -> DataFrame:
    """For each place, the nearest vehicles of the cube it is paired with: ``PLACE, distance, rate``.

    Cubes hold few vehicles, so they are dealt into ``groups`` that Python searches in one call each.
    """

    def search(places: pa.Table, vehicles: pa.Table) -> pa.Table:
        at, held = _cube_numbers(places, vehicles)
        rates = vehicles["rate_daily"].to_numpy()
        order = np.lexsort((rates, held))  # ties in distance go to the lower rate
        held, rates, to = held[order], rates[order], [vehicles[axis].to_numpy()[order] for axis in POINT]
        asking = np.argsort(at, kind="stable")
        at, own = at[asking], [places[axis].to_numpy()[asking] for axis in POINT]
        cubes, begins = np.unique(at, return_index=True)
        ends = np.searchsorted(at, cubes, side="right")
        firsts, lasts = np.searchsorted(held, cubes), np.searchsorted(held, cubes, side="right")
        found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int32))]
        for begin, end, first, last in zip(*(x.tolist() for x in (begins, ends, firsts, lasts)), strict=True):
            for low in range(begin, end if last > first else begin, 1024):
                high = min(end, low + 1024)
                squares = sum((a[low:high, None] - b[first:last]) ** 2 for a, b in zip(own, to, strict=True))
                best = np.argsort(squares, axis=1, kind="stable")[:, :number]
                near = np.take_along_axis(squares, best, axis=1)
                found.append((np.repeat(asking[low:high], best.shape[1]), near.ravel(), rates[first + best].ravel()))
        rows, squares, nearest = (np.concatenate(x) for x in zip(*found, strict=True))
        return places.select(PLACE).take(pa.array(rows)).append_column("distance", pa.array(np.sqrt(squares))).append_column("rate", pa.array(nearest, pa.int32()))

    schema = "make string, model string, latitude float, longitude float, distance double, rate int"
    group = F.pmod(F.xxhash64(*CUBE), F.lit(groups)).alias("group")
    sides = [df.select("*", group) for df in (searching, priced.toDF(*priced.columns))]  # both may come from the same rows
    return sides[0].groupBy("group").cogroup(sides[1].groupBy("group")).applyInArrow(search, schema)


def _in_cubes(vehicles: DataFrame, number: int, cube_rows: int) -> DataFrame:
    """Vehicles that can be among the ``number`` nearest of any other, each with its cube and a distance within which so many are."""
    cheapest = Window.partitionBy(*PLACE).orderBy(F.asc_nulls_last("rate_daily"))
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    rows = vehicles.dropna(subset=PLACE).select(*PLACE, "rate_daily").withColumn("_rank", F.row_number().over(cheapest)).where(F.col("_rank") <= number)
    rows = rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    rows = checkpointed(rows.withColumns({f"i{a}": _finest(F.col(a)) for a in POINT}))

    levels = F.explode(F.array(*map(F.lit, range(0, FINEST + 1, STEP)))).alias("level")
    numbers = [_at_level(F.col(f"i{a}"), F.col("level")).alias(f"c{a}") for a in POINT]
    above = rows.select("*", levels).select(*PLACE, "rate_daily", "level", *numbers)
    full = above.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("rows"), F.count("rate_daily").alias("priced")).where(F.col("rows") > cube_rows)
    divided = above.join(sized_broadcast(checkpointed(full)), CUBE).groupBy(*PLACE).agg(
        F.max("level").alias("parent"), F.max(F.when(F.col("priced") >= number, F.col("level"))).alias("enough")
    )
    placed = rows.join(divided, PLACE, "left").withColumn("level", F.least(F.coalesce(F.col("parent") + STEP, F.lit(0)), F.lit(FINEST)))
    within = F.coalesce(_side(F.col("enough")) * float(np.sqrt(3)), F.lit(2.0))
    return checkpointed(placed.select(*PLACE, "rate_daily", *POINT, "level", *numbers, within.alias("within")))


def _other_cubes(searching: DataFrame, priced: DataFrame) -> DataFrame:
    """Places paired with each further cube that lies at most ``within`` from them."""
    # cubes are found through those of the level at which a place's reach touches at most two along each axis
    level = F.coalesce(F.floor(F.greatest(F.lit(0.0), F.least(F.lit(float(FINEST)), -F.log2("within"))) / STEP) * STEP, F.lit(FINEST)).cast("int")
    beyond = [(F.col(a) - F.col("within") < F.col(f"c{a}") * _side(F.col("level")) - 1) | (F.col(a) + F.col("within") > (F.col(f"c{a}") + 1) * _side(F.col("level")) - 1) for a in POINT]
    reaching = searching.where(beyond[0] | beyond[1] | beyond[2]).withColumns({"own": F.struct("level", "cx", "cy", "cz"), "reach": level}).drop("level", "cx", "cy", "cz")
    for a in POINT:
        ends = F.array(*(_at_level(_finest(end), F.col("reach")) for end in (F.col(a) - F.col("within"), F.col(a) + F.col("within"))))
        reaching = reaching.withColumn(f"r{a}", F.explode(F.array_distinct(ends)))
    # a cube met there is divided further, or lies in one that was not divided so far
    reaching = reaching.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("reach"), F.lit(STEP)))).withColumn("inside", F.col("at") == F.col("reach"))
    up = F.pow(F.lit(2.0), F.col("reach") - F.col("at"))
    reaching = reaching.withColumns({f"r{a}": F.floor(F.col(f"r{a}") / up).cast("int") for a in POINT}).distinct()

    cubes = priced.select(*CUBE).distinct()
    over = cubes.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("level"), F.lit(STEP)))).withColumn("inside", F.lit(True))
    over = over.unionByName(cubes.withColumn("at", F.col("level")).withColumn("inside", F.lit(False)))
    down = F.pow(F.lit(2.0), F.col("level") - F.col("at"))
    over = over.withColumns({f"r{a}": F.floor(F.col(f"c{a}") / down).cast("int") for a in POINT})

    gaps = [F.greatest(F.lit(0.0), F.col(f"c{a}") * _side(F.col("level")) - 1 - F.col(a), F.col(a) - (F.col(f"c{a}") + 1) * _side(F.col("level")) + 1) for a in POINT]
    near = F.sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]) <= F.col("within") + 1e-12
    met = reaching.join(over, [*MODEL, "at", "inside", "rx", "ry", "rz"]).where(near & (F.col("own") != F.struct("level", "cx", "cy", "cz")))
    return met.select(*PLACE, *POINT, "level", "cx", "cy", "cz").distinct()


def comparable_listings_nearby(rentals: DataFrame, neighbours: int = NEIGHBOURS, cube_rows: int = CUBE_ROWS) -> DataFrame:
    """Every vehicle with its nearest vehicles of the same make and model that have a price.

    ``neighbours`` is their number, ``farthest_km`` the distance of the farthest and ``nearby_rate`` their mean daily
    price; of equally distant ones the cheaper count.  Listings equal in all vehicle columns are one vehicle.  Vehicles
    without make, model or position have no neighbours.
    """
    vehicles = rentals.select(*VEHICLE_RENAMES.values()).distinct()
    number = neighbours + 1  # a vehicle also finds itself
    rows = _in_cubes(vehicles, number, cube_rows)
    priced = rows.where(F.col("rate_daily").isNotNull()).select(*CUBE, *POINT, "rate_daily")
    searching = rows.select(*PLACE, *POINT, "level", "cx", "cy", "cz", "within").distinct()
    groups = rows.count() // GROUP_ROWS + 1
    own = checkpointed(_nearest(searching.drop("within"), priced, number, groups))
    reached = own.groupBy(*PLACE).agg(F.when(F.count(F.lit(1)) >= number, F.max("distance")).alias("reached"))
    searching = searching.join(reached, PLACE, "left").withColumn("within", F.coalesce("reached", "within")).drop("reached")
    others = _nearest(_other_cubes(searching, priced), priced, number, groups)
    found = own.unionByName(others).groupBy(*PLACE).agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "rate"))), 1, number).alias("near"))  # a few per cube met

    itself = F.array_position(F.transform("near", lambda x: (x["distance"] == 0) & (x["rate"] == F.col("rate_daily"))), F.lit(True))
    others_only = F.slice(F.filter("near", lambda x, i: i + 1 != F.coalesce(itself, F.lit(0))), 1, neighbours)
    result = vehicles.join(found, PLACE, "left").withColumn("near", F.coalesce(others_only, F.array().cast("array<struct<distance: double, rate: int>>")))
    some = F.size("near") > 0
    farthest = F.asin(F.least(F.lit(1.0), F.array_max("near.distance") / 2)) * 2 * EARTH_KM
    mean = F.aggregate("near", F.lit(0.0), lambda total, x: total + x["rate"]) / F.size("near")
    return result.select(
        "owner_id", "state", "make", "model", "type", "year", "latitude", "longitude", "rate_daily",
        F.size("near").alias("neighbours"), F.when(some, farthest).alias("farthest_km"), F.when(some, mean).alias("nearby_rate"),
    )
