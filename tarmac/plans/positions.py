"""States found from positions: a point-in-polygon join over the outlines of the state list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import sized_broadcast

#: Bands of latitude in a degree; a position is only held against the edges that cross its band.
BANDS = 4

_RINGS = "array<array<array<double>>>"


def _band(latitude: Column) -> Column:
    """Number of the band of a latitude; those beyond the poles count to the last band."""
    return F.floor(F.greatest(F.lit(-90.0), F.least(F.lit(90.0), latitude)) * BANDS)


def outline_edges(states: DataFrame) -> DataFrame:
    """Edges of all state outlines, one row for each band of latitude that an edge crosses.

    ``geo_shape`` is GeoJSON, a Polygon or MultiPolygon.  Rings close from their last point to their first.  States
    without a code or a readable shape have no edges.
    """
    shape = F.from_json("geo_shape", "type string, coordinates string")
    polygons = (
        F.when(F.col("g.type") == "Polygon", F.array(F.from_json("g.coordinates", _RINGS)))
        .when(F.col("g.type") == "MultiPolygon", F.from_json("g.coordinates", f"array<{_RINGS}>"))
    )
    outlines = states.where(F.col("state").isNotNull()).select("state", "geo_shape").distinct()
    rings = outlines.select("state", F.xxhash64("geo_shape").alias("outline"), shape.alias("g")).select(
        "state", "outline", F.explode(F.flatten(polygons)).alias("ring")
    )

    def edge(point: Column, i: Column) -> Column:
        after = F.get("ring", (i + 1) % F.size("ring"))
        return F.struct(F.get(point, 0).alias("x1"), F.get(point, 1).alias("y1"), F.get(after, 0).alias("x2"), F.get(after, 1).alias("y2"))

    edges = rings.select("state", "outline", F.explode(F.transform("ring", edge)).alias("e")).select("state", "outline", "e.*").where("y1 != y2")
    return edges.withColumn("band", F.explode(F.sequence(_band(F.least("y1", "y2")), _band(F.greatest("y1", "y2")))))


def listing_state_from_position(vehicles: DataFrame, states: DataFrame) -> DataFrame:
    """Every listing with the state whose outline contains its position (``located_state``).

    A position is inside an outline if a ray from it to the east crosses its edges an odd number of times.  Of several
    states the smallest code counts; without a position or a state around it ``located_state`` is NULL.  Each distinct
    position is located once.
    """
    place = ["latitude", "longitude"]
    x, y = F.col("longitude").cast("double"), F.col("latitude").cast("double")
    positions = vehicles.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*place).distinct()
    crosses = ((F.col("y1") > y) != (F.col("y2") > y)) & (
        x < (F.col("x2") - F.col("x1")) * (y - F.col("y1")) / (F.col("y2") - F.col("y1")) + F.col("x1")
    )
    crossed = positions.withColumn("band", _band(y)).join(sized_broadcast(outline_edges(states)), "band").where(crosses)
    inside = crossed.groupBy(*place, "state", "outline").agg(F.count(F.lit(1)).alias("n")).where("n % 2 = 1")
    located = inside.groupBy(*place).agg(F.min("state").alias("located_state"))
    return vehicles.join(located, place, "left").select("owner_id", "make", "model", *place, "state", "located_state")
