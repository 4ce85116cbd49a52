"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import common as c
from tarmac.operators import sketches
from tarmac.plans import flights as fl
from tarmac.plans import rentals as rt


def sources(root):
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def positions(values, p, n):
    """Allowed value range for a quantile at rank ceil(p*n) +- ceil(0.01*n)."""
    centre = math.ceil(p * n)
    slack = math.ceil(0.01 * n)
    lo, hi = max(1, centre - slack), min(n, centre + slack)
    return values[lo - 1], values[hi - 1]


@pytest.mark.parametrize("which", [0, 1])
def test_approx_distinct_aircraft(spark, root, which):
    flights = c.flights(spark, sources(root)[which])
    approx = {r[0]: r for r in fl.approx_distinct_aircraft_by_airport(flights).collect()}
    named = flights.where(F.col("aeronave").isNotNull() & (F.col("aeronave") != "0"))
    exact_rows = flights.groupBy("aeropuerto").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(F.col("aeronave").isNotNull() & (F.col("aeronave") != "0"), F.col("aeronave"))).alias("d"),
    ).collect()
    assert named.count() > 0
    assert len(exact_rows) == len(approx)
    for code, n, d in exact_rows:
        assert approx[code][1] == n
        assert abs(approx[code][2] - d) <= math.ceil(0.05 * d)


@pytest.mark.parametrize("which", [0, 1])
def test_approx_passenger_quantiles(spark, root, which):
    flights = c.flights(spark, sources(root)[which])
    approx = {r[0]: r for r in fl.approx_passenger_quantiles_by_airline(flights).collect()}
    grouped = flights.groupBy("aerolinea_nombre").agg(F.sort_array(F.collect_list("pasajeros")).alias("v")).collect()
    for name, values in grouped:
        n = len(values)
        row = approx[name]
        assert row[1] == n
        for p, got in ((0.5, row[2]), (0.9, row[3])):
            lo, hi = positions(values, p, n)
            assert lo <= got <= hi, (name, p, got, lo, hi)


@pytest.mark.parametrize("which", [0, 1])
def test_approx_top_routes(spark, root, which):
    flights = c.flights(spark, sources(root)[which])
    exact = {(r[0], r[1]): r[2] for r in fl.route_passengers(flights).collect()}
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = fl.approx_top_routes(flights).collect()
    assert len(got) <= 10
    returned = {(r[0], r[1]) for r in got}
    for origin, destination, estimate in got:
        assert abs(estimate - exact[(origin, destination)]) <= 0.001 * total
        assert exact[(origin, destination)] >= c10 - 0.002 * total
    for route, count in exact.items():
        if count > c10 + 0.002 * total:
            assert route in returned


def test_frequent_items_stay_within_their_bound(spark):
    # 40,000 rare values and three frequent ones, tracked by a sketch of 1,000
    rows = spark.range(60_000).select(F.when(F.col("id") < 20_000, (F.col("id") % 3)).otherwise(F.col("id")).cast("string").alias("x"))
    found = {r.item: r["count"] for r in rows.agg(sketches.frequent_items("x", 1000).alias("f")).selectExpr("inline(f)").collect()}
    assert len(found) <= 1000
    for x in "012":
        assert abs(found[x] - 20_000 / 3) <= 3.5 / 1000 * 60_000


@pytest.mark.parametrize("which", [0, 1])
def test_approx_rental_sketches(spark, root, which):
    rentals = c.rentals(spark, sources(root)[which])
    owners = {r[0]: r for r in rt.approx_distinct_owners_by_state(rentals).collect()}
    medians = {r[0]: r for r in rt.approx_daily_rate_median_by_state(rentals).collect()}
    exact = rentals.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("owner_id").alias("owners"),
        F.sort_array(F.collect_list("rate_daily")).alias("rates"),
    ).collect()
    for state, n, distinct_owners, rates in exact:
        assert owners[state][1] == n and medians[state][1] == n
        assert abs(owners[state][2] - distinct_owners) <= math.ceil(0.05 * distinct_owners)
        if not rates:
            assert medians[state][2] is None
        else:
            m = len(rates)
            lo, hi = positions(rates, 0.5, m)
            assert lo <= medians[state][2] <= hi
