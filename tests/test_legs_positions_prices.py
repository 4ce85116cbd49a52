"""Flight legs, located listings and suggested prices, held against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from tarmac.jobs import common as c
from tarmac.jobs import flights, rentals
from tarmac.plans.flights import FLIGHT_COLUMNS
from tarmac.plans.legs import flight_legs
from tarmac.plans.prices import learn_daily_rates, suggest_daily_rates


def legs_by_hand(movements):
    routes = defaultdict(lambda: ([], []))
    found = Counter()
    for day, clock, _, _, kind, here, there, airline, _, passengers in set(movements):
        if kind not in ("Despegue", "Aterrizaje"):
            continue
        key = (here, there, airline) if kind == "Despegue" else (there, here, airline)
        match = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})", clock or "")
        valid = day and match and int(match[1]) < 24 and int(match[2]) < 60
        if not valid:
            found[(*key, None, None, *((passengers, None) if kind == "Despegue" else (None, passengers)))] += 1
            continue
        at = dt.datetime.combine(day, dt.time(int(match[1]), int(match[2])))
        routes[key][kind == "Aterrizaje"].append((at, passengers))
    for key, (takeoffs, landings) in routes.items():
        takeoffs.sort()
        for at, passengers in sorted(landings):
            free = next((t for t in takeoffs if dt.timedelta(0) <= at - t[0] <= dt.timedelta(minutes=360)), None)
            if free:
                takeoffs.remove(free)
            found[(*key, free and free[0], at, free and free[1], passengers)] += 1
        for at, passengers in takeoffs:
            found[(*key, at, None, passengers, None)] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_legs_match_plain_pairing(spark, root, folder):
    source = os.path.join(root, folder)
    if not os.path.isdir(source):
        pytest.skip("no such folder")
    movements = [tuple(r) for r in c.flights(spark, source).select(*FLIGHT_COLUMNS).collect()]
    assert Counter(tuple(r) for r in flights.flight_legs(spark, source).collect()) == legs_by_hand(movements)


def test_legs_of_busy_routes_match_plain_pairing(spark, root):
    movements = c.flights(spark, os.path.join(root, "sf0.001"))
    expected = legs_by_hand([tuple(r) for r in movements.select(*FLIGHT_COLUMNS).collect()])
    assert Counter(tuple(r) for r in flight_legs(movements, busy_rows=3).collect()) == expected


def test_legs_read_the_extracts_once(spark, root):
    # the extracts are cleaned while the distinct movements are stored; all later steps read those
    legs = flight_legs(c.flights(spark, os.path.join(root, "sf0.001")), busy_rows=3)
    assert legs.inputFiles() and not [path for path in legs.inputFiles() if "movements_202" in path]


def test_legs_on_a_busy_route(spark):
    # movements made up for the test: a take-off every 7 minutes, landings 50 minutes later, some missing
    start = dt.datetime(2021, 3, 1)
    rows = []
    for i in range(2000):
        up, down = start + dt.timedelta(minutes=7 * i), start + dt.timedelta(minutes=7 * i + 50 + i % 5)
        rows.append((up.date(), f"{up:%H:%M}", "Regular", "Doméstico", "Despegue", "AER", "COR", None, "A", i % 90))
        if i % 11:
            rows.append((down.date(), f"{down:%H:%M}", "Regular", "Doméstico", "Aterrizaje", "COR", "AER", None, "A", i % 90))
    schema = ", ".join(f"{col} {'date' if col == 'fecha' else 'int' if col == 'pasajeros' else 'string'}" for col in FLIGHT_COLUMNS)
    assert Counter(tuple(r) for r in flight_legs(spark.createDataFrame(rows, schema)).collect()) == legs_by_hand(rows)
    assert flight_legs(spark.createDataFrame([], schema)).count() == 0


def edges_of(shape):
    try:
        shape = json.loads(shape)
        polygons = {"Polygon": [shape["coordinates"]], "MultiPolygon": shape["coordinates"]}[shape["type"]]
    except (TypeError, ValueError, KeyError):
        return []
    return [(p, q) for polygon in polygons for ring in polygon for p, q in zip(ring, ring[1:] + ring[:1])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_positions_match_ray_casting(spark, root, folder):
    source = os.path.join(root, folder)
    if not os.path.isdir(source):
        pytest.skip("no such folder")
    outlines = [(r.state, edges_of(r.geo_shape)) for r in c.states(spark, source).collect() if r.state is not None]
    expected = {}
    got = rentals.listing_state_from_position(spark, source).collect()
    assert len(got) == c.vehicles(spark, source).count()
    for row in got:
        x, y = row.longitude, row.latitude
        if (x, y) not in expected:
            inside = [
                state
                for state, edges in outlines
                if x is not None and y is not None
                and sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in edges) % 2
            ]
            expected[x, y] = min(inside, default=None)
        assert row.located_state == expected[x, y]
    assert any(expected.values())


def test_prices_fit_no_worse_than_the_mean_of_the_make(spark, root):
    for folder in ("sf0.01", "odd"):
        source = os.path.join(root, folder)
        if not os.path.isdir(source):
            continue
        rows = rentals.daily_rate_suggestion(spark, source).collect()
        assert len(rows) == c.rentals(spark, source).count()
        assert all(r.suggested_rate is not None for r in rows)
        by_make = defaultdict(list)
        for r in rows:
            if r.rate_daily is not None:
                by_make[r.make].append(r)
        ours = sum((r.suggested_rate - r.rate_daily) ** 2 for rs in by_make.values() for r in rs)
        means = {make: sum(r.rate_daily for r in rs) / len(rs) for make, rs in by_make.items()}
        assert ours <= sum((means[r.make] - r.rate_daily) ** 2 for rs in by_make.values() for r in rs)


def test_price_of_unknown_vehicles(spark):
    # vehicles made up for the test
    schema = "make string, model string, type string, year int, rate_daily int"
    model = learn_daily_rates(spark.createDataFrame([("A", "x", "car", 2015, 40), ("A", "y", "car", 2016, 60), (None, None, None, None, 110)], schema))
    new = spark.createDataFrame([("A", "z", "car", 2020, None), ("B", "z", "car", 2020, None), (None, "z", None, None, None)], schema)
    assert {r.make: r.suggested_rate for r in suggest_daily_rates(new, model).collect()} == pytest.approx({"A": 50, "B": 70, None: 110})
    unpriced = learn_daily_rates(new)
    assert {r.suggested_rate for r in suggest_daily_rates(new, unpriced).collect()} == {None}
    assert math.isfinite(model.where("level = 0").first().rate)
