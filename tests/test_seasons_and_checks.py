"""Season shapes on made-up airports with known profiles, and the report consistency guard."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tarmac.jobs import rentals as rental_jobs
from tarmac.plans import flights as fl
from tarmac.plans import seasons

FLIGHT_SCHEMA = (
    "fecha date, horaUTC string, clase_de_vuelo string, clasificacion_vuelo string, tipo_de_movimiento string, "
    "aeropuerto string, origen_destino string, aerolinea_nombre string, aeronave string, pasajeros int"
)

# Made-up monthly passenger shapes (January first) for three kinds of airports.
SHAPES = {
    "summer": [300, 280, 80, 60, 50, 50, 60, 60, 60, 70, 90, 320],
    "winter": [60, 60, 60, 60, 70, 90, 300, 320, 80, 60, 60, 60],
    "flat": [100, 102, 98, 100, 101, 99, 100, 100, 97, 103, 100, 100],
}


def movements(spark, airports_per_shape=4):
    rows = []
    for shape, months in SHAPES.items():
        for k in range(airports_per_shape):
            code = f"{shape[:1].upper()}{k}"
            scale = 1 + k
            for m, p in enumerate(months, start=1):
                rows.append((dt.date(2021, m, 10), "10:00", "Regular", "Doméstico", "Despegue", code, "AER", "X", "A1", p * scale))
    # A row without date and one of another year must not change the 2021 profile.
    rows.append((None, None, None, "Doméstico", "Despegue", "F0", "AER", "X", "A1", 999))
    rows.append((dt.date(2022, 1, 1), None, None, "Doméstico", "Despegue", "F0", "AER", "X", "A1", 999))
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def test_tourist_flag_names_each_shape(spark):
    # Made-up airfield row for one of the made-up airports.
    airports = spark.createDataFrame([("S0", "Bariloche", "RIO NEGRO")], "aeropuerto string, ref string, provincia string")
    got = {r["aeropuerto"]: r for r in seasons.tourist_airport_flag(movements(spark), airports).collect()}
    for code, row in got.items():
        expected = {"S": "summer", "W": "winter", "F": "flat"}[code[0]]
        assert row["season"] == expected, code
        assert row["tourist"] == (expected != "flat")
    assert got["S0"]["ciudad"] == "Bariloche" and got["W0"]["ciudad"] is None


def test_season_clusters_group_equal_shapes(spark):
    got = seasons.airport_season_clusters(movements(spark)).collect()
    by_shape = {}
    for r in got:
        by_shape.setdefault(r["aeropuerto"][0], set()).add((r["cluster"], r["season"]))
    assert {len(v) for v in by_shape.values()} == {1}
    assert {next(iter(v))[1] for v in by_shape.values()} == {"summer", "winter", "flat"}
    assert by_shape["S"] == {(next(iter(by_shape["S"]))[0], "summer")}


def test_seasonality_index_averages_one(spark):
    rows = fl.seasonality_index(movements(spark)).collect()
    per_airport = {}
    for r in rows:
        per_airport.setdefault(r["aeropuerto"], []).append(r["seasonal_index"])
    assert all(len(v) == 12 and abs(sum(v) / 12 - 1) < 1e-12 for v in per_airport.values())


def test_consistency_guard_fails_when_the_airline_is_outside_the_top_ten(spark):
    # Made-up movements and listings: eleven airlines carry more than the main one.
    rows = [(dt.date(2021, 5, 1), None, None, "Doméstico", "Despegue", "AER", "EZE", f"AIRLINE {i}", "A1", 1000 + i) for i in range(11)]
    rows.append((dt.date(2021, 5, 1), None, None, "Doméstico", "Despegue", "AER", "EZE", fl.MAIN_AIRLINE, "A1", 5))
    flights = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    rentals = spark.createDataFrame([("hybrid", 5, 3), ("electric", 3, 4)], "fuelType string, rating int, renterTripsTaken int")
    checks = {r["check_name"]: r for r in rental_jobs.report_consistency(flights, rentals).collect()}
    assert checks["airline_in_top_airlines"]["holds"] is False
    assert checks["airline_in_top_airlines"]["left_value"] == 5 and checks["airline_in_top_airlines"]["right_value"] is None
    assert checks["green_within_fuel_totals"]["holds"] is True
    with pytest.raises(rental_jobs.ReportCheckFailed, match="airline_in_top_airlines"):
        rental_jobs.ensure_checks_hold(rental_jobs.report_consistency(flights, rentals))


def test_consistency_check_holds_on_the_tables(spark, root):
    rows = rental_jobs.report_consistency_check(spark, os.path.join(root, "odd")).collect()
    assert {r["check_name"] for r in rows} == {"airline_in_top_airlines", "green_within_fuel_totals"}
    assert all(r["holds"] for r in rows)


def test_load_audits_agree_with_the_loads(spark, root):
    from tarmac.jobs import common as c
    from tarmac.jobs import flights as flight_jobs

    source = os.path.join(root, "odd")
    audit = flight_jobs.flight_load_audit(spark, source).collect()
    assert sum(r["kept_rows"] for r in audit) == c.flights(spark, source).count()
    assert all(r["raw_rows"] == r["kept_rows"] + r["not_domestic"] for r in audit)
    rental = rental_jobs.rental_load_audit(spark, source).first()
    assert rental["table_rows"] == c.rentals(spark, source).count()
    assert rental["raw_rows"] == rental["unknown_state"] + rental["unrated"] + rental["excluded_state"] + rental["kept_listings"]
    rejects = rental_jobs.rental_load_rejects(spark, source).count()
    assert rejects == rental["raw_rows"] - rental["kept_listings"]
