"""The headline reports on a few made-up rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.plans import flights as f
from tarmac.plans import rentals as r


def listed(df):
    return [tuple(row) for row in df.collect()]


def anyhow(df):
    return sorted(listed(df), key=str)


@pytest.fixture(scope="module")
def moves(spark):
    """Made-up movements: both ends of the period, a day outside it, no date, no names, an unknown airport."""
    day = dt.date
    rows = [
        (day(2022, 1, 1), "10:00", "Despegue", "AER", "COR", "Uno", "A320", 100),
        (day(2022, 1, 1), "10:00", "Aterrizaje", "COR", "AER", "Uno", "A320", 100),
        (day(2022, 1, 31), "09:00", "Despegue", "AER", "AER", "Dos", "B737", 200),
        (day(2022, 1, 31), "23:00", "Aterrizaje", "AER", "ZZZ", "0", "0", 50),
        (day(2022, 1, 15), "08:00", "Despegue", "AER", "ZZZ", None, None, None),
        (day(2022, 1, 15), "07:00", None, "COR", "AER", "", "B737", 7),
        (day(2022, 2, 1), "07:00", "Aterrizaje", "COR", "AER", "Uno", "B737", 1000),
        (None, "07:00", "Despegue", "COR", "AER", "Uno", "B737", 5000),
    ]
    return spark.createDataFrame(
        rows,
        "fecha date, horaUTC string, tipo_de_movimiento string, aeropuerto string, origen_destino string, "
        "aerolinea_nombre string, aeronave string, pasajeros int",
    )


@pytest.fixture(scope="module")
def airports(spark):
    """Made-up airport list in which one code stands twice."""
    rows = [("AER", "Baires", "BUENOS AIRES"), ("COR", "Cordoba", "CORDOBA"), ("COR", "Cordoba Norte", "CORDOBA")]
    return spark.createDataFrame(rows, "aeropuerto string, ref string, provincia string")


JANUARY = {"start": "2022-01-01", "end": "2022-01-31"}


def test_flight_totals(moves):
    assert listed(f.flights_in_period(moves, **JANUARY)) == [(6,)]
    assert listed(f.airline_passengers(moves, "Uno", **JANUARY)) == [(200,)]
    assert listed(f.airline_passengers(moves, "uno", **JANUARY)) == [(None,)]


def test_departure_routes_repeat_for_codes_listed_twice(moves, airports):
    assert listed(f.departure_routes(moves, airports, **JANUARY)) == [
        (dt.date(2022, 1, 31), "09:00", "AER", "Baires", "AER", "Baires", 200),
        (dt.date(2022, 1, 1), "10:00", "AER", "Baires", "COR", "Cordoba", 100),
        (dt.date(2022, 1, 1), "10:00", "AER", "Baires", "COR", "Cordoba Norte", 100),
    ]


def test_top_airlines_break_ties_by_name(moves):
    assert listed(f.top_airlines(moves, k=3, **JANUARY)) == [("Dos", 200), ("Uno", 200), ("0", 50)]
    assert listed(f.top_airlines(moves, k=1, **JANUARY)) == [("Dos", 200)]
    assert listed(f.top_airlines(moves, exclude_unnamed=True, **JANUARY)) == [("Dos", 200), ("Uno", 200)]


def test_top_aircraft_leave_out_unnamed_and_untyped(moves, airports):
    assert listed(f.top_aircraft(moves, airports, ["BUENOS AIRES"], departures=True, **JANUARY)) == [("A320", 1), ("B737", 1)]
    assert listed(f.top_aircraft(moves, airports, ["CORDOBA"], **JANUARY)) == [("A320", 2)]


def test_seasonality_keeps_undated_months(moves, airports):
    assert listed(f.airport_seasonality(moves, airports, excluded=["AER"])) == [
        row
        for month in ((None, None, 5000), (2022, 1, 107), (2022, 2, 1000))
        for row in (("COR", "Cordoba", *month), ("COR", "Cordoba Norte", *month))
    ]


@pytest.fixture(scope="module")
def rentals(spark):
    """Made-up listings with a tie, NULL groups, an empty fuel and a state without any counted trip."""
    rows = [
        ("ELECTRIC", 5, 10, 4, "Austin", "TX", "Tesla", "3", 2020),
        ("HYBRID", 4, 5, 2, "Austin", "MN", "Toyota", "Prius", 2010),
        ("HYBRID", 3, 5, 6, "Reno", "NV", "Toyota", "Prius", 2009),
        ("GASOLINE", 5, 15, 1, "Reno", "NV", "Ford", None, 2010),
        (None, 5, 7, 3, "Waco", "TX", "Ford", "F", None),
        ("", None, None, None, None, "CA", None, None, 2020),
    ]
    return spark.createDataFrame(
        rows,
        "fuelType string, rating int, renterTripsTaken int, reviewCount int, city string, state string, "
        "make string, model string, year int",
    )


def test_rental_totals(rentals):
    fuels = ["HYBRID", "ELECTRIC"]
    assert listed(r.green_trips(rentals, fuels)) == [(15,)]
    assert listed(r.green_trips(rentals, ["none"])) == [(None,)]
    assert listed(r.top_green_cities(rentals, fuels)) == [("Austin", 15), ("Reno", 5)]
    assert listed(r.top_green_cities(rentals, fuels, by_state=True)) == [("Austin", "TX", 10), ("Austin", "MN", 5), ("Reno", "NV", 5)]


def test_rental_rankings_place_nulls_and_ties(rentals):
    assert listed(r.bottom_states(rentals, 3)) == [("CA", None), ("MN", 5), ("TX", 17)]
    assert listed(r.top_models(rentals, 3)) == [(None, "Ford", 15), ("3", "Tesla", 10), ("Prius", "Toyota", 10)]


def test_rental_groups(rentals):
    assert anyhow(r.avg_reviews_by_fuel(rentals)) == sorted(
        [("ELECTRIC", 4.0), ("HYBRID", 4.0), ("GASOLINE", 1.0), (None, 3.0), ("", None)], key=str
    )
    assert listed(r.trips_by_fuel(rentals)) == [("GASOLINE", 15), ("ELECTRIC", 10), ("HYBRID", 10)]
    assert listed(r.trips_by_model_year(rentals)) == [(2010, 20), (2020, 10)]
