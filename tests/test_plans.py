"""Physical plans have the shape wanted at scale."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest

from tarmac.jobs import flights as flight_jobs
from tarmac.jobs import rentals as rental_jobs


def plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def source(root):
    return os.path.join(root, "sf0.01")


def test_domestic_filter_and_pruning_reach_the_scan(spark, source):
    text = plan(flight_jobs.airline_passengers(spark, source))
    assert "PushedFilters: [In(clasificacion_vuelo" in text or "PushedFilters: [IsNotNull(aerolinea_nombre)" in text
    assert "In(clasificacion_vuelo" in text
    assert "calidad_dato" not in text.split("ReadSchema")[1].split("\n")[0]


def test_rankings_use_a_bounded_top_k(spark, source):
    for df in (flight_jobs.top_airlines(spark, source), rental_jobs.top_models(spark, source)):
        assert "TakeOrderedAndProject" in plan(df)


def test_dimensions_are_broadcast_and_no_python_row_udfs(spark, source):
    for df in (
        flight_jobs.departure_routes(spark, source),
        flight_jobs.top_aircraft_non_departures(spark, source),
        rental_jobs.green_trips(spark, source),
    ):
        text = plan(df)
        assert "BroadcastHashJoin" in text
        assert "BatchEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_aggregations_are_partial_before_the_shuffle(spark, source):
    text = plan(flight_jobs.daily_airport_movements(spark, source))
    assert "HashAggregate" in text and "partial_count" in text


def test_date_bounded_reports_prune_months_of_the_partitioned_table(spark, source):
    from tarmac.plans import flights as fl

    stored = flight_jobs.flight_load_partitioned(spark, source)
    df = fl.flights_in_period(stored)
    text = plan(df)
    assert "PartitionFilters: [" in text and "anho" in text.split("PartitionFilters: [")[1].split("]")[0]
    assert df.first()[0] == flight_jobs.flights_in_period(spark, source).first()[0]
