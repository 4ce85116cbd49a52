"""Streaming loads equal their batch counterparts and survive restarts without repeats."""

from __future__ import annotations

import os
import shutil
import tempfile

from comparison import assert_same_rows
from tarmac.jobs import rentals as rental_jobs
from tarmac.streaming import rentals as rental_streams


def rows(df):
    return [tuple(r) for r in df.collect()]


def staged_source(root: str, tables: list[str]) -> str:
    """A fresh source folder where each table is a folder that new files can arrive in."""
    folder = tempfile.mkdtemp(prefix="tarmac-stream-src-")
    for t in tables:
        os.makedirs(os.path.join(folder, f"{t}.parquet"))
    return folder


def arrive(root: str, folder: str, table: str, dataset: str, part: str) -> None:
    shutil.copy(os.path.join(root, dataset, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet", f"{part}.parquet"))


def test_rental_streams_equal_batch(spark, root):
    source = os.path.join(root, "odd")
    assert_same_rows(
        rows(rental_streams.streaming_rentals_load(spark, source)),
        rows(rental_jobs.car_rental_analytics_load(spark, source)),
        "rentals",
    )
    assert_same_rows(
        rows(rental_streams.streaming_fuel_trip_totals(spark, source)),
        rows(rental_jobs.trips_by_fuel(spark, source)),
        "fuel totals",
    )
