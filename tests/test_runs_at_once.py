"""Loads that run at the same time leave each other's files alone."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from tarmac.jobs import common as c
from tarmac.jobs import flights, rentals
from tarmac.sources.landing import read_landed
from tarmac.sources.published import PUBLISHED_FORMATS


def _publish(spark, source: str, folder: str) -> None:
    """The flight extracts as CSV files with their published headers."""
    for name in (*c.FLIGHT_EXTRACTS, c.AIRPORT_LIST):
        sep, renames = PUBLISHED_FORMATS[name]
        headers = {raw: header for header, raw in renames.items()}
        table = c.raw(spark, source, name)
        table.toDF(*(headers.get(col, col) for col in table.columns)).write.options(header=True, sep=sep, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/{name}.csv")


def test_refreshes_and_landing_together(spark, root, tmp_path):
    source, files = os.path.join(root, "sf0.001"), str(tmp_path / "files")
    _publish(spark, source, files)
    clean = c.flights(spark, source).count()
    jobs = [
        lambda: dict(map(tuple, flights.flights_daily_refresh(spark, source).collect())),
        lambda: dict(map(tuple, flights.raw_landing(spark, source).collect())),
        lambda: flights.flights_refresh_from_files(spark, files).count(),
        lambda: rentals.rentals_daily_refresh(spark, source).collect()[0]["rows"],
    ]
    with ThreadPoolExecutor(len(jobs) * 2) as pool:
        first, landed, from_files, rented, *again = pool.map(lambda job: job(), jobs * 2)
    assert [first, landed, from_files, rented] == again
    assert first == {"flight_movements": clean, "airport_details": c.airports(spark, source).count()}
    assert landed == {name: c.raw(spark, source, name).count() for name in c.RAW_TABLES}
    assert from_files == clean and rented == c.rentals(spark, source).count()
    assert spark.table("flights.flight_movements").count() == clean
    assert {name: read_landed(spark, c.landing_dir(spark), name).count() for name in c.RAW_TABLES} == landed


def test_a_stopped_run_is_passed_over(spark, tmp_path):
    from tarmac.sources.versions import current_version, new_version

    base = str(tmp_path / "table")
    assert current_version(spark, base) == base
    whole = new_version(base)
    spark.range(3).write.parquet(whole)
    stopped = new_version(base)
    spark.range(5).write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")  # as if the run had stopped before the end
    assert current_version(spark, base) == whole
