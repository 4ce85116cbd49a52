"""Reports over the stored tables, and refreshes from published CSV files."""

from __future__ import annotations

import os
import tempfile

import pytest

from tarmac.jobs import common as c
from tarmac.jobs import flights, rentals, reports
from tarmac.sources.raw import MissingHeadersError


def test_reports_over_stored_tables_equal_those_over_extracts(spark, root):
    source = os.path.join(root, "sf0.001")
    summary = {r.report: (r.rows, r.total) for r in reports.published_reports_refresh(spark, source).collect()}
    assert len(summary) == 13
    for report in reports.PUBLISHED:
        rows = [r[-1] for r in report(spark, source).collect()]
        total = sum(v for v in rows if v is not None) if any(v is not None for v in rows) else None
        assert summary[report.__name__] == pytest.approx((len(rows), total))
    again = {r.report: (r.rows, r.total) for r in reports.published_reports_refresh(spark, c.STORED).collect()}
    assert again == {name: pytest.approx(sums) for name, sums in summary.items()}


def test_dated_reports_prune_months_of_the_stored_table(spark, root):
    flights.flight_load_partitioned(spark, os.path.join(root, "sf0.001"))
    plan = flights.flights_in_period(spark, c.STORED)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "anho" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_table_is_not_replaced_by_its_own_rows(spark, root):
    rentals.car_rental_analytics_load(spark, os.path.join(root, "sf0.001"))
    before = c.rentals(spark, c.STORED).count()
    with pytest.raises(ValueError, match="itself"):
        rentals.car_rental_analytics_load(spark, c.STORED)
    assert c.rentals(spark, c.STORED).count() == before > 0


def test_refresh_from_files_names_a_missing_header_and_keeps_quoted_fields(spark):
    # states and listings made up for the test
    folder = tempfile.mkdtemp(prefix="tarmac-published-")
    listing = "fuelType,rating,renterTripsTaken,reviewCount,location.city,location.country,location.latitude,location.longitude,location.state,owner.id,rate.daily,vehicle.make,vehicle.model,vehicle.type,vehicle.year"
    states = "Geo Point;Geo Shape;Year;Official Code State;Official Name State;Iso 3166-3 Area Code;Type;United States Postal Service state abbreviation;State FIPS Code;State GNIS Code"
    with open(f"{folder}/car_listings.csv", "w", encoding="utf-8") as f:
        f.write(f'{listing}\nELECTRIC,4.7,3,2," Reno, ""old\ntown""",US,39.5,-119.8,NV,7,50,,Model 3,car,2019\n')
    with open(f"{folder}/state_georef.csv", "w", encoding="utf-8") as f:
        f.write(f"{states}\n1;;2020;32;Nevada;USA;state;NV;32;1779793\n")
    (row,) = rentals.rentals_refresh_from_files(spark, folder, f"{folder}/landing").collect()
    assert (row.state, row.fuelType, row.rating, row.city, row.make, row.ONS) == ("NV", "electric", 5, ' Reno, "old\ntown"', None, "Nevada")

    with open(f"{folder}/car_listings.csv", "w", encoding="utf-8") as f:
        f.write(listing.replace("rate.daily", "rate") + "\n")
    with pytest.raises(MissingHeadersError, match="rate.daily"):
        rentals.rentals_refresh_from_files(spark, folder, f"{folder}/landing")
    assert c.rentals(spark, c.STORED).count() == 1
