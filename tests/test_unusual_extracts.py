"""Loads on unusual extracts: landing onto itself, missing and extra headers, empty extracts, later days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import common, flights, rentals
from tarmac.operators.graph import shortest_hops
from tarmac.plans import flights as fl
from tarmac.sources.raw import MissingHeadersError
from tarmac.streaming.sources import raw_stream


@pytest.fixture()
def landing(spark, root, tmp_path):
    """A landing folder with a part of each extract."""
    folder = str(tmp_path / "landing")
    for name in common.RAW_TABLES:
        spark.read.parquet(f"{root}/sf0.001/{name}.parquet").limit(200).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_refreshes_leave_their_own_landing_folder_intact(spark, landing, prefix):
    flights.flights_daily_refresh(spark, prefix + landing, landing_dir=landing)
    rentals.rentals_daily_refresh(spark, landing, landing_dir=prefix + landing)
    for name in common.RAW_TABLES:
        assert spark.read.parquet(f"{landing}/{name}.parquet").count() > 0


def test_a_missing_header_stops_the_refresh_before_anything_is_written(spark, landing, tmp_path):
    flights.flights_daily_refresh(spark, landing, landing_dir=landing)
    before = spark.table("flights.flight_movements").count()
    broken = str(tmp_path / "broken")
    for name in common.RAW_TABLES:
        spark.read.parquet(f"{landing}/{name}.parquet").limit(5).drop("provincia").write.parquet(f"{broken}/{name}.parquet")
    with pytest.raises(MissingHeadersError, match="provincia"):
        flights.flights_daily_refresh(spark, broken, landing_dir=str(tmp_path / "other"))
    assert spark.table("flights.flight_movements").count() == before
    assert not (tmp_path / "other").exists()


def test_extra_columns_change_nothing_and_empty_extracts_are_reported(spark, landing):
    raw = common.raw(spark, landing, "movements_2021")
    assert fl.clean_flights([raw.withColumn("nota", F.lit("x")), raw]).columns == fl.clean_flights([raw]).columns
    audit = fl.flight_load_audit({"full": raw, "empty": raw.limit(0)}).where("source = 'empty'").collect()
    assert [tuple(r) for r in audit] == [("empty", 0, 0, 0, 0, 0)]


def test_merging_days_keeps_the_days_of_earlier_extracts(spark, landing):
    flights.flight_table_day_upsert(spark, landing)
    raw = common.raw(spark, landing, "movements_2021").where(fl.is_domestic()).limit(1)
    first = raw.withColumn("fecha", F.lit("01/02/1999"))
    flights.merge_flight_days(spark, first)
    merged = flights.merge_flight_days(spark, first.withColumn("fecha", F.lit("02/02/1999")))
    assert merged.where("year(fecha) = 1999").count() == 2


def test_streams_refuse_the_landing_area(spark):
    with pytest.raises(ValueError, match="only gains files"):
        raw_stream(spark, common.landing_dir(spark), "movements_2021", [])


def test_every_hop_of_a_chain_is_reached(spark):
    chain = spark.range(12).select(F.col("id").cast("string").alias("src"), (F.col("id") + 1).cast("string").alias("dst"))
    assert shortest_hops(spark, chain, "0").agg(F.max("hops")).first()[0] == 12
