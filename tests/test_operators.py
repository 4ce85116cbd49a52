"""Edge cases of the reusable operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators.cleaning import (
    TableSpec,
    rename_columns,
)
from tarmac.operators.quality import maybe_repeated, repeated_rows
from tarmac.operators.relational import (
    bottom_k,
    filter_date_range,
    join_role_playing,
    top_k,
)
from tarmac.sources.raw import MissingHeadersError


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_role_playing_join_keeps_same_airport_and_drops_unknown(spark):
    # Made-up movements: one with the same airport at both ends, one to an unknown code.
    moves = spark.createDataFrame([("AER", "AER", 10), ("AER", "ZZZ", 20)], "a string, b string, p int")
    airports = spark.createDataFrame([("AER", "Buenos Aires")], "code string, ref string")
    out = join_role_playing(
        moves, airports, "code", {"from": ("a", {"ref": "city_from"}), "to": ("b", {"ref": "city_to"})}
    )
    assert rows(out.select("a", "b", "p", "city_from", "city_to")) == [("AER", "AER", 10, "Buenos Aires", "Buenos Aires")]


def test_global_aggregates_on_empty_input(spark):
    empty = spark.createDataFrame([], "v int")
    assert empty.agg(F.count(F.lit(1))).first()[0] == 0
    assert empty.agg(F.sum("v")).first()[0] is None


def test_null_group_key_is_a_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("x", 5.0)], "k string, v double")
    assert rows(df.groupBy("k").agg(F.avg("v"), F.count("k"))) == [("x", 5.0, 1), (None, 2.0, 0)]


def test_top_and_bottom_k_break_ties_and_place_nulls(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", None), (None, 5)], "k string, m int")
    assert [tuple(r) for r in top_k(df, "m", 3, ["k"]).collect()] == [("c", 7), (None, 5), ("a", 5)]
    assert [tuple(r) for r in bottom_k(df, "m", 2, ["k"]).collect()] == [("d", None), (None, 5)]


def test_date_range_keeps_both_bounds_only(spark):
    days = [dt.date(2021, 11, 30), dt.date(2021, 12, 1), dt.date(2022, 1, 31), dt.date(2022, 2, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert rows(filter_date_range(df, "d", "2021-12-01", "2022-01-31")) == [(dt.date(2021, 12, 1),), (dt.date(2022, 1, 31),)]


def test_renames_apply_at_once(spark):
    df = spark.createDataFrame([("1", "2", "x")], "`a b` string, `c` string, `location.city` string")
    assert rename_columns(df, {"a b": "c", "c": "a b", "absent": "z"}).columns == ["c", "a b", "location.city"]


def test_table_spec_checks_headers_and_keeps_unknown_columns(spark):
    spec = TableSpec(
        name="demo",
        required=["a", "b"],
        renames={"a": "alpha"},
        converters={"b": lambda c: c.try_cast("int")},
        drops=("gone",),
        fills={"b": (0, "int")},
    )
    raw = spark.createDataFrame([("x", "n/a", "keep", "drop")], "a string, b string, extra string, gone string")
    out = spec.apply(raw)
    assert out.columns == ["alpha", "b", "extra"]
    assert rows(out) == [("x", 0, "keep")]
    try:
        spec.apply(raw.drop("b"))
    except MissingHeadersError as err:
        assert "b" in str(err)
    else:
        raise AssertionError("missing header was not reported")


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from tarmac.operators.relational import has_at_most

    small = spark.createDataFrame([("a" * 10, 1)] * 5, "s string, n int")
    assert has_at_most(small, 5)
    assert not has_at_most(small, 4)
    assert not has_at_most(small, 5, max_bytes=40)
    assert has_at_most(spark.createDataFrame([], "s string"), 0)


def test_rows_that_occur_once_are_left_out_before_rows_are_grouped(spark):
    once = [(f"a{i}", None if i % 2 else f"b{i}") for i in range(2000)]
    often = [("x", None), (None, "x"), (None, None), ("x", "x")]
    df = spark.createDataFrame([*once, *often, *often, often[0]], "a string, `b.c` string")
    kept = [tuple(row) for row in maybe_repeated(df, ["a", "b.c"]).collect()]
    assert len(kept) < 50 and set(often) <= set(kept)
    found = {tuple(row) for row in repeated_rows(df, ["a", "b.c"], ["a", "b"]).collect()}
    assert found == {(*row, 3 if row == often[0] else 2) for row in often}
