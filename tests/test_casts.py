"""Tolerant conversions of raw text, on small hand-built rows including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import day_first_date, folded_name, hour_of_day, plain_float, rounded_int, truncated_int


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def ansi_mode(spark, request):
    """Every conversion must behave the same with ANSI mode on and off."""
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def convert(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_truncated_int_plain_numbers(spark):
    values = ["12", " 12 ", "12.9", "-12.9", "+7", ".5", "7.", "-.5", "0012"]
    assert convert(spark, values, truncated_int) == [12, 12, 12, -12, 7, 0, 7, 0, 12]


def test_truncated_int_rejects_other_text(spark):
    values = ["abc", "", "1e2", "1,5", "1.5, -2.5", "2147483648", "-2147483649", "１２", "n/d", None, "\t7", "99999999999999999999999", "12\n"]
    assert convert(spark, values, truncated_int) == [None] * len(values)


def test_truncated_int_range_edges(spark):
    assert convert(spark, ["2147483647", "-2147483648", "2147483647.999999999999"], truncated_int) == [
        2147483647,
        -2147483648,
        2147483647,
    ]


def test_rounded_int_half_away_from_zero(spark):
    values = ["2.5", "3.49", "3.5", "4.5", "4.75", " 5.0", "5", "-2.5", "x", "N/A", "", None]
    assert convert(spark, values, rounded_int) == [3, 3, 4, 5, 5, 5, 5, -3, None, None, None, None]


def test_plain_float(spark):
    values = ["10.5", " 3 ", "-0.25", "n/d", "", "NaN", "1e3", None]
    out = convert(spark, values, plain_float)
    assert out[:3] == [10.5, 3.0, -0.25]
    assert out[3:] == [None] * 5


def test_day_first_date(spark):
    values = ["01/02/2020", "31/02/2020", "1/2/2020", "2021-02-01", "29/02/2020", "fecha", "", None, " 01/02/2020"]
    assert convert(spark, values, day_first_date) == [
        dt.date(2020, 2, 1),
        None,
        None,
        None,
        dt.date(2020, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_hour_of_day(spark):
    values = ["07:05", "7:05", "23:59", "24:00", "12:60", "7:5", " 7:05", None, "x", "07:05\n"]
    assert convert(spark, values, hour_of_day) == [7, 7, 23, None, None, None, None, None, None, None]


@pytest.mark.parametrize(
    "raw, folded",
    [
        (" Aerolíneas  Argentinas ", "AEROLINEAS ARGENTINAS"),
        ("\tAerolíneas\u00a0x ", "AEROLINEAS\u00a0X"),
        ("CIUDAD AUTÓNOMA DE BUENOS AIRES", "CIUDAD AUTONOMA DE BUENOS AIRES"),
        ("córdoba", "CORDOBA"),
        ("Compañía", "COMPANIA"),
        ("Aéreo", "AEREO"),
    ],
)
def test_folded_name(spark, raw, folded):
    assert convert(spark, [raw], folded_name) == [folded]
