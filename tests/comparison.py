"""Helpers to compare a Spark result with DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("movements_2021", "movements_2022", "airport_details", "car_listings", "state_georef")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, label: str) -> None:
    left, right = normalised(spark_rows), normalised(duck_rows)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)), f"{label}: row {i} differs: {a} != {b}"
