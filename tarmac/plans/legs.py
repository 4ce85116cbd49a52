"""Flights put together from the two movements that their airports report: a take-off and a landing."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.casts import minute_of_day
from tarmac.operators.relational import checkpointed, sized_broadcast, stored
from tarmac.plans.flights import FLIGHT_COLUMNS, LANDING, TAKEOFF

# Ship the pairing function to the workers by value, so that tasks run without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Longest flight in minutes: a landing pairs with take-offs up to this long before it.
MAX_MINUTES = 360

#: Movements of one route and airline, beyond which they are spread over several tasks.
BUSY_ROWS = 500_000

ROUTE = ["origin", "destination", "aerolinea_nombre"]
PAIRS = pa.schema(
    [(c, pa.string()) for c in ROUTE]
    + [("takeoff_minute", pa.int64()), ("landing_minute", pa.int64()), ("takeoff_pasajeros", pa.int32()), ("landing_pasajeros", pa.int32())]
)
PAIRS_DDL = "origin string, destination string, aerolinea_nombre string, takeoff_minute long, landing_minute long, takeoff_pasajeros int, landing_pasajeros int"


def _pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair movements sorted by route, stretch and time; only take-offs of the last hours are held in memory."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if not (parts := held + [batch] * (batch is not None)):
            continue
        rows = pa.Table.from_batches(parts).combine_chunks()
        n = len(rows)
        begins = np.zeros(n, bool)
        for c in (*ROUTE, "stretch"):
            value = rows[c].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            begins[1:] |= value[1:] != value[:-1]
        takeoff, timed = rows["takeoff"].to_numpy(), np.flatnonzero(rows["minute"].is_valid().to_numpy())
        minutes = rows["minute"].fill_null(0).to_numpy()
        landing = np.full(n, -1)
        waiting: deque[tuple[int, int]] = deque()
        group = minute = 0
        for i, own, leaves, minute in zip(*(x[timed].tolist() for x in (np.arange(n), np.cumsum(begins), takeoff, minutes)), strict=True):
            if own != group:
                waiting.clear()
                group = own
            while waiting and waiting[0][0] < minute - MAX_MINUTES:
                waiting.popleft()
            if leaves:
                waiting.append((minute, i))
            elif waiting:
                landing[waiting.popleft()[1]] = i
        done = np.ones(n, bool)
        done[landing[landing >= 0]] = False  # they stand in the row of their take-off
        held = []
        if batch is not None and waiting:
            later = np.array([i for _, i in waiting])
            done[later] = False
            held = rows.take(later).combine_chunks().to_batches()
        at = np.flatnonzero(done)
        left, landed = pa.array(at, mask=~takeoff[at]), np.where(takeoff[at], landing[at], at)
        landed = pa.array(landed, mask=landed < 0)
        columns = [rows[c].take(pa.array(at)) for c in ROUTE] + [rows[c].take(side) for c in ("minute", "pasajeros") for side in (left, landed)]
        yield from pa.table([c.cast(f.type) for c, f in zip(columns, PAIRS, strict=True)], schema=PAIRS).combine_chunks().to_batches()


def _timestamp(minute: str) -> Column:
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(cast(floor({minute} / 1440) as int), 0, cast(pmod({minute}, 1440) as int), 0)")


def _in_stretches(movements: DataFrame) -> DataFrame:
    """``movements`` with the ``stretch`` of their route's timeline, named by its first hour; NULL without a valid time."""
    timed = movements.withColumn("hour", F.floor(F.col("minute") / 60))
    by_time = Window.partitionBy(*ROUTE).orderBy("hour")
    silent = F.col("hour") - F.lag("hour").over(by_time) > MAX_MINUTES // 60
    hours = timed.where(F.col("hour").isNotNull()).select(*ROUTE, "hour").distinct().withColumn("begins", F.coalesce(silent, F.lit(True)))
    stretches = hours.select(*(F.col(c).alias(f"_{c}") for c in (*ROUTE, "hour")), F.max(F.when(F.col("begins"), F.col("hour"))).over(by_time).alias("stretch"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROUTE] + [F.col("hour") == F.col("_hour")]
    return timed.join(stretches, same, "left").select(*movements.columns, "stretch")


def flight_legs(flights: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """One row per flight, with the time and passengers that each of its airports reported.

    Among the movements of one route and airline, each landing, in order of time, pairs with the earliest take-off
    that is still free and at most six hours before it.  Movements that find no partner, or have no valid time, stay
    alone in their row.  Repeated reports of a movement count once.

    A route's movements are paired in one task.  The timeline of a busy route is first cut wherever it is silent for
    longer than the longest flight, as no pair spans such a gap; so busy routes spread over many tasks.
    """
    takeoff = F.col("tipo_de_movimiento") == F.lit(TAKEOFF)
    here, there = F.col("aeropuerto"), F.col("origen_destino")
    reported = flights.where(F.col("tipo_de_movimiento").isin(TAKEOFF, LANDING)).select(*FLIGHT_COLUMNS)
    columns = [
        F.when(takeoff, here).otherwise(there).alias("origin"),
        F.when(takeoff, there).otherwise(here).alias("destination"),
        "aerolinea_nombre",
        takeoff.alias("takeoff"),
        (F.unix_date("fecha").cast("long") * 1440 + minute_of_day("horaUTC")).alias("minute"),
        "pasajeros",
    ]
    movements = stored(reported.distinct().select(*columns))  # read up to four times below
    busy = checkpointed(movements.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_rows).select(*(F.col(c).alias(f"_{c}") for c in ROUTE)))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROUTE]
    whole = F.lit(None).cast("long").alias("stretch")
    if busy.isEmpty():
        dealt = movements.select("*", whole)
    else:
        busy = sized_broadcast(busy)
        dealt = movements.join(busy, same, "left_anti").select("*", whole).unionByName(_in_stretches(movements.join(busy, same, "left_semi")))
    dealt = dealt.select(*ROUTE, "stretch", "takeoff", "minute", "pasajeros").repartition(*ROUTE, "stretch")
    pairs = dealt.sortWithinPartitions(*ROUTE, "stretch", "minute", F.desc("takeoff"), "pasajeros").mapInArrow(_pair, PAIRS_DDL)
    return pairs.select(
        *ROUTE, _timestamp("takeoff_minute").alias("takeoff_at"), _timestamp("landing_minute").alias("landing_at"), "takeoff_pasajeros", "landing_pasajeros"
    )
