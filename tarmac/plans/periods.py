"""Periods of steady traffic at each airport, found where the daily level changes for good."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the search to the workers by value, so that tasks run without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Fewest days of a period.
LEAST_DAYS = 28
#: What one more period must save, as a multiple of the series' own day-to-day variance and the logarithm of its length.
PENALTY = 3.0


def change_points(series: np.ndarray, least_days: int = LEAST_DAYS) -> list[int]:
    """Where the periods of ``series`` begin, so that squared differences from their means plus penalties are smallest.

    Of equally good divisions, one with fewest periods is taken.  Series too short for two periods have one.
    """
    n = len(series)
    if n < 2 * least_days:
        return [0]
    # half the mean squared difference of days a week apart: the variance without season and weekday
    penalty = PENALTY * np.mean((series[7:] - series[:-7]) ** 2) / 2 * np.log(n)
    total, squares = (np.append(0.0, np.cumsum(x)) for x in (series, series**2))
    cost, periods, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(least_days, n + 1):
        start = np.arange(end - least_days + 1)
        inside = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        every = cost[start] + inside + penalty
        best = np.flatnonzero(every <= every.min() + 1e-9 * (1 + squares[n]))
        begin = best[np.argmin(periods[best])]
        cost[end], periods[end], begins[end] = every[begin], periods[begin] + 1, begin
    found = [int(begins[n])]
    while found[-1]:
        found.append(int(begins[found[-1]]))
    return found[::-1]


def _divide(days: pd.DataFrame) -> pd.DataFrame:
    series = days.set_index(pd.to_datetime(days["fecha"]))["movements"].sort_index().asfreq("D", fill_value=0)
    begins = change_points(series.to_numpy(float))
    ends = [*begins[1:], len(series)]
    return pd.DataFrame({
        "aeropuerto": days["aeropuerto"].iloc[0],
        "period_start": [series.index[i].date() for i in begins],
        "period_end": [series.index[i - 1].date() for i in ends],
        "daily_movements": [float(series.iloc[a:b].mean()) for a, b in zip(begins, ends, strict=True)],
    })


def airport_traffic_periods(flights: DataFrame) -> DataFrame:
    """``aeropuerto, period_start, period_end, daily_movements``: each airport's days divided into periods of steady level.

    Movements are first counted per airport and day, so a task holds one number for each day of an airport.
    """
    days = flights.where(F.col("aeropuerto").isNotNull() & F.col("fecha").isNotNull()).groupBy("aeropuerto", "fecha").agg(F.count(F.lit(1)).alias("movements"))
    return days.groupBy("aeropuerto").applyInPandas(_divide, "aeropuerto string, period_start date, period_end date, daily_movements double")
