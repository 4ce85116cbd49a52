"""Journeys, traffic periods and fleets against exhaustive searches on small inputs."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tarmac.jobs import flights as flight_jobs
from tarmac.jobs import rentals as rental_jobs
from tarmac.jobs import common as c
from tarmac.plans.periods import change_points


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_earliest_arrivals(spark, root, size):
    source = os.path.join(root, size)
    days = defaultdict(list)
    for leg in flight_jobs.flight_legs(spark, source).collect():
        if None not in (leg.origin, leg.destination, leg.takeoff_at, leg.landing_at):
            days[leg.takeoff_at.date()].append(leg)
    expected = {}
    for day, legs in days.items():
        best = {"AER": (None, 0)}  # by number of flights: what at most so many reach
        for number in range(1, len(legs) + 1):
            before = dict(best)
            for leg in legs:
                ready = before.get(leg.origin)
                if ready and (ready[0] is None or leg.takeoff_at >= ready[0]) and leg.destination != "AER":
                    if leg.destination not in best or leg.landing_at < best[leg.destination][0]:
                        best[leg.destination] = (leg.landing_at, number)
            if best == before:
                break
        expected |= {(day, airport): found for airport, found in best.items() if airport != "AER"}
    found = flight_jobs.earliest_arrivals_from_aer(spark, source).collect()
    assert {(r.fecha, r.aeropuerto): (r.arrival_at, r.flights) for r in found} == expected
    assert len(found) == len(expected)
    assert size == "odd" or max(r.flights for r in found) > 2


def _least_cost(series, least, penalty):
    """Smallest cost and fewest periods over all divisions, and the cost of a given one."""
    cost = lambda a, b: float(((series[a:b] - series[a:b].mean()) ** 2).sum()) + penalty
    n, best = len(series), (np.inf, 0)
    for k in range(n // least):
        for cuts in combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                best = min(best, (round(sum(cost(a, b) for a, b in zip(edges, edges[1:])), 6), k + 1))
    return best, lambda begins: (round(sum(cost(a, b) for a, b in zip(begins, [*begins[1:], n])), 6), len(begins))


@pytest.mark.parametrize("levels", [(5, 5), (2, 9), (2, 9, 4), (0, 0, 30)])
def test_change_points_cost_least(levels):
    rng = np.random.default_rng(len(levels))
    series = np.concatenate([rng.poisson(x, 12) for x in levels]).astype(float)
    penalty = 3.0 * np.mean((series[7:] - series[:-7]) ** 2) / 2 * np.log(len(series))
    best, cost = _least_cost(series, 6, penalty)
    assert cost(change_points(series, 6)) == best
    assert change_points(np.ones(60)) == [0] and change_points(np.zeros(3)) == [0]


def test_periods_cover_each_airport(spark, root):
    source = os.path.join(root, "odd")
    days = c.flights(spark, source).where("aeropuerto is not null and fecha is not null").groupBy("aeropuerto").agg({"fecha": "count"}).collect()
    found = defaultdict(list)
    for r in flight_jobs.airport_traffic_periods(spark, source).orderBy("aeropuerto", "period_start").collect():
        found[r.aeropuerto].append(r)
    for airport, rows in days:
        periods = found.pop(airport)
        assert all((b.period_start - a.period_end).days == 1 for a, b in zip(periods, periods[1:]))
        assert sum(((p.period_end - p.period_start).days + 1) * p.daily_movements for p in periods) == pytest.approx(rows)
    assert not found


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_models_held_together(spark, root, size):
    source = os.path.join(root, size)
    fleets = defaultdict(set)
    for r in c.rentals(spark, source).select("owner_id", "make", "model").collect():
        if None not in tuple(r):
            fleets[r.owner_id].add(f"{r.make} {r.model}")
    least = max(3, -(-len(fleets) * 2 // 100))
    held = lambda models: sum(models <= fleet for fleet in fleets.values())
    singles = {m: held({m}) for m in set().union(*fleets.values())}
    level, expected = [(m,) for m in sorted(singles) if singles[m] >= least], {}
    while level:
        known = set(level)
        longer = {(*a, b[-1]) for a in level for b in level if a[:-1] == b[:-1] and a[-1] < b[-1]}
        level = sorted(s for s in longer if all(x in known for x in combinations(s, len(s) - 1)) and held(set(s)) >= least)
        for s in level:
            chance = np.prod([singles[m] / len(fleets) for m in s])
            expected[" + ".join(s)] = (len(s), held(set(s)), pytest.approx(held(set(s)) / len(fleets) / chance))
    found = {r.models: (r["size"], r.owners, r.lift) for r in rental_jobs.models_held_together(spark, source).collect()}
    assert found == expected
