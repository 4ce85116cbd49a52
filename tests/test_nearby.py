"""Nearest comparable vehicles against distances between all vehicles of a model."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from tarmac.jobs import common as c
from tarmac.plans import nearby
from tarmac.plans.nearby import comparable_listings_nearby
from tarmac.plans.rentals import VEHICLE_RENAMES


def kilometres(one, others):
    """Great-circle distances of one position from many, as (latitude, longitude) in degrees."""
    (lat1, lon1), (lat2, lon2) = np.radians(one), np.radians(others).T
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(h))


def by_hand(vehicles):
    models = defaultdict(list)
    for i, v in enumerate(vehicles):
        if None not in (v.make, v.model, v.rate_daily, v.latitude, v.longitude):
            models[v.make, v.model].append((i, v.rate_daily, v.latitude, v.longitude))
    models = {model: np.array(found, float) for model, found in models.items()}
    for i, v in enumerate(vehicles):
        near = []
        if None not in (v.latitude, v.longitude) and (v.make, v.model) in models:
            others = models[v.make, v.model]
            others = others[others[:, 0] != i]
            far = kilometres((v.latitude, v.longitude), others[:, 2:]).round(6)
            near = [(far[k], others[k, 1]) for k in np.lexsort((others[:, 1], far))[:5]]
        own = (v.owner_id, v.state, v.make, v.model, v.type, v.year, v.latitude, v.longitude, v.rate_daily, len(near))
        yield own, (near[-1][0], np.mean([rate for _, rate in near])) if near else (None, None)


@pytest.mark.parametrize(("size", "cube_rows"), [("sf0.001", 8), ("odd", 1000)])
def test_nearest_comparable_vehicles(spark, root, size, cube_rows):
    rentals = c.rentals(spark, os.path.join(root, size)).select(*VEHICLE_RENAMES.values()).cache()
    order = lambda pair: (repr(pair[0]), repr(pair[1]))
    expected = sorted(by_hand(rentals.distinct().collect()), key=order)
    found = sorted(((tuple(r)[:10], tuple(r)[10:]) for r in comparable_listings_nearby(rentals, cube_rows=cube_rows).collect()), key=order)
    assert [own for own, _ in found] == [own for own, _ in expected]
    for (own, a), (_, b) in zip(found, expected):
        assert a == (None, None) == b or a == pytest.approx(b, abs=1e-4), own
    assert any(own[-1] == 5 for own, _ in found)


def test_cubes_are_searched_many_at_a_time(spark, root, monkeypatch):
    calls, search = spark.sparkContext.accumulator(0), nearby._cube_numbers

    def counted(places, vehicles):
        calls.add(1)
        return search(places, vehicles)

    monkeypatch.setattr(nearby, "_cube_numbers", counted)
    rentals = c.rentals(spark, os.path.join(root, "sf0.001"))
    assert comparable_listings_nearby(rentals, cube_rows=8).count() > 100
    assert 0 < calls.value <= 4  # one group of cubes in each of the two searches, not a call per cube
