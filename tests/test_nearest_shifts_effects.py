"""Nearest earlier points, shifts and effects on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from meridian.operators.nearest import nearest_earlier
from meridian.operators.regression import within_effects
from meridian.operators.shifts import shifts


def km(a, b):
    """Distance by the angle between two vectors, another way than the library's."""
    u, v = ([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)] for p, q in (map(math.radians, a), map(math.radians, b)))
    return 6371 * math.atan2(np.linalg.norm(np.cross(u, v)), np.dot(u, v))


def test_nearest_earlier_point_against_all_pairs(spark):
    """Clusters of points, points at the seam and the poles, and many that share a place or an order."""
    rng = np.random.default_rng(3)
    places = [(90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.99), (0.0, 0.0), (0.0, 1e-7), (0.0, 180.0)]
    places += [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 150), rng.uniform(-180, 180, 150))]
    places += [(float(a), float(b)) for a, b in rng.normal((48, 9), 0.05, (150, 2))] + [(1.0, 2.0)] * 40
    points = [(i, lat, lon, int(rng.integers(0, 12))) for i, (lat, lon) in enumerate(places)]
    found = {r["id"]: r for r in nearest_earlier(spark.createDataFrame(points, "id long, lat double, lon double, day int"), "day").collect()}
    for i, lat, lon, day in points:
        best = min(((round(km((lat, lon), (a, b)), 5), j) for j, a, b, other in points if other < day), default=None)
        assert (best is None) == (i not in found)
        if best:
            assert (found[i]["source_id"], found[i]["distance_km"]) == (best[1], pytest.approx(best[0], abs=1e-4))


def test_nearest_earlier_of_no_points(spark):
    assert nearest_earlier(spark.createDataFrame([], "id long, lat double, lon double, day int"), "day").count() == 0


def test_shifts_over_midnight_with_overlaps(spark):
    """Made-up trips: one record twice, one trip within another, one past midnight, and a break of exactly four hours."""
    start = dt.datetime(2013, 1, 7, 22, 0)

    def trip(value, driver, begin, end, amount=1.0):
        return bytearray(value, "utf-8"), driver, start + dt.timedelta(minutes=begin), start + dt.timedelta(minutes=end), amount

    rows = [trip("a", "x", 0, 60), trip("a", "x", 0, 60), trip("b", "x", 10, 20), trip("c", "x", 60, 150), trip("d", "x", 130, 140),
            trip("e", "x", 389, 390), trip("f", "x", 630, 630), trip("g", "y", 5, 6)]
    schema = "value binary, hack_license string, pickup_datetime timestamp, dropoff_datetime timestamp, total_amount double"
    found = sorted(tuple(r)[0:1] + tuple(r)[3:] for r in shifts(spark.createDataFrame(rows, schema), 4).collect())
    assert found == [("x", 1, 0, 1.0), ("x", 5, 151 * 60, 5.0), ("y", 1, 60, 1.0)]


def test_effects_equal_least_squares_with_a_constant_per_unit(spark):
    rng = np.random.default_rng(5)
    rows = [("a", int(u), float(x), float(z), float(3 * x - 2 * z + 10 * u + e))
            for u, x, z, e in zip(rng.integers(0, 4, 200), rng.normal(5, 1, 200), rng.normal(0, 9, 200), rng.normal(0, 1, 200))]
    design = np.array([[x, z, *(float(u == k) for k in range(4))] for _, u, x, z, _ in rows])
    expected = np.linalg.lstsq(design, np.array([r[4] for r in rows]), rcond=None)[0][:2]
    # One driver twice the other, one that only differs between units, and too few rows.
    rows += [("twice", 1, float(k), 2.0 * k, float(k * k)) for k in range(9)]
    rows += [("steady", k % 3, k % 3 + 0.1, float(k), float(k * k)) for k in range(9)] + [("few", 1, 1.0, 2.0, 3.0), ("few", 1, 2.0, 7.0, 3.0)]
    found = {r["group"]: r for r in within_effects(spark.createDataFrame(rows, "group string, unit int, x double, z double, y double"), "group", "unit", "y", ["x", "z"]).collect()}
    assert (found["a"]["x_effect"], found["a"]["z_effect"]) == pytest.approx(tuple(expected), rel=1e-9)
    assert all(found[g]["x_effect"] is None and found[g]["z_effect"] is None for g in ("twice", "steady", "few"))
    assert found["few"]["n"] == 2
