"""Points located through the grid index against a plain ray cast over all polygons."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.operators.zones import locate, zone_index
from meridian.plans.trips import zone_flows

# Made-up zones: a concave one, one with a hole, one inside that hole, one in two parts, a sliver, one without corners.
ZONES = {
    "arrow": [[(0, 0), (6, 0), (3, 2), (6, 6), (0, 6)]],
    "frame": [[(10, 0), (20, 0), (20, 10), (10, 10), (10, 0)], [(12, 2), (18, 2), (18, 8), (12, 8)]],
    "island": [[(13, 3), (17, 3), (15, 7)]],
    "parts": [[(0, 10), (3, 10), (3, 13)], [(5, 10), (9, 11), (5, 14)]],
    "sliver": [[(-5, -1), (20, -0.98), (20, -0.97)]],
    "nothing": [],
}


def holding(x, y):
    for name in sorted(ZONES):
        odd = False
        for ring in ZONES[name]:
            for (ax, ay), (bx, by) in zip(ring, [*ring[1:], ring[0]]):
                if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                    odd = not odd
        if odd:
            return name
    return None


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(name, [[(float(x), float(y)) for x, y in ring] for ring in rings]) for name, rings in ZONES.items()]
    return spark.createDataFrame(rows, "zone string, rings array<array<struct<x: double, y: double>>>")


@pytest.mark.parametrize("cell", [None, 0.3, 50.0])
def test_labels_equal_a_plain_ray_cast(spark, zones, cell):
    rng = np.random.default_rng(3)
    points = [(float(x), float(y)) for x, y in zip(rng.uniform(-6, 21, 4000), rng.uniform(-2, 15, 4000))]
    points += [(float(x), float(-1 + 0.0006 * (x + 5) * 1.3)) for x in rng.uniform(-5, 20, 200)]
    df = spark.createDataFrame([*points, (None, 1.0)], "x double, y double")
    found = locate(df, zone_index(zones, cell), "x", "y").collect()
    assert len(found) == len(points) + 1
    assert all(r["zone"] == (None if r["x"] is None else holding(r["x"], r["y"])) for r in found)
    assert {r["zone"] for r in found} == {None, "arrow", "frame", "island", "parts", "sliver"}


def test_only_cells_on_a_border_carry_edges(zones):
    cells = zone_index(zones.where("zone = 'frame'"), 0.5).selectExpr("column", "row", "inline(zones)").collect()
    inner = [r for r in cells if not r["border"]]
    assert inner and all(r["edges"] is None for r in inner) and all(r["edges"] for r in cells if r["border"])
    assert {(r["column"], r["row"]) for r in inner} >= {(21, 1), (37, 18)} and not any(25 < r["column"] < 35 and 5 < r["row"] < 15 for r in cells)


def test_flows_keep_trips_outside_all_zones(spark, zones):
    trips = spark.createDataFrame([(5.0, 1.0, 1.0, 15.0, 4.0), (7.0, 1.0, 1.0, 15.0, 4.0), (1.0, -90.0, 0.0, 1.0, 1.0)],
                                  "total_amount double, pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double")
    assert sorted(map(tuple, zone_flows(trips, zones).collect()), key=str) == [("arrow", "island", 2, 12.0), (None, "arrow", 1, 1.0)]
    assert zone_flows(trips, zones.limit(0)).collect()[0]["trips"] == 3
