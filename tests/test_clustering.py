"""K-means labels worked out by hand, both ways of iterating, and slopes taken inside packed days."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.operators import clustering
from meridian.operators.clustering import final_centroids, kmeans_1d, quantile_seeds
from meridian.plans import cases
from meridian.sources.panel import increase_slope


def clustered(spark, groups, seeds, **how):
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    starts = [(g, i, float(c)) for g, cs in seeds.items() for i, c in enumerate(cs)]
    found = kmeans_1d(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", spark.createDataFrame(starts, "g string, idx int, centroid double"), **how)
    return sorted(found.collect(), key=lambda r: (r["g"] or "", r["x"]))


@pytest.mark.parametrize("most", [clustering.MOST_VALUES, 0])
def test_labels_worked_out_by_hand(spark, monkeypatch, most):
    """Group a: from 0 and 3, the value 1.5 is as far from both and joins the first; means 0.75 and 3.5 don't change.
    Group b: an empty centroid stays at 9. The group without a name has one value."""
    monkeypatch.setattr(clustering, "MOST_VALUES", most)
    rows = clustered(spark, {"a": [0, 1.5, 3, 4], "b": [1, 1, 2], None: [5]}, {"a": [0, 3], "b": [9, 1], None: [5, 5]})
    assert [(r["g"], r["x"], r["cluster"], round(r["centroid"], 9)) for r in rows] == [
        (None, 5, 0, 5), ("a", 0, 0, 0.75), ("a", 1.5, 0, 0.75), ("a", 3, 1, 3.5), ("a", 4, 1, 3.5),
        ("b", 1, 0, 1.333333333), ("b", 1, 0, 1.333333333), ("b", 2, 0, 1.333333333)]


@pytest.mark.parametrize("stop,pseudo_count", [("mean", 1), ("centroids", 0)])
def test_running_sums_equal_distributed_rounds(spark, monkeypatch, stop, pseudo_count):
    rng = np.random.default_rng(4)
    groups = {f"g{k}": np.round(rng.random(60) ** (1 + k), 1 + k % 4).tolist() for k in range(12)}
    seeds = {g: [xs[i] for i in (13, 39, 30, 45)] for g, xs in groups.items()}
    how = {"stop": stop, "pseudo_count": pseudo_count}
    quick = clustered(spark, groups, seeds, **how)
    monkeypatch.setattr(clustering, "MOST_VALUES", 0)
    assert quick == clustered(spark, groups, seeds, **how)


def test_pseudo_count_pulls_centroids_down():
    """One round: 1 joins the first of two equal centroids' members, 4 and 6 the last; sums are divided by one more."""
    assert final_centroids([1, 4, 6], [1, 1, 1], [1, 1, 5], 1, 1, "mean") == [0.5, 0.5, 10 / 3]


def test_quantile_seeds(spark):
    points = spark.createDataFrame([(1, float(x)) for x in (0, 0, 1, 2, 3, 4, 5)], "g int, x double")
    assert [r["centroid"] for r in quantile_seeds(points, ["g"], "x", 4).orderBy("idx").collect()] == [0, 1, 3, 5]


def test_monthly_clusters_against_plain_rounds(spark, medium):
    """Every month's labels from a plain loop over its points."""
    rows = cases.monthly_clusters_frame(cases.load_panel(spark, medium)).collect()
    months = {}
    for r in rows:
        months.setdefault(r["month"], []).append(r)
    assert len(months) == 23
    for points in months.values():
        start = {r["number"]: r["normalized"] for r in points}
        cents, mean = [start[p] for p in cases.TOP50_SEED_POSITIONS if p in start], None
        for _ in range(20):
            nearest = [min(range(len(cents)), key=lambda i: (abs(r["normalized"] - cents[i]), i)) for r in points]
            members = [[r["normalized"] for r, j in zip(points, nearest) if cents[j] == c] for c in cents]
            cents = [sum(m) / (len(m) + 1) for m in members]
            mean, before = sum(cents), mean
            if before is not None and abs(mean - before) < 1e-15:
                break
        final = [cents[min(range(len(cents)), key=lambda i: (abs(r["normalized"] - cents[i]), i))] for r in points]
        assert [r["cluster"] for r in points] == [sorted(set(final)).index(c) for c in final]


def test_slopes_of_packed_days(spark):
    """Made-up running totals with gaps; fewer than two increases have no slope."""
    rng = np.random.default_rng(2)
    rows = [[], [None], [7], [7, None, 9], [None] * 5, [5, 5, 5, 5]]
    rows += [[None if rng.random() < 0.2 else int(v) for v in np.cumsum(rng.integers(-3, 90, 60)) * 10**9] for _ in range(20)]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, days array<bigint>")
    n, slope = increase_slope("days")
    for r in df.select("id", n.alias("n"), slope.alias("slope")).collect():
        steps = np.diff([v for v in rows[r["id"]] if v is not None])
        assert r["n"] == len(steps)
        assert r["slope"] == (pytest.approx(np.polyfit(range(len(steps)), steps.astype(float), 1)[0], rel=1e-9, abs=1e-6) if len(steps) > 1 else None)
