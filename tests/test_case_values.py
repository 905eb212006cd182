"""Case-panel jobs on a small made-up panel whose results are worked out by hand.

It has a repeated row, a missing day, a missing province and a correction that lowers a total.
"""

from __future__ import annotations

import datetime as dt

import pytest

from meridian.operators.hulls import convex_hull_by_group
from meridian.plans import cases

JAN, FEB = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
EUROPE, AMERICA = "Europe", "America"
DAYS = ["d2020_01_27", "d2020_01_28", "d2020_01_29", "d2020_01_30", "d2020_02_01"]
ROWS = [
    (None, "France", 46.0, 2.0, 10, 12, 16, 22, 30),
    (None, "France", 46.0, 2.0, 10, 12, 16, 22, 30),
    ("Quebec", "Canada", 52.0, -72.0, 5, None, 4, 7, 12),
    ("Ontario", "Canada", 50.0, -86.0, 0, 0, 0, 0, 0),
]
# Mean, standard deviation, maximum and minimum of the daily increases in weeks 1 and 2.
FRANCE_WEEKS = {1: (3.0, 1.0, 4, 2), 2: (7.0, 1.0, 8, 6)}
CANADA_WEEKS = {1: (-0.5, 0.5, 0, -1), 2: (4.0, 1.0, 5, 3)}


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("panel"))
    schema = "province_state string, country_region string, lat double, lon double, " + ", ".join(f"{d} long" for d in DAYS)
    spark.createDataFrame(ROWS, schema).write.parquet(f"{folder}/case_panel.parquet")
    return folder


def values(df, keys: int):
    """The rows as a dictionary from their first ``keys`` columns to the others; no key comes twice."""
    rows = [tuple(r) for r in df.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def weeks(of: dict):
    return {(name, week): pytest.approx(stats) for name, by_week in of.items() for week, stats in by_week.items()}


def test_trend_slopes(spark, panel):
    found = values(cases.location_trend_slope(spark, panel).select("province", "n", "slope"), 1)
    assert found == {(None,): (4, pytest.approx(2.0)), ("Quebec",): (3, pytest.approx(3.0)), ("Ontario",): (4, pytest.approx(0.0))}


def test_top_trending_locations(spark, panel):
    assert values(cases.top_trending_locations(spark, panel, k=2).select("rank", "province"), 1) == {(1,): ("Quebec",), (2,): (None,)}


@pytest.mark.parametrize("job", [cases.location_continent, cases.continent_sql_function])
def test_continents(spark, panel, job):
    found = values(job(spark, panel).select("province", "country", "continent"), 2)
    assert found == {(None, "France"): (EUROPE,), ("Quebec", "Canada"): (AMERICA,), ("Ontario", "Canada"): (AMERICA,)}


def test_continent_daily_increase(spark, panel):
    found = values(cases.continent_daily_increase(spark, panel).select("continent", "date", "increase", "locations"), 2)
    europe = {27: (2, 1), 28: (4, 1), 29: (6, 1), 30: (8, 1)}
    america = {27: (-1, 2), 28: (0, 1), 29: (3, 2), 30: (5, 2)}
    assert found == {(c, dt.date(2020, 1, d)): v for c, days in ((EUROPE, europe), (AMERICA, america)) for d, v in days.items()}


def test_weekly_stats(spark, panel):
    by_country = cases.country_weekly_stats(spark, panel)
    assert {r["days"] for r in by_country.collect()} == {2}
    assert values(by_country.drop("days"), 2) == weeks({"France": FRANCE_WEEKS, "Canada": CANADA_WEEKS})
    for job in (cases.continent_weekly_stats, cases.continent_weekly_stats_all):
        assert values(job(spark, panel), 2) == weeks({EUROPE: FRANCE_WEEKS, AMERICA: CANADA_WEEKS})


def test_weekly_stats_of_the_steepest_location_only(spark, panel):
    found = values(cases.continent_weekly_stats(spark, panel, k=1), 2)
    assert found == weeks({AMERICA: {1: (-1.0, 0.0, -1, -1), 2: (4.0, 1.0, 5, 3)}})


def test_normalized_monthly_means(spark, panel):
    """Means are 22, 7 and 0 in January, which isn't divided, and 8, 5 and 0 in February, of which one day is known."""
    found = values(cases.monthly_mean_normalized(spark, panel).select("province", "month", "normalized"), 2)
    expected = {(None, JAN): 1.0, ("Quebec", JAN): 7 / 22, ("Ontario", JAN): 0.0, (None, FEB): 1.0, ("Quebec", FEB): 5 / 8, ("Ontario", FEB): 0.0}
    assert found == {k: (pytest.approx(v),) for k, v in expected.items()}


def test_selected_and_recoded_countries(spark, panel):
    france, canada = {("France", JAN): (22.0,), ("France", FEB): (8.0,)}, {("Canada", JAN): (7.0,), ("Canada", FEB): (5.0,)}
    assert values(cases.selected_country_monthly_mean(spark, panel, ["France"]), 2) == france
    assert values(cases.selected_country_monthly_mean(spark, panel, n=1), 2) == france | canada
    # France has the fewest locations and is counted with Canada.
    assert values(cases.recoded_country_monthly_mean(spark, panel), 2) == {("Canada", JAN): (29.0,), ("Canada", FEB): (13.0,)}


def test_hull_of_a_square_leaves_out_inner_and_edge_points(spark):
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    points = spark.createDataFrame([(1, *p) for p in [*square, (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]], "cluster int, x double, y double")
    hull = convex_hull_by_group(points, ["cluster"], "x", "y").select("cluster", "x", "y").collect()
    assert sorted((r["x"], r["y"]) for r in hull) == sorted(square)
