"""Case-panel jobs against SQL statements of their results, and properties of the derived series."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.plans import cases, cases_sql
from tests.compare import assert_same, duck

CASES = [
    ("case_panel_long", cases.case_panel_long, cases_sql.CASE_PANEL_LONG_SQL),
    ("country_daily_totals", cases.country_daily_totals, cases_sql.COUNTRY_DAILY_TOTALS_SQL),
    ("location_daily_increase", cases.location_daily_increase, cases_sql.LOCATION_DAILY_INCREASE_SQL),
    ("location_month_end", cases.location_month_end, cases_sql.LOCATION_MONTH_END_SQL),
    ("location_monthly_increase", cases.location_monthly_increase, cases_sql.LOCATION_MONTHLY_INCREASE_SQL),
    ("location_monthly_mean", cases.location_monthly_mean, cases_sql.LOCATION_MONTHLY_MEAN_SQL),
    ("country_monthly_mean", cases.country_monthly_mean, cases_sql.COUNTRY_MONTHLY_MEAN_SQL),
    ("outbreak_sources", cases.outbreak_sources, cases_sql.OUTBREAK_SOURCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_daily_increases_sum_to_last_minus_first(spark, small):
    inc = cases.location_daily_increase(spark, small).groupBy("province", "country").agg(F.sum("increase").alias("s"))
    long = cases.case_panel_long(spark, small).where(F.col("cumulative").isNotNull())
    ends = long.groupBy("province", "country").agg(
        (F.max_by("cumulative", "date") - F.min_by("cumulative", "date")).alias("d"))
    joined = inc.join(ends, inc["country"] == ends["country"]).where(
        inc["province"].eqNullSafe(ends["province"]))
    assert joined.where(F.col("s") != F.col("d")).count() == 0


def test_top_trending_has_k_rows_and_ranks(spark, small):
    top = cases.top_trending_locations(spark, small).collect()
    assert len(top) == 100
    assert [r["rank"] for r in top] == sorted(r["rank"] for r in top)


def test_clusters_do_not_change_with_partitioning(spark, small):
    a = cases.monthly_location_clusters(spark, small).select("province", "country", "month", "cluster").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = cases.monthly_location_clusters(spark, small).select("province", "country", "month", "cluster").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    def key(r):
        return (r.province or "", r.country, r.month)

    assert sorted(a, key=key) == sorted(b, key=key)
