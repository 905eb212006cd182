"""Retail jobs against SQL statements of their results, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.operators.tables import global_rank
from meridian.plans import retail, retail_sql
from tests.compare import assert_same, duck

CASES = [
    ("family_list", retail.family_list, retail_sql.FAMILY_LIST_SQL),
    ("family_count", retail.family_count, retail_sql.FAMILY_COUNT_SQL),
    ("stores_per_city", retail.stores_per_city, retail_sql.STORES_PER_CITY_SQL),
    ("sales_date_range", retail.sales_date_range, retail_sql.SALES_DATE_RANGE_SQL),
    ("sales_calendar_features", retail.sales_calendar_features, retail_sql.SALES_CALENDAR_FEATURES_SQL),
    ("future_with_stores", retail.future_with_stores, retail_sql.FUTURE_WITH_STORES_SQL),
    ("family_yearly_mean", retail.family_yearly_mean, retail_sql.FAMILY_YEARLY_MEAN_SQL),
    ("family_monthly_mean", retail.family_monthly_mean, retail_sql.FAMILY_MONTHLY_MEAN_SQL),
    ("iso_week_mean", retail.iso_week_mean, retail_sql.ISO_WEEK_MEAN_SQL),
    ("weekday_mean", retail.weekday_mean, retail_sql.WEEKDAY_MEAN_SQL),
    ("store_attribute_mean", retail.store_attribute_mean, retail_sql.STORE_ATTRIBUTE_MEAN_SQL),
    ("promotion_vs_sales", retail.promotion_vs_sales, retail_sql.PROMOTION_VS_SALES_SQL),
    ("store_basket_size", retail.store_basket_size, retail_sql.STORE_BASKET_SIZE_SQL),
    ("store_sales_rank", retail.store_sales_rank, retail_sql.STORE_SALES_RANK_SQL),
    ("store_promotion_rank", retail.store_promotion_rank, retail_sql.STORE_PROMOTION_RANK_SQL),
    ("monthly_mean_sales", retail.monthly_mean_sales, retail_sql.MONTHLY_MEAN_SALES_SQL),
    ("national_monthly_mean", retail.national_monthly_mean, retail_sql.NATIONAL_MONTHLY_MEAN_SQL),
    ("monthly_sales_seasonal_difference", retail.monthly_sales_seasonal_difference,
     retail_sql.MONTHLY_SALES_SEASONAL_DIFFERENCE_SQL),
    ("national_seasonal_difference", retail.national_seasonal_difference,
     retail_sql.NATIONAL_SEASONAL_DIFFERENCE_SQL),
    ("sales_train_test_split", retail.sales_train_test_split, retail_sql.SALES_TRAIN_TEST_SPLIT_SQL),
    ("naive_forecast_rmse", retail.naive_forecast_rmse, retail_sql.NAIVE_FORECAST_RMSE_SQL),
    ("national_naive_rmse", retail.national_naive_rmse, retail_sql.NATIONAL_NAIVE_RMSE_SQL),
    ("oil_price_filled", retail.oil_price_filled, retail_sql.OIL_PRICE_FILLED_SQL),
    ("table_null_counts", retail.table_null_counts, retail_sql.TABLE_NULL_COUNTS_SQL),
    ("holiday_sales_lift", retail.holiday_sales_lift, retail_sql.HOLIDAY_SALES_LIFT_SQL),
    ("sales_drivers", retail.sales_drivers, retail_sql.SALES_DRIVERS_SQL),
    ("enriched_sales", retail.enriched_sales, retail_sql.ENRICHED_SALES_SQL),
    ("enriched_sales_filled_oil", retail.enriched_sales_filled_oil, retail_sql.ENRICHED_SALES_FILLED_OIL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_ranks_over_many_ranges(spark):
    """Rows with equal measures and no measure at all, dealt out by ranges that AQE doesn't put together again."""
    rows = spark.range(2000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 50).alias("x")).repartition(5)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        ranked = global_rank(rows, [F.col("x").desc(), F.col("id").asc()]).collect()
    finally:
        spark.conf.set(coalesce, "true")
    expected = sorted(rows.collect(), key=lambda r: (r["x"] is None, -(r["x"] or 0), r["id"]))
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["rank"])] == [r["id"] for r in expected]
    assert sorted(r["rank"] for r in ranked) == list(range(1, 2001))
    assert global_rank(rows.limit(0), [F.col("x")]).count() == 0
