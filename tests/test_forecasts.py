"""Decomposition, stationarity tests and model fits: properties and known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meridian.operators import models
from meridian.operators.decompose import seasonal_decompose
from meridian.plans import forecasts, retail


def test_decomposition_parts_add_up(spark, medium):
    d = retail.seasonal_decomposition(spark, medium)
    bad = d.where(F.abs(F.col("trend") + F.col("seasonal") + F.col("residual") - F.col("value")) > 1e-6)
    assert d.count() > 0 and bad.count() == 0
    sums = d.groupBy("store_nbr", "family", F.month("month_end").alias("m")).agg(F.first("seasonal").alias("s"))
    per_series = sums.groupBy("store_nbr", "family").agg(F.sum("s").alias("t")).collect()
    assert all(abs(r.t) < 1e-6 for r in per_series)


def test_decomposition_recovers_linear_trend_and_season(spark):
    months = [dt.date(2015, 1, 31) + pd.offsets.MonthEnd(i) for i in range(36)]
    season = [3.0, -1.0, 2.0, 0.0, -4.0, 1.0, 0.5, -0.5, 2.5, -2.5, 1.5, -2.0]
    mean_s = sum(season) / 12
    rows = [("a", m.date() if hasattr(m, "date") else m, 10.0 + 2.0 * i + season[i % 12]) for i, m in enumerate(months)]
    df = spark.createDataFrame(rows, "k string, month_end date, value double")
    out = seasonal_decompose(df, ["k"], "month_end", "value").orderBy("month_end").collect()
    for i, r in enumerate(out):
        assert abs(r.trend - (10.0 + 2.0 * i + mean_s)) < 1e-9
        assert abs(r.seasonal - (season[i % 12] - mean_s)) < 1e-9
        assert abs(r.residual) < 1e-9


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(1)
    rejected_walk = sum(models.adf_test(np.cumsum(rng.normal(size=150)))["statistic"] <= -2.86 for _ in range(60))
    rejected_noise = sum(models.adf_test(rng.normal(size=150))["statistic"] <= -2.86 for _ in range(60))
    assert rejected_walk <= 10
    assert rejected_noise >= 55


def test_adf_critical_values_approach_large_sample_limits():
    crit = models.adf_critical_values(10 ** 7)
    assert abs(crit["1%"] + 3.43) < 0.01 and abs(crit["5%"] + 2.86) < 0.01 and abs(crit["10%"] + 2.57) < 0.01


def test_holt_winters_fits_a_clean_seasonal_series():
    t = np.arange(60)
    y = 50 + 0.8 * t + 6 * np.sin(2 * np.pi * t / 12)
    r = models.holt_winters(y, 12, 12)
    resid = y[24:] - np.asarray(r["fitted"])[24:]
    assert np.sqrt(np.mean(resid ** 2)) < 1.0
    expected = 50 + 0.8 * np.arange(60, 72) + 6 * np.sin(2 * np.pi * np.arange(60, 72) / 12)
    assert np.max(np.abs(np.asarray(r["forecast"]) - expected)) < 3.0


def test_months_without_sales_do_not_shift_the_seasons(spark):
    """Made-up months with a strong season; three are missing, one of them in the first year."""
    season = 20 * np.sin(2 * np.pi * np.arange(12) / 12)
    months = [(dt.date(2013 + i // 12, i % 12 + 1, 28), float(100 + i + season[i % 12])) for i in range(55) if i not in (5, 20, 33)]
    rows = [(1, "A", m, v) for m, v in months]
    monthly = spark.createDataFrame(rows, "store_nbr long, family string, month_end date, mean_sales double")
    out = forecasts.holt_winters_frame(monthly).orderBy("month_end").collect()
    ahead = [r["prediction"] for r in out if r["kind"] == "forecast"]
    expected = [100 + i + season[i % 12] for i in range(55, 79)]
    assert len(ahead) == 24 and np.max(np.abs(np.array(ahead) - expected)) < 4
    assert sum(r["kind"] == "fitted" for r in out) == len(months) - 1


def test_arima_follows_a_quadratic_trend():
    t = np.arange(40, dtype=float)
    y = 5 + 0.5 * t * t + np.random.default_rng(3).normal(scale=0.1, size=40)
    r = models.arima(y[:30], 1, 2, 1, horizon=10)
    assert len(r["forecast"]) == 10
    assert np.max(np.abs(np.asarray(r["forecast"]) - (5 + 0.5 * t[30:] ** 2))) < 5.0


def test_forecast_jobs_cover_every_series(spark, medium):
    series_count = retail.monthly_mean_sales(spark, medium).select("store_nbr", "family").distinct().count()
    comp = forecasts.forecast_comparison(spark, medium)
    assert comp.select("store_nbr", "family", "model").distinct().count() == 3 * series_count
    assert set(r.evaluated_on for r in comp.collect()) == {"in_sample", "holdout"}
    adf = forecasts.adf_test(spark, medium)
    assert adf.count() == 2 * series_count
    fut = forecasts.future_sales_forecast(spark, medium)
    assert fut.count() == spark.read.parquet(f"{medium}/store_sales_future.parquet").count()
    assert fut.where(F.col("sales").isNull() | (F.col("sales") < 0)).count() == 0


def test_held_out_sales_are_predicted_about_as_well_as_by_repetition(spark, small, tmp_path):
    table = str(tmp_path / "predictions")
    found = forecasts.future_sales_forecast_backtest(spark, small, predictions=table).toPandas()
    rows = spark.read.parquet(table).toPandas()
    again = ((rows["sales"] - rows["prediction"]) ** 2).groupby(rows["family"]).mean() ** 0.5
    assert np.allclose(found.set_index("family")["rmse"].sort_index(), again.sort_index())
    pooled = [float(np.sqrt((found["n"] * found[c] ** 2).sum() / found["n"].sum())) for c in ("rmse", "naive_rmse")]
    assert pooled[0] <= 1.5 * pooled[1]


def test_least_sum_of_squares_has_no_better_neighbour():
    rng = np.random.default_rng(5)
    noise = rng.normal(size=300)
    x = noise.copy()
    for t in range(1, 300):
        x[t] = 0.6 * x[t - 1] + noise[t] + 0.4 * noise[t - 1]
    ar, ma, _ = models.fit_css(x, 1, 1)
    assert abs(ar[0] - 0.6) < 0.15 and abs(ma[0] - 0.4) < 0.15
    for seed in range(3):
        series = np.diff(np.random.default_rng(seed).normal(100, 10, 38), n=2)
        ar, ma, css = models.fit_css(series, 4, 4)
        for i in range(8):
            for step in np.linspace(-0.1, 0.1, 33):
                near = np.r_[ar, ma]
                near[i] += step
                if models._stable(near[None, :4])[0] and models._stable(-near[None, 4:])[0]:
                    assert (models._css_errors(series, near[None], 4) ** 2).sum() >= 0.99 * css


def test_series_fitted_together_are_fitted_as_if_alone():
    rng = np.random.default_rng(8)
    trains = [rng.normal(100, 10, n) for n in (38, 30, 38, 38, 30)]
    together = models.arima_all(trains, [5] * 5, 2, 1, 2)
    for train, model in zip(trains, together):
        alone = models.arima(train, 2, 1, 2, horizon=5)
        assert np.allclose(model["ar"] + model["ma"], alone["ar"] + alone["ma"]) and np.allclose(model["forecast"], alone["forecast"])


def test_stability_is_told_by_the_roots():
    coefs = np.random.default_rng(2).uniform(-1.5, 1.5, (500, 4))
    largest = [np.abs(np.roots(np.r_[1, -c])).max() for c in coefs]
    assert models._stable(coefs).tolist() == [size < 1 - 1e-6 for size in largest]


def test_small_tables_of_series_are_fitted_in_many_tasks(spark):
    """Made-up months: adaptive execution would put them all into one task."""
    months = [(store, "A", dt.date(2013 + i // 12, i % 12 + 1, 28), float(100 + (i * store) % 7)) for store in range(40) for i in range(45)]
    monthly = spark.createDataFrame(months, "store_nbr long, family string, month_end date, mean_sales double")
    for fitted in (forecasts.arima_frame(monthly, (1, 1, 0)), forecasts.holt_winters_frame(monthly)):
        tasks = fitted.select("store_nbr", F.spark_partition_id().alias("task")).distinct().toPandas()
        assert tasks["store_nbr"].nunique() == 40 and tasks["task"].nunique() > 10
