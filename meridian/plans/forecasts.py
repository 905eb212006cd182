"""Forecasting jobs: stationarity tests and model fits for every monthly sales series.

The monthly series table is small next to the daily fact (one row per series and
month), and it is built entirely in the JVM. Models that have no built-in Spark
form run on whole series of a few dozen months, so that no series can grow with the
data. Fitting takes far longer than so small a table suggests: the series are dealt to
all cores by ``_dealt``, as Spark would otherwise put them into a few large tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import models
from meridian.operators import retail as R
from meridian.operators import series
from meridian.plans.retail import SERIES, monthly_series, train_test_frame
from meridian.session import work_path
from meridian.sources.files import write_table
from meridian.sources.retail import RetailTables


def _dealt(monthly: DataFrame) -> DataFrame:
    """The months with whole series dealt to a number of tasks that adaptive execution leaves as it is."""
    spark = monthly.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return monthly.repartition(tasks, *SERIES)


# ---------------------------------------------------------------- ADF

ADF_SCHEMA = ("store_nbr bigint, family string, stage string, n_obs int, used_lag int, statistic double, "
              "p_value double, critical_1pct double, critical_5pct double, critical_10pct double, "
              "stationary_1pct boolean, stationary_5pct boolean, stationary_10pct boolean, status string")


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month_end")
    key = {k: pdf[k].iloc[0] for k in SERIES}
    rows = []
    for stage, col in (("level", "value"), ("seasonal_difference", "diff")):
        r = models.adf_test(pdf[col].dropna().tolist())
        for lvl in ("1pct", "5pct", "10pct"):
            crit = r[f"critical_{lvl}"]
            r[f"stationary_{lvl}"] = None if crit is None else bool(r["statistic"] <= crit)
        rows.append({**key, "stage": stage, **r})
    return pd.DataFrame(rows)


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey-Fuller test (constant, AIC lag) per series, before and after a 12-month difference.

    A series is stationary at a level when its statistic is at most that level's
    critical value. The differenced stage drops the NULL first year.
    """
    m = _dealt(monthly_series(spark, folder)).withColumnRenamed("mean_sales", "value")
    diffed = series.seasonal_difference(m, SERIES, "month_end", "value", 12, "diff").where(F.col("value").isNotNull())
    return diffed.select(*SERIES, "month_end", "value", "diff").groupBy(*SERIES).applyInPandas(_adf_group, ADF_SCHEMA)


# ---------------------------------------------------------------- Holt-Winters

HW_SCHEMA = ("store_nbr bigint, family string, month_end date, kind string, value double, "
             "prediction double, residual double, alpha double, beta double, gamma double, rmse double, status string")


def _hw_group(period: int, horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_end").reset_index(drop=True)
        key = {k: pdf[k].iloc[0] for k in SERIES}
        # One place for each calendar month, so that months without sales don't shift the seasons.
        month = pd.PeriodIndex(pdf["month_end"].astype("datetime64[ns]"), freq="M").astype("int64").to_numpy()
        places = month - month[0]
        values = np.full(places[-1] + 1, np.nan)
        values[places] = pdf["value"].to_numpy(float)
        r = models.holt_winters(values, period, horizon)
        if r["status"] != "ok":
            return pd.DataFrame([{**key, "month_end": None, "kind": "none", "value": None, "prediction": None,
                                  "residual": None, "alpha": None, "beta": None, "gamma": None, "rmse": None,
                                  "status": r["status"]}])
        fitted = np.asarray(r["fitted"])[places]
        y = pdf["value"].to_numpy(float)
        rmse = float(np.sqrt(np.mean((y - fitted) ** 2)))
        common = {"alpha": r["alpha"], "beta": r["beta"], "gamma": r["gamma"], "rmse": rmse, "status": "ok"}
        last = pd.Timestamp(pdf["month_end"].iloc[-1])
        future = [(last + pd.offsets.MonthEnd(h)).date() for h in range(1, horizon + 1)]
        out = [{**key, "month_end": d, "kind": "fitted", "value": v, "prediction": f, "residual": v - f, **common}
               for d, v, f in zip(pdf["month_end"], y, fitted)]
        out += [{**key, "month_end": d, "kind": "forecast", "value": None, "prediction": f, "residual": None, **common}
                for d, f in zip(future, r["forecast"])]
        return pd.DataFrame(out)
    return run


def holt_winters_frame(monthly: DataFrame, period: int = 12, horizon: int = 24) -> DataFrame:
    """Additive Holt-Winters per series on its months after the first (NULL months dropped)."""
    usable = train_test_frame(_dealt(monthly), SERIES, n_train=10 ** 9).select(*SERIES, "month_end", "value")
    return usable.groupBy(*SERIES).applyInPandas(_hw_group(period, horizon), HW_SCHEMA)


def holt_winters_forecast(spark: SparkSession, folder: str, period: int = 12, horizon: int = 24) -> DataFrame:
    """Holt-Winters fitted values, residuals, in-sample RMSE and 24 monthly forecasts per series."""
    return holt_winters_frame(monthly_series(spark, folder), period, horizon)


# ---------------------------------------------------------------- ARIMA

MODEL_SCHEMA = "ar array<double>, ma array<double>, css double, forecast array<double>, rmse double"


def _arima_models(order: tuple[int, int, int], fits: Callable[[np.ndarray, np.ndarray], bool]) -> Callable[[Column, Column], Column]:
    """A function of the columns train and test, arrays of values: the model of each series and its error on the test.

    Series for which ``fits`` is false have no model.
    """

    @F.pandas_udf(MODEL_SCHEMA)
    def fitted(train: pd.Series, test: pd.Series) -> pd.DataFrame:
        trains, tests = [np.asarray(v, float) for v in train], [np.asarray(v, float) for v in test]
        chosen = [i for i, both in enumerate(zip(trains, tests)) if fits(*both)]
        rows = [dict.fromkeys(("ar", "ma", "css", "forecast", "rmse"))] * len(trains)
        for i, model in zip(chosen, models.arima_all([trains[i] for i in chosen], [len(tests[i]) for i in chosen], *order)):
            error = float(np.sqrt(np.mean((tests[i] - model["forecast"]) ** 2))) if len(tests[i]) else None
            rows[i] = {**model, "rmse": error}
        return pd.DataFrame(rows, columns=["ar", "ma", "css", "forecast", "rmse"])

    return fitted


def _whole_series(split: DataFrame) -> DataFrame:
    """One row for each series: its months in order, and the values of those to train and to test on."""
    rows = F.when(F.col("month_end").isNotNull(), F.struct("month_end", "value", "split"))
    whole = split.groupBy(*SERIES).agg(F.sort_array(F.collect_list(rows)).alias("months"))
    values = [F.expr(f"transform(filter(months, m -> m.split = '{part}'), m -> m.value)").alias(part) for part in ("train", "test")]
    return whole.select("*", *values)


def arima_frame(monthly: DataFrame, order=(4, 2, 4), n_train: int = 38) -> DataFrame:
    p, d, q = order
    fitted = _arima_models((p, d, q), lambda train, test: models.fits_order(train, p, d, q))
    whole = _whole_series(train_test_frame(_dealt(monthly), SERIES, n_train)).withColumn("model", fitted("train", "test"))
    months = whole.select(*SERIES, "model", F.size("train").alias("n_train"), F.size("test").alias("n_test"), F.posexplode("months").alias("at", "month"))
    prediction = F.when(F.col("at") >= F.col("n_train"), F.get("model.forecast", F.col("at") - F.col("n_train")))
    status = F.when(F.col("model.ar").isNull(), "too_short").otherwise("ok")
    return months.select(*SERIES, "month.month_end", "month.split", "month.value", prediction.alias("prediction"), "model.rmse",
                         "n_test", status.alias("status"))


def arima_forecast(spark: SparkSession, folder: str, order=(4, 2, 4), n_train: int = 38) -> DataFrame:
    """ARIMA(4,2,4) per series on its first 38 usable months, forecasting and scoring the rest."""
    return arima_frame(monthly_series(spark, folder), order, n_train)


def arima_forecast_fixed_order(spark: SparkSession, folder: str, order: tuple[int, int, int] = (4, 2, 4),
                               n_train: int = 38) -> DataFrame:
    """ARIMA of a given order per series by least conditional sum of squares, scored on the months after.

    One row per series; those with too few months to test or to fit have no model.
    """
    p, d, q = order
    fitted = _arima_models((p, d, q), lambda train, test: len(test) > 0 and len(train) > p + d)
    months = _dealt(monthly_series(spark, folder)).withColumn("mean_sales", F.nanvl("mean_sales", F.lit(None)))
    usable = train_test_frame(months, SERIES, n_train).select(*SERIES, "month_end", "value", "split")
    # A series without usable months keeps its row.
    every = months.select(*SERIES).distinct().join(usable, SERIES, "left")
    whole = _whole_series(every).withColumn("model", fitted("train", "test"))
    return whole.select(*SERIES, F.size("train").cast("long").alias("n_train"), F.size("test").cast("long").alias("n_test"), "model.*")


# ---------------------------------------------------------------- comparison

def forecast_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: naive and Holt-Winters errors in sample, ARIMA error on the holdout.

    ``evaluated_on`` says where each error was measured, since the three are not
    comparable as they stand.
    """
    # All three models read the monthly series, so that it is worked out once.
    monthly = spark.read.parquet(write_table(monthly_series(spark, folder), work_path(spark, "monthly_series")))
    naive = series.rmse(series.naive_forecast(monthly, SERIES, "month_end", "mean_sales", "forecast"),
                        SERIES, "mean_sales", "forecast").select(
        *SERIES, F.lit("naive").alias("model"), F.lit("in_sample").alias("evaluated_on"),
        F.col("n").cast("bigint").alias("n"), "rmse")
    hw = holt_winters_frame(monthly).where(F.col("kind") == "fitted").groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.first("rmse").alias("rmse")).select(
        *SERIES, F.lit("holt_winters").alias("model"), F.lit("in_sample").alias("evaluated_on"),
        F.col("n").cast("bigint"), "rmse")
    ar = arima_frame(monthly).groupBy(*SERIES).agg(F.first("n_test").alias("n"), F.first("rmse").alias("rmse")).select(
        *SERIES, F.lit("arima").alias("model"), F.lit("holdout").alias("evaluated_on"),
        F.col("n").cast("bigint"), "rmse")
    return naive.unionByName(hw).unionByName(ar)


# ---------------------------------------------------------------- scoring future dates

def future_sales_forecast(spark: SparkSession, folder: str, recent_days: int = 28) -> DataFrame:
    """Predict sales for every row of the dates to forecast (see ``predict_sales``)."""
    t = RetailTables(spark, folder)
    return predict_sales(t.sales, t.future, t.holidays, t.stores, t.oil, recent_days)


def predict_sales(sales: DataFrame, future: DataFrame, holidays: DataFrame, stores: DataFrame, oil: DataFrame,
                  recent_days: int = 28) -> DataFrame:
    """Sales of the ``future`` rows by a multiplicative profile model of the history in ``sales``.

    level = the series' mean daily sales over its last ``recent_days`` days;
    weekday factor = the series' mean on that weekday over its overall mean;
    promotion factor = the family's mean on promoted or unpromoted days, as it is;
    holiday factor = the mean on national holidays, per store type;
    oil factor = what the family's least-squares slope on the oil price makes of the
    price's change since the recent days, at most a tenth up or down. The last three compare
    sales with their own series' mean, so that large stores don't weigh more. A factor that the
    history can't tell is 1. The history is summed once by series, date and promotion, and
    every factor comes from that table.
    """
    national = holidays.where((F.col("locale") == "National") & ~F.col("transferred")
                              & (F.col("type") != "Work Day")).select("date").distinct().withColumn("__hol", F.lit(True))
    types = stores.select("store_nbr", F.col("type").alias("store_type")).dropDuplicates(["store_nbr"])
    prices = oil.groupBy("date").agg(F.avg("dcoilwtico").alias("__oil"))
    days = sales.where(F.col("sales").isNotNull()).dropDuplicates(["id"]).groupBy(
        *SERIES, "date", F.coalesce(F.col("onpromotion") > 0, F.lit(False)).alias("__promoted")).agg(
        F.sum("sales").alias("__sum"), F.count("sales").alias("__n"))
    hist = sales.sparkSession.read.parquet(write_table(days, work_path(sales.sparkSession, "sales_days")))

    def mean(when=None) -> Column:
        total, n = (F.col("__sum"), F.col("__n")) if when is None else (F.when(when, F.col("__sum")), F.when(when, F.col("__n")))
        return F.try_divide(F.sum(total), F.sum(n))

    last_day = hist.groupBy(*SERIES).agg(F.max("date").alias("__last"))
    recent = F.col("date") > F.date_sub("__last", recent_days)
    level = hist.join(last_day, SERIES).groupBy(*SERIES).agg(mean(recent).alias("level"), mean().alias("__mean"))
    weekdays = hist.groupBy(*SERIES, F.weekday("date").alias("day_of_week")).agg(mean().alias("__wd"))
    relative = hist.join(level.where("__mean > 0"), SERIES).withColumn("__sum", F.col("__sum") / F.col("__mean"))
    promotions = relative.groupBy("family", "__promoted").agg(mean().alias("promo_lift"))
    on_holiday = F.col("__hol").isNotNull()
    holiday_lifts = R.lookup_join(R.lookup_join(relative, national, ["date"]), types, ["store_nbr"]).groupBy("store_type").agg(
        mean(on_holiday).alias("holiday_lift"))
    # One row per family and date, so that busy days don't weigh more than quiet ones.
    priced = relative.groupBy("family", "date").agg(mean().alias("__day")).join(prices, "date")
    slopes = priced.groupBy("family").agg(F.regr_slope("__day", "__oil").alias("__slope"))
    end = F.lit(hist.agg(F.max("date")).first()[0]).cast("date")
    recent_price = prices.where((F.col("date") <= end) & (F.col("date") > F.date_sub(end, recent_days))).agg(F.avg("__oil")).first()[0]

    fut = R.lookup_join(future.withColumn("day_of_week", F.weekday("date")).withColumn(
        "__promoted", F.coalesce(F.col("onpromotion") > 0, F.lit(False))), types, ["store_nbr"])
    fut = R.lookup_join(R.lookup_join(fut, national, ["date"]), prices, ["date"])
    scored = (fut.join(level, SERIES, "left").join(weekdays, [*SERIES, "day_of_week"], "left")
              .join(promotions, ["family", "__promoted"], "left").join(slopes, ["family"], "left")
              .join(holiday_lifts, ["store_type"], "left"))
    one = F.lit(1.0)
    weekday = F.coalesce(F.try_divide("__wd", "__mean"), one)
    lift = F.coalesce("promo_lift", one)
    holiday = F.when(on_holiday, F.coalesce("holiday_lift", one)).otherwise(one)
    change = F.coalesce(F.col("__slope") * (F.col("__oil") - F.lit(recent_price).cast("double")), F.lit(0.0))
    oil_factor = one + F.greatest(F.lit(-0.1), F.least(F.lit(0.1), change))
    pred = F.greatest(F.lit(0.0), F.coalesce("level", F.lit(0.0)) * weekday * lift * holiday * oil_factor)
    return scored.select("id", "date", "store_nbr", "family", "onpromotion", pred.alias("sales"), "level",
                         weekday.alias("weekday_factor"), lift.alias("promotion_factor"),
                         holiday.alias("holiday_factor"), oil_factor.alias("oil_factor"))


def future_sales_forecast_backtest(spark: SparkSession, folder: str, days: int = 16,
                                   predictions: str | None = None) -> DataFrame:
    """Error of ``predict_sales`` per family on the history's last ``days`` days, held out from the fit.

    Beside it stands the error of repeating the series' mean sales on its last earlier date.
    Every held-out row's id, sales and prediction go to the table ``predictions``.
    """
    t = RetailTables(spark, folder)
    last = t.sales.agg(F.max("date")).first()[0]
    known = t.sales.where(F.col("sales").isNotNull())
    first_held = F.date_sub(F.lit(last).cast("date"), days - 1)
    before, held = known.where(F.col("date") < first_held), known.where(F.col("date") >= first_held).dropDuplicates(["id"])
    model = predict_sales(before, held.drop("sales"), t.holidays, t.stores, t.oil)
    daily = before.dropDuplicates(["id"]).groupBy(*SERIES, "date").agg(F.avg("sales").alias("mean"))
    naive = daily.groupBy(*SERIES).agg(F.max_by("mean", "date").alias("naive"))
    rows = held.select("id", *SERIES, "sales").join(model.select("id", F.col("sales").alias("prediction")), "id")
    rows = rows.join(naive, SERIES, "left").select("id", "family", "sales", "prediction", F.coalesce("naive", F.lit(0.0)).alias("naive"))
    table = spark.read.parquet(write_table(rows, predictions or work_path(spark, "held_out_predictions")))

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("sales") - F.col(column), 2)))

    return table.groupBy("family").agg(F.count("*").alias("n"), rmse("prediction").alias("rmse"), rmse("naive").alias("naive_rmse"))
