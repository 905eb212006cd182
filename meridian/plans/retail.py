"""Retail jobs over the sales star schema: enrichment, profiling and grouped summaries.

Every summary counts a sales row once per holiday on its date (or once when there
is none), as a left join to the holiday calendar would. That fan-out is applied as
a per-date weight (``meridian.operators.retail.weighted_sales``), so the fact is
scanned once and never multiplied; only the enriched tables materialise it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import WEEKDAY_NAMES, calendar_features
from meridian.operators import retail as R
from meridian.operators import series
from meridian.operators.decompose import seasonal_decompose
from meridian.operators.joins import lookup_join
from meridian.operators.regression import within_effects
from meridian.operators.tables import align_full, date_range, distinct_count, distinct_values, global_rank, null_counts
from meridian.session import work_path
from meridian.sources.files import write_table
from meridian.sources.retail import RETAIL_TABLES, RetailTables, read_retail

SERIES = ["store_nbr", "family"]


def _weighted(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return R.weighted_sales(t.sales, t.holidays)


# ---------------------------------------------------------------- enrichment

def enriched_sales(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The denormalised daily sales fact, written as a Parquet table and read back."""
    t = RetailTables(spark, folder)
    df = R.enrich_sales(t.sales, t.holidays, t.oil, t.stores, t.traffic)
    out = write_table(df, path or work_path(spark, "enriched_sales"))
    return spark.read.parquet(out)


def enriched_sales_filled_oil(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The enriched fact with oil prices filled (back-filled start, interpolated gaps) before the join."""
    t = RetailTables(spark, folder)
    oil = R.fill_oil(t.oil).select("date", F.col("price").alias("dcoilwtico"))
    df = R.enrich_sales(t.sales, t.holidays, oil, t.stores, t.traffic)
    out = write_table(df, path or work_path(spark, "enriched_sales_filled_oil"))
    return spark.read.parquet(out)


def future_with_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Dates to forecast with store attributes and calendar fields, one row per input row."""
    t = RetailTables(spark, folder)
    df = R.join_stores(t.future, t.stores)
    df = calendar_features(df, "date", iso_week=False, quarter=False)
    return df.select("id", "date", "store_nbr", "family", "onpromotion", "city", "state", "store_type", "cluster",
                     "year", "month", "day", "day_of_week", "day_name")


def sales_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of each distinct sales row (exact repeats share their id)."""
    sales = RetailTables(spark, folder).sales.select("id", "date").dropDuplicates(["id"])
    return calendar_features(sales, "date").select(
        "id", "date", "year", "month", "week", "quarter", "day", "day_of_week", "day_name")


def oil_price_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Oil price with the first gap back-filled and interior gaps interpolated by row position."""
    return R.fill_oil(RetailTables(spark, folder).oil).select("date", "dcoilwtico", "price")


# ---------------------------------------------------------------- profiling

def table_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column of each retail table."""
    parts = [null_counts(read_retail(spark, folder, name), name) for name in RETAIL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date, and distinct dates, of the history and of the dates to forecast."""
    t = RetailTables(spark, folder)
    return date_range(t.sales, "date", "store_sales_daily").unionByName(
        date_range(t.future, "date", "store_sales_future"))


def family_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product families with their number of sales rows."""
    return distinct_values(RetailTables(spark, folder).sales, "family", "rows")


def family_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of distinct families and stores in the history."""
    return distinct_count(RetailTables(spark, folder).sales, {"families": "family", "stores": "store_nbr"})


def stores_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with sales per city of the store dimension (stores missing there are left out)."""
    t = RetailTables(spark, folder)
    stores = t.sales.select("store_nbr").distinct()
    located = lookup_join(stores, t.stores.select("store_nbr", "city"), ["store_nbr"], "inner")
    return located.groupBy("city").agg(F.count_distinct("store_nbr").alias("stores"))


# ---------------------------------------------------------------- grouped means

def _mean_by(weighted: DataFrame, *cols) -> DataFrame:
    return weighted.groupBy(*cols).agg(R.weighted_mean("sales").alias("mean_sales"), R.weighted_rows().alias("rows"))


def family_yearly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales per family and year."""
    return _mean_by(_weighted(spark, folder), "family", F.year("date").alias("year"))


def family_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales per family, year and month."""
    return _mean_by(_weighted(spark, folder), "family", F.year("date").alias("year"), F.month("date").alias("month"))


def iso_week_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales per ISO week number, pooled over the years."""
    return _mean_by(_weighted(spark, folder), F.weekofyear("date").alias("week"))


def weekday_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales per weekday, Monday (0) to Sunday (6); an absent weekday gives NULL."""
    means = _mean_by(_weighted(spark, folder), F.weekday("date").alias("day_of_week"))
    days = spark.createDataFrame([(i, name) for i, name in enumerate(WEEKDAY_NAMES)],
                                 "day_of_week int, day_name string")
    return days.join(F.broadcast(means), ["day_of_week"], "left").select(
        "day_of_week", "day_name", "mean_sales", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def store_attribute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales by store type, by city and by cluster, in one pass with grouping sets."""
    t = RetailTables(spark, folder)
    w = R.weighted_sales(t.sales, t.holidays)
    stores = t.stores.select("store_nbr", "type", "city", F.col("cluster").cast("string").alias("cluster"))
    df = lookup_join(w, stores, ["store_nbr"], "inner")
    agg = df.groupingSets([["type"], ["city"], ["cluster"]], "type", "city", "cluster").agg(
        R.weighted_mean("sales").alias("mean_sales"), R.weighted_rows().alias("rows"),
        F.grouping_id().alias("__g"))
    # grouping_id bits are (type, city, cluster); the one grouped-by column has a 0 bit.
    attribute = F.when(F.col("__g") == 3, "type").when(F.col("__g") == 5, "city").otherwise("cluster")
    value = F.when(F.col("__g") == 3, F.col("type")).when(F.col("__g") == 5, F.col("city")).otherwise(F.col("cluster"))
    return agg.select(attribute.alias("attribute"), value.alias("value"), "mean_sales", "rows")


def _store_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _weighted(spark, folder).groupBy("store_nbr").agg(
        R.weighted_total("onpromotion").cast("bigint").alias("total_promotions"),
        R.weighted_total("sales").cast("double").alias("total_sales"))


def promotion_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total promoted items and total sales per store."""
    return _store_totals(spark, folder)


def store_basket_size(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per receipt of every store and day, also of days that only the sales or only the receipts have."""
    t = RetailTables(spark, folder)
    day = ["date", "store_nbr"]
    # Copies of a sales row share its store and day, so one shuffle by these serves to drop them and to add up.
    once = t.sales.repartition(*day).groupBy(*day, "id").agg(F.first("sales").alias("sales"), F.first("onpromotion").alias("onpromotion"))
    sold = once.groupBy(*day).agg(F.sum("sales").alias("units"), F.sum("onpromotion").alias("promoted"))
    receipts = t.traffic.groupBy(*day).agg(F.first("transactions").alias("transactions"))
    both = align_full(sold, receipts, day)
    return both.withColumn("units_per_receipt", F.try_divide("units", "transactions"))


def _rank(df: DataFrame, measure: str) -> DataFrame:
    ranked = global_rank(df.select("store_nbr", measure), [F.col(measure).desc(), F.col("store_nbr").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "store_nbr", measure)


def store_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by total sales, highest first; ties by store number."""
    return _rank(_store_totals(spark, folder), "total_sales")


def store_promotion_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by total promoted items, highest first; ties by store number."""
    return _rank(_store_totals(spark, folder), "total_promotions")


# ---------------------------------------------------------------- monthly series

def monthly_series(spark: SparkSession, folder: str, keys=SERIES) -> DataFrame:
    """Monthly mean sales of each series over its whole month span (``keys=[]``: one national series)."""
    return R.monthly_mean(_weighted(spark, folder), list(keys))


def monthly_mean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean of daily sales per store and family, labelled with the month end."""
    return monthly_series(spark, folder).select(*SERIES, "month_end", "mean_sales", "rows")


def national_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of all daily sales rows per month: the single national series."""
    return monthly_series(spark, folder, []).select("month_end", "mean_sales")


def monthly_sales_seasonal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year difference of each series' monthly mean sales."""
    m = monthly_series(spark, folder).withColumnRenamed("mean_sales", "value")
    return series.seasonal_difference(m, SERIES, "month_end", "value", 12, "diff").select(
        *SERIES, "month_end", "value", "diff")


def national_seasonal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year difference of the national monthly mean sales."""
    m = monthly_series(spark, folder, []).withColumnRenamed("mean_sales", "value")
    return series.seasonal_difference(m, [], "month_end", "value", 12, "diff").select("month_end", "value", "diff")


def train_test_frame(monthly: DataFrame, keys, n_train: int = 38) -> DataFrame:
    """Drop each series' first month and NULL months, number the rest, split at ``n_train``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("month_end")
    kept = monthly.withColumn("__first", F.row_number().over(w) == 1).where(
        ~F.col("__first") & F.col("mean_sales").isNotNull())
    kept = kept.withColumnRenamed("mean_sales", "value").drop("__first")
    return series.time_split(kept, keys, "month_end", n_train)


def sales_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """First 38 usable months of each series for training, the rest for testing."""
    return train_test_frame(monthly_series(spark, folder), SERIES).select(
        *SERIES, "month_end", "value", "position", "split")


def _naive_rmse(monthly: DataFrame, keys) -> DataFrame:
    fc = series.naive_forecast(monthly, list(keys), "month_end", "mean_sales", "forecast")
    return series.rmse(fc, list(keys), "mean_sales", "forecast")


def naive_forecast_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample error of predicting each month by the previous one, per series."""
    return _naive_rmse(monthly_series(spark, folder), SERIES).select(*SERIES, "n", "rmse")


def national_naive_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample error of the naive forecast on the national monthly series."""
    return _naive_rmse(monthly_series(spark, folder, []).withColumn("__all", F.lit(1)), ["__all"]).select(
        "n", "rmse")


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Additive trend, seasonal and residual parts (period 12) of each series' monthly means."""
    m = monthly_series(spark, folder).withColumnRenamed("mean_sales", "value")
    return seasonal_decompose(m, SERIES, "month_end", "value", 12).select(
        *SERIES, "month_end", "value", "trend", "seasonal", "residual")


def national_seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Additive decomposition (period 12) of the national monthly series."""
    m = monthly_series(spark, folder, []).withColumnRenamed("mean_sales", "value")
    return seasonal_decompose(m, [], "month_end", "value", 12).select(
        "month_end", "value", "trend", "seasonal", "residual")


def holiday_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sales of each family on holidays that apply to the store, against ordinary days.

    National holidays apply everywhere, regional ones in their state and local ones in their
    city. Holidays are first matched with stores, which leaves one row per store and date, so
    that the sales are never multiplied.
    """
    t = RetailTables(spark, folder)
    kept = t.holidays.where(~F.coalesce("transferred", F.lit(False)) & ~F.col("type").eqNullSafe("Work Day"))
    national = kept.where("locale = 'National'").select("date").distinct().withColumn("__national", F.lit(True))
    places = t.stores.select("store_nbr", F.explode(F.array(
        F.struct(F.lit("Regional").alias("locale"), F.col("state").alias("locale_name")),
        F.struct(F.lit("Local").alias("locale"), F.col("city").alias("locale_name")))).alias("p")).select("store_nbr", "p.*")
    nearby = kept.join(places, ["locale", "locale_name"]).select("date", "store_nbr").distinct().withColumn("__nearby", F.lit(True))
    sales = t.sales.where(F.col("sales").isNotNull()).dropDuplicates(["id"])
    rows = sales.join(national, "date", "left").join(nearby, ["date", "store_nbr"], "left")
    on_holiday = F.coalesce("__national", "__nearby", F.lit(False))
    means = rows.groupBy("family").agg(
        F.count_if(on_holiday).alias("holiday_rows"), F.count_if(~on_holiday).alias("ordinary_rows"),
        F.avg(F.when(on_holiday, F.col("sales"))).alias("holiday_mean"),
        F.avg(F.when(~on_holiday, F.col("sales"))).alias("ordinary_mean"))
    return means.withColumn("lift", F.try_divide("holiday_mean", "ordinary_mean"))


def sales_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What one more promoted item, one more receipt and a dearer oil price do to each family's daily sales.

    Each effect holds the other two constant and compares a store with itself only. The oil
    price is the latest one known on the day; days without a price or a count of receipts are left out.
    """
    t = RetailTables(spark, folder)
    traffic = t.traffic.dropDuplicates(["date", "store_nbr"])
    prices = R.latest_price(traffic.select("date").distinct(), R.fill_oil(t.oil), "price")
    days = lookup_join(traffic, prices, ["date"]).where("price is not null").select("date", "store_nbr", F.col("transactions").alias("traffic"), F.col("price").alias("oil"))
    sales = t.sales.where("sales is not null and onpromotion is not null").dropDuplicates(["id"]).select(
        "date", "store_nbr", "family", "sales", F.col("onpromotion").alias("promotion"))
    rows = sales.join(days.where("traffic is not null"), ["date", "store_nbr"])
    return within_effects(rows, "family", "store_nbr", "sales", ["promotion", "traffic", "oil"])
