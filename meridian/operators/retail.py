"""Retail star-schema operators: dimension lookups, holiday fan-out and monthly series.

The sales fact is the only table that grows with the data; holidays, oil prices
and store attributes are small dimensions, broadcast after a size check. The
receipts table grows with stores and days, so it is joined without a hint.

Summaries that count a sales row once per holiday on its date do not materialise
that fan-out: the holiday table is reduced to one multiplicity per date, and the
row is weighted by it. Sums, means and counts are then exact and the fact table
is scanned once, without ever being multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import calendar_features
from meridian.operators import series
from meridian.operators.joins import lookup_join

WEIGHT = "weight"


# ---------------------------------------------------------------- lookups

def join_holidays(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join on date; several holiday rows on a date multiply the sales row."""
    h = holidays.withColumnRenamed("type", "holiday_type").select(
        "date", "holiday_type", "locale", "locale_name", "description", "transferred")
    return lookup_join(sales, h, ["date"])


def join_oil(sales: DataFrame, oil: DataFrame, price: str = "dcoilwtico") -> DataFrame:
    """Left lookup of the oil price on exactly the sales date (not as-of)."""
    return lookup_join(sales, oil.select("date", F.col(price).alias("dcoilwtico")), ["date"])


def join_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Left lookup of store attributes; store ``type`` becomes ``store_type``."""
    s = stores.select("store_nbr", "city", "state", F.col("type").alias("store_type"), "cluster")
    return lookup_join(sales, s, ["store_nbr"])


def join_transactions(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Left join of the receipts count on (date, store_nbr); this side grows, so no hint."""
    return sales.join(traffic.select("date", "store_nbr", "transactions"), ["date", "store_nbr"], "left")


ENRICHED_COLUMNS = ["id", "date", "store_nbr", "family", "sales", "onpromotion", "holiday_type", "locale",
                    "locale_name", "description", "transferred", "dcoilwtico", "city", "state", "store_type",
                    "cluster", "transactions", "year", "month", "week", "quarter", "day", "day_of_week", "day_name"]


def enrich_sales(sales: DataFrame, holidays: DataFrame, oil: DataFrame, stores: DataFrame,
                 traffic: DataFrame) -> DataFrame:
    """The denormalised daily fact: holidays, oil price, store attributes, receipts and calendar fields.

    Receipts are joined first, while the fact has one row per sale; the broadcast
    lookups follow, and the holiday fan-out comes last so that nothing upstream
    processes multiplied rows.
    """
    df = join_transactions(sales, traffic)
    df = join_stores(df, stores)
    df = join_oil(df, oil)
    df = join_holidays(df, holidays)
    return calendar_features(df, "date").select(*ENRICHED_COLUMNS)


def fill_oil(oil: DataFrame, value: str = "dcoilwtico", out: str = "price") -> DataFrame:
    """Oil price in date order: a NULL first price takes the second row's; gaps are interpolated.

    Interpolation is by row position, trailing NULLs take the last known price and
    leading ones stay NULL. The table holds one row per calendar day at most, so the
    single ordered series is bounded by the length of the calendar, not by the data.
    """
    first = series.backfill_first(oil, [], "date", value, "__first")
    return series.interpolate_linear(first, [], "date", "__first", out).drop("__first")


def latest_price(dates: DataFrame, prices: DataFrame, price: str) -> DataFrame:
    """``dates`` with the price at the latest date of ``prices`` that is not after each.

    Both sides have one row per date, so the single ordered series is bounded by the calendar.
    """
    known = prices.select("date", F.struct(price).alias("__known"))
    until_now = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    asked = dates.withColumn("__asked", F.lit(True)).join(known, "date", "full")
    latest = asked.withColumn("__latest", F.last("__known", ignorenulls=True).over(until_now))
    return latest.where("__asked").select("date", F.col(f"__latest.{price}").alias(price))


# ---------------------------------------------------------------- weighted fact

def holiday_weights(holidays: DataFrame) -> DataFrame:
    """Number of holiday rows per date (one row per date, bounded by the calendar)."""
    return holidays.groupBy("date").agg(F.count(F.lit(1)).alias(WEIGHT))


def weighted_sales(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Sales rows with ``weight`` = rows each would become when left-joined to the holidays."""
    return lookup_join(sales, holiday_weights(holidays), ["date"]).withColumn(WEIGHT, F.coalesce(F.col(WEIGHT), F.lit(1)).cast("bigint"))


def weighted_mean(value: str = "sales") -> Column:
    """Mean of non-NULL ``value`` over weighted rows; NULL when every value is NULL."""
    num = F.sum(F.col(value) * F.col(WEIGHT))
    den = F.sum(F.when(F.col(value).isNotNull(), F.col(WEIGHT)))
    return F.try_divide(num, den)


def weighted_rows() -> Column:
    return F.sum(F.col(WEIGHT)).cast("bigint")


def weighted_total(value: str) -> Column:
    """Sum of non-NULL ``value`` over weighted rows, 0 when there is none."""
    return F.coalesce(F.sum(F.col(value) * F.col(WEIGHT)), F.lit(0))


# ---------------------------------------------------------------- monthly series

def monthly_mean(weighted: DataFrame, keys: Sequence[str], value: str = "sales",
                 month_end: str = "month_end", out: str = "mean_sales") -> DataFrame:
    """Mean of ``value`` per series and calendar month, over every month of each series' span.

    A month inside a series' first-to-last span with no non-NULL value is NULL; the
    months come from ``sequence`` per series, joined to the monthly aggregate. The
    aggregate is combined map-side, so the daily fact shuffles only partial sums.
    """
    keys = list(keys)
    month = F.last_day(F.col("date"))
    agg = weighted.groupBy(*keys, month.alias(month_end)).agg(
        weighted_mean(value).alias(out), weighted_rows().alias("rows"))
    bounds = agg.groupBy(*keys).agg(F.min(month_end).alias("__lo"), F.max(month_end).alias("__hi"))
    span = bounds.select(*keys, F.explode(F.sequence(
        F.trunc("__lo", "month"), F.trunc("__hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("__m"))
    span = span.select(*keys, F.last_day("__m").alias(month_end))
    filled = span.join(agg, [*keys, month_end], "left")
    return filled.select(*keys, month_end, out, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
