"""Operators on long time series ``(keys..., order, value)``.

Every window is partitioned by the series keys, so each series is handled by one
task and no step ever gathers the whole table. Aggregations are built-in, so
Spark combines them map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def series_window(keys: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*_cols(keys)).orderBy(F.col(order))


def series_position(df: DataFrame, keys: Sequence[str], order: str, out: str = "position", start: int = 0) -> DataFrame:
    """Number the rows of each series in order, from ``start``."""
    return df.withColumn(out, F.row_number().over(series_window(keys, order)) - 1 + start)


def sum_panel(df: DataFrame, keys: Sequence[str], date: str, value: str,
              out: str | None = None, count_out: str | None = None) -> DataFrame:
    """Sum the non-NULL values of all rows sharing ``keys`` and ``date``.

    The sum is NULL when every value is NULL; ``count_out`` counts non-NULL values.
    """
    aggs = [F.sum(value).alias(out or value)]
    if count_out:
        aggs.append(F.count(value).alias(count_out))
    return df.groupBy(*_cols(keys), F.col(date)).agg(*aggs)


def month_end_snapshot(df: DataFrame, keys: Sequence[str], date: str, value: str,
                       month: str = "month", last_date: str = "last_date", out: str | None = None) -> DataFrame:
    """Value on the last observed (non-NULL) day of each month, with that day.

    Months without any observation give no row; a partial last month is kept.
    ``month`` is the first day of the month.
    """
    observed = df.where(F.col(value).isNotNull())
    return observed.groupBy(*_cols(keys), F.trunc(F.col(date), "month").alias(month)).agg(
        F.max_by(F.col(value), F.col(date)).alias(out or value),
        F.max(F.col(date)).alias(last_date),
    )


def step_increase(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str = "increase") -> DataFrame:
    """Value minus the previous row's value in each series; the first row keeps its value."""
    w = series_window(keys, order)
    return df.withColumn(out, F.col(value) - F.lag(F.col(value), 1, 0).over(w))


def trend_slope(df: DataFrame, keys: Sequence[str], order: str, value: str,
                out: str = "slope", count_out: str = "n") -> DataFrame:
    """Least-squares slope, with intercept, of value against position 0..n-1 per series.

    Fewer than two points gives NULL. Positions come from one keyed window, the slope
    from the built-in ``regr_slope`` aggregate.
    """
    positioned = series_position(df.where(F.col(value).isNotNull()), keys, order, "__pos")
    return positioned.groupBy(*_cols(keys)).agg(
        F.count(F.col(value)).alias(count_out),
        F.regr_slope(F.col(value).cast("double"), F.col("__pos").cast("double")).alias("__slope"),
    ).withColumn(out, F.when(F.col(count_out) >= 2, F.col("__slope"))).drop("__slope")


def weekly_stats(df: DataFrame, keys: Sequence[str], date: str, value: str, origin, days: int = 7,
                 week: str = "week", count_out: str | None = None) -> DataFrame:
    """Mean, population standard deviation, max and min per ``days``-long chunk.

    Chunk ``week`` = floor((date - origin) / days) + 1, so chunks start at ``origin``
    and a short last chunk is kept.
    """
    chunk = (F.floor(F.datediff(F.col(date), F.lit(origin)) / days) + 1).cast("int")
    aggs = []
    if count_out:
        aggs.append(F.count(F.col(value)).alias(count_out))
    aggs += [
        F.avg(F.col(value)).alias("mean"),
        F.stddev_pop(F.col(value)).alias("std"),
        F.max(F.col(value)).alias("max"),
        F.min(F.col(value)).alias("min"),
    ]
    return df.where(F.col(value).isNotNull()).groupBy(*_cols(keys), chunk.alias(week)).agg(*aggs)


def minmax_normalize(df: DataFrame, keys: Sequence[str], value: str, out: str = "normalized") -> DataFrame:
    """(x - min) / (max - min) within each group; a constant group gives 0."""
    w = Window.partitionBy(*_cols(keys))
    lo, hi = F.min(F.col(value)).over(w), F.max(F.col(value)).over(w)
    return df.withColumn(out, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(value) - lo) / (hi - lo)))


def top_k(df: DataFrame, score: Column, tie_keys: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``score`` (NULL scores never chosen), ranked from 1.

    The limit runs as a distributed top-k (each partition keeps k rows), so only k
    rows per partition move; the final numbering runs over those k rows alone.
    """
    ordering = [score.desc(), *tie_keys]
    top = df.where(score.isNotNull()).orderBy(*ordering).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def seasonal_difference(df: DataFrame, keys: Sequence[str], order: str, value: str, lag: int = 12,
                        out: str = "diff") -> DataFrame:
    """y(t) - y(t - lag) by row position; NULL for the first ``lag`` rows."""
    return df.withColumn(out, F.col(value) - F.lag(F.col(value), lag).over(series_window(keys, order)))


def naive_forecast(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str = "forecast") -> DataFrame:
    """The previous row's value as the forecast."""
    return df.withColumn(out, F.lag(F.col(value)).over(series_window(keys, order)))


def time_split(df: DataFrame, keys: Sequence[str], order: str, n_train: int = 38,
               position: str = "position", split: str = "split") -> DataFrame:
    """Number rows from 1 in order; the first ``n_train`` are 'train', the rest 'test'."""
    pos = F.row_number().over(series_window(keys, order)).cast("int")
    return df.withColumn(position, pos).withColumn(
        split, F.when(F.col(position) <= n_train, F.lit("train")).otherwise(F.lit("test"))
    )


def backfill_first(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str | None = None) -> DataFrame:
    """A NULL first observation takes the second row's value; others are unchanged."""
    w = series_window(keys, order)
    out = out or value
    return df.withColumn(
        out,
        F.when((F.row_number().over(w) == 1) & F.col(value).isNull(), F.lead(F.col(value)).over(w)).otherwise(F.col(value)),
    )


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str | None = None) -> DataFrame:
    """Fill NULLs linearly by row position between known values.

    With known a at row p and b at row q, row r gets a + (b - a)(r - p)/(q - p).
    Trailing NULLs take the last known value; leading NULLs stay NULL. Both
    neighbours come from running frames (one ascending, one descending), so the
    cost is linear in the series length.
    """
    out = out or value
    asc = series_window(keys, order)
    pos = F.row_number().over(asc)
    staged = df.withColumn("__r", pos).withColumn(
        "__known_r", F.when(F.col(value).isNotNull(), F.col("__r"))
    )
    before = Window.partitionBy(*_cols(keys)).orderBy(F.col("__r")).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*_cols(keys)).orderBy(F.col("__r").desc()).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumns({
        "__p": F.last(F.col("__known_r"), ignorenulls=True).over(before),
        "__a": F.last(F.col(value), ignorenulls=True).over(before),
    }).withColumns({
        "__q": F.last(F.col("__known_r"), ignorenulls=True).over(after),
        "__b": F.last(F.col(value), ignorenulls=True).over(after),
    })
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("__p").isNull(), F.lit(None).cast("double"))
        .when(F.col("__q").isNull(), F.col("__a"))
        .otherwise(F.col("__a") + (F.col("__b") - F.col("__a")) * (F.col("__r") - F.col("__p")) / (F.col("__q") - F.col("__p")))
    )
    return staged.withColumn(out, filled).drop("__r", "__known_r", "__p", "__a", "__q", "__b")


def rmse(df: DataFrame, keys: Sequence[str], actual: str, predicted: str,
         out: str = "rmse", count_out: str = "n") -> DataFrame:
    """Root mean squared error over rows where both values are present, per group.

    Groups with no such pair still give a row, with n = 0 and NULL error.
    """
    both = F.col(actual).isNotNull() & F.col(predicted).isNotNull()
    sq = F.when(both, F.pow(F.col(actual) - F.col(predicted), 2))
    return df.groupBy(*_cols(keys)).agg(
        F.count(sq).alias(count_out),
        F.sqrt(F.avg(sq)).alias(out),
    )
