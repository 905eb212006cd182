"""Additive seasonal decomposition of many series at once, with keyed windows only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_decompose(df: DataFrame, keys: Sequence[str], order: str, value: str, period: int = 12) -> DataFrame:
    """Trend, seasonal and residual parts of every series of ``(keys..., order, value)``.

    trend is the centred moving average (weights 1/2, 1, ..., 1, 1/2 over period + 1
    points for an even period, equal weights for an odd one); its half-window of
    missing values at each end is extrapolated from a least-squares line through the
    ``period`` nearest computed trend values on that side. seasonal is the mean of
    value - trend per phase (position mod period), centred so the phases sum to 0.
    Series with a NULL value or fewer than two periods are left out.

    Every step is a window over the series keys, so a series is handled by one task
    and the table shuffles once.
    """
    keys = list(keys)
    half = period // 2
    whole = Window.partitionBy(*keys)
    ordered = whole.orderBy(order)
    staged = df.withColumns({
        "__n": F.count(F.lit(1)).over(whole),
        "__nulls": F.count_if(F.col(value).isNull()).over(whole),
    }).where((F.col("__nulls") == 0) & (F.col("__n") >= 2 * period))
    staged = staged.withColumn("__pos", (F.row_number().over(ordered) - 1).cast("int"))
    centred = ordered.rowsBetween(-half, half)
    if period % 2 == 0:
        ma = (F.sum(value).over(centred) - 0.5 * F.lag(value, half).over(ordered)
              - 0.5 * F.lead(value, half).over(ordered)) / period
    else:
        ma = F.avg(value).over(centred)
    inner = (F.col("__pos") >= half) & (F.col("__pos") <= F.col("__n") - 1 - half)
    staged = staged.withColumn("__ma", F.when(inner, ma))
    pos = F.col("__pos").cast("double")
    left = F.when(F.col("__pos") < half + period, F.col("__ma"))
    right = F.when(F.col("__pos") > F.col("__n") - 1 - half - period, F.col("__ma"))
    staged = staged.withColumns({
        "__ls": F.regr_slope(left, pos).over(whole), "__li": F.regr_intercept(left, pos).over(whole),
        "__rs": F.regr_slope(right, pos).over(whole), "__ri": F.regr_intercept(right, pos).over(whole),
    })
    trend = F.coalesce(
        F.col("__ma"),
        F.when(F.col("__pos") < half, F.col("__li") + F.col("__ls") * pos),
        F.col("__ri") + F.col("__rs") * pos,
    )
    staged = staged.withColumn("trend", trend).withColumn("__phase", F.col("__pos") % period)
    by_phase = Window.partitionBy(*keys, "__phase")
    staged = staged.withColumns({
        "__pm": F.avg(F.col(value) - F.col("trend")).over(by_phase),
        "__pc": F.count(F.lit(1)).over(by_phase),
    })
    # Sum of the phase means = sum over rows of (phase mean / rows in that phase).
    centre = F.sum(F.col("__pm") / F.col("__pc")).over(whole) / period
    staged = staged.withColumn("seasonal", F.col("__pm") - centre)
    staged = staged.withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal"))
    return staged.select(*keys, order, value, "trend", "seasonal", "residual")
