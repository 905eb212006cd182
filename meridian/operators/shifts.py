"""Working shifts from trips that may overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def _joined(spans: DataFrame, keys: list[str], pause: float) -> DataFrame:
    """Put spans (begin, end, trips, revenue) of one key together unless ``pause`` seconds or more lie between them.

    The spans given are busy from begin to end; ``busy`` of the result counts the seconds that at least one of them covers.
    """
    earlier = Window.partitionBy(*keys).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.withColumn("before", F.max("end").over(earlier))
    spans = spans.withColumn("number", F.count_if(F.col("before").isNull() | (F.col("begin") - F.col("before") >= pause)).over(so_far))
    added = F.greatest(F.col("end") - F.greatest("begin", "before"), F.lit(0))
    return spans.groupBy(*keys, "number").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("trips").alias("trips"),
        F.sum(added).alias("busy"), F.sum("revenue").alias("revenue")).drop("number")


def shifts(trips: DataFrame, break_hours: float) -> DataFrame:
    """Shifts of each hack_license, parted by breaks of at least ``break_hours`` (more than 0).

    ``trips`` has value (rows that agree in it count once), hack_license, pickup_datetime, dropoff_datetime and
    total_amount. Trips of one day that touch or overlap are put together first. What is left for a
    driver's single ordered series is bounded by the calendar, even where one number stands for very many drivers.
    """
    if break_hours <= 0:
        raise ValueError("a break must be longer than 0 hours")
    spans = trips.select("value", "hack_license", F.unix_timestamp("pickup_datetime").alias("begin"),
                         F.unix_timestamp("dropoff_datetime").alias("end"), F.col("total_amount").alias("revenue"))
    spans = spans.withColumn("day", F.floor(F.col("begin") / DAY))
    # Equal records have equal days, so this one shuffle serves both the repeats and the days' series.
    spans = spans.repartition("hack_license", "day").dropDuplicates(["hack_license", "day", "value"]).withColumn("trips", F.lit(1))
    # Times are whole seconds: spans that touch have a pause of 0, others one of at least 1.
    busy = _joined(spans, ["hack_license", "day"], 1)
    found = _joined(busy, ["hack_license"], break_hours * 3600)
    return found.select("hack_license", F.timestamp_seconds("begin").alias("shift_start"), F.timestamp_seconds("end").alias("shift_end"),
                        "trips", F.col("busy").alias("busy_seconds"), "revenue")
