"""Typed trip fields from 17-field comma-separated lines, and the validity rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.grid import CITY_GRID, Grid

# The 17 fields of a trip line, in order, with their types.
TRIP_FIELDS = [
    ("medallion", "string"), ("hack_license", "string"),
    ("pickup_datetime", "timestamp"), ("dropoff_datetime", "timestamp"),
    ("trip_time", "double"), ("trip_distance", "double"),
    ("pickup_longitude", "double"), ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"), ("dropoff_latitude", "double"),
    ("payment_type", "string"),
    ("fare_amount", "double"), ("surcharge", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("total_amount", "double"),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def finite(v: Column) -> Column:
    """``v`` where it is a finite number, else NULL."""
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_trips(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("partition", "offset"),
                with_field_count: bool = False) -> DataFrame:
    """Split each line once and take the n-th field as the n-th typed column.

    A missing field is NULL (``get`` does not fail past the end), extra fields are
    ignored, and text that does not parse is NULL rather than an error.
    """
    # Made by explode, fields and numbers are worked out once for each line: otherwise a filter on typed
    # columns is moved below them and splits and casts the line anew for every use of a field.
    staged = df.withColumn("__parts", F.explode(F.array(F.split(F.col(line), ",", -1))))
    doubles = [i for i, (_, dtype) in enumerate(TRIP_FIELDS) if dtype == "double"]
    numbers = F.array(*[F.get(F.col("__parts"), i).try_cast("double") for i in doubles])
    staged = staged.withColumn("__numbers", F.explode(F.array(numbers)))
    cols = []
    for i, (name, dtype) in enumerate(TRIP_FIELDS):
        raw = F.get(F.col("__parts"), i)
        if dtype == "double":
            cols.append(finite(F.get("__numbers", F.lit(doubles.index(i)))).alias(name))
        elif dtype == "timestamp":
            # The text carries no zone and means UTC: pin the zone instead of using the session's.
            cols.append(F.try_to_timestamp(F.concat(raw, F.lit("Z")), F.lit(TIME_FORMAT + "X")).alias(name))
        else:
            cols.append(raw.alias(name))
    extra = [F.size("__parts").alias("__fields"), F.get(F.col("__parts"), 3).alias("__dropoff_text")] \
        if with_field_count else []
    return staged.select(*[F.col(k) for k in keep], *cols, *extra)


def _inside(lon: str, lat: str, grid: Grid) -> Column:
    return ((F.col(lon) > grid.west) & (F.col(lon) < grid.east)
            & (F.col(lat) > grid.south) & (F.col(lat) < grid.north))


def valid_typed_trip(grid: Grid = CITY_GRID) -> Column:
    """Positive time, distance and total, a drop-off time, and both endpoints strictly
    inside the grid box (edges are outside), on already typed trip columns.

    NULL-safe: any missing term makes the trip invalid.
    """
    cond = (F.col("dropoff_datetime").isNotNull()
            & (F.col("trip_time") > 0) & (F.col("trip_distance") > 0) & (F.col("total_amount") > 0)
            & _inside("pickup_longitude", "pickup_latitude", grid)
            & _inside("dropoff_longitude", "dropoff_latitude", grid))
    return F.coalesce(cond, F.lit(False))


def valid_trip(grid: Grid = CITY_GRID) -> Column:
    """``valid_typed_trip`` plus all 17 fields present and a well-formed drop-off time text.

    Needs the columns of ``parse_trips(..., with_field_count=True)``.
    """
    shape = (F.col("__fields") >= len(TRIP_FIELDS)) & F.col("__dropoff_text").rlike(TIME_PATTERN)
    return F.coalesce(shape, F.lit(False)) & valid_typed_trip(grid)
