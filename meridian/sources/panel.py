"""Wide cumulative panels: one row per location, one column per day.

The panel is turned into long form once, right after the scan, so that every
later step works on ``(keys..., date, value)`` with a plan whose size does not
grow with the number of days.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql import functions as F

from meridian.sources.files import csv_scan

# Day columns of the Parquet panel are named dYYYY_MM_DD; the CSV export of the same
# data names them M/d/yy.
PARQUET_DAY_FORMAT = "d%Y_%m_%d"
CSV_DAY_FORMAT = "%m/%d/%y"

PANEL_ID_COLUMNS = ["province_state", "country_region", "lat", "lon"]


def day_columns(df: DataFrame, id_cols: list[str], fmt: str = PARQUET_DAY_FORMAT) -> list[tuple[str, dt.date]]:
    """Map every non-id column name to the date it encodes (schema only, no data is read)."""
    out = []
    for name in df.columns:
        if name in id_cols:
            continue
        out.append((name, _parse_day(name, fmt)))
    return out


def csv_panel(spark: SparkSession, path: str) -> DataFrame:
    """A panel from headed CSV files whose day columns are named M/d/yy, with the Parquet panel's column names.

    The first four columns are province, country, latitude and longitude. Only the header is
    read to learn the days; no pass over the data infers types.
    """
    header = spark.read.option("header", "true").csv(path).columns
    raw = csv_scan(spark, path, StructType([StructField(name, StringType()) for name in header]))
    days = [day.strftime(PARQUET_DAY_FORMAT) for _, day in day_columns(raw, header[:4], CSV_DAY_FORMAT)]
    return raw.toDF(*PANEL_ID_COLUMNS, *days).withColumns({c: F.col(c).cast("double") for c in ("lat", "lon")})


def _parse_day(name: str, fmt: str) -> dt.date:
    if fmt == CSV_DAY_FORMAT:
        # M/d/yy without zero padding: strptime accepts unpadded fields for %m and %d.
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", name)
        if not m:
            raise ValueError(f"not a day column: {name!r}")
        return dt.date(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)))
    return dt.datetime.strptime(name, fmt).date()


def pack_days(df: DataFrame, id_cols: list[str], fmt: str = PARQUET_DAY_FORMAT, value_type: str = "bigint",
              packed: str = "__days") -> tuple[DataFrame, list[dt.date]]:
    """Keep the id columns and pack every day column, in order, into one array column.

    Later steps (deduplication, joins, shuffles) then handle one array instead of
    hundreds of columns, which keeps both the plan and the generated code small.
    Returns the packed frame and the dates of the array positions.
    """
    days = day_columns(df, id_cols, fmt)
    values = F.array(*[F.col(f"`{name}`").cast(value_type) for name, _ in days])
    return df.select(*[F.col(c) for c in id_cols], values.alias(packed)), [d for _, d in days]


def explode_days(packed_df: DataFrame, id_cols: list[str], dates: list[dt.date], value_name: str = "cumulative",
                 date_name: str = "date", packed: str = "__days") -> DataFrame:
    """One row per id and array position, dated by the position; NULL values are kept.

    The date is the first day plus the position when the days are consecutive (the
    usual case), otherwise a lookup into a literal array of the dates.
    """
    exploded = packed_df.select(*[F.col(c) for c in id_cols], F.posexplode(F.col(packed)).alias("__pos", value_name))
    return exploded.select(*[F.col(c) for c in id_cols], _date_at("__pos", dates).alias(date_name), F.col(value_name))


def _date_at(position: str | Column, dates: list[dt.date]) -> Column:
    position = F.col(position) if isinstance(position, str) else position
    first = dates[0]
    if all((d - first).days == i for i, d in enumerate(dates)):
        return F.date_add(F.lit(first), position)
    return F.element_at(F.array(*[F.lit(d) for d in dates]), position + 1)


def first_date_reaching(threshold: int, dates: list[dt.date], packed: str = "__days") -> Column:
    """The first date on which a row's value is at least ``threshold``; NULL values are skipped."""
    position = F.array_position(F.transform(packed, lambda v: F.coalesce(v >= threshold, F.lit(False))), True)
    return F.when(position > 0, _date_at(position.cast("int") - 1, dates))


def explode_increases(packed_df: DataFrame, id_cols: list[str], dates: list[dt.date], packed: str = "__days") -> DataFrame:
    """``(ids..., date, increase)``: the next observed value less this one, for every observed day but the last.

    The differences are taken inside each row's array, so that nothing is sorted or shuffled.
    """
    seen = F.filter(F.transform(packed, lambda v, i: F.struct(i.alias("pos"), v.alias("value"))), lambda s: s["value"].isNotNull())
    staged = packed_df.select(*id_cols, seen.alias("__seen"))
    steps = F.expr("transform(slice(__seen, 2, size(__seen)), (s, i) -> struct(__seen[i].pos as __pos, s.value - __seen[i].value as increase))")
    return staged.select(*id_cols, F.inline(steps)).select(*id_cols, _date_at("__pos", dates).alias("date"), "increase")


def increase_slope(packed: str = "__days") -> tuple[Column, Column]:
    """The number n of a row's increases, and their least-squares slope against their position (NULL for n < 2).

    The increases are differences of successive observed values o(0) ... o(n), so that most of
    the sum over them cancels out and the slope is
    6 ((n - 1) (o(n) + o(0)) - 2 (o(1) + ... + o(n - 1))) / (n (n^2 - 1)), in whole numbers but for the division.
    """
    exact = "decimal(38,0)"
    seen = F.filter(packed, lambda v: v.isNotNull())
    n = F.greatest(F.size(seen) - 1, F.lit(0)).cast("bigint")
    ends = F.get(seen, F.lit(0)).cast(exact) + F.get(seen, F.size(seen) - 1)
    total = F.aggregate(seen, F.lit(0).cast(exact), lambda a, v: (a + v).cast(exact))
    count = F.greatest(n, F.lit(2)).cast("double")
    top = ((n - 1) * ends - 2 * (total - ends)).cast("double")
    return n, F.when(n >= 2, 6 * top / (count * (count * count - 1)))


def distinct_locations(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per location key; NULL keys compare equal, so repeated rows collapse.

    Repeated rows are exact copies, so any survivor is the row. This is the only
    shuffle over the wide rows, and it hash-partitions them by location, which the
    per-location windows downstream reuse.
    """
    keys = keys or ["province_state", "country_region"]
    return panel.dropDuplicates(keys)
