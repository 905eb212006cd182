"""Calendar fields derived from a date column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def calendar_features(df: DataFrame, date: str = "date", iso_week: bool = True, quarter: bool = True) -> DataFrame:
    """Add year, month, ISO week, quarter, day of month, weekday (Monday = 0) and day name.

    ``weekofyear`` is the ISO-8601 week (weeks start Monday; week 1 holds the first
    Thursday), so 2017-01-01 falls in week 52. ``weekday`` counts from Monday = 0.
    """
    d = F.col(date)
    cols = {"year": F.year(d), "month": F.month(d)}
    if iso_week:
        cols["week"] = F.weekofyear(d)
    if quarter:
        cols["quarter"] = F.quarter(d)
    cols["day"] = F.dayofmonth(d)
    cols["day_of_week"] = F.weekday(d)
    cols["day_name"] = F.date_format(d, "EEEE")
    return df.withColumns(cols)
