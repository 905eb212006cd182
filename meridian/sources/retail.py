"""Retail star schema: declared schemas and readers for the six retail tables.

Schemas are declared rather than inferred, so a scan never needs a pass over the
data to learn its types and a drifting file fails loudly instead of silently
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_SCHEMA = _schema(("id", LongType()), ("date", DateType()), ("store_nbr", LongType()), ("family", StringType()),
                       ("sales", DoubleType()), ("onpromotion", LongType()))
FUTURE_SCHEMA = _schema(("id", LongType()), ("date", DateType()), ("store_nbr", LongType()), ("family", StringType()),
                        ("onpromotion", LongType()))
STORES_SCHEMA = _schema(("store_nbr", LongType()), ("city", StringType()), ("state", StringType()),
                        ("type", StringType()), ("cluster", LongType()))
TRAFFIC_SCHEMA = _schema(("date", DateType()), ("store_nbr", LongType()), ("transactions", LongType()))
HOLIDAYS_SCHEMA = _schema(("date", DateType()), ("type", StringType()), ("locale", StringType()),
                          ("locale_name", StringType()), ("description", StringType()), ("transferred", BooleanType()))
OIL_SCHEMA = _schema(("date", DateType()), ("dcoilwtico", DoubleType()))

RETAIL_TABLES = {
    "store_sales_daily": SALES_SCHEMA,
    "store_sales_future": FUTURE_SCHEMA,
    "store_master": STORES_SCHEMA,
    "store_traffic": TRAFFIC_SCHEMA,
    "holiday_calendar": HOLIDAYS_SCHEMA,
    "oil_daily": OIL_SCHEMA,
}


def read_retail(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one retail table from ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RETAIL_TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RetailTables:
    """Lazy access to the retail tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, attr: str) -> DataFrame:
        names = {"sales": "store_sales_daily", "future": "store_sales_future", "stores": "store_master",
                 "traffic": "store_traffic", "holidays": "holiday_calendar", "oil": "oil_daily"}
        if attr not in names:
            raise AttributeError(attr)
        return read_retail(self.spark, self.folder, names[attr])
