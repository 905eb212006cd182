"""A lasting archive of trips by drop-off day, in which every trip is held once.

A trip is known by the bytes of its record. It keeps the places (broker partition and offset)
of all its deliveries as a set, so that it doesn't matter how often or in which order its
records are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.trips import parse_trips, valid_trip
from meridian.streaming.merged import MergedTable

FIELDS = ["medallion", "hack_license", "dropoff_datetime", "total_amount"]
TRIPS_SCHEMA = ("value binary, medallion string, hack_license string, dropoff_datetime timestamp, total_amount double, "
                "places array<struct<partition: int, offset: bigint>>")


def _once(trips: DataFrame) -> DataFrame:
    places = F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")
    return trips.groupBy("day", "value").agg(*[F.first(c).alias(c) for c in FIELDS], places)


def _parsed(records: DataFrame) -> DataFrame:
    """The place and line of every record, and what its trip needs besides. A record without a valid trip has no day."""
    lines = records.withColumn("line", F.coalesce(F.col("value").cast("string"), F.lit("")))
    trips = parse_trips(lines, keep=("partition", "offset", "value"), with_field_count=True)
    day = F.when(valid_trip(), F.to_date("dropoff_datetime")).alias("day")
    return trips.select("partition", "offset", "value", "dropoff_datetime", "total_amount", day)


def _deliveries(parsed: DataFrame) -> DataFrame:
    # The line begins with both texts, so they aren't kept beside it.
    texts = F.split(F.col("value").cast("string"), ",", 3)
    return parsed.where("day is not null").withColumns({
        "medallion": F.get(texts, F.lit(0)), "hack_license": F.get(texts, F.lit(1)), "places": F.array(F.struct("partition", "offset"))})


class TripArchive:
    def __init__(self, path: str):
        self.path, self.table = path, MergedTable(path, TRIPS_SCHEMA, _once)

    def trips(self, spark: SparkSession) -> DataFrame:
        """All trips, each with its lowest offset and the number of its deliveries."""
        return self.table.current(spark).select(
            "day", *FIELDS, F.array_min("places.offset").alias("first_offset"), F.size("places").cast("bigint").alias("deliveries"))

    def progress(self, spark: SparkSession) -> DataFrame:
        """The next offset of every broker partition after each batch that was archived."""
        return self.table.progress(spark)

    def writer(self, stream: str) -> Callable[[DataFrame, int], None]:
        """The callback of a stream's batches of broker records; ``stream`` tells several streams apart."""
        write = self.table.writer(stream, _deliveries)
        # The table uses a batch several times and keeps it for that: parsed, so that no line is parsed again.
        return lambda records, number: write(_parsed(records), number)
