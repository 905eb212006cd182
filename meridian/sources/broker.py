"""Message-broker records (Kafka's column layout) as batch tables or streams.

A broker record carries ``key``, ``value`` (bytes), ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestampType``. The same decoding and parsing
apply whether the records come from a live Kafka topic (``kafka_source``), from a
landed copy of the topic read as a stream (``feed_stream``), or from a batch
table (``feed_table``).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

FEED_SCHEMA = StructType([
    StructField("offset", LongType(), True),
    StructField("partition", IntegerType(), True),
    StructField("topic", StringType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
])


def feed_path(folder: str, name: str = "trip_feed") -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def feed_table(spark: SparkSession, folder: str, name: str = "trip_feed") -> DataFrame:
    """The landed broker records as a batch table."""
    return spark.read.schema(FEED_SCHEMA).parquet(feed_path(folder, name))


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed broker records at ``path`` as a stream (new files become new micro-batches).

    ``path`` is a folder of Parquet files, or one Parquet file: then its folder is
    watched with a file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _split_file(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name) when ``path`` is a single file, else (path, None)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def kafka_source(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: Mapping[int, int] | str = "earliest") -> DataFrame:
    """Subscribe to ``topic`` on a Kafka cluster from per-partition starting offsets.

    ``starting_offsets`` is "earliest", "latest" or ``{partition: offset}``; with a
    mapping only the listed partitions are assigned, as Kafka's ``assign`` does.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if isinstance(starting_offsets, str):
        reader = reader.option("subscribe", topic).option("startingOffsets", starting_offsets)
    else:
        parts = {topic: {str(p): int(o) for p, o in starting_offsets.items()}}
        reader = reader.option("assign", json.dumps({topic: sorted(int(p) for p in starting_offsets)}))
        reader = reader.option("startingOffsets", json.dumps(parts))
    return reader.load()


def subscribe(records: DataFrame, topic: str, starting_offsets: Mapping[int, int] | str = "earliest") -> DataFrame:
    """Records of ``topic`` from the given starting offsets, for landed broker records.

    "earliest" keeps every record of the topic; a ``{partition: offset}`` mapping
    keeps only those partitions, from the given offset on. The predicate is a plain
    filter, so on a Parquet copy of the topic it is pushed into the scan.
    """
    cond = F.col("topic") == F.lit(topic)
    if isinstance(starting_offsets, Mapping):
        per_part = None
        for p, o in starting_offsets.items():
            c = (F.col("partition") == F.lit(int(p))) & (F.col("offset") >= F.lit(int(o)))
            per_part = c if per_part is None else per_part | c
        cond = cond & per_part
    elif starting_offsets != "earliest":
        raise ValueError("landed records support 'earliest' or a {partition: offset} mapping")
    return records.where(cond)


def decode(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; an empty value gives an empty line."""
    return records.select(
        "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("line"),
    )
