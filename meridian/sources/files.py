"""Batch file sources and sinks: Parquet tables, headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header row.

    With ``schema`` the types are declared (the production path: no inference pass);
    without it Spark infers them, which costs an extra scan of the input.
    """
    # Quotes within text are doubled. An empty field is NULL and "" an empty text: a mark that no
    # text consists of keeps the reader from taking both for NULL.
    reader = spark.read.options(header="true", mode="PERMISSIVE", escape='"', nullValue="\0null\0",
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV files with a header row and texts as they are; returns ``path``."""
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
    df.write.mode(mode).options(header="true", **exact).csv(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table; returns ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
