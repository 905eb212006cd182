"""Matrix-product jobs over the coordinate tables ``left_matrix`` and ``right_matrix``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import matrix
from meridian.session import work_path
from meridian.sources.files import read_table, write_table


def _write(spark: SparkSession, df: DataFrame, name: str, path: str | None) -> DataFrame:
    return spark.read.parquet(write_table(df, path or work_path(spark, name)))


def matmul_broadcast(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """A x B with the (size-checked) right matrix broadcast, written as a coordinate table."""
    a, b = read_table(spark, folder, "left_matrix"), read_table(spark, folder, "right_matrix")
    return _write(spark, matrix.matmul_broadcast(a, b), "matmul_broadcast", path)


def matmul_blocked(spark: SparkSession, folder: str, block: int = 64, path: str | None = None) -> DataFrame:
    """A x B on square tiles (any block size), written as a coordinate table."""
    a, b = read_table(spark, folder, "left_matrix"), read_table(spark, folder, "right_matrix")
    return _write(spark, matrix.matmul_blocked(a, b, block), "matmul_blocked", path)


def matmul_generated(spark: SparkSession, folder: str, seed: int = 42, path: str | None = None) -> DataFrame:
    """Generate a half-sparse A and a dense B with the shapes of the given tables, and multiply.

    A has as many rows as ``left_matrix`` and as many columns as ``right_matrix`` has
    rows; B has ``right_matrix``'s shape. Values are integers 0..99 from seeded hashes.
    """
    left, right = read_table(spark, folder, "left_matrix"), read_table(spark, folder, "right_matrix")
    rows = left.agg(F.max("i")).first()[0] + 1
    inner, cols = right.agg(F.max("i") + 1, F.max("j") + 1).first()
    a = matrix.random_matrix(spark, int(rows), int(inner), 0.5, seed)
    b = matrix.random_matrix(spark, int(inner), int(cols), 1.0, seed + 1)
    return _write(spark, matrix.matmul_broadcast(a, b), "matmul_generated", path)
