"""Intermediate tables of long jobs, kept in the shared folder so that lost executors cost only a re-read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.session import ensure_checkpoint_dir, work_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files under ``spark.checkpoint.dir`` (a local folder only where that is unset)."""
    ensure_checkpoint_dir(spark)
    return work_path(spark, name)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table, which cuts the lineage and fixes generated ids."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
