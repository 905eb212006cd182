"""Final counts per sliding window: late rows dropped, every window given out once, none lost at the end.

Rows belong to steps of arrival, such as hours. A step's watermark is the latest event time of
all earlier steps less a delay; a row counts in the windows that end after the watermark of its
step. Only these watermarks decide, not how the stream was cut into batches: a batch may hold
one step or thousands, and a backlog is worked off in a few large batches.

Each batch writes the windows that are closed by now and those still open to partitions of its
own, from which the next one goes on. A batch that is repeated after a failure writes the same
again, so that nothing is counted twice. What is carried on is one row for each open window and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.streaming.routes import WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE


class FinalCounts:
    """The tables of one stream's counts under ``path``; an instance is the callback of the stream's batches.

    Batches have the columns ``step``, ``time`` and ``key``; rows without a time or key don't count.
    """

    def __init__(self, path: str, step: str, time: str, key: str, delay: str = WATERMARK_DELAY,
                 size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE):
        self.path, self.step, self.time, self.key = path, step, time, key
        self.delay, self.size, self.slide = F.expr(f"interval {delay}"), size, slide

    def __call__(self, batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        seen = batch.where(F.col(self.time).isNotNull() & F.col(self.key).isNotNull())
        window = F.window(self.time, self.size, self.slide)
        # Counted before anything is joined: one row for each step, window and key.
        counts = seen.groupBy(self.step, window.alias("w"), self.key).agg(F.count("*").alias("count"), F.max(self.time).alias("latest"))
        folder = f"{self.path}/steps/batch={number}"
        counts.select(self.step, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), self.key, "count", "latest").write.mode("overwrite").parquet(folder)
        counts = spark.read.parquet(folder)

        before = self._latest(spark, number - 1)
        # One row a step, so few however many rows there are that one task can put them in order.
        steps = counts.groupBy(self.step).agg(F.max("latest").alias("latest"))
        earlier = F.max("latest").over(Window.orderBy(self.step).rowsBetween(Window.unboundedPreceding, -1))
        marks = steps.select(self.step, (F.greatest(earlier, F.lit(before).cast("timestamp")) - self.delay).alias("mark"))
        punctual = counts.join(marks, self.step).where("mark is null or window_end > mark")

        steps.agg(F.greatest(F.max("latest"), F.lit(before).cast("timestamp")).alias("latest")).write.mode("overwrite").parquet(f"{self.path}/latest/batch={number}")
        latest = self._latest(spark, number)
        columns = ["window_start", "window_end", self.key, "count"]
        both = punctual.select(columns)
        if number:
            both = both.unionByName(self._windows(spark, number - 1).where("not closed").select(columns))
        totals = both.groupBy("window_start", "window_end", self.key).agg(F.sum("count").alias("count"))
        closed = F.coalesce(F.col("window_end") <= F.lit(latest).cast("timestamp") - self.delay, F.lit(False))
        totals.withColumn("closed", closed).write.mode("overwrite").parquet(f"{self.path}/windows/batch={number}")

    def _latest(self, spark: SparkSession, number: int):
        """The latest event time up to a batch."""
        return spark.read.parquet(f"{self.path}/latest/batch={number}").first()["latest"] if number >= 0 else None

    def _schema(self) -> StructType:
        return StructType.fromDDL(f"window_start timestamp, window_end timestamp, `{self.key}` string, count bigint, closed boolean")

    def _windows(self, spark: SparkSession, number: int | None = None) -> DataFrame:
        if number is not None:
            return spark.read.schema(self._schema()).parquet(f"{self.path}/windows/batch={number}")
        return spark.read.schema(self._schema().add("batch", "integer")).parquet(f"{self.path}/windows")

    def closed(self, spark: SparkSession) -> DataFrame:
        """The windows given out so far, each once."""
        return self._windows(spark).where("closed").drop("closed", "batch")

    def finished(self, spark: SparkSession) -> DataFrame:
        """All windows after the end of the input: those given out, and those that were open then."""
        windows = self._windows(spark)
        last = windows.agg(F.max("batch")).first()[0]
        return windows.where(F.col("closed") | (F.col("batch") == last)).drop("closed", "batch")
