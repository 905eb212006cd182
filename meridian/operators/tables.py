"""Table-level operators: reshaping, null-safe joins, profiling, normalising and ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from meridian.session import work_path


def pivot_report(df: DataFrame, index: str, column: str, value: str, labels: Sequence | None = None) -> DataFrame:
    """Lay a long result out wide: one row per ``index``, one column per ``column`` label.

    Give ``labels`` to skip the extra job that finds the distinct labels.
    """
    grouped = df.groupBy(index)
    pivoted = grouped.pivot(column, list(labels)) if labels is not None else grouped.pivot(column)
    return pivoted.agg(F.first(F.col(value), ignorenulls=True)).orderBy(index)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def align_full(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer null-safe join on ``keys``, keeping unmatched rows from both sides."""
    joined = left.join(right, _null_safe_on(left, right, keys), "full_outer")
    others = [left[c] for c in left.columns if c not in keys] + [right[c] for c in right.columns if c not in keys]
    merged = [F.coalesce(left[k], right[k]).alias(k) for k in keys]
    return joined.select(*merged, *others)


def null_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Missing values per column (NULL, or NaN for floating columns), in one scan.

    Returns ``(table_name, column_name, missing, row_count)``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"__m{i}"))
    wide = df.agg(*aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), F.col(f"__m{i}").alias("missing"))
        for i, field in enumerate(df.schema.fields)
    ]))
    return wide.select(F.lit(table_name).cast("string").alias("table_name"), stack,
                       F.col("__rows").alias("row_count"))


def date_range(df: DataFrame, date: str = "date", table_name: str | None = None) -> DataFrame:
    """First and last date and the number of distinct dates."""
    return df.agg(
        F.min(date).alias("first_date"), F.max(date).alias("last_date"), F.count_distinct(date).alias("days")
    ).select(F.lit(table_name).cast("string").alias("table_name"), "first_date", "last_date", "days")


def distinct_values(df: DataFrame, column: str, count_out: str | None = "rows") -> DataFrame:
    """Distinct values of ``column``, with how many rows carry each."""
    if count_out:
        return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_out))
    return df.select(column).distinct()


def distinct_count(df: DataFrame, columns: Mapping[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Exact distinct counts (NULL not counted) of each ``{out: column}``, per ``keys``."""
    aggs = [F.count_distinct(F.col(c)).alias(out) for out, c in columns.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def minmax_by_group(df: DataFrame, keys: Sequence[str], value: str, out: str = "normalized") -> DataFrame:
    """(x - min) / (max - min) within each group; a constant group gives 0.

    The bounds come from a grouped aggregate joined back on the keys. When there are
    few groups (months, say) the bounds table is tiny and adaptive execution
    broadcasts it, so no group is ever gathered into a single task.
    """
    bounds = df.groupBy(*keys).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    joined = join_null_safe(df, bounds, keys)
    norm = F.when(F.col("__hi") == F.col("__lo"), F.lit(0.0)).otherwise(
        (F.col(value) - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))
    )
    return joined.select(*[F.col(c) for c in df.columns], norm.alias(out))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL matching NULL; the result carries the keys once.

    The right side's keys are renamed before the join, so the two sides may share
    lineage (a table joined with an aggregate of itself) without ambiguity.
    """
    keys = list(keys)
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order``, without bringing them to one task.

    The rows are dealt out by ranges of the order and sorted in each. A row's number is its
    place in its range plus the rows of the ranges before, of which there is one count each.
    The sorted rows are written once, so that both are taken from the same ranges.
    """
    spark, order = df.sparkSession, list(order)
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of this id name the range, the lower 33 count the rows in it.
    path = work_path(spark, "ranked")
    spread.withColumn("__id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("__range", F.shiftright("__id", 33))
    counts = rows.groupBy("__range").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("__range", before.alias("__before"))
    place = F.col("__id").bitwiseAND((1 << 33) - 1) + F.col("__before") + 1
    return rows.join(F.broadcast(starts), "__range").select(*df.columns, place.alias(out))
