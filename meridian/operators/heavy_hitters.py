"""Heavy hitters: the keys holding at least a given share of all rows.

Exact counts of every key need a shuffle row per distinct key, which at scale can
be most of the data. Here each partition keeps a bounded Misra-Gries summary, the
summaries are merged (Agarwal et al. 2012: sum, then keep the k largest), and the
few surviving candidates are counted exactly in a second pass with a broadcast
semi-join. The candidate table has at most k rows by construction, so its
broadcast is bounded whatever the data size; the reported counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summaries(key: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for pdf in batches:
            vc = pdf[key].value_counts()
            total += int(len(pdf))
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            counts = _reduce(counts, k)
        out = pd.DataFrame({"key": [] if counts is None else counts.index.astype(str),
                            "count": [] if counts is None else counts.values.astype("int64")})
        out = pd.concat([out, pd.DataFrame({"key": [None], "count": [total]})], ignore_index=True)
        yield out
    return run


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most k counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, key: str, share: float, tolerance: float | None = None,
                  out_count: str = "est_count") -> DataFrame:
    """Keys with at least ``share`` of the rows, with their exact counts.

    Every key holding at least ``share`` * N rows is returned; no key below
    ``share - tolerance`` (default share/2) is. The summaries keep
    k = ceil(2 / tolerance) counters per partition, so a heavy key's merged
    estimate is at least its count minus N/(k+1) and it always survives.
    """
    tolerance = share / 2 if tolerance is None else tolerance
    k = int(math.ceil(2.0 / tolerance))
    rows = df.select(F.col(key).cast("string").alias(key)).where(F.col(key).isNotNull())
    summ = rows.mapInPandas(_summaries(key, k), "key string, count bigint")
    summ = summ.checkpoint()
    n = summ.where(F.col("key").isNull()).agg(F.sum("count")).first()[0] or 0
    merged = summ.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("count"))
    candidates = merged.orderBy(F.col("count").desc(), F.col("key")).limit(k).select(F.col("key").alias(key))
    exact = rows.join(F.broadcast(candidates), [key], "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias(out_count))
    threshold = (share - tolerance / 2) * n
    return exact.where(F.col(out_count) >= F.lit(threshold))
