"""One-dimensional k-means run for many groups at once.

The members of a centroid are neighbours in sorted order. A group's distinct values are
therefore sorted once, with running counts and sums; a round then looks up where one
centroid's members end and the next one's begin, and takes their sum as a difference of two
running sums. All rounds of all groups run within one job.

A group is held as one row for this, so the number of distinct values in a group is bounded
(``MOST_VALUES``). Where a group has more, all groups iterate by distributed rounds instead,
each of which joins the points with their group's centroids and sums the members up. Both
ways give the same result.

Sums are taken exactly, so assignments and the stopping test do not depend on how rows are
split across partitions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.tables import join_null_safe

_EXACT = "decimal(38,18)"
_UNIT = 10**18

# Distinct values that one group may have to be clustered as one row: 16 bytes each there.
MOST_VALUES = 1_000_000


def quantile_seeds(points: DataFrame, keys: Sequence[str], x: str, k: int) -> DataFrame:
    """Seed centroid i at rank floor(i (d - 1) / (k - 1)) of the d sorted distinct values."""
    distinct = points.select(*keys, F.col(x)).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(x))
    ranked = distinct.withColumn("__rank", F.row_number().over(w) - 1).withColumn(
        "__d", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )
    seeds = ranked.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("idx"), "__rank", "__d", F.col(x))
    if k == 1:
        target = F.lit(0)
    else:
        target = F.floor(F.col("idx") * (F.col("__d") - 1) / F.lit(k - 1))
    return seeds.where(F.col("__rank") == target).select(*keys, F.col("idx").cast("int"), F.col(x).alias("centroid"))


def kmeans_1d(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    seeds: DataFrame,
    pseudo_count: int = 0,
    max_iter: int = 20,
    stop: str = "centroids",
    most_values: int | None = None,
) -> DataFrame:
    """Cluster ``x`` separately within each group of ``keys``.

    ``seeds`` holds ``(keys..., idx, centroid)``. Each point joins its nearest centroid,
    ties to the lower index; centroids with equal values share their members. A
    centroid becomes (member sum) / (member count + pseudo_count); with the default
    0 an empty centroid stays where it is. ``stop="centroids"`` ends a group when its
    centroids no longer change; ``stop="mean"`` when the mean of its centroids
    repeats. Either way a group stops after ``max_iter`` updates.

    Returns the points with ``centroid`` (their final centroid) and ``cluster``, the
    dense rank from 0 of that centroid within the group, ascending.
    """
    keys = list(keys)
    values = points.groupBy(*keys, F.col(x).cast("double").alias("x")).agg(F.count("*").alias("n")).where("x is not null")
    if most_values is None:
        most_values = values.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    run = _by_running_sums if most_values <= MOST_VALUES else _by_rounds
    cents = run(points.withColumn("__x", F.col(x).cast("double")), values, keys, seeds, pseudo_count, max_iter, stop)
    final = _assign(points.withColumn("__x", F.col(x).cast("double")), cents, keys)
    return final.select(*[F.col(c) for c in points.columns], "cluster", F.col("__cv").alias("centroid"))


def final_centroids(values: Sequence[float], counts: Sequence[int], seeds: Sequence[float],
                    pseudo_count: int, max_iter: int, stop: str) -> list[float]:
    """The centroids after the last round, for ascending distinct ``values`` that occur ``counts`` times."""
    exact = [_exact(v) for v in values]
    sums = [0, *accumulate(e * n for e, n in zip(exact, counts))]
    numbers = [0, *accumulate(counts)]
    cents, mean = list(seeds), None
    for _ in range(max_iter):
        ends, members = _ends(values, cents), {}
        for c, (a, b) in ends.items():
            if a < b:
                members[c] = (sums[b] - sums[a]) / _UNIT / (numbers[b] - numbers[a] + pseudo_count)
        new = [members.get(c, 0.0 if pseudo_count else c) for c in cents]
        now = sum(map(_exact, new))
        finished = now == mean if stop == "mean" else new == cents
        cents, mean = new, now
        if finished:
            break
    return cents


def _exact(value: float) -> int:
    return int((Decimal(repr(float(value))) * _UNIT).to_integral_value(ROUND_HALF_UP))


def _ends(values: Sequence[float], cents: Sequence[float]) -> dict[float, tuple[int, int]]:
    """For each different centroid, where its members begin and end; a tie goes to the centroid that comes first."""
    order = sorted(set(cents))
    ends = [0]
    for low, high in zip(order, order[1:]):
        tied = cents.index(high) < cents.index(low)
        ends.append(bisect_left(values, True, lo=ends[-1], key=lambda v: abs(v - high) < abs(v - low) or tied and abs(v - high) == abs(v - low)))
    return dict(zip(order, zip(ends, [*ends[1:], len(values)])))


def _by_running_sums(points: DataFrame, values: DataFrame, keys: list[str], seeds: DataFrame,
                     pseudo_count: int, max_iter: int, stop: str) -> DataFrame:
    """Final centroids (keys..., idx, centroid, cluster), found for each group from one row."""

    @F.pandas_udf("array<struct<idx: int, centroid: double, cluster: int>>")
    def cluster(values: pd.Series, counts: pd.Series, seeds: pd.Series) -> pd.Series:
        out = []
        for v, n, s in zip(values, counts, seeds):
            v = v.tolist()
            cents = final_centroids(v, n.tolist(), s.tolist(), pseudo_count, max_iter, stop)
            used = sorted(c for c, (a, b) in _ends(v, cents).items() if a < b)
            out.append([{"idx": i, "centroid": c, "cluster": used.index(c) if c in used else None} for i, c in enumerate(cents)])
        return pd.Series(out)

    rows = values.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("x", "n"))).alias("v"))
    starts = seeds.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"), F.col("centroid").cast("double").alias("centroid")))).alias("s"))
    both = join_null_safe(rows, starts, keys)
    return both.select(*keys, F.inline(cluster("v.x", "v.n", "s.centroid")))


def _by_rounds(points: DataFrame, values: DataFrame, keys: list[str], seeds: DataFrame,
               pseudo_count: int, max_iter: int, stop: str) -> DataFrame:
    """Final centroids (keys..., idx, centroid, cluster) by distributed rounds over the distinct values.

    Only the centroid table (k rows per group) changes between rounds; its lineage is cut with a
    reliable checkpoint each round, so a lost executor recomputes at most one round.
    """
    pts = values.withColumnRenamed("x", "__x").checkpoint(eager=True)
    cents = seeds.select(*keys, F.col("idx").cast("int"), F.col("centroid").cast("double")).withColumn(
        "__done", F.lit(False)
    ).withColumn("__prev_mean", F.lit(None).cast(_EXACT))
    cents = cents.checkpoint(eager=True)

    for round_no in range(1, max_iter + 1):
        assigned = _assign(pts, cents.withColumn("cluster", F.lit(None).cast("int")), keys)
        members = assigned.groupBy(*keys, F.col("__cv")).agg(
            F.sum((F.col("__x").cast(_EXACT) * F.col("n")).cast(_EXACT)).alias("__sum"), F.sum("n").alias("__n")
        )
        members = members.withColumnsRenamed({k: f"__m_{k}" for k in keys})
        on = F.lit(True)
        for k in keys:
            on = on & cents[k].eqNullSafe(members[f"__m_{k}"])
        joined = cents.join(members, on & (cents["centroid"] == members["__cv"]), "left")
        new_c = F.when(
            F.col("__n").isNotNull(), F.col("__sum").cast("double") / (F.col("__n") + F.lit(pseudo_count))
        )
        if pseudo_count > 0:
            new_c = F.coalesce(new_c, F.lit(0.0))
        else:
            new_c = F.coalesce(new_c, cents["centroid"])
        updated = joined.select(
            *[cents[k] for k in keys], cents["idx"], cents["centroid"].alias("__old"),
            F.when(cents["__done"], cents["centroid"]).otherwise(new_c).alias("centroid"),
            cents["__done"], cents["__prev_mean"],
        )
        gw = Window.partitionBy(*keys)
        mean_now = F.avg(F.col("centroid").cast(_EXACT)).over(gw)
        changed = F.max(F.when(F.col("centroid") != F.col("__old"), 1).otherwise(0)).over(gw)
        if stop == "mean":
            finished = F.col("__prev_mean").isNotNull() & (mean_now == F.col("__prev_mean"))
        else:
            finished = changed == 0
        cents = updated.select(
            *keys, "idx", "centroid",
            (F.col("__done") | finished | F.lit(round_no >= max_iter)).alias("__done"),
            F.when(F.col("__done"), F.col("__prev_mean")).otherwise(mean_now.cast(_EXACT)).alias("__prev_mean"),
        ).checkpoint(eager=True)
        if cents.where(~F.col("__done")).limit(1).count() == 0:
            break

    used = _assign(pts, cents.withColumn("cluster", F.lit(None).cast("int")), keys).select(*keys, "__cv").distinct()
    labels = used.withColumn("cluster", (F.dense_rank().over(Window.partitionBy(*keys).orderBy("__cv")) - 1).cast("int"))
    return join_null_safe(cents.withColumnRenamed("centroid", "__cv"), labels, [*keys, "__cv"], "left").select(*keys, "idx", F.col("__cv").alias("centroid"), "cluster")


def _assign(pts: DataFrame, cents: DataFrame, keys: list[str]) -> DataFrame:
    """Attach to every point the value and cluster of its nearest centroid (ties to the lower index)."""
    arrays = cents.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("idx", "centroid", "cluster"))).alias("__cents")
    )
    joined = join_null_safe(pts, arrays, keys)
    nearest = F.array_min(
        F.transform(
            F.col("__cents"),
            lambda c: F.struct(F.abs(F.col("__x") - c["centroid"]).alias("d"), c["idx"].alias("i"), c["centroid"].alias("v"), c["cluster"].alias("l")),
        )
    )
    return joined.select(*[F.col(c) for c in pts.columns], nearest["v"].alias("__cv"), nearest["l"].alias("cluster"))
