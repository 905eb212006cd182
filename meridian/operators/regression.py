"""Least-squares effects of a few drivers within groups, from sums that combine before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this determinant of the drivers' correlations (1: unrelated), one of them follows from the others.
LEAST_DETERMINANT = 1e-12


def _determinant(m: list[list[Column]]) -> Column:
    """By expansion along the first row: meant for matrices of a handful of rows."""
    if len(m) == 1:
        return m[0][0]
    total = F.lit(0.0)
    for j, value in enumerate(m[0]):
        total = total + (-1) ** j * value * _determinant([row[:j] + row[j + 1:] for row in m[1:]])
    return total


def within_effects(df: DataFrame, group: str, unit: str, target: str, drivers: Sequence[str]) -> DataFrame:
    """The change of ``target`` with each driver while the others are held constant, per ``group``.

    Each unit (a store, say) is compared with its own mean only, so lasting differences between units
    don't count. Returns ``group``, n (its rows) and ``<driver>_effect`` for each driver; all effects are NULL where
    the rows don't determine them, as when a driver never varies within a unit. No value may be NULL.

    The rows are reduced to covariances per unit, which add up to those of the group.
    """
    names = [*drivers, target]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:] if a != target]
    units = df.groupBy(group, unit).agg(F.count("*").alias("n"), *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs])
    sums = units.groupBy(group).agg(F.sum("n").alias("n"), F.count("*").alias("units"),
                                    *[F.sum(F.col("n") * F.col(f"`{a}*{b}`")).alias(f"{a}*{b}") for a, b in pairs])
    # Drivers are measured in their own spread, which keeps the determinants' sizes comparable.
    spread = {d: F.sqrt(F.col(f"`{d}*{d}`")) for d in drivers}

    def together(a: str, b: str) -> Column:
        first, second = (a, b) if names.index(a) <= names.index(b) else (b, a)
        return F.try_divide(F.col(f"`{first}*{second}`"), spread[a] * (spread[b] if b != target else F.lit(1.0)))

    matrix = [[together(a, b) for b in drivers] for a in drivers]
    answer = [together(a, target) for a in drivers]
    sums = sums.withColumn("whole", _determinant(matrix))
    unique = (F.col("n") - F.col("units") >= len(drivers)) & (F.col("whole") > LEAST_DETERMINANT)
    effects = []
    for i, d in enumerate(drivers):
        replaced = [row[:i] + [answer[k]] + row[i + 1:] for k, row in enumerate(matrix)]
        effects.append(F.when(unique, _determinant(replaced) / F.col("whole") / spread[d]).alias(f"{d}_effect"))
    return sums.select(group, "n", *effects)
