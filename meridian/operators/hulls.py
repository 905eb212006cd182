"""Convex hulls of point groups.

Each partition first reduces its points to the hull vertices of each group it
holds (``mapInPandas``); only those vertices are shuffled, and one task per group
merges them (``applyInPandas``). A hull is never larger than its input, so the
merge step sees a small fraction of the points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hull_vertices(xs: np.ndarray, ys: np.ndarray) -> list[tuple[float, float]]:
    """Monotone-chain hull corners; collinear and repeated points are dropped.

    One distinct point gives itself; collinear points give their two end points.
    """
    pts = sorted(set(zip(xs.tolist(), ys.tolist())))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list = []
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    if not hull:
        return [pts[0], pts[-1]]
    return hull


def convex_hull_by_group(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Hull vertices ``(keys..., x, y)`` of every group's points; one row per vertex."""
    keys = list(keys)
    pts = df.select(*keys, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)).where(
        F.col(x).isNotNull() & F.col(y).isNotNull()
    )
    schema = pts.schema

    def reduce(frames):
        for frame in frames:
            if frame.empty:
                continue
            parts = []
            for group_key, g in frame.groupby(keys, dropna=False, sort=False):
                verts = hull_vertices(g[x].to_numpy(), g[y].to_numpy())
                part = pd.DataFrame(verts, columns=[x, y])
                values = group_key if isinstance(group_key, tuple) else (group_key,)
                for k, v in zip(keys, values):
                    part[k] = v
                parts.append(part[keys + [x, y]])
            if parts:
                yield pd.concat(parts, ignore_index=True)

    def merge(g: pd.DataFrame) -> pd.DataFrame:
        verts = hull_vertices(g[x].to_numpy(), g[y].to_numpy())
        out = pd.DataFrame(verts, columns=[x, y])
        for k in keys:
            out[k] = g[k].iloc[0]
        return out[keys + [x, y]]

    partial = pts.mapInPandas(reduce, schema)
    return partial.groupBy(*keys).applyInPandas(merge, schema)
