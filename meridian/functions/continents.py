"""Continent labels by point-in-polygon lookup on fixed continent rings.

The rings are a coarse hand-drawn partition of the globe. Each label owns one or
more rings; a point belongs to a label when a ray from it crosses an odd number
of that label's edges (the even-odd rule, with half-open edges, which matters
because the Africa ring crosses itself). Labels are tried in priority order and
a point in none of them is Oceania. A missing coordinate, or the (0, 0)
placeholder, is ``Not applicable``.

The lookup compiles to one SQL CASE expression over arithmetic on constants, so
Spark evaluates it inside whole-stage code generation with no Python in the plan,
and the same text runs unchanged in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NOT_APPLICABLE = "Not applicable"
FALLBACK_LABEL = "Oceania"
LABEL_ORDER = ["America", "Europe", "Asia", "Africa", "Antarctica"]

# Continent rings as (label, used by default, vertices as (latitude, longitude)).
# Rings close implicitly. The three rings marked False (the Aleutians beyond 180°,
# Hawaii and far-east Siberia) can never match in the original lookup, which passed
# swapped coordinates for them; they are available with include_optional=True.
CONTINENT_RINGS: list[tuple[str, bool, list[tuple[float, float]]]] = [
    ("America", True, [(90, -168.75), (90, -10), (78.13, -10), (57.5, -37.5), (15, -30), (15, -75),
                       (1.25, -82.5), (1.25, -105), (51, -180), (60, -180), (60, -168.75)]),
    ("America", False, [(51, 166.6), (51, 180), (60, 180)]),
    ("America", False, [(22, -160), (18, -160), (19, -153), (23, -153)]),
    ("America", True, [(1.25, -105), (1.25, -82.5), (15, -75), (15, -30), (-60, -30), (-60, -105)]),
    ("Europe", True, [(90, -10), (90, 77.5), (42.5, 48.8), (42.5, 30), (40.79, 28.81), (41, 29),
                      (40.55, 27.31), (40.4, 26.75), (40.05, 26.36), (39.17, 25.19),
                      (35.687499, 13.911866), (35.46, 27.91), (33, 27.5), (38, 10), (35.42, -10),
                      (28.25, -13), (15, -30), (57.5, -37.5), (78.13, -10)]),
    ("Europe", True, [(36.304948, 14.150906), (35.741447, 14.090299), (35.710506, 14.811997),
                      (36.195053, 14.826364)]),
    ("Asia", True, [(90, 77.5), (42.5, 48.8), (42.5, 30), (40.79, 28.81), (41, 29), (40.55, 27.31),
                    (40.4, 26.75), (40.05, 26.36), (39.17, 25.19), (35.46, 27.91), (33, 27.5),
                    (31.74, 34.58), (29.54, 34.92), (27.78, 34.46), (11.3, 44.3), (12.5, 52),
                    (-60, 75), (-60, 110), (-31.88, 110), (-11.88, 110), (-10.27, 140), (33.13, 140),
                    (51, 166.6), (60, 180), (90, 180)]),
    ("Asia", False, [(90, -180), (90, -168.75), (60, -168.75), (60, -180)]),
    ("Africa", True, [(15, -30), (28.25, -13), (35.42, 13.911866), (35.687499, -10), (38, 10),
                      (33, 27.5), (31.74, 34.58), (29.54, 34.92), (27.78, 34.46), (11.3, 44.3),
                      (12.5, 52), (-60, 75), (-60, -30)]),
    ("Africa", True, [(32.035586, -6), (32.035586, -8.338103), (31.338941, -8.338103),
                      (31.338941, -6)]),
    ("Antarctica", True, [(-60, -180), (-60, 180), (-90, 180), (-90, -180)]),
]


def _num(x: float) -> str:
    """A double literal that both Spark SQL and ANSI engines read as DOUBLE."""
    text = repr(float(x))
    return text if "e" in text or "inf" in text or "nan" in text else text + "e0"


def _crossings(vertices: list[tuple[float, float]], lat: str, lon: str) -> list[str]:
    """One 0/1 term per edge: does the eastward ray from (lat, lon) cross it?"""
    terms = []
    n = len(vertices)
    for a in range(n):
        (y1, x1), (y2, x2) = vertices[a], vertices[(a + 1) % n]
        if y1 == y2:
            continue  # a horizontal edge never straddles the ray's latitude
        step = (x2 - x1) / (y2 - y1)
        terms.append(
            f"CASE WHEN (({_num(y1)} > {lat}) <> ({_num(y2)} > {lat})) "
            f"AND ({lon} < {_num(x1)} + ({lat} - {_num(y1)}) * {_num(step)}) THEN 1 ELSE 0 END"
        )
    return terms


def continent_sql(lat: str = "lat", lon: str = "lon", include_optional: bool = False) -> str:
    """SQL text of the continent lookup over the named latitude and longitude expressions."""
    branches = [
        f"WHEN {lat} IS NULL OR {lon} IS NULL OR ({lat} = 0 AND {lon} = 0) THEN '{NOT_APPLICABLE}'"
    ]
    for label in LABEL_ORDER:
        terms: list[str] = []
        for ring_label, default, vertices in CONTINENT_RINGS:
            if ring_label == label and (default or include_optional):
                terms.extend(_crossings(vertices, lat, lon))
        branches.append(f"WHEN ({' + '.join(terms)}) % 2 = 1 THEN '{label}'")
    return "CASE " + " ".join(branches) + f" ELSE '{FALLBACK_LABEL}' END"


def continent_of(lat: str = "lat", lon: str = "lon", include_optional: bool = False) -> Column:
    """Column expression: the continent label of the points in columns ``lat`` and ``lon``."""
    return F.expr(continent_sql(f"`{lat}`", f"`{lon}`", include_optional))


def label_regions(df, lat: str = "lat", lon: str = "lon", out: str = "continent", include_optional: bool = False):
    """Add the continent label of each row's point; rows are not shuffled."""
    return df.withColumn(out, continent_of(lat, lon, include_optional))


def register_continent_function(spark: SparkSession, name: str = "continent", include_optional: bool = False) -> None:
    """Make the lookup callable from SQL text as ``name(latitude, longitude)``.

    It is a SQL function, so the optimizer inlines its body into the calling plan
    and it runs as generated code, not in a Python worker.
    """
    body = continent_sql("latitude", "longitude", include_optional)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(latitude DOUBLE, longitude DOUBLE) "
        f"RETURNS STRING RETURN {body}"
    )
