"""For each point on Earth, the nearest one that comes before it in some order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Each level cuts the cubes of the one above into 4 x 4 x 4; five levels end at cubes of about 12 km.
LEVELS = 5
SPLIT = 4
# Bounds are eased by this much of the Earth's radius (6 mm), so that rounding hides no point.
ROUNDING = 1e-9
AXES = ("x", "y", "z")


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance along the surface of a sphere, by the haversine formula."""
    a, b = F.radians(lat), F.radians(other_lat)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(level: int) -> Column:
    """The number of the cube of ``level`` that the point (x, y, z) of the unit sphere lies in."""
    per_axis = SPLIT ** level
    x, y, z = (F.floor((F.col(axis) + 1) * (per_axis / 2)) for axis in AXES)
    return (x * (per_axis + 1) + y) * (per_axis + 1) + z


def _distance(steps: list[Column]) -> Column:
    return F.sqrt(sum((F.pow(step, 2) for step in steps), F.lit(0.0)))


def nearest_earlier(points: DataFrame, order: str, levels: int = LEVELS) -> DataFrame:
    """The nearest point with a smaller ``order``, for every point that has one.

    ``points`` has id, lat, lon and ``order``, none of them NULL; it is read once for each level, so pass a
    written table. Returns id, source_id, the source's order as source_order, and distance_km. Of equally
    distant sources (to the millimetre) the one with the smallest id counts.

    Points are sought from above: every point starts with the whole Earth, and on each level keeps only
    the cubes that can hold its nearest earlier point. A cube's own earliest point shows how near one is for
    certain. So a point meets the others of a few small cubes only, however many there are and however far away the
    next earlier one is; cubes in space have no seam at the 180th meridian or the poles.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = points.select("id", "lat", "lon", F.col(order).alias("order"), (F.cos(lat) * F.cos(lon)).alias("x"),
                           (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    seekers = placed.withColumn("cube", F.lit(0).cast("long"))
    by_seeker = Window.partitionBy("id")
    for level in range(1, levels + 1):
        above = _cube(level - 1) if level > 1 else F.lit(0).cast("long")
        inside = placed.groupBy(above.alias("cube"), _cube(level).alias("part")).agg(
            F.min(F.struct("order", *AXES)).alias("first"),
            *[F.min(axis).alias(f"{axis}_low") for axis in AXES], *[F.max(axis).alias(f"{axis}_high") for axis in AXES])
        met = seekers.join(inside, "cube").where(F.col("first.order") < F.col("order"))
        outside = [F.greatest(F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high"), F.lit(0.0)) for a in AXES]
        met = met.select(*placed.columns, F.col("part").alias("cube"), _distance(outside).alias("at_least"),
                         _distance([F.col(a) - F.col(f"first.{a}") for a in AXES]).alias("at_most"))
        reach = F.min("at_most").over(by_seeker) + ROUNDING
        seekers = met.withColumn("reach", reach).where("at_least <= reach").select(*placed.columns, "cube")

    # Of points at one place with one order, only the one with the smallest id can be a source.
    sources = placed.groupBy(_cube(levels).alias("cube"), F.col("lat").alias("source_lat"), F.col("lon").alias("source_lon"),
                             F.col("order").alias("source_order")).agg(F.min("id").alias("source_id"))
    met = seekers.join(sources, "cube").where(F.col("source_order") < F.col("order"))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("source_lat"), F.col("source_lon"))
    met = met.select("id", "source_id", "source_order", km.alias("distance_km"))
    best = F.min(F.struct(F.round("distance_km", 6).alias("rounded"), "source_id", "source_order", "distance_km"))
    return met.groupBy("id").agg(best.alias("best")).select("id", "best.source_id", "best.source_order", "best.distance_km")
