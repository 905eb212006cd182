"""Points located in a table of polygons, by a grid index.

The map is cut into square cells. For each cell the index lists the zones that it touches:
a zone that holds the whole cell needs no further test; a zone whose border runs through the
cell comes with those of its edges that matter for points there, and a point is tested
against these. Points meet the index in an equi-join on their cell, so nothing is compared
with all polygons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About how many cells a zone's bounding box has: more cells mean a larger index and fewer tests.
CELLS_PER_ZONE = 64


def _crossings(edges: str, x: str, y: str) -> str:
    """SQL for whether a ray from (x, y) to the right crosses an odd number of edges. Edges point upwards."""
    right = f"{x} < e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)"
    return f"(aggregate({edges}, 0, (n, e) -> n + if(e.y1 <= {y} and {y} < e.y2 and {right}, 1, 0)) % 2 = 1)"


def zone_index(zones: DataFrame, cell: float | None = None) -> DataFrame:
    """The index of a table of polygons with the columns ``zone`` and ``rings``.

    ``rings`` is an array of rings, each an array of corners (x, y), closed or not; the even-odd
    rule makes a ring within another a hole. Zones may be concave and may have several parts.
    A zone without corners holds nothing. The cell side is derived from the mean size of the
    zones unless it is given.
    """
    corner = "named_struct('x1', {0}.x, 'y1', {0}.y, 'x2', {1}.x, 'y2', {1}.y)"
    upwards = f"if(a.y <= b.y, {corner.format('a', 'b')}, {corner.format('b', 'a')})"
    edges = F.expr(f"flatten(transform(rings, r -> zip_with(r, concat(slice(r, 2, size(r)), slice(r, 1, 1)), (a, b) -> {upwards})))")
    shapes = zones.select("zone", edges.alias("edges")).where("size(edges) > 0").selectExpr(
        "zone", "edges", "array_min(transform(edges, e -> least(e.x1, e.x2))) as west", "array_max(transform(edges, e -> greatest(e.x1, e.x2))) as east",
        "array_min(edges.y1) as south", "array_max(edges.y2) as north")
    if cell is None:
        area = shapes.agg(F.avg(F.sqrt((F.col("east") - F.col("west")) * (F.col("north") - F.col("south"))))).first()[0]
        cell = (area or 1.0) / CELLS_PER_ZONE**0.5

    def steps(low: str, high: str) -> Column:
        return F.explode(F.expr(f"sequence(floor({low} / {cell!r}D), floor({high} / {cell!r}D))"))

    # Cells are taken a trifle larger than they are, so that rounding leaves no point out.
    slack = cell * 1e-9
    cells = shapes.withColumn("column", steps("west", "east")).withColumn("row", steps("south", "north")).selectExpr(
        "zone", "column", "row", "edges", *(f"{axis} * {cell!r}D + {shift!r}D as {side}" for side, axis, shift in (
            ("left", "column", -slack), ("right", "column", cell + slack), ("bottom", "row", -slack), ("top", "row", cell + slack))))
    cells = cells.withColumn("near", F.expr("filter(edges, e -> e.y1 <= top and e.y2 >= bottom and greatest(e.x1, e.x2) >= left)"))

    def side(x: str, y: str) -> str:
        return f"sign((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"

    corners = " + ".join(side(x, y) for x in ("left", "right") for y in ("bottom", "top"))
    cells = cells.withColumn("border", F.expr(f"exists(near, e -> least(e.x1, e.x2) <= right and abs({corners}) < 4)"))
    held = _crossings("near", "((left + right) / 2)", "((bottom + top) / 2)")
    kept = cells.where(f"border or {held}").selectExpr("column", "row", "zone", "border", "if(border, near, null) as edges")
    listed = kept.groupBy("column", "row").agg(F.array_sort(F.collect_list(F.struct("zone", "border", "edges"))).alias("zones"))
    return listed.withColumn("cell", F.lit(cell))


def locate(points: DataFrame, index: DataFrame, x: str, y: str, out: str = "zone") -> DataFrame:
    """Add the zone that holds each point (x, y): the first by name where zones overlap, NULL outside all.

    A point on a border counts for the zone to its right or above it, as far as rounding allows.
    """
    sizes = index.select("cell").limit(1).collect()
    if not sizes:
        return points.withColumn(out, F.lit(None).cast("string"))
    cell = sizes[0]["cell"]
    found = points.join(
        index.select("column", "row", "zones"),
        (F.floor(F.col(x) / F.lit(cell)) == F.col("column")) & (F.floor(F.col(y) / F.lit(cell)) == F.col("row")), "left")
    holds = F.expr(f"filter(zones, z -> not z.border or {_crossings('z.edges', f'`{x}`', f'`{y}`')})")
    return found.select(*[points[c] for c in points.columns], F.get(holds, F.lit(0))["zone"].alias(out))
