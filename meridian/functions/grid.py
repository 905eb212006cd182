"""Grid cells and routes for trips inside a fixed city bounding box."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A regular grid over a bounding box; cells are ``dlon`` by ``dlat`` degrees."""

    west: float
    north: float
    east: float
    south: float
    dlon: float
    dlat: float

    def finer(self, factor: int = 2) -> "Grid":
        return Grid(self.west, self.north, self.east, self.south, self.dlon / factor, self.dlat / factor)


# The city box and its 500 m cells (300 x 300): west and north edges, east and south
# edges, then the cell width in longitude and the cell height in latitude.
CITY_GRID = Grid(
    west=-74.916578,
    north=41.47718278,
    east=-73.120778,
    south=40.12971598,
    dlon=0.005986,
    dlat=0.004491556,
)
# The 250 m grid (600 x 600) halves both cell sides.
CITY_GRID_FINE = CITY_GRID.finer(2)


def inside_box(lon: Column, lat: Column, grid: Grid = CITY_GRID) -> Column:
    """Strictly inside the box: points on an edge are outside."""
    return (lon > F.lit(grid.west)) & (lon < F.lit(grid.east)) & (lat > F.lit(grid.south)) & (lat < F.lit(grid.north))


def grid_row(lat: Column, grid: Grid = CITY_GRID) -> Column:
    """Row counted from 0 on the northern edge: -ceil((lat - north) / dlat)."""
    return -F.ceil((lat - F.lit(grid.north)) / F.lit(grid.dlat))


def grid_col(lon: Column, grid: Grid = CITY_GRID) -> Column:
    """Column counted from 1 on the western edge: ceil((lon - west) / dlon)."""
    return F.ceil((lon - F.lit(grid.west)) / F.lit(grid.dlon))


def grid_cell(lon: Column, lat: Column, grid: Grid = CITY_GRID) -> Column:
    """Cell id ``"row-col"`` (row from 0, column from 1)."""
    return F.concat_ws("-", grid_row(lat, grid).cast("string"), grid_col(lon, grid).cast("string"))


def grid_cell_xy(lon: Column, lat: Column, grid: Grid = CITY_GRID) -> Column:
    """Cell id ``"col-row"`` with both counted from 1: row = ceil((north - lat) / dlat)."""
    row = F.ceil((F.lit(grid.north) - lat) / F.lit(grid.dlat))
    return F.concat_ws("-", grid_col(lon, grid).cast("string"), row.cast("string"))


def route_key(pickup_cell: Column, dropoff_cell: Column) -> Column:
    """Directed route id ``"pickup/dropoff"``. NULL cells give NULL, never a half route."""
    return F.when(pickup_cell.isNotNull() & dropoff_cell.isNotNull(), F.concat(pickup_cell, F.lit("/"), dropoff_cell))
