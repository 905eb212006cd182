"""Matrix products on coordinate tables ``(i, j, v)``; an absent entry is 0.

Two strategies:

* ``matmul_broadcast`` for a right operand of checked, bounded size: every task
  gets all of B and multiplies its slice of A's entries; the products are summed
  per output cell by a built-in aggregate (combined map-side).
* ``matmul_blocked`` when neither side fits on one worker: both are cut into square
  tiles, each kept as the places and values of its entries. Output tiles that lie together
  form an area. The tiles that an area needs are brought to one task in the order of the inner
  index, multiplied pair by pair and added up there, so that no partial products are shuffled
  and a tile is sent once to an area, not to each of its output tiles. A task holds the output
  tiles of one area and A's tiles of one inner index at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUT_SCHEMA = "i bigint, j bigint, v double"

# An area has this side at most, as a task holds its values (2 MB). With about so many entries of both operands or fewer, it is a small piece of work.
AREA_SIDE = 512
AREA_ENTRIES = 1_000_000


def matmul_broadcast(a: DataFrame, b: DataFrame) -> DataFrame:
    """C = A x B by one join on the inner index; nonzero results only.

    B is sent whole to every executor if its measured size allows it. For a B
    that is too large for that, ``matmul_blocked`` shuffles less.
    """
    a_ = a.where(F.col("v") != 0).select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("av"))
    b_ = b.where(F.col("v") != 0).select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv"))
    prod = a_.join(b_, "k").groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v"))
    return prod.where(F.col("v") != 0).select("i", "j", "v")


def _tiles(m: DataFrame, block: int, row: str, col: str) -> DataFrame:
    """Group entries into block x block tiles: where in the tile each entry lies, row by row, and its value."""
    place = (F.col("i") % block * block + F.col("j") % block).cast("int").alias("place")
    return m.where(F.col("v") != 0).groupBy(
        F.floor(F.col("i") / block).cast("bigint").alias(row),
        F.floor(F.col("j") / block).cast("bigint").alias(col),
    ).agg(F.collect_list(F.struct(place, "v")).alias("cells")).select(row, col, "cells.place", "cells.v")


def _output_tiles(block: int):
    """Add up the products of tiles that come sorted by area, inner index and operand (A first)."""

    def entries(tile: tuple[int, int], total: np.ndarray) -> pa.RecordBatch:
        r, c = np.nonzero(total)
        return pa.RecordBatch.from_arrays([pa.array(tile[0] * block + r), pa.array(tile[1] * block + c), pa.array(total[r, c])], ["i", "j", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        area, totals, left, left_k = None, {}, {}, None
        for batch in batches:
            places, values = batch.column("place"), batch.column("v")
            for n, (i, j, k, second, line) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("I", "J", "K", "second", "line")))):
                tile = np.bincount(places[n].values.to_numpy(), values[n].values.to_numpy(), block * block).reshape(block, block)
                if (i, j) != area:
                    yield from map(entries, totals.keys(), totals.values())
                    area, totals, left_k = (i, j), {}, None
                if k != left_k:
                    left, left_k = {}, k
                if not second:
                    left[line] = tile
                else:
                    for row, other in left.items():
                        totals[row, line] = totals.get((row, line), 0) + other @ tile
        yield from map(entries, totals.keys(), totals.values())

    return run


def matmul_blocked(a: DataFrame, b: DataFrame, block: int = 100) -> DataFrame:
    """C = A x B on square tiles of side ``block``; nonzero results only.

    Any block size works: edge tiles are simply partly empty. The number of tile
    rows of A and tile columns of B come from one small aggregate each. Each tile is sent
    once to every area of its row (A) or column (B): the larger the areas, the less is sent.
    """
    n_i, entries_a = _extent(a, "i", block)
    n_j, entries_b = _extent(b, "j", block)
    partitions = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = _area_side(block, entries_a / n_i + entries_b / n_j, n_i * n_j // partitions)

    def area(line: str):
        return F.floor(F.col(line) / side).cast("bigint")

    def all_areas(n: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit((n - 1) // side).cast("bigint")))

    columns = ["I", "J", "K", "second", "line", "place", "v"]
    left = _tiles(a, block, "line", "K").withColumns({"I": area("line"), "J": all_areas(n_j), "second": F.lit(False)})
    right = _tiles(b, block, "K", "line").withColumns({"I": all_areas(n_i), "J": area("line"), "second": F.lit(True)})
    met = left.select(columns).unionAll(right.select(columns)).repartition("I", "J").sortWithinPartitions("I", "J", "K", "second")
    return met.mapInArrow(_output_tiles(block), OUT_SCHEMA)


def _area_side(block: int, entries: float, tiles: int) -> int:
    """Tiles along an area's side: as many as a task can hold, if no task gets more work by that than it should.

    That is so if an area is small, with ``entries`` in a tile row of A and a tile column of B together,
    or if each partition, which has so many output ``tiles``, still gets four areas.
    """
    return max(1, min(AREA_SIDE // block, max(int(AREA_ENTRIES // max(entries, 1)), isqrt(tiles // 4))))


def _extent(m: DataFrame, col: str, block: int) -> tuple[int, int]:
    """The number of tiles along ``col``, one at least, and of entries."""
    top, entries = m.agg(F.max(col), F.count("*")).first()
    return 1 if top is None else max(int(top) // block + 1, 1), entries


def random_matrix(spark: SparkSession, rows: int, cols: int, density: float, seed: int,
                  max_value: int = 99) -> DataFrame:
    """Coordinate table of a rows x cols matrix of integers 0..max_value.

    Each cell is present with probability ``density``; presence and value come
    from seeded hashes of the cell index, so the matrix does not depend on how
    the range is partitioned. Zero values are left out (absent means 0).
    """
    ids = spark.range(0, rows * cols)
    keep = (F.abs(F.xxhash64(F.lit(seed), F.lit("keep"), F.col("id"))) % 1_000_000) < int(density * 1_000_000)
    value = (F.abs(F.xxhash64(F.lit(seed), F.lit("value"), F.col("id"))) % (max_value + 1)).cast("double")
    m = ids.where(keep).select((F.col("id") / cols).cast("bigint").alias("i"), (F.col("id") % cols).alias("j"),
                               value.alias("v"))
    return m.where(F.col("v") != 0)
