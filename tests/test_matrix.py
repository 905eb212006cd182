"""Matrix products: SQL statement, NumPy, and agreement between the two strategies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from meridian.operators import matrix
from meridian.plans import matrices, matrices_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_broadcast_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(matrices.matmul_broadcast(spark, folder), duck(folder), matrices_sql.MATRIX_PRODUCT_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_blocked_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(matrices.matmul_blocked(spark, folder), duck(folder), matrices_sql.MATRIX_PRODUCT_SQL)


def _dense(rows, shape):
    m = np.zeros(shape)
    for r in rows:
        m[r.i, r.j] = r.v
    return m


@pytest.mark.parametrize("block", [1, 3, 7, 64])
def test_blocked_equals_numpy_for_ragged_tiles(spark, block):
    rng = np.random.default_rng(block)
    a = rng.integers(0, 10, size=(13, 9)) * (rng.random((13, 9)) < 0.5)
    b = rng.integers(0, 10, size=(9, 11))

    def to_df(m):
        return spark.createDataFrame(
            [(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "i long, j long, v double")

    got = matrix.matmul_blocked(to_df(a), to_df(b), block).collect()
    assert np.array_equal(_dense(got, (13, 11)), a @ b)
    got_b = matrix.matmul_broadcast(to_df(a), to_df(b)).collect()
    assert np.array_equal(_dense(got_b, (13, 11)), a @ b)


def _odd_operands(spark):
    """Two matrices with repeated places, whose values add up, with stored zeros and with products that cancel out."""
    rng = np.random.default_rng(5)
    entries = [[(int(rng.integers(n)), int(rng.integers(m)), float(rng.integers(-3, 4))) for _ in range(400)] for n, m in ((40, 8), (8, 37))]
    dense = [np.zeros(shape) for shape in ((40, 8), (8, 37))]
    for rows, total in zip(entries, dense):
        for i, j, v in rows:
            total[i, j] += v
    return [spark.createDataFrame(rows, "i long, j long, v double") for rows in entries], dense[0] @ dense[1]


@pytest.mark.parametrize("limits", [{"AREA_SIDE": 12}, {"AREA_SIDE": 20, "AREA_ENTRIES": 200}, {"AREA_ENTRIES": 1}, {}])
def test_the_product_is_the_same_for_areas_of_any_size(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(matrix, name, value)
    (a, b), product = _odd_operands(spark)
    got = matrix.matmul_blocked(a, b, 4).collect()
    assert np.array_equal(_dense(got, (40, 37)), product)
    assert len(got) == np.count_nonzero(product)
    assert matrix.matmul_blocked(a.where("false"), b, 4).count() == matrix.matmul_blocked(a, b.where("false"), 4).count() == 0


@pytest.mark.parametrize("entries, partitions, copies", [(10**6, 8, 1), (1, 1, 2), (1, 100, 10)])
def test_a_tile_is_sent_once_to_an_area(spark, monkeypatch, entries, partitions, copies):
    """All output tiles are one area if they need few entries, else several areas for each partition."""
    def received(block):
        return lambda batches: (pa.RecordBatch.from_pydict({"i": [len(b)], "j": [0], "v": [0.0]}) for b in batches)

    monkeypatch.setattr(matrix, "_output_tiles", received)
    monkeypatch.setattr(matrix, "AREA_ENTRIES", entries)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        (a, b), _ = _odd_operands(spark)
        assert sum(row["i"] for row in matrix.matmul_blocked(a, b, 4).collect()) == (10 * 2 + 2 * 10) * copies
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_generated_matrix_is_partition_independent(spark):
    one = matrix.random_matrix(spark, 20, 30, 0.5, 7).repartition(1).collect()
    many = matrix.random_matrix(spark, 20, 30, 0.5, 7).repartition(5).collect()
    assert sorted(one) == sorted(many)
    assert 0.3 < len(one) / 600 < 0.6
