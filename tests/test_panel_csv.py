"""Panels kept as CSV files."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.plans import cases
from meridian.sources.files import csv_sink
from meridian.sources.panel import csv_panel

NAMES = ["Province/State", "Country/Region", "Lat", "Long", "1/30/20", "1/31/20", "2/1/20"]
ROWS = [(None, "A", 1.5, 2.0, 1, 4, 6), ("", "A", 1.5, 2.0, 1, None, 4), (' p, "q" \\', " B ", None, 0.1, None, 3, 2), ('"', 'C "x', 0.0, 0.0, 5, None, None)]


def test_monthly_mean_and_texts_of_a_csv_panel(spark, tmp_path):
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(NAMES, ["string"] * 2 + ["double"] * 2 + ["long"] * 3))
    path = csv_sink(spark.createDataFrame(ROWS, schema), str(tmp_path / "panel"))
    read = csv_panel(spark, path)
    assert set(read.select("province_state", "country_region", "lat", "lon").collect()) == {r[:4] for r in ROWS}
    found = cases.country_monthly_mean_from_csv(spark, path, str(tmp_path / "report"))
    values = {(r.country, r.month): r.mean_daily for r in found.select("country", F.month("month").alias("month"), "mean_daily").collect()}
    # A: 4 at the end of January, 10 on the first of February.
    assert values == {("A", 1): 4.0, ("A", 2): 6.0, (" B ", 1): 3.0, (" B ", 2): -1.0, ('C "x', 1): 5.0, ('C "x', 2): None}
