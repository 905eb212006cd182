"""A stream over a landed log resumes in every part, and an archive holds each trip once whatever is repeated."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from meridian.plans import trips
from meridian.sources import broker
from meridian.sources.landed_log import log_stream
from meridian.streaming.archive import TripArchive
from tests.test_trips import GOOD, feed_of


def feed(spark, times, partitions=3):
    """Made-up records, dealt to broker partitions in turn."""
    return feed_of(spark, [GOOD.format(t) for t in times]).withColumn("partition", (F.col("offset") % partitions).cast("int"))


def test_stepping_needs_a_checkpoint(spark):
    with pytest.raises(ValueError):
        log_stream(spark, "anywhere", broker.FEED_SCHEMA, "offset", step=1)


def archived(spark, archive):
    return {(r["dropoff_datetime"].strftime("%H:%M"), r["first_offset"], r["deliveries"]) for r in archive.trips(spark).collect()}


def test_repeated_batches_and_records_change_nothing(spark, tmp_path):
    """Made-up records: a trip delivered in both batches, one of the next day, one that is cut short."""
    lines = [GOOD.format("03:00:00"), GOOD.format("04:00:00"), GOOD[:50], GOOD.format("03:00:00"), GOOD.replace("01-07 {}", "01-08 05:00:00")]
    records, archive = feed_of(spark, lines), TripArchive(str(tmp_path / "archive"))
    assert archived(spark, archive) == set()
    write, again = archive.writer("feed"), archive.writer("again")
    write(records.where("offset < 3"), 0)
    assert archived(spark, archive) == {("03:00", 0, 1), ("04:00", 1, 1)}
    complete = {("03:00", 0, 2), ("04:00", 1, 1), ("05:00", 4, 1)}
    for writer, part, number in ((write, "offset >= 3", 1), (write, "offset >= 3", 1), (again, "offset < 4", 0), (write, "false", 2)):
        writer(records.where(part), number)
        assert archived(spark, archive) == complete
    reached = archive.progress(spark).where("stream = 'feed'").groupBy("partition").agg(F.max("next_offset")).collect()
    assert list(map(tuple, reached)) == [(0, 5)]


def test_lines_are_parsed_before_the_batch_is_kept(spark, tmp_path, monkeypatch, capsys):
    """Made-up records: one with a further field, one without an owner's licence, one without a value, one that is cut short."""
    archive, line = TripArchive(str(tmp_path / "archive")), GOOD.format("03:00:00")
    medallion, licence, rest = line.split(",", 2)
    merge = archive.table.merge

    def explained(spark, new, version):
        new.explain()
        merge(spark, new, version)

    monkeypatch.setattr(archive.table, "merge", explained)
    records = feed_of(spark, [line + ",more", f"{medallion},,{rest}", line, line[:50]])
    archive.writer("feed")(records.withColumn("value", F.when(F.col("offset") != 2, F.col("value"))), 0)
    above = capsys.readouterr().out.partition("InMemoryRelation")[0]
    assert "InMemoryTableScan" in above and "Generate" not in above
    found = archive.trips(spark).select("first_offset", "medallion", "hack_license").collect()
    assert sorted(map(tuple, found)) == [(0, medallion, licence), (1, medallion, "")]
    assert archive.progress(spark).first()["next_offset"] == 4


def test_an_unfinished_version_does_not_count(spark, tmp_path):
    archive = TripArchive(str(tmp_path / "archive"))
    archive.writer("feed")(feed(spark, ["03:00:00"]), 0)
    archive.table.merge(spark, archive.table.current(spark).withColumn("places", F.array(F.struct(F.lit(0).alias("partition"), F.lit(9).cast("bigint").alias("offset")))), 2)
    assert archived(spark, archive) == {("03:00", 0, 1)}
