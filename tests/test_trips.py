"""Trip jobs against SQL statements of their results, and streams against the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.plans import trips, trips_sql
from tests.compare import assert_same, duck

CASES = [
    ("trip_parse", trips.trip_parse, trips_sql.TRIP_PARSE_SQL),
    ("trip_valid_filter", trips.trip_valid_filter, trips_sql.TRIP_VALID_FILTER_SQL),
    ("trip_feed_decode", trips.trip_feed_decode, trips_sql.TRIP_FEED_DECODE_SQL),
    ("trip_cells", trips.trip_cells, trips_sql.TRIP_CELLS_SQL),
    ("trip_cells_xy", trips.trip_cells_xy, trips_sql.TRIP_CELLS_XY_SQL),
    ("route_window_counts", trips.route_window_counts, trips_sql.ROUTE_WINDOW_COUNTS_SQL),
    ("route_window_counts_dedup", trips.route_window_counts_dedup, trips_sql.ROUTE_WINDOW_COUNTS_DEDUP_SQL),
    ("route_window_counts_append_final", trips.route_window_counts_append_final, trips_sql.ROUTE_WINDOW_COUNTS_WITHOUT_LATE_SQL),
    ("trip_archive", trips.trip_archive, trips_sql.TRIP_ARCHIVE_SQL),
    ("frequent_routes", trips.frequent_routes, trips_sql.FREQUENT_ROUTES_SQL),
    ("frequent_routes_fine", trips.frequent_routes_fine, trips_sql.FREQUENT_ROUTES_FINE_SQL),
    ("frequent_routes_from_offset", trips.frequent_routes_from_offset, trips_sql.FREQUENT_ROUTES_FROM_OFFSET_SQL),
    ("frequent_routes_per_window", trips.frequent_routes_per_window, trips_sql.FREQUENT_ROUTES_PER_WINDOW_SQL),
    ("route_counts_restart", trips.route_counts_restart, trips_sql.ROUTE_WINDOW_COUNTS_SQL),
    ("route_window_counts_from_files", trips.route_window_counts_from_files, trips_sql.ROUTE_WINDOW_COUNTS_SQL),
    ("profitable_taxi_areas", trips.profitable_taxi_areas, trips_sql.PROFITABLE_TAXI_AREAS_SQL),
    ("driver_shifts", trips.driver_shifts, trips_sql.DRIVER_SHIFTS_SQL),
    ("busiest_routes_approx", trips.busiest_routes_approx, trips_sql.BUSIEST_ROUTES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_window_counts_sum_to_three_per_trip(spark, small):
    counts = trips.route_window_counts(spark, small)
    valid = trips.trip_cells(spark, small).count()
    assert counts.agg(F.sum("count")).first()[0] == 3 * valid


def test_append_mode_counts_never_exceed_complete_counts(spark, small):
    full = {(r.window_start, r.route): r["count"] for r in trips.route_window_counts(spark, small).collect()}
    emitted = trips.route_window_counts_append(spark, small).collect()
    assert emitted, "closed windows are emitted"
    for r in emitted:
        assert r["count"] <= full[(r.window_start, r.route)]


GOOD = ("AA,BB,2013-01-07 00:00:00,2013-01-07 {},600,2.0,-73.98,40.75,-73.97,40.76,CSH,"
        "10.0,0.5,0.5,0.0,0.0,11.0")


def feed_of(spark, lines):
    """Made-up broker records for a test, one per line in arrival order."""
    rows = [(i, 0, "trips", None, 0, None, bytearray(line, "utf-8")) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "offset long, partition int, topic string, timestamp timestamp, "
                                     "timestampType int, key binary, value binary")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in trips.broker.FEED_SCHEMA])


def test_append_mode_drops_the_late_trip_only(spark):
    """One trip per segment. At 04:00 the watermark passes 03:30, so the trip of 01:00 is late, the one of 03:50 is not."""
    times = ["03:00:00", "04:00:00", "04:05:00", "01:00:00", "03:50:00", "08:00:00", "08:05:00"]
    rows = trips.append_counts(spark, feed_of(spark, [GOOD.format(t) for t in times]), len(times)).collect()
    counts = {r.window_start.strftime("%H:%M"): r["count"] for r in rows}
    assert counts == {"02:40": 1, "02:50": 1, "03:00": 1, "03:30": 1, "03:40": 3, "03:50": 3, "04:00": 2}


@pytest.mark.parametrize("hours", [1, 2, 100])
def test_final_counts_lose_late_trips_only(spark, hours):
    """Made-up trips by hour of arrival. After the first hour the watermark is at 03:30, after the second at 04:30."""
    arrivals = [("03:00:00", 3), ("04:00:00", 3), ("01:00:00", 4), ("03:10:00", 4), ("05:00:00", 4), ("04:20:00", 6), ("04:10:00", 6)]
    feed = feed_of(spark, [GOOD.format(t) for t, _ in arrivals])
    arrived = F.element_at(F.array(*[F.lit(h) for _, h in arrivals]), (F.col("offset") + 1).cast("int"))
    feed = feed.withColumn("timestamp", F.timestamp_seconds(1357516800 + 3600 * arrived))
    rows = trips.final_counts(spark, feed, hours).collect()
    counts = {r.window_start.strftime("%H:%M"): r["count"] for r in rows}
    assert len(rows) == len(counts) and counts == {
        "02:40": 1, "02:50": 1, "03:00": 1, "03:10": 1, "03:40": 1, "03:50": 1, "04:00": 1, "04:10": 2,
        "04:20": 1, "04:40": 1, "04:50": 1, "05:00": 1}


def test_ranking_resumes_where_an_earlier_run_stopped(spark, tmp_path):
    lines = [GOOD.format(t) for t in ("03:00:00", "03:05:00", "03:10:00", "04:00:00")]
    feed, inbox = feed_of(spark, lines), str(tmp_path / "trip_feed.parquet")
    for part in ("offset < 2", "offset >= 2"):
        feed.where(part).coalesce(1).write.mode("append").parquet(inbox)
        found = trips.frequent_routes_per_window(spark, str(tmp_path), out=str(tmp_path / "ranked"))
    whole = trips.frequent_routes_per_window(spark, str(tmp_path))
    assert sorted(found.collect()) == sorted(whole.collect())
    assert sum(r["count"] for r in found.collect()) == 3 * len(lines)


def test_csv_stream_judges_values_like_the_direct_path(spark, tmp_path):
    """Made-up lines with infinite numbers and a padded time, in a session that isn't in UTC."""
    good = GOOD.format("00:10:00")
    lines = [good, good.replace("600", "Infinity"), good.replace("600", "1e999"), good.replace(",2013-01-07 00:10", ", 2013-01-07 00:10")]
    folder = str(tmp_path)
    feed_of(spark, lines).write.parquet(f"{folder}/trip_feed.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        key = [F.col("window_start").cast("long"), "route", "count"]
        streamed = sorted(map(tuple, trips.route_window_counts_from_files(spark, folder, files=2).select(*key).collect()))
        assert len(streamed) == 3 and streamed == sorted(map(tuple, trips.route_window_counts(spark, folder).select(*key).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_parse_handles_malformed_lines(spark):
    # Made-up trip lines for the test: one good, one cut short, one with NaN and n/a, one empty.
    good = ("AA,BB,2013-01-07 00:00:00,2013-01-07 00:10:00,600,2.0,-73.98,40.75,-73.97,40.76,CSH,"
            "10.0,0.5,0.5,0.0,0.0,11.0")
    lines = [good, good[:40], good.replace("600,2.0", "NaN,n/a"), "", good + ",extra"]
    df = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], "partition int, offset long, line string")
    from meridian.functions.trips import parse_trips, valid_trip
    parsed = parse_trips(df, with_field_count=True).withColumn("ok", valid_trip()).orderBy("offset").collect()
    assert [r.ok for r in parsed] == [True, False, False, False, True]
    assert parsed[2].trip_time is None and parsed[2].trip_distance is None
    assert parsed[1].total_amount is None


def test_each_line_is_split_once_though_filters_use_its_fields(spark):
    lines = spark.createDataFrame([(0, 1, GOOD.format("00:10:00"))], "partition int, offset long, line string")
    from meridian.functions.trips import parse_trips, valid_trip
    found = trips.with_routes(parse_trips(lines, with_field_count=True).where(valid_trip())).select("route")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("try_cast") == 12
    assert found.count() == 1


def test_restarted_stream_takes_a_segment_a_batch_in_several_files(spark, tmp_path, monkeypatch):
    """Made-up trips ten minutes apart or less; every batch must have more than one file to read."""
    feed_of(spark, [GOOD.format(f"00:{i % 60:02d}:00") for i in range(600)]).write.parquet(f"{tmp_path}/trip_feed.parquet")
    landed, batches, land, overwrite = [], [], trips.land_feed, trips.routes.overwrite_table
    monkeypatch.setattr(trips, "land_feed", lambda records, path, files, **more: landed.append(files) or land(records, path, files, **more))
    monkeypatch.setattr(trips.routes, "overwrite_table", lambda path: lambda batch, number: batches.append(number) or overwrite(path)(batch, number))
    found = trips.route_counts_restart(spark, str(tmp_path), segments=3, stop_after=1)
    assert sorted(found.collect()) == sorted(trips.route_window_counts(spark, str(tmp_path)).collect())
    assert batches == [0, 1, 2] and sum(landed) > 3
