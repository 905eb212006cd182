"""Taxi-trip jobs: decode broker records, parse and validate trips, count routes in windows.

One chain of transforms serves every job: decode the record, split the line once
into 17 typed fields, keep valid trips, map both endpoints to grid cells and the
directed route, then count per sliding window. Batch jobs run the chain on the
landed table; streaming jobs run the same chain on a stream of landed files (or a
Kafka topic) with checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from meridian.functions.grid import CITY_GRID, CITY_GRID_FINE, Grid, grid_cell, grid_cell_xy, route_key
from meridian.functions.trips import (TIME_FORMAT, TIME_PATTERN, TRIP_COLUMNS, TRIP_FIELDS, finite, parse_trips,
                                      valid_trip, valid_typed_trip)
from meridian.operators.heavy_hitters import heavy_hitters
from meridian.operators.shifts import shifts
from meridian.operators.zones import locate, zone_index
from meridian.session import work_path
from meridian.sources import broker
from meridian.sources.files import write_table
from meridian.sources.landed_log import land_log, log_stream
from meridian.streaming import routes
from meridian.streaming.archive import TripArchive
from meridian.streaming.final_counts import FinalCounts

TOPIC = "trips"
ROUTE_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, route string, count bigint"


# ---------------------------------------------------------------- shared chain

def _parsed(records: DataFrame) -> DataFrame:
    return parse_trips(broker.decode(records), keep=("partition", "offset", "line"), with_field_count=True)


def parsed(records: DataFrame) -> DataFrame:
    """Typed trip fields of every record, with the field count and raw drop-off text."""
    return _parsed(records).drop("line")


def valid_trips(records: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Parsed trips that pass the validity rule; the helper columns are dropped."""
    return parsed(records).where(valid_trip(grid)).drop("__fields", "__dropoff_text")


def with_routes(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    pickup = grid_cell(F.col("pickup_longitude"), F.col("pickup_latitude"), grid)
    dropoff = grid_cell(F.col("dropoff_longitude"), F.col("dropoff_latitude"), grid)
    return trips.withColumns({"pickup_cell": pickup, "dropoff_cell": dropoff}).withColumn(
        "route", route_key(F.col("pickup_cell"), F.col("dropoff_cell")))


def routed(records: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Valid trips as (offset, dropoff_datetime, route), projected before any shuffle."""
    return with_routes(valid_trips(records, grid), grid).select("offset", "dropoff_datetime", "route")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return broker.subscribe(broker.feed_table(spark, folder), TOPIC)


def _stream(spark: SparkSession, path: str, starting_offsets="earliest", max_files: int | None = None) -> DataFrame:
    return broker.subscribe(broker.feed_stream(spark, path, max_files), TOPIC, starting_offsets)


# ---------------------------------------------------------------- record level

def trip_feed_decode(spark: SparkSession, folder: str, starting_offsets="earliest",
                     path: str | None = None) -> DataFrame:
    """Broker records read as a stream from the given offsets and decoded to text lines.

    The stream writes to a Parquet file sink (exactly once through its commit log)
    and the landed table is returned.
    """
    out = path or work_path(spark, "trip_feed_decode")
    stream = broker.decode(_stream(spark, broker.feed_path(folder), starting_offsets))
    q = (stream.writeStream.format("parquet").option("checkpointLocation", out + "_checkpoint")
         .outputMode("append").trigger(availableNow=True).start(out))
    routes.run_until_drained(q)
    return spark.read.parquet(out)


def trip_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 typed fields of every record; nothing is dropped."""
    return parse_trips(broker.decode(_feed(spark, folder)), keep=("partition", "offset"))


def trip_valid_filter(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid trips; every other record goes, with its offset, to a quarantine table.

    The feed is parsed once: the parsed records are written apart by validity, and both
    results come from that table.
    """
    path = work_path(spark, "trip_parsed")
    _parsed(_feed(spark, folder)).withColumn("__valid", valid_trip().cast("int")).write.partitionBy("__valid").parquet(path)
    p = spark.read.parquet(path)
    rejects = p.where("__valid = 0").select("partition", "offset", "line")
    rejects.write.mode("overwrite").parquet(quarantine or work_path(spark, "trip_quarantine"))
    return p.where("__valid = 1").drop("line", "__valid", "__fields", "__dropoff_text")


def trip_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and drop-off cells and the directed route of every valid trip (500 m grid)."""
    return with_routes(valid_trips(_feed(spark, folder))).select(
        "offset", "dropoff_datetime", "pickup_cell", "dropoff_cell", "route")


def trip_cells_xy(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of valid trips as 'col-row', both counted from 1."""
    t = valid_trips(_feed(spark, folder))
    return t.select("offset",
                    grid_cell_xy(F.col("pickup_longitude"), F.col("pickup_latitude")).alias("pickup_cell"),
                    grid_cell_xy(F.col("dropoff_longitude"), F.col("dropoff_latitude")).alias("dropoff_cell"))


# ---------------------------------------------------------------- batch counts

def route_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per route and sliding 30-minute window over the whole feed."""
    return routes.sliding_counts(routed(_feed(spark, folder)))


def route_window_counts_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Route window counts with records delivered twice (equal value bytes) counted once.

    Invalid records are dropped first (validity depends on the value alone), so the
    dedup shuffle carries only valid trips' values and their derived columns.
    """
    recs = _feed(spark, folder).select(
        "offset", "value", F.coalesce(F.col("value").cast("string"), F.lit("")).alias("line"))
    trips = parse_trips(recs, keep=("offset", "value"), with_field_count=True).where(valid_trip())
    distinct = with_routes(trips).select("value", "dropoff_datetime", "route").dropDuplicates(["value"])
    return routes.sliding_counts(distinct)


def busiest_routes_approx(spark: SparkSession, folder: str, share: float = 0.001,
                          tolerance: float = 0.0005) -> DataFrame:
    """Routes holding at least ``share`` of all valid trips, found with bounded summaries.

    The routes are written once, so that the feed is parsed once for both passes over them.
    """
    path = write_table(routed(_feed(spark, folder)).select("route"), work_path(spark, "trip_routes"))
    return heavy_hitters(spark.read.parquet(path), "route", share, tolerance, "est_count")


def profitable_taxi_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Median fare and tip of trips from each cell against the empty taxis there, per sliding window.

    A taxi is empty where it dropped its last passenger, until it picks up the next. Only
    pickups within a window's length can matter, so each taxi's events are ordered within
    half hours (pickups also stand in the half hour before) and no taxi's history is one group.
    """
    trips = _parsed(_feed(spark, folder)).where(
        valid_trip() & F.split_part("line", F.lit(","), F.lit(3)).rlike(TIME_PATTERN)
        & F.col("pickup_datetime").isNotNull() & F.col("fare_amount").isNotNull() & F.col("tip_amount").isNotNull())
    trips = with_routes(trips).select("medallion", "pickup_datetime", "dropoff_datetime", "pickup_cell", "dropoff_cell",
                                      (F.col("fare_amount") + F.col("tip_amount")).alias("earned"))
    window = F.window("dropoff_datetime", routes.WINDOW_SIZE, routes.WINDOW_SLIDE).alias("w")
    profits = trips.groupBy(window, F.col("pickup_cell").alias("cell")).agg(
        F.count("*").alias("trips"), F.median("earned").alias("profit"))

    half_hour = 1800  # the length of a window
    dropoff, pickup = F.unix_timestamp("dropoff_datetime"), F.unix_timestamp("pickup_datetime")
    slot = F.floor(pickup / half_hour)
    dropoffs = trips.select("medallion", F.floor(dropoff / half_hour).alias("slot"), dropoff.alias("at"),
                            F.lit(None).cast("long").alias("pickup"), "dropoff_datetime", "dropoff_cell")
    pickups = trips.select("medallion", F.explode(F.array(slot, slot - 1)).alias("slot"), pickup.alias("at"),
                           pickup.alias("pickup"), F.lit(None).cast("timestamp").alias("dropoff_datetime"),
                           F.lit(None).cast("string").alias("dropoff_cell"))
    later = Window.partitionBy("medallion", "slot").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    waiting = dropoffs.unionByName(pickups).withColumn("next", F.min("pickup").over(later)).where("dropoff_cell is not null")
    waiting = waiting.select(window, F.col("dropoff_cell").alias("cell"), "medallion", "next")
    empty = waiting.where(F.col("next").isNull() | (F.col("next") >= F.unix_timestamp("w.end"))).groupBy("w", "cell").agg(
        F.count_distinct("medallion").alias("empty_taxis"))
    both = profits.join(empty, ["w", "cell"], "full")
    return both.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cell",
                       F.coalesce("trips", F.lit(0)).alias("trips"), "profit",
                       F.coalesce("empty_taxis", F.lit(0)).alias("empty_taxis"),
                       F.try_divide("profit", "empty_taxis").alias("profitability"))


def driver_shifts(spark: SparkSession, folder: str, break_hours: float = 4) -> DataFrame:
    """Working shifts of every driver: a pause of ``break_hours`` or more between passengers ends one.

    Returns the first pickup and last drop-off of each shift, its trips, the seconds with at least one
    trip under way, and the money taken. Records delivered twice count once.
    """
    records = _feed(spark, folder).select("value", F.coalesce(F.col("value").cast("string"), F.lit("")).alias("line"))
    trips = parse_trips(records, keep=("value", "line"), with_field_count=True).where(
        (F.col("hack_license") != "") & F.col("total_amount").isNotNull()
        & F.split_part("line", F.lit(","), F.lit(3)).rlike(TIME_PATTERN) & F.col("__dropoff_text").rlike(TIME_PATTERN)
        & (F.col("pickup_datetime") <= F.col("dropoff_datetime")))
    return shifts(trips.select("value", "hack_license", "pickup_datetime", "dropoff_datetime", "total_amount"), break_hours)


# ---------------------------------------------------------------- streams

def frequent_routes_stream(spark: SparkSession, source: DataFrame, name: str, grid: Grid = CITY_GRID,
                           k: int = 10, per_window: bool = False, out: str | None = None) -> DataFrame:
    """The busiest routes of a stream on a 10 s trigger; each complete result is written over
    the result table, whose last version is returned.

    Counts are kept beside the table ``out``, not in the stream's state: a later run with the
    same ``out`` goes on from there and counts no record twice.
    """
    out = out or work_path(spark, name)

    def write(ranked: DataFrame) -> None:
        result = ranked if per_window else routes.top_routes(ranked.drop("rank"), k)
        result.write.mode("overwrite").parquet(out)

    ranking = routes.RouteRanking(out + "_counts", k, write)
    trips = with_routes(valid_trips(source, grid), grid).select("partition", "offset", "dropoff_datetime", "route")
    trips = trips.withWatermark("dropoff_datetime", routes.WATERMARK_DELAY)
    routes.run_until_drained(routes.snapshot_sink(trips, ranking, out + "_checkpoint", mode="append", trigger=routes.TRIGGER))
    return spark.read.parquet(out)


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest recent routes: newest window first, then by count."""
    return frequent_routes_stream(spark, _stream(spark, broker.feed_path(folder)), "frequent_routes")


def frequent_routes_fine(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest recent routes on the 250 m grid."""
    return frequent_routes_stream(spark, _stream(spark, broker.feed_path(folder)), "frequent_routes_fine",
                                  grid=CITY_GRID_FINE)


def frequent_routes_from_offset(spark: SparkSession, folder: str, partition: int = 0,
                                offset: int = 15_250_000) -> DataFrame:
    """The streaming route query on one partition of the topic from a given offset."""
    src = _stream(spark, broker.feed_path(folder), {partition: offset})
    return frequent_routes_stream(spark, src, "frequent_routes_from_offset")


def frequent_routes_per_window(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ten busiest routes of every window, ranked inside each micro-batch's complete result.

    Give ``out`` to resume an earlier run (see ``frequent_routes_stream``).
    """
    return frequent_routes_stream(spark, _stream(spark, broker.feed_path(folder)), "frequent_routes_per_window",
                                  per_window=True, out=out)


def land_feed(records: DataFrame, path: str, segments: int, mode: str = "overwrite") -> str:
    """Write broker records as ``segments`` Parquet files in offset order (like log segments).

    Range partitioning on the offset gives each file a contiguous offset range, and the
    files' names follow the ranges. A file stream reads by modification time, which
    parallel writing leaves to chance: to replay in order, release the files one by one.
    """
    records.repartitionByRange(segments, "offset").sortWithinPartitions("offset").write.mode(
        mode).parquet(path)
    return path


def route_window_counts_append(spark: SparkSession, folder: str, segments: int = 8) -> DataFrame:
    """Route window counts emitted once per window when the 30-minute watermark passes its end.

    The feed is replayed in arrival order, in ``segments`` batches. Trips later than the
    watermark are dropped and closed windows leave the state store, so state stays bounded
    however long the stream runs. Windows still open when the input ends are not emitted
    (``route_window_counts_append_final`` gives them out too).
    """
    return append_counts(spark, _feed(spark, folder), segments)


def append_counts(spark: SparkSession, records: DataFrame, segments: int) -> DataFrame:
    """Append-mode counts of ``records``, streamed in offset order in about ``segments`` batches."""
    out = work_path(spark, "route_window_counts_append")
    log = land_log(records, out + "_log", "offset")
    first, last = records.agg(F.min("offset"), F.max("offset")).first()
    step = 1 if first is None else -(-(last - first + 1) // segments)
    stream = log_stream(spark, log, broker.FEED_SCHEMA, "offset", step=step, checkpoint=out + "_checkpoint")
    writer = routes.watermarked_counts(routed(stream)).writeStream.format("parquet").outputMode("append")
    routes.run_until_drained(writer.option("checkpointLocation", out + "_checkpoint").trigger(processingTime="0 seconds").start(out))
    return spark.read.schema(ROUTE_COUNTS_SCHEMA).parquet(out)


def route_window_counts_append_final(spark: SparkSession, folder: str, hours: int = 72) -> DataFrame:
    """Route window counts without late trips, each window given out once it is closed or the feed ends.

    A trip is late for a window that ends before the watermark of the hour in which its
    record arrived: the latest drop-off of the hours before, less 30 minutes.
    """
    return final_counts(spark, _feed(spark, folder), hours)


def _arrival_hour():
    """Hours since 1970 at a record's arrival; records without that time come first."""
    return F.coalesce(F.floor(F.unix_timestamp("timestamp") / 3600), F.lit(0))


def final_counts(spark: SparkSession, records: DataFrame, hours: int) -> DataFrame:
    """Final counts of ``records``, streamed in the order of arrival, at most ``hours`` hours a batch."""
    path = work_path(spark, "route_window_counts_append_final")
    log = land_log(records.withColumn("hour", _arrival_hour()), path + "_log", "hour")
    schema = StructType(broker.FEED_SCHEMA.fields + [StructField("hour", LongType())])
    stream = log_stream(spark, log, schema, "hour", step=hours, checkpoint=path + "_checkpoint")
    trips = parse_trips(broker.decode(stream), keep=("timestamp",), with_field_count=True).where(valid_trip())
    trips = with_routes(trips).select(_arrival_hour().alias("hour"), "dropoff_datetime", "route")
    counts = FinalCounts(path, "hour", "dropoff_datetime", "route")
    routes.run_until_drained(routes.snapshot_sink(trips, counts, path + "_checkpoint", mode="append", trigger="0 seconds"))
    return counts.finished(spark)


def trip_archive(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every valid trip once, from an archive by drop-off day that the feed is streamed into.

    The stream stops half-way through every broker partition and goes on from there; then
    the second half is read once more, as after a restored backup. Neither changes the archive.
    """
    records, path = _feed(spark, folder), path or work_path(spark, "trip_archive")
    log = land_log(records, path + "_log", "offset", part="partition")
    middle = {str(r["partition"]): r["middle"] for r in
              records.groupBy("partition").agg(F.percentile_approx("offset", 0.5).alias("middle")).collect()}
    archive = TripArchive(path)
    archive_trips(spark, log, archive, "feed", end=middle)
    archive_trips(spark, log, archive, "feed")
    archive_trips(spark, log, archive, "again", start=middle)
    return archive.trips(spark).select("first_offset", "deliveries", "medallion", "hack_license", "dropoff_datetime", "total_amount")


def archive_trips(spark: SparkSession, log: str, archive: TripArchive, name: str, start: dict[str, int] | None = None,
                  end: dict[str, int] | None = None) -> None:
    """Stream what a log holds of new records into ``archive``; a stream of the same ``name`` goes on where it stopped."""
    checkpoint = f"{archive.path}_checkpoint_{name}"
    stream = log_stream(spark, log, broker.FEED_SCHEMA, "offset", part="partition", start=start, end=end)
    routes.run_until_drained(routes.snapshot_sink(stream, archive.writer(name), checkpoint, mode="append", available_now=True))


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue from zone to zone; ends outside all ``zones`` (see ``zone_index``) have no zone."""
    index, located = zone_index(zones), trips.select(
        "total_amount", *[f"{end}_{axis}" for end in ("pickup", "dropoff") for axis in ("longitude", "latitude")])
    for end in ("pickup", "dropoff"):
        located = locate(located, index, f"{end}_longitude", f"{end}_latitude", f"{end}_zone")
    return located.groupBy("pickup_zone", "dropoff_zone").agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))


def taxi_zone_flows(spark: SparkSession, folder: str, zones: DataFrame) -> DataFrame:
    """``zone_flows`` of all valid trips of the feed."""
    return zone_flows(valid_trips(_feed(spark, folder)), zones)


def route_counts_restart(spark: SparkSession, folder: str, segments: int = 6, stop_after: int = 3) -> DataFrame:
    """Route window counts from a stream stopped part-way and restarted on its checkpoint.

    The first run sees the first ``stop_after`` segments of the feed and stops; the
    remaining segments land, and a second run on the same checkpoint resumes from
    the recorded offsets and state, so the final counts equal one uninterrupted run.
    A segment is one batch, in two files for every core: the batches don't become more as the
    feed grows, and no task reads a segment alone.
    """
    recs = _feed(spark, folder)
    inbox, out = work_path(spark, "trip_inbox"), work_path(spark, "route_counts_restart")
    files = 2 * spark.sparkContext.defaultParallelism
    stop = recs.agg(F.percentile_approx("offset", stop_after / segments)).first()[0]
    early = F.coalesce(F.col("offset") <= F.lit(stop).cast("long"), F.lit(False))
    for part, count in ((recs.where(early), stop_after), (recs.where(~early), segments - stop_after)):
        if count:
            land_feed(part, inbox, count * files, mode="append")
        counts = routes.sliding_counts(routed(_stream(spark, inbox, max_files=files)))
        q = routes.snapshot_sink(counts, routes.overwrite_table(out), out + "_checkpoint", mode="complete", available_now=True)
        routes.run_until_drained(q)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- CSV file stream

CSV_TRIP_SCHEMA = StructType([
    StructField(name, {"string": StringType(), "double": DoubleType(), "timestamp": TimestampType()}[t], True)
    for name, t in TRIP_FIELDS
])


def land_lines_as_csv(records: DataFrame, path: str, files: int) -> str:
    """Write trip lines in offset order as headed CSV files, one column per field, no quoting."""
    parts = F.split(F.col("value").cast("string"), ",", -1)
    cols = [F.get(parts, i).alias(name) for i, name in enumerate(TRIP_COLUMNS)]
    (records.repartitionByRange(files, "offset").sortWithinPartitions("offset").select(*cols)
     .write.mode("overwrite").option("header", "true").option("quote", "\u0000")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def csv_file_stream(spark: SparkSession, path: str, schema: StructType = CSV_TRIP_SCHEMA,
                    max_files: int = 1) -> DataFrame:
    """Headed CSV trip files as a stream with a declared schema, ``max_files`` per trigger."""
    return (spark.readStream.schema(schema).option("header", "true").option("quote", "\u0000")
            .option("timestampFormat", TIME_FORMAT).option("timeZone", "UTC").option("mode", "PERMISSIVE")
            .option("maxFilesPerTrigger", str(max_files)).csv(path))


def route_window_counts_from_files(spark: SparkSession, folder: str, files: int = 8) -> DataFrame:
    """Route window counts streamed from trip lines landed as CSV files, one file per trigger."""
    landed = land_lines_as_csv(_feed(spark, folder), work_path(spark, "trip_csv"), files)
    typed = csv_file_stream(spark, landed)
    numbers = typed.select(*[finite(F.col(n)).alias(n) if t == "double" else F.col(n) for n, t in TRIP_FIELDS])
    trips = with_routes(numbers.where(valid_typed_trip())).select("dropoff_datetime", "route")
    counts = routes.sliding_counts(trips)
    out = work_path(spark, "route_window_counts_from_files")
    q = routes.snapshot_sink(counts, routes.overwrite_table(out), out + "_checkpoint", mode="complete",
                             available_now=True)
    routes.run_until_drained(q)
    return spark.read.parquet(out)
