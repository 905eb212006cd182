"""Case-count jobs over the wide cumulative panel.

The panel has one row per reporting location and one running-total column per
day. Every job starts the same way: collapse repeated location rows (the single
shuffle over wide rows, which also hash-partitions the data by location) and
unpivot into ``(province, country, lat, lon, date, cumulative)``. Per-location
windows then reuse that partitioning; per-country and per-continent sums are
combined map-side before they shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.continents import continent_of, register_continent_function
from meridian.operators import series
from meridian.operators.clustering import kmeans_1d, quantile_seeds
from meridian.operators.hulls import convex_hull_by_group
from meridian.operators.nearest import nearest_earlier
from meridian.operators.tables import join_null_safe, minmax_by_group, pivot_report
from meridian.session import work_path
from meridian.sources.files import csv_sink, read_table, write_table
from meridian.sources.panel import PANEL_ID_COLUMNS, csv_panel, day_columns, distinct_locations, explode_days, explode_increases, first_date_reaching, increase_slope, pack_days

LOC = ["province", "country"]
WEEK_ORIGIN = dt.date(2020, 1, 22)


# ---------------------------------------------------------------- loading

def load_panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_panel")


def locations(panel: DataFrame) -> DataFrame:
    """Distinct location rows (ids only) with the key renamed to (province, country)."""
    ids = panel.select(*PANEL_ID_COLUMNS)
    dedup = distinct_locations(ids, ["province_state", "country_region"])
    return dedup.withColumnsRenamed({"province_state": "province", "country_region": "country"})


def packed_panel(panel: DataFrame, with_continent: bool = False) -> tuple[DataFrame, list[str], list[dt.date]]:
    """One row per distinct location, with all its days in one array; also the id columns and the days' dates.

    The day columns are packed before the repeated rows are collapsed, so that shuffle moves
    one array per row and its aggregate keeps three values, not hundreds of columns.
    """
    packed, dates = pack_days(panel, PANEL_ID_COLUMNS)
    locs = distinct_locations(packed, ["province_state", "country_region"]).withColumnsRenamed(
        {"province_state": "province", "country_region": "country"})
    ids = ["province", "country", "lat", "lon"]
    if with_continent:
        # Labelled once per location, before the explode multiplies rows by the days.
        locs = locs.withColumn("continent", continent_of("lat", "lon"))
        ids = ids + ["continent"]
    return locs, ids, dates


def packed_dates(panel: DataFrame) -> list[dt.date]:
    """The dates of the positions in a packed panel's arrays."""
    return [d for _, d in day_columns(panel, PANEL_ID_COLUMNS)]


def long_panel(panel: DataFrame, with_continent: bool = False) -> DataFrame:
    """One row per distinct location and day; NULL cells stay as NULL rows."""
    return explode_days(*packed_panel(panel, with_continent))


def first_month(panel: DataFrame) -> dt.date:
    """First calendar month covered by the panel's day columns (from the schema)."""
    first_day = min(d for _, d in day_columns(panel, PANEL_ID_COLUMNS))
    return first_day.replace(day=1)


def case_panel_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide panel as dated observations: one row per location and day."""
    return long_panel(load_panel(spark, folder)).select(
        "province", "country", "lat", "lon", "date", "cumulative"
    )


# ---------------------------------------------------------------- daily

def location_increases(panel: DataFrame, with_continent: bool = False) -> DataFrame:
    """Forward daily increase of every location over its observed days."""
    return explode_increases(*packed_panel(panel, with_continent))


def country_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals summed over each country's locations, per day."""
    return series.sum_panel(
        long_panel(load_panel(spark, folder)), ["country"], "date", "cumulative", count_out="locations"
    )


def location_daily_increase(spark: SparkSession, folder: str) -> DataFrame:
    """New cases per location and day (forward difference, corrections kept)."""
    return location_increases(load_panel(spark, folder)).select(*LOC, "date", "increase")


def location_slopes(panel: DataFrame) -> DataFrame:
    """Per location: n daily increases and their least-squares slope against position, beside the packed days.

    Every location gets a row, even with no increase.
    """
    n, slope = increase_slope()
    return packed_panel(panel)[0].withColumns({"n": n, "slope": slope})


def location_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of daily new cases for every location."""
    return location_slopes(load_panel(spark, folder)).select(*LOC, "lat", "lon", "n", "slope")


def _rank_slopes(slopes: DataFrame, k: int) -> DataFrame:
    score = F.round(F.col("slope"), 9)
    ties = [F.col("country").asc(), F.col("province").asc_nulls_first()]
    return series.top_k(slopes, score, ties, k, "rank")


def top_trending(panel: DataFrame, k: int = 100) -> DataFrame:
    return _rank_slopes(location_slopes(panel), k)


def top_trending_locations(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k locations whose daily new cases trend up most steeply."""
    return top_trending(load_panel(spark, folder), k).select("rank", *LOC, "lat", "lon", "slope")


def location_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct location with its continent label."""
    locs = locations(load_panel(spark, folder))
    return locs.select(*LOC, "lat", "lon", continent_of("lat", "lon").alias("continent"))


def continent_daily_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases summed per continent over all locations."""
    inc = location_increases(load_panel(spark, folder), with_continent=True)
    return inc.groupBy("continent", "date").agg(
        F.sum("increase").alias("increase"), F.count("increase").alias("locations")
    )


def country_weekly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean, spread and extremes of each country's daily new cases."""
    inc = location_increases(load_panel(spark, folder))
    daily = inc.groupBy("country", "date").agg(F.sum("increase").alias("daily"))
    return series.weekly_stats(daily, ["country"], "date", "daily", WEEK_ORIGIN, count_out="days").select(
        "country", "week", "days", "mean", "std", "max", "min"
    )


def _continent_weekly(increases: DataFrame) -> DataFrame:
    daily = increases.groupBy("continent", "date").agg(F.sum("increase").alias("daily"))
    return series.weekly_stats(daily, ["continent"], "date", "daily", WEEK_ORIGIN).select(
        "continent", "week", "mean", "std", "max", "min"
    )


def continent_weekly_stats(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Weekly continent statistics of the summed daily increases of the k steepest locations.

    The panel is read once: the k chosen rows bring their days along, and only these are
    labelled and laid out by day.
    """
    panel = load_panel(spark, folder)
    top = top_trending(panel, k).withColumn("continent", continent_of("lat", "lon"))
    return _continent_weekly(explode_increases(top, ["continent"], packed_dates(panel)))


def continent_weekly_stats_all(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly continent statistics of daily new cases over every location."""
    return _continent_weekly(location_increases(load_panel(spark, folder), with_continent=True))


# ---------------------------------------------------------------- monthly

def location_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of each location on the last reported day of every month."""
    long = long_panel(load_panel(spark, folder))
    return series.month_end_snapshot(long, LOC, "date", "cumulative").select(
        *LOC, "month", "last_date", "cumulative"
    )


def location_monthly(panel: DataFrame) -> DataFrame:
    """Per location and reported month: snapshot, increase and mean daily new cases.

    The increase is the snapshot minus the previous reported month's; the first
    reported month keeps its snapshot and its mean is not divided by its days.
    """
    snaps = series.month_end_snapshot(long_panel(panel), LOC, "date", "cumulative", out="snapshot")
    w = Window.partitionBy(*LOC).orderBy("month")
    return snaps.withColumns({
        "increase": F.col("snapshot") - F.lag("snapshot", 1, 0).over(w),
        "__first": F.row_number().over(w) == 1,
    }).withColumn(
        "mean_daily",
        F.when(F.col("__first"), F.col("increase").cast("double")).otherwise(
            F.col("increase") / F.dayofmonth("last_date")
        ),
    ).drop("__first")


def location_monthly_increase(spark: SparkSession, folder: str) -> DataFrame:
    """New cases per location and reported month, from month-end totals."""
    return location_monthly(load_panel(spark, folder)).select(*LOC, "month", "increase")


def location_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily new cases per location and month; the first month is not divided."""
    return location_monthly(load_panel(spark, folder)).select(*LOC, "month", "mean_daily")


def monthly_mean_by_country(panel: DataFrame, countries: Sequence[str] | None = None,
                            recode: dict[str, str] | None = None) -> DataFrame:
    """Mean daily new cases per country and calendar month.

    Per country and date the total sums its locations' reported totals (NULL when
    none reports). The month's snapshot is the total on its latest date with a
    total; the increase is the snapshot minus the previous calendar month's (NULL
    propagates), the panel's first month keeping its snapshot, and the mean divides
    by that date's day of month, except in the first month.
    """
    start = first_month(panel)
    long = long_panel(panel)
    if recode:
        expr = F.col("country")
        cases = None
        for src, dst in recode.items():
            cases = F.when(expr == src, F.lit(dst)) if cases is None else cases.when(expr == src, F.lit(dst))
        long = long.withColumn("country", cases.otherwise(expr))
    if countries is not None:
        long = long.where(F.col("country").isin(list(dict.fromkeys(countries))))
    totals = series.sum_panel(long, ["country"], "date", "cumulative", out="total")
    reported = F.when(F.col("total").isNotNull(), F.col("date"))
    monthly = totals.groupBy("country", F.trunc("date", "month").alias("month")).agg(
        F.max_by("total", reported).alias("snapshot"), F.max(reported).alias("last_date")
    )
    w = Window.partitionBy("country").orderBy("month")
    is_first = F.col("month") == F.lit(start)
    increase = F.when(is_first, F.col("snapshot")).otherwise(F.col("snapshot") - F.lag("snapshot").over(w))
    return monthly.withColumn("increase", increase).withColumn(
        "mean_daily",
        F.when(is_first, F.col("increase").cast("double")).otherwise(F.col("increase") / F.dayofmonth("last_date")),
    ).select("country", "month", "mean_daily")


def country_monthly_mean(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Mean daily new cases per country and month, also written as a month x country CSV report."""
    return written_monthly_mean(load_panel(spark, folder), report_path)


def country_monthly_mean_from_csv(spark: SparkSession, path: str, report_path: str | None = None) -> DataFrame:
    """``country_monthly_mean`` of a panel kept as headed CSV files with M/d/yy day columns."""
    return written_monthly_mean(csv_panel(spark, path), report_path)


def written_monthly_mean(panel: DataFrame, report_path: str | None = None) -> DataFrame:
    """Monthly means per country, written as a table and as a report."""
    spark = panel.sparkSession
    # The result is written once and read back, so the report and the caller reuse
    # it instead of recomputing the panel pipeline for each.
    table = write_table(monthly_mean_by_country(panel), work_path(spark, "country_monthly_mean"))
    result = spark.read.parquet(table)
    write_month_report(result, report_path or work_path(spark, "country_monthly_mean_report"))
    return result


def write_month_report(result: DataFrame, path: str) -> str:
    """Month x country layout of a monthly result, as one headed CSV file."""
    labels = [r[0] for r in result.select("country").distinct().orderBy("country").collect()]
    wide = pivot_report(
        result.withColumn("month", F.date_format("month", "yyyy-MM")), "month", "country", "mean_daily", labels
    )
    return csv_sink(wide.coalesce(1), path)


def selected_country_monthly_mean(spark: SparkSession, folder: str,
                                  countries: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """Monthly mean daily new cases for a list of countries.

    Without a list, the ``n`` countries with the most and the ``n`` with the fewest
    cases on the panel's last day are chosen.
    """
    panel = load_panel(spark, folder)
    if countries is None:
        countries = busiest_and_quietest_countries(panel, n)
    return monthly_mean_by_country(panel, countries=countries)


def busiest_and_quietest_countries(panel: DataFrame, n: int) -> list[str]:
    """The n countries with the largest and the n with the smallest latest total."""
    latest = series.month_end_snapshot(long_panel(panel), LOC, "date", "cumulative")
    last = latest.groupBy(*LOC).agg(F.max_by("cumulative", "month").alias("total"))
    per_country = last.groupBy("country").agg(F.sum("total").alias("total"))
    top = per_country.orderBy(F.col("total").desc(), "country").limit(n).collect()
    bottom = per_country.orderBy(F.col("total").asc(), "country").limit(n).collect()
    return list(dict.fromkeys([r["country"] for r in top + bottom]))


def recoded_country_monthly_mean(spark: SparkSession, folder: str,
                                 source: str | None = None, target: str | None = None) -> DataFrame:
    """Monthly mean daily new cases after folding country ``source`` into ``target``.

    Without names, the country with the fewest locations is folded into the one
    with the most (ties by name).
    """
    panel = load_panel(spark, folder)
    if source is None or target is None:
        counts = locations(panel).groupBy("country").count()
        most = counts.orderBy(F.col("count").desc(), "country").first()
        fewest = counts.orderBy(F.col("count").asc(), "country").first()
        source, target = fewest["country"], most["country"]
    return monthly_mean_by_country(panel, recode={source: target})


def continent_sql_function(spark: SparkSession, folder: str, name: str = "continent_label") -> DataFrame:
    """Register the continent lookup for SQL under ``name`` and label every location with it."""
    register_continent_function(spark, name)
    view = f"{name}_locations"
    locations(load_panel(spark, folder)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT province, country, {name}(lat, lon) AS continent FROM {view}")


# ---------------------------------------------------------------- clustering

def monthly_mean_normalized_frame(panel: DataFrame) -> DataFrame:
    monthly = location_monthly(panel).select(*LOC, "month", "mean_daily")
    return minmax_by_group(monthly, ["month"], "mean_daily", "normalized")


def monthly_mean_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max normalised monthly mean daily new cases of every location, per month."""
    return monthly_mean_normalized_frame(load_panel(spark, folder))


def monthly_location_clusters(spark: SparkSession, folder: str, k: int = 4, max_iter: int = 20) -> DataFrame:
    """Per month, one-dimensional k-means of all locations' normalised monthly means."""
    points = _written(monthly_mean_normalized_frame(load_panel(spark, folder)).select(*LOC, "month", "normalized"), "cluster_points")
    seeds = quantile_seeds(points, ["month"], "normalized", k)
    clustered = kmeans_1d(points, ["month"], "normalized", seeds, pseudo_count=1, max_iter=max_iter, stop="centroids")
    return clustered.select(*LOC, "month", "normalized", "cluster", "centroid")


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read, and return it."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, work_path(df.sparkSession, name)))


# Seed positions of the four centroids among the 50 ranked locations: the rows a
# seeded random draw of 4 out of 50 picks, kept so that labels stay comparable.
TOP50_SEED_POSITIONS = [13, 39, 30, 45]


def monthly_clusters_frame(panel: DataFrame, top: int = 50, k: int = 4, max_iter: int = 20,
                           seed_positions: Sequence[int] = TOP50_SEED_POSITIONS, month: dt.date | None = None) -> DataFrame:
    """Cluster, month by month (or one ``month`` only), the monthly means of the ``top`` steepest locations.

    Locations are ranked by the least-squares slope of their monthly increases; the
    chosen ones are numbered 0..top-1 and their monthly means normalised per month.
    """
    # Ranking, means and seeds all come from this table, so that it is worked out once.
    monthly = _written(location_monthly(panel), "location_monthly")
    slopes = series.trend_slope(monthly, LOC, "month", "increase", out="slope")
    info = locations(panel).select(*LOC, "lat", "lon")
    ranked = _rank_slopes(slopes, top).withColumn("number", F.col("rank") - 1).select(*LOC, "slope", "number")
    # At most ``top`` rows: broadcast to the per-location monthly table.
    chosen = F.broadcast(join_null_safe(ranked, info, LOC))
    means = join_null_safe(monthly.select(*LOC, "month", "mean_daily"), chosen, LOC).select(
        *LOC, "lat", "lon", "slope", "number", "month", "mean_daily")
    if month is not None:
        means = means.where(F.col("month") == F.lit(month))
    points = _written(minmax_by_group(means, ["month"], "mean_daily", "normalized"), "cluster_points")
    picks = F.array(*[F.lit(p) for p in seed_positions])
    seeds = points.where(F.array_contains(picks, F.col("number"))).select(
        "month", (F.array_position(picks, F.col("number")) - 1).cast("int").alias("idx"),
        F.col("normalized").alias("centroid"),
    )
    return kmeans_1d(points, ["month"], "normalized", seeds, pseudo_count=1, max_iter=max_iter, stop="mean", most_values=top)


def monthly_clusters(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """Top-50 monthly clustering; a headed CSV file of the labelled locations is written beside it."""
    clustered = monthly_clusters_frame(load_panel(spark, folder)).select(
        *LOC, "lat", "lon", "slope", "month", "cluster"
    )
    path = report_path or work_path(spark, "monthly_clusters_report")
    table = spark.read.schema(clustered.schema).parquet(write_table(clustered, work_path(spark, "monthly_clusters")))
    csv_sink(table.orderBy("month", "country", "province").coalesce(1), path)
    return table


def cluster_hulls(spark: SparkSession, folder: str, month: dt.date | None = None) -> DataFrame:
    """Hull vertices of each top-50 cluster in (slope, monthly mean) space for the last month."""
    panel = load_panel(spark, folder)
    if month is None:
        month = max(d for _, d in day_columns(panel, PANEL_ID_COLUMNS)).replace(day=1)
    last = monthly_clusters_frame(panel, month=month)
    return convex_hull_by_group(
        last.select("cluster", F.col("slope").alias("x"), F.col("mean_daily").alias("y")), ["cluster"], "x", "y"
    )


# ---------------------------------------------------------------- spread

def outbreak_sources(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Where the outbreak may have come from: each location's nearest one that had ``threshold`` cases earlier.

    Locations that never had so many cases or have no place on the map (missing or zero coordinates) take no
    part. The source is NULL where no other location was earlier.
    """
    locs, _, dates = packed_panel(load_panel(spark, folder))
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    # Sources at the same distance are told apart by country, then province.
    begun = locs.where(placed).select(F.struct("country", "province").alias("id"), "lat", "lon",
                                      first_date_reaching(threshold, dates).alias("onset")).where("onset is not null")
    begun = spark.read.parquet(write_table(begun, work_path(spark, "outbreak_onsets")))
    found = begun.join(nearest_earlier(begun, "onset"), "id", "left")
    return found.select("id.province", "id.country", "onset", F.col("source_id.province").alias("source_province"),
                        F.col("source_id.country").alias("source_country"), "distance_km",
                        F.date_diff("onset", "source_order").alias("lag_days"))
