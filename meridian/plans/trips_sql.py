"""SQL statements (DuckDB dialect) of the results of the trip jobs, over a view named ``trip_feed``."""

from __future__ import annotations

from meridian.functions.trips import TRIP_FIELDS

_GRID = {"north": 41.47718278, "west": -74.916578, "south": 40.12971598, "east": -73.120778,
         "dlat": 0.004491556, "dlon": 0.005986}


def _field(i: int, name: str, dtype: str) -> str:
    raw = f"parts[{i + 1}]"
    if dtype == "double":
        return (f"CASE WHEN isfinite(TRY_CAST({raw} AS DOUBLE)) THEN TRY_CAST({raw} AS DOUBLE) END AS {name}")
    if dtype == "timestamp":
        return f"CAST(try_strptime({raw}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS {name}"
    return f"{raw} AS {name}"


_FIELDS = ",\n  ".join(_field(i, n, t) for i, (n, t) in enumerate(TRIP_FIELDS))

# Every record with its 17 typed fields, field count and raw drop-off text.
PARSED_SQL = f"""SELECT partition, "offset", timestamp, value, len(parts) AS n_fields, parts[4] AS dropoff_text,
  {_FIELDS}
FROM (SELECT partition, "offset", timestamp, value, string_split(coalesce(decode(value), ''), ',') AS parts
      FROM trip_feed WHERE topic = 'trips')"""

_VALID = f"""n_fields >= 17 AND regexp_full_match(dropoff_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
  AND dropoff_datetime IS NOT NULL AND trip_time > 0 AND trip_distance > 0 AND total_amount > 0
  AND pickup_longitude > {_GRID['west']} AND pickup_longitude < {_GRID['east']}
  AND pickup_latitude > {_GRID['south']} AND pickup_latitude < {_GRID['north']}
  AND dropoff_longitude > {_GRID['west']} AND dropoff_longitude < {_GRID['east']}
  AND dropoff_latitude > {_GRID['south']} AND dropoff_latitude < {_GRID['north']}"""

VALID_SQL = f"SELECT * FROM ({PARSED_SQL}) WHERE {_VALID}"

_COLS = ", ".join(n for n, _ in TRIP_FIELDS)


def _cell(lon: str, lat: str, factor: int = 1) -> str:
    dlat, dlon = _GRID["dlat"] / factor, _GRID["dlon"] / factor
    row = f"-CAST(ceil(({lat} - {_GRID['north']}) / {dlat}) AS BIGINT)"
    col = f"CAST(ceil(({lon} - ({_GRID['west']})) / {dlon}) AS BIGINT)"
    return f"CAST({row} AS VARCHAR) || '-' || CAST({col} AS VARCHAR)"


def _routes(factor: int = 1, source: str = VALID_SQL) -> str:
    p = _cell("pickup_longitude", "pickup_latitude", factor)
    d = _cell("dropoff_longitude", "dropoff_latitude", factor)
    return f"""SELECT "offset", timestamp, value, dropoff_datetime, {p} AS pickup_cell, {d} AS dropoff_cell,
  {p} || '/' || {d} AS route FROM ({source})"""


def _window_counts(routes_sql: str) -> str:
    return f"""WITH r AS ({routes_sql}),
w AS (SELECT route, (floor(epoch_us(dropoff_datetime) / 600000000) * 600000000 - k * 600000000) AS s
      FROM r, (SELECT unnest([0, 1, 2]) AS k))
SELECT make_timestamp(CAST(s AS BIGINT)) AS window_start, make_timestamp(CAST(s + 1800000000 AS BIGINT)) AS window_end,
  route, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY s, route"""


TRIP_PARSE_SQL = f"SELECT partition, \"offset\", {_COLS} FROM ({PARSED_SQL})"

TRIP_VALID_FILTER_SQL = f"SELECT partition, \"offset\", {_COLS} FROM ({VALID_SQL})"

TRIP_FEED_DECODE_SQL = """SELECT partition, "offset", timestamp, decode(key) AS key, coalesce(decode(value), '') AS line
FROM trip_feed WHERE topic = 'trips'"""

TRIP_CELLS_SQL = f"SELECT \"offset\", dropoff_datetime, pickup_cell, dropoff_cell, route FROM ({_routes()})"

TRIP_CELLS_XY_SQL = f"""SELECT "offset",
  CAST(CAST(ceil((pickup_longitude - ({_GRID['west']})) / {_GRID['dlon']}) AS BIGINT) AS VARCHAR) || '-' ||
  CAST(CAST(ceil(({_GRID['north']} - pickup_latitude) / {_GRID['dlat']}) AS BIGINT) AS VARCHAR) AS pickup_cell,
  CAST(CAST(ceil((dropoff_longitude - ({_GRID['west']})) / {_GRID['dlon']}) AS BIGINT) AS VARCHAR) || '-' ||
  CAST(CAST(ceil(({_GRID['north']} - dropoff_latitude) / {_GRID['dlat']}) AS BIGINT) AS VARCHAR) AS dropoff_cell
FROM ({VALID_SQL})"""

ROUTE_WINDOW_COUNTS_SQL = _window_counts(_routes())

# Records arrive hour by hour; trips are late for windows that end before the latest earlier drop-off less 30 minutes.
ROUTE_WINDOW_COUNTS_WITHOUT_LATE_SQL = f"""WITH r AS (SELECT *, floor(epoch(timestamp) / 3600) AS hour FROM ({_routes()})),
h AS (SELECT hour, max(max(dropoff_datetime)) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM r GROUP BY hour),
w AS (SELECT route, hour, make_timestamp(CAST(floor(epoch_us(dropoff_datetime) / 600000000) * 600000000 - k * 600000000 AS BIGINT)) AS s
      FROM r, (SELECT unnest([0, 1, 2]) AS k))
SELECT s AS window_start, s + INTERVAL 30 MINUTE AS window_end, route, CAST(count(*) AS BIGINT) AS count
FROM w JOIN h USING (hour) WHERE latest IS NULL OR s + INTERVAL 30 MINUTE > latest - INTERVAL 30 MINUTE GROUP BY s, route"""

ROUTE_WINDOW_COUNTS_DEDUP_SQL = _window_counts(
    f"SELECT * FROM ({_routes()}) QUALIFY row_number() OVER (PARTITION BY value ORDER BY \"offset\") = 1")


def _top10(counts_sql: str) -> str:
    return f"""SELECT window_start, window_end, route, count FROM ({counts_sql})
ORDER BY window_start DESC, count DESC, route ASC LIMIT 10"""


FREQUENT_ROUTES_SQL = _top10(ROUTE_WINDOW_COUNTS_SQL)

FREQUENT_ROUTES_FINE_SQL = _top10(_window_counts(_routes(factor=2)))

FREQUENT_ROUTES_FROM_OFFSET_SQL = _top10(_window_counts(_routes(
    source=f"SELECT * FROM ({VALID_SQL}) WHERE partition = 0 AND \"offset\" >= 15250000")))

FREQUENT_ROUTES_PER_WINDOW_SQL = f"""SELECT window_start, window_end, rank, route, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, route) AS INT) AS rank
  FROM ({ROUTE_WINDOW_COUNTS_SQL})) WHERE rank <= 10"""

BUSIEST_ROUTES_SQL = f"""WITH r AS ({_routes()}), c AS (SELECT route, CAST(count(*) AS BIGINT) AS est_count FROM r GROUP BY route)
SELECT route, est_count FROM c WHERE est_count >= 0.00075 * (SELECT count(*) FROM r)"""


PROFITABLE_TAXI_AREAS_SQL = """
WITH lines AS (SELECT string_split(decode(value), ',') AS f FROM trip_feed),
typed AS (SELECT f[1] AS medallion, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS picked, try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS dropped,
    try_cast(f[5] AS DOUBLE) AS secs, try_cast(f[6] AS DOUBLE) AS miles, try_cast(f[7] AS DOUBLE) AS x1, try_cast(f[8] AS DOUBLE) AS y1,
    try_cast(f[9] AS DOUBLE) AS x2, try_cast(f[10] AS DOUBLE) AS y2, try_cast(f[12] AS DOUBLE) AS fare, try_cast(f[15] AS DOUBLE) AS tip,
    try_cast(f[17] AS DOUBLE) AS total FROM lines
  WHERE len(f) >= 17 AND regexp_full_match(f[3], '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') AND regexp_full_match(f[4], '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')),
trips AS (SELECT medallion, picked, dropped, fare + tip AS earned,
    (-ceil((y1 - 41.47718278) / 0.004491556))::BIGINT || '-' || ceil((x1 + 74.916578) / 0.005986)::BIGINT AS from_cell,
    (-ceil((y2 - 41.47718278) / 0.004491556))::BIGINT || '-' || ceil((x2 + 74.916578) / 0.005986)::BIGINT AS to_cell
  FROM typed WHERE picked IS NOT NULL AND dropped IS NOT NULL AND isfinite(secs) AND secs > 0 AND isfinite(miles) AND miles > 0
    AND isfinite(total) AND total > 0 AND isfinite(fare) AND isfinite(tip)
    AND x1 > -74.916578 AND x1 < -73.120778 AND x2 > -74.916578 AND x2 < -73.120778
    AND y1 > 40.12971598 AND y1 < 41.47718278 AND y2 > 40.12971598 AND y2 < 41.47718278),
placed AS (SELECT *, time_bucket(INTERVAL 10 minutes, dropped, TIMESTAMP '1970-01-01') - k * INTERVAL 10 minutes AS start FROM trips, range(3) r(k)),
profits AS (SELECT start, from_cell AS cell, count(*) AS trips, median(earned) AS profit FROM placed GROUP BY ALL),
waiting AS (SELECT start, to_cell AS cell, count(DISTINCT medallion) AS empty_taxis FROM placed p
  WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.medallion = p.medallion AND t.picked > p.dropped AND t.picked < p.start + INTERVAL 30 minutes) GROUP BY ALL)
SELECT start AS window_start, start + INTERVAL 30 minutes AS window_end, cell, coalesce(trips, 0) AS trips, profit,
  coalesce(empty_taxis, 0) AS empty_taxis, profit / empty_taxis AS profitability
FROM profits FULL JOIN waiting USING (start, cell)
"""

# One row per distinct record value, with the number of records that carry it.
TRIP_ARCHIVE_SQL = f"""SELECT min("offset") AS first_offset, CAST(count(*) AS BIGINT) AS deliveries,
  any_value(medallion) AS medallion, any_value(hack_license) AS hack_license,
  any_value(dropoff_datetime) AS dropoff_datetime, any_value(total_amount) AS total_amount
FROM ({VALID_SQL}) GROUP BY value"""

# Seconds under way are counted by what each trip adds to the latest drop-off so far.
DRIVER_SHIFTS_SQL = f"""WITH trips AS (
  SELECT value, any_value(hack_license) AS hack_license, any_value(pickup_datetime) AS picked, any_value(dropoff_datetime) AS dropped,
    any_value(total_amount) AS total_amount
  FROM ({PARSED_SQL}) WHERE hack_license <> '' AND total_amount IS NOT NULL AND pickup_datetime <= dropoff_datetime GROUP BY value),
o AS (SELECT *, max(dropped) OVER (PARTITION BY hack_license ORDER BY picked, dropped, value
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM trips),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR picked >= before + INTERVAL 4 hours)
  OVER (PARTITION BY hack_license ORDER BY picked, dropped, value ROWS UNBOUNDED PRECEDING) AS shift FROM o)
SELECT hack_license, min(picked) AS shift_start, max(dropped) AS shift_end, count(*) AS trips,
  CAST(sum(greatest(0, epoch(dropped) - epoch(greatest(picked, before)))) AS BIGINT) AS busy_seconds, sum(total_amount) AS revenue
FROM s GROUP BY hack_license, shift"""
