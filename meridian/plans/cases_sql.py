"""SQL statements (DuckDB dialect) of the results of case-panel jobs, over a view named ``case_panel``.

The wide panel is unpivoted with NULL cells kept; repeated location rows are exact
copies, so ``DISTINCT`` collapses them.
"""

_LONG = r"""WITH loc AS (SELECT DISTINCT * FROM case_panel),
long AS (SELECT province_state AS province, country_region AS country, lat, lon,
  CAST(strptime(day, 'd%Y_%m_%d') AS DATE) AS date, CAST(cumulative AS BIGINT) AS cumulative
  FROM loc UNPIVOT INCLUDE NULLS (cumulative FOR day IN (COLUMNS('^d\d{4}_\d{2}_\d{2}$'))))"""

_MONTHLY = _LONG + """,
snap AS (SELECT province, country, CAST(date_trunc('month', date) AS DATE) AS month,
  max_by(cumulative, date) AS snapshot, max(date) AS last_date
  FROM long WHERE cumulative IS NOT NULL GROUP BY 1, 2, 3),
inc AS (SELECT *, snapshot - coalesce(lag(snapshot) OVER (PARTITION BY province, country ORDER BY month), 0) AS increase,
  row_number() OVER (PARTITION BY province, country ORDER BY month) = 1 AS is_first FROM snap)"""

CASE_PANEL_LONG_SQL = _LONG + " SELECT province, country, lat, lon, date, cumulative FROM long"

COUNTRY_DAILY_TOTALS_SQL = _LONG + """ SELECT country, date, CAST(sum(cumulative) AS BIGINT) AS cumulative,
  CAST(count(cumulative) AS BIGINT) AS locations FROM long GROUP BY country, date"""

LOCATION_DAILY_INCREASE_SQL = _LONG + """ SELECT province, country, date, increase FROM (
  SELECT province, country, date,
    lead(cumulative) OVER (PARTITION BY province, country ORDER BY date) - cumulative AS increase
  FROM long WHERE cumulative IS NOT NULL) WHERE increase IS NOT NULL"""

LOCATION_MONTH_END_SQL = _MONTHLY + " SELECT province, country, month, last_date, snapshot AS cumulative FROM snap"

LOCATION_MONTHLY_INCREASE_SQL = _MONTHLY + " SELECT province, country, month, increase FROM inc"

LOCATION_MONTHLY_MEAN_SQL = _MONTHLY + """ SELECT province, country, month,
  CASE WHEN is_first THEN CAST(increase AS DOUBLE) ELSE increase / day(last_date) END AS mean_daily FROM inc"""

COUNTRY_MONTHLY_MEAN_SQL = _LONG + """,
totals AS (SELECT country, date, sum(cumulative) AS total FROM long GROUP BY country, date),
monthly AS (SELECT country, CAST(date_trunc('month', date) AS DATE) AS month,
  max_by(total, date) FILTER (WHERE total IS NOT NULL) AS snapshot,
  max(date) FILTER (WHERE total IS NOT NULL) AS last_date FROM totals GROUP BY 1, 2),
first_month AS (SELECT CAST(date_trunc('month', min(date)) AS DATE) AS m FROM long),
inc AS (SELECT monthly.*, monthly.month = first_month.m AS is_first,
  CASE WHEN monthly.month = first_month.m THEN snapshot
       ELSE snapshot - lag(snapshot) OVER (PARTITION BY country ORDER BY month) END AS increase
  FROM monthly, first_month)
SELECT country, month, CASE WHEN is_first THEN CAST(increase AS DOUBLE) ELSE increase / day(last_date) END AS mean_daily
FROM inc"""

# Every location against every other.
OUTBREAK_SOURCES_SQL = _LONG + """,
begun AS (SELECT province, country, any_value(lat) AS lat, any_value(lon) AS lon, min(date) AS onset FROM long
  WHERE cumulative >= 100 AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) GROUP BY province, country),
pairs AS (SELECT a.province, a.country, a.onset, b.province AS source_province, b.country AS source_country, b.onset AS source_onset,
  CASE WHEN b.onset IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) END AS distance_km
  FROM begun a LEFT JOIN begun b ON b.onset < a.onset)
SELECT province, country, onset, source_province, source_country, distance_km, CAST(onset - source_onset AS INTEGER) AS lag_days
FROM pairs QUALIFY row_number() OVER (PARTITION BY province, country
  ORDER BY round(distance_km, 6), source_country, source_province NULLS FIRST) = 1"""
