"""SQL statements (DuckDB dialect) of the results of the retail jobs, over views named like the tables.

Each statement states the job's result directly, with the holiday fan-out
written as the literal left join, so tests can compare the Spark jobs with it.
"""

from __future__ import annotations

from meridian.sources.retail import RETAIL_TABLES

# Sales rows left-joined to the holiday calendar: one row per sale and holiday on its date.
_FANOUT = "store_sales_daily s LEFT JOIN holiday_calendar h ON s.date = h.date"

_CALENDAR = """CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  CAST(weekofyear(date) AS INT) AS week, CAST(quarter(date) AS INT) AS quarter,
  CAST(day(date) AS INT) AS day, CAST(isodow(date) - 1 AS INT) AS day_of_week, dayname(date) AS day_name"""

FAMILY_LIST_SQL = "SELECT family, CAST(count(*) AS BIGINT) AS rows FROM store_sales_daily GROUP BY family"

FAMILY_COUNT_SQL = """SELECT CAST(count(DISTINCT family) AS BIGINT) AS families,
  CAST(count(DISTINCT store_nbr) AS BIGINT) AS stores FROM store_sales_daily"""

STORES_PER_CITY_SQL = """SELECT m.city, CAST(count(DISTINCT s.store_nbr) AS BIGINT) AS stores
FROM (SELECT DISTINCT store_nbr FROM store_sales_daily) s JOIN store_master m ON s.store_nbr = m.store_nbr
GROUP BY m.city"""

SALES_DATE_RANGE_SQL = """SELECT 'store_sales_daily' AS table_name, min(date) AS first_date, max(date) AS last_date,
  CAST(count(DISTINCT date) AS BIGINT) AS days FROM store_sales_daily
UNION ALL
SELECT 'store_sales_future', min(date), max(date), CAST(count(DISTINCT date) AS BIGINT) FROM store_sales_future"""

SALES_CALENDAR_FEATURES_SQL = f"""SELECT id, date, {_CALENDAR}
FROM (SELECT DISTINCT id, date FROM store_sales_daily)"""

FUTURE_WITH_STORES_SQL = """SELECT f.id, f.date, f.store_nbr, f.family, f.onpromotion, m.city, m.state,
  m.type AS store_type, m.cluster, CAST(year(f.date) AS INT) AS year, CAST(month(f.date) AS INT) AS month,
  CAST(day(f.date) AS INT) AS day, CAST(isodow(f.date) - 1 AS INT) AS day_of_week, dayname(f.date) AS day_name
FROM store_sales_future f LEFT JOIN store_master m ON f.store_nbr = m.store_nbr"""

FAMILY_YEARLY_MEAN_SQL = f"""SELECT s.family, CAST(year(s.date) AS INT) AS year, avg(s.sales) AS mean_sales,
  CAST(count(*) AS BIGINT) AS rows FROM {_FANOUT} GROUP BY 1, 2"""

FAMILY_MONTHLY_MEAN_SQL = f"""SELECT s.family, CAST(year(s.date) AS INT) AS year, CAST(month(s.date) AS INT) AS month,
  avg(s.sales) AS mean_sales, CAST(count(*) AS BIGINT) AS rows FROM {_FANOUT} GROUP BY 1, 2, 3"""

ISO_WEEK_MEAN_SQL = f"""SELECT CAST(weekofyear(s.date) AS INT) AS week, avg(s.sales) AS mean_sales,
  CAST(count(*) AS BIGINT) AS rows FROM {_FANOUT} GROUP BY 1"""

WEEKDAY_MEAN_SQL = f"""WITH m AS (SELECT CAST(isodow(s.date) - 1 AS INT) AS day_of_week, avg(s.sales) AS mean_sales,
  count(*) AS rows FROM {_FANOUT} GROUP BY 1),
d AS (SELECT CAST(range AS INT) AS day_of_week,
  ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][range + 1] AS day_name FROM range(7))
SELECT d.day_of_week, d.day_name, m.mean_sales, CAST(coalesce(m.rows, 0) AS BIGINT) AS rows
FROM d LEFT JOIN m ON d.day_of_week = m.day_of_week"""

STORE_ATTRIBUTE_MEAN_SQL = f"""WITH j AS (SELECT s.sales, m.type, m.city, CAST(m.cluster AS VARCHAR) AS cluster
  FROM {_FANOUT} JOIN store_master m ON s.store_nbr = m.store_nbr)
SELECT 'type' AS attribute, type AS value, avg(sales) AS mean_sales, CAST(count(*) AS BIGINT) AS rows FROM j GROUP BY type
UNION ALL SELECT 'city', city, avg(sales), CAST(count(*) AS BIGINT) FROM j GROUP BY city
UNION ALL SELECT 'cluster', cluster, avg(sales), CAST(count(*) AS BIGINT) FROM j GROUP BY cluster"""

_STORE_TOTALS = f"""SELECT s.store_nbr, CAST(coalesce(sum(s.onpromotion), 0) AS BIGINT) AS total_promotions,
  CAST(coalesce(sum(s.sales), 0) AS DOUBLE) AS total_sales FROM {_FANOUT} GROUP BY s.store_nbr"""

PROMOTION_VS_SALES_SQL = _STORE_TOTALS

STORE_SALES_RANK_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, store_nbr) AS INT) AS rank,
  store_nbr, total_sales FROM ({_STORE_TOTALS})"""

STORE_PROMOTION_RANK_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total_promotions DESC, store_nbr) AS INT) AS rank,
  store_nbr, total_promotions FROM ({_STORE_TOTALS})"""

# One row per series and month of its first-to-last span, NULL where no sale is known.
_MONTHLY = f"""WITH j AS (SELECT s.store_nbr, s.family, last_day(s.date) AS month_end, s.sales FROM {_FANOUT}),
agg AS (SELECT store_nbr, family, month_end, avg(sales) AS mean_sales, count(*) AS rows FROM j GROUP BY 1, 2, 3),
b AS (SELECT store_nbr, family, min(month_end) AS lo, max(month_end) AS hi FROM agg GROUP BY 1, 2),
span AS (SELECT store_nbr, family, last_day(CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
  CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM b),
monthly AS (SELECT span.store_nbr, span.family, span.month_end, agg.mean_sales,
  CAST(coalesce(agg.rows, 0) AS BIGINT) AS rows
  FROM span LEFT JOIN agg ON span.store_nbr = agg.store_nbr AND span.family = agg.family
  AND span.month_end = agg.month_end)"""

_NATIONAL = f"""WITH j AS (SELECT last_day(s.date) AS month_end, s.sales FROM {_FANOUT}),
agg AS (SELECT month_end, avg(sales) AS mean_sales FROM j GROUP BY 1),
span AS (SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', min(month_end)) AS TIMESTAMP),
  CAST(date_trunc('month', max(month_end)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM agg),
monthly AS (SELECT span.month_end, agg.mean_sales FROM span LEFT JOIN agg ON span.month_end = agg.month_end)"""

MONTHLY_MEAN_SALES_SQL = _MONTHLY + " SELECT store_nbr, family, month_end, mean_sales, rows FROM monthly"

NATIONAL_MONTHLY_MEAN_SQL = _NATIONAL + " SELECT month_end, mean_sales FROM monthly"

MONTHLY_SALES_SEASONAL_DIFFERENCE_SQL = _MONTHLY + """ SELECT store_nbr, family, month_end, mean_sales AS value,
  mean_sales - lag(mean_sales, 12) OVER (PARTITION BY store_nbr, family ORDER BY month_end) AS diff FROM monthly"""

NATIONAL_SEASONAL_DIFFERENCE_SQL = _NATIONAL + """ SELECT month_end, mean_sales AS value,
  mean_sales - lag(mean_sales, 12) OVER (ORDER BY month_end) AS diff FROM monthly"""

SALES_TRAIN_TEST_SPLIT_SQL = _MONTHLY + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY month_end) AS rn FROM monthly),
kept AS (SELECT store_nbr, family, month_end, mean_sales AS value,
  CAST(row_number() OVER (PARTITION BY store_nbr, family ORDER BY month_end) AS INT) AS position
  FROM numbered WHERE rn > 1 AND mean_sales IS NOT NULL)
SELECT store_nbr, family, month_end, value, position,
  CASE WHEN position <= 38 THEN 'train' ELSE 'test' END AS split FROM kept"""

NAIVE_FORECAST_RMSE_SQL = _MONTHLY + """,
p AS (SELECT store_nbr, family, mean_sales AS actual,
  lag(mean_sales) OVER (PARTITION BY store_nbr, family ORDER BY month_end) AS forecast FROM monthly)
SELECT store_nbr, family, CAST(count(power(actual - forecast, 2)) AS BIGINT) AS n,
  sqrt(avg(power(actual - forecast, 2))) AS rmse FROM p GROUP BY 1, 2"""

NATIONAL_NAIVE_RMSE_SQL = _NATIONAL + """,
p AS (SELECT mean_sales AS actual, lag(mean_sales) OVER (ORDER BY month_end) AS forecast FROM monthly)
SELECT CAST(count(power(actual - forecast, 2)) AS BIGINT) AS n, sqrt(avg(power(actual - forecast, 2))) AS rmse FROM p"""

_ENRICH = """SELECT s.id, s.date, s.store_nbr, s.family, s.sales, s.onpromotion, h.type AS holiday_type, h.locale,
  h.locale_name, h.description, h.transferred, o.dcoilwtico, m.city, m.state, m.type AS store_type, m.cluster,
  t.transactions, CAST(year(s.date) AS INT) AS year, CAST(month(s.date) AS INT) AS month,
  CAST(weekofyear(s.date) AS INT) AS week, CAST(quarter(s.date) AS INT) AS quarter, CAST(day(s.date) AS INT) AS day,
  CAST(isodow(s.date) - 1 AS INT) AS day_of_week, dayname(s.date) AS day_name
FROM store_sales_daily s LEFT JOIN holiday_calendar h ON s.date = h.date
LEFT JOIN {oil} o ON s.date = o.date
LEFT JOIN store_master m ON s.store_nbr = m.store_nbr
LEFT JOIN store_traffic t ON s.date = t.date AND s.store_nbr = t.store_nbr"""

ENRICHED_SALES_SQL = _ENRICH.format(oil="oil_daily")

# Oil prices in date order: a NULL first price takes the second row's value, then
# gaps are interpolated by row position between the nearest known prices.
_OIL_FILLED = """WITH r AS (SELECT date, dcoilwtico, row_number() OVER (ORDER BY date) AS r FROM oil_daily),
f AS (SELECT date, dcoilwtico, r, CASE WHEN r = 1 AND dcoilwtico IS NULL
  THEN lead(dcoilwtico) OVER (ORDER BY r) ELSE dcoilwtico END AS v FROM r),
k AS (SELECT *, CASE WHEN v IS NOT NULL THEN r END AS kr FROM f),
n AS (SELECT *,
  last_value(kr IGNORE NULLS) OVER (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
  last_value(v IGNORE NULLS) OVER (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
  first_value(kr IGNORE NULLS) OVER (ORDER BY r ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q,
  first_value(v IGNORE NULLS) OVER (ORDER BY r ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b FROM k),
oil_filled AS (SELECT date, dcoilwtico, CASE WHEN v IS NOT NULL THEN v WHEN p IS NULL THEN NULL
  WHEN q IS NULL THEN a ELSE a + (b - a) * (r - p) / (q - p) END AS price FROM n)"""

OIL_PRICE_FILLED_SQL = _OIL_FILLED + " SELECT date, dcoilwtico, price FROM oil_filled"

ENRICHED_SALES_FILLED_OIL_SQL = _OIL_FILLED + " " + _ENRICH.format(
    oil="(SELECT date, price AS dcoilwtico FROM oil_filled)")


def _null_count_select(table: str, schema) -> str:
    parts = []
    for field in schema.fields:
        missing = f'"{field.name}" IS NULL'
        if field.dataType.typeName() in ("double", "float"):
            missing = f'({missing} OR isnan("{field.name}"))'
        parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                     f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing, "
                     f"CAST(count(*) AS BIGINT) AS row_count FROM {table}")
    return "\nUNION ALL ".join(parts)


TABLE_NULL_COUNTS_SQL = "\nUNION ALL ".join(_null_count_select(t, s) for t, s in RETAIL_TABLES.items())

HOLIDAY_SALES_LIFT_SQL = """
WITH sales AS (SELECT DISTINCT ON (id) * FROM store_sales_daily WHERE sales IS NOT NULL),
kept AS (SELECT * FROM holiday_calendar WHERE transferred IS DISTINCT FROM true AND type IS DISTINCT FROM 'Work Day'),
marked AS (
  SELECT s.family, s.sales, EXISTS (SELECT 1 FROM kept h WHERE h.date = s.date AND h.locale = 'National')
    OR EXISTS (SELECT 1 FROM kept h JOIN store_master m ON (h.locale = 'Regional' AND h.locale_name = m.state)
      OR (h.locale = 'Local' AND h.locale_name = m.city) WHERE h.date = s.date AND m.store_nbr = s.store_nbr) AS holiday
  FROM sales s)
SELECT family, count(*) FILTER (holiday) AS holiday_rows, count(*) FILTER (NOT holiday) AS ordinary_rows,
  avg(sales) FILTER (holiday) AS holiday_mean, avg(sales) FILTER (NOT holiday) AS ordinary_mean,
  avg(sales) FILTER (holiday) / nullif(avg(sales) FILTER (NOT holiday), 0) AS lift
FROM marked GROUP BY family
"""

STORE_BASKET_SIZE_SQL = """WITH s AS (
  SELECT date, store_nbr, sum(sales) AS units, CAST(sum(onpromotion) AS BIGINT) AS promoted
  FROM (SELECT DISTINCT id, date, store_nbr, sales, onpromotion FROM store_sales_daily) GROUP BY ALL),
t AS (SELECT DISTINCT date, store_nbr, transactions FROM store_traffic)
SELECT date, store_nbr, units, promoted, transactions, units / nullif(transactions, 0) AS units_per_receipt
FROM s FULL JOIN t USING (date, store_nbr)"""

# The effects are the partial regression coefficients, from covariances of the values less their mean per family and store.
SALES_DRIVERS_SQL = _OIL_FILLED + """,
sales AS (SELECT DISTINCT ON (id) * FROM store_sales_daily WHERE sales IS NOT NULL AND onpromotion IS NOT NULL),
traffic AS (SELECT date, store_nbr, any_value(transactions) AS transactions FROM store_traffic GROUP BY ALL),
rows AS (SELECT s.family, s.store_nbr, s.sales, s.onpromotion, t.transactions, o.price
  FROM sales s JOIN traffic t USING (date, store_nbr) ASOF JOIN oil_filled o ON s.date >= o.date WHERE price IS NOT NULL AND transactions IS NOT NULL),
c AS (SELECT family, sales - avg(sales) OVER w AS y, onpromotion - avg(onpromotion) OVER w AS a,
  transactions - avg(transactions) OVER w AS b, price - avg(price) OVER w AS c FROM rows WINDOW w AS (PARTITION BY family, store_nbr)),
m AS (SELECT family, count(*) AS n, sum(a * a) AS aa, sum(a * b) AS ab, sum(a * c) AS ac, sum(b * b) AS bb, sum(b * c) AS bc, sum(c * c) AS cc,
  sum(a * y) AS ay, sum(b * y) AS yb, sum(c * y) AS cy FROM c GROUP BY family),
d AS (SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS whole FROM m),
u AS (SELECT * REPLACE (CASE WHEN whole > 1e-12 * aa * bb * cc THEN whole END AS whole) FROM d)
SELECT family, n, (ay * (bb * cc - bc * bc) - ab * (yb * cc - bc * cy) + ac * (yb * bc - bb * cy)) / whole AS promotion_effect,
  (aa * (yb * cc - bc * cy) - ay * (ab * cc - bc * ac) + ac * (ab * cy - yb * ac)) / whole AS traffic_effect,
  (aa * (bb * cy - yb * bc) - ab * (ab * cy - yb * ac) + ay * (ab * bc - bb * ac)) / whole AS oil_effect
FROM u"""
