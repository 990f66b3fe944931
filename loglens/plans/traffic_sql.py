"""Visits, searches and sales restated as DuckDB SQL over the raw line table, written without the plans' shortcuts."""

from loglens.plans.actions_sql import ACTION_ROWS

_TIMED = ACTION_ROWS + """, timed AS (
  SELECT *, epoch(TRY_CAST(action_time AS TIMESTAMP))::BIGINT AS second FROM actions
  WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
)"""

SEARCH_ORDER_ATTRIBUTION = ACTION_ROWS + """, credited AS (
  SELECT search_keyword, order_category_ids IS NOT NULL AS ordered,
    last_value(search_keyword IGNORE NULLS) OVER (
      PARTITION BY session_id ORDER BY action_time, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM actions
)
SELECT keyword, sum(searches)::BIGINT, sum(orders)::BIGINT FROM (
  SELECT search_keyword AS keyword, 1 AS searches, 0 AS orders FROM credited WHERE search_keyword IS NOT NULL
  UNION ALL SELECT before, 0, 1 FROM credited WHERE ordered
) GROUP BY keyword"""

USER_VISITS = _TIMED + """, gaps AS (
  SELECT *, coalesce(second - lag(second) OVER (PARTITION BY user_id ORDER BY second, line_id) > 1800, true) AS starts FROM timed
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY second, line_id)::BIGINT AS visit FROM gaps
)
SELECT user_id, visit, min(action_time), max(action_time), count(*), count(DISTINCT session_id) FROM numbered GROUP BY user_id, visit"""

CONCURRENT_SESSIONS = _TIMED + """, spans AS (
  SELECT session_id, min(second) // 60 AS first, max(second) // 60 AS last FROM timed GROUP BY session_id
)
SELECT strftime(make_timestamp(minute * 60000000), '%Y-%m-%d %H:%M'), count(*)
FROM (SELECT unnest(range(first, last + 1)) AS minute FROM spans) GROUP BY minute"""

UNUSUAL_HOURS = _TIMED + """, counted AS (SELECT second // 3600 AS hour, count(*) AS lines FROM timed GROUP BY 1
), hours AS (
  SELECT h.hour, coalesce(lines, 0) AS lines
  FROM (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM counted) h LEFT JOIN counted USING (hour)
), compared AS (
  SELECT a.hour, a.lines, median(b.lines)::DOUBLE AS usual
  FROM hours a JOIN hours b ON a.hour <> b.hour AND a.hour % 168 = b.hour % 168 GROUP BY a.hour, a.lines
)
SELECT strftime(make_timestamp(hour * 3600000000), '%Y-%m-%d %H'), lines, usual,
  abs(lines - usual) > 5 * (SELECT median(abs(lines - usual)) FROM compared)
FROM compared"""

USERS_BY_DATE_RANGE = ACTION_ROWS + """, dated AS (
  SELECT DISTINCT date, user_id FROM actions WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
), days AS (SELECT DISTINCT date FROM dated)
SELECT a.date, b.date, count(DISTINCT user_id) FROM days a JOIN days b ON a.date <= b.date JOIN dated d ON d.date BETWEEN a.date AND b.date
GROUP BY a.date, b.date"""

PAGE_STAY_PERCENTILES = _TIMED + """, steps AS (
  SELECT page_id, action_time, lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time, line_id) AS following FROM actions
), stays AS (
  SELECT s.page_id, epoch(TRY_CAST(following AS TIMESTAMP))::BIGINT - epoch(TRY_CAST(s.action_time AS TIMESTAMP))::BIGINT AS stay FROM steps s
  WHERE s.action_time IN (SELECT action_time FROM timed) AND following IN (SELECT action_time FROM timed)
)
SELECT page_id, 0.5::DOUBLE, quantile_disc(stay, 0.5) FROM stays GROUP BY page_id
UNION ALL
SELECT page_id, 0.95::DOUBLE, quantile_disc(stay, 0.95) FROM stays GROUP BY page_id"""

SALES_SUBTOTALS = ACTION_ROWS + """, entries AS (
  SELECT date, city_id, unnest(order_category_ids) AS category_id, 1 AS orders, 0 AS pays FROM actions WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT date, city_id, unnest(pay_category_ids), 0, 1 FROM actions WHERE pay_category_ids IS NOT NULL
)
SELECT date, city_id, category_id, sum(orders)::BIGINT, sum(pays)::BIGINT FROM entries GROUP BY CUBE (date, city_id, category_id)"""

CUSTOMER_SEGMENTS = ACTION_ROWS + """, users AS (
  SELECT user_id, max(CAST(date AS DATE)) AS latest, count(*) AS purchases, sum(coalesce(len(pay_product_ids), 0))::BIGINT AS products
  FROM actions WHERE pay_category_ids IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
  GROUP BY user_id
), valued AS (SELECT user_id, (max(latest) OVER () - latest)::INT AS days_since, purchases, products FROM users)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY products) - 1) // count(*) OVER ()
FROM valued"""
