"""The action-log analyses restated as DuckDB SQL over the raw line table.

Each constant computes the same rows as the analysis of the same name, from a
view ``action_lines(line_id, file_name, value)``. They are written
independently of the Spark plans (for instance, session successors use a plain
``lead`` over whole sessions), so comparing the two checks both.
"""

# Shared steps: CR rule, Split on '_', validity, typed columns.
ACTION_ROWS = """
WITH src AS (
  SELECT line_id, file_name, value,
         CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS t
  FROM action_lines
), sp AS (
  SELECT *, CASE WHEN t <> '' AND rtrim(t, '_') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(t, '_'), '_') END AS f
  FROM src
), chk AS (
  SELECT *,
    len(f) >= 13
    AND coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[13], '[+-]?[0-9]+') AND TRY_CAST(f[13] AS BIGINT) IS NOT NULL, false)
    AS valid
  FROM sp
), actions AS (
  SELECT line_id, file_name, t,
    f[1] AS date, TRY_CAST(f[2] AS BIGINT) AS user_id, f[3] AS session_id,
    TRY_CAST(f[4] AS BIGINT) AS page_id, f[5] AS action_time,
    CASE WHEN f[6] <> 'null' THEN f[6] END AS search_keyword,
    CASE WHEN f[7] <> '-1' THEN f[7] END AS click_category_id,
    CASE WHEN f[8] <> '-1' THEN TRY_CAST(f[8] AS BIGINT) END AS click_product_id,
    f[8] AS click_product_text,
    CASE WHEN f[9] = 'null' THEN NULL WHEN f[9] <> '' AND rtrim(f[9], ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(f[9], ','), ',') END AS order_category_ids,
    CASE WHEN f[10] = 'null' THEN NULL WHEN f[10] <> '' AND rtrim(f[10], ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(f[10], ','), ',') END AS order_product_ids,
    CASE WHEN f[11] = 'null' THEN NULL WHEN f[11] <> '' AND rtrim(f[11], ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(f[11], ','), ',') END AS pay_category_ids,
    CASE WHEN f[12] = 'null' THEN NULL WHEN f[12] <> '' AND rtrim(f[12], ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(f[12], ','), ',') END AS pay_product_ids,
    TRY_CAST(f[13] AS BIGINT) AS city_id
  FROM chk WHERE valid
)"""

# Exclusive and independent per-id events (kind 0 click, 1 order, 2 pay).
_EXCLUSIVE_EVENTS = """, ev AS (
  SELECT date, city_id, click_category_id AS category_id, 0 AS kind FROM actions WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT date, city_id, unnest(order_category_ids), 1 FROM actions
  WHERE click_category_id IS NULL AND order_category_ids IS NOT NULL
  UNION ALL
  SELECT date, city_id, unnest(pay_category_ids), 2 FROM actions
  WHERE click_category_id IS NULL AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL
)"""

_INDEPENDENT_EVENTS = """, ev AS (
  SELECT click_category_id AS category_id, 0 AS kind FROM actions WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT unnest(order_category_ids), 1 FROM actions WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT unnest(pay_category_ids), 2 FROM actions WHERE pay_category_ids IS NOT NULL
)"""

_COUNTS = """, counts AS (
  SELECT category_id,
    count(*) FILTER (WHERE kind = 0)::BIGINT AS clicks,
    count(*) FILTER (WHERE kind = 1)::BIGINT AS orders,
    count(*) FILTER (WHERE kind = 2)::BIGINT AS pays
  FROM ev GROUP BY category_id
)"""

_HOT = """, hot AS (
  SELECT category_id, clicks, orders, pays,
    CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank
  FROM counts QUALIFY rank <= 10
)"""

_STEPS = """, steps AS (
  SELECT line_id, session_id, page_id, date, city_id, search_keyword,
    lead(page_id) OVER w AS next_page,
    lead(click_category_id) OVER w AS next_click,
    lead(line_id) OVER w AS next_line
  FROM actions WINDOW w AS (PARTITION BY session_id ORDER BY action_time, line_id)
)"""

_FUNNEL = "page_id BETWEEN 1 AND 6 AND next_page = page_id + 1"

LOAD_ACTION_LOG = ACTION_ROWS + """
SELECT line_id, date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
  click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM actions"""

ACTION_LOG_QUARANTINE = ACTION_ROWS + """
SELECT line_id, file_name, value, CASE WHEN len(f) < 13 THEN 'too_few_fields' ELSE 'bad_integer' END AS reason
FROM chk WHERE NOT valid"""

CATEGORY_COUNTS_EXCLUSIVE = ACTION_ROWS + _EXCLUSIVE_EVENTS + _COUNTS + """
SELECT * FROM counts"""

CATEGORY_COUNTS_INDEPENDENT = ACTION_ROWS + _INDEPENDENT_EVENTS + _COUNTS + """
SELECT * FROM counts"""

HOT_CATEGORIES = ACTION_ROWS + _EXCLUSIVE_EVENTS + _COUNTS + _HOT + """
SELECT * FROM hot"""

TOP_ORDERED_CATEGORIES = ACTION_ROWS + _EXCLUSIVE_EVENTS + _COUNTS + """
SELECT category_id, clicks, orders, pays,
  CAST(row_number() OVER (ORDER BY orders DESC, category_id) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 5"""

TOP_ORDERED_CATEGORIES_INDEPENDENT = ACTION_ROWS + _INDEPENDENT_EVENTS + _COUNTS + """
SELECT category_id, clicks, orders, pays,
  CAST(row_number() OVER (ORDER BY orders DESC, category_id) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 5"""

HOT_CATEGORY_CLICKS = ACTION_ROWS + _EXCLUSIVE_EVENTS + _COUNTS + _HOT + """
SELECT line_id, click_category_id AS category_id, session_id
FROM actions WHERE click_category_id IN (SELECT category_id FROM hot)"""

HOT_CATEGORY_TOP_SESSIONS = ACTION_ROWS + _EXCLUSIVE_EVENTS + _COUNTS + _HOT + """
, sc AS (
  SELECT click_category_id AS category_id, session_id, count(*)::BIGINT AS clicks
  FROM actions WHERE click_category_id IN (SELECT category_id FROM hot) GROUP BY 1, 2
)
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INTEGER) AS rank,
  session_id, clicks
FROM sc QUALIFY rank <= 5"""

CATEGORY_SESSION_CLICKS = ACTION_ROWS + """
SELECT click_category_id AS category_id, session_id, count(*)::BIGINT AS clicks
FROM actions WHERE click_category_id IS NOT NULL GROUP BY 1, 2"""

CITY_HOT_CATEGORIES = ACTION_ROWS + _EXCLUSIVE_EVENTS + """
, cc AS (
  SELECT city_id, category_id,
    count(*) FILTER (WHERE kind = 0)::BIGINT AS clicks,
    count(*) FILTER (WHERE kind = 1)::BIGINT AS orders,
    count(*) FILTER (WHERE kind = 2)::BIGINT AS pays
  FROM ev GROUP BY 1, 2
)
SELECT city_id,
  CAST(row_number() OVER (PARTITION BY city_id ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank,
  category_id, clicks, orders, pays
FROM cc QUALIFY rank <= 10"""

HOT_PRODUCTS = ACTION_ROWS + """
, ev AS (
  SELECT click_product_text AS product_id, 0 AS kind FROM actions
  WHERE click_category_id IS NOT NULL AND click_product_text <> '-1'
  UNION ALL
  SELECT unnest(order_product_ids), 1 FROM actions
  WHERE click_category_id IS NULL AND order_category_ids IS NOT NULL AND order_product_ids IS NOT NULL
  UNION ALL
  SELECT unnest(pay_product_ids), 2 FROM actions
  WHERE click_category_id IS NULL AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL
    AND pay_product_ids IS NOT NULL
), pc AS (
  SELECT product_id,
    count(*) FILTER (WHERE kind = 0)::BIGINT AS clicks,
    count(*) FILTER (WHERE kind = 1)::BIGINT AS orders,
    count(*) FILTER (WHERE kind = 2)::BIGINT AS pays
  FROM ev GROUP BY 1
)
SELECT product_id, clicks, orders, pays,
  CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, product_id) AS INTEGER) AS rank
FROM pc QUALIFY rank <= 10"""

DAILY_CATEGORY_COUNTS = ACTION_ROWS + _EXCLUSIVE_EVENTS + """
SELECT date, category_id,
  count(*) FILTER (WHERE kind = 0)::BIGINT AS clicks,
  count(*) FILTER (WHERE kind = 1)::BIGINT AS orders,
  count(*) FILTER (WHERE kind = 2)::BIGINT AS pays
FROM ev GROUP BY 1, 2"""

ACTION_KINDS = ACTION_ROWS + """
SELECT line_id, CASE WHEN click_category_id IS NOT NULL THEN 'click'
                     WHEN order_category_ids IS NOT NULL THEN 'order'
                     WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
FROM actions"""

ORDER_ACTIONS = ACTION_ROWS + """
SELECT line_id, session_id, order_category_ids FROM actions WHERE order_category_ids IS NOT NULL"""

ORDERED_CATEGORY_IDS = ACTION_ROWS + """
SELECT line_id, CAST(generate_subscripts(order_category_ids, 1) - 1 AS INTEGER) AS position,
  unnest(order_category_ids) AS category_id
FROM actions WHERE order_category_ids IS NOT NULL"""

CATEGORY_PAIRS_ORDERED_TOGETHER = ACTION_ROWS + """
, ids AS (
  SELECT DISTINCT line_id, unnest(order_category_ids) AS category_id
  FROM actions WHERE order_category_ids IS NOT NULL
)
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*)::BIGINT AS lines
FROM ids a JOIN ids b ON a.line_id = b.line_id AND a.category_id < b.category_id
GROUP BY 1, 2"""

FUNNEL_SOURCE_ACTIONS = ACTION_ROWS + """
SELECT line_id, session_id, page_id FROM actions WHERE page_id BETWEEN 1 AND 6"""

PAGE_VISITS = ACTION_ROWS + """
SELECT page_id, count(*)::BIGINT AS visits FROM actions GROUP BY 1"""

PAGE_TRANSITIONS = ACTION_ROWS + _STEPS + """
SELECT line_id, session_id, page_id AS from_page, next_page AS to_page FROM steps WHERE next_line IS NOT NULL"""

FUNNEL_TRANSITION_COUNTS = ACTION_ROWS + _STEPS + """
SELECT page_id AS from_page, next_page AS to_page, count(*)::BIGINT AS transitions
FROM steps WHERE """ + _FUNNEL + """ GROUP BY 1, 2"""

PAGE_CONVERSION = ACTION_ROWS + _STEPS + """
, tr AS (
  SELECT page_id AS from_page, next_page AS to_page, count(*)::BIGINT AS transitions
  FROM steps WHERE """ + _FUNNEL + """ GROUP BY 1, 2
), vi AS (SELECT page_id, count(*)::BIGINT AS visits FROM actions GROUP BY 1)
SELECT from_page, to_page, transitions, visits, transitions / visits AS rate
FROM tr JOIN vi ON vi.page_id = tr.from_page"""

DAILY_PAGE_CONVERSION = ACTION_ROWS + _STEPS + """
, tr AS (
  SELECT date, page_id AS from_page, next_page AS to_page, count(*)::BIGINT AS transitions
  FROM steps WHERE """ + _FUNNEL + """ GROUP BY 1, 2, 3
), vi AS (SELECT date, page_id, count(*)::BIGINT AS visits FROM actions GROUP BY 1, 2)
SELECT tr.date, from_page, to_page, transitions, visits, transitions / visits AS rate
FROM tr JOIN vi ON vi.page_id = tr.from_page AND vi.date = tr.date"""

CONVERSION_REPORT_LINES = ACTION_ROWS + _STEPS + """
, tr AS (
  SELECT page_id AS from_page, next_page AS to_page, count(*)::BIGINT AS transitions
  FROM steps WHERE """ + _FUNNEL + """ GROUP BY 1, 2
), vi AS (SELECT page_id, count(*)::BIGINT AS visits FROM actions GROUP BY 1)
SELECT '页面' || from_page || '跳转到页面' || to_page || '的转换率为：' ||
  CAST(CAST(round(CAST(transitions AS DECIMAL(38, 12)) / visits, 6) AS DECIMAL(38, 6)) AS VARCHAR) AS value
FROM tr JOIN vi ON vi.page_id = tr.from_page"""

SESSION_SUMMARY = ACTION_ROWS + """
SELECT session_id, count(*)::BIGINT AS actions, min(action_time) AS first_time, max(action_time) AS last_time,
  count(DISTINCT page_id)::BIGINT AS pages,
  count(*) FILTER (WHERE click_category_id IS NOT NULL)::BIGINT AS click_lines,
  count(*) FILTER (WHERE order_category_ids IS NOT NULL)::BIGINT AS order_lines,
  count(*) FILTER (WHERE pay_category_ids IS NOT NULL)::BIGINT AS pay_lines
FROM actions GROUP BY 1"""

SESSION_LENGTH_DISTRIBUTION = ACTION_ROWS + """
SELECT actions, count(*)::BIGINT AS sessions
FROM (SELECT session_id, count(*)::BIGINT AS actions FROM actions GROUP BY 1) GROUP BY 1"""

SESSION_PATHS = ACTION_ROWS + """
SELECT session_id, list(page_id ORDER BY action_time, line_id) AS pages FROM actions GROUP BY 1"""

SEARCH_CLICK_THROUGH = ACTION_ROWS + _STEPS + """
SELECT search_keyword AS keyword, count(*)::BIGINT AS searches,
  count(*) FILTER (WHERE next_line IS NOT NULL AND next_click IS NOT NULL)::BIGINT AS clicked,
  (count(*) FILTER (WHERE next_line IS NOT NULL AND next_click IS NOT NULL)) / count(*) AS rate
FROM steps WHERE search_keyword IS NOT NULL GROUP BY 1"""

HOURLY_KIND_COUNTS = ACTION_ROWS + """
SELECT left(action_time, 13) AS hour, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE search_keyword IS NOT NULL)::BIGINT AS searches,
  count(*) FILTER (WHERE click_category_id IS NOT NULL)::BIGINT AS clicks,
  count(*) FILTER (WHERE order_category_ids IS NOT NULL)::BIGINT AS orders,
  count(*) FILTER (WHERE pay_category_ids IS NOT NULL)::BIGINT AS pays
FROM actions WHERE length(action_time) >= 13 GROUP BY 1"""

TOP_SEARCH_KEYWORDS = ACTION_ROWS + """
SELECT keyword, searches, CAST(row_number() OVER (ORDER BY searches DESC, keyword) AS INTEGER) AS rank
FROM (SELECT search_keyword AS keyword, count(*)::BIGINT AS searches FROM actions
      WHERE search_keyword IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20"""

LATE_ACTION_LINES = ACTION_ROWS + """
, dated AS (
  SELECT line_id, date AS event_date, regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS arrival_date
  FROM actions
)
SELECT line_id, event_date, arrival_date,
  CAST(date_diff('day', TRY_CAST(event_date AS DATE), TRY_CAST(arrival_date AS DATE)) AS INTEGER) AS days_late
FROM dated
WHERE regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(event_date AS DATE) IS NOT NULL
  AND TRY_CAST(arrival_date AS DATE) IS NOT NULL AND TRY_CAST(event_date AS DATE) < TRY_CAST(arrival_date AS DATE)"""

DUPLICATE_ACTION_LINES = """
SELECT t AS value, count(*)::BIGINT AS copies, min(line_id) AS first_line_id
FROM (SELECT line_id, CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS t
      FROM action_lines)
WHERE t <> '' GROUP BY t HAVING count(*) >= 2"""

DEDUP_HOT_CATEGORIES = ACTION_ROWS.replace(
    "FROM chk WHERE valid\n)",
    "FROM chk WHERE valid QUALIFY row_number() OVER (PARTITION BY t ORDER BY line_id) = 1\n)",
) + _EXCLUSIVE_EVENTS + _COUNTS + _HOT + """
SELECT * FROM hot"""

ACTION_LOG_QUALITY_BY_FILE = ACTION_ROWS + """
, late AS (
  SELECT line_id FROM actions
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    AND TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
        > TRY_CAST(date AS DATE)
), marked AS (
  SELECT chk.line_id, chk.file_name, chk.t, chk.valid, late.line_id IS NOT NULL AS is_late,
    t <> '' AND row_number() OVER (PARTITION BY t ORDER BY chk.line_id) > 1 AS is_repeat
  FROM chk LEFT JOIN late ON late.line_id = chk.line_id
)
SELECT file_name, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid,
  count(*) FILTER (WHERE t = '')::BIGINT AS blank,
  count(*) FILTER (WHERE is_late)::BIGINT AS late,
  count(*) FILTER (WHERE is_repeat)::BIGINT AS repeated
FROM marked GROUP BY 1"""

CITY_PAGE_CONVERSION = ACTION_ROWS + _STEPS + """
, tr AS (
  SELECT city_id, page_id AS from_page, next_page AS to_page, count(*)::BIGINT AS transitions
  FROM steps WHERE """ + _FUNNEL + """ GROUP BY 1, 2, 3
), vi AS (SELECT city_id, page_id, count(*)::BIGINT AS visits FROM actions GROUP BY 1, 2)
SELECT tr.city_id, from_page, to_page, transitions, visits, transitions / visits AS rate
FROM tr JOIN vi ON vi.page_id = tr.from_page AND vi.city_id = tr.city_id"""

SEARCH_NEXT_CLICK_CATEGORIES = ACTION_ROWS + _STEPS + """
SELECT search_keyword AS keyword, next_click AS category_id, count(*)::BIGINT AS clicks
FROM steps WHERE search_keyword IS NOT NULL AND next_line IS NOT NULL AND next_click IS NOT NULL
GROUP BY 1, 2"""

ACTION_LOG_PERMISSIVE = ACTION_ROWS + """
, ints AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS i1,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS i3,
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS i7,
    CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS BIGINT) END AS i12
  FROM chk WHERE t <> ''
)
SELECT line_id, f[1] AS date, i1 AS user_id, f[3] AS session_id, i3 AS page_id, f[5] AS action_time,
  CASE WHEN f[6] <> 'null' THEN f[6] END AS search_keyword,
  CASE WHEN f[7] <> '-1' THEN f[7] END AS click_category_id,
  CASE WHEN f[8] <> '-1' THEN i7 END AS click_product_id,
  CASE WHEN f[9] = 'null' THEN NULL WHEN f[9] <> '' AND rtrim(f[9], ',') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(f[9], ','), ',') END AS order_category_ids,
  CASE WHEN f[10] = 'null' THEN NULL WHEN f[10] <> '' AND rtrim(f[10], ',') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(f[10], ','), ',') END AS order_product_ids,
  CASE WHEN f[11] = 'null' THEN NULL WHEN f[11] <> '' AND rtrim(f[11], ',') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(f[11], ','), ',') END AS pay_category_ids,
  CASE WHEN f[12] = 'null' THEN NULL WHEN f[12] <> '' AND rtrim(f[12], ',') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(f[12], ','), ',') END AS pay_product_ids,
  i12 AS city_id, valid
FROM ints"""

SESSION_PATH_SEGMENTS = ACTION_ROWS + """
SELECT session_id, coalesce(left(action_time, 16), '') AS segment,
  list(page_id ORDER BY action_time, line_id) AS pages
FROM actions GROUP BY 1, 2"""
