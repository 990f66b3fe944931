"""Word, dwell, number and ad analyses restated as DuckDB SQL.

Each constant computes the same rows as the analysis of the same name, from
views of the raw line tables (``text_lines``, ``dwell_lines``,
``number_lines``, ``ad_lines``, each ``line_id, file_name, value``).
"""

_CR = "CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END"


def _split(text: str, sep: str) -> str:
    return (
        f"CASE WHEN {text} <> '' AND rtrim({text}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, '{sep}'), '{sep}') END"
    )


def _integer(text: str, cast: str = "BIGINT") -> str:
    return f"coalesce(regexp_full_match({text}, '[+-]?[0-9]+') AND TRY_CAST({text} AS {cast}) IS NOT NULL, false)"


_TOKENS = f"""
WITH src AS (SELECT line_id, {_CR} AS t FROM text_lines),
tok AS (SELECT line_id, {_split('t', ' ')} AS f FROM src)"""

_DWELL = f"""
WITH src AS (SELECT line_id, file_name, value, {_CR} AS t FROM dwell_lines),
sp AS (SELECT *, {_split('t', ',')} AS f FROM src),
dwell AS (
  SELECT line_id, t, f[1] AS name, f[2] AS gender, TRY_CAST(f[3] AS INTEGER) AS minutes
  FROM sp WHERE len(f) >= 3 AND {_integer('f[3]', 'INTEGER')}
)"""

_ADS = f"""
WITH src AS (SELECT line_id, {_CR} AS t FROM ad_lines),
sp AS (SELECT line_id, {_split('t', ' ')} AS f FROM src),
ads AS (SELECT line_id, f[1] AS stamp, f[3] AS group_key, f[5] AS ad_id FROM sp WHERE len(f) >= 5)"""

WORD_COUNT = _TOKENS + """
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(f) AS word FROM tok) GROUP BY 1"""

TEXT_TOKENS = _TOKENS + """
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position, unnest(f) AS word FROM tok"""

TOP_WORDS = _TOKENS + """
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank
FROM (SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(f) AS word FROM tok) GROUP BY 1)
QUALIFY rank <= 100"""

APPROX_WORD_HEAVY_HITTERS = _TOKENS + """
, wc AS (SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(f) AS word FROM tok) GROUP BY 1)
SELECT word, n AS estimate FROM wc WHERE n >= 0.001 * (SELECT sum(n) FROM wc)"""

LOAD_DWELL_LOG = _DWELL + """
SELECT line_id, name, gender, minutes FROM dwell"""

DWELL_TOTALS = _DWELL + """
SELECT name, count(*)::BIGINT AS lines, sum(minutes)::BIGINT AS total FROM dwell GROUP BY 1"""

DWELL_LINES_CONTAINING = """
SELECT line_id, value FROM dwell_lines WHERE contains(value, 'female')"""

FEMALE_DWELL_OVER_THRESHOLD = _DWELL + """
SELECT name, sum(minutes)::BIGINT AS total FROM dwell WHERE contains(t, 'female')
GROUP BY 1 HAVING sum(minutes) > 120"""

GROUP_BY_REMAINDER = f"""
WITH src AS (SELECT {_CR} AS t FROM number_lines),
nums AS (SELECT TRY_CAST(t AS BIGINT) AS v FROM src WHERE {_integer('t')})
SELECT CAST(v % 2 AS BIGINT) AS remainder, list(v ORDER BY v) AS members FROM nums GROUP BY 1"""

REMAINDER_VALUE_COUNTS = f"""
WITH src AS (SELECT {_CR} AS t FROM number_lines),
nums AS (SELECT TRY_CAST(t AS BIGINT) AS v FROM src WHERE {_integer('t')})
SELECT CAST(v % 2 AS BIGINT) AS remainder, v AS value, count(*)::BIGINT AS copies FROM nums GROUP BY 1, 2"""

LOAD_AD_LOG = _ADS + """
SELECT line_id, group_key, ad_id FROM ads"""

TOP_ADS_PER_CITY = _ADS + """
SELECT group_key, CAST(row_number() OVER (PARTITION BY group_key ORDER BY hits DESC, ad_id) AS INTEGER) AS rank,
  ad_id, hits
FROM (SELECT group_key, ad_id, count(*)::BIGINT AS hits FROM ads GROUP BY 1, 2)
QUALIFY rank <= 3"""

DAILY_CITY_AD_HITS = _ADS + f"""
SELECT strftime(DATE '1970-01-01' + CAST(floor(CAST(stamp AS BIGINT) / 86400000) AS INTEGER), '%Y-%m-%d') AS day,
  group_key, ad_id, count(*)::BIGINT AS hits
FROM ads WHERE {_integer('stamp')} GROUP BY 1, 2, 3"""
