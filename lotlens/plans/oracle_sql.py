"""DuckDB statements of what each query returns; tests compare the Spark jobs with them.

The views are named after the tables: ``listings``, ``listing_updates`` and ``extract_lines``.
"""

from __future__ import annotations

from lotlens.schema import STOPWORDS

# White space as Python's str.split() sees it, and its complement (RE2 syntax).
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
NON_WS = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOPWORDS) + "]"


def exact_mean(col: str) -> str:
    """Mean of ``col`` rounded to 2 places, halves away from zero, from an exact decimal sum."""
    s6 = f"CAST(sum(CAST({col} AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    n = f"CAST(count({col}) AS HUGEINT)"
    q = f"((abs({s6}) * 200 + {n} * 1000000) // (2 * {n} * 1000000))"
    return f"(CASE WHEN count({col}) = 0 THEN NULL ELSE CAST(sign({s6}) * {q} AS DOUBLE) / 100 END)"


CLEANED = f"""
SELECT make_name, model_name, price, year, city, daysonmarket, description
FROM listings
WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND year IS NOT NULL AND city IS NOT NULL AND daysonmarket IS NOT NULL AND description IS NOT NULL
  AND regexp_matches(make_name, '{NON_WS}') AND regexp_matches(model_name, '{NON_WS}')
  AND price > 0 AND year BETWEEN 1950 AND 2025
"""

BAND_MIDDLE = "CASE WHEN price < 20000 THEN 'basso' WHEN price > 50000 THEN 'alto' ELSE 'medio' END"
BAND_UP = "CASE WHEN price < 20000 THEN 'basso' WHEN price >= 50000 THEN 'alto' ELSE 'medio' END"
BAND_DOWN = "CASE WHEN price <= 20000 THEN 'basso' WHEN price > 50000 THEN 'alto' ELSE 'medio' END"

CONTENT_WORDS_WS = (f"list_filter(regexp_split_to_array(lower(description), '{WS}+'), "
                    f"lambda t: regexp_full_match(t, '\\p{{L}}{{2,}}') AND NOT list_contains({STOP_LIST}, t))")
CONTENT_WORDS_SPACE = (f"list_filter(string_split(lower(description), ' '), "
                       f"lambda t: regexp_full_match(t, '\\p{{L}}{{2,}}') AND NOT list_contains({STOP_LIST}, t))")
ASCII_WORDS = ("list_filter(regexp_extract_all(lower(description), '[\\p{L}\\p{N}_]+'), "
               "lambda t: regexp_full_match(t, '[a-z]+'))")


def model_report_from(source: str) -> str:
    """Model report over the rows of ``source`` (a SELECT with make/model/price/year)."""
    return f"""
SELECT make_name, model_name, CAST(count(*) AS BIGINT) AS num_cars, min(price) AS min_price,
       max(price) AS max_price, {exact_mean('price')} AS avg_price,
       list_sort(list_distinct(list(year))) AS years
FROM ({source}) src GROUP BY make_name, model_name
"""


def market_report_from(source: str, band: str = BAND_MIDDLE, words: str = CONTENT_WORDS_WS) -> str:
    """Market report over the rows of ``source`` (a SELECT with the five market columns)."""
    return f"""
WITH b AS (SELECT *, {band} AS price_band FROM ({source}) src WHERE price IS NOT NULL AND NOT isnan(price)),
stats AS (SELECT city, year, price_band, CAST(count(*) AS BIGINT) AS num_cars,
                 {exact_mean('daysonmarket')} AS avg_daysonmarket
          FROM b GROUP BY city, year, price_band),
w AS (SELECT city, year, price_band, unnest({words}) AS word FROM b),
wc AS (SELECT city, year, price_band, word, count(*) AS n FROM w GROUP BY city, year, price_band, word),
r AS (SELECT *, row_number() OVER (PARTITION BY city, year, price_band ORDER BY n DESC, word) AS rk FROM wc),
t AS (SELECT city, year, price_band, list(word ORDER BY rk) AS top_words FROM r WHERE rk <= 3
      GROUP BY city, year, price_band)
SELECT s.city, s.year, s.price_band, s.num_cars, s.avg_daysonmarket,
       coalesce(t.top_words, CAST([] AS VARCHAR[])) AS top_words
FROM stats s LEFT JOIN t ON s.city IS NOT DISTINCT FROM t.city AND s.year = t.year
                         AND s.price_band = t.price_band
"""
