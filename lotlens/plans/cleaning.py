"""The cleaning job and its data-quality figures.

``run_cleaning`` is the production entry point: it reads raw listings from an input path,
writes the cleaned table as CSV to an output path (a new version replaces the earlier one) and
returns the quality profile. The other functions expose each figure on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lotlens.operators import cleaning, quality
from lotlens.plans import oracle_sql as sql
from lotlens.sources.csv import CSV_WRITE_OPTIONS
from lotlens.sources.tables import read_listings, table_path
from lotlens.sources.versions import write_version

CLEAN_LISTINGS_SQL = sql.CLEANED
NULL_COUNTS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', (SELECT count(*) FROM listings WHERE {c} IS NULL"
    + (" OR isnan(price)" if c == "price" else "") + "))"
    for c in ("make_name", "model_name", "price", "year", "city", "daysonmarket", "description")
) + ") AS t(column_name, n_null)"
_STEP = f"""CASE WHEN make_name IS NULL OR model_name IS NULL OR price IS NULL OR isnan(price) OR year IS NULL
     OR city IS NULL OR daysonmarket IS NULL OR description IS NULL THEN 1
  WHEN NOT regexp_matches(make_name, '{sql.NON_WS}') OR NOT regexp_matches(model_name, '{sql.NON_WS}') THEN 2
  WHEN price <= 0 THEN 3 WHEN year NOT BETWEEN 1950 AND 2025 THEN 4 ELSE 5 END"""
CLEANING_FUNNEL_SQL = f"""
WITH s AS (SELECT {_STEP} AS step FROM listings),
r(step, rule) AS (VALUES (1, 'incomplete'), (2, 'blank_name'), (3, 'bad_price'), (4, 'bad_year'), (5, 'kept'))
SELECT r.step, r.rule, CAST(count(s.step) AS BIGINT) AS n_rows,
       count(s.step) / (SELECT count(*) FROM listings) AS share
FROM r LEFT JOIN s ON r.step = s.step GROUP BY r.step, r.rule
"""
INCOMPLETE_ROWS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_total, CAST(count_if(({_STEP}) = 1) AS BIGINT) AS n_incomplete,
       count_if(({_STEP}) = 1) / count(*) AS share FROM listings
"""
IQR_FENCES_SQL = f"""
WITH q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM ({sql.CLEANED}) c)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""
OUTLIER_SUMMARY_SQL = f"""
WITH c AS ({sql.CLEANED}), f AS ({IQR_FENCES_SQL})
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(price < lower_fence OR price > upper_fence) AS BIGINT) AS n_outliers,
       count_if(price < lower_fence OR price > upper_fence) / count(*) AS share
FROM c, f
"""
PRICE_OUTLIERS_SQL = f"""
WITH c AS ({sql.CLEANED}), f AS ({IQR_FENCES_SQL})
SELECT c.* FROM c, f WHERE price < lower_fence OR price > upper_fence
"""
READ_LISTINGS_SQL = "SELECT make_name, model_name, price, year, city, daysonmarket, description FROM listings"
DROP_INCOMPLETE_SQL = READ_LISTINGS_SQL + """ WHERE make_name IS NOT NULL AND model_name IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND year IS NOT NULL AND city IS NOT NULL
  AND daysonmarket IS NOT NULL AND description IS NOT NULL"""
DROP_BLANK_NAMES_SQL = READ_LISTINGS_SQL + f""" WHERE coalesce(regexp_matches(make_name, '{sql.NON_WS}'), true)
  AND coalesce(regexp_matches(model_name, '{sql.NON_WS}'), true)"""
KEEP_POSITIVE_PRICE_SQL = READ_LISTINGS_SQL + " WHERE price > 0 AND NOT isnan(price)"
KEEP_YEAR_RANGE_SQL = READ_LISTINGS_SQL + " WHERE year BETWEEN 1950 AND 2025"


def raw_listings(spark: SparkSession, tables: str) -> DataFrame:
    """The seven working columns of table ``listings`` in folder ``tables``."""
    return read_listings(spark, table_path(tables, "listings"))


def cleaned_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Listings of folder ``tables`` cleaned by the four rules. :func:`run_cleaning` is the job
    that takes input and output paths, writes this table as CSV and reports the profile."""
    return cleaning.clean_listings(raw_listings(spark, tables))


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    """Listings with all seven working columns present (and a price that is not NaN)."""
    return cleaning.drop_incomplete(raw_listings(spark, tables))


def drop_blank_names(spark: SparkSession, tables: str) -> DataFrame:
    """Listings without an empty or white-space-only make or model name; null names stay."""
    return cleaning.drop_blank_names(raw_listings(spark, tables))


def keep_positive_price(spark: SparkSession, tables: str) -> DataFrame:
    """Listings priced above zero; null and NaN prices go."""
    return cleaning.keep_positive_price(raw_listings(spark, tables))


def keep_year_range(spark: SparkSession, tables: str) -> DataFrame:
    """Listings whose model year lies in 1950..2025."""
    return cleaning.keep_year_range(raw_listings(spark, tables))


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """(column_name, n_null): missing values per working column of the raw listings."""
    return quality.null_counts(raw_listings(spark, tables))


def incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """(n_total, n_incomplete, share): raw listings missing at least one working column."""
    return quality.incomplete_rows(raw_listings(spark, tables))


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """(step, rule, n_rows, share): rows leaving at each cleaning rule, then the rows kept."""
    return quality.cleaning_funnel(raw_listings(spark, tables))


def iqr_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Exact price quartiles of the cleaned listings and the 1.5 IQR outlier fences."""
    return quality.iqr_fences(cleaned_listings(spark, tables))


def approx_iqr_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Price quartiles from a mergeable sketch, for tables too large for exact ranks."""
    return quality.approx_iqr_fences(cleaned_listings(spark, tables))


def outlier_summary(spark: SparkSession, tables: str) -> DataFrame:
    """(n_rows, n_outliers, share): cleaned listings priced outside the exact fences."""
    cleaned = cleaned_listings(spark, tables)
    return quality.exact_outlier_summary(cleaned)


def approx_outlier_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Outlier counts against sketch-based fences; the fences are reported with the counts."""
    cleaned = cleaned_listings(spark, tables)
    return quality.outlier_summary(cleaned, quality.approx_iqr_fences(cleaned), with_fences=True)


def price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned listings priced outside the exact fences, for review (they stay in the table)."""
    cleaned = cleaned_listings(spark, tables)
    return quality.price_outliers(cleaned, quality.iqr_fences(cleaned))


def listing_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Every figure of the cleaning step in one long (metric, n, share) table."""
    return quality.quality_profile(raw_listings(spark, tables))


def run_cleaning(spark: SparkSession, listings_path: str, output_path: str,
                 fmt: str = "parquet") -> DataFrame:
    """Clean the listings at ``listings_path`` and write them as CSV with a header to a new
    version of ``output_path``; returns the quality profile (nulls, incomplete rows, rejections
    per rule, kept rows and price outliers, which are kept)."""
    raw = read_listings(spark, listings_path, fmt)
    cleaned = cleaning.clean_listings(raw)
    write_version(cleaned, output_path, "csv", CSV_WRITE_OPTIONS)
    return quality.quality_profile(raw)


def _profile_sql() -> str:
    cols = ("make_name", "model_name", "price", "year", "city", "daysonmarket", "description")
    nulls = [(f"null_{c}", f"count_if({c} IS NULL" + (" OR isnan(price))" if c == "price" else ")")) for c in cols]
    metrics = [("rows", "count(*)")] + nulls + [
        ("incomplete", "count_if(step = 1)"), ("rejected_incomplete", "count_if(step = 1)"),
        ("rejected_blank_name", "count_if(step = 2)"), ("rejected_price", "count_if(step = 3)"),
        ("rejected_year", "count_if(step = 4)"), ("kept", "count_if(step = 5)")]
    parts = [f"SELECT '{m}' AS metric, CAST({e} AS BIGINT) AS n, {e} / count(*) AS share FROM s"
             for m, e in metrics]
    outliers = ("SELECT 'price_outliers', CAST(o.n_outliers AS BIGINT), o.n_outliers / o.n_rows "
                f"FROM ({OUTLIER_SUMMARY_SQL}) o")
    return f"WITH s AS (SELECT {_STEP} AS step, * FROM listings)\n" + "\nUNION ALL ".join(parts + [outliers])


LISTING_QUALITY_PROFILE_SQL = _profile_sql()


DELIVERY_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS delivery, * FROM ({LISTING_QUALITY_PROFILE_SQL.replace('FROM listings', f'FROM {d}')}) p"
    for d in ("listings", "listing_updates"))


def delivery_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """(delivery, metric, n, share): the quality profile of each delivery, side by side, to spot
    a bad delivery before it is merged. Fences are those of the delivery itself."""
    frames = []
    for name in ("listings", "listing_updates"):
        profile = quality.quality_profile(read_listings(spark, table_path(tables, name)))
        frames.append(profile.select(F.lit(name).alias("delivery"), "*"))
    return frames[0].unionByName(frames[1])
