"""The model report and the market report, their parts and their variants.

``run_model_report`` and ``run_market_report`` are the production entry points: they read a
listing table, clean it and write the full report (never just a preview) to a new version of
an output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from lotlens.functions.formatting import market_report_line, model_report_line
from lotlens.functions.text import ASCII_RULE, CONTENT_RULE, SPACE_RULE, WordRule, ascii_words, content_words
from lotlens.operators import cleaning, market, models, words
from lotlens.plans import oracle_sql as sql
from lotlens.plans.cleaning import cleaned_listings
from lotlens.schema import MARKET_KEYS, MARKET_SCHEMA, MODEL_SCHEMA
from lotlens.sources.csv import CSV_READ_OPTIONS
from lotlens.sources.tables import read_listings
from lotlens.session import fresh_folder
from lotlens.sources.versions import read_latest, write_version


MODEL_REPORT_SQL = sql.model_report_from(sql.CLEANED)
MODEL_PRICE_STATS_SQL = (f"SELECT make_name, model_name, num_cars, min_price, max_price, avg_price "
                         f"FROM ({MODEL_REPORT_SQL}) r")
MODEL_YEARS_SQL = f"SELECT make_name, model_name, years FROM ({MODEL_REPORT_SQL}) r"
MARKET_REPORT_SQL = sql.market_report_from(sql.CLEANED)
MARKET_REPORT_ALL_WORDS_SQL = sql.market_report_from(sql.CLEANED, sql.BAND_UP, sql.ASCII_WORDS)
MARKET_REPORT_STRICT_SQL = sql.market_report_from(f"SELECT * FROM ({sql.CLEANED}) c WHERE daysonmarket >= 0",
                                                  sql.BAND_DOWN)
MARKET_REPORT_SPACE_SPLIT_SQL = sql.market_report_from(sql.CLEANED, sql.BAND_MIDDLE, sql.CONTENT_WORDS_SPACE)
MODEL_INPUT_SQL = f"SELECT make_name, model_name, price, year FROM ({sql.CLEANED}) c"
MARKET_INPUT_SQL = f"SELECT city, daysonmarket, description, price, year FROM ({sql.CLEANED}) c"
BAND_STATS_SQL = (f"SELECT city, year, price_band, num_cars, avg_daysonmarket "
                  f"FROM ({MARKET_REPORT_SQL}) r")
BAND_MODEL_COUNTS_SQL = f"""
SELECT city, year, {sql.BAND_MIDDLE} AS price_band,
       CAST(count(DISTINCT (make_name, model_name)) AS BIGINT) AS num_models, CAST(count(*) AS BIGINT) AS num_cars
FROM ({sql.CLEANED}) c GROUP BY ALL
"""
GROUP_DESCRIPTIONS_SQL = f"""
SELECT city, year, {sql.BAND_MIDDLE} AS price_band,
       array_to_string(list_sort(list(description)), ' ') AS descriptions
FROM ({sql.CLEANED}) c GROUP BY ALL
"""
WORD_COUNTS_SQL = f"""
SELECT city, year, price_band, word, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT city, year, {sql.BAND_MIDDLE} AS price_band, unnest({sql.CONTENT_WORDS_WS}) AS word
  FROM ({sql.CLEANED}) c) w GROUP BY ALL
"""
TOP_WORDS_SQL = f"""
SELECT city, year, price_band, CAST(rk AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY city, year, price_band ORDER BY n DESC, word) AS rk
  FROM ({WORD_COUNTS_SQL}) wc) r WHERE rk <= 3
"""
CORPUS_WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT unnest({sql.CONTENT_WORDS_WS}) AS word FROM ({sql.CLEANED}) c) w GROUP BY word
"""
PRICE_BAND_SQL = ("SELECT listing_id, price, CASE WHEN price IS NULL OR isnan(price) THEN NULL "
                  "WHEN price < 20000 THEN 'basso' WHEN price > 50000 THEN 'alto' ELSE 'medio' END AS price_band "
                  "FROM listings")
ASCII_WORDS_SQL = f"SELECT listing_id, {sql.ASCII_WORDS} AS words FROM listings WHERE description IS NOT NULL"
CONTENT_WORDS_SQL = (f"SELECT listing_id, {sql.CONTENT_WORDS_WS} AS words FROM listings "
                     f"WHERE description IS NOT NULL")
SORT_REPORT_SQL = f"SELECT * FROM ({MODEL_REPORT_SQL}) r ORDER BY make_name, model_name"
PREVIEW_SQL = f"SELECT * FROM ({MODEL_REPORT_SQL}) r ORDER BY make_name, model_name LIMIT 10"
MAKE_CATALOG_SQL = f"""
SELECT make_name, list({{'model_name': model_name, 'num_cars': num_cars, 'min_price': min_price,
  'max_price': max_price, 'avg_price': avg_price, 'years': years}} ORDER BY model_name) AS models
FROM ({MODEL_REPORT_SQL}) r GROUP BY make_name
"""


# --- model report -----------------------------------------------------------------------------

def model_input(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned listings projected to make, model, price and year."""
    return models.model_input(cleaned_listings(spark, tables))


def model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per make and model: count, min, max and mean price, and the years present.
    :func:`run_model_report` writes the full report from an input path to an output path."""
    return models.model_report(cleaned_listings(spark, tables))


def model_price_stats(spark: SparkSession, tables: str) -> DataFrame:
    """The model report without the years."""
    return models.model_price_stats(cleaned_listings(spark, tables))


def model_years(spark: SparkSession, tables: str) -> DataFrame:
    """Per make and model: the distinct model years, ascending."""
    return models.model_years(cleaned_listings(spark, tables))


def make_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """One row per make with its models and their statistics, ordered by model name."""
    return models.make_catalog(models.model_report(cleaned_listings(spark, tables)))


def sort_report(spark: SparkSession, tables: str) -> DataFrame:
    """The model report in make and model order."""
    return models.sort_report(models.model_report(cleaned_listings(spark, tables)))


def preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first ten model report rows in make and model order."""
    return models.preview(models.model_report(cleaned_listings(spark, tables)))


def model_report_text(spark: SparkSession, tables: str) -> DataFrame:
    """The model report written as one formatted text line per make and model, and those lines."""
    out = fresh_folder(spark, "model-report-text")
    run_model_report(spark, f"{tables.rstrip('/')}/listings.parquet", f"{out}/rows")
    return write_lines(read_latest(spark, f"{out}/rows").select(model_report_line()), f"{out}/text")


# --- market report ----------------------------------------------------------------------------

def market_input(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned listings projected to city, days on market, description, price and year."""
    return market.market_input(cleaned_listings(spark, tables))


def market_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per city, year and price band: count, mean days on market and the top three words.
    :func:`run_market_report` writes the full report from an input path to an output path."""
    return market.market_report(cleaned_listings(spark, tables))


def market_report_all_words(spark: SparkSession, tables: str) -> DataFrame:
    """Market report with 50000 counted as high and plain a-z words, no stopword list."""
    return market.market_report(cleaned_listings(spark, tables), edges="up", words=ASCII_RULE)


def market_report_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Market report without negative day counts and with 20000 counted as low."""
    cleaned = cleaned_listings(spark, tables)
    return market.market_report(cleaned.where("daysonmarket >= 0"), edges="down")


def market_report_space_split(spark: SparkSession, tables: str) -> DataFrame:
    """Market report with descriptions split on the space character only."""
    return market.market_report(cleaned_listings(spark, tables), words=SPACE_RULE)


def market_report_text(spark: SparkSession, tables: str) -> DataFrame:
    """The market report written as one tab-separated text line per group, and those lines."""
    out = fresh_folder(spark, "market-report-text")
    run_market_report(spark, f"{tables.rstrip('/')}/listings.parquet", f"{out}/rows")
    return write_lines(read_latest(spark, f"{out}/rows").select(market_report_line()), f"{out}/text")


def band_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per city, year and price band: listing count and mean days on market."""
    return market.band_stats(cleaned_listings(spark, tables))


def band_model_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per city, year and price band: distinct (make, model) pairs and listing count."""
    return market.band_model_counts(cleaned_listings(spark, tables))


def approx_band_model_counts(spark: SparkSession, tables: str) -> DataFrame:
    """As band_model_counts, with sketch-based distinct counts (exact when small)."""
    return market.approx_band_model_counts(cleaned_listings(spark, tables))


def group_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Per city, year and price band: all descriptions, sorted, joined with spaces."""
    return market.group_descriptions(cleaned_listings(spark, tables))


def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per city, year and price band: occurrences of each description word."""
    return words.word_counts(market.with_band(cleaned_listings(spark, tables)), list(MARKET_KEYS))


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Per city, year and price band: the three most frequent words with rank and count."""
    counts = words.word_counts(market.with_band(cleaned_listings(spark, tables)), list(MARKET_KEYS))
    return words.top_words(counts, list(MARKET_KEYS))


def corpus_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each description word over all cleaned listings."""
    return words.corpus_word_counts(cleaned_listings(spark, tables))


# --- per-listing columns ----------------------------------------------------------------------

def price_band(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw listing with its price band (null for a missing or NaN price)."""
    from lotlens.functions.bands import price_band as band
    raw = spark.read.parquet(f"{tables.rstrip('/')}/listings.parquet")
    return raw.select("listing_id", "price", band("price").alias("price_band"))


def ascii_words_of_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw listing with a description and its plain a-z words."""
    raw = spark.read.parquet(f"{tables.rstrip('/')}/listings.parquet")
    return raw.where("description IS NOT NULL").select("listing_id", ascii_words("description").alias("words"))


def content_words_of_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw listing with a description and its counted words (letters only, 2+, no stopwords)."""
    raw = spark.read.parquet(f"{tables.rstrip('/')}/listings.parquet")
    return raw.where("description IS NOT NULL").select("listing_id", content_words("description").alias("words"))


# --- production jobs --------------------------------------------------------------------------

def write_lines(lines: DataFrame, out: str) -> DataFrame:
    """Write report lines as text and return them as they were: a line break inside a name splits
    its line in the file, but not in the result."""
    write_version(lines, out, "text")
    return lines


def report_input(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """What a report reads: raw listings ('parquet', or 'csv' for a raw scrape), which are cleaned
    here, or an extract written by the extracts job ('extract'), which is clean already."""
    if fmt == "extract":
        return read_latest(spark, path, "csv", CSV_READ_OPTIONS, schema)
    return cleaning.clean_listings(read_listings(spark, path, fmt))


def run_model_report(spark: SparkSession, listings_path: str, output_path: str,
                     fmt: str = "parquet", as_text: bool = False) -> str:
    """Write the full model report (Parquet, or one formatted text line per model) of the listings
    at ``listings_path`` (see :func:`report_input`) to a new version of ``output_path``; returns its folder."""
    report = models.model_report(report_input(spark, listings_path, fmt, MODEL_SCHEMA))
    if as_text:
        return write_version(report.select(model_report_line()), output_path, "text")
    return write_version(report, output_path)


def run_market_report(spark: SparkSession, listings_path: str, output_path: str,
                      fmt: str = "parquet", as_text: bool = False, edges: str = "middle",
                      words: WordRule = CONTENT_RULE) -> str:
    """Write the full market report (Parquet, or one tab-separated text line per group) of the
    listings at ``listings_path`` (see :func:`report_input`) to a new version of ``output_path``;
    returns its folder."""
    report = market.market_report(report_input(spark, listings_path, fmt, MARKET_SCHEMA), edges, words)
    if as_text:
        return write_version(report.select(market_report_line()), output_path, "text")
    return write_version(report, output_path)
