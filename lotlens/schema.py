"""Column names, thresholds and word lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven working columns of a listing, in the order the cleaned table keeps them.
WORK_COLUMNS = ("make_name", "model_name", "price", "year", "city", "daysonmarket", "description")

# Columns of the two extracts, in file order.
MODEL_COLUMNS = ("make_name", "model_name", "price", "year")
MARKET_COLUMNS = ("city", "daysonmarket", "description", "price", "year")

# Header lines of the two CSV extracts.
MODEL_HEADER = ",".join(MODEL_COLUMNS)
MARKET_HEADER = ",".join(MARKET_COLUMNS)

# Grouping keys of the two reports.
MODEL_KEYS = ("make_name", "model_name")
MARKET_KEYS = ("city", "year", "price_band")

# Cleaning thresholds: model years kept (both ends included).
YEAR_MIN = 1950
YEAR_MAX = 2025

# Price band thresholds in dollars and the band labels (low, medium, high).
PRICE_LOW = 20000
PRICE_HIGH = 50000
BAND_LOW, BAND_MID, BAND_HIGH = "basso", "medio", "alto"

# Words never counted as description words (the report's fixed stopword list).
STOPWORDS = ("the", "and", "with", "for", "from", "this", "that", "your", "you", "all", "are")

# Number of top words reported per group.
TOP_K = 3

# Percent sizes of the nested benchmark subsets, and the default shuffle seed.
SUBSET_PERCENTS = (10, 30, 50, 70)
DEFAULT_SEED = 42

# Tokens that a pandas-style CSV reader treats as missing; used when raw listings come as CSV.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

WORK_SCHEMA = T.StructType([
    T.StructField("make_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("daysonmarket", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

MARKET_SCHEMA = T.StructType([WORK_SCHEMA[c] for c in MARKET_COLUMNS])
MODEL_SCHEMA = T.StructType([WORK_SCHEMA[c] for c in MODEL_COLUMNS])

# Full schema of a listing delivery (raw scrape record), used when deliveries are streamed.
LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("vin", T.StringType()),
    T.StructField("sp_id", T.LongType()),
    T.StructField("dealer_zip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("make_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("trim_name", T.StringType()),
    T.StructField("body_type", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("mileage", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("daysonmarket", T.IntegerType()),
    T.StructField("listed_date", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("major_options", T.ArrayType(T.StringType())),
    T.StructField("description", T.StringType()),
])
