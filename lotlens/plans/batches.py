"""Several deliveries of listings, and the CSV extracts written from cleaned listings.

Reports are stored as mergeable partials (counts, extremes, exact sums, year sets), so a new
delivery is merged into a stored report without reading the earlier listings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lotlens.functions.formatting import market_report_line, model_report_line
from lotlens.operators import cleaning, models
from lotlens.plans import oracle_sql as sql, reports
from lotlens.plans.cleaning import cleaned_listings
from lotlens.schema import MARKET_COLUMNS, MARKET_SCHEMA, MODEL_COLUMNS, MODEL_SCHEMA, WORK_COLUMNS, WORK_SCHEMA
from lotlens.session import fresh_folder
from lotlens.sources.csv import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from lotlens.sources.tables import read_listings, table_path, union_batches as union_frames
from lotlens.sources.versions import read_latest, write_version

UNION_BATCHES_SQL = "SELECT * FROM listings UNION ALL SELECT * FROM listing_updates"
CLEAN_LISTING_BATCHES_SQL = (sql.CLEANED + " UNION ALL " + sql.CLEANED.replace("FROM listings", "FROM listing_updates"))
APPEND_BATCH_MODEL_REPORT_SQL = sql.model_report_from(CLEAN_LISTING_BATCHES_SQL)
WRITE_CSV_ROUNDTRIP_SQL = sql.CLEANED
PREPARE_EXTRACTS_SQL = (f"SELECT 'model' AS extract, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql.CLEANED}) c "
                        f"UNION ALL SELECT 'market', CAST(count(*) AS BIGINT) FROM ({sql.CLEANED}) c")


def union_batches(spark: SparkSession, tables: str) -> DataFrame:
    """All rows of ``listings`` followed by all rows of ``listing_updates`` (bag union)."""
    first = spark.read.parquet(table_path(tables, "listings"))
    later = spark.read.parquet(table_path(tables, "listing_updates"))
    return union_frames([first, later])


def clean_listing_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Both deliveries cleaned and appended, one after the other, to one cleaned table, read
    back; repeats across and within the deliveries stay."""
    table = fresh_folder(spark, "cleaned-table")
    for name in ("listings", "listing_updates"):
        run_clean_delivery(spark, table_path(tables, name), table)
    return spark.read.parquet(table).select(*WORK_COLUMNS)


def run_clean_delivery(spark: SparkSession, delivery_path: str, table_out: str) -> None:
    """Clean one delivery and append its rows to the cleaned Parquet table ``table_out``."""
    cleaned = cleaning.clean_listings(read_listings(spark, delivery_path))
    cleaned.write.mode("append").parquet(table_out)


def store_model_partials(df: DataFrame, out: str) -> str:
    """Write the model-report partials of cleaned listings as a new version of ``out``."""
    return write_version(models.model_partials(df), out)


def run_append_delivery(spark: SparkSession, delivery_path: str, report_out: str) -> str:
    """Merge a new delivery into the stored model report at ``report_out``: the stored partials
    and the delivery's partials are combined and written as the next version."""
    stored = read_latest(spark, report_out)
    fresh = models.model_partials(cleaning.clean_listings(read_listings(spark, delivery_path)))
    merged = models.merge_model_partials(stored.unionByName(fresh))
    return write_version(merged, report_out)


def read_model_report(spark: SparkSession, report_out: str) -> DataFrame:
    """The model report from the newest stored partials."""
    return models.finish_model_report(read_latest(spark, report_out))


def append_batch_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Store the model report of ``listings``, merge ``listing_updates`` into it and return the
    merged report (equal to the report over both deliveries cleaned)."""
    out = fresh_folder(spark, "model-report")
    store_model_partials(cleaned_listings(spark, tables), out)
    run_append_delivery(spark, table_path(tables, "listing_updates"), out)
    return read_model_report(spark, out)


def write_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned listings written as CSV with a header and read back unchanged."""
    folder = write_version(cleaned_listings(spark, tables), fresh_folder(spark, "cleaned-csv"), "csv",
                           CSV_WRITE_OPTIONS)
    return spark.read.options(**CSV_READ_OPTIONS).schema(WORK_SCHEMA).csv(folder)


def run_prepare_extracts(cleaned: DataFrame, model_out: str, market_out: str) -> DataFrame:
    """Write the model extract and the market extract as CSV with a header (new versions of
    both outputs) and return (extract, n_rows) counted from the files written."""
    spark = cleaned.sparkSession
    model_dir = write_version(cleaned.select(*MODEL_COLUMNS), model_out, "csv", CSV_WRITE_OPTIONS)
    market_dir = write_version(cleaned.select(*MARKET_COLUMNS), market_out, "csv", CSV_WRITE_OPTIONS)
    model = spark.read.options(**CSV_READ_OPTIONS).schema(MODEL_SCHEMA).csv(model_dir)
    market = spark.read.options(**CSV_READ_OPTIONS).schema(MARKET_SCHEMA).csv(market_dir)
    return (model.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("model").alias("extract"), "n_rows")
            .unionByName(market.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("market").alias("extract"), "n_rows")))


def reports_from_extracts(spark: SparkSession, tables: str) -> DataFrame:
    """(report, line): clean the listings once, write the cleaned table and both extracts, and run
    each report on nothing but its own extract."""
    root = fresh_folder(spark, "prepared")
    write_version(cleaned_listings(spark, tables), f"{root}/cleaned", "csv", CSV_WRITE_OPTIONS)
    run_prepare_extracts(read_latest(spark, f"{root}/cleaned", "csv", CSV_READ_OPTIONS, WORK_SCHEMA),
                         f"{root}/model", f"{root}/market")
    reports.run_model_report(spark, f"{root}/model", f"{root}/model-report", "extract")
    reports.run_market_report(spark, f"{root}/market", f"{root}/market-report", "extract")
    lines = [reports.write_lines(read_latest(spark, f"{root}/{name}-report").select(line), f"{root}/{name}-text")
             .select(F.lit(name).alias("report"), "line")
             for name, line in (("model", model_report_line()), ("market", market_report_line()))]
    return lines[0].unionByName(lines[1])


def prepare_extracts(spark: SparkSession, tables: str) -> DataFrame:
    """(extract, n_rows): both CSV extracts written from the cleaned listings, counted from the files."""
    root = fresh_folder(spark, "extracts")
    return run_prepare_extracts(cleaned_listings(spark, tables), f"{root}/model", f"{root}/market")
