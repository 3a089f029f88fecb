"""The streaming jobs run over the two deliveries of a table folder until both are read.

Deliveries are read by size, so one of many small files takes few batches. Each call uses a new
folder under the checkpoint root for its outputs and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.plans import oracle_sql as sql
from lotlens.plans.batches import APPEND_BATCH_MODEL_REPORT_SQL, CLEAN_LISTING_BATCHES_SQL
from lotlens.plans.cleaning import CLEANING_FUNNEL_SQL, LISTING_QUALITY_PROFILE_SQL
from lotlens.schema import WORK_COLUMNS
from lotlens.session import fresh_folder
from lotlens.streaming import listings as S

STREAM_CLEAN_LISTINGS_SQL = CLEAN_LISTING_BATCHES_SQL
_BOTH = "FROM (SELECT * FROM listings UNION ALL SELECT * FROM listing_updates) u"
STREAM_CLEANING_FUNNEL_SQL = CLEANING_FUNNEL_SQL.replace("FROM listings", _BOTH)
STREAM_QUALITY_PROFILE_SQL = LISTING_QUALITY_PROFILE_SQL.replace("FROM listings", _BOTH)
STREAM_MODEL_REPORT_SQL = APPEND_BATCH_MODEL_REPORT_SQL
STREAM_MARKET_REPORT_SQL = sql.market_report_from(CLEAN_LISTING_BATCHES_SQL)


def deliveries(tables: str) -> str:
    """Glob matching the two listing deliveries of folder ``tables``."""
    return f"{tables.rstrip('/')}/{{listings,listing_updates}}.parquet"


def stream_clean_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows of both deliveries, appended by a streaming job (with its running funnel)."""
    root = fresh_folder(spark, "stream-clean")
    S.run_to_end(S.start_clean_stream(spark, deliveries(tables), f"{root}/cleaned", f"{root}/checkpoint", files_per_batch=None))
    S.run_to_end(S.start_funnel_stream(spark, deliveries(tables), f"{root}/funnel", f"{root}/checkpoint", files_per_batch=None))
    return spark.read.parquet(f"{root}/cleaned").select(*WORK_COLUMNS)


def stream_cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaning funnel over both deliveries, kept by a streaming job."""
    root = fresh_folder(spark, "stream-funnel")
    S.run_to_end(S.start_funnel_stream(spark, deliveries(tables), f"{root}/funnel", f"{root}/checkpoint", files_per_batch=None))
    return S.read_funnel(spark, f"{root}/funnel")


def stream_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The quality profile over both deliveries, kept by a streaming job."""
    root = fresh_folder(spark, "stream-quality")
    S.run_to_end(S.start_quality_stream(spark, deliveries(tables), f"{root}/quality", f"{root}/checkpoint", files_per_batch=None))
    return S.read_quality_profile(spark, f"{root}/quality")


def stream_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """The model report over both deliveries, kept by a streaming job."""
    root = fresh_folder(spark, "stream-model")
    S.run_to_end(S.start_model_report_stream(spark, deliveries(tables), f"{root}/report", f"{root}/checkpoint", files_per_batch=None))
    return S.read_model_report(spark, f"{root}/report")


def stream_market_report(spark: SparkSession, tables: str) -> DataFrame:
    """The market report over both deliveries, kept by a streaming job."""
    root = fresh_folder(spark, "stream-market")
    S.run_to_end(S.start_market_report_stream(spark, deliveries(tables), f"{root}/report", f"{root}/checkpoint", files_per_batch=None))
    return S.read_market_report(spark, f"{root}/report")
