"""Listings over time: the latest state of each listing, and its price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import history
from lotlens.plans.batches import union_batches
from lotlens.schema import LISTING_SCHEMA
from lotlens.session import fresh_folder
from lotlens.sources.tables import table_path
from lotlens.sources.versions import latest_version, read_latest, write_version

_BOTH = "(SELECT * FROM listings UNION ALL SELECT * FROM listing_updates)"
_NEWEST = ", ".join(f"{c} DESC NULLS LAST" for c in LISTING_SCHEMA.names)
CURRENT_LISTINGS_SQL = f"""
SELECT * FROM {_BOTH} u QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY received_at DESC, {_NEWEST}) = 1
"""
PRICE_CHANGES_SQL = f"""
WITH moments AS (SELECT listing_id, received_at, min(price) AS price FROM {_BOTH} u
                 WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL),
steps AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY received_at) AS old_price FROM moments)
SELECT listing_id, received_at AS changed_at, old_price, price AS new_price FROM steps WHERE old_price <> price
"""


def run_update_listings(spark: SparkSession, delivery_path: str, table: str) -> str:
    """Merge a delivery into the stored table of current listings and write its next version;
    the first delivery starts the table. Returns the folder written."""
    rows = spark.read.parquet(delivery_path)
    if latest_version(spark, table) is not None:
        rows = read_latest(spark, table).unionByName(rows)
    return write_version(history.latest_rows(rows), table)


def current_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing once, in its latest state, after both deliveries."""
    table = fresh_folder(spark, "current-listings")
    for name in ("listings", "listing_updates"):
        run_update_listings(spark, table_path(tables, name), table)
    return read_latest(spark, table)


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every change of a listing's asking price over both deliveries, with its time."""
    return history.price_changes(union_batches(spark, tables))
