"""Listing tables: Parquet tables named ``<name>.parquet`` in a folder, or raw CSV files."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from lotlens.schema import NA_TOKENS, WORK_COLUMNS, WORK_SCHEMA


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_listings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The seven working columns of a listing table, selected by name, values unchanged.

    ``fmt='parquet'`` reads a typed table; only the seven columns are scanned.
    ``fmt='csv'`` reads a raw scrape with a header: every cell is read as text (quoted
    multi-line text survives), the usual missing-value tokens become null and numbers are
    typed with ``try_cast``, so a bad cell is null instead of failing the job. Whole-number
    text such as '2019.0' is accepted for the integer columns.
    """
    if fmt == "parquet":
        return spark.read.parquet(path).select(*WORK_COLUMNS)
    if fmt != "csv":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("nullValue", None).csv(path))
    cols = []
    for field in WORK_SCHEMA.fields:
        c = F.col(f"`{field.name}`")
        c = F.when(~c.isin(*NA_TOKENS), c)
        if field.dataType.simpleString() == "double":
            c = c.try_cast("double")
        elif field.dataType.simpleString() == "int":
            d = c.try_cast("double")
            c = F.when(d == F.floor(d), d.try_cast("int"))
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append deliveries of listings, matching columns by name; a bag union (nothing removed)."""
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def read_listing_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All rows of several listing deliveries, in delivery order, columns matched by name."""
    return union_batches([spark.read.parquet(p) for p in paths])


def register_views(**frames: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names (session-scoped temporary views)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
