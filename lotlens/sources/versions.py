"""Outputs that replace earlier output without deleting it.

Each run writes a new folder ``<out>/_data/<version>`` and then appends its version to
``<out>/_versions``. :func:`read_latest` reads the newest recorded version, so a run that fails half
way never exposes partial files, and no job ever removes a folder it did not create. Spark skips
folders that start with an underscore: reading ``<out>`` itself finds no files, rather than the rows
of several runs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def new_version() -> str:
    """A version label that sorts by time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, out: str, fmt: str = "parquet", options: dict | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of output ``out``; returns the folder written."""
    spark = df.sparkSession
    version = new_version()
    folder = f"{out.rstrip('/')}/_data/{version}"
    writer = df.write.format(fmt).options(**(options or {})).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    spark.createDataFrame([(version, folder)], "version string, folder string") \
        .coalesce(1).write.mode("append").json(f"{out.rstrip('/')}/_versions")
    return folder


def latest_version(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest version of output ``out``, or None if nothing was written."""
    try:
        log = spark.read.schema("version string, folder string").json(f"{out.rstrip('/')}/_versions")
        row = log.agg(F.max_by("folder", "version").alias("folder")).first()
    except AnalysisException:
        return None
    return row["folder"] if row else None


def read_latest(spark: SparkSession, out: str, fmt: str = "parquet", options: dict | None = None,
                schema=None) -> DataFrame:
    """Read the newest version of output ``out``."""
    folder = latest_version(spark, out)
    if folder is None:
        raise FileNotFoundError(f"no version written under {out}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)
