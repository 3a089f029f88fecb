"""Text lines of the CSV extracts, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lotlens.schema import MARKET_HEADER, MODEL_HEADER
from lotlens.sources.tables import table_path

HEADERS = {"market": MARKET_HEADER, "model": MODEL_HEADER}


def read_extract_lines(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """Lines of one feed ('market' or 'model') from table ``extract_lines`` in folder ``base``."""
    if feed not in HEADERS:
        raise ValueError("feed must be 'market' or 'model'")
    lines = spark.read.parquet(table_path(base, "extract_lines"))
    return lines.where(F.col("feed") == feed)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: (line_id, file_id, line_no, line), numbered from 1.

    Large files are read in splits. A split's lines are numbered in reading order, and the line
    counts of the splits before it (a small table) give their place in the file. Lines end with a
    line feed; a carriage return belongs to its line.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    # Reading order is known only while reading, so the numbers must not be computed twice.
    raw = raw.checkpoint(eager=True)
    splits = raw.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    places = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # A split is read by one task without a gap, so the ids inside it are consecutive.
    return raw.join(places, ["_file", "_split"]).select(
        "line_id", F.xxhash64("_file").alias("file_id"),
        (F.col("line_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def read_lines(lines: DataFrame, header: str) -> DataFrame:
    """Drop every line exactly equal to ``header``, wherever it occurs; other lines stay."""
    return lines.where(F.col("line") != F.lit(header)).select("line_id", "line")
