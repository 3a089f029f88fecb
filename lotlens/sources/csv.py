"""CSV extracts that read back exactly what was written.

Spark's CSV writer trims white space by default and its reader splits quoted line breaks
unless told otherwise; these options keep every value: commas, quotes, tabs, CR and LF,
leading and trailing spaces, empty strings (written as "" and read back as '') and non-ASCII
text. Files written this way must be read with ``multiLine``, which makes each file one task,
so large extracts are written as many part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # The writer puts null as an empty field and '' as "". With the default null token "" the
    # reader would turn both into null; a token that never occurs keeps '' as ''.
    "nullValue": "\u0000",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``."""
    writer = df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv`; columns bind to ``schema`` in file order."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
