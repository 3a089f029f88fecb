"""Intermediate tables in the folder that all executors share, and sizes that follow the session."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def store(table: DataFrame, name: str) -> DataFrame:
    """Write a table under `spark.checkpoint.dir` and read it back, so that later steps neither
    compute it again nor depend on the executors that made it."""
    spark = table.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    path = f"{root.rstrip('/')}/{name}-{uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def unused_name(table: DataFrame, name: str) -> str:
    """A name like `name` that no column of the table has."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name = f"_{name}"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """The rows of each value of the column `part`, one after the other, for batches sorted by it."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=itemgetter("part"))
