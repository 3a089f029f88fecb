"""Parallelism for CPU-heavy row work.

A file with few row groups is read by few tasks, and whatever runs in the scan stage (regular
expressions over long descriptions, for example) runs in those tasks too. On a large table
inputs have far more splits than the cluster has task slots and this is a no-op; only an
under-split input is spread round-robin over the slots before the expensive step.
"""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame


def spread(df: DataFrame, slots: int | None = None) -> DataFrame:
    """``df`` spread over at least ``slots`` partitions (default: the cluster's parallelism).

    Meant for DataFrames read straight from files: finding the partition count of a plan that
    contains a shuffle would run that shuffle early.
    """
    if df.isStreaming:
        return df
    try:
        slots = slots or df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:
        return df  # a Spark Connect session exposes no partition count; leave the plan as is
    return df if parts >= slots else df.repartition(slots)
