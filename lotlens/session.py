"""Session helpers: building a session and finding the shared folder for job output."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (coalesces small shuffles, splits skewed
# partitions), UTC time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lotlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir).

    Jobs that must materialise intermediate results or write their own outputs put them here,
    so that the files survive the loss of any executor.
    """
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except PySparkNotImplementedError:
        folder = None  # a Spark Connect session has no SparkContext; the setting still applies
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/lotlens-{label}-{uuid.uuid4().hex[:12]}"
