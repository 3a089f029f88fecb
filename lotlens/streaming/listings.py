"""Cleaning and reports kept up to date as listing deliveries arrive.

Deliveries are Parquet files landing under a source path (a folder or a glob). Each job is a
streaming query with its own checkpoint, so a stopped job resumes where it left off without
losing or repeating rows:

* cleaned rows go to a Parquet file sink (exactly once through the sink's commit log);
* a report is kept as partial results that add up: each micro-batch is aggregated like a table and
  appends what it adds, tagged with its batch id and the attempt, and readers add up the newest
  attempt of every batch. Work per batch is proportional to the batch, nothing is held in memory
  between batches, and a retried batch counts once;
* the few counts of the cleaning funnel are appended as running totals, of which readers take the newest;
* every ``COMPACT_EVERY`` batches a new version of the output starts with one row for each group,
  so reading costs as much after a year as after a day.

A micro-batch has a fixed cost, so deliveries of many small files are read by size, up to
``BATCH_BYTES`` at a time, unless a number of files is given.

Late rows (old ``received_at`` or ``listed_date``) count like any other row: nothing is
windowed by time, so no watermark drops them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from lotlens.functions.numeric import exact_mean_parts
from lotlens.operators import market, models, quality
from lotlens.operators.cleaning import RULES, clean_listings
from lotlens.schema import LISTING_SCHEMA, MARKET_KEYS, MODEL_KEYS, TOP_K, WORK_COLUMNS
from lotlens.sources.versions import latest_version, read_latest, write_version

# Batches of updates after which the newest values are written as a new version.
COMPACT_EVERY = 50
# Bytes of delivery files read by one micro-batch when no number of files is given.
BATCH_BYTES = 512 << 20


def listing_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """The seven working columns of listing deliveries arriving under ``source``, read
    ``files_per_batch`` files at a time (None: as many as hold ``BATCH_BYTES``, at least one)."""
    bound = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(LISTING_SCHEMA).option(*bound).parquet(source).select(*WORK_COLUMNS)


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _newest(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every group."""
    values = [c for c in updates.columns if c not in keys]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def _updates(out: str, keys: list[str]):
    """foreachBatch function appending a batch's changed aggregate rows, tagged with its id, to the
    newest version of ``out``. Every ``COMPACT_EVERY`` batches a new version starts with the newest
    row of every group; a retry of that batch starts another one with the same rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        folder = latest_version(batch.sparkSession, out)
        if folder is None:
            write_version(rows, out)
        elif batch_id % COMPACT_EVERY == 0:
            earlier = _newest(batch.sparkSession.read.parquet(folder), keys)
            write_version(earlier.unionByName(rows), out)
        else:
            rows.write.mode("append").parquet(folder)
    return write


def read_current(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest value of every group from the rows kept by :func:`_updates`."""
    return _newest(read_latest(spark, out), keys).drop("batch_id")


def _newest_attempts(added: DataFrame) -> DataFrame:
    """The rows of the newest attempt of every batch."""
    attempts = added.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return added.join(F.broadcast(attempts), ["batch_id", "attempt"]).drop("batch_id", "attempt")


def _additions(out: str, merge: Callable[[DataFrame], DataFrame]):
    """Function appending what a batch adds to the newest version of ``out``. ``merge`` adds up the
    rows of each group; every ``COMPACT_EVERY`` batches a new version starts with its result."""
    def write(added: DataFrame, batch_id: int) -> None:
        def tagged(rows: DataFrame, number: int) -> DataFrame:
            return rows.withColumns({"batch_id": F.lit(number).cast("bigint"), "attempt": F.lit(attempt).cast("bigint")})

        spark, attempt = added.sparkSession, time.time_ns()
        rows, folder = tagged(added, batch_id), latest_version(spark, out)
        if folder is None:
            write_version(rows, out)
        elif batch_id % COMPACT_EVERY == 0:
            earlier = spark.read.parquet(folder).where(F.col("batch_id") < batch_id)
            write_version(tagged(merge(_newest_attempts(earlier)), batch_id - 1).unionByName(rows), out)
        else:
            rows.write.mode("append").parquet(folder)
    return write


def read_additions(spark: SparkSession, out: str) -> DataFrame:
    """What all batches kept by :func:`_additions` add, each batch once; groups may repeat."""
    return _newest_attempts(read_latest(spark, out))


def _merge_models(added: DataFrame) -> DataFrame:
    """One row per (make, model, year)."""
    return models.merge_model_partials(added.withColumn("years", F.array("year")), by=("year",)).drop("years")


def _merge_sums(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Function adding up all other columns of each group."""
    return lambda added: added.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in added.columns if c not in keys])


_merge_words = _merge_sums(*MARKET_KEYS, "word")
_merge_prices = _merge_sums("kept_price")


def start_clean_stream(spark: SparkSession, source: str, table_out: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Append the cleaned rows of every arriving delivery to the Parquet table ``table_out``."""
    cleaned = clean_listings(listing_stream(spark, source, files_per_batch))
    writer = (cleaned.writeStream.format("parquet").option("path", table_out)
              .option("checkpointLocation", f"{checkpoint}/clean").outputMode("append"))
    return _start(writer, available_now)


def _start_batches(listings: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool) -> StreamingQuery:
    return _start(listings.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), available_now)


def start_funnel_stream(spark: SparkSession, source: str, funnel_out: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep running counts of rows leaving at each cleaning step."""
    append = _updates(funnel_out, ["step"])

    def update(batch: DataFrame, batch_id: int) -> None:
        counts = quality.cleaning_funnel(batch).select("step", "n_rows")
        folder = latest_version(batch.sparkSession, funnel_out)
        if folder is not None:
            earlier = batch.sparkSession.read.parquet(folder).where(F.col("batch_id") < batch_id)
            counts = counts.unionByName(_newest(earlier.coalesce(1), ["step"]).drop("batch_id"))
        # A few rows, so one task adds them up.
        append(counts.coalesce(1).groupBy("step").agg(F.sum("n_rows").alias("n_rows")), batch_id)

    return _start_batches(listing_stream(spark, source, files_per_batch), update, f"{checkpoint}/funnel", available_now)


def start_model_report_stream(spark: SparkSession, source: str, report_out: str, checkpoint: str,
                              available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep per (make, model, year) partials of the model report."""
    append = _additions(report_out, _merge_models)

    def update(batch: DataFrame, batch_id: int) -> None:
        append(batch.groupBy(*MODEL_KEYS, "year").agg(
            F.count(F.lit(1)).alias("num_cars"), F.min("price").alias("min_price"),
            F.max("price").alias("max_price"), *exact_mean_parts("price", "price")), batch_id)

    cleaned = clean_listings(listing_stream(spark, source, files_per_batch))
    return _start_batches(cleaned, update, f"{checkpoint}/model", available_now)


def start_market_report_stream(spark: SparkSession, source: str, report_out: str, checkpoint: str,
                               available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep per (city, year, band, word) counts, the null word of a group holding its listing
    count and day sums (the batch report's own aggregation)."""
    append = _additions(report_out, _merge_words)

    def update(batch: DataFrame, batch_id: int) -> None:
        append(market.word_and_group_counts(market.with_band(batch), list(MARKET_KEYS)), batch_id)

    cleaned = clean_listings(listing_stream(spark, source, files_per_batch))
    return _start_batches(cleaned, update, f"{checkpoint}/market", available_now)


def start_quality_stream(spark: SparkSession, source: str, profile_out: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep the quality profile of all rows read so far. Each batch adds its counts per kept
    price and then writes the profile anew, so all prices are judged by the newest fences."""
    append = _additions(f"{profile_out}/counts", _merge_prices)

    def update(batch: DataFrame, batch_id: int) -> None:
        append(quality.profile_counts(batch), batch_id)
        counts = _merge_prices(read_additions(batch.sparkSession, f"{profile_out}/counts"))
        write_version(quality.profile_from_counts(counts.checkpoint(eager=True)), f"{profile_out}/profile")

    return _start_batches(listing_stream(spark, source, files_per_batch), update, f"{checkpoint}/quality", available_now)


# --- readers of the maintained outputs --------------------------------------------------------

def read_funnel(spark: SparkSession, funnel_out: str) -> DataFrame:
    """(step, rule, n_rows, share) from the newest funnel counts; zero counts included."""
    counts = read_current(spark, funnel_out, ["step"])
    rules = spark.createDataFrame(list(RULES), "step int, rule string")
    joined = rules.join(counts, "step", "left").select(
        F.col("step").cast("int"), "rule", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    total = joined.agg(F.sum("n_rows").alias("_n"))
    return joined.crossJoin(total).select("step", "rule", "n_rows",
                                          F.try_divide(F.col("n_rows"), F.col("_n")).cast("double").alias("share"))


def read_quality_profile(spark: SparkSession, profile_out: str) -> DataFrame:
    """The newest (metric, n, share) table."""
    return read_latest(spark, f"{profile_out}/profile")


def read_model_report(spark: SparkSession, report_out: str) -> DataFrame:
    """The model report from the per-year partials of all batches."""
    years = read_additions(spark, report_out).withColumn("years", F.array("year")).drop("year")
    return models.finish_model_report(models.merge_model_partials(years))


def read_market_report(spark: SparkSession, report_out: str, k: int = TOP_K) -> DataFrame:
    """The market report from the statistics and word counts of all batches."""
    return market.assemble_report(_merge_words(read_additions(spark, report_out)), list(MARKET_KEYS), k)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
