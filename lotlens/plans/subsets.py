"""Seeded shuffles, nested benchmark subsets for scaling runs, and random samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lotlens.operators import market, models, sampling
from lotlens.operators.ordering import hash_positions
from lotlens.plans import oracle_sql as sql
from lotlens.plans.cleaning import cleaned_listings
from lotlens.schema import DEFAULT_SEED, MARKET_COLUMNS, MARKET_SCHEMA, MODEL_COLUMNS, SUBSET_PERCENTS, WORK_COLUMNS
from lotlens.session import fresh_folder
from lotlens.sources.csv import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from lotlens.sources.tables import table_path
from lotlens.sources.versions import read_latest, write_version

ALL_PERCENTS = (*SUBSET_PERCENTS, 100)
BENCHMARK_SUBSETS_SQL = f"""
SELECT CAST(pct AS INTEGER) AS pct, CAST(n * pct // 100 AS BIGINT) AS n_rows
FROM (SELECT count(*) AS n FROM ({sql.CLEANED}) c) t, (VALUES (10), (30), (50), (70)) p(pct)
"""
_SUBSET_SCHEMA = T.StructType([*MARKET_SCHEMA.fields, T.StructField("pct", T.IntegerType())])


def market_extract(spark: SparkSession, tables: str) -> DataFrame:
    """The market extract: cleaned listings projected to the five market columns."""
    return market.market_input(cleaned_listings(spark, tables))


def seeded_shuffle(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The market extract in a seeded random order with positions 1..n."""
    return sampling.seeded_shuffle(market_extract(spark, tables), seed)


def _subsets(extract: DataFrame, seed: int, percents=SUBSET_PERCENTS) -> DataFrame:
    shuffled = sampling.seeded_shuffle(extract, seed, total_name="_n")
    return sampling.nested_samples(shuffled, F.col("_n"), percents).drop("_n")


def write_nested_samples(extract: DataFrame, out: str, seed: int = DEFAULT_SEED) -> str:
    """Write the nested subsets as Parquet partitioned by pct (a new version of ``out``)."""
    return write_version(_subsets(extract, seed), out, partition_by=["pct"])


def nested_samples(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows of the nested 10/30/50/70 % subsets of the market extract, tagged with pct,
    written partitioned by pct and read back."""
    out = fresh_folder(spark, "nested-samples")
    write_nested_samples(market_extract(spark, tables), out, seed)
    back = read_latest(spark, out)
    return back.select(*MARKET_COLUMNS, "position", F.col("pct").cast("int"))


def run_benchmark_subsets(extract: DataFrame, out: str, seed: int = DEFAULT_SEED) -> str:
    """Write each nested subset of ``extract`` as its own CSV folder with a header
    (``pct=10`` ... ``pct=70`` under a new version of ``out``); returns the version folder."""
    subsets = _subsets(extract, seed).drop("position")
    return write_version(subsets, out, "csv", CSV_WRITE_OPTIONS, partition_by=["pct"])


def read_benchmark_subsets(spark: SparkSession, out: str) -> DataFrame:
    """The subsets written by :func:`run_benchmark_subsets`, with their pct."""
    return read_latest(spark, out, "csv", CSV_READ_OPTIONS, schema=_SUBSET_SCHEMA)


def benchmark_subsets(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """(pct, n_rows): sizes of the written subsets, counted from the files."""
    out = fresh_folder(spark, "benchmark-subsets")
    run_benchmark_subsets(market_extract(spark, tables), out, seed)
    sizes = read_benchmark_subsets(spark, out).groupBy(F.col("pct").cast("int").alias("pct")).agg(F.count(F.lit(1)).alias("n_rows"))
    every = spark.createDataFrame([(p,) for p in SUBSET_PERCENTS], "pct int")
    return every.join(sizes, "pct", "left").select("pct", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def market_report_by_subset(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The market report of each written subset and of the whole extract (pct 100)."""
    extract = market_extract(spark, tables)
    out = fresh_folder(spark, "benchmark-subsets")
    run_benchmark_subsets(extract, out, seed)
    subsets = read_benchmark_subsets(spark, out).select(*MARKET_COLUMNS, "pct")
    everything = extract.withColumn("pct", F.lit(100))
    # No group of a subset is larger than that of the whole extract.
    report = market.market_report(subsets.unionByName(everything), by=("pct",), large=market.large_groups(extract))
    return report.select(F.col("pct").cast("int"), *[c for c in report.columns if c != "pct"])


def model_report_by_subset(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The model report of each nested subset of the cleaned rows (seeded order of all seven
    columns) and of the whole table (pct 100).

    Statistics are aggregated once per (smallest subset holding the row, make, model) and then
    rolled up to the larger subsets, so rows are not copied once per subset. Only the hashes of the
    rows and the report's columns are shuffled, not the descriptions.
    """
    cleaned = cleaned_listings(spark, tables)
    first, second = sampling.row_hashes(cleaned.columns, seed)
    slim = cleaned.select(first.alias("_r1"), second.alias("_r2"), *MODEL_COLUMNS)
    shuffled = hash_positions(slim, F.col("_r1"), F.col("_r2"), total_name="_n")
    tiered = shuffled.withColumn("_tier", sampling.subset_of(F.col("position"), F.col("_n"), ALL_PERCENTS))
    partials = models.model_partials(tiered.select("_tier", *MODEL_COLUMNS), by=("_tier",))
    ordered = sorted(ALL_PERCENTS)
    start = F.lit(None).cast("int")
    for i, pct in reversed(list(enumerate(ordered, start=1))):
        start = F.when(F.col("_tier") == pct, F.lit(i)).otherwise(start)
    holding = F.slice(F.array(*[F.lit(p) for p in ordered]), start, F.lit(len(ordered) + 1) - start)
    expanded = partials.withColumn("pct", F.explode(holding)).drop("_tier")
    merged = models.merge_model_partials(expanded, by=("pct",))
    return models.finish_model_report(merged, by=("pct",)).withColumn("pct", F.col("pct").cast("int"))


def sample_listings(spark: SparkSession, tables: str, fraction: float = 0.1,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Cleaned listings, each kept independently with probability ``fraction``.

    Identical rows are numbered and drawn one by one, so the sample depends on the rows, the seed
    and the fraction only, not on how the table is stored or partitioned."""
    cleaned = cleaned_listings(spark, tables).select(*WORK_COLUMNS)
    counted = cleaned.groupBy(*WORK_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n"))).drop("_n")
    return sampling.bernoulli_sample(copies, fraction, seed).select(*WORK_COLUMNS)
