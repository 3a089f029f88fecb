"""Model report: statistics per make and model.

The report is built from mergeable partials -- count, extremes, exact decimal price sum and the
set of years -- so the same code serves one table, a union of deliveries, a stored report
updated with a new delivery, nested subsets and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lotlens.functions.numeric import exact_mean_parts, finish_mean, merge_mean_parts
from lotlens.schema import MODEL_COLUMNS, MODEL_KEYS

REPORT_COLUMNS = ("make_name", "model_name", "num_cars", "min_price", "max_price", "avg_price", "years")


def model_input(cleaned: DataFrame) -> DataFrame:
    """The four columns the model report reads."""
    return cleaned.select(*MODEL_COLUMNS)


def model_partials(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (by..., make, model): num_cars (all rows), min/max price, exact price-sum parts and
    the sorted distinct years. Null prices and years are ignored by all but num_cars.

    Rows are first aggregated per model year -- sums and counts only, so the hash aggregation
    runs in generated code with partial aggregation before the shuffle -- and the few year rows
    of each model are then combined, which also yields the year list without a set per group.
    """
    per_year = df.groupBy(*by, *MODEL_KEYS, "year").agg(
        F.count(F.lit(1)).alias("num_cars"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *exact_mean_parts("price", "price"))
    return per_year.groupBy(*by, *MODEL_KEYS).agg(
        F.sum("num_cars").alias("num_cars"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        *merge_mean_parts("price"),
        F.array_sort(F.collect_list("year")).alias("years"))


def merge_model_partials(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Combine partials of the same (by..., make, model): counts and sums add, extremes combine,
    year sets unite."""
    return partials.groupBy(*by, *MODEL_KEYS).agg(
        F.sum("num_cars").alias("num_cars"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        *merge_mean_parts("price"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("years")))).alias("years"))


def finish_model_report(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Report rows from partials: the mean is rounded to 2 places, halves away from zero."""
    return partials.select(*by, *MODEL_KEYS, F.col("num_cars").cast("bigint"), "min_price",
                           "max_price", finish_mean("price").alias("avg_price"),
                           F.col("years").cast("array<int>"))


def model_report(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per make and model: count, min, max and mean price, and the distinct years ascending."""
    return finish_model_report(model_partials(df, by), by)


def model_price_stats(df: DataFrame) -> DataFrame:
    """The model report without years."""
    return model_report(df).drop("years")


def model_years(df: DataFrame) -> DataFrame:
    """Per make and model: the distinct years, ascending."""
    per_year = df.select(*MODEL_KEYS, "year").distinct()
    return per_year.groupBy(*MODEL_KEYS).agg(F.array_sort(F.collect_list("year")).cast("array<int>").alias("years"))


def make_catalog(report: DataFrame) -> DataFrame:
    """One row per make with the list of its models' statistics, ordered by model name."""
    model = F.struct(*[F.col(c) for c in REPORT_COLUMNS[1:]])
    return report.groupBy("make_name").agg(F.array_sort(F.collect_list(model)).alias("models"))


def sort_report(report: DataFrame, keys=MODEL_KEYS) -> DataFrame:
    """The report in ascending key order (strings compare by code point)."""
    return report.orderBy(*keys)


def preview(report: DataFrame, keys=MODEL_KEYS, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the report in key order (a top-n, not a full sort)."""
    return report.orderBy(*keys).limit(n)
