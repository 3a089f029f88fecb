"""Data-quality profile of the cleaning step.

Every count is one global aggregation (partial counts per task, one tiny final merge); results
are long tables with one row per figure, zero counts included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lotlens.operators.cleaning import RULES, complete, missing, rejection_step
from lotlens.operators.ordering import histogram_quantiles
from lotlens.schema import WORK_COLUMNS

IQR_K = 1.5


def null_counts(df: DataFrame, columns=WORK_COLUMNS) -> DataFrame:
    """(column_name, n_null): nulls per column; a NaN price counts as null."""
    wide = df.agg(*[F.count_if(missing(c)).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "n_null")


def incomplete_rows(df: DataFrame, columns=WORK_COLUMNS) -> DataFrame:
    """(n_total, n_incomplete, share): rows with at least one missing column."""
    return (df.agg(F.count(F.lit(1)).alias("n_total"),
                   F.count_if(~complete(columns)).alias("n_incomplete"))
            .withColumn("share", F.try_divide(F.col("n_incomplete"), F.col("n_total")).cast("double")))


def _step_counts(df: DataFrame) -> DataFrame:
    """One row: the total and the number of rows leaving at each step (s1..s5)."""
    step = rejection_step()
    return df.agg(F.count(F.lit(1)).alias("n"),
                  *[F.count_if(step == s).alias(f"s{s}") for s, _ in RULES])


def cleaning_funnel(df: DataFrame) -> DataFrame:
    """(step, rule, n_rows, share): rows rejected by each rule at their first failure, then the
    rows kept; shares divide by the input row count."""
    counts = _step_counts(df)
    stack = ", ".join(f"{s}, '{r}', s{s}" for s, r in RULES)
    return counts.selectExpr(f"stack({len(RULES)}, {stack}) as (step, rule, n_rows)", "n").select(
        F.col("step").cast("int"), "rule", F.col("n_rows").cast("bigint"),
        F.try_divide(F.col("n_rows"), F.col("n")).cast("double").alias("share"))


def fences_from_quartiles(q: DataFrame, k: float = IQR_K) -> DataFrame:
    """Add iqr and the fences k interquartile ranges beyond q1 and q3."""
    return (q.withColumn("iqr", F.col("q3") - F.col("q1"))
            .withColumn("lower_fence", F.col("q1") - F.lit(k) * F.col("iqr"))
            .withColumn("upper_fence", F.col("q3") + F.lit(k) * F.col("iqr"))
            .select("q1", "q3", "iqr", "lower_fence", "upper_fence"))


def price_histogram(cleaned: DataFrame, column: str = "price") -> DataFrame:
    """(price, n): each distinct value of ``column`` with its number of rows (partial
    aggregation, so a value held by a third of the rows costs one row per task)."""
    v = F.col(column)
    hist = cleaned.where(v.isNotNull() & ~F.isnan(v)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # The fences and the outlier count both read it; writing it once keeps the listings from
    # being scanned again for each (the histogram is far smaller than the rows).
    return hist.checkpoint(eager=True)


def fences_from_histogram(hist: DataFrame, column: str = "price", weight: str = "n",
                          k: float = IQR_K) -> DataFrame:
    """Exact, linearly interpolated quartiles and fences from a (value, count) histogram."""
    q = histogram_quantiles(hist, column, weight, [0.25, 0.75])
    return fences_from_quartiles(q.select(F.col("q0").alias("q1"), F.col("q1").alias("q3")), k)


def outliers_from_histogram(hist: DataFrame, fences: DataFrame, column: str = "price",
                            weight: str = "n") -> DataFrame:
    """(n_rows, n_outliers, share) from a histogram and one row of fences (broadcast)."""
    joined = hist.crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence")))
    return (joined.agg(F.sum(weight).alias("n_rows"),
                       F.coalesce(F.sum(F.when(_outside(fences, column), F.col(weight))), F.lit(0)).alias("n_outliers"))
            .select(F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.col("n_outliers").cast("bigint").alias("n_outliers"))
            .withColumn("share", F.try_divide(F.col("n_outliers"), F.col("n_rows")).cast("double")))


def iqr_fences(cleaned: DataFrame, column: str = "price", k: float = IQR_K) -> DataFrame:
    """Exact, linearly interpolated quartiles of ``column`` and the outlier fences (one row)."""
    return fences_from_histogram(price_histogram(cleaned, column), column, "n", k)


def exact_outlier_summary(cleaned: DataFrame, column: str = "price", k: float = IQR_K) -> DataFrame:
    """(n_rows, n_outliers, share) against the exact fences, from one scan of the rows."""
    hist = price_histogram(cleaned, column)
    return outliers_from_histogram(hist, fences_from_histogram(hist, column, "n", k), column)


def approx_iqr_fences(cleaned: DataFrame, column: str = "price", k: float = IQR_K,
                      accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: each is a value of the input whose rank is
    within n/accuracy of the exact rank (no interpolation). One pass, no shuffle of values."""
    q = cleaned.agg(F.percentile_approx(column, [0.25, 0.75], accuracy).alias("qs"))
    return fences_from_quartiles(q.select(F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3")), k)


def _outside(fences: DataFrame, column: str):
    return (F.col(column) < F.col("lower_fence")) | (F.col(column) > F.col("upper_fence"))


def outlier_summary(cleaned: DataFrame, fences: DataFrame, column: str = "price",
                    with_fences: bool = False) -> DataFrame:
    """(n_rows, n_outliers, share): values strictly outside the fences; nothing is removed.

    ``with_fences`` adds lower_fence and upper_fence, the very ones the rows were counted against:
    a sketch merged a second time may yield others. They are null for an empty table."""
    joined = cleaned.select(column).crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence")))
    used = [F.first(c).alias(c) for c in ("lower_fence", "upper_fence")] if with_fences else []
    counts = joined.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(_outside(fences, column)).alias("n_outliers"), *used)
    return counts.select("n_rows", "n_outliers",
                         F.try_divide(F.col("n_outliers"), F.col("n_rows")).cast("double").alias("share"),
                         *(["lower_fence", "upper_fence"] if with_fences else []))


def price_outliers(cleaned: DataFrame, fences: DataFrame, column: str = "price") -> DataFrame:
    """The cleaned rows whose ``column`` lies strictly outside the fences, unchanged."""
    cols = cleaned.columns
    joined = cleaned.crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence")))
    return joined.where(_outside(fences, column)).select(*cols)


def _profile_conditions() -> dict[str, Column]:
    """What each count of the quality profile counts."""
    step = rejection_step()
    names = {1: "rejected_incomplete", 2: "rejected_blank_name", 3: "rejected_price",
             4: "rejected_year", 5: "kept"}
    counts = {"rows": F.lit(True)}
    counts.update({f"null_{c}": missing(c) for c in WORK_COLUMNS})
    counts["incomplete"] = ~complete()
    counts.update({n: step == s for s, n in names.items()})
    return counts


def profile_counts(raw: DataFrame, column: str = "price") -> DataFrame:
    """The counts of the quality profile per kept price (null for rejected rows). They add up, so
    they can also be kept by a stream."""
    return raw.groupBy(F.when(rejection_step() == 5, F.col(column)).alias("kept_price")).agg(
        *[F.count_if(cond).alias(name) for name, cond in _profile_conditions().items()])


def quality_profile(raw: DataFrame, column: str = "price", k: float = IQR_K) -> DataFrame:
    """(metric, n, share): every figure of the cleaning step in one long table, from one scan.

    Metrics: rows, null_<column> for the seven columns, incomplete, rejected_incomplete,
    rejected_blank_name, rejected_price, rejected_year, kept and price_outliers. Shares divide by
    the input rows, except price_outliers, which divides by the kept rows.

    One aggregation grouped by the kept price (null for rejected rows) yields everything: its
    rows add up to the counts, and its non-null rows are the price histogram of the cleaned
    table, from which the fences and the outliers follow. That aggregate is checkpointed, so the
    listings are scanned exactly once.
    """
    # Read by the totals, the fences and the outlier count: written once, so the listings are
    # scanned once.
    return profile_from_counts(profile_counts(raw, column).checkpoint(eager=True), column, k)


def profile_from_counts(per_price: DataFrame, column: str = "price", k: float = IQR_K) -> DataFrame:
    """The quality profile from the stored counts of :func:`profile_counts`."""
    counts = [c for c in per_price.columns if c != "kept_price"]
    wide = per_price.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])
    hist = per_price.where(F.col("kept_price").isNotNull()).select(F.col("kept_price").alias(column),
                                                                     F.col("kept").alias("n"))
    outliers = outliers_from_histogram(hist, fences_from_histogram(hist, column, "n", k), column)
    metrics = list(counts) + ["price_outliers"]
    both = wide.crossJoin(outliers.select(F.col("n_outliers").alias("price_outliers")))
    long = both.unpivot([F.col("rows").alias("_rows"), F.col("kept").alias("_kept")], metrics, "metric", "n")
    share = (F.when(F.col("metric") == "price_outliers", F.try_divide(F.col("n"), F.col("_kept")))
             .otherwise(F.try_divide(F.col("n"), F.col("_rows"))))
    ordinal = F.create_map(*[x for i, m in enumerate(metrics) for x in (F.lit(m), F.lit(i))])
    return (long.select("metric", F.col("n").cast("bigint").alias("n"), share.cast("double").alias("share"),
                        ordinal[F.col("metric")].alias("_o"))
            .orderBy("_o").drop("_o"))
