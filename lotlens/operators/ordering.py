"""Global order statistics without a single-partition window.

A window ordered over a whole table sends every row to one task. These operators cut the order
into buckets instead. A bucket is a pure function of the row -- the top bits of a content hash,
or an order-preserving, log-scaled bucket of a number -- so every branch of a plan computes the
same buckets, whatever the partitioning, retries or exchange reuse. Per-bucket totals form a
table bounded by the number of buckets (safe to broadcast); their running sum turns ranks
inside a bucket into global ranks.

Repeated values are first collapsed into (value, count) pairs by partial aggregation, so a value
held by a third of all rows costs one row per task, never one overloaded task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

# Rows of one content value are expanded into positions in chunks of at most this many.
EXPAND_CHUNK = 1 << 16


def bucket_bits(df: DataFrame) -> int:
    """Enough hash buckets for several per shuffle partition, at least 64."""
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return max(6, math.ceil(math.log2(parts * 8)))


def _bucket_offsets(sizes: DataFrame, size_col: str) -> DataFrame:
    """Exclusive running total of ``size_col`` over ``_b`` and the grand total ``_total``; one
    row per bucket (bounded by the number of buckets)."""
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return sizes.select("_b", F.col(size_col).alias("_size"),
                        F.coalesce(F.sum(size_col).over(before), F.lit(0)).alias("_off"),
                        F.sum(size_col).over(everything).alias("_total"))


def hash_positions(df: DataFrame, h1: Column, h2: Column, name: str = "position",
                   total_name: str | None = None, bits: int | None = None,
                   chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Every row of ``df`` once, plus ``name`` = 1..n in the order (h1 bucket, h1, h2, content).

    ``h1``/``h2`` are hashes of the row content, so the order depends only on the rows:
    identical rows take consecutive positions and, being interchangeable, it does not matter
    which copy takes which. ``total_name`` also adds n as a column.
    """
    bits = bits or bucket_bits(df)
    cols = df.columns
    counted = (df.select(h1.alias("_h1"), h2.alias("_h2"), *cols)
               .groupBy("_h1", "_h2", *cols).agg(F.count(F.lit(1)).alias("_k"))
               .withColumn("_b", F.shiftrightunsigned("_h1", 64 - bits)))
    offsets = _bucket_offsets(counted.groupBy("_b").agg(F.sum("_k").alias("_size")), "_size")
    running = Window.partitionBy("_b").orderBy("_h1", "_h2", *cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (counted.repartition("_b")
              .withColumn("_run", F.sum("_k").over(running))
              .join(F.broadcast(offsets), "_b")
              .withColumn("_start", F.col("_off") + F.col("_run") - F.col("_k") + F.lit(1)))
    single = ranked.where(F.col("_k") == 1).select(*cols, F.col("_start").alias(name), "_total")
    # A value repeated k > 1 times becomes chunks of at most ``chunk`` positions; the chunks are
    # spread over tasks before they are expanded, so a hot value does not load one task.
    many = ranked.where(F.col("_k") > 1)
    n_chunks = F.floor((F.col("_k") - 1) / F.lit(chunk))
    chunks = (many.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)))
              .repartition("_h1", "_h2", "_c"))
    first = F.col("_start") + F.col("_c") * F.lit(chunk)
    last = F.least(first + F.lit(chunk - 1), F.col("_start") + F.col("_k") - F.lit(1))
    expanded = chunks.select(*cols, F.explode(F.sequence(first, last)).alias(name), "_total")
    out = single.unionByName(expanded)
    return out.withColumnRenamed("_total", total_name) if total_name else out.drop("_total")


def value_bucket(value: Column, mantissa_bits: int = 6) -> Column:
    """An order-preserving bucket of a double: (sign, binary exponent, leading mantissa bits).

    Non-decreasing in the value, about 2^mantissa_bits buckets per doubling; zero has its own
    bucket, and so have the infinities. Used to cut a sorted histogram into ranges without sampling.
    """
    endless = F.lit(4096 << mantissa_bits)
    mag = F.abs(value)
    exp = F.floor(F.log2(mag))
    frac = F.floor((mag / F.pow(F.lit(2.0), exp) - F.lit(1.0)) * F.lit(float(1 << mantissa_bits)))
    key = (exp + F.lit(1100)) * F.lit(1 << mantissa_bits) + frac + F.lit(1)
    return (F.when(value == 0, F.lit(0))
            .when(value == float("inf"), endless)
            .when(value == float("-inf"), -endless)
            .when(value > 0, key)
            .otherwise(-key)).cast("bigint")


def exact_quantiles(df: DataFrame, column: str, probs: list[float], mantissa_bits: int = 6) -> DataFrame:
    """Exact quantiles with linear interpolation: one row, columns ``q0, q1, ...``.

    With the n non-null values sorted as x0..x(n-1), the quantile at p is
    ``x(i) + (x(i+1) - x(i)) * f`` where i and f are the whole and fractional parts of (n-1)*p.
    """
    v = F.col(column)
    hist = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(column).agg(F.count(F.lit(1)).alias("_w"))
    # Several steps read the histogram; writing it once keeps the input from being scanned again.
    return histogram_quantiles(hist.checkpoint(eager=True), column, "_w", probs, mantissa_bits)


def histogram_quantiles(hist: DataFrame, column: str, weight: str, probs: list[float],
                        mantissa_bits: int = 6) -> DataFrame:
    """Exact quantiles (as :func:`exact_quantiles`) from a histogram of distinct values and their
    counts. Repeated values cost nothing here; per-bucket counts locate the buckets holding the
    wanted ranks, and only those few buckets are ranked value by value. The histogram is read
    several times, so it should be materialised (checkpointed) rather than a deep lineage."""
    spark = hist.sparkSession
    hist = hist.select(column, F.col(weight).alias("_w")).withColumn("_b", value_bucket(F.col(column), mantissa_bits))
    offsets = _bucket_offsets(hist.groupBy("_b").agg(F.sum("_w").alias("_size")), "_size")
    wanted = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "_qi int, _p double")
    targets = (wanted.crossJoin(offsets.agg(F.max("_total").alias("_n")))
               .withColumn("_pos", (F.col("_n") - 1) * F.col("_p"))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
               .withColumn("_f", F.col("_pos") - F.col("_lo")))
    ranks = targets.select("_qi", "_lo", "_hi", "_f", F.explode(F.array("_lo", "_hi")).alias("_r"))
    in_bucket = (F.col("_off") <= F.col("_r")) & (F.col("_r") < F.col("_off") + F.col("_size"))
    # Which bucket holds each wanted rank; a few rows, so broadcast.
    where = ranks.join(F.broadcast(offsets), in_bucket).select("_qi", "_lo", "_hi", "_f", "_r", "_b", "_off")
    running = Window.partitionBy("_b").orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = hist.join(F.broadcast(where.select("_b").distinct()), "_b")
    ranked = needed.withColumn("_before", F.sum("_w").over(running) - F.col("_w"))
    hits = (ranked.join(F.broadcast(where), "_b")
            .where((F.col("_off") + F.col("_before") <= F.col("_r"))
                   & (F.col("_r") < F.col("_off") + F.col("_before") + F.col("_w"))))
    per_q = (hits.groupBy("_qi", "_f")
             .agg(F.max(F.when(F.col("_r") == F.col("_lo"), F.col(column))).alias("_xlo"),
                  F.max(F.when(F.col("_r") == F.col("_hi"), F.col(column))).alias("_xhi"))
             .withColumn("_q", F.when((F.col("_f") == 0) | (F.col("_xlo") == F.col("_xhi")), F.col("_xlo"))
                         .otherwise(F.col("_xlo") + (F.col("_xhi") - F.col("_xlo")) * F.col("_f"))))
    return per_q.agg(*[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(f"q{i}")
                       for i in range(len(probs))])
