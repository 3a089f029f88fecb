"""Exact, partition-independent means rounded half away from zero.

A sum of doubles depends on the order in which partitions are merged, so the mean is built
from an exact sum and a count. Each finite value enters the sum as three longs: its integer part,
its fraction in micro-units (6 decimal places) and, if it has further digits, what is left in
pico-units (12 places). ``v - floor(v)`` is exact in binary floating point; what is left counts as
digits only if it exceeds the distance between neighbouring doubles, so 27995.99 is summed as
exactly that. Values of 2^33 and more are summed as decimals of 6 places, which is all that doubles of
that size hold, and only those of 10^21 and more as doubles. Long sums stay in generated code and need no decimal object per row. The rounded mean then
follows with integer arithmetic:
``round(s / n, k) = sign(s) * floor((2 * |s| * 10^k + n) / (2 * n)) / 10^k``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICRO = 10 ** 6
PICO = 10 ** 12
# Values below this magnitude split exactly into integer part and micro-units.
SPLIT_LIMIT = float(2 ** 33)
# Values below this magnitude are summed as decimals; up to 10^10 of them fit.
DECIMAL_LIMIT = 1e21
PART_SUFFIXES = ("int", "micro", "pico", "big", "huge", "n")


def _part_aggregates(c: Column) -> list[Column]:
    size = F.abs(c)
    small = size < F.lit(SPLIT_LIMIT)
    whole = F.floor(c)
    fraction = (c - whole) * F.lit(float(MICRO))
    # rint is a single instruction, while round builds a decimal object for every row.
    micro = F.rint(fraction)
    left = fraction - micro
    # Twice the gap between doubles near c, in micro-units: less than that is no digit of c.
    noise = (size + F.lit(1.0)) * F.lit(2.0 ** -51 * MICRO)
    pico = F.rint(F.when(F.abs(left) > noise, left).otherwise(F.lit(0.0)) * F.lit(float(MICRO))).cast("long")
    return [
        F.sum(F.when(small, whole.cast("long"))),
        F.sum(F.when(small, micro.cast("long"))),
        F.sum(F.when(small, pico)),
        F.sum(F.when(~small & (size < F.lit(DECIMAL_LIMIT)), c).cast("decimal(28,6)")),
        # NaN compares as greater than every number, so this sum holds it, as it does infinities.
        F.sum(F.when(size >= F.lit(DECIMAL_LIMIT), c.cast("double"))),
        F.count_if(size < F.lit(float("inf"))),
    ]


def rounded_ratio(total: Column, n: Column, scale: int = 2) -> Column:
    """``total / n`` of two whole numbers, rounded to ``scale`` places, halves away from zero."""
    factor = 10 ** scale
    total, n = total.cast("decimal(38,0)"), n.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(total) * F.lit(2 * factor) + n, n * F.lit(2))
    return F.when(total < 0, -q).otherwise(q).cast("double") / F.lit(float(factor))


def _finish(int_sum: Column, micro_sum: Column, pico_sum: Column, big_sum: Column, huge_sum: Column, n: Column,
            scale: int) -> Column:
    # The exact sum in pico-units, as an integral decimal.
    whole, micro, pico = (F.coalesce(s, F.lit(0)).cast("decimal(20,0)") for s in (int_sum, micro_sum, pico_sum))
    total = (whole * F.lit(PICO) + micro * F.lit(MICRO) + pico).cast("decimal(38,0)")
    exact = rounded_ratio(total, n.cast("decimal(20,0)") * F.lit(PICO), scale)
    # A sum below 10^22 and a mean below 10^15 leave room for the exact ratio.
    fits = (F.abs(big_sum.cast("double")) < F.lit(1e22)) & (F.abs(big_sum.cast("double")) < n * F.lit(1e15))
    big = F.when(fits, big_sum).cast("decimal(29,6)")
    big_total = ((big * F.lit(MICRO)).cast("decimal(38,0)") * F.lit(MICRO)).cast("decimal(38,0)") + total
    exact_big = rounded_ratio(big_total, n.cast("decimal(20,0)") * F.lit(PICO), scale)
    rest = F.coalesce(big_sum.cast("double"), F.lit(0.0)) + total.cast("double") / F.lit(float(PICO))
    with_big = F.round((F.coalesce(huge_sum, F.lit(0.0)) + rest) / n, scale)
    return (F.when(F.isnan(huge_sum) | (F.abs(huge_sum) == F.lit(float("inf"))), huge_sum)
            .when(huge_sum.isNull() & fits, exact_big)
            .when(huge_sum.isNotNull() | big_sum.isNotNull(), with_big)
            .when(n > 0, exact)
            .otherwise(F.lit(None).cast("double")))


def exact_mean_parts(column: str, prefix: str) -> list[Column]:
    """Aggregate columns from which :func:`finish_mean` builds the mean; all of them are sums
    or counts, so partials from several batches merge by adding them."""
    return [agg.alias(f"{prefix}_{s}") for agg, s in zip(_part_aggregates(F.col(column)), PART_SUFFIXES)]


def merge_mean_parts(prefix: str) -> list[Column]:
    """Aggregates that merge partials made by :func:`exact_mean_parts`."""
    return [F.sum(f"{prefix}_{s}").alias(f"{prefix}_{s}") for s in PART_SUFFIXES]


def finish_mean(prefix: str, scale: int = 2) -> Column:
    """The rounded mean from the columns made by :func:`exact_mean_parts` (after merging)."""
    cols = [F.col(f"{prefix}_{s}") for s in PART_SUFFIXES]
    return _finish(*cols, scale=scale)


def rounded_mean(column: str, scale: int = 2) -> Column:
    """Aggregate expression: the mean of a numeric column, rounded to ``scale`` places.

    Rounds halves away from zero, ignores nulls, and is null when no value is left. Values are
    taken to 12 decimal places and summed exactly, so the result does not depend on
    partitioning. A NaN or infinite value makes the mean NaN or infinite, as IEEE arithmetic
    would.
    """
    return _finish(*_part_aggregates(F.col(column)), scale=scale)
