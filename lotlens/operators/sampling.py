"""Repeatable random orders and samples.

Randomness comes from hashing each row's content with the seed, never from ``rand()``, whose
stream depends on how rows fall into partitions. The seeded order is content-based, so the
same seed and rows give the same positions whatever the partitioning or file layout; identical
rows are interchangeable, so which copy takes which of their positions does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lotlens.operators.ordering import hash_positions
from lotlens.schema import DEFAULT_SEED, SUBSET_PERCENTS


def row_hashes(columns: list[str], seed: int) -> tuple[Column, Column]:
    """Two independent hashes of the row content salted with the seed (96 bits together)."""
    cols = [F.col(c) for c in columns]
    return F.xxhash64(F.lit(seed), *cols), F.hash(F.lit(seed), *cols)


def uniform(seed: int, *parts: Column) -> Column:
    """A value in [0, 1) derived from hashing ``parts`` with the seed."""
    h = F.xxhash64(F.lit(seed), F.lit("uniform"), *parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def seeded_shuffle(df: DataFrame, seed: int = DEFAULT_SEED, total_name: str | None = None) -> DataFrame:
    """Every row once, plus ``position``: a random-like permutation of 1..n fixed by the seed
    and the rows (ranked by two content hashes, then content), independent of partitioning."""
    h1, h2 = row_hashes(df.columns, seed)
    return hash_positions(df, h1, h2, total_name=total_name)


def subset_of(position: Column, n: Column, percents=SUBSET_PERCENTS) -> Column:
    """The smallest percent whose prefix floor(n * pct / 100) holds ``position``; null if none."""
    tier = F.lit(None).cast("int")
    for pct in sorted(percents, reverse=True):
        tier = F.when(position <= F.floor(n * F.lit(pct) / F.lit(100)), F.lit(pct)).otherwise(tier)
    return tier


def subsets_holding(position: Column, n: Column, percents=SUBSET_PERCENTS) -> Column:
    """The ascending percents whose prefix subset holds ``position``: every percent from the
    smallest one holding it upwards (an empty array if none does)."""
    ordered = sorted(percents)
    first = F.lit(None).cast("int")
    for i, pct in reversed(list(enumerate(ordered, start=1))):
        first = F.when(position <= F.floor(n * F.lit(pct) / F.lit(100)), F.lit(i)).otherwise(first)
    pcts = F.array(*[F.lit(p) for p in ordered])
    start = F.coalesce(first, F.lit(len(ordered) + 1))
    return F.slice(pcts, F.least(start, F.lit(len(ordered))), F.lit(len(ordered) + 1) - start)


def nested_samples(positioned: DataFrame, n: Column, percents=SUBSET_PERCENTS) -> DataFrame:
    """Rows of every nested prefix subset, tagged ``pct``: a row appears once per subset that
    holds it (position <= floor(n * pct / 100))."""
    return positioned.withColumn("pct", F.explode(subsets_holding(positioned["position"], n, percents)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED,
                     identity: list[Column] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw hashes the row content and ``identity`` (columns telling identical rows apart,
    such as a file path and a row index), so it does not depend on partitioning.
    """
    parts = [F.col(c) for c in df.columns] + list(identity or [])
    return df.where(uniform(seed, *parts) < F.lit(fraction))
