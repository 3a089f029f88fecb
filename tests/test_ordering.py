"""Global order statistics: exact quantiles and content-based positions against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotlens.operators.ordering import exact_quantiles, hash_positions
from lotlens.operators.sampling import nested_samples, row_hashes, seeded_shuffle


def brute_quantile(values, p):
    xs = sorted(values)
    pos = (len(xs) - 1) * p
    i = int(pos)
    j = min(i + 1, len(xs) - 1)
    return xs[i] + (xs[j] - xs[i]) * (pos - i)


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([0.0, -3.5, 1.0, 2.5, 2.5, 2.5, 1e7]) if rnd.random() < 0.3
              else round(rnd.lognormvariate(10, 1), 2) for _ in range(3000)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs).first()
    clean = [v for v in values if v is not None and v == v]
    for i, p in enumerate(probs):
        assert abs(got[f"q{i}"] - brute_quantile(clean, p)) < 1e-6


def test_quantiles_of_one_value(spark):
    df = spark.createDataFrame([(5.0,)] * 10, "x double")
    row = exact_quantiles(df, "x", [0.25, 0.75]).first()
    assert (row["q0"], row["q1"]) == (5.0, 5.0)


def test_hash_positions_with_a_hot_row(spark):
    # A third of the rows are one repeated row; chunking must still give positions 1..n.
    rows = [("hot", 1)] * 700 + [(f"r{i}", i) for i in range(1400)]
    df = spark.createDataFrame(rows, "a string, b int")
    h1, h2 = row_hashes(df.columns, 42)
    out = hash_positions(df, h1, h2, chunk=64, total_name="n").collect()
    assert sorted(r["position"] for r in out) == list(range(1, 2101))
    assert {r["n"] for r in out} == {2100}
    hot = sorted(r["position"] for r in out if r["a"] == "hot")
    assert hot == list(range(hot[0], hot[0] + 700))


def test_seeded_shuffle_ignores_partitioning_and_seed_matters(spark):
    rows = [(f"c{i % 17}", i % 5, "text", float(i % 11), 2000 + i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "city string, d int, t string, p double, y int")
    a = sorted(map(tuple, seeded_shuffle(df.repartition(1)).collect()))
    b = sorted(map(tuple, seeded_shuffle(df.repartition(9)).collect()))
    c = sorted(map(tuple, seeded_shuffle(df, seed=7).collect()))
    assert a == b and a != c
    assert sorted(r[-1] for r in a) == list(range(1, 501))


def test_nested_samples_sizes_and_nesting(spark):
    df = spark.range(0, 90).select(F.col("id").cast("string").alias("v"))
    shuffled = seeded_shuffle(df, total_name="n")
    subsets = nested_samples(shuffled, F.col("n")).collect()
    by_pct = {}
    for r in subsets:
        by_pct.setdefault(r["pct"], set()).add(r["v"])
    assert {p: len(s) for p, s in by_pct.items()} == {10: 9, 30: 27, 50: 45, 70: 63}
    assert by_pct[10] <= by_pct[30] <= by_pct[50] <= by_pct[70]


def test_subsets_holding_edges(spark):
    from lotlens.operators.sampling import subsets_holding
    df = spark.range(1, 8).select(F.col("id").alias("p"))
    got = {r["p"]: r["s"] for r in df.select("p", subsets_holding(F.col("p"), F.lit(7)).alias("s")).collect()}
    # 10 % of 7 rows holds none, 30 % holds 2, 50 % holds 3 and 70 % holds 4 rows.
    assert got == {1: [30, 50, 70], 2: [30, 50, 70], 3: [50, 70], 4: [70], 5: [], 6: [], 7: []}


def test_quantiles_with_endless_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (float("inf"),), (float("inf"),)], "x double")
    row = exact_quantiles(df, "x", [0.25, 0.5, 0.75, 1.0]).first()
    assert tuple(row) == (2.0, 3.0, float("inf"), float("inf"))
