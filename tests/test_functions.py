"""Column functions: bands, tokenizers, exact means, number parsing and text formats."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from lotlens.functions import (ascii_words, content_words, parse_double, parse_finite_double, parse_int,
                               plain_double, price_band, rounded_mean)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_price_band_edges(spark):
    prices = [19999.99, 20000.0, 20000.01, 50000.0, 50000.01, None, float("nan"), 0.0, -5.0]
    df = one_col(spark, prices, "double")
    rows = df.select(price_band("x").alias("m"), price_band("x", edges="up").alias("u"),
                     price_band("x", edges="down").alias("d")).collect()
    got = [tuple(r) for r in rows]
    assert got == [
        ("basso", "basso", "basso"), ("medio", "medio", "basso"), ("medio", "medio", "medio"),
        ("medio", "alto", "medio"), ("alto", "alto", "alto"), (None, None, None), (None, None, None),
        ("basso", "basso", "basso"), ("basso", "basso", "basso")]


SAMPLE = "The BEST café, 4x4 don't a car. Nice\tcar très"


def test_tokenizers_on_sample(spark):
    df = one_col(spark, [SAMPLE, None, "", "   ", "123 !!!"], "string")
    rows = df.select(ascii_words("x").alias("a"), content_words("x").alias("w"),
                     content_words("x", split="space").alias("s")).collect()
    assert rows[0]["a"] == ["the", "best", "don", "t", "a", "car", "nice", "car"]
    assert rows[0]["w"] == ["best", "nice", "car", "très"]
    assert rows[0]["s"] == ["best", "très"]
    assert rows[1]["w"] is None
    assert [r["w"] for r in rows[2:]] == [[], [], []]


def test_whitespace_split_matches_python(spark):
    # Made-up text joining words with every white space character Python's str.split() knows,
    # plus a zero-width space (not white space) inside the last token.
    seps = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    assert len(seps) == 29
    text = "alpha " + "".join(f"w{chr(97 + i % 26)}x{sep}" for i, sep in enumerate(seps)) + "gamma\u200bdelta"
    df = one_col(spark, [text], "string")
    got = df.select(content_words("x", stopwords=()).alias("w")).first()["w"]
    expected = [t for t in text.lower().split() if len(t) > 1 and t.isalpha()]
    assert got == expected and len(got) == 30


def test_rounded_mean_is_exact_and_half_away(spark):
    df = spark.createDataFrame([("a", 10.62), ("a", 10.63), ("b", -10.62), ("b", -10.63), ("c", 1.005),
                                ("d", None), ("e", 2.675), ("f", float("nan")), ("f", 1.0)], "k string, x double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(rounded_mean("x").alias("m")).collect()}
    assert got["a"] == 10.63 and got["b"] == -10.63 and got["c"] == 1.01 and got["e"] == 2.68
    assert got["d"] is None and math.isnan(got["f"])


def test_rounded_mean_ignores_partitioning(spark):
    values = [(i % 7, (i * 37 % 1000) / 100.0) for i in range(2000)]
    df = spark.createDataFrame(values, "k int, x double")
    a = sorted(df.repartition(1).groupBy("k").agg(rounded_mean("x").alias("m")).collect())
    b = sorted(df.repartition(13).groupBy("k").agg(rounded_mean("x").alias("m")).collect())
    assert a == b


@pytest.mark.parametrize("text,expected", [
    ("2019", 2019), (" -5 ", -5), ("+7", 7), ("2019.0", None), ("x", None), ("", None), ("12a", None),
    ("2019\r", 2019)])
def test_parse_int(spark, text, expected):
    assert one_col(spark, [text], "string").select(parse_int("x").alias("v")).first()["v"] == expected


@pytest.mark.parametrize("text,finite,anyvalue", [
    ("100", 100.0, 100.0), (" 1e3 ", 1000.0, 1000.0), (".5", 0.5, 0.5), ("nan", None, "nan"),
    ("inf", None, math.inf), ("N/A", None, None), ("12,5", None, None), ("", None, None)])
def test_parse_double(spark, text, finite, anyvalue):
    row = one_col(spark, [text], "string").select(parse_finite_double("x").alias("f"),
                                                   parse_double("x").alias("a")).first()
    assert row["f"] == finite
    if anyvalue == "nan":
        assert math.isnan(row["a"])
    else:
        assert row["a"] == anyvalue


def test_plain_double(spark):
    df = one_col(spark, [10000.0, 20000.5, 12500000.0, 20.33, 35.0, 0.1, -3.25], "double")
    assert [r[0] for r in df.select(plain_double("x")).collect()] == [
        "10000.0", "20000.5", "12500000.0", "20.33", "35.0", "0.1", "-3.25"]
    assert [r[0] for r in df.select(plain_double("x")).collect()] == [
        repr(v) for v in [10000.0, 20000.5, 12500000.0, 20.33, 35.0, 0.1, -3.25]]


def test_no_python_in_function_plans(spark):
    df = one_col(spark, [SAMPLE], "string")
    plan = df.select(content_words("x"), ascii_words("x"), F.length("x"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_rounded_mean_matches_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal
    rnd = random.Random(11)
    groups = {}
    for g in range(40):
        scale = rnd.choice([1, 100, 1e6, 3e9, 5e10])
        groups[g] = [round(rnd.uniform(-scale, scale), rnd.choice([0, 1, 2, 3])) for _ in range(rnd.randint(1, 60))]
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    got = {r["g"]: r["m"] for r in spark.createDataFrame(rows, "g int, v double").repartition(5)
           .groupBy("g").agg(rounded_mean("v").alias("m")).collect()}
    for g, vs in groups.items():
        exact = sum(Decimal(repr(v)) for v in vs) / Decimal(len(vs))
        assert got[g] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)), g


@pytest.mark.parametrize("prices, mean", [([1e20, 1e20], 1e20), ([1e27], 1e27), ([1e33, 10.0], 5e32), ([10.0, 10.01], 10.01),
                                          ([10.0049999999], 10.0), ([0.0049999999, 0.0050000003], 0.01), ([27995.99, 27996.0], 27996.0)])
def test_means_of_very_large_prices(spark, prices, mean):
    table = spark.createDataFrame([(p,) for p in prices], "price double")
    assert table.agg(rounded_mean("price")).first()[0] == pytest.approx(mean, rel=1e-12)


def test_very_large_prices_print_in_plain_digits(spark):
    row = spark.createDataFrame([(1e20, 12500000.0)], "a double, b double").select(plain_double("a"), plain_double("b")).first()
    assert tuple(row) == ("100000000000000000000.0", "12500000.0")


def test_rounded_mean_of_many_large_values(spark):
    values = [2.0 ** 33 * (1 + i % 97) + i % 100 / 100 for i in range(20_000)] + [0.005]
    mean = sum(Decimal(repr(v)) for v in values) / len(values)
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for partitions in (1, 13):
        got = table.repartition(partitions).agg(rounded_mean("x")).first()[0]
        assert got == float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert one_col(spark, [1e300, 1e300, 1e10], "double").agg(rounded_mean("x")).first()[0] == pytest.approx(2e300 / 3)
