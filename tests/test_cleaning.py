"""Cleaning rules and the quality profile on hand-made listings, including odd rows."""

from __future__ import annotations

from lotlens.operators import cleaning, quality
from lotlens.schema import WORK_SCHEMA

# Made-up listings: one row per cleaning outcome, with blank and padded names, odd prices.
ROWS = [
    ("Ford", "Focus", 10000.0, 1950, "Rome", 10, "ok"),
    ("Ford", "Focus", 12000.0, 2025, "Rome", 20, "ok"),
    (" Ford", "Focus", 14000.0, 2019, " ", 30, "ok"),
    ("Fiat", "Panda", 16000.0, 2019, "Rome", -1, "ok"),
    ("Fiat", "Panda", 100000.0, 2019, "Rome", 5, "ok"),
    (None, "Panda", None, 2019, "Rome", 5, "ok"),
    ("Fiat", "Panda", 9000.0, 2019, "Rome", 5, None),
    ("\t", "Panda", 0.0, 1900, "Rome", 5, "ok"),
    ("Fiat", "Panda", 0.0, 1900, "Rome", 5, "ok"),
    ("Fiat", "Panda", -5.0, 2019, "Rome", 5, "ok"),
    ("Fiat", "Panda", 9000.0, 1949, "Rome", 5, "ok"),
    ("Fiat", "Panda", 9000.0, 2026, "Rome", 5, "ok"),
]


def golden(spark):
    return spark.createDataFrame(ROWS, WORK_SCHEMA)


def test_clean_keeps_values(spark):
    kept = cleaning.clean_listings(golden(spark)).collect()
    assert [tuple(r) for r in kept] == [tuple(r) for r in ROWS[:5]]


def test_nan_price_and_no_break_space_names(spark):
    # Made-up odd rows: NaN price, names of no-break space or line breaks only, empty city kept.
    rows = [("Fiat", "Panda", float("nan"), 2019, "Rome", 5, "ok"),
            (" ", "Panda", 5.0, 2019, "Rome", 5, "ok"),
            ("Fiat", "\n\r ", 5.0, 2019, "Rome", 5, "ok"),
            ("Fiat", "Panda", 5.0, 2019, "", 5, "")]
    df = spark.createDataFrame(rows, WORK_SCHEMA)
    steps = [r[0] for r in df.select(cleaning.rejection_step()).collect()]
    assert steps == [1, 2, 2, 5]
    assert cleaning.drop_blank_names(df).count() == 2


def test_funnel_and_counts(spark):
    df = golden(spark)
    funnel = [tuple(r) for r in quality.cleaning_funnel(df).orderBy("step").collect()]
    assert [(s, r, n) for s, r, n, _ in funnel] == [
        (1, "incomplete", 2), (2, "blank_name", 1), (3, "bad_price", 2), (4, "bad_year", 2), (5, "kept", 5)]
    assert all(abs(share - n / 12) < 1e-12 for _, _, n, share in funnel)
    nulls = {r["column_name"]: r["n_null"] for r in quality.null_counts(df).collect()}
    assert nulls == {"make_name": 1, "model_name": 0, "price": 1, "year": 0, "city": 0,
                     "daysonmarket": 0, "description": 1}
    inc = quality.incomplete_rows(df).first()
    assert (inc["n_total"], inc["n_incomplete"]) == (12, 2)


def test_fences_and_outliers(spark):
    cleaned = cleaning.clean_listings(golden(spark))
    fences = quality.iqr_fences(cleaned).first()
    assert (fences["q1"], fences["q3"], fences["lower_fence"], fences["upper_fence"]) == (12000, 16000, 6000, 22000)
    summary = quality.outlier_summary(cleaned, quality.iqr_fences(cleaned)).first()
    assert (summary["n_rows"], summary["n_outliers"], summary["share"]) == (5, 1, 0.2)
    assert tuple(quality.exact_outlier_summary(cleaned).first()) == (5, 1, 0.2)
    out = quality.price_outliers(cleaned, quality.iqr_fences(cleaned)).collect()
    assert [r["price"] for r in out] == [100000.0]


def test_profile(spark):
    prof = {r["metric"]: (r["n"], r["share"]) for r in quality.quality_profile(golden(spark)).collect()}
    assert prof["rows"] == (12, 1.0)
    assert prof["kept"][0] == 5 and prof["rejected_year"][0] == 2
    assert prof["price_outliers"] == (1, 0.2)


def test_cleaning_laws_on_tables(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/listings.parquet").select(*WORK_SCHEMA.fieldNames())
    cleaned = cleaning.clean_listings(raw)
    n_clean = cleaned.count()
    assert cleaning.clean_listings(cleaned).count() == n_clean
    funnel = quality.cleaning_funnel(raw).collect()
    assert sum(r["n_rows"] for r in funnel) == raw.count()
    assert [r["n_rows"] for r in funnel if r["rule"] == "kept"] == [n_clean]


def test_cleaning_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        raw = spark.read.parquet(f"{sf001}/listings.parquet")
        plan = cleaning.clean_listings(raw)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(make_name)" in plan
    assert "GreaterThan(price,0.0)" in plan
    assert "listing_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
