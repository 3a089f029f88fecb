"""Approximate queries within their stated bounds; text outputs against Python formatting."""

from __future__ import annotations

import bisect


from lotlens.operators import market, models, quality
from lotlens.plans import cleaning, reports


def test_approx_fences_rank_bound(spark, sf001):
    cleaned = cleaning.cleaned_listings(spark, sf001)
    prices = sorted(r[0] for r in cleaned.select("price").collect())
    n = len(prices)
    row = quality.approx_iqr_fences(cleaned).first()
    for value, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
        lo, hi = bisect.bisect_left(prices, value), bisect.bisect_right(prices, value) - 1
        target = p * (n - 1)
        assert lo <= target + 0.001 * n and hi >= target - 0.001 * n
    iqr = row["q3"] - row["q1"]
    assert row["lower_fence"] == row["q1"] - 1.5 * iqr and row["upper_fence"] == row["q3"] + 1.5 * iqr
    summary = cleaning.approx_outlier_summary(spark, sf001).first()
    exact = sum(1 for x in prices if x < summary["lower_fence"] or x > summary["upper_fence"])
    assert (summary["n_rows"], summary["n_outliers"]) == (n, exact)


def test_approx_model_counts_bound(spark, sf001):
    approx = {tuple(r[:3]): (r["num_models"], r["num_cars"]) for r in reports.approx_band_model_counts(spark, sf001).collect()}
    exact = {tuple(r[:3]): (r["num_models"], r["num_cars"]) for r in reports.band_model_counts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, (models_exact, cars) in exact.items():
        est, cars_est = approx[key]
        assert cars_est == cars
        if models_exact <= 10:
            assert est == models_exact
        assert abs(est - models_exact) <= 0.1 * models_exact


def test_model_report_text_matches_python_formatting(spark, sf001):
    rows = models.model_report(cleaning.cleaned_listings(spark, sf001)).collect()
    expected = sorted(
        f"{r['make_name']}#{r['model_name']}\tNumero totale auto: {r['num_cars']}, Prezzo minimo: {r['min_price']!r}, "
        f"Prezzo massimo: {r['max_price']!r}, Prezzo medio: {r['avg_price']:.2f}, "
        f"Anni: [{','.join(str(y) for y in r['years'])}]" for r in rows)
    got = sorted(r["line"] for r in reports.model_report_text(spark, sf001).collect())
    assert got == expected


def test_market_report_text_matches_python_formatting(spark, sf001):
    rows = market.market_report(cleaning.cleaned_listings(spark, sf001)).collect()
    expected = sorted("\t".join([r["city"], str(r["year"]), r["price_band"], str(r["num_cars"]),
                                 repr(r["avg_daysonmarket"]), ",".join(r["top_words"])]) for r in rows)
    got = sorted(r["line"] for r in reports.market_report_text(spark, sf001).collect())
    assert got == expected


def test_approx_summary_of_an_empty_table(spark, sf001):
    none = cleaning.cleaned_listings(spark, sf001).limit(0)
    got = quality.outlier_summary(none, quality.approx_iqr_fences(none), with_fences=True).first()
    assert tuple(got) == (0, 0, None, None, None)
