"""Deliveries, stored-report merges, CSV round trips, subsets and samples."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lotlens.operators import cleaning, models
from lotlens.plans import batches, subsets
from lotlens.schema import WORK_SCHEMA
from lotlens.sources.csv import CSV_READ_OPTIONS, write_csv


def test_union_law(spark, sf001):
    a = spark.read.parquet(f"{sf001}/listings.parquet").count()
    b = spark.read.parquet(f"{sf001}/listing_updates.parquet").count()
    assert batches.union_batches(spark, sf001).count() == a + b


def test_append_equals_full_report(spark, sf001):
    merged = sorted(map(tuple, batches.append_batch_model_report(spark, sf001).collect()))
    both = cleaning.clean_listings(batches.union_batches(spark, sf001).select(*WORK_SCHEMA.fieldNames()))
    full = sorted(map(tuple, models.model_report(both).collect()))
    assert merged == full


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    # Made-up values with every character class a CSV writer can damage.
    rows = [("a,b", ' "q" ', 1.5, 2019, "", 0, "line1\r\nline2\nline3\ttab"),
            ("  lead", "trail  ", 1e7, 2020, "Zürich", -3, "ﬁ ligature, café, ＦＵＬＬ"),
            ("x", "y", 0.01, 1950, "\"", 7, "")]
    df = spark.createDataFrame(rows, WORK_SCHEMA)
    write_csv(df, str(tmp_path / "out"))
    back = spark.read.options(**CSV_READ_OPTIONS).schema(WORK_SCHEMA).csv(str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_benchmark_subsets_sizes_and_subset_reports(spark, sf001):
    n = batches.cleaned_listings(spark, sf001).count()
    sizes = {r["pct"]: r["n_rows"] for r in subsets.benchmark_subsets(spark, sf001).collect()}
    assert sizes == {p: n * p // 100 for p in (10, 30, 50, 70)}
    rep = subsets.model_report_by_subset(spark, sf001)
    totals = {r["pct"]: r["t"] for r in rep.groupBy("pct").agg(F.sum("num_cars").alias("t")).collect()}
    assert totals == {p: n * p // 100 for p in (10, 30, 50, 70, 100)}
    full = sorted(map(tuple, models.model_report(batches.cleaned_listings(spark, sf001)).collect()))
    assert sorted(tuple(r)[1:] for r in rep.where("pct = 100").collect()) == full
    small = {(r["make_name"], r["model_name"]): r for r in rep.where("pct = 30").collect()}
    for r in rep.where("pct = 50").collect():
        s = small.get((r["make_name"], r["model_name"]))
        if s is not None:
            assert s["num_cars"] <= r["num_cars"] and s["min_price"] >= r["min_price"]
            assert set(s["years"]) <= set(r["years"])


def test_market_report_by_subset_totals(spark, sf001):
    n = batches.cleaned_listings(spark, sf001).count()
    rep = subsets.market_report_by_subset(spark, sf001)
    totals = {r["pct"]: r["t"] for r in rep.groupBy("pct").agg(F.sum("num_cars").alias("t")).collect()}
    assert totals == {p: n * p // 100 for p in (10, 30, 50, 70, 100)}


def test_sample_size_bound_and_repeatability(spark, sf001):
    n = batches.cleaned_listings(spark, sf001).count()
    a = subsets.sample_listings(spark, sf001, 0.3)
    rows = sorted(map(tuple, a.collect()))
    assert abs(len(rows) - n * 0.3) <= 5 * math.sqrt(n * 0.3 * 0.7) + 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        again = sorted(map(tuple, subsets.sample_listings(spark, sf001, 0.3).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == again


def test_register_views_and_raw_csv_reader(spark, tmp_path):
    from lotlens.sources import read_listings, register_views
    # Made-up raw scrape with an extra column, NA tokens, a whole-number year written as 2019.0
    # and a quoted multi-line description.
    text = ('listing_id,make_name,model_name,price,year,city,daysonmarket,description\n'
            '1,Ford,Focus,100.5,2019.0,Rome,5,"two\nlines, ok"\n'
            '2,N/A,Panda,x,2019,NA,,plain\n')
    path = tmp_path / "raw.csv"
    path.write_text(text)
    df = read_listings(spark, str(path), fmt="csv")
    register_views(raw=df)
    rows = spark.sql("SELECT * FROM raw ORDER BY model_name").collect()
    assert [tuple(r) for r in rows] == [("Ford", "Focus", 100.5, 2019, "Rome", 5, "two\nlines, ok"),
                                        (None, "Panda", None, 2019, None, None, "plain")]


def test_market_report_by_subset_whole_equals_report(spark, sf001):
    from lotlens.plans import reports
    rep = subsets.market_report_by_subset(spark, sf001).where("pct = 100").drop("pct")
    assert sorted(map(tuple, rep.collect())) == sorted(map(tuple, reports.market_report(spark, sf001).collect()))


def test_market_report_by_subset_shuffles_words_of_large_groups_only(spark, sf001, capsys):
    subsets.market_report_by_subset(spark, sf001).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(pct" in line]
    by_word = [line for line in shuffles if "word#" in line]
    # The listings of small groups are dealt out by group; only the other branch deals out words.
    assert len(by_word) == 1 and len(shuffles) == 2


def test_sample_survives_moving_the_table(spark, sf001, tmp_path):
    import shutil
    moved = tmp_path / "elsewhere"
    moved.mkdir()
    shutil.copy(f"{sf001}/listings.parquet", moved / "listings.parquet")
    here = sorted(map(tuple, subsets.sample_listings(spark, sf001, 0.2).collect()))
    there = sorted(map(tuple, subsets.sample_listings(spark, str(moved), 0.2).collect()))
    assert here == there


def test_writing_jobs(spark, sf001, tmp_path):
    from lotlens.plans import cleaning as cleaning_plans, extracts, reports
    from lotlens.sources.versions import read_latest
    out = str(tmp_path)
    profile = {r["metric"]: r["n"] for r in
               cleaning_plans.run_cleaning(spark, f"{sf001}/listings.parquet", f"{out}/cleaned").collect()}
    cleaned = cleaning_plans.cleaned_listings(spark, sf001)
    written = read_latest(spark, f"{out}/cleaned", "csv", CSV_READ_OPTIONS, schema=WORK_SCHEMA)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, cleaned.collect()))
    assert profile["kept"] == cleaned.count()
    reports.run_model_report(spark, f"{sf001}/listings.parquet", f"{out}/model")
    reports.run_model_report(spark, f"{sf001}/listings.parquet", f"{out}/model")
    assert sorted(map(tuple, read_latest(spark, f"{out}/model").collect())) == \
        sorted(map(tuple, reports.model_report(spark, sf001).collect()))
    counts = {r["reason"]: r["count"] for r in
              extracts.run_line_quarantine(spark, sf001, f"{out}/records", f"{out}/rejects").collect()}
    lines = extracts.market_lines(spark, sf001).count()
    assert sum(counts.values()) == lines
    assert read_latest(spark, f"{out}/records").count() == counts[None]
    assert read_latest(spark, f"{out}/rejects").count() == lines - counts[None]
