"""Streaming jobs: a stop between deliveries loses and repeats nothing."""

from __future__ import annotations

import shutil

from lotlens.operators import market, models, quality
from lotlens.plans import batches, cleaning, reports
from lotlens.schema import MODEL_KEYS, WORK_COLUMNS, WORK_SCHEMA
from lotlens.streaming import listings as S


def test_restart_between_deliveries(spark, sf001, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    shutil.copy(f"{sf001}/listings.parquet", landing / "d1.parquet")
    src, ck = str(landing), str(out / "ck")
    jobs = [(S.start_clean_stream, str(out / "clean")), (S.start_funnel_stream, str(out / "funnel")),
            (S.start_model_report_stream, str(out / "model")), (S.start_market_report_stream, str(out / "market"))]
    for start, dest in jobs:
        S.run_to_end(start(spark, src, dest, ck))
    first = spark.read.parquet(str(out / "clean")).count()
    shutil.copy(f"{sf001}/listing_updates.parquet", landing / "d2.parquet")
    for start, dest in jobs:
        S.run_to_end(start(spark, src, dest, ck))
    expected = batches.clean_listing_batches(spark, sf001)
    cleaned = spark.read.parquet(str(out / "clean")).select(*WORK_COLUMNS)
    assert first < cleaned.count()
    assert sorted(map(tuple, cleaned.collect())) == sorted(map(tuple, expected.collect()))
    union = batches.union_batches(spark, sf001).select(*WORK_COLUMNS)
    assert sorted(map(tuple, S.read_funnel(spark, str(out / "funnel")).collect())) == \
        sorted(map(tuple, quality.cleaning_funnel(union).collect()))
    assert sorted(map(tuple, S.read_model_report(spark, str(out / "model")).collect())) == \
        sorted(map(tuple, models.model_report(expected).collect()))
    assert sorted(map(tuple, S.read_market_report(spark, str(out / "market")).collect())) == \
        sorted(map(tuple, market.market_report(expected).collect()))


def test_updates_are_compacted_between_deliveries(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    parts = tmp_path / "parts"
    spark.read.parquet(f"{sf001}/listings.parquet").repartition(5).write.parquet(str(parts))
    files = sorted(parts.glob("part-*.parquet"))
    jobs = [(S.start_model_report_stream, f"{out}/model"), (S.start_quality_stream, f"{out}/quality")]
    for arrived in (files[:3], files[3:]):
        for file in arrived:
            shutil.copy(file, landing / file.name)
        for start, dest in jobs:
            S.run_to_end(start(spark, str(landing), dest, f"{out}/checkpoint"))
    listings = cleaning.raw_listings(spark, sf001)
    assert sorted(map(tuple, S.read_model_report(spark, f"{out}/model").collect())) == \
        sorted(map(tuple, reports.model_report(spark, sf001).collect()))
    assert sorted(map(tuple, S.read_quality_profile(spark, f"{out}/quality").collect())) == \
        sorted(map(tuple, quality.quality_profile(listings).collect()))
    # Five batches start versions at the first, third and fifth; the newest holds few repeated groups.
    versions = sorted((tmp_path / "out" / "model" / "_data").iterdir())
    assert len(versions) == 3
    keys = [*MODEL_KEYS, "year"]
    newest = spark.read.parquet(str(versions[-1]))
    groups = newest.select(*keys).distinct().count()
    assert groups <= newest.count() <= groups + newest.where("batch_id = 4").count()


def test_a_repeated_batch_changes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    out, table = str(tmp_path / "counts"), lambda *rows: spark.createDataFrame(rows, "step int, n_rows long")
    write = S._updates(out, ["step"])
    for batch_id, rows in [(0, [(1, 5), (None, 1)]), (0, [(1, 5), (None, 1)]), (1, [(1, 7)]), (2, [(2, 1)]), (2, [(2, 1)]), (3, [(1, 9)])]:
        write(table(*rows), batch_id)
    assert {tuple(r) for r in S.read_current(spark, out, ["step"]).collect()} == {(1, 9), (2, 1), (None, 1)}


def test_a_delivery_of_small_files_is_read_by_size(spark, tmp_path, monkeypatch):
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Made-up listings, each in a file of its own.
    rows = [("Ford", "Focus", 100.0 * i, 2010 + i % 2, "Rome", i, "clean car") for i in range(1, 7)]
    spark.createDataFrame(rows, WORK_SCHEMA).repartition(6).write.parquet(source)
    files = len(list((tmp_path / "landing").glob("part-*.parquet")))
    assert files > 2
    for limit, batches_read in ((1 << 20, 1), (1, files)):
        monkeypatch.setattr(S, "BATCH_BYTES", limit)
        query = S.start_model_report_stream(spark, source, f"{out}/{limit}", f"{out}/checkpoint{limit}", files_per_batch=None)
        S.run_to_end(query)
        assert query.lastProgress["batchId"] == batches_read - 1
        assert [tuple(r) for r in S.read_model_report(spark, f"{out}/{limit}").collect()] == \
            [("Ford", "Focus", 6, 100.0, 600.0, 350.0, [2010, 2011])]


def test_additions_of_a_repeated_batch_count_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    out, merge = str(tmp_path / "counts"), S._merge_sums("word")
    write = S._additions(out, merge)
    for batch_id, rows in [(0, [("a", 5), (None, 1)]), (0, [("a", 5), (None, 1)]), (1, [("a", 7)]), (1, [("a", 7)]),
                           (2, [("b", 1)]), (2, [("b", 1)]), (3, [("a", 9)])]:
        write(spark.createDataFrame(rows, "word string, cnt long"), batch_id)
    assert {tuple(r) for r in merge(S.read_additions(spark, out)).collect()} == {("a", 21), ("b", 1), (None, 1)}


def test_cleaned_rows_and_funnel_of_small_files_take_one_batch(spark, tmp_path):
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Made-up listings, each in a file of its own; the last one has no price.
    rows = [("Ford", "Focus", 100.0 if i < 4 else None, 2010, "Rome", i, "clean car") for i in range(1, 5)]
    spark.createDataFrame(rows, WORK_SCHEMA).repartition(4).write.parquet(source)
    for start in (S.start_clean_stream, S.start_funnel_stream):
        query = start(spark, source, f"{out}/{start.__name__}", f"{out}/checkpoint", files_per_batch=None)
        S.run_to_end(query)
        assert query.lastProgress["batchId"] == 0
    assert sorted(map(tuple, spark.read.parquet(f"{out}/start_clean_stream").collect())) == rows[:3]
    assert {r["rule"]: r["n_rows"] for r in S.read_funnel(spark, f"{out}/start_funnel_stream").collect()} == \
        {"incomplete": 1, "blank_name": 0, "bad_price": 0, "bad_year": 0, "kept": 3}
