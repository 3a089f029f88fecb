"""Listings over time, reports on prepared extracts and reports on text files."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from lotlens.operators.history import latest_rows, price_changes
from lotlens.plans import batches, extracts, reports
from lotlens.sources.lines import read_text_lines


def test_price_changes(spark):
    # Made-up price history: late rows, a repeated price, two prices at once, a return, no price.
    day = lambda month, n: datetime(2024, month, n)
    rows = [(1, day(1, 5), 10.0), (1, day(3, 1), 12.0), (1, day(1, 9), 10.0), (1, day(2, 2), 11.0), (1, day(2, 2), 13.0),
            (1, day(3, 9), 10.0), (1, day(3, 5), None), (1, day(3, 6), float("nan")), (2, day(1, 1), 5.0)]
    df = spark.createDataFrame(rows + rows[:3], "listing_id long, received_at timestamp, price double")
    got = sorted(map(tuple, price_changes(df.repartition(5)).collect()))
    assert got == [(1, day(2, 2), 10.0, 11.0), (1, day(3, 1), 11.0, 12.0), (1, day(3, 9), 12.0, 10.0)]


def test_latest_rows_take_the_greatest_of_a_tie(spark):
    now, before = datetime(2024, 2, 1), datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, None, now), (1, "a", now), (1, "z", before), (2, None, before)],
                               "listing_id long, city string, received_at timestamp")
    assert sorted(map(tuple, latest_rows(df).collect())) == [(1, "a", now), (2, None, before)]
    assert latest_rows(df.limit(0)).count() == 0


def test_reports_from_extracts_equal_the_direct_ones(spark, sf001):
    got = Counter(map(tuple, batches.reports_from_extracts(spark, sf001).collect()))
    want = Counter(("model", r.line) for r in reports.model_report_text(spark, sf001).collect())
    want += Counter(("market", r.line) for r in reports.market_report_text(spark, sf001).collect())
    assert got == want


def test_lines_of_split_text_files_are_numbered(spark, tmp_path):
    texts = {"a": [f"line {i}\r" for i in range(500)], "b": ["x", "", "y"]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = {}
    for r in sorted(rows, key=lambda r: (r.file_id, r.line_no)):
        files.setdefault(r.file_id, []).append((r.line_no, r.line))
    assert sorted(files.values(), key=len) == [list(enumerate(texts[n], 1)) for n in ("b", "a")]


def test_versions_of_the_market_report_side_by_side(spark, tmp_path):
    # Made-up extract: a quoted comma, which only the CSV reader understands, and a short record.
    (tmp_path / "one").write_text("city,daysonmarket,description,price,year\nRome,4,red car,9000,2019\n"
                                  'Rome,6,"red, fast",9000,2019\nBari,x,none,1,2020\n')
    rows = [r.asDict() for r in extracts.compare_market_versions(spark, str(tmp_path)).collect()]
    assert [(r["city"], r["script_num_cars"], r["rdd_num_cars"], r["sql_num_cars"], r["agree"]) for r in rows] == [
        ("Rome", 1, 1, 2, False)]
