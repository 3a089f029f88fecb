"""The command line runs the jobs with the paths it is given and writes new versions."""

from __future__ import annotations

from lotlens.__main__ import main
from lotlens.plans import reports
from lotlens.schema import WORK_COLUMNS
from lotlens.sources.versions import read_latest


def test_cli_jobs(spark, sf001, tmp_path):
    listings = f"{sf001}/listings.parquet"
    assert main(["model-report", "--listings", listings, "--out", str(tmp_path / "model")]) == 0
    assert sorted(map(tuple, read_latest(spark, str(tmp_path / "model")).collect())) == \
        sorted(map(tuple, reports.model_report(spark, sf001).collect()))
    # Made-up raw scrape with a quoted line break and missing-value tokens.
    raw = tmp_path / "raw.csv"
    raw.write_text("make_name,model_name,price,year,city,daysonmarket,description\n"
                   'Ford,Focus,10.5,2019,Rome,3,"a\nb"\nNA,Panda,1,2020,Rome,2,x\n')
    assert main(["ingest", "--csv", str(raw), "--out", str(tmp_path / "pq")]) == 0
    rows = read_latest(spark, str(tmp_path / "pq")).select(*WORK_COLUMNS).orderBy("model_name").collect()
    assert [tuple(r) for r in rows] == [("Ford", "Focus", 10.5, 2019, "Rome", 3, "a\nb"),
                                        (None, "Panda", 1.0, 2020, "Rome", 2, "x")]
    assert main(["quarantine", "--tables", sf001, "--records-out", str(tmp_path / "rec"),
                 "--rejects-out", str(tmp_path / "rej")]) == 0
    assert read_latest(spark, str(tmp_path / "rec")).count() > 0


def test_cli_market_version(spark, tmp_path):
    # Made-up extract with one listing.
    (tmp_path / "lines").write_text("city,daysonmarket,description,price,year\nRome,4,red car,9000,2019\n")
    assert main(["market-version", "--files", str(tmp_path / "lines"), "--version", "script", "--out", str(tmp_path / "out")]) == 0
    assert [(r.city, r.num_cars) for r in read_latest(spark, str(tmp_path / "out")).collect()] == [("Rome", 1)]
