"""Model and market reports on hand-made listings, and their laws on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotlens.functions.formatting import market_report_line, model_report_line
from lotlens.functions.text import ASCII_RULE
from lotlens.operators import market, models
from lotlens.plans import cleaning as cleaning_plans, reports
from lotlens.schema import MARKET_SCHEMA, MODEL_SCHEMA


def test_model_report_golden(spark):
    rows = [("Ford", "Focus", 10000.0, 2019), ("Ford", "Focus", 20000.0, 2017), ("Ford", "Focus", 20000.5, 2019),
            ("Fiat", "Panda", 7000.0, 2015), ("Fiat", "Panda", None, 2016)]
    report = models.model_report(spark.createDataFrame(rows, MODEL_SCHEMA)).orderBy("make_name").collect()
    assert [tuple(r) for r in report] == [
        ("Fiat", "Panda", 2, 7000.0, 7000.0, 7000.0, [2015, 2016]),
        ("Ford", "Focus", 3, 10000.0, 20000.5, 16666.83, [2017, 2019])]
    line = models.model_report(spark.createDataFrame(rows, MODEL_SCHEMA)).where("make_name = 'Ford'") \
        .select(model_report_line()).first()["line"]
    assert line == ("Ford#Focus\tNumero totale auto: 3, Prezzo minimo: 10000.0, Prezzo massimo: 20000.5, "
                    "Prezzo medio: 16666.83, Anni: [2017,2019]")


def test_model_report_keeps_case_and_spaces(spark):
    rows = [("Ford", "Focus", 1.0, 2019), ("FORD", "Focus", 2.0, 2019), ("Ford ", "Focus", 3.0, 2019),
            ("Kia", "Focus", 12500000.0, 999)]
    report = models.model_report(spark.createDataFrame(rows, MODEL_SCHEMA))
    assert report.count() == 4
    line = report.where("make_name = 'Kia'").select(model_report_line()).first()["line"]
    assert "Prezzo minimo: 12500000.0" in line and "Anni: [999]" in line


MARKET_ROWS = [("Rome", 10, "clean car clean title", 15000.0, 2019), ("Rome", 21, "the red car", 19999.99, 2019),
               ("Rome", 30, "fast", 20000.0, 2019), ("Rome", 40, "123 !!!", 50000.0, 2019),
               ("Rome", 50, "the the luxury", 50000.01, 2019)]


def market_rows(spark, **kw):
    df = spark.createDataFrame(MARKET_ROWS, MARKET_SCHEMA)
    out = market.market_report(df, **kw).collect()
    return {r["price_band"]: (r["num_cars"], r["avg_daysonmarket"], r["top_words"]) for r in out}


def test_market_report_golden(spark):
    assert market_rows(spark) == {"basso": (2, 15.5, ["car", "clean", "red"]), "medio": (2, 35.0, ["fast"]),
                                  "alto": (1, 50.0, ["luxury"])}
    assert market_rows(spark, edges="up", words=ASCII_RULE) == {
        "basso": (2, 15.5, ["car", "clean", "red"]), "medio": (1, 30.0, ["fast"]), "alto": (2, 45.0, ["the", "luxury"])}
    assert market_rows(spark, edges="down") == {"basso": (3, 20.33, ["car", "clean", "fast"]),
                                                "medio": (1, 40.0, []), "alto": (1, 50.0, ["luxury"])}


def test_market_text_line(spark):
    df = spark.createDataFrame(MARKET_ROWS, MARKET_SCHEMA)
    lines = sorted(r["line"] for r in market.market_report(df, edges="down").select(market_report_line()).collect())
    assert lines == ["Rome\t2019\talto\t1\t50.0\tluxury", "Rome\t2019\tbasso\t3\t20.33\tcar,clean,fast",
                     "Rome\t2019\tmedio\t1\t40.0\t"]


def test_top_words_ties_and_odd_cities(spark):
    # Made-up rows: case-variant and empty cities are separate groups; ties break by word.
    rows = [("", 1, "b a c d", 100.0, 2019), ("rome", 1, "zz yy", 100.0, 2019), ("Rome", 1, "d c b a", 100.0, 2019)]
    out = {r["city"]: r["top_words"] for r in
           market.market_report(spark.createDataFrame(rows, MARKET_SCHEMA)).collect()}
    assert out == {"": [], "rome": ["yy", "zz"], "Rome": []}
    rows = [("X", 1, "bb aa cc dd bb", 1.0, 2019)]
    out = market.market_report(spark.createDataFrame(rows, MARKET_SCHEMA)).first()["top_words"]
    assert out == ["bb", "aa", "cc"]


def test_report_laws_on_tables(spark, sf001):
    cleaned = reports.cleaned_listings(spark, sf001)
    n = cleaned.count()
    rep = models.model_report(cleaned)
    assert rep.agg(F.sum("num_cars")).first()[0] == n
    assert rep.where("NOT (min_price <= avg_price AND avg_price <= max_price)").count() == 0
    catalog = models.make_catalog(rep)
    flat = catalog.select("make_name", F.explode("models").alias("m")).select("make_name", "m.*")
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, rep.collect()))
    mrep = market.market_report(cleaned)
    assert mrep.agg(F.sum("num_cars")).first()[0] == n


def test_sort_report_and_preview_order(spark, sf001):
    rows = reports.sort_report(spark, sf001).collect()
    keys = [(r["make_name"], r["model_name"]) for r in rows]
    assert keys == sorted(keys)
    top = reports.preview(spark, sf001).collect()
    assert [(r["make_name"], r["model_name"]) for r in top] == keys[:10]


def test_market_report_never_gathers_descriptions(spark, sf001):
    plan = reports.market_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list(description" not in plan and "Python" not in plan
    assert "WindowGroupLimit" in plan


def test_partitioning_never_changes_reports(spark, sf001):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append([sorted(map(tuple, fn(spark, sf001).collect())) for fn in
                            (reports.model_report, reports.market_report, reports.top_words, cleaning_plans.iqr_fences)])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_model_report_group_without_prices(spark):
    rows = [("Fiat", "Uno", None, 2001), ("Fiat", "Uno", None, None), ("Fiat", "Punto", 5.0, 2003)]
    report = {r["model_name"]: tuple(r)[2:] for r in models.model_report(spark.createDataFrame(rows, MODEL_SCHEMA)).collect()}
    assert report == {"Uno": (2, None, None, None, [2001]), "Punto": (1, 5.0, 5.0, 5.0, [2003])}


def test_market_report_is_the_same_for_any_bound_of_large_groups(spark):
    # Made-up listings: four in Rome, one in Bari, one in Pisa without a usable word.
    rows = [("Rome", i, f"clean car {'red ' * i}", 100.0, 2019) for i in range(4)]
    df = spark.createDataFrame([*rows, ("Bari", 3, "old old van", 100.0, 2019), ("Pisa", 1, "!", 100.0, 2019)], MARKET_SCHEMA)
    usual = sorted(map(tuple, market.market_report(df).collect()))
    assert [r[0] for r in usual] == ["Bari", "Pisa", "Rome"]
    assert [r["city"] for r in market.large_groups(df, size=3).collect()] == ["Rome"]
    for size in (0, 3, 4):
        report = market.market_report(df, large=market.large_groups(df, size=size))
        assert sorted(map(tuple, report.collect())) == usual
