"""Extract lines: bare-comma readers, the CSV record reader (against Python's csv module) and
the line-driven reports."""

from __future__ import annotations

import csv
import io
from collections import Counter

import pytest

from lotlens.operators import lines as L
from lotlens.operators.csv_records import csv_records, typed_records
from lotlens.functions.parsing import parse_double, parse_int
from lotlens.plans import extracts
from lotlens.schema import MARKET_COLUMNS, MARKET_HEADER

# Made-up market extract with awkward lines: quoted comma, negative and bad days, missing
# price, an extra field, a short line and a repeated header.
G6 = ["city,daysonmarket,description,price,year", "A,5,plain,100,2019", 'B,5,"red, fast",100,2019',
      "C,-5,negative days,100,2019", "D,x,bad days,100,2019", "E,5,no price,,2019", "F,5,extra field,100,2019,x",
      "G,5,short", "city,daysonmarket,description,price,year"]


def lines_df(spark, texts, file_id=1, first_id=0):
    return spark.createDataFrame([(first_id + i, "market", file_id, i + 1, t) for i, t in enumerate(texts)],
                                 "line_id long, feed string, file_id long, line_no int, line string")


def test_g6_paths(spark):
    df = lines_df(spark, G6)
    typed = typed_records(df, list(MARKET_COLUMNS), extracts.MARKET_TYPES)
    sql_like = typed.where("daysonmarket IS NOT NULL AND year IS NOT NULL")
    assert sorted(r["city"] for r in sql_like.collect()) == ["A", "B", "C", "E", "F"]
    mr = L.valid_market_records(L.split_fields(df))
    assert sorted(r["city"] for r in mr.collect()) == ["A", "C", "F"]
    strict = L.valid_market_records(L.split_fields(df.where(f"line != '{MARKET_HEADER}'"), arity="exact",
                                                   strip=False), digits_only=True)
    assert [r["city"] for r in strict.collect()] == ["A"]
    reasons = dict((r["line_id"], r["reason"]) for r in L.market_line_rejects(df).collect())
    assert reasons == {0: "header", 2: "bad_price", 4: "bad_days", 5: "bad_price", 7: "few_fields", 8: "header"}


def python_csv(texts_by_file):
    out = []
    for fid, texts in texts_by_file.items():
        reader = csv.reader(io.StringIO("\n".join(texts), newline=""))
        for i, rec in enumerate(reader):
            if i == 0 or not rec:
                continue
            out.append((fid, *[(v if v != "" else None) for v in rec[:5]], *[None] * max(0, 5 - len(rec))))
    return Counter(out)


# Made-up CSV text: quoted line breaks (LF and CRLF), doubled quotes, a quote inside an
# unquoted field, text after a closing quote, blank lines, an empty first field and a quote
# left open at the end of the file.
TRICKY = [
    MARKET_HEADER,
    'A,1,"two\r', 'lines",5,2019\r',
    'B,2,"say ""hi""",6,2020',
    'C,3,5" wheels,7,2021',
    '',
    ',4,"x"tail,8,2022',
    'D,5,"a,', '', 'b ""c""', 'd",9,2023',
    'E,6,"never closed,10,2024',
    'F,7,more',
]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_csv_records_match_python_csv(spark, block):
    other = ["h", '"x', 'y",1', "z"]
    df = lines_df(spark, TRICKY, 1).unionByName(lines_df(spark, other, 2, 100))
    got = typed_records(df, list(MARKET_COLUMNS), {}, block_lines=block)
    assert Counter(tuple(r) for r in got.collect()) == python_csv({1: TRICKY, 2: other})


def test_record_ends(spark):
    recs = {r["start_no"]: (r["record"], r["terminated"]) for r in csv_records(lines_df(spark, TRICKY), 3).collect()}
    assert recs[2] == ('A,1,"two\r\nlines",5,2019', True)
    assert recs[12][1] is False


def test_typed_csv_matches_python_csv_on_tables(spark, sf001):
    lines = extracts.market_lines(spark, sf001)
    got = Counter(tuple(r) for r in typed_records(lines, list(MARKET_COLUMNS), {}, block_lines=7).collect())
    by_file = {}
    for r in sorted(lines.select("file_id", "line_no", "line").collect()):
        by_file.setdefault(r["file_id"], []).append(r["line"])
    assert got == python_csv(by_file)


def test_typed_model_report_counts_null_prices(spark):
    texts = ["make_name,model_name,price,year", "Ford,Focus,100,2019", "Ford,Focus,x,2019.0", ",Focus,5,2018",
             "make_name,model_name,price,year"]
    df = spark.createDataFrame([(i, "model", 1, i + 1, t) for i, t in enumerate(texts)],
                               "line_id long, feed string, file_id long, line_no int, line string")
    from lotlens.operators import models
    from lotlens.schema import MODEL_COLUMNS, MODEL_HEADER
    recs = typed_records(df, list(MODEL_COLUMNS), {"price": parse_double, "year": parse_int},
                         skip_records=(MODEL_HEADER,))
    rep = {(r["make_name"], r["model_name"]): tuple(r)[2:] for r in models.model_report(recs.drop("file_id")).collect()}
    assert rep == {("Ford", "Focus"): (2, 100.0, 100.0, 100.0, [2019]), (None, "Focus"): (1, 5.0, 5.0, 5.0, [2018])}


def test_csv_records_random_files_match_python_csv(spark):
    from hypothesis import HealthCheck, given, settings, strategies as st

    # Made-up CSV text assembled from fragments that stress quoting and line breaks. A CR only
    # appears before an LF: Python's csv module also breaks records at a lone CR, which the file
    # model here treats as an ordinary character (see test_lone_cr_is_text).
    fragment = st.sampled_from(["a", "b c", ",", '"', '""', "\n", "\r\n", " ", "x,y", "é", ""])
    field = st.lists(fragment, max_size=4).map("".join)
    quoted = field.map(lambda f: '"' + f.replace('"', '""') + '"')
    record = st.lists(st.one_of(field, quoted), min_size=1, max_size=6).map(",".join)
    files = st.lists(st.lists(record, min_size=1, max_size=6).map("\n".join), min_size=1, max_size=3)

    @settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
    @given(files, st.sampled_from([1, 2, 5, 1 << 16]))
    def check(texts, block):
        rows, by_file = [], {}
        for fid, text in enumerate(texts):
            lines = (MARKET_HEADER + "\n" + text).split("\n")
            by_file[fid] = lines
            rows += [(fid * 1000 + i, "market", fid, i + 1, line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "line_id long, feed string, file_id long, line_no int, line string")
        got = typed_records(df, list(MARKET_COLUMNS), {}, block_lines=block)
        assert Counter(tuple(r) for r in got.collect()) == python_csv(by_file)

    check()


def test_lone_cr_is_text(spark):
    # Made-up lines: a CR inside a line is text; a CR ending a line belongs to its line break.
    texts = [MARKET_HEADER, 'a\rb,1,"x"\ry,2,2019\r']
    got = typed_records(lines_df(spark, texts), list(MARKET_COLUMNS), {}).collect()
    assert [tuple(r) for r in got] == [(1, "a\rb", "1", "x\ry", "2", "2019")]


def _py_records(spark, folder, feed, width):
    """Records of one extract feed parsed by Python's csv module (header and blank lines skipped)."""
    lines = spark.read.parquet(f"{folder}/extract_lines.parquet").where(f"feed = '{feed}'")
    by_file = {}
    for r in sorted(lines.select("file_id", "line_no", "line").collect()):
        by_file.setdefault(r["file_id"], []).append(r["line"])
    out = []
    for texts in by_file.values():
        for i, rec in enumerate(csv.reader(io.StringIO("\n".join(texts), newline=""))):
            if i and rec:
                out.append([(v if v != "" else None) for v in rec[:width]] + [None] * max(0, width - len(rec)))
    return out


def _py_int(text):
    import re
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    value = int(text)
    return value if -2 ** 31 <= value < 2 ** 31 else None


def _py_float(text):
    import re
    if text is None:
        return None
    if re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text) or \
            re.fullmatch(r"(?i)\s*[+-]?(nan|inf|infinity)\s*", text):
        return float(text)
    return None


def _py_mean(values):
    from decimal import ROUND_HALF_UP, Decimal
    exact = sum(Decimal(repr(v)) for v in values) / Decimal(len(values))
    return float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_typed_csv_model_report_brute_force(spark, sf001):
    from lotlens.schema import MODEL_HEADER
    groups = {}
    for make, model, price, year in _py_records(spark, sf001, "model", 4):
        if [make, model, price, year] == MODEL_HEADER.split(","):
            continue
        groups.setdefault((make, model), []).append((_py_float(price), _py_int(year)))
    expected = set()
    for (make, model), rows in groups.items():
        prices = [p for p, _ in rows if p is not None]
        assert all(p == p and abs(p) != float("inf") for p in prices)
        years = tuple(sorted({y for _, y in rows if y is not None}))
        expected.add((make, model, len(rows), min(prices) if prices else None, max(prices) if prices else None,
                      _py_mean(prices) if prices else None, years))
    got = {tuple(r[:6]) + (tuple(r[6]),) for r in extracts.model_report_typed_csv(spark, sf001).collect()}
    assert got == expected


def test_typed_csv_market_report_brute_force(spark, sf001):
    from collections import Counter as Bag
    stop = {"the", "and", "with", "for", "from", "this", "that", "your", "you", "all", "are"}
    groups = {}
    for city, days, desc, price, year in _py_records(spark, sf001, "market", 5):
        days, price, year = _py_int(days), _py_float(price), _py_int(year)
        if days is None or year is None or price is None or price != price:
            continue
        band = "basso" if price < 20000 else "alto" if price > 50000 else "medio"
        g = groups.setdefault((city, year, band), [[], Bag()])
        g[0].append(days)
        for t in (desc or "").lower().split(" "):
            if len(t) > 1 and t.isalpha() and t not in stop:
                g[1][t] += 1
    expected = set()
    for key, (days, words) in groups.items():
        top = tuple(w for w, _ in sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))[:3])
        expected.add(key + (len(days), _py_mean(days), top))
    got = {tuple(r[:5]) + (tuple(r[5]),) for r in extracts.market_report_typed_csv(spark, sf001).collect()}
    assert got == expected


def test_typed_csv_rejects_brute_force(spark, sf001):
    from lotlens.schema import MODEL_HEADER
    expected = Counter()
    for feed, names, width in (("market", ("daysonmarket", "price", "year"), 5), ("model", ("price", "year"), 4)):
        cols = list(MARKET_COLUMNS) if feed == "market" else ["make_name", "model_name", "price", "year"]
        for rec in _py_records(spark, sf001, feed, width):
            if feed == "model" and rec == MODEL_HEADER.split(","):
                continue
            for name in names:
                text = rec[cols.index(name)]
                parsed = _py_int(text) if name in ("daysonmarket", "year") else _py_float(text)
                if text is not None and parsed is None:
                    expected[(feed, name, text)] += 1
    got = Counter((r["feed"], r["field"], r["text"]) for r in extracts.typed_csv_rejects(spark, sf001).collect())
    assert got == expected and sum(got.values()) > 0
