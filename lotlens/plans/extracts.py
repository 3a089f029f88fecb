"""Jobs over the raw text lines of the CSV extracts (table ``extract_lines``).

Three readers are offered for feeds of different quality: a strict line reader (exactly N
bare-comma fields), a lenient one (strip, at least N fields) and a real CSV reader (quoted
fields, multi-line records, fixed positional schema; see ``operators.csv_records``).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from lotlens.functions.parsing import parse_double, parse_finite_double, parse_int
from lotlens.functions.text import ASCII_RULE, CONTENT_RULE, SPACE_RULE
from lotlens.operators import lines as L
from lotlens.operators import market, models
from lotlens.operators.csv_records import typed_records, unparsed_fields
from lotlens.plans import oracle_sql as sql
from lotlens.schema import MARKET_COLUMNS, MARKET_HEADER, MARKET_KEYS, MODEL_COLUMNS, MODEL_HEADER
from lotlens.session import fresh_folder
from lotlens.sources.lines import read_extract_lines, read_lines as drop_headers, read_text_lines
from lotlens.sources.versions import read_latest, write_version

_WS = sql.WS
_INT = f"'{_WS}*[+-]?[0-9]+{_WS}*'"
_DEC = f"'{_WS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {_INT}) THEN TRY_CAST({_strip(x)} AS INTEGER) END)"


def _digits(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _dec(x: str) -> str:
    v = f"(CASE WHEN regexp_full_match({x}, {_DEC}) THEN TRY_CAST({_strip(x)} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


READ_LINES_SQL = (f"SELECT line_id, line FROM extract_lines WHERE feed = 'market' "
                  f"AND line <> '{MARKET_HEADER}'")
SPLIT_FIELDS_SQL = f"""
SELECT line_id, p[1] AS city, p[2] AS daysonmarket, p[3] AS description, p[4] AS price, p[5] AS year
FROM (SELECT line_id, string_split({_strip('line')}, ',') AS p, {_strip('line')} AS t
      FROM extract_lines WHERE feed = 'market') s
WHERE t <> '' AND len(p) >= 5
"""
VALID_MARKET_RECORDS_SQL = f"""
SELECT * FROM (SELECT line_id, city, {_int('daysonmarket')} AS daysonmarket, description,
                      {_dec('price')} AS price, {_int('year')} AS year FROM ({SPLIT_FIELDS_SQL}) f) v
WHERE daysonmarket IS NOT NULL AND price IS NOT NULL AND year IS NOT NULL
"""
VALID_MODEL_RECORDS_SQL = f"""
SELECT * FROM (SELECT line_id, p[1] AS make_name, p[2] AS model_name, {_dec('p[3]')} AS price,
                      {_int('p[4]')} AS year
               FROM (SELECT line_id, string_split(line, ',') AS p FROM extract_lines WHERE feed = 'model') s
               WHERE len(p) = 4) v
WHERE price IS NOT NULL AND year IS NOT NULL
"""
_T = _strip("line")
MARKET_LINE_REJECTS_SQL = f"""
SELECT line_id, reason FROM (
  SELECT line_id, CASE WHEN {_T} = '{MARKET_HEADER}' THEN 'header' WHEN {_T} = '' THEN 'blank'
    WHEN len(string_split({_T}, ',')) < 5 THEN 'few_fields'
    WHEN {_int(f"string_split({_T}, ',')[2]")} IS NULL THEN 'bad_days'
    WHEN {_dec(f"string_split({_T}, ',')[4]")} IS NULL THEN 'bad_price'
    WHEN {_int(f"string_split({_T}, ',')[5]")} IS NULL THEN 'bad_year' END AS reason
  FROM extract_lines WHERE feed = 'market') r
WHERE reason IS NOT NULL
"""
MODEL_LINE_REJECTS_SQL = f"""
SELECT line_id, reason FROM (
  SELECT line_id, CASE WHEN line = '{MODEL_HEADER}' THEN 'header'
    WHEN len(string_split(line, ',')) <> 4 THEN 'field_count'
    WHEN {_dec("string_split(line, ',')[3]")} IS NULL THEN 'bad_price'
    WHEN {_int("string_split(line, ',')[4]")} IS NULL THEN 'bad_year' END AS reason
  FROM extract_lines WHERE feed = 'model') r
WHERE reason IS NOT NULL
"""
MODEL_REPORT_FROM_LINES_SQL = sql.model_report_from(
    f"SELECT make_name, model_name, price, year FROM ({VALID_MODEL_RECORDS_SQL}) v")
MARKET_REPORT_FROM_LINES_SQL = sql.market_report_from(
    f"SELECT city, daysonmarket, description, price, year FROM ({VALID_MARKET_RECORDS_SQL}) v",
    sql.BAND_UP, sql.ASCII_WORDS)
MARKET_REPORT_STRICT_LINES_SQL = sql.market_report_from(f"""
SELECT * FROM (SELECT p[1] AS city, {_digits('p[2]')} AS daysonmarket, p[3] AS description,
                      {_dec('p[4]')} AS price, {_int('p[5]')} AS year
               FROM (SELECT string_split(line, ',') AS p FROM extract_lines
                     WHERE feed = 'market' AND line <> '{MARKET_HEADER}') s WHERE len(p) = 5) v
WHERE daysonmarket IS NOT NULL AND price IS NOT NULL AND year IS NOT NULL""", sql.BAND_DOWN)


def lenient_market_report(lines: DataFrame) -> DataFrame:
    """The market report of extract lines under lenient rules (see :func:`market_report_from_lines`)."""
    return market.market_report(L.valid_market_records(L.split_fields(lines)), edges="up", words=ASCII_RULE)


def strict_market_report(lines: DataFrame) -> DataFrame:
    """The market report of extract lines under strict rules (see :func:`market_report_strict_lines`)."""
    fields = L.split_fields(drop_headers(lines, MARKET_HEADER), MARKET_COLUMNS, arity="exact", strip=False)
    return market.market_report(L.valid_market_records(fields, digits_only=True), edges="down", words=CONTENT_RULE)


def csv_market_report(lines: DataFrame) -> DataFrame:
    """The market report of extract lines read as CSV (see :func:`market_report_typed_csv`)."""
    recs = typed_records(lines, list(MARKET_COLUMNS), {**MARKET_TYPES, "price": parse_finite_double})
    usable = F.col("daysonmarket").isNotNull() & F.col("year").isNotNull() & F.col("price").isNotNull()
    # The records come out of a shuffle, so they are already spread over the task slots.
    return market.market_report(recs.where(usable).drop("file_id"), words=SPACE_RULE, spread_input=False)


MARKET_VERSIONS = {"script": lenient_market_report, "rdd": strict_market_report, "sql": csv_market_report}


def run_market_version(lines: DataFrame, version: str, out: str) -> str:
    """Write the full market report of extract lines to a new version of ``out``; ``version``
    names the rule set: 'script', 'rdd' or 'sql'."""
    return write_version(MARKET_VERSIONS[version](lines), out)


def compare_market_versions(spark: SparkSession, files: str) -> DataFrame:
    """The market reports of all three rule sets on the same extract files, side by side.

    One row per group that any of them has; the columns of a version that lacks the group are null.
    ``agree`` tells whether all have it with equal counts and mean days (words follow other rules).
    """
    out = fresh_folder(spark, "market-versions")
    figures = ("num_cars", "avg_daysonmarket", "top_words")
    # The numbered lines are stored once, so the files are read once for all versions.
    lines, tagged = read_text_lines(spark, files), []
    for version in MARKET_VERSIONS:
        run_market_version(lines, version, f"{out}/{version}")
        tagged.append(read_latest(spark, f"{out}/{version}").withColumn("_version", F.lit(version)))
    # A report has a group once, so grouping aligns them without joins, null cities included.
    side = functools.reduce(DataFrame.unionByName, tagged).groupBy(*MARKET_KEYS).agg(*[
        F.max(F.when(F.col("_version") == v, F.col(c))).alias(f"{v}_{c}") for v in MARKET_VERSIONS for c in figures])
    first, *others = MARKET_VERSIONS
    same = [F.col(f"{first}_{c}") == F.col(f"{v}_{c}") for v in others for c in figures[:2]]
    return side.withColumn("agree", F.coalesce(functools.reduce(lambda a, b: a & b, same), F.lit(False)))


def market_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the market extract."""
    return read_extract_lines(spark, tables, "market")


def model_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the model extract."""
    return read_extract_lines(spark, tables, "model")


def read_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Market extract lines without any header line."""
    return drop_headers(market_lines(spark, tables), MARKET_HEADER)


def split_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Stripped market lines with at least five bare-comma fields, as text."""
    return L.split_fields(market_lines(spark, tables))


def valid_market_records(spark: SparkSession, tables: str) -> DataFrame:
    """Split market lines whose days, price and year parse."""
    return L.valid_market_records(L.split_fields(market_lines(spark, tables)))


def valid_model_records(spark: SparkSession, tables: str) -> DataFrame:
    """Model lines of exactly four bare-comma fields whose price and year parse."""
    return L.valid_model_records(model_lines(spark, tables))


def market_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """(line_id, reason): market lines that do not become records, with the first rule failed.
    :func:`run_line_quarantine` writes them apart from the accepted records."""
    return L.market_line_rejects(market_lines(spark, tables))


def model_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """(line_id, reason): model lines the line-based model report cannot use, first rule failed."""
    return L.model_line_rejects(model_lines(spark, tables))


def model_report_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Model report over model-extract lines: header lines dropped, exactly four bare-comma
    fields, strictly typed price and year, no other cleaning."""
    records = L.valid_model_records(drop_headers(model_lines(spark, tables), MODEL_HEADER))
    return models.model_report(records)


def market_report_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Market report over stripped market lines with at least five bare-comma fields; 50000 is
    high and words are plain a-z runs."""
    return lenient_market_report(market_lines(spark, tables))


def market_report_strict_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Market report over unstripped market lines with exactly five bare-comma fields and
    unsigned day counts; 20000 is low."""
    return strict_market_report(market_lines(spark, tables))


def run_line_quarantine(spark: SparkSession, tables: str, records_out: str, rejects_out: str) -> DataFrame:
    """Write the usable market records and, apart from them, the rejected lines with their
    reason (new versions of both outputs); returns the count of lines per reason."""
    lines = market_lines(spark, tables)
    reasons = L.market_line_reasons(lines)
    records = L.valid_market_records(L.split_fields(lines))
    write_version(records, records_out)
    write_version(reasons.where(F.col("reason").isNotNull()), rejects_out)
    return reasons.groupBy("reason").count()


# --- the extracts read as CSV with a fixed positional schema ----------------------------------

MARKET_TYPES = {"daysonmarket": parse_int, "price": parse_double, "year": parse_int}
MODEL_TYPES = {"price": parse_finite_double, "year": parse_int}


def read_typed_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The market extract parsed as CSV: (file_id, city, daysonmarket, description, price, year)."""
    return typed_records(market_lines(spark, tables), list(MARKET_COLUMNS), MARKET_TYPES)


def model_report_typed_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Model report over the model extract parsed as CSV; records equal to the header are
    dropped, a null make or model forms its own group, and a record with a null price or year
    still counts."""
    recs = typed_records(model_lines(spark, tables), list(MODEL_COLUMNS), MODEL_TYPES,
                         skip_records=(MODEL_HEADER,))
    return models.model_report(recs.drop("file_id"))


def market_report_typed_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Market report over the market extract parsed as CSV: records without days, year or a
    finite price are dropped; words split on the space character only."""
    return csv_market_report(market_lines(spark, tables))


def typed_csv_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """(feed, file_id, start_no, field, text): numeric fields of both CSV extracts that hold text
    which does not parse, so the owners of a feed can fix it. Header and blank records are
    skipped as the readers skip them."""
    market_bad = unparsed_fields(market_lines(spark, tables), list(MARKET_COLUMNS), MARKET_TYPES)
    model_bad = unparsed_fields(model_lines(spark, tables), list(MODEL_COLUMNS), MODEL_TYPES,
                                skip_records=(MODEL_HEADER,))
    return (market_bad.select(F.lit("market").alias("feed"), "*")
            .unionByName(model_bad.select(F.lit("model").alias("feed"), "*")))
