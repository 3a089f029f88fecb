"""Records from raw extract lines split on bare commas.

These are the rules of the simple line-oriented readers: a line is one record, commas split
fields whatever quotes say, and fields are typed strictly. Every step is row-local (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lotlens.functions.parsing import parse_digits, parse_finite_double, parse_int
from lotlens.functions.text import strip_ws
from lotlens.schema import MARKET_COLUMNS, MARKET_HEADER, MODEL_COLUMNS, MODEL_HEADER

REJECT_REASONS = ("header", "blank", "few_fields", "bad_days", "bad_price", "bad_year")
MODEL_REJECT_REASONS = ("header", "field_count", "bad_price", "bad_year")


def _parts(text: Column) -> Column:
    return F.split(text, ",", -1)


def split_fields(lines: DataFrame, names=MARKET_COLUMNS, arity: str = "at_least",
                 strip: bool = True) -> DataFrame:
    """(line_id, names...) as text from lines split on every comma.

    ``strip`` removes surrounding white space first and drops lines left empty.
    ``arity='at_least'`` keeps lines with at least len(names) fields and takes the first ones;
    ``arity='exact'`` keeps lines with exactly that many.
    """
    n = len(names)
    text = strip_ws(F.col("line")) if strip else F.col("line")
    parts = lines.select("line_id", text.alias("_t")).select("line_id", "_t", _parts(F.col("_t")).alias("_p"))
    if strip:
        parts = parts.where(F.col("_t") != "")
    size_ok = F.size("_p") >= n if arity == "at_least" else F.size("_p") == n
    return parts.where(size_ok).select("line_id", *[F.col("_p")[i].alias(c) for i, c in enumerate(names)])


def valid_market_records(fields: DataFrame, digits_only: bool = False) -> DataFrame:
    """(line_id, city, daysonmarket, description, price, year) for split rows whose days and
    year are integers and price a finite number. ``digits_only`` also rejects signed days."""
    days = parse_digits("daysonmarket") if digits_only else parse_int("daysonmarket")
    typed = fields.select("line_id", "city", days.alias("daysonmarket"), "description",
                          parse_finite_double("price").alias("price"), parse_int("year").alias("year"))
    return typed.where(F.col("daysonmarket").isNotNull() & F.col("price").isNotNull() & F.col("year").isNotNull())


def valid_model_records(lines: DataFrame) -> DataFrame:
    """(line_id, make_name, model_name, price, year) for lines of exactly four comma fields
    whose price is a finite number and year an integer."""
    fields = split_fields(lines, MODEL_COLUMNS, arity="exact", strip=False)
    typed = fields.select("line_id", "make_name", "model_name",
                          parse_finite_double("price").alias("price"), parse_int("year").alias("year"))
    return typed.where(F.col("price").isNotNull() & F.col("year").isNotNull())


def market_line_reasons(lines: DataFrame, digits_only: bool = False) -> DataFrame:
    """(line_id, reason) for every line: the first rule it fails, or null when it is a record."""
    t = strip_ws(F.col("line"))
    p = _parts(t)
    days = parse_digits(p[1]) if digits_only else parse_int(p[1])
    reason = (F.when(t == MARKET_HEADER, "header")
              .when(t == "", "blank")
              .when(F.size(p) < len(MARKET_COLUMNS), "few_fields")
              .when(days.isNull(), "bad_days")
              .when(parse_finite_double(p[3]).isNull(), "bad_price")
              .when(parse_int(p[4]).isNull(), "bad_year"))
    return lines.select("line_id", reason.alias("reason"))


def market_line_rejects(lines: DataFrame, digits_only: bool = False) -> DataFrame:
    """(line_id, reason) for the lines that do not become market records."""
    return market_line_reasons(lines, digits_only).where(F.col("reason").isNotNull())


def model_line_rejects(lines: DataFrame) -> DataFrame:
    """(line_id, reason) for model-extract lines that the line-based model report cannot use:
    'header' (the line equals the header), 'field_count' (not exactly four bare-comma fields),
    'bad_price' or 'bad_year' (the field does not parse), whichever applies first."""
    p = _parts(F.col("line"))
    reason = (F.when(F.col("line") == MODEL_HEADER, "header")
              .when(F.size(p) != len(MODEL_COLUMNS), "field_count")
              .when(parse_finite_double(p[2]).isNull(), "bad_price")
              .when(parse_int(p[3]).isNull(), "bad_year"))
    return lines.select("line_id", reason.alias("reason")).where(F.col("reason").isNotNull())
