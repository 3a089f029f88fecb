"""Cleaning rules for raw listings.

A raw row is rejected at its first failing rule, in this order:

1. ``incomplete`` -- one of the seven working columns is null, or the price is NaN;
2. ``blank_name`` -- make or model name is empty once white space is stripped;
3. ``bad_price``  -- price is not above zero;
4. ``bad_year``   -- model year outside 1950..2025.

Kept rows are unchanged (no trimming, case kept) and repeats stay. All rules are row-local,
so cleaning is one filter with no shuffle; the null tests and range tests reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lotlens.functions.text import is_blank
from lotlens.schema import WORK_COLUMNS, YEAR_MAX, YEAR_MIN

RULES = ((1, "incomplete"), (2, "blank_name"), (3, "bad_price"), (4, "bad_year"), (5, "kept"))
NAME_COLUMNS = ("make_name", "model_name")


def missing(column: str) -> Column:
    """True when the value is null; for the price also when it is NaN."""
    c = F.col(column)
    return (c.isNull() | F.isnan(c)) if column == "price" else c.isNull()


def complete(columns=WORK_COLUMNS) -> Column:
    """True when none of ``columns`` is missing."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if c == "price":
            cond = cond & ~F.isnan(F.col(c))
    return cond


def named(columns=NAME_COLUMNS) -> Column:
    """True unless a name is blank; a null name is not blank."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.coalesce(is_blank(c), F.lit(False))
    return cond


def positive_price() -> Column:
    """True when the price is a number above zero."""
    p = F.col("price")
    return (p > 0) & ~F.isnan(p)


def year_in_range(lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> Column:
    """True when the model year is within ``lo..hi``, both ends included."""
    return F.col("year").between(lo, hi)


def drop_incomplete(df: DataFrame, columns=WORK_COLUMNS) -> DataFrame:
    """Keep rows where none of ``columns`` is null (and the price is not NaN)."""
    return df.where(complete(columns))


def drop_blank_names(df: DataFrame, columns=NAME_COLUMNS) -> DataFrame:
    """Drop rows whose make or model name is empty or only white space."""
    return df.where(named(columns))


def keep_positive_price(df: DataFrame) -> DataFrame:
    """Keep rows with a price above zero; null and NaN prices go."""
    return df.where(positive_price())


def keep_year_range(df: DataFrame, lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> DataFrame:
    """Keep rows whose model year lies in ``lo..hi``; null years go."""
    return df.where(year_in_range(lo, hi))


def rejection_step(lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> Column:
    """The step at which a row leaves the funnel: 1..4 for the rules, 5 when kept."""
    return (F.when(~complete(), 1)
            .when(~named(), 2)
            .when(~positive_price(), 3)
            .when(~F.coalesce(year_in_range(lo, hi), F.lit(False)), 4)
            .otherwise(5))


def passes_rules(lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> Column:
    """True for rows that no rule rejects."""
    return complete() & named() & positive_price() & year_in_range(lo, hi)


def clean_listings(df: DataFrame, lo: int = YEAR_MIN, hi: int = YEAR_MAX) -> DataFrame:
    """The cleaned listing table: the seven columns of the rows that pass every rule."""
    return df.select(*WORK_COLUMNS).where(passes_rules(lo, hi))
