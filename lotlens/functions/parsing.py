"""Typing of text fields cut from extract lines.

Numbers are accepted the way a strict line parser accepts them: optional surrounding white
space, an optional sign, digits; decimals may carry a fraction and an exponent. '2019.0' is not
an integer. Anything else gives null, so a bad field never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from lotlens.functions.text import WS_CLASS, strip_ws

_INT = rf"^{WS_CLASS}*[+-]?[0-9]+{WS_CLASS}*\z"
_DEC = rf"^{WS_CLASS}*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{WS_CLASS}*\z"
_SPECIAL = rf"(?i)^{WS_CLASS}*[+-]?(?:nan|inf|infinity){WS_CLASS}*\z"
_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str) -> Column:
    """An int from optional sign and digits with surrounding white space; else null."""
    t = _col(text)
    return F.when(t.rlike(_INT), strip_ws(t).try_cast("int"))


def parse_digits(text: Column | str) -> Column:
    """An int from a field made only of the digits 0-9 (no sign, no spaces); else null."""
    t = _col(text)
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def parse_finite_double(text: Column | str) -> Column:
    """A finite double from a decimal number (fraction and exponent allowed); else null."""
    t = _col(text)
    v = F.when(t.rlike(_DEC), strip_ws(t).try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_double(text: Column | str) -> Column:
    """Like :func:`parse_finite_double`, but 'nan', 'inf' and 'infinity' (any case) parse too."""
    t = _col(text)
    special = strip_ws(t)
    return (F.when(t.rlike(_DEC), strip_ws(t).try_cast("double"))
            .when(t.rlike(_SPECIAL), F.regexp_replace(F.lower(special), "infinity", "inf")
                  .try_cast("double")))
