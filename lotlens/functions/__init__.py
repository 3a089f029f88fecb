"""Column expressions: every function here returns a ``pyspark.sql.Column``."""

from lotlens.functions.bands import price_band
from lotlens.functions.numeric import rounded_mean, exact_mean_parts, finish_mean, merge_mean_parts
from lotlens.functions.text import ascii_words, content_words, is_blank, strip_ws, WS_CLASS
from lotlens.functions.parsing import parse_int, parse_finite_double, parse_double, parse_digits
from lotlens.functions.formatting import join_list, plain_double, model_report_line, market_report_line

__all__ = [
    "price_band", "rounded_mean", "exact_mean_parts", "finish_mean", "merge_mean_parts", "ascii_words", "content_words",
    "is_blank", "strip_ws", "WS_CLASS", "parse_int", "parse_finite_double", "parse_double",
    "parse_digits", "join_list", "plain_double", "model_report_line", "market_report_line",
]
