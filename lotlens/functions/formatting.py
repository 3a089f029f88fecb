"""Text renderings of report rows."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_list(array: Column | str, sep: str = ",") -> Column:
    """Render an array as one string; an empty array gives ''."""
    return F.array_join(_col(array).cast("array<string>"), sep)


def plain_double(value: Column | str) -> Column:
    """The shortest decimal that reads back as the same double, never in exponent form,
    with at least one decimal place: 10000.0, 20000.5, 12500000.0, 20.33.

    A double converts to decimal through its shortest representation, so the digits are
    exact; trailing zeros are then trimmed.
    """
    v = _col(value)
    as_dec = v.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(as_dec, r"0+$", "")
    plain = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    large = F.abs(v).between(1e15, 1.8e308)
    # below a thousandth a double is written as 1.25E-20: move its digits behind the zeros
    text, power = v.cast("double").cast("string"), r"^(-?)(\d)\.(\d+)E-(\d+)$"
    sign, first, rest, zeros = (F.regexp_extract(text, power, i) for i in range(1, 5))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), zeros.try_cast("int") - 1), first, F.regexp_replace(rest, "^0$", ""))
    return (F.when(large, F.format_string("%.1f", v.cast("double"))).when(text.rlike(power), small)
            .otherwise(F.coalesce(plain, v.cast("string"))))


def model_report_line() -> Column:
    """``make#model<TAB>Numero totale auto: N, Prezzo minimo: X, Prezzo massimo: Y,
    Prezzo medio: Z, Anni: [y1,y2]`` for a model report row."""
    return F.concat(
        F.col("make_name"), F.lit("#"), F.col("model_name"), F.lit("\t"),
        F.lit("Numero totale auto: "), F.col("num_cars").cast("string"),
        F.lit(", Prezzo minimo: "), plain_double("min_price"),
        F.lit(", Prezzo massimo: "), plain_double("max_price"),
        F.lit(", Prezzo medio: "), F.format_string("%.2f", F.col("avg_price")),
        F.lit(", Anni: ["), join_list("years"), F.lit("]"),
    ).alias("line")


def market_report_line() -> Column:
    """city, year, band, count, mean days and comma-joined top words, separated by tabs."""
    return F.concat_ws(
        "\t",
        F.coalesce(F.col("city"), F.lit("")),
        F.col("year").cast("string"),
        F.col("price_band"),
        F.col("num_cars").cast("string"),
        plain_double("avg_daysonmarket"),
        join_list("top_words"),
    ).alias("line")
