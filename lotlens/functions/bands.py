"""Price bands."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from lotlens.schema import BAND_HIGH, BAND_LOW, BAND_MID, PRICE_HIGH, PRICE_LOW

EDGES = ("middle", "up", "down")


def price_band(price: Column | str, low: float = PRICE_LOW, high: float = PRICE_HIGH,
               edges: str = "middle") -> Column:
    """Label a price 'basso', 'medio' or 'alto'.

    ``edges`` says where a price equal to a threshold goes:
    ``middle`` keeps both thresholds in 'medio' (low <= p <= high),
    ``up`` moves ``high`` into 'alto' (low <= p < high), and
    ``down`` moves ``low`` into 'basso' (low < p <= high).
    A null or NaN price has no band.
    """
    p = F.col(price) if isinstance(price, str) else price
    if edges == "middle":
        is_low, is_high = p < low, p > high
    elif edges == "up":
        is_low, is_high = p < low, p >= high
    elif edges == "down":
        is_low, is_high = p <= low, p > high
    else:
        raise ValueError(f"edges must be one of {EDGES}, not {edges!r}")
    return (F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
            .when(is_low, F.lit(BAND_LOW))
            .when(is_high, F.lit(BAND_HIGH))
            .otherwise(F.lit(BAND_MID)))
