"""What a car should cost: expected prices, and dealers compared with one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lotlens.functions.numeric import exact_mean_parts, finish_mean, merge_mean_parts
from lotlens.schema import MODEL_KEYS

# Share of the variance of years and mileages that rounding can leave when one follows from the other.
_DEPENDENT = 1e-11


def price_estimates(listings: DataFrame, least: int = 10) -> DataFrame:
    """The price of each listing beside the one its model's year and mileage lead to expect.

    The logarithm of the price is fitted as a + b * year + c * mileage within each model, by least
    squares. One aggregation gives means, variances and covariances, from which the coefficients
    follow, so no model's rows are gathered. ``expected_price`` and ``price_ratio`` are null for
    models with fewer than ``least`` rows, or whose years and mileages leave the fit open. Rows
    without a finite price above zero and a finite mileage are left out.
    """
    finite = [F.abs(c) < F.lit(float("inf")) for c in ("price", "mileage")]  # false for NaN, null for null
    cars = listings.where(finite[0] & finite[1] & (F.col("price") > 0)).withColumn("log_price", F.log("price"))
    pairs = (("year", "year"), ("mileage", "mileage"), ("year", "mileage"), ("year", "log_price"), ("mileage", "log_price"))
    fits = cars.groupBy(*MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in ("year", "mileage", "log_price")],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs])
    spread = F.col("year_year") * F.col("mileage_mileage")
    rest = spread - F.col("year_mileage") * F.col("year_mileage")
    per_year = F.col("year_log_price") * F.col("mileage_mileage") - F.col("mileage_log_price") * F.col("year_mileage")
    per_mile = F.col("mileage_log_price") * F.col("year_year") - F.col("year_log_price") * F.col("year_mileage")
    fits = fits.where((F.col("n") >= least) & (rest > spread * _DEPENDENT)).select(
        *MODEL_KEYS, (per_year / rest).alias("per_year"), (per_mile / rest).alias("per_mile"),
        "mean_year", "mean_mileage", "mean_log_price")
    expected = F.exp(F.col("mean_log_price") + F.col("per_year") * (F.col("year") - F.col("mean_year"))
                     + F.col("per_mile") * (F.col("mileage") - F.col("mean_mileage")))
    found = cars.join(fits, list(MODEL_KEYS), "left").withColumn("expected_price", expected)
    return found.select("listing_id", *MODEL_KEYS, "price", "expected_price",
                        (F.col("price") / F.col("expected_price")).alias("price_ratio"))


def _minus(total: str, own: str) -> Column:
    """Price sum of a group without a dealer's own cars; exact unless a price is beyond decimals."""
    exact = F.col(f"{total}_exact") - F.col(f"{own}_exact")
    return F.when(F.col(f"{total}_beyond") == 0, exact.cast("double")).otherwise(F.col(total) - F.col(own))


def dealer_report(listings: DataFrame) -> DataFrame:
    """Per dealer (``sp_id``): cars, models, value, mean days on market, and the price level.

    ``price_level`` divides the prices of the dealer's cars by the mean prices of like cars (same
    make, model and year) at other dealers, summed over the ``num_compared`` cars that have any.
    Cars are summed per dealer and kind first; what others ask is the sum of the kind less the
    dealer's own part, so like cars are never paired. Rows without a dealer are left out.
    """
    kind = (*MODEL_KEYS, "year")
    exact = F.col("price").try_cast("decimal(28,10)")

    def sums(value: Column, digits: Column, beyond: Column, name: str) -> list[Column]:
        return [F.sum(value).alias(name), F.coalesce(F.sum(digits), F.lit(0)).alias(f"{name}_exact"), F.sum(beyond).alias(f"{name}_beyond")]

    own = listings.where("sp_id is not null").groupBy("sp_id", *kind).agg(
        F.count(F.lit(1)).alias("n"), *sums(F.col("price"), exact, F.when(exact.isNull(), 1).otherwise(0), "own"),
        *exact_mean_parts("daysonmarket", "days"))
    all_of_kind = own.groupBy(*kind).agg(F.sum("n").alias("n_all"), *sums(F.col("own"), F.col("own_exact"), F.col("own_beyond"), "all"))
    both = own.join(all_of_kind, list(kind)).withColumn("alike", F.col("n_all") > F.col("n"))
    usual = F.when(F.col("alike"), F.col("n") * _minus("all", "own") / (F.col("n_all") - F.col("n")))
    models = both.withColumn("usual", usual).groupBy("sp_id", *MODEL_KEYS).agg(
        F.sum("n").alias("n"), F.sum("own").alias("own"), F.sum(F.when(F.col("alike"), F.col("n")).otherwise(0)).alias("compared"),
        F.sum(F.when(F.col("alike"), F.col("own"))).alias("asked"), F.sum("usual").alias("usual"), *merge_mean_parts("days"))
    dealers = models.groupBy("sp_id").agg(
        F.sum("n").alias("num_cars"), F.count(F.lit(1)).alias("num_models"), F.sum("own").alias("stock_value"),
        F.sum("compared").alias("num_compared"), F.sum("asked").alias("asked"), F.sum("usual").alias("usual"), *merge_mean_parts("days"))
    return dealers.select("sp_id", "num_cars", "num_models", "stock_value", finish_mean("days").alias("avg_daysonmarket"),
                          "num_compared", (F.col("asked") / F.col("usual")).alias("price_level"))
