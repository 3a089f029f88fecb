"""How long listings stay on the market, and how many are on it on any day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lotlens.schema import MODEL_KEYS


def stock_over_time(listings: DataFrame) -> DataFrame:
    """(city, first_day, last_day, num_listings): runs of days on which a city has equally many
    listings on sale, days without any left out.

    A listing is on sale from the earliest to the latest day of all its dates, in the city of its
    latest row. Only arrivals and departures are counted, not the days between them, so a window
    over a city holds at most one row a day, however many listings the city has.
    """
    latest = F.max(F.struct("received_at", F.struct(*listings.columns).alias("row")))
    spans = listings.groupBy("listing_id").agg(
        latest["row"]["city"].alias("city"),
        F.to_date(F.min(F.least("listed_date", "received_at"))).alias("first_day"),
        F.to_date(F.max(F.greatest("listed_date", "received_at"))).alias("last_day"))
    moves = spans.where("first_day is not null").select("city", F.explode(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("n")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("n")))).alias("move"))
    changes = moves.groupBy("city", "move.day").agg(F.sum("move.n").alias("n")).where("n <> 0")
    by_day = Window.partitionBy("city").orderBy("day")
    runs = changes.select("city", F.col("day").alias("first_day"),
                          F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
                          F.sum("n").over(by_day).alias("num_listings"))
    return runs.where("num_listings > 0")


def time_to_sale(listings: DataFrame, latest: DataFrame, sold_after: int = 30,
                 limits: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per model the Kaplan-Meier estimates of the share of cars still unsold after ``limits`` days.

    A listing not seen for more than ``sold_after`` days before the time in ``latest`` (one row,
    one column) was sold after ``daysonmarket`` days; any other was still unsold then. Rows with a
    negative or missing ``daysonmarket`` are left out. Listings are counted per day first, so a
    model's window and list hold at most one entry a day.
    """
    latest = latest.toDF("latest")
    sold = F.col("received_at") < F.col("latest") - F.expr(f"interval {sold_after} days")
    # one row, whatever the data
    days = (listings.where("daysonmarket >= 0").crossJoin(F.broadcast(latest))
            .groupBy(*MODEL_KEYS, F.col("daysonmarket").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(sold).alias("sold")))
    at_risk = F.sum("n").over(Window.partitionBy(*MODEL_KEYS).orderBy(F.desc("day")))
    steps = days.withColumn("at_risk", at_risk)
    sales = F.when((F.col("sold") > 0) & (F.col("day") <= max(limits)), F.struct("day", "sold", "at_risk"))
    models = steps.groupBy(*MODEL_KEYS).agg(F.sum("n").alias("num_listings"), F.sum("sold").alias("num_sold"),
                                            F.array_sort(F.collect_list(sales)).alias("sales"))
    shares = [F.expr(f"aggregate(filter(sales, s -> s.day <= {limit}), 1D, (share, s) -> share * (1 - s.sold / s.at_risk))")
              .alias(f"unsold_{limit}") for limit in limits]
    return models.select(*MODEL_KEYS, "num_listings", "num_sold", *shares)
