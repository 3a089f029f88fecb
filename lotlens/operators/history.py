"""Rows of the same listing from several deliveries, put in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def latest_rows(listings: DataFrame) -> DataFrame:
    """One whole row per ``listing_id``: the one received last.

    If different rows share the latest time, the greatest counts, compared column by column (nulls
    lowest, NaN highest), so the result depends neither on order nor on repeats. Partial maxima are
    taken before the shuffle, so a listing with very many rows is no burden.
    """
    row = F.struct("received_at", F.struct(*listings.columns).alias("row"))
    return listings.groupBy("listing_id").agg(F.max(row).alias("_last")).select("_last.row.*")


def price_changes(listings: DataFrame) -> DataFrame:
    """(listing_id, changed_at, old_price, new_price): each moment at which a listing's price differs
    from its price before. Rows without a price are left out; of several prices at one moment the
    lowest counts.

    Changes are found inside each month first and then between the months of a listing, so that a
    listing with very many rows is spread over tasks.
    """
    priced = listings.where(F.col("price").isNotNull() & ~F.isnan("price"))
    moments = (priced.groupBy("listing_id", "received_at").agg(F.min("price").alias("price"))
               .withColumn("month", F.date_trunc("month", "received_at")))
    in_month = Window.partitionBy("listing_id", "month").orderBy("received_at")
    inside = moments.select("listing_id", F.col("received_at").alias("changed_at"),
                            F.lag("price").over(in_month).alias("old_price"), F.col("price").alias("new_price"))
    months = moments.groupBy("listing_id", "month").agg(
        F.min("received_at").alias("changed_at"), F.min_by("price", "received_at").alias("new_price"),
        F.max_by("price", "received_at").alias("last_price"))
    by_month = Window.partitionBy("listing_id").orderBy("month")
    between = months.select("listing_id", "changed_at", F.lag("last_price").over(by_month).alias("old_price"), "new_price")
    return inside.unionByName(between).where("old_price <> new_price")
