"""Values that mean the same although they are written differently: vehicle numbers and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lotlens.functions.text import is_blank, strip_ws
from lotlens.schema import MODEL_KEYS

VIN_LENGTH = 17


def _state(links: DataFrame) -> tuple:
    """Number and content of links, to see whether a step changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, first): the smallest number that links (columns ``a``, ``b``) connect each number to.

    Every number hangs itself and its larger neighbours on its smallest neighbour, in turn, until
    each group is a star. That takes about as many steps as the longest chain has binary digits. Each
    step is checkpointed, so lineage stays short and a lost executor costs one step at most.
    """
    pair = (F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    star = links.where("a <> b").select(*pair).distinct().checkpoint()
    before = None
    while (state := _state(star)) != before:
        before = state
        ends = star.unionByName(star.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = ends.groupBy("high").agg(F.min("low").alias("near"))
        lowest = lowest.select("high", F.least("high", "near").alias("root"))
        hung = ends.where("low > high").join(lowest, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        lowest = hung.groupBy("high").agg(F.min("low").alias("root"))
        kept = hung.join(lowest, "high")
        star = (kept.select(F.col("low").alias("high"), F.col("root").alias("low"))
                .unionByName(lowest.select("high", F.col("root").alias("low")))
                .where("high <> low").distinct().checkpoint())
    return star.select(F.col("high").alias("member"), F.col("low").alias("first")).unionByName(
        star.select(F.col("low").alias("member"), F.col("low").alias("first")).distinct())


def same_cars(listings: DataFrame) -> DataFrame:
    """(listing_id, car_id, num_listings) of the listings that share their car with another one.

    Listings are the same car if their vehicle numbers are equal, ignoring case and outer white
    space, or differ in one place while make, model and year agree; this carries over from one to
    the next. ``car_id`` is the smallest listing of the car. Numbers of another length than 17 do
    not count.

    Numbers that differ in one place agree once that place is left out. Each number is thus looked
    up under 17 keys, never compared with all others, and those under one key, at most one for
    each sign, are linked to the first of them.
    """
    vin = F.lower(strip_ws("vin"))
    cars = listings.where(F.char_length(strip_ws("vin")) == VIN_LENGTH).select("listing_id", vin.alias("vin"), *MODEL_KEYS, "year")
    owners = cars.select("vin", "listing_id").distinct()
    first = owners.groupBy("vin").agg(F.min("listing_id").alias("first"))
    shared = owners.join(first, "vin").select(F.col("listing_id").alias("a"), F.col("first").alias("b"))

    kinds = cars.select("vin", *MODEL_KEYS, "year").na.drop().distinct()
    places = F.explode(F.sequence(F.lit(1), F.lit(VIN_LENGTH))).alias("place")
    keys = kinds.select("*", places).withColumn("rest", F.overlay("vin", F.lit(""), "place", F.lit(1)))
    near = keys.groupBy("place", "rest", *MODEL_KEYS, "year").agg(F.collect_set("vin").alias("vins")).where(F.size("vins") > 1)
    near = near.select(F.array_min("vins").alias("vin"), F.explode("vins").alias("other")).where("vin <> other").distinct()
    typed = near.join(first, "vin").select("other", F.col("first").alias("a")).join(
        first.select(F.col("vin").alias("other"), F.col("first").alias("b")), "other").select("a", "b")

    groups = linked_groups(shared.unionByName(typed)).select(F.col("member").alias("listing_id"), F.col("first").alias("car_id"))
    sizes = groups.groupBy("car_id").agg(F.count(F.lit(1)).alias("num_listings"))
    return groups.join(sizes, "car_id").select("listing_id", "car_id", "num_listings")


def city_spellings(listings: DataFrame) -> DataFrame:
    """(city, num_cars, suggested_city, suggested_num_cars): for each spelling of a city the most
    frequent near one, if that is more frequent.

    Spellings are near if they agree, ignoring case and outer white space, up to one character
    inserted, deleted or replaced. A text and the texts with one character less share the shorter
    text; texts that differ in one place share what is left without it. Each key thus needs only
    its most frequent spelling, and spellings are never paired. Blank and null cities are left out.
    """
    spellings = listings.where(~is_blank("city")).groupBy("city").agg(F.count(F.lit(1)).alias("num_cars"))
    spellings = spellings.withColumn("form", F.lower(strip_ws("city")))
    usual = F.min(F.struct((-F.col("num_cars")).alias("order"), F.col("city").alias("name")))
    forms = spellings.groupBy("form").agg(usual.alias("best"))

    without = "concat(substring(form, 1, i - 1), substring(form, i + 1))"
    places = "sequence(1, char_length(form))"
    keys = forms.select("form", "best", F.explode(F.expr(
        f"concat(array(struct(0 as place, form as rest, 'whole' as part)), "
        f"transform({places}, i -> struct(0 as place, {without} as rest, 'shorter' as part)), "
        f"transform({places}, i -> struct(i as place, {without} as rest, 'whole' as part)))")).alias("key"))
    keys = keys.select("form", "best", "key.*").distinct()
    # a shorter text is near what it was cut from, but two texts cut to the same one need not be near
    best = keys.groupBy("place", "rest").agg(F.min(F.when(F.col("part") == "whole", F.col("best"))).alias("whole"), F.min("best").alias("any"))
    near = keys.join(best, ["place", "rest"]).groupBy("form").agg(
        F.min(F.when(F.col("part") == "whole", F.col("any")).otherwise(F.col("whole"))).alias("near"))
    found = spellings.join(near, "form").where("-near.order > num_cars")
    return found.select("city", "num_cars", F.col("near.name").alias("suggested_city"), (-F.col("near.order")).alias("suggested_num_cars"))
