"""Market report: per city, model year and price band, listing counts, mean days on market and
the most frequent description words.

Statistics and word counts come from one aggregation over exploded words (see
:func:`word_and_group_counts`), so the listings are read and tokenized once, groups without any
usable word keep their row (with an empty word list), and exploded words never inflate counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lotlens.functions.bands import price_band
from lotlens.functions.numeric import rounded_mean, rounded_ratio
from lotlens.functions.text import CONTENT_RULE, WordRule
from lotlens.operators.partitioning import spread
from lotlens.schema import MARKET_COLUMNS, MARKET_KEYS, TOP_K

# Listings from which on a group is counted by many tasks (see :func:`large_groups`).
LARGE_GROUP = 20_000

REPORT_COLUMNS = ("city", "year", "price_band", "num_cars", "avg_daysonmarket", "top_words")


def market_input(cleaned: DataFrame) -> DataFrame:
    """The five columns the market report reads."""
    return cleaned.select(*MARKET_COLUMNS)


def with_band(df: DataFrame, edges: str = "middle") -> DataFrame:
    """Add price_band; rows without a band (null or NaN price) are dropped."""
    return df.withColumn("price_band", price_band("price", edges=edges)).where(F.col("price_band").isNotNull())


def band_stats(df: DataFrame, edges: str = "middle", by: tuple[str, ...] = ()) -> DataFrame:
    """Per (by..., city, year, band): num_cars and the mean days on market (2 places)."""
    return (with_band(df, edges).groupBy(*by, *MARKET_KEYS)
            .agg(F.count(F.lit(1)).alias("num_cars"), rounded_mean("daysonmarket").alias("avg_daysonmarket")))


def band_model_counts(df: DataFrame, edges: str = "middle") -> DataFrame:
    """Per (city, year, band): distinct (make, model) pairs and the row count."""
    return (with_band(df, edges).groupBy(*MARKET_KEYS)
            .agg(F.count_distinct("make_name", "model_name").alias("num_models"),
                 F.count(F.lit(1)).alias("num_cars")))


def approx_band_model_counts(df: DataFrame, edges: str = "middle") -> DataFrame:
    """Like :func:`band_model_counts`, with the distinct count from a theta sketch.

    One aggregation of small sketches; counts up to about 4,096 are exact."""
    model = F.to_json(F.array("make_name", "model_name"))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(model))
    return with_band(df, edges).groupBy(*MARKET_KEYS).agg(estimate.cast("bigint").alias("num_models"), F.count(F.lit(1)).alias("num_cars"))


def group_descriptions(df: DataFrame, edges: str = "middle") -> DataFrame:
    """Per (city, year, band): the descriptions sorted by code point and joined with spaces.

    The result holds every description of a group in one value, so its size grows with the
    group; the reports never use it.
    """
    return (with_band(df, edges).groupBy(*MARKET_KEYS)
            .agg(F.array_join(F.array_sort(F.collect_list("description")), " ").alias("descriptions")))


def word_and_group_counts(banded: DataFrame, keys: list[str], words: WordRule = CONTENT_RULE,
                          spread_input: bool = True) -> DataFrame:
    """One aggregation for both halves of the report: per (keys..., word), ``cnt`` occurrences.

    Each listing adds its words plus one null word standing for the listing itself, so the
    null-word row of a group holds its listing count and the sum of its days, and groups
    without any usable word still appear. ``spread_input`` spreads an under-split scan over the
    task slots before tokenizing; pass False for input that comes out of a shuffle.
    """
    texts = banded.select(*keys, "daysonmarket", "description")
    texts = spread(texts) if spread_input else texts
    found = F.coalesce(words.candidates(F.col("description")), F.array().cast("array<string>"))
    exploded = (texts.select(*keys, "daysonmarket", F.explode(F.concat(found, F.array(F.lit(None).cast("string"))))
                             .alias("word"))
                .where(F.col("word").isNull() | words.keep(F.col("word")))
                .withColumn("daysonmarket", F.when(F.col("word").isNull(), F.col("daysonmarket"))))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"), F.sum("daysonmarket").alias("days"),
                                               F.count("daysonmarket").alias("days_n"))


def assemble_report(counts: DataFrame, keys: list[str], k: int = TOP_K) -> DataFrame:
    """Report rows from (keys..., word, cnt, days, days_n): the null-word row gives num_cars and
    the mean days; the k most counted words (ties by word) give top_words.

    The rank filter is planned as a group limit, applied before and after the shuffle, and the
    final aggregation reuses the window's partitioning, so no further shuffle or join is needed.
    """
    # A 64-bit hash of the group leads the partitioning and therefore the sort, so the sort's
    # prefix compares a long instead of strings; the keys follow, so groups whose hashes
    # collide are still told apart.
    hashed = counts.withColumn("_g", F.xxhash64(*keys))
    order = Window.partitionBy("_g", *keys).orderBy(F.col("word").isNotNull(), F.col("cnt").desc(), F.col("word"))
    ranked = hashed.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k + 1)
    marker = F.col("word").isNull()
    days = [F.max(F.when(marker, F.col(c))).alias(c) for c in ("days", "days_n")]
    mean = F.when(F.col("days_n") > 0, rounded_ratio(F.col("days"), F.col("days_n")))
    grouped = ranked.groupBy("_g", *keys).agg(
        F.max(F.when(marker, F.col("cnt"))).alias("num_cars"), *days,
        F.array_sort(F.collect_list(F.when(~marker, F.struct("_rank", "word")))).alias("_top"))
    return grouped.select(*keys, F.col("num_cars").cast("bigint"), mean.alias("avg_daysonmarket"),
                          F.transform("_top", lambda s: s["word"]).alias("top_words"))


def large_groups(df: DataFrame, edges: str = "middle", size: int = LARGE_GROUP) -> DataFrame:
    """The (city, year, band) groups of more than ``size`` listings; there are few of them, since
    each takes so many rows."""
    counts = with_band(df, edges).groupBy(*MARKET_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > size).select(*MARKET_KEYS)


def market_report(df: DataFrame, edges: str = "middle", words: WordRule = CONTENT_RULE,
                  k: int = TOP_K, by: tuple[str, ...] = (), spread_input: bool = True,
                  large: DataFrame | None = None) -> DataFrame:
    """Per (by..., city, year, band): num_cars, avg_daysonmarket (2 places) and the k most
    frequent description words (count descending, then word ascending; empty if none).

    By default the words of all groups are counted by many tasks, which shuffles a row for each word
    of a group. With ``large`` (from :func:`large_groups`), only large groups are. The listings of any
    other group are brought together first, which shuffles each text once and no words.
    """
    keys = [*by, *MARKET_KEYS]
    banded = with_band(df, edges)
    if large is None:
        report = assemble_report(word_and_group_counts(banded, keys, words, spread_input), keys, k)
    else:
        listings, large = banded.select(*keys, "daysonmarket", "description"), F.broadcast(large)
        # Texts grow when cut into words, hence more partitions, and a fixed number, so that small ones stay apart.
        partitions = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        small = listings.join(large, list(MARKET_KEYS), "left_anti").select(*keys, "daysonmarket", "description")
        rest = listings.join(large, list(MARKET_KEYS), "left_semi")
        reports = [assemble_report(word_and_group_counts(part, keys, words, spread_input=False), keys, k)
                   for part in (small.repartition(partitions, *keys), rest)]
        report = reports[0].unionByName(reports[1])
    return report.select(*by, *MARKET_KEYS, "num_cars", "avg_daysonmarket", "top_words")
