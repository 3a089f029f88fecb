"""Word counts per group and the most frequent words.

Words are exploded per listing and counted by (group, word) with partial aggregation, so only
partial counts cross the shuffle and a large group is spread over many tasks. No group's
descriptions are ever gathered into one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lotlens.functions.text import CONTENT_RULE, WordRule
from lotlens.operators.partitioning import spread
from lotlens.schema import TOP_K


def word_counts(df: DataFrame, keys: list[str], rule: WordRule = CONTENT_RULE,
                text: str = "description") -> DataFrame:
    """(keys..., word, n): occurrences of each word per group, repeats inside a text counted."""
    texts = spread(df.select(*keys, text))
    words = texts.select(*keys, F.explode(rule.candidates(F.col(text))).alias("word")).where(rule.keep(F.col("word")))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, keys: list[str], k: int = TOP_K) -> DataFrame:
    """(keys..., rank, word, n): the k most frequent words per group, ties by word ascending.

    The rank filter is planned as a group limit, which also keeps only k rows per group in
    each task before the shuffle.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*keys, F.col("rank").cast("int"), "word", "n")


def corpus_word_counts(df: DataFrame, rule: WordRule = CONTENT_RULE, text: str = "description") -> DataFrame:
    """(word, n): occurrences of each word over all texts."""
    return word_counts(df, [], rule, text)
