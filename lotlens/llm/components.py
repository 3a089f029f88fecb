"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import store


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself, or none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("above"), F.min("e.up").alias("lowest"))
    return nodes.where("above > 1 or (above = 1 and lowest = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (columns a, b) with the smallest node of its component.

    Alternates the large-star and small-star steps, which turn each component into a star around
    its smallest node in a number of rounds that grows with the logarithm of its size. Returns
    (node, component); the smallest node itself is included. Links from a node to itself add it as
    a component of its own; links with a null end are ignored.
    """
    links = links.where("a is not null and b is not null")
    alone = links.where("a = b").select("a")
    star = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    star = store(star, "links")
    while not _is_star_forest(star):
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(centre, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        star = store(small.select("e.a", "e.b").where("a != b").distinct(), "links")
    nodes = star.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = star.select(F.col("b").alias("node"), F.col("b").alias("component")).unionByName(alone.select(F.col("a").alias("node"), F.col("a").alias("component")))
    return nodes.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
