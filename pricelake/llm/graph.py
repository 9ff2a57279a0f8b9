"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.stage import staged


def roots(parents: DataFrame) -> DataFrame:
    """Root of every id of a forest (id, parent) with one row per id.

    Each step puts the parent's parent in a parent's place, so the number of
    steps is the logarithm of the greatest depth. Returns (id, component),
    without the roots themselves.
    """
    tree = parents.select("id", F.col("parent").alias("component"))
    while True:
        above = tree.select(F.col("id").alias("component"), F.col("component").alias("up"))
        step = tree.join(above, "component", "left").select("id", F.coalesce("up", "component").alias("component"), F.col("up").isNotNull().alias("moved"))
        step = staged(step, "roots")
        tree = step.drop("moved")
        if not step.filter("moved").count():
            return tree


def _settled(edges: DataFrame) -> bool:
    """True when every larger end has one link only, to an id that has none to a smaller one."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up")).unionAll(edges.select("b", F.lit(0)))
    return not ends.groupBy("id").agg(F.sum("up").alias("ups"), F.count("*").alias("ends")).filter("ups > 0 and ends > 1").count()


def components(links: DataFrame) -> DataFrame:
    """Component of every id in `links` (a, b): the smallest id that its links reach.

    Alternates two steps until all links lead to a smallest id: every node
    joins its larger neighbours to its smallest one, then its smaller ones
    too. Each step groups and joins by node, and their number grows with the
    logarithm of the component size. Returns (id, component), without the
    smallest ids themselves.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    while not _settled(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
