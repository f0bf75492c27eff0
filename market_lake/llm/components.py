"""Connected components of large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import settled


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach.

    ``edges`` has two columns of whole numbers; direction, repeats, loops and
    nulls don't matter. Returns ``node`` and ``root`` for every node that is
    not its component's smallest.

    Each round points the larger neighbours of a node at its smallest
    neighbour, then the smaller ones too, until every component is a star. The
    rounds grow with the logarithm of the component size, not with its
    diameter, and no component is ever gathered in one place.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    links = settled(links.where("a > b").distinct(), "links")
    seen = _mark(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = settled(small.unionByName(least.toDF("a", "b")).distinct(), "links")
        now = _mark(links)
        if now == seen:
            break
        seen = now
    return links.toDF("node", "root")


def _mark(links: DataFrame) -> tuple:
    """Tells two sets of links apart: their number and the sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
