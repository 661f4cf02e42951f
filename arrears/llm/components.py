"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node near it."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")).hint("merge")
    return (both.filter("near > node").join(least, "node")
                .select(F.col("near").alias("a"), F.least("node", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).hint("merge")
    ties = links.join(least, "a")
    return (ties.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                .filter("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, a row per link in any direction. Returns
    ``node`` and ``root`` for every node with a link to another one. Alternates large-star and
    small-star steps, whose number grows with the logarithm of the longest path; each step is
    stored, and no node's neighbours are ever gathered in one place. Links compress so well that their
    stored size says little about their number, so no join may broadcast them.
    """
    links = (links.toDF("a", "b").filter("a != b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    seen, links = None, stored(links, "links")
    while (now := links.agg(mark).first()[0]) != seen:
        seen, links = now, stored(_small_star(_large_star(links)), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
                 .union(links.select("b", "b")).distinct())
