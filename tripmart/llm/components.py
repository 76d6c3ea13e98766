"""Connected components of links between numbered items, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest item each linked item can reach.

    ``links`` has two ``bigint`` columns, ``a`` and ``b``. Returns ``item`` and
    ``component`` for every item that is not the smallest of its component.

    Each round hangs the larger neighbours of an item, then the item itself,
    under the smallest neighbour, until every item hangs directly under its
    component's smallest. The number of rounds grows with the logarithm of the
    longest chain. Every round is stored in the shared folder.
    """
    def under_smallest(pairs: DataFrame) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(smallest, "a")

    tree = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct())
    while _is_not_flat(tree):
        both = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (under_smallest(both).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
                 .union(tree.groupBy("a").agg(F.min("b").alias("b"))).distinct())
        small = under_smallest(large)
        tree = stored(small.select("a", F.col("low").alias("b"))
                      .union(small.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                      .distinct())
    return tree.select(F.col("a").alias("item"), F.col("b").alias("component"))


def _is_not_flat(tree: DataFrame) -> bool:
    """Whether an item hangs under two others, or under one that itself hangs under another."""
    ends = tree.select(F.col("a").alias("item"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        tree.select("b", F.lit(0), F.lit(1)))
    return not (ends.groupBy("item").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                .filter("up > 1 or (up = 1 and down = 1)").isEmpty())
