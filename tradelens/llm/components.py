"""Connected components of a link table, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import stored


def components(links: DataFrame, label: str = "links") -> DataFrame:
    """Give each linked item the smallest item it can reach.

    ``links`` has columns ``a`` and ``b`` of any orderable type. Returns
    ``item`` and ``root``, one row per item that has a link. Each round hooks
    every item's neighbours to its smallest one, first the larger neighbours,
    then the smaller ones, so the number of rounds grows with the logarithm of
    the longest chain. A hub's neighbours are never gathered in one row.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), label)
    before = None
    while True:
        # All neighbours: larger ones move to the smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.filter("low < a").select("a", F.col("low").alias("b")))
                 .filter("a > b").distinct())
        large = stored(large, label)
        # Smaller neighbours: they and the item itself move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        edges = stored(small, label)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("item"), F.col("b").alias("root")).distinct())
        before = state
