"""Connected components: within one task on arrays, and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.tables import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links (a, b) connect it with."""
    low = np.arange(n)
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        for side in (a, b):
            np.minimum.at(low, low[side], least)
            np.minimum.at(low, side, least)
        low = low[low]
        if (low == before).all():
            return low


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links`` (a, b), for every linked node.

    Every round points each node's neighbours at its smallest neighbour, first
    the larger ones, then the smaller ones, until the links form stars.  A round
    is two aggregations with joins, so no node's neighbours meet in one task.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = stored(smaller.union(low.select("a", "low")).distinct(), "links")
        # Done when each node points at one other, which itself points nowhere.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("from"), F.lit(0).alias("to"))
        ends = ends.unionAll(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("from").alias("from"), F.max("to").alias("to"))
        if ends.where(F.col("from") + F.col("to") > 1).isEmpty():
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(links.select("b", "b").distinct())
