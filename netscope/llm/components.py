"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netscope.llm import tables


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets that hold a[i] and b[i]; afterwards ``parent`` names each set's smallest member."""
    while len(a):
        x, y = parent[a], parent[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != (up := parent[parent])).any():
            parent[:] = up


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) but the smallest of its component: (a, b = that smallest).

    Large-star and small-star steps in turn (Kiveris et al., "Connected Components in
    MapReduce and Beyond"), each written to the shared folder; links never multiply.
    """
    def both_ways(x: DataFrame) -> DataFrame:
        return x.select("a", "b").union(x.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def to_smallest(x: DataFrame, kept: str) -> DataFrame:
        lowest = x.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = x.join(lowest, "a")
        return (moved.filter(kept).select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(lowest.select("a", F.col("low").alias("b"))).filter("a != b").distinct())

    now, before = tables.written(spark, links.filter("a != b").distinct(), "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now
        before = state
        large = to_smallest(both_ways(now), "b > a")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = tables.written(spark, to_smallest(down, "true"), "links")
