"""Connected components of a distributed edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from .common import settled


def merge_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give both ends of every pair (left[i], right[i]) the smallest label of their group.

    ``label`` maps each position to the position that stands for its group, which
    maps to itself.  Whole groups are merged, not just the two positions.
    """
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            above = parent[parent]
            if (above == parent).all():
                break
            parent = above
        label = parent[label]


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an edge; component is its smallest reachable node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to the
    smallest one (Kiveris et al. 2014, "Connected Components in MapReduce and
    Beyond").  Minima aggregate before the shuffle, so a hub costs no more than
    its edges.  Edges with a null end and self-links are ignored.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    links = settled(edges.where(F.col(left) != F.col(right))
                    .select(high.alias("high"), low.alias("low")).distinct())
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if state == before or state[0] == 0:
            return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .union(links.select("low", "low").distinct()))
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
        large = (both.where(F.col("other") > F.col("node")).join(lowest, "node")
                 .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = (large.join(lowest, "high")
                 .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                 .where(F.col("high") != F.col("low")))
        links = settled(small.union(lowest).distinct())
