"""Connected components of a link table, computed by Spark in a few rounds.

Links are rewritten until each node points straight at the smallest node that it can reach:
in turns, every node hands its larger neighbours, then its smaller ones, to its smallest
neighbour. The number of rounds grows with the logarithm of the longest chain, the number of
links never grows, and each round is written to the shared folder so that a lost executor
costs one round at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.session import materialize


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 31))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that can reach a smaller one.

    ``component`` is the smallest node reachable. Links may be
    repeated, in either direction or from a node to itself; those with a null end are ignored.
    """
    ends = links.filter(F.col(left) != F.col(right))
    pairs = ends.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).distinct()
    pairs = materialize(pairs, "links")
    before, after = None, _state(pairs)
    while before != after:
        # Larger neighbours to the smallest neighbour.
        both = pairs.unionAll(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = both.filter(F.col("other") > F.col("node")).join(least, "node")
        large = large.select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        # Then smaller neighbours, and the node itself.
        least = large.groupBy("node").agg(F.min("other").alias("root"))
        small = large.join(least, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        pairs = materialize(small.filter(F.col("node") != F.col("other")).unionAll(least.select("node", F.col("root").alias("other"))).distinct(), "links")
        before, after = after, _state(pairs)
    return pairs.select("node", F.col("other").alias("component"))


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Adds links between positions ``a`` and ``b`` to a small union-find held in one array.

    ``root`` gives each position the smallest one that it is connected to, before and after.
    """
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root[:] = root[root]
