"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import cut_lineage


def local_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Components of nodes 0..n-1 under the links (a[i], b[i]): each node's smallest member."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(hop := new[new], new):
            new = hop
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); component is one of its nodes.

    In each round every node joins its smallest neighbour, and the links between what they joined
    make the next, smaller graph. Node ids should be hashes: on these a round leaves a fixed share
    of the nodes at most. Rounds are written to the shared checkpoint folder. An empty table of
    links gives an empty result.
    """
    rounds, links = [], cut_lineage(links.select("u", "v").where("u <> v").distinct())
    while not rounds or links.limit(1).count():
        low = (links.union(links.select("v", "u")).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
               .select("node", F.least("node", "low").alias("to")))
        rounds.append(cut_lineage(low))
        left, right = (rounds[-1].select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in "uv")
        links = cut_lineage(links.join(left, "u").join(right, "v").where("u_to <> v_to").select(
            F.least("u_to", "v_to").alias("u"), F.greatest("u_to", "v_to").alias("v")).distinct())
    found = rounds.pop()
    for earlier in reversed(rounds):
        found = earlier.join(found.select(F.col("node").alias("to"), F.col("to").alias("root")), "to", "left").select(
            "node", F.coalesce("root", "to").alias("to"))
    return cut_lineage(found.withColumnRenamed("to", "component"))
