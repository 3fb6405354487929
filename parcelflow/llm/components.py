"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.work_tables import saved


def linked_to_smallest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links between nodes by links of each node to the smallest one that it reaches through them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while len(a):
        low = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, label[end], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    rest = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[rest], nodes[label[rest]]


def _nearest(links: DataFrame) -> DataFrame:
    """Link every node's neighbours to the smallest node next to it, or to itself if that is smaller."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(least, "a")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has integer columns a and b; a link counts in both directions.
    Returns node and component, without the nodes that are the smallest of
    their own component. Each step moves links to smaller nodes, first those to
    larger neighbours and then those to smaller ones, until every link ends at
    the smallest node. The number of steps grows with the logarithm of the
    longest path.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = _nearest(up)
        links = saved(down.select("b", "low").unionByName(down.select(F.col("a").alias("b"), "low"))
                      .where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
