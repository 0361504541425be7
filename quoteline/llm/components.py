"""Connected components of a link table, by alternating star contractions.

First the links are dealt evenly, and each task contracts its own to stars,
which is all if one task takes them. Otherwise rounds follow. Each links every
node to the smallest node it sees, first among its larger, then among its
smaller neighbours, until only stars are left. All steps are joins and partial
aggregates, so no node's links ever meet in one group; the links are stored
after each round. Rounds grow with the logarithm of the component size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.llm.memory import tidy
from quoteline.llm.stored import stored

TASK_LINKS = 1_000_000


def contracted(links: pa.Table) -> pa.Table:
    """Each node of some links (``a``, ``b``) with the smallest one that they connect it to."""
    a, b = links["a"].to_numpy(), links["b"].to_numpy()
    names, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = place[:len(a)], place[len(a):], np.arange(len(names))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return pa.table({"a": names, "b": names[root]})


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Links in either direction, repeated links and links of a node to itself
    are fine. NULL ends are ignored. A node without links to others is left out.
    """
    links = stored(links.select("a", "b").where("a != b"))
    tasks = 1 + links.count() // TASK_LINKS
    stars = links.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(tasks))).applyInArrow(tidy(contracted), "a long, b long")
    if tasks == 1:
        return stored(stars.toDF("node", "component"))
    stars = stored(stars.where("a != b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stored(stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b")).groupBy("node").agg(F.min("component").alias("component")))
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        stars = stored(small.select("b", "least").where("b != least").union(small.select("a", "least")).toDF("a", "b").distinct())
