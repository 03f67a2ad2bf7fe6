"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerowx.llm.buckets import whole

#: Links that one task may join up at the end: 16 MB of them.
TASK_LINKS = 1 << 20


def connect(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Columns node and root, one row for each node of ``links`` (a long, b long); connected nodes share a root.

    While there are more than ``task_links`` links, rounds over the whole
    cluster thin them out: every node hooks on to the neighbour that comes first
    in an order drawn anew for the round, and the links between the nodes hooked
    on to go to the next one.  Long chains shrink by a share each round, so
    rounds grow with the logarithm of their length.  One task joins up what is
    left.  Each round is written to the checkpoint folder.
    """
    edges = links.where("a != b").distinct().checkpoint()
    steps: list[DataFrame] = []
    while edges.count() > task_links:
        both, seed = edges.union(edges.select("b", "a")), F.lit(len(steps))
        drawn = [F.struct(F.xxhash64(c, seed).alias("rank"), F.col(c).alias("node")) for c in "ab"]
        step = both.groupBy("a").agg(F.min(drawn[1]).alias("next"), F.first(drawn[0]).alias("own"))
        step = step.select(F.col("a").alias("node"), F.least("next", "own")["node"].alias("root")).checkpoint()
        steps.append(step)
        moved = edges.join(step.toDF("a", "ra"), "a").join(step.toDF("b", "rb"), "b").where("ra != rb")
        edges = moved.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct().checkpoint()
    roots = edges.repartition(1).mapInArrow(whole(_join_up), "node long, root long")
    while steps:
        roots = steps.pop().join(roots.toDF("root", "further"), "root", "left").select("node", F.coalesce("further", "root").alias("root"))
    return roots.checkpoint()


def _join_up(table: pa.Table):
    """Smallest node reachable from each node, by handing on the smallest name until nothing changes."""
    nodes, places = np.unique(np.stack([table["a"].to_numpy(), table["b"].to_numpy()]), return_inverse=True)
    a, b = places.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(root, above := root[root]):
            root = above
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    yield pa.Table.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "root"])
