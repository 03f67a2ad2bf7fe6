"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again by a random direction at the
median.  Vectors close to a split go to both sides, so near neighbours rarely
part, and several trees make up for each other's splits.  Vectors that share a
leaf and a label are compared exactly in double precision; the links of all
trees are united and joined into components.

The splits are fitted on at most ``SAMPLE`` vectors; all vectors are placed and
compared.  Equal vectors with equal labels count as one with copies.  A leaf
with many vectors is dealt into blocks, and every two blocks are compared in a
task of their own.

Vectors that are missing, all zero or hold missing or non-finite numbers, and
those without a label, link with nothing.  Only vectors of one length are
compared.  Repeated rows are vectors of their own.  An empty table gives an
empty result.  Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerowx.llm.components import connect

SIMILARITY = 0.98
TREES = 4
#: Vectors that the splits are fitted on, and the fewest of them that a node is split for.
SAMPLE, NODE_SAMPLE = 20_000, 1_500
#: Vectors of one leaf that are compared in one task.
BLOCK = 4096


def link_embeddings(vectors: DataFrame, similarity: float = SIMILARITY, trees: int = TREES) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest vec_id reachable) and kept."""
    e = F.col("embedding")
    sound = F.col("label").isNotNull() & e.isNotNull() & F.exists(e, lambda x: x != 0) & F.forall(e, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.when(sound, F.xxhash64("label", "embedding")).alias("node"))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")).checkpoint()
    leaves = _leaves(nodes, similarity, trees).checkpoint()
    blocks = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = leaves.join(blocks, "leaf").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("leaf", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "embedding")
    links = cells.groupBy("leaf", "i", "j").applyInArrow(lambda cell: _compare(cell, similarity), "a long, b long").distinct().checkpoint()
    both = links.union(links.select("b", "a"))
    linked = both.join(nodes.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    about = nodes.select("node", "copies").join(linked, "node", "left").join(connect(links), "node", "left")
    about = about.select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    placed = rows.select("vec_id", "node").join(about, "node", "left")
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return placed.join(smallest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def _unit(embeddings: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = np.array(embeddings.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _leaves(nodes: DataFrame, similarity: float, trees: int) -> DataFrame:
    """Columns leaf, node and embedding: every vector in every leaf it falls into."""
    widths = [r[0] for r in nodes.select(F.size("embedding")).distinct().limit(64).collect()]
    forest = {}
    for width in widths:
        sample = nodes.where(F.size("embedding") == width).orderBy("node").limit(SAMPLE // len(widths)).select("embedding").toArrow()
        forest[width] = _grow(_unit(sample["embedding"]), similarity, trees)

    def place(batches):
        for batch in batches:
            sizes = np.array([len(x) for x in batch["embedding"].to_pylist()])
            for width in np.unique(sizes):
                part = batch.filter(pa.array(sizes == width))
                units = _unit(part["embedding"])
                for tree, splits in enumerate(forest.get(int(width), [{}])):
                    for leaf, rows in _descend(units, splits, _spill(similarity, width)):
                        names = [f"{width}/{label}/{tree}/{leaf}" for label in part["label"].take(pa.array(rows)).to_pylist()]
                        yield pa.RecordBatch.from_arrays([pa.array(names), part["node"].take(pa.array(rows)), part["embedding"].take(pa.array(rows))], names=["leaf", "node", "embedding"])

    return nodes.mapInArrow(place, nodes.select(F.lit("").alias("leaf"), "node", "embedding").schema)


def _spill(similarity: float, width: int) -> float:
    """Half the width of the strip around a split that goes to both sides.

    Along a random direction, vectors as far apart as a link allows differ by
    their distance over the root of the dimensions; the strip is 2.8 times that wide.
    """
    return 1.4 * float(np.sqrt(2 - 2 * similarity) / np.sqrt(width))


def _grow(sample: np.ndarray, similarity: float, trees: int) -> list[dict[int, tuple[np.ndarray, float]]]:
    """Splits (direction, threshold) of each tree by node number; node k has the children 2k and 2k + 1."""
    forest = []
    for tree in range(trees):
        draw, splits, todo = np.random.default_rng(tree), {}, [(1, np.arange(len(sample)))]
        while todo:
            node, rows = todo.pop()
            if len(rows) < NODE_SAMPLE:
                continue
            direction = draw.standard_normal(sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = sample[rows] @ direction
            splits[node] = direction, float(np.median(along))
            todo += [(2 * node, rows[along <= splits[node][1]]), (2 * node + 1, rows[along > splits[node][1]])]
        forest.append(splits)
    return forest


def _descend(units: np.ndarray, splits: dict, spill: float):
    """Leaves with the rows that fall into them."""
    todo = [(1, np.arange(len(units)))]
    while todo:
        node, rows = todo.pop()
        if not len(rows):
            continue
        if node not in splits:
            yield node, rows
            continue
        direction, threshold = splits[node]
        along = units[rows] @ direction - threshold
        todo += [(2 * node, rows[along <= spill]), (2 * node + 1, rows[along >= -spill])]


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links between two blocks of a leaf, or within one."""
    units, node, own = _unit(table["embedding"]), table["node"].to_numpy(), table["own"].to_numpy()
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
    links = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(left), 512):
        rows = left[at : at + 512]
        a, b = np.nonzero(units[rows] @ units[right].T >= similarity)
        a, b = node[rows[a]], node[right[b]]
        apart = a != b
        links.append(np.stack([np.minimum(a, b)[apart], np.maximum(a, b)[apart]]))
    a, b = np.unique(np.concatenate(links, axis=1), axis=1)
    return pa.Table.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
