"""Hard negatives for contrastive training, by a shuffle with a secondary sort.

An anchor's positives are the rows of its own label that score highest.  Hard
negatives are rows of other labels that score a little lower than a positive: a
window of scores follows from each positive.

Scores are packed into keys (anchor, score from high to low, id), dealt by anchor
and sorted within partitions (what ``repartitionAndSortWithinPartitions`` does
for RDDs).  A task then reads an anchor's keys as a stream: a positive opens its
window, a negative goes to every open window that has room.  No anchor's rows are
ever held at once.

All anchors meet all rows in cells of at most about ``BLOCK`` anchors and rows, a
task each.  A first pass finds the positives.  The second knows the windows, so
each cell sends only those keys that could be among the first of one; what
is left out could never be returned.

Scores are inner products of whole numbers, floor(scale * x) for each component,
and exact.  A shorter vector counts as padded with zeros.  Components beyond
``LIMIT`` after scaling count as that.  Rows without an id or a label, and those
whose vector is missing or holds missing or non-finite numbers, take no part.
Repeated rows each count.  If rows share an anchor's id, only the smallest of them
by label and vector is an anchor, and none is its positive.  An empty table gives
an empty result.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: Anchors, and rows, that meet in one task.
BLOCK = 32_768
#: Scores that one step of a task works on.
STEP = 1 << 21
#: Largest component after scaling: ten times a score of 2,048 of them still fits a long.
LIMIT = 1 << 24
NONE = np.iinfo(np.int64).min
SIGN = np.uint64(1 << 63)
#: Sorts as bytes by anchor, score from high to low, positives first, id.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("other", ">u8")])
PAIR = "anchor long, key binary"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    low: int = 30, high: int = 90, scale: float = 256.0, block: int = BLOCK,
) -> DataFrame:
    """One row for each anchor, positive and negative.

    ``vectors`` has vec_id, label and embedding.  A negative's score lies between
    ``low`` and ``high`` per cent of the positive's (0 <= low <= high <= 100).
    """
    e = F.col("embedding")
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(e, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("anchor")).agg(F.min(F.struct("label", "embedding")).alias("a")).select("anchor", "a.*").checkpoint()
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across, down = max(parts, -(-vectors.count() // block)), -(-anchors.count() // block)
    if not down:
        return vectors.sparkSession.createDataFrame([], RESULT)
    dealt = rows.withColumn("across", _slot("vec_id", "embedding", count=across)).withColumn("down", _every(down)).groupBy("across", "down")

    def meet(anchors: DataFrame, step) -> DataFrame:
        """Run ``step`` in every cell and sort the keys it finds."""
        met = anchors.withColumn("down", _slot("anchor", count=down)).withColumn("across", _every(across))
        return dealt.cogroup(met.groupBy("across", "down")).applyInArrow(lambda r, a: step(_Cell(r, a, scale)), PAIR)

    nearest = _sorted(meet(anchors, lambda cell: cell.positives(positives)))
    nearest = nearest.mapInArrow(lambda keys: _first_keys(keys, positives), PAIR + ", score long").checkpoint()
    windows = nearest.groupBy("anchor").agg(F.collect_set("score").alias("scores"))
    hard = meet(anchors.join(windows, "anchor"), lambda cell: cell.negatives(negatives, low, high))
    found = _sorted(hard.union(nearest.select("anchor", "key")))
    return found.mapInArrow(lambda keys: _fill_windows(keys, negatives, low, high), RESULT)


def _slot(*columns: str, count: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def _every(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _sorted(keys: DataFrame) -> DataFrame:
    return keys.repartition("anchor").sortWithinPartitions("key")


class _Cell:
    """Some anchors and some rows, the rows in order of their ids."""

    def __init__(self, rows: pa.Table, anchors: pa.Table, scale: float):
        rows = rows.sort_by("vec_id")
        self.ids, self.anchors = rows["vec_id"].to_numpy(), anchors["anchor"].to_numpy()
        labels = pa.chunked_array([*rows["label"].chunks, *anchors["label"].chunks], rows["label"].type)
        codes = np.unique(labels.to_numpy(), return_inverse=True)[1]
        self.labels, self.anchor_labels = codes[: len(self.ids)], codes[len(self.ids) :]
        self.windows = anchors["scores"].to_pylist() if "scores" in anchors.column_names else []
        width = max((pc.max(pc.list_value_length(t["embedding"])).as_py() or 0 for t in (rows, anchors)), default=0)
        self.rows, self.heads = (_whole_numbers(t["embedding"], width, scale) for t in (rows, anchors))
        largest = max((float(np.abs(x).max(initial=0)) for x in (self.rows, self.heads)), default=0)
        if largest * largest * width >= 2**53:  # floating-point sums would no longer be exact
            self.rows, self.heads = self.rows.astype(np.int64), self.heads.astype(np.int64)

    def positives(self, count: int) -> pa.Table:
        """The highest scores of each anchor within its label."""
        found = [_keys(*np.zeros((3, 0), np.int64), False)]
        for label in np.unique(self.anchor_labels):
            heads, rows = np.flatnonzero(self.anchor_labels == label), np.flatnonzero(self.labels == label)
            for part in _steps(heads, len(rows)):
                scores = (self.heads[part] @ self.rows[rows].T).astype(np.int64)
                scores[self.anchors[part][:, None] == self.ids[rows]] = NONE
                i, j = np.nonzero(_highest(scores, count))
                found.append(_keys(self.anchors[part[i]], scores[i, j], self.ids[rows[j]], False))
        return pa.concat_tables(found)

    def negatives(self, count: int, low: int, high: int) -> pa.Table:
        """The highest scores of other labels within each window."""
        found = [_keys(*np.zeros((3, 0), np.int64), True)]
        for part in _steps(np.arange(len(self.anchors)), len(self.ids)):
            scores = (self.heads[part] @ self.rows.T).astype(np.int64)
            scores[self.anchor_labels[part][:, None] == self.labels] = NONE
            chosen = np.zeros(scores.shape, bool)
            for k in range(max(len(self.windows[a]) for a in part)):
                own = np.array([a for a, head in enumerate(part) if len(self.windows[head]) > k])
                of = [self.windows[part[a]][k] for a in own]
                least, most = (np.array([b(p) for p in of])[:, None] for b in (lambda p: -(-low * p // 100), lambda p: high * p // 100))
                inside = (scores[own] >= least) & (scores[own] <= most)
                chosen[own] |= _highest(np.where(inside, scores[own], NONE), count)
            i, j = np.nonzero(chosen)
            found.append(_keys(self.anchors[part[i]], scores[i, j], self.ids[j], True))
        return pa.concat_tables(found)


def _whole_numbers(vectors: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(lengths), width))
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    out[np.arange(width) < lengths[:, None]] = np.clip(np.floor(scale * values), -LIMIT, LIMIT)
    return out


def _steps(heads: np.ndarray, rows: int) -> list[np.ndarray]:
    size = max(1, STEP // max(rows, 1))
    return [heads[at : at + size] for at in range(0, len(heads), size)] if rows else []


def _highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Which scores are among the ``count`` highest of their row; of equal ones the first, and NONE never."""
    if scores.shape[1] <= count:
        return scores != NONE
    least = np.partition(scores, -count, axis=1)[:, -count, None]
    above, level = scores > least, (scores == least) & (least != NONE)
    return above | level & (np.cumsum(level, axis=1) <= count - above.sum(axis=1, keepdims=True))


def _keys(anchors: np.ndarray, scores: np.ndarray, others: np.ndarray, negative: bool) -> pa.Table:
    keys = np.empty(len(anchors), KEY)
    keys["anchor"], keys["other"] = anchors.astype(np.uint64) ^ SIGN, others.astype(np.uint64) ^ SIGN
    keys["score"], keys["negative"] = ~(scores.astype(np.uint64) ^ SIGN), negative
    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())])
    return pa.table({"anchor": pa.array(anchors), "key": packed.cast(pa.binary())})


def _read(keys: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """Anchor, score, whether negative, and the other row's id."""
    rows = np.frombuffer(b"".join(keys.to_pylist()), KEY)
    anchor, other = ((rows[name].astype(np.uint64) ^ SIGN).astype(np.int64) for name in ("anchor", "other"))
    score = (~rows["score"].astype(np.uint64) ^ SIGN).astype(np.int64)
    return zip(anchor.tolist(), score.tolist(), rows["negative"].tolist(), other.tolist(), strict=True)


def _first_keys(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The first keys of each anchor in a sorted stream."""
    last, seen = None, 0
    for batch in batches:
        kept, scores = [], []
        for at, (anchor, score, _, _) in enumerate(_read(batch["key"])):
            last, seen = anchor, seen + 1 if anchor == last else 1
            if seen <= count:
                kept.append(at)
                scores.append(score)
        yield batch.take(pa.array(kept, pa.int64())).append_column("score", pa.array(scores, pa.int64()))


def _fill_windows(batches: Iterator[pa.RecordBatch], count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, read off a sorted stream of keys."""
    last, windows = None, []
    for batch in batches:
        out = []
        for anchor, score, negative, other in _read(batch["key"]):
            if anchor != last:
                last, windows = anchor, []
            if not negative:
                windows.append([other, score, 0])
                continue
            for window in windows:
                positive, top, rank = window
                if rank < count and low * top <= 100 * score <= high * top:
                    window[2] += 1
                    out.append((anchor, positive, rank + 1, other, top, score))
        if out:
            columns = [pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(zip(*out, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
