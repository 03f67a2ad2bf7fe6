"""Benchmark items that stand in documents, word for word or nearly so.

For every benchmark item, windows of as many words as the item has slide over
each text; a text with fewer words is one window.  A window's fingerprint has 64 bits, voted on by its five-word
shingles.  Fingerprints within ``RADIUS`` bits of an item's are found by blocks
of eight bits: if no block came within its share of the radius, the whole could
not.  Windows found are compared with the item exactly, by the Jaccard
similarity of their shingles, each counted as often as it occurs.

Windows are looked at only where enough of their shingles occur in some item at
all, which every window that is similar enough meets.

Letters A to Z are lower-cased; words are runs of letters, digits and non-ASCII
characters.  Items of fewer than five words have one shingle, the whole item.
Missing and empty texts and items match nothing.  Of several windows of a
document that match an item, the most similar one is returned, the first of
equals.  Every row is a document of its own.  Empty tables give an empty
result.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerowx.llm.hashing import U, grams, mix
from aerowx.llm.license_scan import _hash, _look_up, _read
from aerowx.llm.window_runs import expand

SHINGLE = 5
SIMILARITY = 0.75
RADIUS = 24
#: Bytes of benchmark text that one pass over the documents looks for.
PASS_BYTES = 8 << 20
RESULT = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item found in it."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], RESULT)
    for items in _passes(benchmark):
        found = found.union(texts.mapInArrow(partial(_scan, items=items, similarity=similarity), RESULT))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each row is judged by its own text, whatever its id.
    """
    for items in _passes(benchmark):
        docs = docs.mapInArrow(partial(_keep, items=items, similarity=similarity), docs.schema)
    return docs


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Ids and texts of the items that each pass over the documents looks for."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    for k in range(passes):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()]  # PASS_BYTES or so


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Shingles of a text, or its whole as one where the items have fewer words."""
    return grams(hashes, SHINGLE) if size >= SHINGLE else grams(hashes, size)


def _votes(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of 64 bits."""
    return np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int16) * 2 - 1


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    """Eight blocks of eight bits."""
    return np.packbits(sums > 0, axis=1)


class _Items:
    """Benchmark items with one number of words."""

    def __init__(self, size: int, ids: list[int], hashes: list[np.ndarray]):
        self.size, self.ids = size, ids
        self.shingles = [np.sort(_shingles(h, size)) for h in hashes]
        self.count = len(self.shingles[0])
        self.known = np.unique(np.concatenate(self.shingles))
        self.prints = np.concatenate([_fingerprint(_votes(s).sum(axis=0, dtype=np.int64)[None]) for s in self.shingles])
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ self.prints) <= RADIUS // 8
        self.blocks = near.transpose(2, 0, 1)  # block, its value in the window, item


def _by_size(items: list[tuple[int, str]]) -> tuple[list[_Items], dict[int, np.ndarray]]:
    """Items by their number of words, and all their shingles by width."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item_id, text in items:
        hashes = _hash(text)
        if len(hashes):
            by_size.setdefault(len(hashes), []).append((item_id, hashes))
    groups = [_Items(size, *map(list, zip(*rows, strict=True))) for size, rows in by_size.items()]
    known = {min(g.size, SHINGLE): np.zeros(0, U) for g in groups}
    for g in groups:
        known[min(g.size, SHINGLE)] = np.union1d(known[min(g.size, SHINGLE)], g.known)
    return groups, known


def _scan(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], similarity: float) -> Iterator[pa.RecordBatch]:
    for ids, best in _search(batches, *_by_size(items), similarity):
        docs, ids = [k[0] for k in best], ids.to_pylist()
        yield pa.RecordBatch.from_arrays([
            pa.array([ids[d] for d in docs], pa.int64()), pa.array([k[1] for k in best], pa.int64()), pa.array([-v[1] for v in best.values()], pa.int64()),
            pa.array([v[2] for v in best.values()], pa.int64()), pa.array([v[0] for v in best.values()], pa.float64()),
        ], names=[c.split()[0] for c in RESULT.split(", ")])


def _keep(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], similarity: float) -> Iterator[pa.RecordBatch]:
    groups, known = _by_size(items)
    for batch in batches:
        clean, at = np.ones(len(batch), bool), 0
        for ids, best in _search(iter([batch]), groups, known, similarity):
            clean[np.array([at + text for text, _ in best], np.int64)] = False
            at += len(ids)
        yield batch.filter(pa.array(clean))


def _search(batches: Iterator[pa.RecordBatch], groups: list[_Items], known: dict[int, np.ndarray], similarity: float) -> Iterator[tuple[pa.Array, dict[tuple[int, int], tuple[float, int, int]]]]:
    """Ids of a few texts at a time, and the best match of each text and item: similarity, first word negated, words."""
    for ids, hashes, first, last in _read(batches):
        rows = []
        hits = {}
        for width, keys in known.items():
            shingles = grams(hashes, width)
            at = _look_up(shingles, keys)[0]
            hits[width] = shingles, at
        for g in groups:
            rows += _match(g, *hits[min(g.size, SHINGLE)], first, last, similarity)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text, item, start, size, alike in rows:
            best[text, item] = max(best.get((text, item), (0.0, 0, 0)), (alike, -start, size))
        yield ids, best


def _needed(ours: np.ndarray | int, theirs: int, similarity: float) -> np.ndarray:
    """Shingles that a window and an item must have in common, from how many each has."""
    return np.ceil(similarity * (ours + theirs) / (1 + similarity) - 1e-9).astype(np.int64)


def _dense(at: np.ndarray, count: int, needed: int) -> np.ndarray:
    """Starts of windows of ``count`` shingles that hold ``needed`` of the hits at least."""
    # Such a window starts within its length before one of them: count from each hit on.
    if len(at) < needed:
        return np.zeros(0, np.int64)
    spans = at[needed - 1 :] - at[: len(at) - needed + 1]
    dense = spans < count
    low, high = at[needed - 1 :][dense] - count + 1, at[: len(at) - needed + 1][dense]
    starts = np.unique(expand(low, high - low + 1))
    return starts[starts >= 0]


def _match(g: _Items, shingles: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Matches of items of one size: text, item, first word, words, similarity."""
    if not len(at):
        return []
    starts = _dense(at, g.count, _needed(g.count, g.count, similarity))
    text = np.searchsorted(first, starts, "right") - 1
    fits = starts + g.size <= last[text]
    starts, text = starts[fits], text[fits]
    # Texts with fewer words than the item: each is one window, if enough of its shingles are known.
    width = min(g.size, SHINGLE)
    counts = last - first - width + 1
    short = np.flatnonzero((counts > 0) & (counts < g.count))
    hits = np.searchsorted(at, first[short] + counts[short]) - np.searchsorted(at, first[short])
    short = short[hits >= _needed(counts[short], g.count, similarity)]
    starts, text = np.concatenate([starts, first[short]]), np.concatenate([text, short])
    counts, out = np.minimum(counts[text], g.count), []
    for i in range(0, len(starts), 2048):
        begin, of, count = starts[i : i + 2048], text[i : i + 2048], counts[i : i + 2048]
        rows = np.unique(expand(begin, count))
        sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_votes(shingles[rows]), axis=0, dtype=np.int32)])
        place = np.searchsorted(rows, begin)
        prints = _fingerprint(sums[place + count] - sums[place])
        near = np.zeros((len(begin), len(g.ids)), bool)
        for block in range(8):
            near |= g.blocks[block][prints[:, block]]
        window, item = np.nonzero(near)
        close = np.bitwise_count(prints[window] ^ g.prints[item]).sum(axis=1) <= RADIUS
        for w, k in zip(window[close].tolist(), item[close].tolist(), strict=True):
            alike = _alike(np.sort(shingles[begin[w] : begin[w] + count[w]]), g.shingles[k])
            if alike >= similarity:
                out.append((int(of[w]), g.ids[k], int(begin[w] - first[of[w]]), int(count[w]) + width - 1, alike))
    return out


def _alike(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted arrays as multisets."""
    values = np.union1d(a, b)
    x, y = (np.searchsorted(v, values, "right") - np.searchsorted(v, values) for v in (a, b))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())
