"""Removal of long byte strings that a corpus has had before.

A byte goes when it is covered by a string of ``window`` bytes that also starts
earlier: in a document with a smaller id, or further left in the same document.

The windows of every document travel as runs that share an anchor (see
``window_runs``).  Runs that occur in exactly the same form many times are
counted first, so a passage that a third of the corpus repeats is sent as text
once.  Runs that share an anchor but differ are then put in order together by a
suffix array: buckets of equal q-grams are refined by sorting on the bucket
identifiers at later offsets, each round reusing the identifiers of the one
before, until equal identifiers mean equal windows.  The first window of each
final bucket stays.

Missing texts count as empty, and texts shorter than the window are kept as
they are.  A missing id sorts before all others.  Of rows that repeat an id,
one counts as the first.  An empty table gives an empty result.  Other columns
are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerowx.llm import buckets as b
from aerowx.llm.hashing import BASE, U, mix
from aerowx.llm.suffix_buckets import first_buckets, refine
from aerowx.llm.window_runs import BLOCK, Runs, expand, find_runs, merge, ordered, stretches

#: Bytes of a string that counts as repeated.
WINDOW = 100
#: Bytes of the grams that anchors are chosen from.
GRAM = 20
UNIQUE, REPEATED, CONTESTED = 0, 1, 2
#: Bytes of contested text that are put in order at a time; runs that share an anchor stay together.
SLICE = 1 << 20
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, keep_text: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept text.

    The column ``kept`` is null unless ``keep_text``; characters that were cut in
    two are left out of it.  Columns named in ``carry`` come back in a struct, ``rest``.
    """
    count = b.bucket_count(docs)
    dealt = b.deal(docs, count, carry)
    offers = b.send(dealt, partial(_offer, window=window, count=count), count)
    verdicts = b.send(offers, _judge, count)
    contested = b.visit(dealt, verdicts, partial(_contest, window=window, count=count), b.PARCEL).repartitionById(count, "target")
    spans = b.send(contested, partial(_settle, window=window), count)
    rest = f", rest {dealt.schema['rest'].dataType.simpleString()}" if carry else ""
    return b.visit(dealt, spans, partial(_cut, keep_text=keep_text), RESULT + rest)


def strip_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns included, with repeated byte strings taken out of their texts."""
    carry = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = remove_repeated_bytes(docs, window, carry=carry)
    return cut.select(*(F.col("rest")[c].alias(c) if c in carry else F.col({"text": "kept"}.get(c, c)).alias(c) for c in docs.columns))


def _gram_hashes(data: np.ndarray, size: int):
    """Function of (first place, count) that hashes the ``size`` bytes from each place on; data needs ``size`` spare bytes."""
    if size < 8:
        def short(at: int, count: int) -> np.ndarray:
            out = np.zeros(count, U)
            for i in range(size):
                out = out * U(BASE) + data[at + i : at + i + count]
            return mix(out)

        return short
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def gram(at: int, count: int) -> np.ndarray:
        out = eights[at : at + count] * U(BASE)
        for i in [*range(8, size - 8, 8), size - 8]:
            out ^= out >> U(31)
            out += eights[at + i : at + i + count]
            out *= U(0xC2B2AE3D27D4EB4F)
        return mix(out)

    return gram


def _runs(texts: b.Texts, window: int) -> tuple[Runs, np.ndarray]:
    size = min(GRAM, window)
    gram = _gram_hashes(np.concatenate([texts.data, np.zeros(GRAM, np.uint8)]), size)
    return ordered(find_runs(gram, len(texts.data), texts.starts, texts.ends, window, size))


def _places(texts: b.Texts, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document id and place within the document of places in a bucket."""
    text = np.searchsorted(texts.starts, starts, "right") - 1
    return texts.ids[text], starts - texts.starts[text]


def _offer(table: pa.Table, window: int, count: int):
    """Tell every key range the runs of this bucket, each once, with its first place."""
    texts, bucket = b.Texts(table), table["bucket"][0].as_py()
    runs, first = _runs(texts, window)
    ids, places = _places(texts, runs.start[first])
    columns = runs.anchor[first], runs.content[first], ids, places.astype(np.uint32)
    at = b.cuts(columns[0], count)
    yield b.parcels([(k, bucket, b.pack(*(x[i:j] for x in columns))) for k, (i, j) in enumerate(zip(at, at[1:], strict=False)) if j > i])


def _judge(table: pa.Table):
    """For each offered run: is it the first of its content, and do other contents share its anchor?"""
    rows = [(r["source"], b.unpack(r["data"], U, U, np.int64, np.uint32)) for r in table.to_pylist()]
    rows.sort(key=lambda r: r[0])
    anchor, content, ids, places = (np.concatenate([r[1][i] for r in rows]) for i in range(4))
    order = np.lexsort((places, ids, content, anchor))
    anchor, content = anchor[order], content[order]
    group, other = np.ones(len(order), bool), np.ones(len(order), bool)
    group[1:] = anchor[1:] != anchor[:-1]
    other[1:] = group[1:] | (content[1:] != content[:-1])
    at = np.flatnonzero(group)
    contents = np.repeat(np.add.reduceat(other.astype(np.int64), at), np.diff(np.append(at, len(order))))
    verdict = np.empty(len(order), np.uint8)
    verdict[order] = np.where(other, np.where(contents > 1, CONTESTED, UNIQUE), REPEATED)
    ends = np.cumsum([len(r[1][0]) for r in rows])
    key_range = table["target"][0].as_py()
    yield b.parcels([(r[0], key_range, part.tobytes()) for r, part in zip(rows, np.split(verdict, ends[:-1]), strict=True)])


def _contest(table: pa.Table, sent: pa.Table, window: int, count: int) -> pa.Table:
    """Send contested runs as text to their key ranges, and what is known to repeat on to this bucket itself."""
    if not len(table):
        return b.parcels([])
    texts, bucket = b.Texts(table), table["bucket"][0].as_py()
    runs, first = _runs(texts, window)
    verdict = np.full(len(first), REPEATED, np.uint8)
    answers = sorted(sent.to_pylist(), key=lambda r: r["source"])
    verdict[first] = np.frombuffer(b"".join(r["data"] for r in answers), np.uint8)
    gone = verdict == REPEATED
    spans = merge(runs.start[gone], (runs.start + runs.length)[gone] + window - 1, texts.starts)
    out = [(bucket, -1, b.pack(*spans))]
    runs = Runs(*(x[verdict == CONTESTED] for x in runs))
    ids, places = _places(texts, runs.start)
    at = b.cuts(runs.anchor, count)
    for k, (i, j) in enumerate(zip(at, at[1:], strict=False)):
        if j > i:
            content = texts.data[expand(runs.start[i:j], runs.length[i:j] + window - 1)]
            out.append((k, bucket, b.pack(runs.anchor[i:j], ids[i:j], places[i:j], runs.start[i:j], runs.length[i:j], content)))
    return b.parcels(out)


def _settle(table: pa.Table, window: int):
    """Order contested runs by a suffix array; answer with the spans of windows that also start earlier."""
    own = pa.compute.less(table["source"], 0)
    yield table.filter(own)
    rows = table.filter(pa.compute.invert(own)).sort_by("source").to_pylist()
    if not rows:
        return
    parts = [b.unpack(r["data"], U, np.int64, np.int64, np.int64, np.int64, np.uint8) for r in rows]
    anchor, ids, places, starts, lengths, data = (np.concatenate([p[i] for p in parts]) for i in range(6))
    source = np.repeat([r["source"] for r in rows], [len(p[0]) for p in parts])
    key_range = table["target"][0].as_py()
    del rows, parts
    sizes = lengths + window - 1
    heads = np.cumsum(sizes) - sizes
    # Only runs that share an anchor have windows in common, so anchors are settled one slice after the other.
    order = np.argsort(anchor, kind="stable")
    fresh = np.flatnonzero(np.diff(anchor[order])) + 1
    slices = (np.cumsum(sizes[order]) - sizes[order])[fresh] // SLICE
    for some in np.split(order, fresh[np.flatnonzero(np.diff(slices, prepend=0))]):
        text = data[expand(heads[some], sizes[some])]
        yield from _settle_slice(ids[some], places[some], starts[some], lengths[some], text, source[some], key_range, window)


def _settle_slice(ids: np.ndarray, places: np.ndarray, starts: np.ndarray, lengths: np.ndarray, data: np.ndarray,
                  source: np.ndarray, key_range: int, window: int) -> Iterator[pa.Table]:
    heads = np.cumsum(lengths + window - 1) - (lengths + window - 1)
    windows, run = expand(heads, lengths), np.repeat(np.arange(len(heads)), lengths)
    rank = np.empty(len(heads), np.int64)
    rank[np.lexsort((source, places, ids))] = np.arange(len(heads))
    opening = np.cumsum(lengths[np.argsort(rank)]) - lengths[np.argsort(rank)]
    age = opening[rank[run]] + windows - heads[run]
    repeated = ~first_windows(data, windows, age, window)
    i, j = stretches(repeated, run)
    begin, end = starts[run[i]] + windows[i] - heads[run[i]], starts[run[j]] + windows[j] - heads[run[j]] + window
    to = source[run[i]]
    yield b.parcels([(int(s), key_range, b.pack(begin[to == s], end[to == s])) for s in np.unique(to)])


def first_windows(data: np.ndarray, windows: np.ndarray, age: np.ndarray, window: int) -> np.ndarray:
    """Which windows are the first of their content, by ``age``, in a byte array."""
    depth = -(-window // 4)
    gram = _gram_hashes(np.concatenate([data, np.zeros(window, np.uint8)]), depth)
    hashes = np.concatenate([gram(at, min(BLOCK, len(data) - at)) for at in range(0, len(data), BLOCK)])
    names, open_places = first_buckets(hashes, window)
    while depth < window:
        step = min(depth, window - depth)
        open_places = refine(names, open_places, step)
        depth += step
    keys = np.sort(names[windows].astype(U) << U(32) | age.astype(U))
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] >> U(32)) != (keys[:-1] >> U(32))
    oldest = np.zeros(len(keys), bool)
    oldest[(keys[first] & U(0xFFFFFFFF)).astype(np.int64)] = True
    return oldest[age]


def _cut(table: pa.Table, sent: pa.Table, keep_text: bool) -> pa.Table:
    """Take the repeated spans out of every text of a bucket."""
    texts = b.Texts(table)
    parts = [b.unpack(r, np.int64, np.int64) for r in sent["data"].to_pylist()]
    spans = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(2)]
    begin, end = merge(*spans, texts.starts)
    first, last = np.searchsorted(begin, texts.starts), np.searchsorted(begin, texts.ends)
    view, digests, kept = memoryview(texts.data), [], []
    for i, (start, stop) in enumerate(zip(texts.starts.tolist(), texts.ends.tolist(), strict=True)):
        pieces, at = [], start
        for k in range(first[i], last[i]):
            pieces.append(view[at : begin[k]])
            at = end[k]
        text = b"".join([*pieces, view[at:stop]])
        digests.append(hashlib.sha256(text).hexdigest())
        kept.append(text.decode(errors="ignore") if keep_text else None)
    removed = np.concatenate([[0], np.cumsum(end - begin)])
    rest = {} if texts.rest is None else {"rest": texts.rest}
    return pa.Table.from_pydict({
        "doc_id": texts.id_column(), "n_bytes": texts.ends - texts.starts, "n_removed": removed[last] - removed[first],
        "n_spans": last - first, "kept_sha256": digests, "kept": pa.array(kept, pa.string()), **rest,
    })
