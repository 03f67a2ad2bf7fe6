"""Removal of word sequences that a corpus holds more than once.

A word goes when a window of ``window`` consecutive words of one document
covers it and the same window also starts anywhere else, in this or another
document.  So every copy of a repeated passage goes, the first one too.

Windows travel as runs that share an anchor (see ``window_runs``).  Runs that
occur twice in the same form are known to repeat from their count alone.  The
others are sent, with the runs that share their anchor, to the shard that owns
the anchor.  It builds a compressed index of its runs and searches each one
backwards for windows that the index holds at least twice.

Words are separated by white space and compared as they are.  Missing and empty
texts have no words and keep an empty text.  Rows that repeat an id or a whole
row are documents of their own.  An empty table gives an empty result.  Other
columns are not read.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerowx.llm import buckets as b
from aerowx.llm.fm_index import FmIndex, repeated_windows
from aerowx.llm.hashing import U, grams, words
from aerowx.llm.window_runs import Runs, expand, find_runs, merge, ordered

#: Words of a sequence that counts as repeated.
WINDOW = 35
#: Words of the grams that anchors are chosen from.
GRAM = 4
UNIQUE, REPEATED, ASKS, REPEATED_AND_TOLD = 0, 1, 2, 3
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and the kept words joined by spaces.

    The column ``kept`` is null unless ``keep_text``.
    """
    count = b.bucket_count(docs)
    dealt = b.deal(docs, count)
    offers = b.send(dealt, partial(_offer, window=window, count=count), count)
    verdicts = b.send(offers, _judge, count)
    asked = b.visit(dealt, verdicts, partial(_ask, window=window, count=count), b.PARCEL).repartitionById(count, "target")
    spans = b.send(asked, partial(_search, window=window), count)
    return b.visit(dealt, spans, partial(_cut, keep_text=keep_text), RESULT)


class _Words:
    """Words of a bucket and the runs of their windows."""

    def __init__(self, texts: b.Texts):
        self.begin, self.end, self.hashes = words(texts.data)
        self.heads = np.searchsorted(self.begin, texts.starts)
        self.tails = np.searchsorted(self.begin, texts.ends)

    def runs(self, window: int) -> tuple[Runs, np.ndarray]:
        size = min(GRAM, window)
        hashes = grams(self.hashes, size)
        return ordered(find_runs(lambda at, count: hashes[at : at + count], len(self.hashes), self.heads, self.tails, window, size))


def _offer(table: pa.Table, window: int, count: int):
    """Tell every shard the runs of this bucket, each once, and whether it occurs here again."""
    bucket = table["bucket"][0].as_py()
    runs, first = _Words(b.Texts(table)).runs(window)
    many = np.diff(np.append(np.flatnonzero(first), len(first))) > 1
    anchor, content = runs.anchor[first], runs.content[first]
    at = b.cuts(anchor, count)
    yield b.parcels([(k, bucket, b.pack(anchor[i:j], content[i:j], many[i:j])) for k, (i, j) in enumerate(zip(at, at[1:], strict=False)) if j > i])


def _judge(table: pa.Table):
    """For each offered run: does it occur again, and must its words go to the shard's index?"""
    rows = [(r["source"], b.unpack(r["data"], U, U, bool)) for r in table.to_pylist()]
    rows.sort(key=lambda r: r[0])
    anchor, content, many = (np.concatenate([r[1][i] for r in rows]) for i in range(3))
    order = np.lexsort((content, anchor))
    anchor, content, many = anchor[order], content[order], many[order]
    group, other = np.ones(len(order), bool), np.ones(len(order), bool)
    group[1:] = anchor[1:] != anchor[:-1]
    other[1:] = group[1:] | (content[1:] != content[:-1])
    at, of = np.flatnonzero(other), np.cumsum(other) - 1
    repeated = (np.diff(np.append(at, len(order))) > 1) | np.logical_or.reduceat(many, at)
    anchors = np.flatnonzero(group[at])
    sizes = np.diff(np.append(anchors, len(at)))
    told = np.repeat((sizes > 1) & ~np.logical_and.reduceat(repeated, anchors), sizes)
    verdict = np.empty(len(order), np.uint8)
    verdict[order] = np.where(repeated[of], np.where(told[of] & other, REPEATED_AND_TOLD, REPEATED), np.where(told[of], ASKS, UNIQUE))
    ends = np.cumsum([len(r[1][0]) for r in rows])
    shard = table["target"][0].as_py()
    yield b.parcels([(r[0], shard, part.tobytes()) for r, part in zip(rows, np.split(verdict, ends[:-1]), strict=True)])


def _ask(table: pa.Table, sent: pa.Table, window: int, count: int) -> pa.Table:
    """Send the words of runs to index or to search, and what is known to repeat on to this bucket itself."""
    if not len(table):
        return b.parcels([])
    bucket, found = table["bucket"][0].as_py(), _Words(b.Texts(table))
    runs, first = found.runs(window)
    answers = np.frombuffer(b"".join(r["data"] for r in sorted(sent.to_pylist(), key=lambda r: r["source"])), np.uint8)
    verdict = answers[np.cumsum(first) - 1]
    gone = (verdict == REPEATED) | (verdict == REPEATED_AND_TOLD)
    out = [(bucket, -1, b.pack(*merge(runs.start[gone], (runs.start + runs.length)[gone] + window - 1, found.heads)))]
    told = (verdict == ASKS) | (verdict == REPEATED_AND_TOLD) & first
    runs, asks = Runs(*(x[told] for x in runs)), verdict[told] == ASKS
    at = b.cuts(runs.anchor, count)
    for k, (i, j) in enumerate(zip(at, at[1:], strict=False)):
        if j > i:
            out.append((k, bucket, b.pack(runs.start[i:j], runs.length[i:j], asks[i:j], found.hashes[expand(runs.start[i:j], runs.length[i:j] + window - 1)])))
    return b.parcels(out)


def _search(table: pa.Table, window: int):
    """Index the runs of a shard and answer with the spans of windows found elsewhere."""
    own = pa.compute.less(table["source"], 0)
    yield table.filter(own)
    rows = table.filter(pa.compute.invert(own)).to_pylist()
    if not rows:
        return
    parts = [b.unpack(r["data"], np.int64, np.int64, bool, U) for r in rows]
    starts, lengths, asks, hashes = (np.concatenate([p[i] for p in parts]) for i in range(4))
    source = np.repeat([r["source"] for r in rows], [len(p[0]) for p in parts])
    heads = np.cumsum(lengths + window - 1) - (lengths + window - 1)
    index = FmIndex(np.unique(hashes, return_inverse=True)[1], heads)
    query, first, last = repeated_windows(index, heads[asks], lengths[asks], window)
    begin, end, to = starts[asks][query] + first, starts[asks][query] + last + window, source[asks][query]
    shard = table["target"][0].as_py()
    yield b.parcels([(int(s), shard, b.pack(begin[to == s], end[to == s])) for s in np.unique(to)])


def _cut(table: pa.Table, sent: pa.Table, keep_text: bool) -> pa.Table:
    """Take the repeated spans of words out of every text of a bucket."""
    texts = b.Texts(table)
    found = _Words(texts)
    parts = [b.unpack(r, np.int64, np.int64) for r in sent["data"].to_pylist()]
    begin, end = merge(*(np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(2)), found.heads)
    gone = np.zeros(len(found.hashes), bool)
    gone[expand(begin, end - begin)] = True
    digests, kept = [], []
    for start, stop, head, tail in zip(texts.starts.tolist(), texts.ends.tolist(), found.heads.tolist(), found.tails.tolist(), strict=True):
        parts = texts.data[start:stop].tobytes().split()
        if gone[head:tail].any():
            parts = [parts[i] for i in np.flatnonzero(~gone[head:tail])]
        text = b" ".join(parts)
        digests.append(hashlib.sha256(text).hexdigest())
        kept.append(text.decode() if keep_text else None)
    removed = np.concatenate([[0], np.cumsum(gone)])
    return pa.Table.from_pydict({
        "doc_id": texts.id_column(), "n_words": found.tails - found.heads, "n_removed": removed[found.tails] - removed[found.heads],
        "kept_sha256": digests, "kept": pa.array(kept, pa.string()),
    })
