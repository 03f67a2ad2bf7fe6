"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Sets of shingle hashes are partitioned by universe: every hash belongs to one of
the segments of its set's size band.  Two sets that are similar enough differ in
at most so many shingles, hence in at most so many segments.  Of each set's
segments, put in one order for the whole corpus, it is enough to look at one
more than that: similar sets share one of those.

Which segments those are is decided by cost.  The segments of all documents are
counted first and ordered by how often they occur, so common lines and
passages come last.  A segment that occurs once can't be shared, which settles
most documents at once.  Sets that share one of the others are compared
exactly.

Copies of one set count as one.  Where many sets share a segment, each is
compared with the first of them.  The links found are joined into classes.  Sets
of different classes that still share such a segment are then compared with each
other, unless counts of their hashes alone rule a link out: first each with the
one most like it, then, classes joined anew, with all that are left.  So a large
group of near copies costs few comparisons each, and no link between classes is
lost.

Letters A to Z are lower-cased and words are separated by white space.  Texts of
fewer than five words have one shingle, the whole text; texts without words and
missing texts have none and link with nothing.  A missing id is never the
smallest one of a class unless all of them are missing.  Rows that repeat an id
are documents of their own.  An empty table gives an empty result.  Other
columns are not read.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerowx.llm import buckets as b
from aerowx.llm.components import connect
from aerowx.llm.hashing import LOWER, U, grams, mix, range_hashes, words
from aerowx.llm.window_runs import expand

SHINGLE = 5
#: Similarity from which documents link, in hundredths.
PERCENT = 75
#: Sets that share a segment are all compared with each other up to this many; beyond, class by class.
GROUP = 8
HASH_BITS = 44
DOC_SLICE = 1 << (64 - HASH_BITS)
#: Bytes of text that are cut into shingles at a time, and hashes that segments are made of at a time.
SLICE, STEP = 1 << 22, 1 << 20
#: Cells that a set's hashes are counted in, for a lower bound of how much two sets differ.
CELLS = 128
#: Sets of one group that a task compares with as many others.
BLOCK = 4096
FOUND = "kind int, a long, b long, doc_id long, digest long, size long, sketch binary"
LINK, DOCUMENT, CROWD = 0, 1, 2


def link_similar(docs: DataFrame, percent: int = PERCENT, group: int = GROUP) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    members = _classes(docs, percent, group)
    smallest = members.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def _classes(docs: DataFrame, percent: int, group: int = GROUP) -> DataFrame:
    """One row per document: doc_id, the digest of its text, n_shingles and root, which names its class; texts without words have none."""
    count = b.bucket_count(docs)
    dealt = b.deal(docs, count)
    counted = b.send(b.send(dealt, partial(_tell, percent=percent, count=count), count), _weigh, count)
    chosen = b.visit(dealt, counted, partial(_choose, percent=percent, count=count), b.PARCEL).repartitionById(count, "target")
    asked = b.send(chosen, partial(_match, percent=percent, group=group), count)
    found = _compare(dealt, asked, percent, count).checkpoint()
    links = found.where(F.col("kind") == LINK).select("a", "b")
    roots = connect(links)
    for nearest in (True, False):  # most sets join a class by their nearest one, which settles their other pairs
        rest = _between_classes(found, roots, percent, nearest)
        if rest.isEmpty():
            break
        links = links.union(_compare_rest(docs, found, rest, percent, count)).checkpoint()
        roots = connect(links)
    members = found.where(F.col("kind") == DOCUMENT).select("doc_id", "digest", F.col("size").alias("n_shingles"), F.col("a").alias("node"))
    return members.join(roots, "node", "left").withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents, all columns included, without near duplicates: the one with the smallest id of each class stays.

    Rows are told apart by id and text together, as ids may be missing or
    repeated.  Of repeated rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("digest").alias("content"))
    members = _classes(docs, percent).select("root", row.alias("row")).checkpoint()
    first = members.where("root is not null").groupBy("root").agg(F.min("row").alias("first"))
    members = members.join(first, "root", "left").withColumn("stays", F.col("root").isNull() | F.col("row").eqNullSafe(F.col("first")))
    rows = members.groupBy("row.id", "row.content", "stays").agg(F.count("*").alias("rows")).checkpoint()
    gone, again = (b.lookup(rows.where(which).select("id", "content").toDF("id of row", "digest of row")) for which in ("not stays", "stays and rows > 1"))
    same = F.col("doc_id").eqNullSafe(F.col("`id of row`")) & (b.digest("text") == F.col("`digest of row`"))
    left = docs.join(gone, same, "left_anti")
    return left.join(again, same, "left_anti").union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def _shingles(texts: b.Texts, first: int, last: int) -> np.ndarray:
    """Distinct shingle hashes of some texts in order, each below the number of its text."""
    at = texts.starts[first]
    begin, _, hashes = words(texts.data[at : texts.ends[last - 1] + 1], fold=LOWER)
    heads, tails = np.searchsorted(begin, texts.starts[first:last] - at), np.searchsorted(begin, texts.ends[first:last] - at)
    size = np.where(tails - heads >= SHINGLE, tails - heads - SHINGLE + 1, 0)
    short = np.flatnonzero((size == 0) & (tails > heads))
    value = np.concatenate([grams(hashes, SHINGLE)[expand(heads, size)], range_hashes(hashes, heads[short], tails[short])])
    keys = np.concatenate([np.repeat(np.arange(last - first), size), short]).astype(U) << U(HASH_BITS) | value >> U(64 - HASH_BITS)
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


class _Sets:
    """Sorted shingle hashes of every text of a bucket, end to end."""

    def __init__(self, texts: b.Texts):
        sizes, values = [np.zeros(0, np.int64)], [np.zeros(0, U)]
        limits = [np.searchsorted(texts.ends, np.arange(0, len(texts.data), SLICE)), np.arange(0, len(texts), DOC_SLICE), [len(texts)]]
        for first, last in pairwise(np.unique(np.concatenate(limits)).astype(np.int64)):
            keys = _shingles(texts, first, last)
            sizes.append(np.bincount((keys >> U(HASH_BITS)).astype(np.int64), minlength=last - first))
            values.append(keys & U((1 << HASH_BITS) - 1))
        self.value = np.concatenate(values)
        self.bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        self.size = np.diff(self.bounds)
        self.sums = np.concatenate([np.zeros(1, U), np.cumsum(mix(self.value + U(1)), dtype=U)])
        #: The same number for the same set, in whatever bucket.
        self.number = mix(self.sums[self.bounds[1:]] - self.sums[self.bounds[:-1]] + self.size.astype(U)).view(np.int64)

    def of(self, i: int) -> np.ndarray:
        return self.value[self.bounds[i] : self.bounds[i + 1]]

    def sketches(self) -> list[bytes]:
        """For each of CELLS equal parts of the hashes' range, how many of a set's hashes fall into it, 255 at most; then a byte of their sum."""
        cell = np.repeat(np.arange(len(self.size)) * CELLS, self.size)
        cell += (self.value * U(CELLS) >> U(HASH_BITS)).astype(np.int64)
        counts = np.bincount(cell, minlength=len(self.size) * CELLS)
        checks = np.diff(self.sums[np.concatenate([[0], np.cumsum(counts)])]) >> U(56)
        both = np.stack([np.minimum(counts, 255).reshape(-1, CELLS), checks.reshape(-1, CELLS)], axis=1).astype(np.uint8).tobytes()
        return [both[i : i + 2 * CELLS] for i in range(0, len(both), 2 * CELLS)]

    def distinct(self) -> np.ndarray:
        """One document for each set that is not empty."""
        first = np.unique(self.number, return_index=True)[1]
        return first[self.size[first] > 0]

    def segments(self, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, signature and the number of segments to look at, for every segment that is not empty.

        A set whose partners may reach into the next size band is partitioned for
        both bands; a document's rows for one band stand together.
        """
        doc = self.distinct()
        size = self.size[doc]
        top = 4 ** (np.floor(np.log2(size) / 2).astype(np.int64) + 1)  # sizes of a band: a power of four up to below the next
        largest = size * 100 // percent
        over = largest >= top
        doc, band, partner = np.concatenate([doc, doc[over]]), np.concatenate([top, top[over] * 4]), np.concatenate([np.minimum(largest, top - 1), largest[over]])
        size = self.size[doc]
        looks = (size + partner) * (100 - percent) // (100 + percent) + 1
        parts = np.where(band <= 64, band * 64, band // 2)
        entries, signatures = [np.zeros(0, np.int64)], [np.zeros(0, U)]
        for first, last in pairwise(np.unique(np.concatenate([np.searchsorted(np.cumsum(size), np.arange(0, size.sum(), STEP)), [len(doc)]])).astype(np.int64)):
            here = slice(first, last)
            at = expand(self.bounds[doc[here]], size[here])
            entry = np.repeat(np.arange(first, last), size[here])
            segment = self.value[at] * parts[entry].astype(U) >> U(HASH_BITS)
            fresh = np.ones(len(at), bool)
            fresh[1:] = (segment[1:] != segment[:-1]) | (entry[1:] != entry[:-1])
            start = np.flatnonzero(fresh)
            stop = np.append(start[1:], len(at)) - 1
            entries.append(entry[start])
            signatures.append(mix(self.sums[at[stop] + 1] - self.sums[at[start]] + mix(segment[start] * U(64) + np.log2(band[entries[-1]]).astype(U))))
        entry, signature = np.concatenate(entries), np.concatenate(signatures)
        # Should a set fall into too few segments, the empty ones count too; all such sets of a band share one signature.
        few = np.flatnonzero(np.bincount(entry, minlength=len(doc)) < looks)
        entry, signature = np.concatenate([entry, few]), np.concatenate([signature, mix(band[few].astype(U))])
        return doc[entry], signature, looks[entry] + (entry.astype(np.int64) << 32)


def _tell(table: pa.Table, percent: int, count: int):
    """Tell every key range the signatures of this bucket's segments."""
    bucket = table["bucket"][0].as_py()
    signature = np.sort(_Sets(b.Texts(table)).segments(percent)[1])
    at = b.cuts(signature, count)
    short = (signature >> U(16)).view(np.uint8).reshape(-1, 8)[:, :6]
    yield b.parcels([(k, bucket, short[i:j].tobytes()) for k, (i, j) in enumerate(zip(at, at[1:], strict=False)) if j > i])


def _long(packed: np.ndarray) -> np.ndarray:
    """Six-byte numbers as unsigned 64-bit ones."""
    values = np.zeros((len(packed) // 6, 8), np.uint8)
    values[:, :6] = packed.reshape(-1, 6)
    return values.view(U).ravel()


def _weigh(table: pa.Table):
    """Answer with the cost of each signature: 0 if it occurs once, else the bits of its count."""
    rows = [(r["source"], _long(np.frombuffer(r["data"], np.uint8))) for r in table.to_pylist()]
    signature = np.concatenate([r[1] for r in rows])
    order = np.argsort(signature)
    ordered = signature[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    times = np.diff(np.append(np.flatnonzero(fresh), len(order)))
    cost = np.empty(len(order), np.uint8)
    cost[order] = np.repeat(np.log2(times).astype(np.uint8) + (times > 1), times)
    ends = np.cumsum([len(r[1]) for r in rows])
    key_range = table["target"][0].as_py()
    yield b.parcels([(r[0], key_range, part.tobytes()) for r, part in zip(rows, np.split(cost, ends[:-1]), strict=True)])


def _choose(table: pa.Table, sent: pa.Table, percent: int, count: int) -> pa.Table:
    """Send each set's cheapest segments, as many as it must look at, to the key ranges that own them."""
    if not len(table) or not len(sent):
        return b.parcels([])
    bucket, sets = table["bucket"][0].as_py(), _Sets(b.Texts(table))
    doc, signature, looks = sets.segments(percent)
    cost = np.empty(len(signature), np.uint8)
    cost[np.argsort(signature, kind="stable")] = np.frombuffer(b"".join(r["data"] for r in sorted(sent.to_pylist(), key=lambda r: r["source"])), np.uint8)
    entry, looks = looks >> 32, looks & 0xFFFFFFFF
    order = np.lexsort((signature, cost, entry))
    place = np.arange(len(order)) - np.searchsorted(entry[order], entry[order])
    order = order[(place < looks[order]) & (cost[order] > 0)]
    order = order[np.argsort(signature[order], kind="stable")]
    doc, signature = doc[order], signature[order]
    at = b.cuts(signature, count)
    return b.parcels([(k, bucket, b.pack(signature[i:j], sets.number[doc[i:j]], sets.size[doc[i:j]])) for k, (i, j) in enumerate(zip(at, at[1:], strict=False)) if j > i])


def _match(table: pa.Table, percent: int, group: int):
    """Ask for comparisons of sets that share a signature: target is the bucket of the first set."""
    rows = [(r["source"], b.unpack(r["data"], U, np.int64, np.int64)) for r in table.to_pylist()]
    signature, number, size = (np.concatenate([r[1][i] for r in rows]) for i in range(3))
    bucket = np.repeat([r[0] for r in rows], [len(r[1][0]) for r in rows])
    order = np.lexsort((bucket, number, signature))
    signature, number, size, bucket = (x[order] for x in (signature, number, size, bucket))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (signature[1:] != signature[:-1]) | (number[1:] != number[:-1])
    signature, number, size, bucket = (x[fresh] for x in (signature, number, size, bucket))
    head = np.searchsorted(signature, signature)
    members = np.searchsorted(signature, signature, "right") - head
    i = np.flatnonzero((members > group) & (np.arange(len(head)) > head))
    pairs = [(head[i], i)]
    for step in range(1, group):
        i = np.flatnonzero((members[:-step] <= group) & (signature[step:] == signature[:-step]))
        pairs.append((i, i + step))
    i, j = (np.concatenate(x) for x in zip(*pairs, strict=True))
    near = np.minimum(size[i], size[j]) * 100 >= np.maximum(size[i], size[j]) * percent
    i, j = i[near], j[near]
    first = np.unique(np.stack([number[i], number[j]]), axis=1, return_index=True)[1] if len(i) else i
    i, j = i[first], j[first]
    key_range, out = table["target"][0].as_py(), []
    for k in np.unique(bucket[i]):
        own = bucket[i] == k
        out.append((int(k), key_range, b.pack(number[i[own]], number[j[own]], bucket[j[own]])))
    crowd = members > group
    if crowd.any():
        out.append((key_range, -1, b.pack(signature[crowd].view(np.int64), number[crowd])))
    yield b.parcels(out)


def _compare(dealt: DataFrame, asked: DataFrame, percent: int, count: int) -> DataFrame:
    shipped = b.visit(dealt, asked, _ship, b.PARCEL).repartitionById(count, "target")
    return b.visit(dealt, shipped, partial(_verify, percent=percent), FOUND)


def _ship(table: pa.Table, sent: pa.Table) -> pa.Table:
    """Send each asked set once to every bucket that holds partners of it."""
    out = [(r["target"], -1, r["data"]) for r in sent.to_pylist() if r["source"] < 0]
    parts = [b.unpack(r["data"], np.int64, np.int64, np.int64) for r in sent.to_pylist() if r["source"] >= 0]
    if not parts:
        return b.parcels(out)
    sets, bucket = _Sets(b.Texts(table)), table["bucket"][0].as_py()
    number, partner, to = np.unique(np.stack([np.concatenate([p[i] for p in parts]) for i in range(3)]), axis=1)
    order = np.lexsort((number, to))
    number, partner, to = number[order], partner[order], to[order]
    known = np.argsort(sets.number)
    doc = known[np.searchsorted(sets.number, number, sorter=known)]
    for k in np.unique(to):
        own = slice(np.searchsorted(to, k), np.searchsorted(to, k, "right"))
        sends, which = np.unique(doc[own], return_inverse=True)
        values = sets.value[expand(sets.bounds[sends], sets.size[sends])]
        out.append((int(k), bucket, b.pack(sets.number[sends], sets.size[sends], which, partner[own], values.view(np.uint8).reshape(-1, 8)[:, :6].ravel())))
    return b.parcels(out)


def _verify(table: pa.Table, sent: pa.Table, percent: int) -> pa.Table:
    """Compare the sets sent with this bucket's own; returns links, documents and memberships of crowded segments."""
    texts = b.Texts(table)
    sets = _Sets(texts)
    known = np.argsort(sets.number)
    links, crowds = [], [np.zeros((2, 0), np.int64)]
    for row in sent.to_pylist():
        if row["source"] < 0:
            crowds.append(np.stack(b.unpack(row["data"], np.int64, np.int64)))
            continue
        number, size, which, partner, packed = b.unpack(row["data"], np.int64, np.int64, np.int64, np.int64, np.uint8)
        values, ends = _long(packed), np.cumsum(size)
        own = known[np.searchsorted(sets.number, partner, sorter=known)]
        for i, mine in zip(which.tolist(), own.tolist(), strict=True):
            theirs, ours = values[ends[i] - size[i] : ends[i]], sets.of(mine)
            place = np.searchsorted(theirs, ours)
            place[place == len(theirs)] = 0
            both = int(np.count_nonzero(theirs[place] == ours))
            if 100 * both >= percent * (len(theirs) + len(ours) - both):
                links.append((number[i], sets.number[mine]))
    links, crowds = np.array(links, np.int64).reshape(-1, 2).T, np.concatenate(crowds, axis=1)
    gaps = pa.nulls(links.shape[1], pa.int64()), pa.nulls(crowds.shape[1], pa.int64())
    none = pa.nulls(len(texts), pa.int64())
    return pa.Table.from_arrays([
        pa.array(np.repeat(np.array([LINK, DOCUMENT, CROWD], np.int32), [links.shape[1], len(texts), crowds.shape[1]])),
        pa.chunked_array([pa.array(links[0]), pa.array(sets.number), pa.array(crowds[0])]),
        pa.chunked_array([pa.array(links[1]), none, pa.array(crowds[1])]),
        pa.chunked_array([gaps[0], texts.id_column(), gaps[1]]),
        pa.chunked_array([gaps[0], pa.array(texts.digests), gaps[1]]),
        pa.chunked_array([gaps[0], pa.array(sets.size), gaps[1]]),
        pa.chunked_array([pa.nulls(len(gaps[0]), pa.binary()), pa.array(sets.sketches(), pa.binary()), pa.nulls(len(gaps[1]), pa.binary())]),
    ], names=["kind", "a", "b", "doc_id", "digest", "size", "sketch"])


def _between_classes(found: DataFrame, roots: DataFrame, percent: int, nearest: bool = False, block: int = BLOCK) -> DataFrame:
    """Pairs of sets that share a crowded segment but no class yet, and that may be similar enough.

    Sets that share one segment mostly share many.  So segments are named after
    the first set that holds them, and those of one name are looked at together:
    two sets then meet about once, not once a segment.  In each such group, sets
    outside its largest class are compared with all others, block by block.  With
    ``nearest``, each gets one pair a block at most, with the set most like it.
    """
    crowd = found.where(F.col("kind") == CROWD).select(F.col("a").alias("segment"), F.col("b").alias("node"))
    crowd = crowd.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    mixed = crowd.groupBy("segment").agg(F.min("node").alias("head"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    members = crowd.join(mixed.select("segment", "head"), "segment").select("head", "node", "root").distinct().checkpoint()
    classes = members.groupBy("head", "root").agg(F.count("*").alias("rows")).groupBy("head").agg(F.sum("rows").alias("rows"), F.max(F.struct("rows", "root")).alias("main"))
    classes = classes.select("head", F.col("main.root").alias("main"), F.ceil(F.col("rows") / block).alias("blocks"), F.ceil((F.col("rows") - F.col("main.rows")) / block).alias("asking"))
    sets = found.where(F.col("kind") == DOCUMENT).select(F.col("a").alias("node"), "size", "sketch").dropDuplicates(["node"])
    placed = members.join(classes.where("asking > 0"), "head").join(sets, "node")
    row = ["head", "node", "root", "size", "sketch"]
    of, by = F.pmod(F.xxhash64("node"), "blocks"), F.pmod(F.xxhash64("node"), "asking")
    asked = placed.select(*row, F.lit(False).alias("asks"), of.alias("of"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("asking") - 1)).alias("by"))
    asks = placed.where("root != main").select(*row, F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("of"), by.alias("by"))
    return asked.union(asks).groupBy("head", "of", "by").applyInArrow(lambda rows: _may_link(rows, percent, nearest), "node long, other long").distinct().checkpoint()


def _may_link(table: pa.Table, percent: int, nearest: bool) -> pa.Table:
    """Pairs of an asking set and one of another class whose counts differ by no more than those of similar sets can."""
    node, root, size, asks = (table[c].to_numpy() for c in ("node", "root", "size", "asks"))
    counts, checks = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, 2, CELLS).transpose(1, 0, 2)
    asking, asked, pairs = np.flatnonzero(asks), np.flatnonzero(~asks), [np.zeros((2, 0), np.int64)]
    theirs, their_checks = counts[asked], checks[asked]
    step = max(1, (1 << 24) // (max(1, len(asked)) * CELLS))
    for at in range(0, len(asking), step):
        rows = asking[at : at + step]
        apart = np.maximum(counts[rows, None], theirs) - np.minimum(counts[rows, None], theirs)
        # As many hashes, but not the same ones: at least one on either side is missing on the other.
        apart += 2 * ((apart == 0) & (checks[rows, None] != their_checks) & (theirs < 255)).view(np.uint8)
        apart = apart.sum(axis=2, dtype=np.int64)
        both = size[rows, None] + size[asked]
        near = (apart * (100 + percent) <= (100 - percent) * both) & (root[rows, None] != root[asked])
        if nearest:
            near &= np.arange(len(asked)) == np.where(near, apart / both, 2).argmin(axis=1)[:, None]
        i, j = rows[np.nonzero(near)[0]], asked[np.nonzero(near)[1]]
        pairs.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]))
    a, b_ = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return pa.Table.from_arrays([pa.array(a), pa.array(b_)], names=["node", "other"])


def _compare_rest(docs: DataFrame, found: DataFrame, pairs: DataFrame, percent: int, count: int) -> DataFrame:
    """Links among given pairs of sets, from one document of each."""
    named = pairs.select(F.explode(F.array("node", "other")).alias("a")).distinct()
    holders = found.where(F.col("kind") == DOCUMENT).join(named, "a").groupBy("a").agg(F.max("doc_id").alias("doc_id"))
    ids = holders.select(F.col("doc_id").alias("held")).distinct()
    dealt = b.deal(docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("held")), "left_semi"), count)
    places = dealt.mapInArrow(b.whole(_places), "number long, bucket int").groupBy("number").agg(F.min("bucket").alias("bucket"))
    placed = pairs.join(places.toDF("node", "target"), "node").join(places.toDF("other", "to"), "other")
    asked = placed.select("target", "node", "other", "to").repartitionById(count, "target").mapInArrow(b.whole(_ask_rest), b.PARCEL)
    return _compare(dealt, asked.repartitionById(count, "target"), percent, count).where(F.col("kind") == LINK).select("a", "b")


def _places(table: pa.Table):
    numbers = _Sets(b.Texts(table)).number
    yield pa.Table.from_arrays([pa.array(numbers), pa.array(np.full(len(numbers), table["bucket"][0].as_py(), np.int32))], names=["number", "bucket"])


def _ask_rest(table: pa.Table):
    yield b.parcels([(table["target"][0].as_py(), 0, b.pack(*(table[c].to_numpy().astype(np.int64) for c in ("node", "other", "to"))))])
