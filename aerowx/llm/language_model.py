"""Probability of texts under a language model learnt from the corpus.

The model is made of words.  Documents are of one of ``KINDS`` kinds, by the
letters that follow each other in them, so that languages fall apart.  Every word
is predicted bit by bit, by contexts whose answers are mixed: counts of words in
documents of its kind, in all documents, and, for words that no training document
holds, counts of letters.  Within a document, words that it has used before become
likelier.  Probabilities of all texts add up to one at most: the choice of a kind
is paid for, and a known word's chance of being spelt anew is left out.

Words are counted over all training documents: each bucket of documents sends
each of its words once to the key range that owns it, which adds up the counts.
A first pass gathers sums of bounded size from all key ranges and stores every known
word once; weights are learnt from these sums and in a few rounds over all known
words.  A second pass answers every bucket with the chances of its words.
Scores don't depend on the number of buckets.  There are at most ``CELLS`` key
ranges; in a corpus with more buckets than that, ranges hold more words each.

Letters A to Z are lower-cased, words are separated by white space, and every
text ends with an end token.  Missing texts count as empty: they consist of the
end token.  Every tenth document by the checksum of its id is held out: nothing
is learnt from it.  Documents without an id are held out as well.  Rows that
repeat an id are documents of their own.  An empty table gives an empty result.
Other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from aerowx.llm import buckets as b
from aerowx.llm.context_mixing import CELL_BITS, CELLS, KINDS, PLACES, SUMS, Spelling, Totals, Words, letter_counts
from aerowx.llm.hashing import LOWER, U, mix, words
from aerowx.llm.window_runs import expand
from aerowx.session import workspace

HELD_OUT = 10
#: Added to every count by the plain word model that scores are compared with.
FLOOR = 0.1
#: Largest share of a token's probability that words used before in the document get, and how many words it takes to reach half of it.
RECALL, RECALL_WORDS = 0.15, 60.0
#: Hashed pairs of letters, whose counts tell the kinds of documents apart.
PAIRS = 1 << 10
#: Tasks that add up the sums of all key ranges.
PARTS = 16
#: Bytes of text that the first pass reads at a time.
SLICE = 16 << 20
#: Times that all known words are read to learn letters' weights.
ROUNDS = 4
#: The bits of a hash that number its cell; key ranges own whole cells.
CELL = ~U((1 << 64 - CELL_BITS) - 1)
END = mix(np.array([7], U))[0]
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: token counts and log10 probabilities by the plain word model and by this one."""
    count = b.bucket_count(docs)
    dealt = b.deal(docs, count)
    # The first pass needs no answers, so it takes documents where they are.
    text = F.coalesce("text", F.lit("")).alias("text")
    here = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, b.digest("text").alias("digest"), F.lit(0).alias("bucket"))
    heard = here.mapInArrow(partial(_tell_slices, count=count), b.PARCEL).repartitionById(count, "target")
    workspace(docs.sparkSession)
    summed = b.send(heard, _sum_up, PARTS + count).mapInArrow(_add, b.PARCEL).checkpoint()
    model = Model(summed.filter(F.col("target") < PARTS).toArrow())
    known = summed.filter(F.col("target") >= PARTS)
    for _ in range(ROUNDS):
        sums = known.mapInArrow(partial(_letter_sums, spelling=model.spelling), "place int, value long")
        model.learn_letters(sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    model.spelling.settle()
    told = b.send(dealt, partial(_tell, count=count), count)
    return b.visit(dealt, b.send(told, partial(_answer, model=model), count), partial(_score, model=model), RESULT)


def is_held_out(doc_id: int) -> bool:
    return doc_id == b.NO_ID or zlib.crc32(str(doc_id).encode()) % HELD_OUT == 0


@cache
def _directions() -> np.ndarray:
    return np.random.default_rng(3).normal(size=(PAIRS, KINDS))


def kinds_of(texts: b.Texts) -> np.ndarray:
    """The fixed direction nearest to each text's counts of letter pairs; texts of one language mostly share it."""
    out = np.zeros(len(texts), np.int64)
    for at in range(0, len(texts), 8):
        starts, ends = texts.starts[at : at + 8], texts.ends[at : at + 8]
        data = LOWER[texts.data[starts[0] : ends[-1] + 1]]
        letter = data >= 0x61
        inside = letter[:-1] & letter[1:]
        pairs = (data[:-1].astype(np.uint16) << 8 | data[1:])[inside] * np.uint16(0x9E37) >> 6
        of = np.repeat(np.arange(len(starts), dtype=np.int32) * PAIRS, ends - starts + 1)[:-1][inside]
        counts = np.bincount(of + pairs, minlength=len(starts) * PAIRS).reshape(-1, PAIRS)
        out[at : at + 8] = np.argmax(np.sqrt(counts) @ _directions(), axis=1)
    return out


class _Tokens:
    """Tokens of a bucket, its distinct words in the order of their hashes, and its distinct pairs of word and kind of document."""

    def __init__(self, texts: b.Texts):
        begin, end, hashes = words(texts.data, fold=LOWER)
        self.sizes = np.diff(np.searchsorted(begin, np.append(texts.starts, len(texts.data)))) + 1
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.hashes = np.full(int(self.sizes.sum()), END, U)
        inner = np.ones(len(self.hashes), bool)
        inner[np.cumsum(self.sizes) - 1] = False
        self.hashes[inner] = hashes
        self.begin, self.length = np.zeros((2, len(inner)), np.int64)
        self.begin[inner], self.length[inner] = begin, end - begin
        self.held_out = np.array([is_held_out(i) for i in texts.ids.tolist()], bool)
        self.words, self.first, self.word = np.unique(self.hashes, return_index=True, return_inverse=True)
        self.pairs, self.pair = np.unique(self.word * KINDS + kinds_of(texts)[self.text], return_inverse=True)


def _tell(table: pa.Table, count: int):
    """Tell every key range its words, how often training documents use them, and how they are spelt."""
    texts, bucket = b.Texts(table), table["bucket"][0].as_py()
    t = _Tokens(texts)
    times = np.bincount(t.pair, weights=~t.held_out[t.text], minlength=len(t.pairs)).astype(np.uint32)
    begin, length = t.begin[t.first], t.length[t.first]
    at, data = b.cuts(t.words & CELL, count), LOWER[texts.data]
    word, kind = t.pairs // KINDS, (t.pairs % KINDS).astype(np.uint8)
    many, pair_at = np.bincount(word, minlength=len(t.words)).astype(np.uint8), np.searchsorted(word, at)
    yield b.parcels([
        (k, bucket, b.pack(t.words[i:j], length[i:j].astype(np.uint32), data[expand(begin[i:j], length[i:j])], many[i:j], kind[p:q], times[p:q]))
        for k, (i, j, p, q) in enumerate(zip(at, at[1:], pair_at, pair_at[1:], strict=False))
    ])


def _tell_slices(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """As ``_tell``, for documents as they come in, some megabytes at a time."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // SLICE
        for at, end in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right")), strict=True):
            for told in _tell(pa.Table.from_batches([batch.slice(at, end - at)]), count):
                yield from told.to_batches()


class _Range:
    """Words of a key range in the order of their hashes, and the counts of each pair of word and kind."""

    def __init__(self, table: pa.Table):
        self.sources = table["source"].to_pylist()
        rows = [b.unpack(data, U, np.uint32, np.uint8, np.uint8, np.uint8, np.uint32) for data in table["data"].to_pylist()]
        hashes, length, self.data, many, kind, times = (np.concatenate([r[i] for r in rows]) for i in range(6))
        self.hashes, first, self.asked = np.unique(hashes, return_index=True, return_inverse=True)
        pairs, self.asked_pair = np.unique(np.repeat(self.asked, many) * KINDS + kind, return_inverse=True)
        self.word, self.kind = pairs // KINDS, pairs % KINDS
        self.own = np.bincount(self.asked_pair, weights=times, minlength=len(pairs)).astype(np.int64)
        self.every = np.bincount(self.word, weights=self.own, minlength=len(self.hashes)).astype(np.int64)
        self.begin, self.length = (np.cumsum(length.astype(np.int64)) - length)[first], length[first].astype(np.int64)
        self.ends = [np.cumsum([len(r[i]) for r in rows])[:-1] for i in (0, 4)]


def _sum_up(table: pa.Table) -> Iterator[pa.Table]:
    """What the model needs to know of a key range: sums, a part to each task, and the letters of all its known words."""
    r = _Range(table)
    cell = (r.hashes >> U(64 - CELL_BITS)).astype(np.int64)
    once = r.own == 1
    # Each known word teaches its letters once, in the kind that uses it most.
    taught = np.lexsort((-r.own, r.word))[np.searchsorted(r.word, np.flatnonzero(r.every))]
    of, kind = r.word[taught], r.kind[taught]
    sums = np.concatenate([
        np.bincount(cell[r.word] * KINDS + r.kind, r.own, CELLS * KINDS), np.bincount(cell[of], minlength=CELLS),
        *(np.bincount(r.kind, w, KINDS) for w in (r.own, once, once & (r.every[r.word] > 1))), letter_counts(r.data, r.begin[of], r.length[of], kind),
    ]).astype(np.int64)
    there = np.flatnonzero(sums)
    at = np.searchsorted(there, np.linspace(0, len(sums), PARTS + 1).astype(np.int64))
    begin, length, source = r.begin[of], r.length[of], table["target"][0].as_py()
    yield b.parcels([*((k, source, b.pack(there[i:j], sums[there[i:j]])) for k, (i, j) in enumerate(zip(at, at[1:], strict=False))),
                     (PARTS + source, source, b.pack(length, kind, r.data[expand(begin, length)]))])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up sums as they come in; words go through."""
    total, part = np.zeros(PLACES[-1], np.int64), None
    for batch in batches:
        for row in batch.to_pylist():
            if row["target"] >= PARTS:
                yield from b.parcels([(row["target"], row["source"], row["data"])]).to_batches()
            else:
                part = row["target"]
                place, value = b.unpack(row["data"], np.int64, np.int64)
                total[place] += value
    if part is not None:
        there = np.flatnonzero(total)
        yield from b.parcels([(part, 0, b.pack(there, total[there]))]).to_batches()


def _letter_sums(batches: Iterator[pa.RecordBatch], spelling: Spelling) -> Iterator[pa.RecordBatch]:
    """Sums over the letters of known words."""
    for batch in batches:
        for data in batch["data"].to_pylist():
            length, kind, letters = b.unpack(data, np.int64, np.int64, np.uint8)
            sums = spelling.sums(letters, np.cumsum(length) - length, length, kind).ravel()
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(sums[place])], ["place", "value"])


class Model:
    """Weights and sums that every task needs; their size is bounded."""

    def __init__(self, gathered: pa.Table):
        sums = np.zeros(PLACES[-1], np.int64)
        for data in gathered["data"].to_pylist():
            place, value = b.unpack(data, np.int64, np.int64)
            sums[place] = value
        cells, in_cell, totals, letters = (sums[i:j] for i, j in zip(PLACES, PLACES[1:], strict=False))
        self.tokens, self.distinct, self.totals = int(cells.sum()), int(in_cell.sum()), Totals(totals)
        self.words, self.spelling = Words(cells, in_cell, self.totals), Spelling(letters)

    def learn_letters(self, found: pa.Table) -> None:
        sums = np.zeros(len(self.spelling.start) * SUMS, np.int64)
        sums[found["place"].to_numpy()] = found["value"].to_numpy()
        self.spelling.learn(sums.reshape(-1, SUMS))


def _answer(table: pa.Table, model: Model) -> Iterator[pa.Table]:
    """Tell every bucket how often its words occur, and the natural log of each one's chance in its kind."""
    r, totals = _Range(table), model.totals
    chance, known = np.zeros(len(r.word)), r.every[r.word] > 0
    number = np.cumsum(r.every > 0) - 1
    here = np.flatnonzero(known)
    chance[here] = model.words.log_chances(r.hashes[r.every > 0], r.every[r.every > 0], number[r.word[here]], r.kind[here], r.own[here])
    new = np.flatnonzero(~known)
    chance[new] = model.spelling.log_chances(r.data, r.begin[r.word[new]], r.length[r.word[new]], r.kind[new])
    share = np.where(known, (totals.size + totals.borrowed)[r.kind], totals.new[r.kind])
    chance += np.log(share / (totals.size + totals.once)[r.kind])
    source = table["target"][0].as_py()
    yield b.parcels([
        (to, source, b.pack(r.every[w].astype(np.uint32), chance[p].astype(np.float32)))
        for to, w, p in zip(r.sources, np.split(r.asked, r.ends[0]), np.split(r.asked_pair, r.ends[1]), strict=True)
    ])


def _score(table: pa.Table, sent: pa.Table, model: Model) -> pa.Table:
    """Scores of every text of a bucket."""
    texts = b.Texts(table)
    t = _Tokens(texts)
    parts = [b.unpack(r["data"], np.uint32, np.float32) for r in sorted(sent.to_pylist(), key=lambda r: r["source"])]
    times, chance = (np.concatenate([p[i] for p in parts]).astype(float) for i in range(2))
    base = np.log10((times + FLOOR) / (model.tokens + FLOOR * (model.distinct + 1)))
    static = np.exp(chance)[t.pair]
    # Uses of each word so far in its text: places in the order of (text, word) less the first of the pair.
    order = np.lexsort((t.word, t.text))
    pair = np.ones(len(order), bool)
    pair[1:] = (t.word[order][1:] != t.word[order][:-1]) | (t.text[order][1:] != t.text[order][:-1])
    heads = np.flatnonzero(pair)
    used = np.empty(len(order), np.int64)
    used[order] = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    passed = np.arange(len(order)) - np.repeat(np.cumsum(t.sizes) - t.sizes, t.sizes)
    share = RECALL * passed / (passed + RECALL_WORDS)
    log = np.where(used > 0, np.log10((1 - share) * static + share * used / np.maximum(passed, 1)), np.log10(1 - share) + chance[t.pair] / np.log(10))
    kind = t.pairs[t.pair[np.cumsum(t.sizes) - 1]] % KINDS
    score = np.bincount(t.text, weights=log, minlength=len(texts)) + np.log10((model.totals.size[kind] + 1) / (model.tokens + KINDS))
    size = texts.ends - texts.starts + 1
    return pa.Table.from_pydict({
        "doc_id": texts.id_column(), "held_out": t.held_out, "n_tokens": t.sizes, "n_known": np.bincount(t.text, weights=times[t.word] > 0, minlength=len(texts)).astype(np.int64),
        "train_tokens": np.full(len(texts), model.tokens), "base_score": np.bincount(t.text, weights=base[t.word], minlength=len(texts)),
        "score": score, "bits_per_byte": -score / np.log10(2) / size,
    })
