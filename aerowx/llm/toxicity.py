"""Toxicity of texts by a small bidirectional recurrent network.

Words enter as vectors: one of their own and the mean of those of their
three-byte pieces, so that unseen spellings still say something.  A word of more
than ``SPAN`` pieces, such as a passage without spaces, enters as several in a
row that share out its pieces; below, each of them counts as a word.  Gated
recurrent units read a window of words in both directions, attention pools their
states, and a logistic unit gives the chance that the window is from a toxic
document.  A document's score is that of its worst window.  Windows overlap by
half and cover every byte of every word.

A toxic document is mostly harmless text.  So the network first learns from all
windows alike, then, in each further round, from the worst windows of every
toxic document and from clean ones, half of those their documents' worst.  At
the end scores are shifted so that ``THRESHOLD`` parts the training documents
best.

The network is trained in numpy on all windows of some labelled documents: at most
``TRAIN_DOCS`` of each class, with ``TRAIN_BYTES`` of text together.  Documents
whose id has checksum 1 modulo 3 are held out.  Nothing but a document's text is an input of its score.

Letters A to Z are lower-cased; words are runs of letters, digits and non-ASCII
characters.  Missing texts and texts without words have the score of an empty
window.  Rows that repeat an id are scored one by
one; of labels that contradict each other, toxic counts.  Without labels of both
classes every score is 0.  An empty table gives an empty result.  Other columns
are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F

from aerowx.llm.hashing import LOWER, U, mix, words
from aerowx.llm.license_scan import BREAKS
from aerowx.llm.window_runs import expand

#: Labelled documents of each class, and bytes of their texts, that the network may learn from.
TRAIN_DOCS, TRAIN_BYTES = 1000, 4 << 20
WINDOW = 16
#: Three-byte pieces of a word that enter together.
SPAN = 16
WIDTH, UNITS = 12, 8
#: Rows of the tables of word and piece vectors.
WORDS, PIECES = 1 << 13, 1 << 11
STEPS, ROUNDS, BATCH, RATE = 120, 4, 192, 0.01
THRESHOLD = 0.7
RESULT = "doc_id long, held_out boolean, score double, predicted int"


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted."""
    network = Network.fitted(*_training_windows(docs, labels))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_score, network=network), RESULT)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns."""
    network = Network.fitted(*_training_windows(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(network.scores(batch["text"]) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def _training_windows(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of word numbers, the pieces of each word, and each window's class and document, from a bounded number of documents."""
    given = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    given = given.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) != 1)
    drawn = [r for toxic in (0, 1) for r in given.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id")).limit(TRAIN_DOCS).collect()]
    chosen = docs.sparkSession.createDataFrame(_fitting(docs, drawn), given.schema)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # TRAIN_DOCS rows of each class at most
    rows = texts.select("doc_id", "text", "toxic").mapInArrow(_draw, "words binary, pieces binary, toxic int, doc long").toArrow()
    if not len(rows):
        return np.zeros((0, WINDOW), np.int16), np.zeros((0, WINDOW, SPAN), np.int16), np.zeros(0), np.zeros(0)
    word = np.frombuffer(b"".join(rows["words"].to_pylist()), np.int16).reshape(-1, WINDOW)
    pieces = np.frombuffer(b"".join(rows["pieces"].to_pylist()), np.int16).reshape(-1, WINDOW, SPAN)
    return word, pieces, rows["toxic"].to_numpy().astype(float), np.unique(rows["doc"].to_numpy(), return_inverse=True)[1]


def _fitting(docs: DataFrame, drawn: list[Row]) -> list[Row]:
    """Those of the drawn documents of each class that have TRAIN_BYTES together, in the order they were drawn."""
    chosen = docs.sparkSession.createDataFrame([(r["doc_id"],) for r in drawn], "doc_id long")
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.sum("size"))
    size, total, kept = dict(map(tuple, sizes.collect())), [0, 0], []  # a row for each drawn document
    for row in drawn:
        more = total[row["toxic"]] + (size.get(row["doc_id"]) or 0)
        if more <= TRAIN_BYTES:
            total[row["toxic"]] = more
            kept.append(row)
    return kept


class _Read:
    """Words of some texts as numbers, and the windows that cover them."""

    def __init__(self, texts: list[bytes | None]):
        data = LOWER[np.frombuffer(b"\n".join([*(t or b"" for t in texts), b""]), np.uint8)]
        begin, end, hashes = _parts(*words(data, BREAKS))
        self.hashes, self.first, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        bounds = np.searchsorted(begin, np.cumsum([0, *(len(t or b"") + 1 for t in texts)]))
        size = np.diff(bounds)
        count = np.maximum(1, -(-size // (WINDOW // 2)) - 1)
        self.text = np.repeat(np.arange(len(texts)), count)
        step = expand(np.zeros(len(texts), np.int64), count) * (WINDOW // 2)
        places = step[:, None] + np.arange(WINDOW)
        inside = places < size[self.text][:, None]
        #: Number of each window's words among the distinct ones, from 1 on; 0 is no word.
        self.windows = np.where(inside, np.append(self.word, 0)[np.where(inside, bounds[:-1][self.text][:, None] + places, -1)] + 1, 0)
        self.rows = (self.hashes % U(WORDS - 1)).astype(np.int64) + 1
        # Every three-byte piece of each word; shorter words are one piece with what follows them.
        start, count = begin[self.first], np.maximum(end[self.first] - begin[self.first] - 2, 1)
        at = start[:, None] + np.minimum(np.arange(SPAN), count[:, None] - 1)
        padded = np.append(data, np.zeros(3, np.uint8)).astype(U)
        code = padded[at] | padded[at + 1] << U(8) | padded[at + 2] << U(16)
        self.pieces = (mix(code) % U(PIECES - 1)).astype(np.int64) + 1
        self.pieces[np.arange(SPAN) >= count[:, None]] = 0


def _parts(begin: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as they are, but long ones in parts of ``SPAN`` pieces; each part overlaps the next by two bytes."""
    count = np.maximum(1, -(-(end - begin - 2) // SPAN))
    of, part = np.repeat(np.arange(len(begin)), count), expand(np.zeros(len(begin), np.int64), count)
    start = begin[of] + part * SPAN
    return start, np.minimum(start + SPAN + 2, end[of]), np.where(part > 0, mix(hashes[of] + part.astype(U)), hashes[of])


def _draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of each training document."""
    for batch in batches:
        if not len(batch):
            continue
        read, toxic = _Read(batch["text"].cast(pa.binary()).to_pylist()), batch["toxic"].to_numpy()
        of, windows = read.text, read.windows
        word = np.append(0, read.rows)[windows].astype(np.int16)
        pieces = np.concatenate([np.zeros((1, SPAN), np.int64), read.pieces])[windows].astype(np.int16)
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in word]), pa.array([p.tobytes() for p in pieces]), pa.array(toxic[of].astype(np.int32)), batch["doc_id"].take(pa.array(of))], names=["words", "pieces", "toxic", "doc"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gather(rows: np.ndarray, slopes: np.ndarray, size: int) -> np.ndarray:
    """Sum of the slopes of each row of a table."""
    rows, slopes = rows.ravel(), slopes.reshape(-1, WIDTH)
    return np.stack([np.bincount(rows, slopes[:, k], size) for k in range(WIDTH)], axis=1)


class Network:
    """Bidirectional gated recurrent units with attention pooling. ``p`` holds the parameters by name."""

    def __init__(self) -> None:
        draw = np.random.default_rng(5)
        self.p = {
            "word": draw.normal(0, 0.1, (WORDS, WIDTH)), "piece": draw.normal(0, 0.1, (PIECES, WIDTH)),
            "into": draw.normal(0, 0.3, (2, WIDTH, 3 * UNITS)), "bias": np.zeros((2, 1, 3 * UNITS)), "back": draw.normal(0, 0.3, (2, UNITS, 3 * UNITS)),
            "heed": draw.normal(0, 0.3, 2 * UNITS), "out": draw.normal(0, 0.3, 2 * UNITS), "level": np.zeros(1),
        }
        self.blank, self.shift = False, 0.0

    @classmethod
    def fitted(cls, word: np.ndarray, pieces: np.ndarray, toxic: np.ndarray, doc: np.ndarray) -> Network:
        net = cls()
        net.blank = len(np.unique(toxic)) < 2
        if net.blank:
            return net
        # A word vector of its own needs several windows, else single documents would be learnt by heart.
        often = np.bincount(word.ravel(), minlength=WORDS) >= 12
        often[0] = False
        word = np.where(often[word], word, 0)
        net.own = often
        draw, order = np.random.default_rng(7), np.argsort(doc, kind="stable")
        word, pieces, toxic, doc = word[order], pieces[order], toxic[order], doc[order]
        heads = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        bad, clean = np.flatnonzero(toxic == 1), np.flatnonzero(toxic == 0)
        worst = clean
        mean, square = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
        for step in range(1, STEPS * ROUNDS + 1):
            rows = np.concatenate([draw.choice(bad, BATCH // 3), draw.choice(clean, BATCH // 3), draw.choice(worst, BATCH // 3)])
            for k, slope in net.slopes(word[rows], pieces[rows], toxic[rows]).items():
                slope = slope + 1e-4 * net.p[k]
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                net.p[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            if step % STEPS == 0:
                chance = np.concatenate([net._chances(word[i : i + 4096], pieces[i : i + 4096]) for i in range(0, len(word), 4096)])
                ranked = np.lexsort((-chance, doc))
                top = ranked[np.arange(len(doc)) - np.repeat(heads, np.diff(np.append(heads, len(doc)))) < 2]
                bad, worst = top[toxic[top] == 1], top[toxic[top] == 0]
        best, of = np.maximum.reduceat(chance, heads), toxic[heads] == 1
        cuts = np.unique(best)
        clean_below = np.searchsorted(np.sort(best[~of]), cuts) / max(1, (~of).sum())
        toxic_from = 1 - np.searchsorted(np.sort(best[of]), cuts) / max(1, of.sum())
        # Clean documents are many more than toxic ones, so a mistake about them weighs more.
        gain = toxic_from + 4 * clean_below
        good = cuts[gain >= gain.max() - 1e-12]
        cut = np.clip((good[0] + cuts[max(0, np.searchsorted(cuts, good[0]) - 1)]) / 2, 1e-6, 1 - 1e-6)
        net.shift = float(np.log(THRESHOLD / (1 - THRESHOLD)) - np.log(cut / (1 - cut)))
        return net

    def _chances(self, word: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        x, _, here = self._inputs(word, pieces)[:3]
        return self._pool(self._run(x, here)[0], here)[3]

    def _inputs(self, word: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gate inputs, word vectors in both directions, where there are words, and the share of each piece."""
        share = (pieces > 0) / np.maximum((pieces > 0).sum(axis=2, keepdims=True), 1)
        vectors = (self.p["word"][word] * (word > 0)[..., None] + np.einsum("ntkw,ntk->ntw", self.p["piece"][pieces], share)).transpose(1, 0, 2)
        there = (pieces[:, :, 0] > 0).T
        inputs = np.stack([vectors, vectors[::-1]])
        return inputs @ self.p["into"][:, None] + self.p["bias"][:, None], inputs, np.stack([there, there[::-1]]), share

    def _run(self, x: np.ndarray, here: np.ndarray) -> tuple:
        """States over time from gate inputs x (direction, time, window, 3 units) and where there is a word."""
        state = np.zeros((2, x.shape[2], UNITS), x.dtype)
        states, kept = [state], []
        back = self.p["back"].astype(x.dtype)
        for t in range(WINDOW):
            fed = state @ back
            gates = _sigmoid(x[:, t, :, : 2 * UNITS] + fed[..., : 2 * UNITS])
            hold, reset = gates[..., :UNITS], gates[..., UNITS:]
            new = np.tanh(x[:, t, :, 2 * UNITS :] + reset * fed[..., 2 * UNITS :])
            there = here[:, t, :, None]
            state = np.where(there, hold * state + (1 - hold) * new, state)
            states.append(state)
            kept.append((hold, reset, new, fed))
        return states, kept

    def _pool(self, states: list[np.ndarray], here: np.ndarray) -> tuple[np.ndarray, ...]:
        both = np.stack(states[1:], axis=1)
        both = np.concatenate([both[0], both[1][::-1]], axis=-1)
        heed = np.where(here[0], both @ self.p["heed"].astype(both.dtype), -30)
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = (heed[..., None] * both).sum(axis=0)
        return both, heed, pooled, _sigmoid(pooled @ self.p["out"].astype(both.dtype) + self.p["level"].astype(both.dtype))

    def slopes(self, word: np.ndarray, pieces: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p = self.p
        x, inputs, here, share = self._inputs(word, pieces)
        states, kept = self._run(x, here)
        both, heed, pooled, chance = self._pool(states, here)
        error = (chance - toxic) / len(toxic)
        out = {"level": error.sum(keepdims=True), "out": pooled.T @ error}
        d_pooled = error[:, None] * p["out"]
        d_heed = heed * ((both * d_pooled).sum(axis=-1) - (d_pooled * pooled).sum(axis=-1))
        out["heed"] = np.einsum("tn,tnk->k", d_heed, both)
        d_both = heed[..., None] * d_pooled + d_heed[..., None] * p["heed"]
        d_states = np.stack([d_both[..., :UNITS], d_both[::-1][..., UNITS:]])
        d_x, d_back, d_state = np.zeros_like(x), np.zeros_like(p["back"]), np.zeros_like(states[0])
        for t in range(WINDOW - 1, -1, -1):
            hold, reset, new, fed = kept[t]
            d_state = d_state + d_states[:, t]
            there = here[:, t, :, None]
            d_new = np.where(there, d_state * (1 - hold) * (1 - new**2), 0)
            d_hold = np.where(there, d_state * (states[t] - new) * hold * (1 - hold), 0)
            d_reset = d_new * fed[..., 2 * UNITS :] * reset * (1 - reset)
            d_x[:, t] = np.concatenate([d_hold, d_reset, d_new], axis=-1)
            d_fed = np.concatenate([d_hold, d_reset, d_new * reset], axis=-1)
            d_back += states[t].transpose(0, 2, 1) @ d_fed
            d_state = np.where(there, d_state * hold, d_state) + d_fed @ p["back"].transpose(0, 2, 1)
        out |= {"back": d_back, "bias": d_x.sum(axis=(1, 2))[:, None], "into": np.einsum("dtnw,dtng->dwg", inputs, d_x)}
        d_inputs = d_x @ p["into"].transpose(0, 2, 1)[:, None]
        d_vectors = (d_inputs[0] + d_inputs[1][::-1]).transpose(1, 0, 2)
        out["word"] = _gather(word, d_vectors * (word > 0)[..., None], WORDS)
        out["piece"] = _gather(pieces, d_vectors[:, :, None] * share[..., None], PIECES)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of the worst window of every text."""
        out = np.zeros(len(texts))
        if self.blank:
            return out
        texts = texts.cast(pa.binary())
        for at in range(0, len(texts), 500):
            part = texts.slice(at, 500).to_pylist()
            read = _Read(part)
            own = np.where(self.own[read.rows], read.rows, 0)
            counts = np.maximum((read.pieces > 0).sum(axis=1), 1)
            vectors = self.p["word"][own] * (own > 0)[:, None]
            for k in range(SPAN):
                has = np.flatnonzero(read.pieces[:, k])
                vectors[has] += self.p["piece"][read.pieces[has, k]] / counts[has, None]
            # What each word adds to the gates is worked out once for all of its windows.
            gates = np.concatenate([np.zeros((2, 1, WIDTH)), np.stack([vectors] * 2)], axis=1) @ self.p["into"] + self.p["bias"]
            gates, chance = gates.astype(np.float32), np.empty(len(read.windows))
            for i in range(0, len(read.windows), 2048):
                windows = read.windows[i : i + 2048].T
                x = np.stack([gates[0][windows], gates[1][windows[::-1]]])
                here = np.stack([windows > 0, windows[::-1] > 0])
                chance[i : i + 2048] = self._pool(self._run(x, here)[0], here)[3]
            chance = np.clip(chance, 1e-9, 1 - 1e-9)
            np.maximum.at(out, at + read.text, _sigmoid(np.log(chance / (1 - chance)) + self.shift))
        return out


def _score(batches: Iterator[pa.RecordBatch], network: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = network.scores(batch["text"])
        held_out = [is_held_out(i) for i in batch["doc_id"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(held_out, pa.bool_()), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])
