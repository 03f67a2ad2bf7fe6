"""Language of texts by error-correcting output codes.

Every language has a codeword of bits, and every bit splits the languages in two.
A binary classifier for each bit weighs the n-grams of a text by how much more often
they occur in the languages on one side.  The codeword nearest to all answers
wins, so a few wrong bits do no harm.  In that distance a bit counts as much as
the language's own training texts agree with it.  A text whose second language
is nearly as near is flagged as ambiguous.

Letters are compared in lower case; all else only separates words.  N-grams of
``ORDERS`` bytes are counted over all labelled texts, in ``GRAMS`` classes by hash,
so a model's size depends on neither the corpus nor the number of languages' texts.
Weights are whole numbers: results don't depend on how texts are batched.

Documents with ``crc32(doc_id) % 3 = 1`` teach nothing.  A text without letters, or
none at all, is ``und`` with score 0, and so is every text if no language is known.
Rows without an id are scored like others and teach as well.  Repeated rows each
count.  An empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from aerowx.llm.hashing import BASE, CHUNK, U, mix

ORDERS = (2, 3, 4)
GRAMS = 1 << 16
#: Added to every count, so that n-grams new to a language don't rule it out.
SMOOTHING = 0.5
#: One unit of log odds in whole-number weights.
UNIT = 1024
#: Evidence of a text grows with its n-grams up to about this many; neighbours repeat each other.
ENOUGH = 6
#: A runner-up with this share of the winner's score makes a text ambiguous.
CLOSE = 0.1
RESULT = "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean"


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score (0 to 1) and ambiguous."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", _letters("text").alias("letters"))
    rows = rows.withColumn("held_out", F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3)) == 1)
    model = learn(rows.where("lang is not null and not held_out").select("lang", "letters"))
    return rows.select("doc_id", "held_out", "letters").mapInArrow(model.label, RESULT)


def _letters(text: str) -> Column:
    """Words of a text in lower case with one space around each; missing if it has no letter."""
    return F.when(F.col(text).rlike(r"\p{L}"), F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")), F.lit(" ")))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to five languages get every way to split them; more get the best of some random codes.
    """
    if languages <= 5:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return 1 - 2 * (splits >> np.arange(languages)[:, None] & 1)
    draw, best = np.random.default_rng(0), (-1, np.zeros((0, 0)))
    for _ in range(64):
        code = draw.choice([-1, 1], (languages, int(10 * np.log2(languages))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = (code.shape[1] - np.max(code @ code.T - 2 * code.shape[1] * np.eye(languages, dtype=int))) // 2
        best = max(best, (int(apart), code), key=lambda c: c[0])
    return best[1]


@dataclass
class Codes:
    """A learnt model: weights has a row for each class of n-grams and a column for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    #: How much each bit counts for each language; adds up to one for each language.
    trust: np.ndarray

    def label(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], *self._nearest(batch["letters"])], names=["doc_id", "held_out", "lang_pred", "score", "ambiguous"])

    def _nearest(self, letters: pa.Array) -> list[pa.Array]:
        votes, count = np.zeros((len(letters), self.code.shape[1]), np.int64), np.zeros(len(letters), np.int64)
        for text, starts, hashes in grams(letters):
            votes[text] += np.add.reduceat(self.weights[hashes], starts, axis=0, dtype=np.int64)
            count[text] += np.diff([*starts, len(hashes)])
        known = (count > 0) & bool(self.languages)
        if not self.languages:
            return [pa.array(["und"] * len(letters)), pa.array(np.zeros(len(letters))), pa.array(known)]
        answers = votes / UNIT / np.maximum(count, 1)[:, None] * np.minimum(count, ENOUGH)[:, None]
        # Logistic loss of every answer against every codeword.
        loss = np.stack([np.logaddexp(0, -answers * c) @ t for c, t in zip(self.code, self.trust, strict=True)], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        top = np.sort(share, axis=1)
        close = top[:, -2] >= CLOSE * top[:, -1] if len(self.languages) > 1 else np.zeros(len(best), bool)
        names = np.where(known, np.array(self.languages, object)[best], "und")
        return [pa.array(names, pa.string()), pa.array(np.where(known, top[:, -1], 0.0)), pa.array(close & known)]


def grams(letters: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """N-gram classes of texts in slices: which texts, where each one's n-grams start, and the classes."""
    texts = letters.cast(pa.binary()).to_pylist()
    lengths = np.array([len(t or b"") for t in texts], np.int64)
    data, ends = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8), np.cumsum(lengths)
    for at in range(0, len(data), CHUNK):
        piece = data[at : at + CHUNK + max(ORDERS) - 1].astype(U)
        for size in ORDERS:
            count = min(CHUNK, len(piece) - size + 1)
            if count < 1:
                continue
            code = np.zeros(count, U)
            for k in range(size):
                code = code << U(8) | piece[k : k + count]
            of = np.searchsorted(ends, np.arange(at, at + count), "right")
            inside = np.arange(at, at + count) + size <= ends[of]
            of, hashes = of[inside], (mix(code[inside] * U(BASE)) % U(GRAMS)).astype(np.int64)
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            if len(of):
                yield of[starts], starts, hashes


def learn(texts: DataFrame) -> Codes:
    """Classifiers from columns lang and letters; all counting is Spark's."""
    counts = texts.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()}
    code = codewords(len(totals))
    if code.shape[1] == 0:
        return Codes(list(totals), code, np.zeros((GRAMS, 0), np.int32), np.zeros((len(totals), 0)))
    sides = [(lang, 1 / (n + SMOOTHING * GRAMS), c.tolist()) for (lang, n), c in zip(totals.items(), code, strict=True)]
    known = counts.join(counts.sparkSession.createDataFrame(sides, "lang string, share double, code array<int>"), "lang")
    # Share of an n-gram on either side of each bit, smoothed, as a mean over that side's languages.
    smooth, bits = SMOOTHING * np.array([s[1] for s in sides]), range(code.shape[1])

    def side(bit: int, sign: int) -> Column:
        own = code[:, bit] == sign
        return (F.sum(F.when(F.col("code")[bit] == sign, F.col("n") * F.col("share")).otherwise(0.0)) + float(smooth[own].sum())) / int(own.sum())

    odds = known.groupBy("gram").agg(*(F.round(UNIT * F.log(side(b, 1) / side(b, -1))).cast("int").alias(f"w{b}") for b in bits)).checkpoint()
    learnt = odds.toArrow()
    weights = np.tile(np.round(UNIT * np.log([smooth[c == 1].mean() / smooth[c == -1].mean() for c in code.T])).astype(np.int32), (GRAMS, 1))
    weights[learnt["gram"].to_numpy()] = np.stack([learnt[f"w{b}"].to_numpy() for b in bits], axis=1)
    agreed = known.join(odds, "gram").groupBy("lang").agg(*(F.sum(F.col("n") * F.col(f"w{b}") * F.col("code")[b]).alias(f"w{b}") for b in bits)).collect()
    agreed = {r["lang"]: np.maximum([r[f"w{b}"] / totals[r["lang"]] for b in bits], 1e-9) for r in agreed}
    trust = np.stack([agreed[lang] / agreed[lang].sum() for lang in totals])
    return Codes(list(totals), code, weights, trust)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's texts of each language hold each class of n-grams."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GRAMS, np.int64))
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for text, starts, hashes in grams(batch["letters"]):
            of = np.repeat(langs[text], np.diff([*starts, len(hashes)]))
            for lang in set(langs[text]):
                counts[lang] += np.bincount(hashes[of == lang], minlength=GRAMS)
    for lang, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(n[seen])], names=["lang", "gram", "n"])
