"""Language model scores: the plain word model by brute force, and held-out texts in two made-up languages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from aerowx.llm import context_mixing
from aerowx.llm.context_mixing import Spelling, letter_counts
from aerowx.llm.language_model import is_held_out, score_texts


def _rows() -> list[tuple[int | None, str | None]]:
    """Texts of syllables, each in one of two languages, with many words that occur once."""
    draw = random.Random(11)
    languages = [("ka", "ro", "mi", "tes", "un"), ("sch", "ei", "ber", "zu", "lich")]
    texts = [" ".join("".join(draw.choices(languages[i % 2], k=draw.choice((1, 2, 2, 3, 5)))) for _ in range(150)) for i in range(300)]
    return [*enumerate(texts), (300, None), (301, ""), (302, "KA Ka ka"), (302, "KA Ka ka"), (None, "ro mi")]


def test_scores_of_made_up_languages(spark):
    rows = _rows()
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    words = [(i, [*(w for w in re.split("[\x20\x09-\x0d]+", (t or "").lower()) if w), None]) for i, t in rows]
    counts = Counter(w for i, ws in words if i is not None and not is_held_out(i) for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    base = sorted((i or -1, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)) for i, ws in words)
    found = sorted((r["doc_id"] or -1, r["base_score"]) for r in got)
    assert [i for i, _ in found] == [i for i, _ in base]
    assert all(math.isclose(a[1], b[1], rel_tol=1e-9) for a, b in zip(found, base, strict=True))
    held_out = [r for r in got if r["held_out"] and r["n_tokens"] > 100]
    assert len(held_out) > 10
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_scores_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string")
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        found = []
        for count in (3, 11):
            spark.conf.set("spark.sql.shuffle.partitions", count)
            found.append(sorted((r["doc_id"] or -1, r["score"]) for r in score_texts(docs.repartition(count)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert found[0] == found[1]


def _scores(spark, training: list[str], others: list[str]) -> dict[str, float]:
    """Scores of texts that nothing is learnt from."""
    ids = {held: [i for i in range(20 * (len(training) + len(others)) + 200) if is_held_out(i) == held] for held in (False, True)}
    rows = [*zip(ids[False], training, strict=False), *zip(ids[True], others, strict=False)]
    assert len(rows) == len(training) + len(others)
    return {r["text"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).join(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").filter("held_out").collect()}


def test_chances_of_different_texts_add_up_to_one_at_most(spark):
    letters = "abcde"
    known = ["a", "b", "ab", "abc", "cab", "ed"]
    draw = random.Random(1)
    training = [" ".join(draw.choices(known, k=draw.randrange(3))) for _ in range(400)]
    others = ["", *letters, *(x + y for x in letters for y in letters), *(f"{x} {y}" for x in known for y in known), "abc", "cab"]
    chances = [10**s for s in _scores(spark, training, others).values()]
    assert len(chances) == len(others)
    assert 0.3 < sum(chances) <= 1


def test_all_bytes_of_long_words_count(spark):
    """Made-up words of 20,000 letters that differ only after the first hundred."""
    draw = random.Random(5)
    start = "abcd" * 25
    words = [start + "abcd" * 4975, start + "".join(draw.choices("abcdefgh\0", k=19900))]
    scores = _scores(spark, ["abcd" * k for k in range(1, 60)], words)
    assert scores[words[0]] > scores[words[1]] + 1000
    assert all(math.isfinite(s) for s in scores.values())


def test_letters_are_learnt_from_all_words():
    """Weights follow the sums over all words, in whatever parts these come, and make the words likelier."""
    draw = random.Random(7)
    words = ["".join(draw.choices(("ka", "ro", "mi", "tes"), k=draw.randrange(1, 60))).encode() for _ in range(900)]
    length, data = np.array([len(w) for w in words]), np.frombuffer(b"".join(words), np.uint8)
    begin, kind = np.cumsum(length) - length, np.zeros(len(words), np.int64)
    spelling = Spelling(letter_counts(data, begin, length, kind))
    parts = [slice(0, 100), slice(100, 101), slice(101, 900)]
    losses = []
    for _ in range(4):
        sums = spelling.sums(data, begin, length, kind)
        assert (sums == sum(spelling.sums(data, begin[p], length[p], kind[p]) for p in parts)).all()
        losses.append(sums[:, 0].sum())
        spelling.learn(sums)
    spelling.settle()
    assert spelling.sums(data, begin, length, kind)[:, 0].sum() <= min(losses) * 1.001 < losses[0]


def test_equal_letters_are_worked_out_once(monkeypatch):
    """Words that share what contexts see cost no more than one of them, and count as often as they come."""
    length, data = np.full(50, 6), np.frombuffer(b"karomi" * 50, np.uint8)
    begin, kind, seen, bits = np.arange(50) * 6, np.zeros(50, np.int64), [], context_mixing._bits
    monkeypatch.setattr(context_mixing, "_bits", lambda letters: seen.append(len(letters)) or bits(letters))
    counts = letter_counts(data, begin, length, kind)
    spelling = Spelling(counts)
    assert (counts == 50 * letter_counts(data, begin[:1], length[:1], kind[:1])).all()
    assert (spelling.sums(data, begin, length, kind) == 50 * spelling.sums(data, begin[:1], length[:1], kind[:1])).all()
    assert len(set(spelling.log_chances(data, begin, length, kind))) == 1
    assert seen == [7] * 5


def test_no_documents(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, score string")).count() == 0
    assert score_texts(spark.createDataFrame([(10, "x y")] * 2 + [(None, None)], "doc_id long, text string")).count() == 3
