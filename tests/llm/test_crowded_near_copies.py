"""Near duplicates where many sets share their rarest segments, against all pairs. Texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from aerowx.llm import jaccard_join


def _classes(texts: dict[int, str]) -> dict[int, int]:
    """Smallest id reachable from each document by links of 0.75 or more."""
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("block", [7, 4096])
def test_chains_and_crowds(spark, monkeypatch, block):
    """Every copy changes a few more words, so far ends link only through those between them."""
    monkeypatch.setattr(jaccard_join._between_classes, "__defaults__", (False, block))
    draw, texts = random.Random(11), []
    for family in range(3):
        words = [f"f{family}w{k}" for k in range(120)]
        for step in range(30):
            words[draw.randrange(120)] = f"new{family}x{step}"
            texts.append(" ".join(words))
            if step % 10 == 9:  # a jump that breaks the chain, the rest of the text staying shared
                for k in draw.sample(range(120), 12):
                    words[k] = f"jump{family}x{step}x{k}"
    draw.shuffle(texts)
    expected = _classes(dict(enumerate(texts)))
    found = jaccard_join.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), group=4)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected
    assert 3 < len(set(expected.values())) < len(texts)
