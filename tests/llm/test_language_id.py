"""Languages of made-up texts: held-out accuracy, mixed texts, codewords and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from aerowx.llm.hashing import BASE, U, mix
from aerowx.llm.language_id import GRAMS, ORDERS, codewords, grams, identify_languages

SCHEMA = "doc_id long, text string, lang string, letters string, gram string, held_out string"
WORDS = {
    "en": "the of and that was with which there their would about house morning weather nothing through",
    "de": "der und nicht eine über schön wird zwischen haus morgen wetter nichts durch straße können",
    "fr": "le les des était avec qui leur maison où être matin rien très à côté temps aujourd",
    "el": "και το είναι στο που από καλημέρα σπίτι καιρός τίποτα πρωί δρόμος μπορεί",
    "ja": "これは本です 天気がいい 今日は 家に帰る 道を歩く 何もない 朝ご飯",
    "hi": "है और में यह नहीं घर सुबह मौसम कुछ सड़क सकता",
}


@pytest.fixture(scope="module")
def rows():
    draw, langs = random.Random(2), list(WORDS)
    return [(i, " ".join(draw.choices(WORDS[langs[i % 6]].split(), k=draw.choice([4, 20, 200]))).title(), langs[i % 6]) for i in range(400)]


def _odd() -> list[tuple]:
    mixed = f"{WORDS['en']} {WORDS['fr']}"
    return [(900, None, "en"), (901, "", "de"), (902, "12:30 -- !!", "fr"), (903, mixed, None), (904, f"{WORDS['de']} " * 20_000, None), (None, WORDS["el"], "el"), (905, WORDS["hi"], None), (905, WORDS["hi"], None)]


def test_held_out_texts_and_odd_rows(spark, rows):
    given = [(*r, "x", "y", "z") for r in [*rows, *_odd()]]
    found = identify_languages(spark.createDataFrame(given, SCHEMA)).collect()
    assert len(found) == len(given)
    said = {r["doc_id"]: r for r in found}
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found if r["doc_id"] is not None)
    held_out = [i for i, _, _ in rows if said[i]["held_out"]]
    assert len(held_out) > 100
    assert np.mean([said[i]["lang_pred"] == rows[i][2] for i in held_out]) >= 0.98
    assert [(said[i]["lang_pred"], said[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert said[903]["ambiguous"] and not said[904]["ambiguous"]
    assert [said[i]["lang_pred"] for i in (904, None, 905)] == ["de", "el", "hi"]
    dealt = identify_languages(spark.createDataFrame(given, SCHEMA).repartition(13)).collect()
    assert sorted(map(str, dealt)) == sorted(map(str, found))


def test_few_or_no_languages(spark, rows):
    given = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    assert identify_languages(given.limit(0)).collect() == []
    assert {r["lang_pred"] for r in identify_languages(given.selectExpr("doc_id", "text", "cast(null as string) lang")).collect()} == {"und"}
    assert {r["lang_pred"] for r in identify_languages(given.where("lang = 'fr'")).collect()} == {"fr"}


def test_grams_equal_a_plain_count():
    texts = [" ab cde ", None, " été ", " ", " x " * 100_000]
    expected = np.zeros((len(texts), GRAMS), np.int64)
    for i, text in enumerate(texts):
        data = (text or "").encode()[:3000]
        for size in ORDERS:
            for k in range(len(data) - size + 1):
                code = np.array([int.from_bytes(data[k : k + size], "big")], U)
                expected[i, int(mix(code * U(BASE))[0] % U(GRAMS))] += 1
    found = np.zeros_like(expected)
    for text, starts, hashes in grams(pa.array([t and t[:3000] for t in texts])):
        np.add.at(found, (np.repeat(text, np.diff([*starts, len(hashes)])), hashes), 1)
    assert np.array_equal(found, expected)
    assert sum(len(h) for _, _, h in grams(pa.array(texts[4:]))) == sum(300_000 - size + 1 for size in ORDERS)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 6, 40])
def test_codewords_differ_widely(count):
    code = codewords(count)
    assert len(code) == count
    assert all(np.abs(code.sum(axis=0)) < count)
    apart = min([int((a != b).sum()) for i, a in enumerate(code) for b in code[:i]], default=1)
    assert apart >= code.shape[1] / 5 and apart >= 1
