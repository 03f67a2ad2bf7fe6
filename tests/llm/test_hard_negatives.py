"""Hard negatives against brute force on small made-up vectors, with odd rows among them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from aerowx.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string, key string, score string"


def _vectors() -> list[tuple]:
    draw = random.Random(5)
    rows = [(i, draw.randrange(3), [draw.randrange(-40, 90) / 64 for _ in range(6)]) for i in range(400)]
    rows += [(i, i % 3, rows[7][2]) for i in range(400, 520)]  # ties without end
    rows += [(520, 1, [0.0] * 6), (521, 1, [0.5, 1.0]), (522, 2, [3e5, -2e9, 0.0, 1.0, 2.0, 3.0]), (530, 1, [300.0] * 6), (-10, 1, [1.0] * 6), (540, 9, [1.0] * 6)]
    return [*rows, (523, None, [1.0] * 6), (524, 1, None), (525, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (526, 1, [math.nan] * 6), (None, 1, [1.0] * 6), (550, 1, [math.inf] * 6)]


def _expected(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    sound = [(i, c, [max(-(2**24), min(2**24, math.floor(256 * x))) for x in v]) for i, c, v in rows if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in sound:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, c) for i, c, v in sound if i != anchor)
        for score, i, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            out += [(anchor, i, rank, s[1], -score, -s[0]) for rank, s in enumerate(hard, 1)]
    return out


@pytest.mark.parametrize("block", [32_768, 30])
def test_equal_to_brute_force(spark, block):
    rows = _vectors()
    given = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    found = [tuple(r) for r in mine_negatives(given, F.col("vec_id") % 10 == 0, positives=4, negatives=7, block=block).collect()]
    assert len(found) > 500
    assert sorted(found) == sorted(_expected(rows, 4, 7))


def test_repeated_rows_and_no_rows(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0]), (2, 2, [0.5, 0.0])]
    given = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    found = mine_negatives(given, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert mine_negatives(given.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert mine_negatives(given, F.lit(False)).columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
