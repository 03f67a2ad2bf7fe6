"""Contested runs are put in order a slice at a time.  The texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa

from aerowx.llm import suffix_dedup as s


def _table(texts: list[str]) -> pa.Table:
    return pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts, "digest": pa.array(range(len(texts)), pa.int64()), "bucket": pa.array([0] * len(texts), pa.int32())})


def test_small_slices_find_the_same_repeats(monkeypatch):
    draw = random.Random(3)
    shared = ["".join(draw.choices("abcdefgh ", k=400)) for _ in range(6)]
    table = _table([p[draw.randrange(60):] + "".join(draw.choices("xyz", k=50)) for p in shared for _ in range(5)])
    offered = next(s._offer(table, s.WINDOW, 1))
    contested = s._contest(table, next(s._judge(offered)), s.WINDOW, 1)
    sizes, first_windows = [], s.first_windows

    def watched(data, *rest):
        sizes.append(len(data))
        return first_windows(data, *rest)

    monkeypatch.setattr(s, "first_windows", watched)
    found, largest = [], []
    for size in (1 << 30, 2000):
        monkeypatch.setattr(s, "SLICE", size)
        sizes.clear()
        sent = pa.concat_tables(s._settle(contested, s.WINDOW))
        found.append(s._cut(table, sent, True).to_pydict())
        largest.append(max(sizes))
    assert found[0] == found[1] and sum(found[0]["n_removed"]) > 5000
    assert largest[1] < largest[0] / 2
