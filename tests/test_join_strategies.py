"""The fact is the same whichever join strategy the size check picks, and
the chosen plans are the expected ones."""

from __future__ import annotations

import contextlib
import io

from aerowx.operators import marts
from aerowx.plans import models
from tests.compare import assert_same_rows, rows_of_spark


def _fact(spark, root, max_bytes, buckets=None):
    return marts.fct_delay_weather(models.staged_flights(spark, root),
                                   models.mapped_daily_weather(spark, root),
                                   max_broadcast_bytes=max_bytes, salt_buckets=buckets)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_salted_shuffle_join_equals_broadcast_join(spark, odd):
    broadcast = _fact(spark, odd, 64 * 1024 * 1024)
    salted = _fact(spark, odd, 0, buckets=5)
    assert_same_rows(rows_of_spark(salted), rows_of_spark(broadcast))


def test_plans(spark, sf001):
    small = _plan(_fact(spark, sf001, 64 * 1024 * 1024))
    assert "BroadcastHashJoin" in small
    big = _plan(_fact(spark, sf001, 0, buckets=4))
    assert "_salt" in big and "LeftOuter" in big


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(models.stg_flights(spark, sf001))
    assert "PushedFilters: [IsNotNull(cancelled), EqualTo(cancelled,0.00)" in plan
    assert "div5tailnum" not in plan


def test_hot_key_salting_is_exact(spark):
    from aerowx.operators.joins import hot_keys, salted_join

    # Made-up rows: one key holds a third of the big side, some keys are NULL
    # or missing from the lookup, and some rows repeat.
    big_rows = [("HUB", i % 7) for i in range(300)] + [(f"K{i % 40}", i % 3) for i in range(600)]
    big_rows += [(None, 1), ("NOPE", 2), ("K1", 1), ("K1", 1)]
    big = spark.createDataFrame(big_rows, "k string, v int")
    small = spark.createDataFrame([("HUB", "h")] + [(f"K{i}", f"w{i}") for i in range(40)],
                                  "lk string, w string")
    assert hot_keys(big, ["k"], 0.2) == [("HUB",)]
    salted = salted_join(big, small, ["k"], ["lk"], "left", 6, share=0.2)
    plain = big.join(small, big["k"] == small["lk"], "left")
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
