"""Property tests: the distributed leg numbering and the hot-key salted join
against plain single-machine answers on random, skewed inputs; invariants of
the fact."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerowx.operators.joins import salted_join
from aerowx.operators.sequences import ordered_legs
from aerowx.plans import models

KEYS = st.sampled_from(["HOT", "HOT", "HOT", "A", "B", None])
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["d1", "d2"]), st.integers(0, 5),
                          st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 1))),
                min_size=1, max_size=120)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(1, 9))
def test_ordered_legs_matches_pandas(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, d string, t int, v double")
    got = ordered_legs(df, ["g", "d"], ["t", "v"], "v", partitions=parts).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "d", "t", "v"]).sort_values(
        ["g", "d", "t", "v"], na_position="first", kind="mergesort")
    keys = [pdf["g"].fillna("~"), pdf["d"]]
    pdf["leg_number"] = pdf.groupby(keys).cumcount() + 1
    pdf["previous_value"] = pdf.groupby(keys)["v"].shift(1)

    def canon(frame):
        return sorted(frame.fillna({"g": "~"})[["g", "d", "t", "v", "leg_number", "previous_value"]]
                      .astype(str).itertuples(index=False, name=None))

    assert canon(got) == canon(pdf)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(KEYS, st.integers(0, 3)), min_size=1, max_size=150),
       buckets=st.integers(1, 7), how=st.sampled_from(["left", "inner", "left_semi"]))
def test_salted_join_matches_plain_join(spark, rows, buckets, how):
    big = spark.createDataFrame(rows, "k string, v int")
    small = spark.createDataFrame([("HOT", "h"), ("A", "a"), ("Z", "z")], "lk string, w string")
    got = salted_join(big, small, ["k"], ["lk"], how, buckets, share=0.1)
    want = big.join(small, big["k"] == small["lk"], how)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_fact_invariants(spark, sf001):
    fact = models.fact(spark, sf001)
    arrived = models.stg_flights(spark, sf001).filter(F.col("arrival_delay_minutes").isNotNull()).count()
    assert fact.count() == arrived
    bounds = fact.agg(F.min("delay_risk_score"), F.max("delay_risk_score"),
                      F.count(F.when(F.col("is_significantly_delayed").isNull(), 1))).first()
    assert 3.0 <= bounds[0] and bounds[1] <= 10.0 and bounds[2] == 0
