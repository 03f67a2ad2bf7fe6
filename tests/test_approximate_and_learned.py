"""Jobs whose output is approximate or learned: checked against exact
brute-force answers, error bounds and held-out accuracy."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aerowx.plans import analysis_jobs, models, reports


def test_route_quantiles_within_rank_tolerance(spark, sf001):
    got = reports.approx_route_delay_quantiles(spark, sf001).collect()
    fact = models.fact(spark, sf001).select("origin_airport", "destination_airport",
                                            "arrival_delay_minutes").toPandas()
    groups = {k: sorted(g["arrival_delay_minutes"]) for k, g in
              fact.groupby(["origin_airport", "destination_airport"], dropna=False)}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["origin_airport"], r["destination_airport"])]
        n = len(values)
        assert r["flight_count"] == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"reported value {v} is not in the group"
            assert min(abs(p - target) for p in positions) <= tol


def test_distinct_tails_within_five_percent(spark, sf001):
    got = {r["carrier_code"]: r for r in reports.approx_distinct_tails(spark, sf001).collect()}
    stg = models.stg_flights(spark, sf001)
    exact = (stg.groupBy("carrier_code")
             .agg(F.count(F.lit(1)).alias("flights"),
                  F.countDistinct(F.when(F.col("tail_number") != "", F.col("tail_number"))).alias("tails"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["carrier_code"]]
        assert g["flights"] == r["flights"]
        assert abs(g["approx_tails"] - r["tails"]) <= 0.05 * r["tails"]


def test_classifier_beats_chance_on_march(spark, sf001):
    scored = analysis_jobs.significant_delay_classifier(spark, sf001)
    march = models.fact(spark, sf001).filter(F.substring("flight_date", 1, 7) == "2025-03").count()
    assert scored.count() == march
    bad = scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label_d",
                                        metricName="areaUnderROC").evaluate(
        scored.withColumn("label_d", F.col("label").cast("double")))
    assert auc >= 0.55


def test_regressor_beats_the_training_mean(spark, sf001):
    scored = analysis_jobs.arrival_delay_regressor(spark, sf001)
    fact = models.fact(spark, sf001)
    train_mean = (fact.filter(F.substring("flight_date", 1, 7).isin("2025-01", "2025-02"))
                  .agg(F.avg("arrival_delay_minutes")).first()[0])
    errs = scored.agg(
        F.avg(F.abs(F.col("arrival_delay_minutes") - F.col("predicted_delay"))).alias("model"),
        F.avg(F.abs(F.col("arrival_delay_minutes") - F.lit(train_mean))).alias("mean")).first()
    assert errs["model"] < errs["mean"]


def test_models_score_every_march_row_of_odd_tables(spark, odd):
    march = models.fact(spark, odd).filter(F.substring("flight_date", 1, 7) == "2025-03").count()
    assert analysis_jobs.significant_delay_classifier(spark, odd).count() == march
    scored = analysis_jobs.arrival_delay_regressor(spark, odd)
    assert scored.count() == march
    assert scored.filter(F.col("predicted_delay").isNull()).count() == 0
