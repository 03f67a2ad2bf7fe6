"""Delay models trained with Spark MLlib on the fact.

Features use only what is known before departure: the origin's daily
weather (missing values imputed, with a missing flag), carrier, origin,
destination, distance and calendar parts of the flight date.  Training and
scoring are distributed MLlib pipelines; no data passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.measures import text_date
from aerowx.operators.marts import WEATHER_MEASURE_COLUMNS

CATEGORICAL = ["carrier_code", "origin_airport", "destination_airport"]
# Category level standing for a missing or blank code.
MISSING = "(missing)"
KEY_COLUMNS = ["flight_date", "carrier_code", "flight_number", "origin_airport", "destination_airport"]


def pre_departure_features(fct: DataFrame) -> DataFrame:
    """Numeric pre-departure columns: weather (0 where
    missing, beside a has-weather flag), distance and calendar parts."""
    day = text_date(F.col("flight_date"))
    out = fct
    for c in CATEGORICAL:
        out = out.withColumn(c, F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit(MISSING))
                             .otherwise(F.col(c)))
    for c in WEATHER_MEASURE_COLUMNS:
        out = out.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return (out.withColumn("_f_has_weather", F.col("wind_severity_score").isNotNull().cast("double"))
            .withColumn("_f_distance", F.coalesce(F.col("distance_miles"), F.lit(0.0)))
            .withColumn("_f_weekday", F.coalesce(F.weekday(day), F.lit(0)).cast("double"))
            .withColumn("_f_monthday", F.coalesce(F.dayofmonth(day), F.lit(0)).cast("double")))


def _keep_keys(fct: DataFrame) -> DataFrame:
    """Copy the key columns so the output shows codes as given, not as encoded."""
    return fct.select("*", *[F.col(c).alias(f"_key_{c}") for c in KEY_COLUMNS])


def _original_keys() -> list:
    return [F.col(f"_key_{c}").alias(c) for c in KEY_COLUMNS]


def _stages():
    weather = [f"_f_{c}" for c in WEATHER_MEASURE_COLUMNS]
    indexers = [StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in CATEGORICAL],
                            outputCols=[f"_o_{c}" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=weather + ["_f_has_weather", "_f_distance", "_f_weekday",
                                                   "_f_monthday"]
        + [f"_o_{c}" for c in CATEGORICAL],
        outputCol="_features", handleInvalid="keep")
    return indexers + [encoder, assembler]


def _split(fct: DataFrame, train_months: tuple, score_month: str):
    prefix = F.substring("flight_date", 1, 7)
    return fct.filter(prefix.isin(*train_months)), fct.filter(prefix == score_month)


def significant_delay_classifier(fct: DataFrame, train_months=("2025-01", "2025-02"),
                                 score_month: str = "2025-03") -> DataFrame:
    """Learn P(arrival delay >= 15 min) on the training months, score the scoring month."""
    data = pre_departure_features(_keep_keys(fct)).withColumn(
        "_label", F.col("is_significantly_delayed").cast("double"))
    train, score = _split(data, train_months, score_month)
    model = Pipeline(stages=_stages() + [
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.001,
                           probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred")
    ]).fit(train)
    return model.transform(score).select(
        *_original_keys(), F.col("is_significantly_delayed").alias("label"),
        vector_to_array("_prob")[1].alias("probability"))


def arrival_delay_regressor(fct: DataFrame, train_months=("2025-01", "2025-02"),
                            score_month: str = "2025-03") -> DataFrame:
    """Learn arrival delay minutes on the training months, predict the scoring month."""
    data = pre_departure_features(_keep_keys(fct))
    train, score = _split(data, train_months, score_month)
    model = Pipeline(stages=_stages() + [
        LinearRegression(featuresCol="_features", labelCol="arrival_delay_minutes",
                         predictionCol="predicted_delay", maxIter=50, regParam=0.01,
                         elasticNetParam=0.0)
    ]).fit(train)
    return model.transform(score).select(*_original_keys(), "arrival_delay_minutes", "predicted_delay")
