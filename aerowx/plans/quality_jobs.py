"""Data-quality jobs over a data folder: the declared checks after a model
build, and the raw-row quarantines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerowx import tables
from aerowx.operators import quality, staging
from aerowx.operators.joins import materialize
from aerowx.plans.models import DIM_SCHEMA, FACT_SCHEMA, build_models, fact, staged_flights, staged_weather
from aerowx.session import run_folder
from aerowx.sinks.tables import read_stored


def _model_tables(spark: SparkSession, root: str, stored: dict | None = None) -> dict:
    models = {
        "flights": tables.flights(spark, root),
        "weather": tables.weather(spark, root),
        "stg_flights": staged_flights(spark, root),
        "stg_weather": staged_weather(spark, root),
    }
    if stored:
        models["fct_delay_weather"] = read_stored(spark, stored["fct_delay_weather"], FACT_SCHEMA)
        models["dim_airports"] = read_stored(spark, stored["dim_airports"], DIM_SCHEMA)
    else:
        models["fct_delay_weather"] = fact(spark, root)
        models["dim_airports"] = staging.dim_airports(tables.airports(spark, root))
    return models


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the 13 declared not-null columns."""
    models = _model_tables(spark, root)
    parts = [quality.check_not_null(models[t], t, cols) for t, cols in quality.NOT_NULL_CHECKS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Airport codes occurring more than once in the airport dimension."""
    return quality.check_unique(staging.dim_airports(tables.airports(spark, root)), "airport_code")


@dataclass
class CheckedBuild:
    locations: dict
    report: DataFrame
    failed: bool


def build_and_check(spark: SparkSession, root: str) -> CheckedBuild:
    """Build and store the marts, then run all fourteen checks against the
    raw tables, the staging views and the stored marts.  The run has failed
    when any check has status 'fail'; 'warn' does not fail it."""
    stored = build_models(spark, root)
    report = materialize(quality.quality_report(_model_tables(spark, root, stored)))
    return CheckedBuild(stored, report, quality.run_failed(report))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The check report of a model build (14 rows)."""
    return build_and_check(spark, root).report


def flight_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store raw flight rows that break a rule, with the first rule broken."""
    path = f"{run_folder(spark, 'quarantine')}/flights"
    quality.flight_row_quarantine(tables.flights(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def weather_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store landed observation rows without a usable station or time."""
    path = f"{run_folder(spark, 'quarantine')}/weather"
    quality.weather_row_quarantine(tables.weather(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
