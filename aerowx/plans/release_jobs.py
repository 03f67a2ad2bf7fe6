"""Marts that are built aside and put before readers only when complete and checked.

Readers use catalog tables.  A build writes to a fresh folder; then each month of
the fact whose checks pass, and the airport dimension, are pointed to their new
folders.  Until then, and for good if a build breaks off or a check fails,
readers keep what they had.  Old folders stay, also for queries that still
read them; remove them when no query needs them any more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx import tables
from aerowx.functions.measures import text_date
from aerowx.operators import staging
from aerowx.operators.joins import materialize
from aerowx.operators.quality import NOT_NULL_CHECKS, check_unique
from aerowx.plans.models import DIM_SCHEMA, FACT_SCHEMA, fact_of, staged_flights, staged_weather
from aerowx.session import run_folder
from aerowx.sinks.catalog import point_partition, point_table, register_table
from aerowx.sinks.tables import publish_table, read_stored

MONTH = ["year", "month"]


@dataclass
class Release:
    report: DataFrame
    #: Rows of the new fact without a risk score: worth a warning, but no failure.
    missing_scores: int
    failed: bool


def _nulls(table: str) -> Column:
    """How many values are missing in a row's columns that must not be null."""
    return sum(F.col(c).isNull().cast("long") for c in NOT_NULL_CHECKS[table])


def release_marts(spark: SparkSession, root: str, database: str) -> Release:
    """Build both marts from the landed tables and release what passes its checks.

    The report has a row for each month of the new fact and one for the dimension:
    table_name, year, month, row_count, failures and released.  A month fails by
    missing values in its staged flights or weather, the dimension by missing or
    repeated codes; none holds back another."""
    flights, weather, airports = staged_flights(spark, root), staged_weather(spark, root), tables.airports(spark, root)
    out = run_folder(spark, "release")
    folder = publish_table(fact_of(tables.flights(spark, root), weather, airports), f"{out}/fct_delay_weather", MONTH)
    dim_folder = publish_table(staging.dim_airports(airports), f"{out}/dim_airports")
    built, dim = read_stored(spark, folder, FACT_SCHEMA), read_stored(spark, dim_folder, DIM_SCHEMA)

    rows = built.groupBy(*MONTH).agg(F.count("*").alias("row_count"), F.count_if(F.col("delay_risk_score").isNull()).alias("unscored"))
    faults = flights.select(*MONTH, _nulls("stg_flights").alias("n")).unionByName(weather.select(*MONTH, _nulls("stg_weather").alias("n")))
    months = materialize(rows.join(faults.groupBy(*MONTH).agg(F.sum("n").alias("failures")), MONTH))
    codes = dim.agg(F.count("*").alias("row_count"), F.sum(_nulls("dim_airports")).alias("missing"))
    codes = codes.join(F.broadcast(check_unique(dim, "airport_code").agg(F.count("*").alias("repeated"))))  # one row each
    whole = codes.select(F.lit("dim_airports").alias("table_name"), *(F.lit(None).cast("string").alias(c) for c in MONTH), "row_count",
                         (F.coalesce("missing", F.lit(0)) + F.col("repeated")).alias("failures"))
    report = months.select(F.lit("fct_delay_weather").alias("table_name"), *MONTH, "row_count", "failures").unionByName(whole)
    report = materialize(report.withColumn("released", F.col("failures") == 0))

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    passed = report.filter("released").collect()  # a row for each month
    if any(r["table_name"] == "fct_delay_weather" for r in passed):
        register_table(spark, f"{database}.fct_delay_weather", FACT_SCHEMA, MONTH, "parquet", f"{out}/empty", discover=False)
    for r in passed:
        if r["table_name"] == "dim_airports":
            point_table(spark, f"{database}.dim_airports", DIM_SCHEMA, dim_folder)
        else:
            _point_month(spark, database, r["year"], r["month"], folder)
    missing = months.agg(F.sum("unscored")).first()[0] or 0
    return Release(report, missing, not report.filter("NOT released").isEmpty())


def _point_month(spark: SparkSession, database: str, year: str, month: str, folder: str) -> None:
    point_partition(spark, f"{database}.fct_delay_weather", {"year": year, "month": month}, f"{folder}/year={year}/month={month}")


def checked_fact_release(spark: SparkSession, root: str) -> DataFrame:
    """Build the marts aside, check them and release what passes; one row for each part."""
    return release_marts(spark, root, _fresh_database(spark)).report


def _fresh_database(spark: SparkSession) -> str:
    return run_folder(spark, "marts").rsplit("/", 1)[1].replace("-", "_")


# ---- readings that land late -------------------------------------------------------

def is_late() -> Column:
    """Whether a staged observation was landed under a later day than its own."""
    return F.coalesce(F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-MM-dd") > F.col("observation_date"), F.lit(False))


def _by_day(fact: DataFrame, keys: DataFrame, suffix: str) -> DataFrame:
    """Flights, ranks and mean risk of the fact's rows of some origins and days."""
    days = fact.withColumn("flight_date", text_date(F.col("flight_date"))).join(keys, ["origin_airport", "flight_date"], "left_semi")
    return days.groupBy("origin_airport", "flight_date").agg(
        F.count("*").alias("flights"), F.max("wind_severity_score").alias(f"wind_{suffix}"),
        F.max("visibility_severity_score").alias(f"visibility_{suffix}"), F.avg("delay_risk_score").alias(f"risk_{suffix}"))


def carry_into_fact(spark: SparkSession, database: str, changed: DataFrame, flights: DataFrame,
                    stg_weather_df: DataFrame, airports: DataFrame) -> DataFrame:
    """Bring the released fact up to date after more readings of some stations and days.

    ``changed`` holds these readings, staged; ``stg_weather_df`` all readings, them
    included.  Only months with flights from such an airport on such a day are
    built anew, each aside and released when complete.  Returns what changed: a row for
    each origin and day with flights and changed readings."""
    stored = spark.table(f"{database}.fct_delay_weather")
    mapped = staging.map_station_codes(changed, airports)
    keys = materialize(mapped.filter("observation_date IS NOT NULL").groupBy(F.col("airport_code").alias("origin_airport"), F.col("observation_date").alias("flight_date")).agg(F.count("*").alias("late_readings")))
    before = materialize(_by_day(stored, keys, "before"))
    dated = stored.select("origin_airport", text_date(F.col("flight_date")).alias("flight_date"), *MONTH)
    months = materialize(dated.join(keys, ["origin_airport", "flight_date"], "left_semi").select(*MONTH).distinct())
    touched = flights.join(F.broadcast(months), MONTH, "left_semi").select(flights.columns)  # a row for each month
    folder = publish_table(fact_of(touched, stg_weather_df, airports), f"{run_folder(spark, 'release')}/fct_delay_weather", MONTH)
    for r in months.collect():
        _point_month(spark, database, r["year"], r["month"], folder)
    after = _by_day(read_stored(spark, folder, FACT_SCHEMA), keys, "after").drop("flights")
    return keys.join(before, ["origin_airport", "flight_date"]).join(after, ["origin_airport", "flight_date"]).select(
        "origin_airport", "flight_date", "late_readings", "flights", "wind_before", "wind_after", "visibility_before", "visibility_after", "risk_before", "risk_after")


def late_readings_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact without the readings that landed late, then carry them in and show what they changed."""
    database, weather = _fresh_database(spark), staged_weather(spark, root)
    flights, airports = tables.flights(spark, root), tables.airports(spark, root)
    first = publish_table(fact_of(flights, weather.filter(~is_late()), airports), f"{run_folder(spark, 'release')}/fct_delay_weather", MONTH)
    spark.sql(f"CREATE DATABASE {database}")
    register_table(spark, f"{database}.fct_delay_weather", FACT_SCHEMA, MONTH, "parquet", first)
    return carry_into_fact(spark, database, weather.filter(is_late()), flights, weather, airports)
