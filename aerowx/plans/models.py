"""Model build jobs over a data folder: staging views, the daily weather
summary, the station mapping, the fact and the airport dimension.

Each job takes ``(spark, root)``, where ``root`` holds the landed tables, and
returns a DataFrame.  Jobs that store tables write below a fresh folder of
the session's shared work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx import tables
from aerowx.functions.measures import text_date
from aerowx.operators import marts, staging
from aerowx.session import run_folder
from aerowx.sinks.tables import publish_table, publish_view, read_stored

FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in marts.FACT_COLUMNS[:5]]
    + [T.StructField(c, T.DoubleType()) for c in marts.FACT_COLUMNS[5:16]]
    + [T.StructField("wind_severity_score", T.IntegerType()),
       T.StructField("visibility_severity_score", T.IntegerType()),
       T.StructField("delay_risk_score", T.DoubleType()),
       T.StructField("is_significantly_delayed", T.BooleanType()),
       T.StructField("year", T.StringType()),
       T.StructField("month", T.StringType())]
)

DIM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in staging.DIM_AIRPORTS_COLUMNS[:4]]
    + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
       T.StructField("elevation_ft", T.StringType()), T.StructField("airport_type", T.StringType())]
)


# ---- lazy model composition -------------------------------------------------

def staged_flights(spark: SparkSession, root: str) -> DataFrame:
    """Operated flights, cleaned and typed, read from the landed table."""
    return staging.stg_flights(tables.flights(spark, root))


def staged_weather(spark: SparkSession, root: str) -> DataFrame:
    """Valid observations with date and classes, read from the landed table."""
    return staging.stg_weather(tables.weather(spark, root))


def mapped_weather(spark: SparkSession, root: str) -> DataFrame:
    """Staged observations under airport codes instead of station ids."""
    return staging.map_station_codes(staged_weather(spark, root), tables.airports(spark, root))


def mapped_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather keyed by airport code (station ids mapped before aggregation)."""
    return marts.daily_weather(mapped_weather(spark, root))


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact, composed lazily from the landed tables (not stored)."""
    return marts.fct_delay_weather(staged_flights(spark, root), mapped_daily_weather(spark, root))


# ---- jobs ----------------------------------------------------------------------

def stg_flights(spark: SparkSession, root: str) -> DataFrame:
    """Operated flights, cleaned and typed (20 columns)."""
    return staged_flights(spark, root)


def stg_weather(spark: SparkSession, root: str) -> DataFrame:
    """Valid observations with date and classes (14 columns)."""
    return staged_weather(spark, root)


def fill_missing_measures(spark: SparkSession, root: str) -> DataFrame:
    """Staged observations with missing measures read from their raw reports."""
    return staging.fill_missing_measures(staged_weather(spark, root))


def daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary per station id as landed (no code mapping)."""
    return marts.daily_weather(staged_weather(spark, root))


def map_station_codes(spark: SparkSession, root: str) -> DataFrame:
    """Staged observations with station ids replaced by airport codes."""
    return mapped_weather(spark, root)


def build_models(spark: SparkSession, root: str, out: str | None = None) -> dict:
    """Run the model build: publish both staging views, store the fact
    (partitioned by year and month, rebuilt in full) and the airport
    dimension in the same run.  Returns the stored locations."""
    out = out or run_folder(spark, "marts")
    flights_v = staged_flights(spark, root)
    weather_v = staged_weather(spark, root)
    publish_view(flights_v, "stg_flights")
    publish_view(weather_v, "stg_weather")
    daily = marts.daily_weather(staging.map_station_codes(spark.table("stg_weather"),
                                                          tables.airports(spark, root)))
    fct = marts.fct_delay_weather(spark.table("stg_flights"), daily)
    fact_path = publish_table(fct, f"{out}/fct_delay_weather", ["year", "month"])
    dim_path = publish_table(staging.dim_airports(tables.airports(spark, root)), f"{out}/dim_airports")
    return {"fct_delay_weather": fact_path, "dim_airports": dim_path}


def build_fct_delay_weather(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the marts, then read the stored fact back."""
    paths = build_models(spark, root)
    return read_stored(spark, paths["fct_delay_weather"], FACT_SCHEMA)


def build_dim_airports(spark: SparkSession, root: str) -> DataFrame:
    """Store the airport dimension (replaced in full) and read it back."""
    path = publish_table(staging.dim_airports(tables.airports(spark, root)),
                         f"{run_folder(spark, 'dim')}/dim_airports")
    return read_stored(spark, path, DIM_SCHEMA)


def publish_staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Register both staging models as views and count them through SQL."""
    publish_view(staged_flights(spark, root), "stg_flights")
    publish_view(staged_weather(spark, root), "stg_weather")
    return spark.sql(
        "SELECT 'stg_flights' AS view_name, COUNT(*) AS row_count FROM stg_flights "
        "UNION ALL SELECT 'stg_weather', COUNT(*) FROM stg_weather"
    )


def fact_of(flights: DataFrame, stg_weather_df: DataFrame, airports: DataFrame) -> DataFrame:
    """The fact of some landed flights; only weather of their dates is summarised."""
    staged = staging.stg_flights(flights)
    # One short row for each calendar date, whatever the number of flights.
    dates = F.broadcast(staged.select(text_date(F.col("flight_date")).alias("observation_date")).distinct())
    near = stg_weather_df.join(dates, "observation_date", "left_semi").select(stg_weather_df.columns)
    return marts.fct_delay_weather(staged, marts.daily_weather(staging.map_station_codes(near, airports)))


def refresh_fact_month(spark: SparkSession, root: str, fact_path: str, year: str, month: str) -> str:
    """Rebuild one (year, month) partition of a stored fact from the landed
    tables, also when nothing is left of it; other partitions are not rewritten.  Idempotent."""
    flights = tables.flights(spark, root).filter((F.col("year") == year) & (F.col("month") == month))
    fct = fact_of(flights, staged_weather(spark, root), tables.airports(spark, root))
    publish_table(fct.drop("year", "month"), f"{fact_path}/year={year}/month={month}")
    return fact_path


def fact_month_refresh(spark: SparkSession, root: str, year: str = "2025", month: str = "02") -> DataFrame:
    """Build the stored fact, refresh one month of it twice (a rerun must be
    a no-op), and return that month's stored rows."""
    paths = build_models(spark, root)
    refresh_fact_month(spark, root, paths["fct_delay_weather"], year, month)
    refresh_fact_month(spark, root, paths["fct_delay_weather"], year, month)
    stored = read_stored(spark, paths["fct_delay_weather"], FACT_SCHEMA)
    return stored.filter((F.col("year") == year) & (F.col("month") == month))


def mart_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of the fact and the airport dimension."""
    fct = fact(spark, root).agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit("fct_delay_weather").alias("table_name"), "row_count")
    dim = staging.dim_airports(tables.airports(spark, root)).agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit("dim_airports").alias("table_name"), "row_count")
    return fct.unionByName(dim)
