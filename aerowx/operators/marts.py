"""Mart models: the daily weather summary and the flight/weather fact.

The daily summary is aggregated *before* the join (one row per station-day),
so the join is many-to-one and the fact keeps exactly one row per arrived
flight.  The aggregation runs as partial + final hash aggregates, so a
station with many readings is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.measures import (
    VISIBILITY_RANK,
    WIND_RANK,
    class_rank,
    delay_risk_score,
    significant_delay,
    text_date,
)
from aerowx.operators.joins import lookup_join

DAILY_WEATHER_COLUMNS = [
    "airport_code", "observation_date", "avg_temperature_celsius", "avg_wind_speed_kmh",
    "max_wind_speed_kmh", "avg_visibility_meters", "min_visibility_meters",
    "wind_severity_score", "visibility_severity_score",
]

WEATHER_MEASURE_COLUMNS = DAILY_WEATHER_COLUMNS[2:]

FACT_COLUMNS = [
    "flight_date", "carrier_code", "flight_number", "origin_airport", "destination_airport",
    "distance_miles", "departure_delay_minutes", "arrival_delay_minutes", "weather_delay_minutes",
    "carrier_delay_minutes", "nas_delay_minutes",
    *WEATHER_MEASURE_COLUMNS,
    "delay_risk_score", "is_significantly_delayed", "year", "month",
]


def daily_weather_aggregates() -> list:
    """The aggregate expressions of one station-day (also used by the stream)."""
    return [
        F.avg("temperature_celsius").alias("avg_temperature_celsius"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        F.avg("visibility_meters").alias("avg_visibility_meters"),
        F.min("visibility_meters").alias("min_visibility_meters"),
        F.max(class_rank(F.col("wind_severity"), WIND_RANK)).cast("int").alias("wind_severity_score"),
        F.max(class_rank(F.col("visibility_category"), VISIBILITY_RANK)).cast("int")
        .alias("visibility_severity_score"),
    ]


def daily_weather(stg_weather_df: DataFrame) -> DataFrame:
    """One row per (airport_code, observation_date): unweighted means of the
    non-NULL measures, the day's extremes and its worst wind and visibility
    rank.  Repeated readings count each time."""
    return (stg_weather_df
            .groupBy("airport_code", "observation_date")
            .agg(*daily_weather_aggregates()))


def filter_arrived_flights(stg_flights_df: DataFrame) -> DataFrame:
    """Flights with a known arrival delay (zero kept)."""
    return stg_flights_df.filter(F.col("arrival_delay_minutes").isNotNull())


def join_origin_weather(flights: DataFrame, daily: DataFrame, max_broadcast_bytes: int | None = None,
                        salt_buckets: int | None = None) -> DataFrame:
    """Left join each flight to its origin's weather on the flight day.

    Keys: origin_airport = airport_code and flight_date (as a date) =
    observation_date.  The daily side is size-checked before it is broadcast;
    a larger one is joined by a salted shuffle (see ``lookup_join``).
    """
    keyed = flights.withColumn("_flight_day", text_date(F.col("flight_date")))
    right = daily.select(
        F.col("airport_code").alias("_w_airport"),
        F.col("observation_date").alias("_w_date"),
        *WEATHER_MEASURE_COLUMNS,
    )
    joined = lookup_join(keyed, right, ["origin_airport", "_flight_day"], ["_w_airport", "_w_date"],
                         how="left", max_bytes=max_broadcast_bytes, buckets=salt_buckets)
    return joined.drop("_flight_day", "_w_airport", "_w_date")


def fct_delay_weather(stg_flights_df: DataFrame, daily: DataFrame,
                      max_broadcast_bytes: int | None = None,
                      salt_buckets: int | None = None) -> DataFrame:
    """The core fact: every operated, arrived flight with its origin's daily
    weather, the delay risk score and the significant-delay flag (22 columns)."""
    arrived = filter_arrived_flights(stg_flights_df).select(
        "flight_date", "carrier_code", "flight_number", "origin_airport", "destination_airport",
        "distance_miles", "departure_delay_minutes", "arrival_delay_minutes",
        "weather_delay_minutes", "carrier_delay_minutes", "nas_delay_minutes", "year", "month",
    )
    joined = join_origin_weather(arrived, daily, max_broadcast_bytes, salt_buckets)
    delay = F.col("arrival_delay_minutes")
    return joined.select(
        *FACT_COLUMNS[:18],
        delay_risk_score(F.col("wind_severity_score"), F.col("visibility_severity_score"), delay)
        .alias("delay_risk_score"),
        significant_delay(delay).alias("is_significantly_delayed"),
        "year", "month",
    )
