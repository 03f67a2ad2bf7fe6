"""Staging models: cleaned, typed views over the landed tables.

``stg_flights`` keeps operated flights and types their measures leniently;
``stg_weather`` keeps observations with a station and a time and classifies
wind and visibility; ``dim_airports`` is the US large/medium airport
dimension; ``map_station_codes`` turns station ids into airport codes so
weather can meet flights.  All are narrow transformations (no shuffle) except
the station mapping, which joins a small, size-checked airport lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import raw_reports
from aerowx.functions.measures import (
    lenient_double,
    text_date,
    visibility_category,
    wind_severity,
)
from aerowx.operators.joins import lookup_join

# Text value of `cancelled` for an operated flight; compared as text.
OPERATED = "0.00"

# Airport types and country kept in the dimension.
KEPT_AIRPORT_TYPES = ("large_airport", "medium_airport")
KEPT_COUNTRY = "US"

STG_FLIGHTS_COLUMNS = [
    "flight_date", "carrier_code", "tail_number", "flight_number", "origin_airport",
    "destination_airport", "distance_miles", "scheduled_departure_time", "actual_departure_time",
    "departure_delay", "departure_delay_minutes", "arrival_delay", "arrival_delay_minutes",
    "carrier_delay_minutes", "weather_delay_minutes", "nas_delay_minutes",
    "security_delay_minutes", "late_aircraft_delay_minutes", "year", "month",
]

STG_WEATHER_COLUMNS = [
    "airport_code", "observation_timestamp", "observation_date", "temperature_celsius",
    "wind_speed_kmh", "wind_direction_degrees", "visibility_meters", "visibility_km",
    "wind_severity", "visibility_category", "raw_message", "year", "month", "day",
]

DIM_AIRPORTS_COLUMNS = [
    "airport_code", "airport_name", "city", "state_region", "latitude", "longitude",
    "elevation_ft", "airport_type",
]


def filter_operated_flights(flights: DataFrame) -> DataFrame:
    """Operated flights: `cancelled` is exactly '0.00' and origin and dest are present ('' stays)."""
    return flights.filter(
        (F.col("cancelled") == OPERATED) & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )


def stg_flights(flights: DataFrame) -> DataFrame:
    """The twenty-column flight staging model; no deduplication."""
    return filter_operated_flights(flights).select(
        F.col("flightdate").alias("flight_date"),
        F.col("reporting_airline").alias("carrier_code"),
        F.col("tail_number"),
        F.col("flight_number_reporting_airline").alias("flight_number"),
        F.col("origin").alias("origin_airport"),
        F.col("dest").alias("destination_airport"),
        lenient_double("distance").alias("distance_miles"),
        F.col("crsdeptime").alias("scheduled_departure_time"),
        F.col("deptime").alias("actual_departure_time"),
        lenient_double("depdelay").alias("departure_delay"),
        lenient_double("depdelayminutes").alias("departure_delay_minutes"),
        lenient_double("arrdelay").alias("arrival_delay"),
        lenient_double("arrdelayminutes").alias("arrival_delay_minutes"),
        lenient_double("carrierdelay").alias("carrier_delay_minutes"),
        lenient_double("weatherdelay").alias("weather_delay_minutes"),
        lenient_double("nasdelay").alias("nas_delay_minutes"),
        lenient_double("securitydelay").alias("security_delay_minutes"),
        lenient_double("lateaircraftdelay").alias("late_aircraft_delay_minutes"),
        F.col("year"),
        F.col("month"),
    )


def filter_valid_observations(weather: DataFrame) -> DataFrame:
    """Observations with both a station id and a timestamp."""
    return weather.filter(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())


def stg_weather(weather: DataFrame) -> DataFrame:
    """The fourteen-column observation staging model; no deduplication.

    The observation date is the text date of the timestamp's first ten
    characters: no time-zone conversion is applied.
    """
    wind = F.col("wind_speed_kmh").cast("double")
    vis = F.col("visibility_m").cast("double")
    return filter_valid_observations(weather).select(
        F.col("station_id").alias("airport_code"),
        F.col("timestamp").alias("observation_timestamp"),
        text_date(F.col("timestamp")).alias("observation_date"),
        F.col("temperature_c").cast("double").alias("temperature_celsius"),
        wind.alias("wind_speed_kmh"),
        F.col("wind_direction_deg").cast("double").alias("wind_direction_degrees"),
        vis.alias("visibility_meters"),
        (vis / F.lit(1000.0)).alias("visibility_km"),
        wind_severity(wind).alias("wind_severity"),
        visibility_category(vis).alias("visibility_category"),
        F.col("raw_message"),
        F.col("year"),
        F.col("month"),
        F.col("day"),
    )


def fill_missing_measures(stg_weather_df: DataFrame) -> DataFrame:
    """Staged observations whose missing wind, visibility and temperature are read
    from the raw report, and ``filled``, how many were.

    A missing measure is otherwise classed as good weather.  Known measures stay,
    so doing it again changes nothing."""
    raw = F.col("raw_message")
    read = {"wind_speed_kmh": raw_reports.wind_kmh(raw), "visibility_meters": raw_reports.visibility_metres(raw),
            "temperature_celsius": raw_reports.temperature_celsius(raw)}
    found = stg_weather_df.withColumns({f"_{c}": F.when(F.col(c).isNull(), value) for c, value in read.items()})
    filled = sum(F.col(f"_{c}").isNotNull().cast("int") for c in read)
    whole = found.withColumns({"filled": filled, **{c: F.coalesce(c, f"_{c}") for c in read}})
    vis = F.col("visibility_meters")
    classes = {"visibility_km": vis / F.lit(1000.0), "wind_severity": wind_severity(F.col("wind_speed_kmh")),
               "visibility_category": visibility_category(vis)}
    return whole.withColumns(classes).select(*STG_WEATHER_COLUMNS, "filled")


def kept_airports(airports: DataFrame) -> DataFrame:
    """US large and medium airports with an IATA code (NULL and '' dropped, ' ' kept)."""
    return airports.filter(
        F.col("type").isin(*KEPT_AIRPORT_TYPES)
        & (F.col("iso_country") == KEPT_COUNTRY)
        & F.col("iata_code").isNotNull()
        & (F.col("iata_code") != "")
    )


def dim_airports(airports: DataFrame) -> DataFrame:
    """The airport dimension.  Coordinates are cast strictly: a kept row with a
    non-numeric coordinate fails the build (ANSI cast error)."""
    return kept_airports(airports).select(
        F.col("iata_code").alias("airport_code"),
        F.col("name").alias("airport_name"),
        F.col("municipality").alias("city"),
        F.col("iso_region").alias("state_region"),
        F.col("latitude_deg").cast("double").alias("latitude"),
        F.col("longitude_deg").cast("double").alias("longitude"),
        F.col("elevation_ft"),
        F.col("type").alias("airport_type"),
    )


def station_lookup(airports: DataFrame) -> DataFrame:
    """One row per kept airport ident: (ident, iata_code), the smallest code on a tie."""
    return (kept_airports(airports)
            .groupBy("ident")
            .agg(F.min("iata_code").alias("iata_code")))


def map_station_codes(stg_weather_df: DataFrame, airports: DataFrame) -> DataFrame:
    """Replace each station id by the IATA code of the kept airport whose ident
    equals it (exact match); unmatched ids stay.  One output row per input row.

    The lookup has one row per airport ident, so it is bounded by the airport
    registry, not by the observations; it is broadcast only after its size is
    checked (see ``lookup_join``).
    """
    lookup = station_lookup(airports).withColumnRenamed("ident", "_ident")
    joined = lookup_join(stg_weather_df, lookup, ["airport_code"], ["_ident"])
    return joined.select(
        F.coalesce(F.col("iata_code"), F.col("airport_code")).alias("airport_code"),
        *[c for c in STG_WEATHER_COLUMNS if c != "airport_code"],
    )
