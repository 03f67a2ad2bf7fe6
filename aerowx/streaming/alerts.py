"""Warnings of departures from airports that have just reported severe wind or
very low visibility, as readings arrive.

Each micro-batch reduces its readings to the times at which an airport warned,
meets them with the part of the timetable that they concern, and stores the legs
under its own number, so that a repeated batch replaces itself.  A leg's warnings
add up by their earliest time and their causes, which repeated readings don't
change.  Readings that come too late warn nobody and are counted apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators.asof import observation_epoch
from aerowx.operators.staging import map_station_codes, stg_weather
from aerowx.schemas import WEATHER_SCHEMA
from aerowx.streaming.daily import partition_date

#: How long after a reading departures are warned of, in seconds.
AHEAD = 3 * 3600
LEG = ["leg_id", "carrier_code", "flight_number", "origin_airport", "scheduled_departure"]
ALERTS = "leg_id long, carrier_code string, flight_number string, origin_airport string, scheduled_departure timestamp, first_warning timestamp, severe_wind boolean, very_low_visibility boolean"
CAUSES = ["severe_wind", "very_low_visibility"]


def warnings_of(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """One row for each airport, time and landing date of readings that warn, with their causes and number, and whether they came too late."""
    wind, visibility = F.col("wind_severity") == "severe", F.col("visibility_category") == "very_low"
    severe = map_station_codes(stg_weather(weather).filter(wind | visibility), airports)
    told = severe.select("airport_code", observation_epoch(F.col("observation_timestamp")).alias("at"), partition_date().alias("landed"), wind.alias(CAUSES[0]), visibility.alias(CAUSES[1]))
    late = F.coalesce(F.col("landed") > F.to_date(F.timestamp_seconds("at")), F.lit(False))
    known = told.filter("at IS NOT NULL").groupBy("airport_code", "at", "landed").agg(*(F.bool_or(c).alias(c) for c in CAUSES), F.count("*").alias("readings"))
    return known.withColumn("late", late)


def warned_legs(warnings: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs that leave a warned airport at the time of a warning or up to AHEAD seconds later."""
    slot = F.floor(F.col("at") / AHEAD)
    told = warnings.select(F.col("airport_code").alias("origin_airport"), "at", *CAUSES, F.explode(F.array(slot, slot + 1)).alias("slot"))
    leaves = F.unix_micros("scheduled_departure")
    met = legs.select(*LEG, F.floor(leaves / (AHEAD * 1_000_000)).alias("slot")).join(told, ["origin_airport", "slot"])
    met = met.filter((leaves >= F.col("at") * 1_000_000) & (leaves <= (F.col("at") + AHEAD) * 1_000_000))
    return _merged(met.withColumn("first_warning", F.timestamp_seconds("at")))


def _merged(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*LEG).agg(F.min("first_warning").alias("first_warning"), *(F.bool_or(c).alias(c) for c in CAUSES))


def run_weather_alerts(spark: SparkSession, inbox: str, legs: DataFrame, airports: DataFrame, out: str, checkpoint: str) -> None:
    """Process the readings that arrived in ``inbox`` since the last run: alerts go to ``out/alerts``, counts of late readings to ``out/late``."""
    def warn(batch: DataFrame, number: int) -> None:
        found = warnings_of(batch, airports).persist()
        timely = found.filter("NOT late")
        first, last = timely.agg(F.min("at"), F.max("at")).first()
        # The batch's span of time reaches the scan of the timetable.
        span = F.lit(False) if first is None else F.col("scheduled_departure").between(F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(last + AHEAD)))
        warned_legs(timely, legs.filter(span)).write.mode("overwrite").parquet(f"{out}/alerts/batch={number}")
        late = found.filter("late").groupBy("airport_code", "landed").agg(F.sum("readings").alias("readings"))
        late.write.mode("overwrite").parquet(f"{out}/late/batch={number}")
        found.unpersist()

    query = (spark.readStream.schema(WEATHER_SCHEMA).parquet(inbox).writeStream.foreachBatch(warn)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row for each leg with a warning."""
    return _merged(spark.read.schema(ALERTS).parquet(f"{out}/alerts"))


def late_readings(spark: SparkSession, out: str) -> DataFrame:
    """How many readings would have warned but came too late, by airport and landing date."""
    counts = spark.read.schema("airport_code string, landed date, readings long").parquet(f"{out}/late")
    return counts.groupBy("airport_code", "landed").agg(F.sum("readings").alias("readings"))
