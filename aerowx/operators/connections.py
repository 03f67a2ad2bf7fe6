"""How often connections between two legs of a carrier fail, by airport, weather
and length of layover.

The pairs of a busy airport grow with the square of its legs.  So legs are counted
by time and delay first, and only these counts meet: however many legs there are,
a day has no more than its minutes.  The airport a traveller came from isn't part
of the counts; journeys straight back to it are counted apart and taken off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.operators.disruption import day_weather

MINUTE = 60_000_000
#: Shortest layover and time that a change of aircraft takes, end of the longest layover, and width of a class of them, in minutes.
SHORTEST, LONGEST, STEP = 30, 240, 30


def _slot(micros: Column) -> Column:
    """Number of the slot of LONGEST minutes that a time lies in."""
    return F.floor(micros / (LONGEST * MINUTE))


def _pairs(arrivals: DataFrame, departures: DataFrame, keys: list[str], sign: int) -> DataFrame:
    """Connections, cancelled and missed ones by hub, day and layover, counted with the given sign."""
    def counted(legs: DataFrame, columns: list[str]) -> DataFrame:
        return legs.groupBy(*keys, *columns).agg(F.count("*").alias("n"))

    first = counted(arrivals, ["at", "late", "gone"]).withColumn("slot", F.explode(F.sequence(_slot(F.col("at") + SHORTEST * MINUTE), _slot(F.col("at") + LONGEST * MINUTE - 1))))
    second = counted(departures, ["flight_date", "at", "late", "gone"]).withColumn("slot", _slot(F.col("at")))
    both = first.alias("a").join(second.alias("b"), [*keys, "slot"])
    layover = (F.col("b.at") - F.col("a.at")) / MINUTE
    gone, gap = F.col("a.gone") | F.col("b.gone"), layover - F.col("a.late") + F.col("b.late")
    both = both.filter((layover >= SHORTEST) & (layover < LONGEST) & (gone | gap.isNotNull()))
    n = F.col("a.n") * F.col("b.n") * sign
    return both.groupBy("hub_airport", "flight_date", (F.floor(layover / STEP) * STEP).cast("int").alias("layover_from")).agg(
        F.sum(n).alias("connections"), F.sum(F.when(gone, n).otherwise(0)).alias("cancelled"), F.sum(F.when(~gone & (gap < SHORTEST), n).otherwise(0)).alias("missed"))


def layover_risk_by_hub(legs: DataFrame, daily: DataFrame) -> DataFrame:
    """Connections at each hub and the share that is cancelled or missed.

    A missed connection has less than SHORTEST minutes left between the actual
    times.  Pairs of flown legs with an unknown delay aren't counted."""
    def half(hub: str, other: str, time: str, delay: str) -> DataFrame:
        return legs.filter(F.col(other).isNotNull()).select(
            "carrier_code", F.col(hub).alias("hub_airport"), F.col(other).alias("other_airport"), "flight_date",
            F.unix_micros(time).alias("at"), F.when(~F.col("cancelled"), F.col(delay)).alias("late"), F.col("cancelled").alias("gone"))

    arrivals = half("destination_airport", "origin_airport", "scheduled_arrival", "arrival_delay_minutes")
    departures = half("origin_airport", "destination_airport", "scheduled_departure", "departure_delay_minutes")
    keys, counts = ["carrier_code", "hub_airport"], ["connections", "cancelled", "missed"]
    pairs = _pairs(arrivals, departures, keys, 1).unionByName(_pairs(arrivals, departures, [*keys, "other_airport"], -1))
    by_day = pairs.groupBy("hub_airport", "flight_date", "layover_from").agg(*(F.sum(c).alias(c) for c in counts)).filter("connections > 0")
    found = by_day.join(day_weather(daily, "hub_airport"), ["hub_airport", "flight_date"], "left")
    found = found.groupBy("hub_airport", F.coalesce("weather", F.lit("unknown")).alias("weather"), "layover_from").agg(*(F.sum(c).alias(c) for c in counts))
    return found.withColumn("failed_share", (F.col("cancelled") + F.col("missed")) / F.col("connections"))
