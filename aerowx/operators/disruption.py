"""How bad weather and late aircraft spread: spells of bad days, chains of late
legs, and the conditions that go with delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.measures import lenient_double, text_date
from aerowx.operators.joins import lookup_join
from aerowx.operators.runs import OrderedGroups
from aerowx.operators.staging import OPERATED, filter_valid_observations, station_lookup

#: A day is bad from this wind or visibility rank on, a leg late from this many minutes on.
BAD_RANK, LATE_MINUTES = 3, 15.0
CANCELLED = "1.00"


def is_bad_day() -> Column:
    return (F.col("wind_severity_score") >= BAD_RANK) | (F.col("visibility_severity_score") >= BAD_RANK)


def day_weather(daily: DataFrame, airport: str) -> DataFrame:
    """Whether each flight_date was 'good' or 'bad' at each airport, whose column is given its name."""
    weather = F.when(is_bad_day(), "bad").otherwise("good").alias("weather")
    return daily.select(F.col("airport_code").alias(airport), F.col("observation_date").alias("flight_date"), weather)


def bad_weather_spells(flights: DataFrame, daily: DataFrame) -> DataFrame:
    """Longest runs of consecutive bad days of each airport, with the cancellations
    and delays of flights from it during each and on the day after.

    Flights are counted by origin and day before they meet the spells' days, so
    neither a busy airport nor a long spell multiplies them."""
    days = daily.filter(is_bad_day() & F.col("observation_date").isNotNull()).select("airport_code", F.col("observation_date").alias("day"))
    # Within a run, the date less its number stays the same.
    number = F.row_number().over(Window.partitionBy("airport_code").orderBy("day"))
    spells = days.withColumn("run", F.date_sub("day", number)).groupBy("airport_code", "run").agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"))
    planned = F.col("cancelled").isin(OPERATED, CANCELLED)
    delay = F.when(F.col("cancelled") == OPERATED, lenient_double("arrdelayminutes"))
    flown = flights.filter(F.col("dest").isNotNull() & planned).groupBy(F.col("origin").alias("airport_code"), text_date(F.col("flightdate")).alias("day"))
    flown = flown.agg(F.count("*").alias("scheduled"), F.count_if(F.col("cancelled") == CANCELLED).alias("cancelled"), F.sum(delay).alias("delay"), F.count(delay).alias("arrived"))
    each = spells.withColumn("day", F.explode(F.sequence("start_date", F.date_add("end_date", 1)))).join(flown, ["airport_code", "day"], "left")
    during = F.col("day") <= F.col("end_date")

    def total(column: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(column)))

    return each.groupBy("airport_code", "start_date", "end_date").agg(
        *(F.coalesce(total(c, during), F.lit(0)).alias(c) for c in ("scheduled", "cancelled")),
        F.try_divide(total("delay", during), total("arrived", during)).alias("avg_arrival_delay"),
        F.try_divide(total("delay", ~during), total("arrived", ~during)).alias("avg_delay_day_after"),
    ).select("airport_code", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("days"),
             "scheduled", "cancelled", "avg_arrival_delay", "avg_delay_day_after")


def delay_chains(legs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Chains of late legs: flight_date, source_airport, legs and onward_delay_minutes.

    A late leg goes on with the chain of the leg that its aircraft flew just before
    on that day, if that one was late too and ended where this one starts."""
    flown = legs.filter(~F.col("cancelled") & F.col("arrival_delay_minutes").isNotNull() & (F.col("tail_number") != ""))
    flown = flown.select("tail_number", "flight_date", "scheduled_departure", "leg_id", "origin_airport", "destination_airport", "arrival_delay_minutes")
    late = F.col("arrival_delay_minutes") >= LATE_MINUTES
    ordered = OrderedGroups(flown, ["tail_number", "flight_date"], ["scheduled_departure", "leg_id"], partitions)
    ordered = ordered.with_previous("late_at", F.when(late, F.col("destination_airport")))
    starts = late & ~F.col("late_at").eqNullSafe(F.col("origin_airport"))
    ordered = ordered.with_last("source", F.when(starts, F.struct("leg_id", "origin_airport")))
    onward = F.when(F.col("leg_id") != F.col("source.leg_id"), F.col("arrival_delay_minutes")).otherwise(0.0)
    chains = ordered.frame().filter(late).groupBy("flight_date", "source").agg(F.count("*").alias("legs"), F.sum(onward).alias("onward_delay_minutes"))
    return chains.select("flight_date", F.col("source.origin_airport").alias("source_airport"), "legs", "onward_delay_minutes")


def delay_chain_sources(legs: DataFrame, daily: DataFrame, partitions: int | None = None) -> DataFrame:
    """Chains of late legs by the airport where they began and the weather there:
    their number, and the legs and minutes of delay that followed."""
    begun = delay_chains(legs, partitions).groupBy("source_airport", "flight_date").agg(
        F.count("*").alias("chains"), F.sum(F.col("legs") - 1).alias("onward_legs"), F.sum("onward_delay_minutes").alias("onward_delay_minutes"), F.max("legs").alias("longest_chain"))
    found = begun.join(day_weather(daily, "source_airport"), ["source_airport", "flight_date"], "left").groupBy("source_airport", F.coalesce("weather", F.lit("unknown")).alias("weather"))
    return found.agg(*(F.sum(c).alias(c) for c in ("chains", "onward_legs", "onward_delay_minutes")), F.max("longest_chain").cast("int").alias("longest_chain"))


def reported_phenomena(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """(airport_code, day, phenomenon) for every day on which a valid observation had it.

    Text that is no JSON array holds none."""
    entries = F.try_variant_get(F.try_parse_json("present_weather"), "$", "array<variant>")
    found = filter_valid_observations(weather).select("station_id", "timestamp", F.explode(entries).alias("entry"))
    said = F.try_variant_get("entry", "$.weather", "variant")
    said = found.filter(F.schema_of_variant(said) == "STRING").select(
        "station_id", text_date(F.col("timestamp")).alias("day"), F.try_variant_get("entry", "$.weather", "string").alias("phenomenon")).distinct()
    mapped = lookup_join(said, station_lookup(airports), ["station_id"], ["ident"])
    return mapped.select(F.coalesce("iata_code", "station_id").alias("airport_code"), "day", "phenomenon").distinct()


def strongest_weather_conditions(stg_flights_df: DataFrame, daily: DataFrame, phenomena: DataFrame) -> DataFrame:
    """How closely each weather condition goes with arrival delays, by origin and month.

    Weather is the same for all flights of an origin and day, so flights are first
    reduced to their number, mean and spread a day; correlations follow from
    these.  A phenomenon needs rows only for days that had it: those without it
    are what is left of the month.  ``phenomena`` has one row
    for each airport_code, day and phenomenon."""
    delay, month = F.col("arrival_delay_minutes"), ["origin_airport", "year", "month"]
    flights = stg_flights_df.filter(delay.isNotNull()).groupBy(*month, text_date(F.col("flight_date")).alias("day")).agg(
        F.count("*").alias("n"), F.avg(delay).alias("mean"), (F.var_pop(delay) * F.count("*")).alias("spread"), F.min(delay).alias("low"), F.max(delay).alias("high"))
    measures = {"temperature": "avg_temperature_celsius", "wind": "max_wind_speed_kmh", "visibility": "min_visibility_meters"}
    weather = daily.select(F.col("airport_code").alias("origin_airport"), F.col("observation_date").alias("day"), *(F.col(c).alias(k) for k, c in measures.items()))
    days = flights.join(weather, ["origin_airport", "day"])
    numeric = days.unpivot([*month, "day", "n", "mean", "spread", "low", "high"], list(measures), "condition", "value").filter("value IS NOT NULL")
    seen = phenomena.select(F.col("airport_code").alias("origin_airport"), "day", F.concat(F.lit("reported:"), "phenomenon").alias("condition"))
    had = _pooled(days.join(seen, ["origin_airport", "day"]), [*month, "condition"])
    whole = _pooled(days, month)
    both = had.join(whole.toDF(*month, *(f"all_{c}" for c in ("n", "mean", "spread", "low", "high"))), month)
    n, mean, rest = F.col("all_n"), F.col("all_mean"), F.col("all_n") - F.col("n")
    # With a share p of days that had it, the value's spread is n p (1 - p), and it moves with delays by its own share of them.
    values = both.select(*month, "condition", n.alias("flights"), (F.col("n") * (F.col("mean") - mean)).alias("together"), (F.col("n") * rest / n).alias("value_spread"),
                         F.col("all_spread").alias("delay_spread"), (rest > 0).alias("varies"), (F.col("all_low") < F.col("all_high")).alias("delays_vary"))
    return _ranked(values.unionByName(_measured(numeric, [*month, "condition"])), month)


def _pooled(days: DataFrame, keys: list[str]) -> DataFrame:
    """Number, mean, summed squared deviation, lowest and highest of delays over several days."""
    window = Window.partitionBy(*keys)
    centre = F.sum(F.col("n") * F.col("mean")).over(window) / F.sum("n").over(window)
    spread = F.sum(F.col("spread") + F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2))
    return days.withColumn("centre", centre).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.first("centre").alias("mean"), spread.alias("spread"), F.min("low").alias("low"), F.max("high").alias("high"))


def _measured(days: DataFrame, keys: list[str]) -> DataFrame:
    """The sums a correlation needs, for measures that are the same all day."""
    window = Window.partitionBy(*keys)
    total = F.sum("n").over(window)
    centred = days.withColumns({"x": F.col("value") - F.sum(F.col("n") * F.col("value")).over(window) / total, "y": F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(window) / total})
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    return centred.groupBy(*keys).agg(
        F.sum("n").alias("flights"), F.sum(n * x * y).alias("together"), F.sum(n * x * x).alias("value_spread"), F.sum(F.col("spread") + n * y * y).alias("delay_spread"),
        (F.min("value") < F.max("value")).alias("varies"), (F.min("low") < F.max("high")).alias("delays_vary"))


def _ranked(sums: DataFrame, month: list[str]) -> DataFrame:
    correlation = F.col("together") / F.sqrt(F.col("value_spread")) / F.sqrt("delay_spread")
    found = sums.filter("flights > 1 AND varies AND delays_vary").select(*month, "condition", "flights", correlation.alias("correlation"))
    strength = F.dense_rank().over(Window.partitionBy(*month).orderBy(F.desc(F.round(F.abs("correlation"), 6))))
    return found.withColumn("strength_rank", strength)
