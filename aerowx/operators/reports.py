"""Reports over the fact and the staging models.

Every report is a grouped aggregate: Spark runs a partial aggregate in each
map task before the shuffle, so a hot key (a hub airport, a dominant carrier)
is combined locally and costs one row per task in the exchange.  Sorted and
top-k reports sort only the aggregated rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions.measures import SIGNIFICANT_DELAY_MIN, text_date

DELAY = "arrival_delay_minutes"


def _share(cond: Column) -> Column:
    """Fraction of rows meeting ``cond`` (NULL counts as not meeting it)."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def route_delays(fct: DataFrame) -> DataFrame:
    """Mean arrival delay and count per directed route, over delayed flights (> 0) only."""
    return (fct.filter(F.col(DELAY) > 0)
            .groupBy("origin_airport", "destination_airport")
            .agg(F.avg(DELAY).alias("avg_delay"), F.count(F.lit(1)).alias("flight_count")))


def top_delayed_routes(fct: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the highest mean delay; ties by origin, then destination."""
    return (route_delays(fct)
            .orderBy(F.desc("avg_delay"), F.asc("origin_airport"), F.asc("destination_airport"))
            .limit(k))


def delay_by_wind_severity(fct: DataFrame) -> DataFrame:
    """Mean arrival delay (zeros included) and count per daily worst wind rank."""
    return (fct.filter(F.col("wind_severity_score").isNotNull())
            .groupBy("wind_severity_score")
            .agg(F.avg(DELAY).alias("avg_delay"), F.count(F.lit(1)).alias("flight_count"))
            .orderBy("wind_severity_score"))


def delay_by_visibility_severity(fct: DataFrame) -> DataFrame:
    """Mean arrival delay (zeros included) and count per daily worst visibility rank."""
    return (fct.filter(F.col("visibility_severity_score").isNotNull())
            .groupBy("visibility_severity_score")
            .agg(F.avg(DELAY).alias("avg_delay"), F.count(F.lit(1)).alias("flight_count"))
            .orderBy("visibility_severity_score"))


def delay_by_weather_grid(fct: DataFrame) -> DataFrame:
    """Delay outcomes per (wind rank, visibility rank) on the flight day."""
    return (fct.filter(F.col("wind_severity_score").isNotNull()
                       & F.col("visibility_severity_score").isNotNull())
            .groupBy("wind_severity_score", "visibility_severity_score")
            .agg(F.count(F.lit(1)).alias("flight_count"),
                 F.avg(DELAY).alias("avg_delay"),
                 _share(F.col("is_significantly_delayed")).alias("significant_share"),
                 F.avg("delay_risk_score").alias("avg_risk_score")))


def carrier_weather_delays(fct: DataFrame) -> DataFrame:
    """Carriers by mean weather-caused delay over flights with any weather delay, highest first."""
    return (fct.filter(F.col("weather_delay_minutes") > 0)
            .groupBy("carrier_code")
            .agg(F.avg("weather_delay_minutes").alias("avg_weather_delay"),
                 F.count(F.lit(1)).alias("flights"))
            .orderBy(F.desc("avg_weather_delay"), F.asc("carrier_code")))


def carrier_arrival_delays(fct: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier over all fact rows."""
    return fct.groupBy("carrier_code").agg(F.avg(DELAY).alias("avg_delay"))


def origin_risk_scores(fct: DataFrame) -> DataFrame:
    """Mean delay risk score per origin airport."""
    return fct.groupBy("origin_airport").agg(F.avg("delay_risk_score").alias("avg_risk_score"))


def _ranked(df: DataFrame, finding: str, code: str, value: str, descending: bool, k: int) -> DataFrame:
    order = [F.desc(value) if descending else F.asc(value), F.asc(code)]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.lit(finding).alias("finding"),
                      F.row_number().over(w).cast("int").alias("rank"),
                      F.col(code).alias("code"), F.col(value).alias("value"))


def delay_extremes(fct: DataFrame) -> DataFrame:
    """The two carriers with the highest and the one with the lowest mean
    arrival delay, and the origin with the highest mean risk score.  The
    ranked inputs are per-carrier and per-origin aggregates, so the final
    sort sees one row per carrier or airport."""
    carriers = carrier_arrival_delays(fct).filter(F.col("avg_delay").isNotNull())
    origins = origin_risk_scores(fct).filter(F.col("avg_risk_score").isNotNull())
    return (_ranked(carriers, "highest_avg_delay_carrier", "carrier_code", "avg_delay", True, 2)
            .unionByName(_ranked(carriers, "lowest_avg_delay_carrier", "carrier_code", "avg_delay", False, 1))
            .unionByName(_ranked(origins, "highest_risk_origin", "origin_airport", "avg_risk_score", True, 1)))


def carrier_month_performance(fct: DataFrame) -> DataFrame:
    """Volume, mean delay, on-time share and mean weather delay per carrier and month."""
    return (fct.groupBy("carrier_code", "year", "month")
            .agg(F.count(F.lit(1)).alias("flight_count"),
                 F.avg(DELAY).alias("avg_arrival_delay"),
                 _share(F.col(DELAY) < SIGNIFICANT_DELAY_MIN).alias("on_time_share"),
                 F.avg("weather_delay_minutes").alias("avg_weather_delay")))


def origin_daily_summary(fct: DataFrame) -> DataFrame:
    """Flights, delays and the day's weather ranks per origin and flight date."""
    return (fct.groupBy("origin_airport", "flight_date")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg(DELAY).alias("avg_arrival_delay"),
                 F.count(F.when(F.col("is_significantly_delayed"), F.lit(1))).alias("significant_count"),
                 F.max("wind_severity_score").alias("wind_severity_score"),
                 F.max("visibility_severity_score").alias("visibility_severity_score")))


def day_of_week_delays(fct: DataFrame) -> DataFrame:
    """Volume, mean delay and significant-delay share per ISO weekday (1 Monday)."""
    return (fct.withColumn("weekday", (F.weekday(text_date(F.col("flight_date"))) + 1).cast("int"))
            .groupBy("weekday")
            .agg(F.count(F.lit(1)).alias("flight_count"),
                 F.avg(DELAY).alias("avg_arrival_delay"),
                 _share(F.col("is_significantly_delayed")).alias("significant_share")))


def weather_coverage_by_origin(fct: DataFrame) -> DataFrame:
    """Per origin: flights, flights that found weather, and their share."""
    return (fct.groupBy("origin_airport")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count("wind_severity_score").alias("with_weather"))
            .withColumn("coverage", F.col("with_weather") / F.col("flights")))


def _pearson(x: str, y: str) -> Column:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def weather_delay_correlation(fct: DataFrame) -> DataFrame:
    """Pearson correlation of the day's max wind and min visibility with
    arrival delay, per origin and month, over flights that found weather.
    NULL when fewer than two pairs or a deviation is zero."""
    return (fct.filter(F.col("wind_severity_score").isNotNull())
            .groupBy("origin_airport", "month")
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 _pearson("max_wind_speed_kmh", DELAY).alias("corr_wind_delay"),
                 _pearson("min_visibility_meters", DELAY).alias("corr_visibility_delay")))


def origin_bad_weather_lift(fct: DataFrame, bad_rank: int = 3) -> DataFrame:
    """Mean delay on bad-weather days (either rank >= 3) against good days, per origin."""
    bad = (F.col("wind_severity_score") >= bad_rank) | (F.col("visibility_severity_score") >= bad_rank)
    return (fct.filter(F.col("wind_severity_score").isNotNull()
                       & F.col("visibility_severity_score").isNotNull())
            .groupBy("origin_airport")
            .agg(F.count(F.when(~bad, F.lit(1))).alias("good_flights"),
                 F.count(F.when(bad, F.lit(1))).alias("bad_flights"),
                 F.avg(F.when(~bad, F.col(DELAY))).alias("avg_delay_good"),
                 F.avg(F.when(bad, F.col(DELAY))).alias("avg_delay_bad"))
            .withColumn("lift", F.col("avg_delay_bad") - F.col("avg_delay_good")))


def route_weather_sensitivity(fct: DataFrame, bad_rank: int = 3) -> DataFrame:
    """Per directed route: mean arrival delay when the origin had bad weather
    that day (either daily rank >= 3) against good-weather days, and the
    difference; flights without origin weather are left out."""
    bad = (F.col("wind_severity_score") >= bad_rank) | (F.col("visibility_severity_score") >= bad_rank)
    return (fct.filter(F.col("wind_severity_score").isNotNull()
                       & F.col("visibility_severity_score").isNotNull())
            .groupBy("origin_airport", "destination_airport")
            .agg(F.count(F.when(~bad, F.lit(1))).alias("good_flights"),
                 F.count(F.when(bad, F.lit(1))).alias("bad_flights"),
                 F.avg(F.when(~bad, F.col(DELAY))).alias("avg_delay_good"),
                 F.avg(F.when(bad, F.col(DELAY))).alias("avg_delay_bad"))
            .withColumn("sensitivity", F.col("avg_delay_bad") - F.col("avg_delay_good")))


def origin_monthly_rank(fct: DataFrame) -> DataFrame:
    """Dense rank of origins by mean arrival delay within each month (highest = 1).

    The window runs over per-origin aggregates, so a month's partition holds
    one row per airport, never the month's flights."""
    per_origin = (fct.groupBy("year", "month", "origin_airport")
                  .agg(F.count(F.lit(1)).alias("flight_count"),
                       F.avg(DELAY).alias("avg_arrival_delay")))
    w = Window.partitionBy("year", "month").orderBy(F.desc("avg_arrival_delay"))
    return per_origin.withColumn("delay_rank", F.dense_rank().over(w).cast("int"))


def rolling_7day_origin_delay(fct: DataFrame, days: int = 7) -> DataFrame:
    """Trailing seven-day flight count and mean arrival delay per origin and day.

    Flights are first reduced to one row per (origin, day) with a count and
    a delay sum; the trailing window then spans at most seven such rows, so
    a hub's partition grows with its number of days, not of flights."""
    daily = (fct.withColumn("day", text_date(F.col("flight_date")))
             .filter(F.col("day").isNotNull())
             .groupBy("origin_airport", "day")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(DELAY).alias("_s"),
                  F.count(DELAY).alias("_nd")))
    w = (Window.partitionBy("origin_airport").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "origin_airport", "day",
        F.sum("_n").over(w).alias("flights_7d"),
        F.try_divide(F.sum("_s").over(w), F.sum("_nd").over(w)).alias("avg_delay_7d"),
    )


def approx_route_delay_quantiles(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 arrival delay per route (mergeable sketches,
    combined map-side), with exact flight counts."""
    q = F.percentile_approx(DELAY, [0.5, 0.9, 0.99], accuracy)
    return (fct.groupBy("origin_airport", "destination_airport")
            .agg(F.count(F.lit(1)).alias("flight_count"), q.alias("_q"))
            .select("origin_airport", "destination_airport", "flight_count",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# ---- reports over the staging models ---------------------------------------

def delay_cause_breakdown_by_carrier(stg: DataFrame) -> DataFrame:
    """Total minutes per delay cause and the weather share, per carrier."""
    causes = [("carrier_minutes", "carrier_delay_minutes"),
              ("weather_minutes", "weather_delay_minutes"),
              ("nas_minutes", "nas_delay_minutes"),
              ("security_minutes", "security_delay_minutes"),
              ("late_aircraft_minutes", "late_aircraft_delay_minutes")]
    sums = [F.coalesce(F.sum(src), F.lit(0.0)).alias(name) for name, src in causes]
    total = sum((F.col(name) for name, _ in causes), F.lit(0.0))
    return (stg.groupBy("carrier_code").agg(*sums)
            .withColumn("weather_share",
                        F.when(total != 0, F.col("weather_minutes") / total)))


def hourly_departure_delays(stg: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per scheduled departure hour."""
    return (stg.filter(F.col(DELAY).isNotNull()
                       & F.col("scheduled_departure_time").rlike(r"^[0-9]{4}$"))
            .withColumn("hour", F.substring("scheduled_departure_time", 1, 2).cast("int"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("flight_count"),
                 F.avg("departure_delay_minutes").alias("avg_departure_delay"),
                 F.avg(DELAY).alias("avg_arrival_delay")))


def approx_distinct_tails(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact flight count and approximate distinct tails (HyperLogLog++) per carrier."""
    tail = F.when(F.col("tail_number") != "", F.col("tail_number"))
    return (stg.groupBy("carrier_code")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.approx_count_distinct(tail, rsd).alias("approx_tails")))


def cancellations_by_wind_severity(flights: DataFrame, daily: DataFrame) -> DataFrame:
    """Cancellation rate of scheduled flights per daily worst wind rank at the origin."""
    from aerowx.operators.joins import lookup_join

    scheduled = (flights
                 .filter(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                         & F.col("cancelled").isin("0.00", "1.00"))
                 .select("origin", F.col("cancelled"),
                         text_date(F.col("flightdate")).alias("_day")))
    right = daily.select(F.col("airport_code").alias("_w_airport"),
                         F.col("observation_date").alias("_w_date"), "wind_severity_score")
    matched = lookup_join(scheduled, right, ["origin", "_day"], ["_w_airport", "_w_date"], how="inner")
    return (matched.groupBy("wind_severity_score")
            .agg(F.count(F.lit(1)).alias("scheduled"),
                 F.count(F.when(F.col("cancelled") == "1.00", F.lit(1))).alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("scheduled")))


def flight_duplicate_summary(flights: DataFrame) -> DataFrame:
    """Total, distinct and repeated raw rows per landed month.

    Rows are the same when all their columns are (NULLs equal).  They are told
    apart by SHA-256 over every column, so a task holds 32 bytes for each
    distinct row instead of its text; repeats collapse before the shuffle."""
    # JSON leaves missing values out, so no two different rows give the same text.
    row = F.to_json(F.struct(*flights.columns))
    per_row = (flights.select("year", "month", F.unhex(F.sha2(row, 256)).alias("_row"))
               .groupBy("year", "month", "_row").agg(F.count(F.lit(1)).alias("_copies")))
    return (per_row.groupBy("year", "month")
            .agg(F.sum("_copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")))


def dedupe_weather_observations(stg_weather_df: DataFrame) -> DataFrame:
    """Staged observations without exact repeats (all fourteen columns, NULLs equal)."""
    return stg_weather_df.dropDuplicates()


def late_weather_rows(stg_weather_df: DataFrame) -> DataFrame:
    """Observations landed under a different day than the date they carry."""
    part = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return (stg_weather_df.withColumn("partition_date", part)
            .filter(F.col("observation_date") != F.col("partition_date"))
            .select("airport_code", "observation_timestamp", "observation_date", "partition_date",
                    F.datediff("partition_date", "observation_date").cast("int").alias("days_late")))


def present_weather_counts(weather: DataFrame) -> DataFrame:
    """Occurrences of each reported weather phenomenon per station and month."""
    v = F.try_parse_json(F.col("present_weather"))
    elems = F.try_variant_get(v, "$", "array<variant>")
    rows = (weather.filter(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("station_id", F.substring("timestamp", 6, 2).alias("month"),
                    F.explode(elems).alias("_e")))
    return (rows.select("station_id", "month",
                        F.try_variant_get(F.col("_e"), "$.weather", "string").alias("weather"))
            .filter(F.col("weather").isNotNull())
            .groupBy("station_id", "month", "weather")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def station_coverage_gaps(stations: DataFrame, stg_weather_df: DataFrame,
                          start: _dt.date = _dt.date(2025, 1, 1),
                          end: _dt.date = _dt.date(2025, 3, 31)) -> DataFrame:
    """Listed stations and the days of [start, end] with no usable observation.

    Each station row generates its own calendar (no cross join); observed
    station-days are reduced to distinct keys before the anti join."""
    calendar = stations.select(
        "station_id",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("missing_date"))
    observed = (stg_weather_df
                .filter(F.col("observation_date").between(F.lit(start), F.lit(end)))
                .select(F.col("airport_code").alias("station_id"),
                        F.col("observation_date").alias("missing_date"))
                .distinct())
    return calendar.join(observed, ["station_id", "missing_date"], "left_anti")


def unmatched_station_codes(stations: DataFrame, kept: DataFrame, stg_weather_df: DataFrame) -> DataFrame:
    """Listed stations that match no kept airport ident, with their observation counts."""
    unmatched = stations.select("station_id").join(
        kept.select(F.col("ident").alias("station_id")).distinct(), "station_id", "left_anti")
    counts = (stg_weather_df.groupBy(F.col("airport_code").alias("station_id"))
              .agg(F.count(F.lit(1)).alias("observations")))
    return (unmatched.join(counts, "station_id", "left")
            .select("station_id", F.coalesce("observations", F.lit(0)).cast("long").alias("observations")))


def destination_weather_delays(fct: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean arrival delay and count per daily worst wind rank at the
    destination on the flight day (arrival-side weather); flights whose
    destination had no weather that day are left out."""
    from aerowx.operators.joins import lookup_join

    keyed = fct.select("destination_airport", DELAY, text_date(F.col("flight_date")).alias("_day"))
    right = daily.select(F.col("airport_code").alias("_w_airport"),
                         F.col("observation_date").alias("_w_date"),
                         F.col("wind_severity_score").alias("destination_wind_score"))
    matched = lookup_join(keyed, right, ["destination_airport", "_day"], ["_w_airport", "_w_date"],
                          how="inner")
    return (matched.groupBy("destination_wind_score")
            .agg(F.avg(DELAY).alias("avg_delay"), F.count(F.lit(1)).alias("flight_count")))


def carrier_weather_share_trend(stg: DataFrame) -> DataFrame:
    """Per carrier and month: weather-caused delay minutes as a share of all
    cause minutes (NULL when a month has none), with both totals."""
    causes = ["carrier_delay_minutes", "weather_delay_minutes", "nas_delay_minutes",
              "security_delay_minutes", "late_aircraft_delay_minutes"]
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in causes), F.lit(0.0))
    return (stg.groupBy("carrier_code", "year", "month")
            .agg(F.coalesce(F.sum("weather_delay_minutes"), F.lit(0.0)).alias("weather_minutes"),
                 F.sum(total).alias("cause_minutes"))
            .withColumn("weather_share", F.when(F.col("cause_minutes") != 0,
                                                F.col("weather_minutes") / F.col("cause_minutes"))))


def station_day_completeness(stations: DataFrame, stg_weather_df: DataFrame,
                             start: _dt.date = _dt.date(2025, 1, 1),
                             end: _dt.date = _dt.date(2025, 3, 31)) -> DataFrame:
    """Per listed station and day of [start, end]: readings, distinct hours
    of the day with a reading (as written in the timestamp) and that count as
    a share of 24, so thin days can be flagged before they set daily ranks.
    Days without readings appear with zeros."""
    calendar = stations.select(
        "station_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("observation_date"))
    observed = (stg_weather_df
                .filter(F.col("observation_date").between(F.lit(start), F.lit(end)))
                .groupBy(F.col("airport_code").alias("station_id"), "observation_date")
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.countDistinct(F.substring("observation_timestamp", 12, 2)).alias("hours_covered")))
    joined = calendar.join(observed, ["station_id", "observation_date"], "left")
    return joined.select(
        "station_id", "observation_date",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("hours_covered", F.lit(0)).cast("long").alias("hours_covered"),
        (F.coalesce("hours_covered", F.lit(0)) / F.lit(24.0)).alias("hour_coverage"))
