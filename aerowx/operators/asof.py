"""As-of join: each arrived flight with the latest origin observation at or
before its scheduled departure, within a lookback (three hours).

Spark has no as-of join, and no pairwise comparison is needed: flights and
observations are unioned, range-partitioned together on (station, time) and
sorted, so each task sees a slice of one or more stations in time order and
carries the latest observation forward onto the flights after it.  Range
partitioning splits even the busiest station across tasks.  A flight at the
start of a slice whose reading lies in an earlier slice is fixed from a
per-partition summary (one row per partition), so nothing proportional to
the data passes the driver, and nothing is copied.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.operators.joins import lookup_join, materialize
from aerowx.operators.staging import kept_airports

LOOKBACK_SECONDS = 3 * 3600
_HOUR = 3600

_ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ssXXX"

OUTPUT_COLUMNS = [
    "flight_date", "carrier_code", "flight_number", "origin_airport", "scheduled_departure_time",
    "arrival_delay_minutes", "observation_timestamp", "wind_speed_kmh", "visibility_meters",
    "wind_severity", "visibility_category",
]
_OBS_FIELDS = ["observation_timestamp", "wind_speed_kmh", "visibility_meters", "wind_severity",
               "visibility_category"]


def origin_stations(airports: DataFrame, stations: DataFrame) -> DataFrame:
    """(iata_code, station_id, utc_offset): the station of each airport code,
    the smallest ident when several kept airports share the code."""
    kept = kept_airports(airports).select("ident", "iata_code")
    st = stations.select("station_id", "utc_offset")
    matched = kept.join(st, kept["ident"] == st["station_id"])
    return (matched.groupBy("iata_code")
            .agg(F.min_by(F.struct("station_id", "utc_offset"), F.col("ident")).alias("s"))
            .select("iata_code", F.col("s.station_id").alias("station_id"),
                    F.col("s.utc_offset").alias("utc_offset")))


def departure_epoch(flight_date, hhmm, offset):
    """Seconds since the epoch of flight_date + HHMM at a UTC offset, NULL
    unless HHMM is four digits."""
    midnight = F.try_to_timestamp(F.concat(flight_date, F.lit("T00:00:00"), offset),
                                  F.lit(_ISO_WITH_OFFSET))
    hours = F.substring(hhmm, 1, 2).cast("long")
    minutes = F.substring(hhmm, 3, 2).cast("long")
    return F.when(hhmm.rlike(r"^[0-9]{4}$"),
                  F.unix_seconds(midnight) + hours * _HOUR + minutes * 60)


def observation_epoch(ts):
    return F.unix_seconds(F.try_to_timestamp(ts, F.lit(_ISO_WITH_OFFSET)))


_OBS_COLS = ["_o_t", "_o_ts", "_o_w", "_o_v", "_o_ws", "_o_vc"]


def _carry_forward(flight_cols: list[str]):
    """Per sorted partition, streamed batch by batch: give each flight row the
    latest observation of its station at or before it.  Flights of the
    partition's first station that found none are flagged, since their
    reading may sit in an earlier partition.  One summary row closes the
    partition: its first and last station and the last station's latest
    observation."""

    def run(batches):
        import numpy as np
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        first_station = cur_station = None
        cur_obs = None
        last_batch = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            station = pdf["station_id"]
            if first_station is None:
                first_station = station.iloc[0]
            continues = cur_station is not None and station.iloc[0] == cur_station
            new_run = station != station.shift()
            new_run.iloc[0] = not continues
            run_id = new_run.cumsum()
            is_obs = (pdf["_kind"] == 0).to_numpy()
            obs_pos = pd.Series(np.where(is_obs, np.arange(len(pdf)), np.nan)).groupby(run_id).ffill()
            found = obs_pos.notna().to_numpy()
            take = obs_pos.fillna(0).astype("int64").to_numpy()
            obs_values = {c: pdf[c].to_numpy(dtype=object)[take] for c in _OBS_COLS}
            if continues and cur_obs is not None:
                carried_rows = (~found) & (run_id == 0).to_numpy()
                for c in _OBS_COLS:
                    obs_values[c] = np.where(carried_rows, cur_obs[c], obs_values[c])
                found = found | carried_rows
            flights = ~is_obs
            needs_carry = flights & ~found & (station == first_station).to_numpy()
            out = pdf.loc[flights, ["station_id", "_t", *flight_cols]].copy()
            for c in _OBS_COLS:
                out[c] = np.where(found[flights], obs_values[c][flights], None)
            out["_needs_carry"] = needs_carry[flights]
            out["_summary"] = False
            out["_first_station"] = None
            out["_pid"] = pid
            # The state after this batch: the last run's latest observation.
            last_run = (run_id == run_id.iloc[-1]).to_numpy()
            if (is_obs & last_run).any():
                i = int(np.flatnonzero(is_obs & last_run)[-1])
                cur_obs = {c: pdf[c].iloc[i] for c in _OBS_COLS}
            elif not (continues and run_id.iloc[-1] == 0):
                cur_obs = None
            cur_station = station.iloc[-1]
            last_batch = pdf
            if len(out):
                yield out
        if last_batch is None:
            return
        summary = {c: [None] for c in ["_t", *flight_cols]}
        summary.update({c: [None if cur_obs is None else cur_obs[c]] for c in _OBS_COLS})
        summary.update(station_id=[cur_station], _needs_carry=[cur_obs is not None], _summary=[True],
                       _first_station=[first_station], _pid=[pid])
        yield pd.DataFrame(summary)

    return run


def _continuations(summary) -> list:
    """(pid, observation) for partitions whose first station continues from
    earlier partitions that hold a reading of it."""
    out = []
    run_station, carried = None, None
    for r in sorted(summary, key=lambda x: x["_pid"]):
        if r["_first_station"] == run_station and carried is not None:
            out.append((r["_pid"], *carried))
        if r["_needs_carry"]:
            run_station, carried = r["station_id"], tuple(r[c] for c in _OBS_COLS)
        elif r["station_id"] != run_station:
            run_station, carried = r["station_id"], None
    return out


def departure_weather_asof(stg: DataFrame, stg_weather_df: DataFrame, airports: DataFrame,
                           stations: DataFrame, lookback: int = LOOKBACK_SECONDS,
                           partitions: int | None = None) -> DataFrame:
    """One row per arrived flight with the latest reading of its origin's
    station in [departure - lookback, departure]; ties go to the greatest
    raw_message.  No station, a time that is not four digits or no reading
    gives NULL reading columns.

    Flights and readings are range-partitioned together on (station, time),
    which splits a busy station across tasks, and each sorted task carries
    the latest reading forward onto the flights after it.
    """
    spark = stg.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    flight_cols = OUTPUT_COLUMNS[:6]
    flights = stg.filter(F.col("arrival_delay_minutes").isNotNull()).select(*flight_cols)
    lookup = origin_stations(airports, stations).withColumnRenamed("iata_code", "_code")
    located = lookup_join(flights, lookup, ["origin_airport"], ["_code"], how="left")
    located = located.withColumn(
        "_t", departure_epoch(F.col("flight_date"), F.col("scheduled_departure_time"), F.col("utc_offset")))
    matchable = located.filter(F.col("_t").isNotNull() & F.col("station_id").isNotNull())
    unmatchable = located.filter(F.col("_t").isNull() | F.col("station_id").isNull())

    ftypes = dict(_flight_types(flights))
    obs = (stg_weather_df
           .select(F.col("airport_code").alias("station_id"),
                   observation_epoch(F.col("observation_timestamp")).alias("_t"),
                   F.lit(0).alias("_kind"), "raw_message",
                   F.col("wind_speed_kmh").alias("_ow"), F.col("visibility_meters").alias("_ov"),
                   observation_epoch(F.col("observation_timestamp")).alias("_o_t"),
                   F.col("observation_timestamp").alias("_o_ts"), F.col("wind_speed_kmh").alias("_o_w"),
                   F.col("visibility_meters").alias("_o_v"), F.col("wind_severity").alias("_o_ws"),
                   F.col("visibility_category").alias("_o_vc"),
                   *[F.lit(None).cast(ftypes[c]).alias(c) for c in flight_cols])
           .filter(F.col("_t").isNotNull()))
    obs_nulls = [F.lit(None).cast(t).alias(c) for c, t in
                 [("_o_t", "long"), ("_o_ts", "string"), ("_o_w", "double"), ("_o_v", "double"),
                  ("_o_ws", "string"), ("_o_vc", "string")]]
    fl = matchable.select("station_id", "_t", F.lit(1).alias("_kind"),
                          F.lit(None).cast("string").alias("raw_message"),
                          F.lit(None).cast("double").alias("_ow"), F.lit(None).cast("double").alias("_ov"),
                          *obs_nulls, *flight_cols)
    both = obs.unionByName(fl)
    order = [F.col("station_id").asc_nulls_first(), F.col("_t").asc_nulls_first(), F.col("_kind").asc(),
             F.col("raw_message").asc_nulls_first(), F.col("_ow").asc_nulls_first(),
             F.col("_ov").asc_nulls_first()]
    ranged = both.repartitionByRange(n, *order).sortWithinPartitions(*order)
    out_schema = T.StructType(
        [both.schema["station_id"], both.schema["_t"]] + [both.schema[c] for c in flight_cols]
        + [both.schema[c] for c in _OBS_COLS]
        + [T.StructField("_needs_carry", T.BooleanType()), T.StructField("_summary", T.BooleanType()),
           T.StructField("_first_station", T.StringType()), T.StructField("_pid", T.IntegerType())])
    local = materialize(ranged.mapInPandas(_carry_forward(flight_cols), out_schema))

    summary = local.filter(F.col("_summary")).collect()
    fixes = spark.createDataFrame(
        _continuations(summary),
        T.StructType([T.StructField("_cpid", T.IntegerType())]
                     + [T.StructField(f"_c{c}", both.schema[c].dataType) for c in _OBS_COLS]))
    rows = local.filter(~F.col("_summary"))
    fixed = rows.join(F.broadcast(fixes), rows["_pid"] == fixes["_cpid"], "left")
    pick = F.col("_needs_carry") & F.col("_cpid").isNotNull()
    obs_t = F.when(pick, F.col("_c_o_t")).otherwise(F.col("_o_t"))
    in_range = obs_t.isNotNull() & (obs_t >= F.col("_t") - lookback)
    names = dict(zip(_OBS_COLS[1:], _OBS_FIELDS))
    matched = fixed.select(*flight_cols, *[
        F.when(in_range, F.when(pick, F.col(f"_c{c}")).otherwise(F.col(c))).alias(names[c])
        for c in _OBS_COLS[1:]])
    missing = unmatchable.select(*flight_cols, *[F.lit(None).cast(t).alias(c) for c, t in _obs_types()])
    return matched.unionByName(missing)


def _flight_types(flights: DataFrame):
    return [(f.name, f.dataType) for f in flights.schema.fields]


def _obs_types():
    return [("observation_timestamp", "string"), ("wind_speed_kmh", "double"),
            ("visibility_meters", "double"), ("wind_severity", "string"),
            ("visibility_category", "string")]
