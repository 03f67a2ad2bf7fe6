"""Ordered legs within a group (an aircraft's day), exact at any skew.

A window partitioned by (tail, day) would send a whole group to one task, so
one oversized group (a placeholder tail number on a third of all rows, say)
would run on a single core.  Instead rows are range-partitioned on the full
sort key, which splits even a huge group across many tasks, and numbered
locally inside each sorted partition.  Only the first group run of a
partition can continue a group from earlier partitions; those continuations
are corrected from a per-partition summary of at most two rows per
partition, so nothing proportional to the data passes the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerowx.operators.joins import materialize

# Stand-in for NULL in group keys while comparing rows inside a task.
_NULL = "\u0000<null>"


def _local_numbering(group: list[str], value: str):
    """Per sorted partition, streamed batch by batch: leg index and previous
    value within each group run, plus flags marking the partition's first
    run and its last row.  State carried between batches is one row."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        first_key = prev_key = prev_val = None
        run_len = 0
        held = None
        for pdf in batches:
            if pdf.empty:
                continue
            # Group keys with NULL made comparable, compared a whole batch at a time.
            keys = pdf[group].astype(object).where(pdf[group].notna(), _NULL)
            first_row = tuple(keys.iloc[0])
            last_row = tuple(keys.iloc[-1])
            if first_key is None:
                first_key = first_row
            continues = prev_key is not None and first_row == prev_key
            starts = (keys != keys.shift()).any(axis=1)
            starts.iloc[0] = not continues
            seg = starts.cumsum()
            idx = pdf.groupby(seg).cumcount().astype("int64") + 1
            prev = pdf.groupby(seg)[value].shift(1)
            if continues:
                idx = idx.where(seg != 0, idx + run_len)
                prev.iloc[0] = prev_val
            # Sorted on the group key, so a group's rows are contiguous: the
            # partition's first run is exactly the rows keyed like its first row.
            first_run = (keys == pd.Series(first_key, index=group)).all(axis=1)
            pdf = pdf.assign(_li=idx.to_numpy(), _lprev=prev.to_numpy(),
                             _first_run=first_run.to_numpy(), _last_row=False, _pid=pid)
            run_len = int(idx.iloc[-1])
            prev_key, prev_val = last_row, pdf[value].iloc[-1]
            if held is not None:
                yield held
            held = pdf
        if held is not None:
            held.iloc[-1, held.columns.get_loc("_last_row")] = True
            yield held

    return run


def ordered_legs(df: DataFrame, group: list[str], order: list[str], value: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``leg_number`` (1-based position within ``group`` by ``order``) and
    ``previous_value`` (``value`` of the leg before; NULL for the first leg).

    Rows equal on every sort column are numbered consecutively in an
    arbitrary but stable order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    sort_cols = [F.col(c).asc_nulls_first() for c in group + order] + [F.col("_tie")]
    ranged = keyed.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    vtype = df.schema[value].dataType
    out_schema = T.StructType(keyed.schema.fields + [
        T.StructField("_li", T.LongType()), T.StructField("_lprev", vtype),
        T.StructField("_first_run", T.BooleanType()), T.StructField("_last_row", T.BooleanType()),
        T.StructField("_pid", T.IntegerType())])
    local = materialize(ranged.mapInPandas(_local_numbering(group, value), out_schema))

    summary = (local.filter(F.col("_last_row") | (F.col("_first_run") & (F.col("_li") == 1)))
               .select("_pid", *group, "_li", value, "_first_run", "_last_row")
               .collect())
    corrections = _continuations(summary, group, value)
    fix = spark.createDataFrame(corrections, T.StructType([
        T.StructField("_cpid", T.IntegerType()), T.StructField("_offset", T.LongType()),
        T.StructField("_cprev", vtype)]))
    joined = local.join(F.broadcast(fix), local["_pid"] == fix["_cpid"], "left")
    cont = F.col("_first_run") & F.col("_offset").isNotNull()
    leg = F.when(cont, F.col("_li") + F.col("_offset")).otherwise(F.col("_li"))
    prev = F.when(F.col("_li") > 1, F.col("_lprev")).when(cont, F.col("_cprev"))
    return joined.select(*df.columns, leg.cast("int").alias("leg_number"), prev.alias("previous_value"))


def _continuations(summary, group: list[str], value: str) -> list:
    """(pid, offset, previous value) for partitions whose first group run
    continues a group from earlier partitions (at most one per partition)."""
    firsts, lasts = {}, {}
    for r in summary:
        key = tuple(r[c] for c in group)
        if r["_first_run"] and r["_li"] == 1:
            firsts[r["_pid"]] = key
        if r["_last_row"]:
            lasts[r["_pid"]] = (key, r["_li"], r[value], r["_first_run"])
    out = []
    run_key, run_count, run_last = None, 0, None
    for pid in sorted(lasts):
        first_key = firsts.get(pid)
        last_key, last_len, last_val, single = lasts[pid]
        continues = run_key is not None and first_key == run_key
        if continues:
            out.append((pid, run_count, run_last))
        if single and continues:
            run_count += last_len
        else:
            run_count = last_len
        run_key, run_last = last_key, last_val
    return out


LEG_ORDER = ["scheduled_departure_time", "flight_number", "origin_airport", "destination_airport",
             "arrival_delay_minutes"]


def _tail_legs(stg: DataFrame) -> DataFrame:
    return stg.filter(F.col("arrival_delay_minutes").isNotNull()
                      & F.col("tail_number").isNotNull() & (F.col("tail_number") != ""))


def tail_rotation_sequence(stg: DataFrame) -> DataFrame:
    """Each aircraft's legs of a day in order, with the previous leg's arrival delay."""
    legs = _tail_legs(stg).select("tail_number", "flight_date", "flight_number", "origin_airport",
                                  "destination_airport", "scheduled_departure_time",
                                  "arrival_delay_minutes")
    ordered = ordered_legs(legs, ["tail_number", "flight_date"], LEG_ORDER, "arrival_delay_minutes")
    return ordered.select("tail_number", "flight_date", "flight_number", "origin_airport",
                          "scheduled_departure_time", "arrival_delay_minutes", "leg_number",
                          F.col("previous_value").alias("previous_arrival_delay"))


def delay_propagation_by_hub(legs: DataFrame, late_min: float = 15.0) -> DataFrame:
    """Per airport and day: late departures, and how many of them left with an
    aircraft that had just arrived late from another airport."""
    flown = legs.filter(~F.col("cancelled"))
    tail = F.coalesce("tail_number", F.lit(""))
    brought = (F.col("arrival_delay_minutes") >= late_min) & (F.col("origin_airport") != F.col("destination_airport"))
    named = flown.filter(tail != "").select(
        "tail_number", "flight_date", "scheduled_departure", "leg_id", "origin_airport", "departure_delay_minutes",
        F.when(brought, F.col("destination_airport")).alias("late_at"))
    ordered = ordered_legs(named, ["tail_number", "flight_date"], ["scheduled_departure", "leg_id"], "late_at")
    columns = ["origin_airport", "flight_date", "departure_delay_minutes"]
    departures = ordered.select(*columns, "previous_value").unionByName(
        flown.filter(tail == "").select(*columns, F.lit(None).cast("string").alias("previous_value")))
    late = F.col("departure_delay_minutes") >= late_min
    counted = departures.groupBy(F.col("origin_airport").alias("hub_airport"), "flight_date").agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(late).alias("late_departures"),
        F.count_if(late & (F.col("previous_value") == F.col("origin_airport"))).alias("carried_in"))
    return counted.withColumn("carried_in_share", F.try_divide(F.col("carried_in").cast("double"), F.col("late_departures")))


def knock_on_delay_rate(stg: DataFrame, late_min: float = 15.0) -> DataFrame:
    """Per carrier: how often a leg is late after a late previous leg of the
    same aircraft and day, against after an on-time one (distinct legs)."""
    legs = _tail_legs(stg).dropDuplicates().select(
        "tail_number", "flight_date", "carrier_code", "flight_number", "origin_airport",
        "destination_airport", "scheduled_departure_time", "arrival_delay_minutes")
    ordered = ordered_legs(legs, ["tail_number", "flight_date"], LEG_ORDER + ["carrier_code"],
                           "arrival_delay_minutes")
    later = ordered.filter(F.col("leg_number") > 1)
    prev_late = F.col("previous_value") >= late_min
    late = F.col("arrival_delay_minutes") >= late_min
    agg = later.groupBy("carrier_code").agg(
        F.count(F.when(prev_late, F.lit(1))).alias("after_late"),
        F.count(F.when(prev_late & late, F.lit(1))).alias("late_after_late"),
        F.count(F.when(~prev_late, F.lit(1))).alias("after_on_time"),
        F.count(F.when(~prev_late & late, F.lit(1))).alias("late_after_on_time"))
    return agg.select(
        "carrier_code", "after_late", "late_after_late",
        F.try_divide(F.col("late_after_late").cast("double"), F.col("after_late")).alias("rate_after_late"),
        "after_on_time", "late_after_on_time",
        F.try_divide(F.col("late_after_on_time").cast("double"), F.col("after_on_time"))
        .alias("rate_after_on_time"))
