"""Long route chains, replaced files, emptied months and texts that only look like numbers."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from aerowx.functions.measures import lenient_double
from aerowx.operators.graph import connected_components, hops_from
from aerowx.plans import models
from aerowx.sinks.tables import read_stored


def test_long_chain_is_one_component_and_reached_to_its_end(spark):
    edges = spark.createDataFrame([(f"A{i:02}", f"A{i + 1:02}") for i in range(12)], "src string, dst string")
    both = edges.union(edges.select("dst", "src"))
    assert {r["component_id"] for r in connected_components(both).collect()} == {"A00"}
    assert {r["airport_code"]: r["hops"] for r in hops_from(edges, "A00").collect()} == {f"A{i:02}": i for i in range(13)}


def test_only_plain_numbers_are_read(spark):
    rows = [("12.00", 12.0), (" -3 ", -3.0), (".5", 0.5), ("NaN", None), ("inf", None), ("12d", None), ("7f", None), ("", None), (None, None)]
    got = spark.createDataFrame(rows, "t string, v double").select("v", lenient_double("t").alias("got")).collect()
    assert all(r["v"] == r["got"] for r in got)


def _copy(source: str, folder: str) -> str:
    for name in os.listdir(source):
        if name.split(".")[0] in ("flights", "weather", "airports", "stations"):
            shutil.copyfile(os.path.join(source, name), os.path.join(folder, name))  # not the file's mode: it may be read-only
    return str(folder)


def test_replaced_weather_is_read_anew(spark, odd, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    root = _copy(odd, tmp_path)
    models.fact(spark, root).count()
    weather = pq.read_table(f"{root}/weather.parquet")
    at = weather.column_names.index("wind_speed_kmh")
    pq.write_table(weather.set_column(at, "wind_speed_kmh", pa.array([99.0] * len(weather))), f"{root}/weather.parquet")
    ranks = {r[0] for r in models.fact(spark, root).select("wind_severity_score").distinct().collect()}
    assert ranks <= {4, None} and 4 in ranks


def test_refresh_of_a_month_without_flights_empties_it(spark, odd, tmp_path):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    root = _copy(odd, tmp_path)
    stored = models.build_models(spark, root)["fct_delay_weather"]
    flights = pq.read_table(f"{root}/flights.parquet")
    cancelled = pc.if_else(pc.equal(flights["month"], "02"), "1.00", flights["cancelled"])
    pq.write_table(flights.set_column(flights.column_names.index("cancelled"), "cancelled", cancelled), f"{root}/flights.parquet")
    models.refresh_fact_month(spark, root, stored, "2025", "02")
    fact = read_stored(spark, stored, models.FACT_SCHEMA)
    assert fact.where(F.col("month") == "02").count() == 0
    assert fact.count() == models.fact(spark, root).count()
