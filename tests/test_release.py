"""Marts put before readers only when complete and checked, and late readings carried into them."""

from __future__ import annotations

import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerowx import tables
from aerowx.plans import models, release_jobs


@pytest.fixture
def data(spark, odd, scratch_dir) -> str:
    """A copy of the tables without the rows that fail a check."""
    for name in ("flights", "weather", "airports"):
        shutil.copyfile(f"{odd}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    _put(spark, scratch_dir, "flights", lambda t: t.dropna(subset=["flightdate", "reporting_airline", "origin", "dest"]))
    _put(spark, scratch_dir, "weather", lambda t: t.filter(F.col("timestamp").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T")))
    _put(spark, scratch_dir, "airports", lambda t: t.dropDuplicates(["iata_code"]))
    return scratch_dir


def _put(spark, data: str, name: str, change) -> None:
    """Replace a table of a test's own copy; Spark can't write to what it reads."""
    rows = change(tables.read_table(spark, data, name)).toPandas()
    rows.to_parquet(f"{data}/{name}.parquet")


def _rows(frame) -> list[str]:
    """Rows as text; means are rounded, as their last digits depend on the order of summing."""
    return sorted(str([round(x, 6) if isinstance(x, float) else x for x in r]) for r in frame.select(models.FACT_SCHEMA.fieldNames()).collect())


def test_only_what_passes_is_released(spark, data):
    first = release_jobs.release_marts(spark, data, "shown")
    assert not first.failed and all(r["released"] for r in first.report.collect())
    old = spark.table("shown.fct_delay_weather")
    assert _rows(old) == _rows(models.fact(spark, data))
    january = _rows(old.filter("month = '01'"))

    # One flight of January loses its carrier, and all delays grow.
    longer = F.when(F.col("arrdelayminutes") != "", (F.col("arrdelayminutes").try_cast("double") + 500).cast("string")).otherwise(F.col("arrdelayminutes"))
    chosen = (F.col("month") == "01") & (F.col("cancelled") == "0.00") & F.col("origin").isNotNull()
    _put(spark, data, "flights", lambda t: t.withColumn("arrdelayminutes", longer).withColumn("reporting_airline", F.when(~chosen, F.col("reporting_airline"))))
    _put(spark, data, "airports", lambda t: t.union(t.filter("iata_code <> '' AND type = 'large_airport' AND iso_country = 'US'").limit(1)))
    second = release_jobs.release_marts(spark, data, "shown")
    said = {(r["table_name"], r["month"]): (r["failures"], r["released"]) for r in second.report.collect()}
    assert second.failed and said["dim_airports", None] == (1, False)
    assert said["fct_delay_weather", "01"][0] > 0 and not said["fct_delay_weather", "01"][1] and said["fct_delay_weather", "02"] == (0, True)
    shown = spark.table("shown.fct_delay_weather")
    assert _rows(shown.filter("month = '01'")) == january
    assert _rows(shown.filter("month <> '01'")) == _rows(models.fact(spark, data).filter("month <> '01'"))


def test_a_build_that_breaks_off_changes_nothing(spark, data):
    release_jobs.release_marts(spark, data, "steady")
    before = {t: sorted(map(str, spark.table(f"steady.{t}").collect())) for t in ("fct_delay_weather", "dim_airports")}
    _put(spark, data, "airports", lambda t: t.withColumn("latitude_deg", F.lit("north")))
    with pytest.raises(Exception):
        release_jobs.release_marts(spark, data, "steady")
    assert all(sorted(map(str, spark.table(f"steady.{t}").collect())) == rows for t, rows in before.items())


def test_late_readings_by_origin_and_day(spark, odd):
    report = release_jobs.late_readings_to_fact(spark, odd).collect()
    assert report
    late = defaultdict(int)
    for r in models.mapped_weather(spark, odd).filter(release_jobs.is_late()).collect():
        late[r["airport_code"], r["observation_date"]] += 1
    flights = defaultdict(list)
    for r in models.fact(spark, odd).withColumn("day", F.try_to_date("flight_date", "yyyy-MM-dd")).collect():
        flights[r["origin_airport"], r["day"]].append(r)
    assert {(r["origin_airport"], r["flight_date"]): (r["late_readings"], r["flights"]) for r in report} == {k: (n, len(flights[k])) for k, n in late.items() if flights[k]}
    for r in report:
        rows = flights[r["origin_airport"], r["flight_date"]]
        assert r["risk_after"] == pytest.approx(sum(f["delay_risk_score"] for f in rows) / len(rows)) and r["wind_after"] == rows[0]["wind_severity_score"]
        assert r["risk_after"] >= r["risk_before"] - 1e-9 and r["wind_after"] >= (r["wind_before"] or 0) and r["visibility_after"] >= (r["visibility_before"] or 0)


def test_changed_readings_rewrite_only_their_months(spark, odd):
    flights, airports, weather = tables.flights(spark, odd), tables.airports(spark, odd), models.staged_weather(spark, odd)
    march = weather.filter("month = '03' AND observation_date >= '2025-03-02'")
    spark.sql("CREATE DATABASE IF NOT EXISTS own")
    folder = release_jobs.publish_table(release_jobs.fact_of(flights, weather.exceptAll(march), airports), f"{release_jobs.run_folder(spark, 'release')}/f", release_jobs.MONTH)
    release_jobs.register_table(spark, "own.fct_delay_weather", models.FACT_SCHEMA, release_jobs.MONTH, "parquet", folder)
    release_jobs.carry_into_fact(spark, "own", march, flights, weather, airports).count()
    places = {r["month"]: r["folder"] for r in spark.table("own.fct_delay_weather").select("month", F.substring_index("_metadata.file_path", "/year=", 1).alias("folder")).distinct().collect()}
    assert places["01"] == places["02"] != places["03"]
    assert _rows(spark.table("own.fct_delay_weather")) == _rows(models.fact(spark, odd))
