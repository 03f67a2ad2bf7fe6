"""Catalog jobs: landed folders exposed as partitioned tables, new folders
picked up on refresh, and detached folders attached as named partitions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.schemas import FLIGHT_SOURCE_SCHEMA, WEATHER_RECORD_SCHEMA, WEATHER_SCHEMA
from aerowx.sinks import catalog
from aerowx.sinks.tables import publish_view
from aerowx.sources import discovery, files


def table_name(prefix: str) -> str:
    """A table name unique to this run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def expose_landed_tables(spark: SparkSession, flights_root: str, weather_root: str,
                         flight_keys: tuple = ("year", "month"),
                         weather_keys: tuple = ("year", "month", "day")) -> tuple[str, str]:
    """Register the landed flight CSV and weather NDJSON folders as external
    partitioned tables.  Folders landed by the archive loader add a
    ``member`` level and those of the daily loader a ``station`` level; pass
    those keys too when the folders have them."""
    flights = catalog.register_table(spark, table_name("raw_flights"), FLIGHT_SOURCE_SCHEMA,
                                     list(flight_keys), "csv", flights_root,
                                     {k: v for k, v in files.FLIGHT_CSV_OPTIONS.items() if k != "mode"})
    weather = catalog.register_table(spark, table_name("raw_weather"), WEATHER_RECORD_SCHEMA,
                                     list(weather_keys), "json", weather_root)
    return flights, weather


def partition_listing(spark: SparkSession, flights_table: str, weather_table: str) -> DataFrame:
    """Every registered partition of both tables with its row count (after a refresh)."""
    catalog.refresh_partitions(spark, flights_table)
    catalog.refresh_partitions(spark, weather_table)
    f_parts = catalog.partitions_with_counts(spark, flights_table, ["year", "month"]).select(
        F.lit("flights").alias("table_name"), "year", "month", F.lit(None).cast("string").alias("day"),
        F.col("count").alias("row_count"))
    w_parts = catalog.partitions_with_counts(spark, weather_table, ["year", "month", "day"]).select(
        F.lit("weather").alias("table_name"), "year", "month", "day", F.col("count").alias("row_count"))
    return f_parts.unionByName(w_parts)


def attach_weather_day(spark: SparkSession, table_root: str, folder: str, year: str, month: str,
                       day: str) -> DataFrame:
    """Attach an NDJSON folder as weather partition (year, month, day) of a
    table rooted at ``table_root`` (adding it again changes nothing) and read
    that partition through the table."""
    name = catalog.register_table(spark, table_name("raw_weather"), WEATHER_RECORD_SCHEMA,
                                  ["year", "month", "day"], "json", table_root, discover=False)
    values = {"year": year, "month": month, "day": day}
    catalog.register_partition(spark, name, values, folder)
    catalog.register_partition(spark, name, values, folder)
    return (spark.table(name)
            .filter((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
            .select(*WEATHER_SCHEMA.fieldNames()))


def landed_schema_report(spark: SparkSession, roots: dict[str, tuple[str, str]]) -> DataFrame:
    """Columns of landed folders and what changed between deliveries.

    ``roots`` names for each table its folder and the kind of its files ('csv' or
    'json').  Each table becomes a view ``landed_<name>`` that has every column found."""
    report = None
    for name, (root, kind) in roots.items():
        found = discovery.landed_schema(spark, root, kind)
        publish_view(discovery.read_landed(spark, root, kind, found), f"landed_{name}")
        part = found.select(F.lit(name).alias("table_name"), "*")
        report = part if report is None else report.unionByName(part)
    return report
