"""Access to the landed tables of one data folder.

A data folder holds one Parquet table per name: ``flights``, ``weather``,
``airports``, ``stations``, ``station_responses`` and ``flight_archives``.
Reads are lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("flights", "weather", "airports", "stations", "station_responses", "flight_archives")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one landed table from a data folder."""
    return spark.read.parquet(table_path(root, name))


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather")


def airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airports")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def station_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_responses")


def flight_archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_archives")
