"""Stored tables and published views.

Marts are stored as Parquet and rebuilt in full (static overwrite: every old
partition goes); a refresh of one period replaces only the partitions it
writes (dynamic overwrite).  Staging models are published as temporary views:
queryable through SQL, never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a model to SQL without storing it."""
    df.createOrReplaceTempView(name)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Rebuild a stored table in full at ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions present in ``df``; other partitions are not rewritten."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, so partition keys stay
    strings ('03', never 3)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def export_result(df: DataFrame, path: str) -> str:
    """Save a report as one header CSV under a results folder (values untrimmed)."""
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path
