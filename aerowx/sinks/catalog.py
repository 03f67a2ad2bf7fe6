"""Catalog registration of landed folders.

Landed folders become external partitioned tables; new partition folders
are picked up by ``RECOVER PARTITIONS`` without rewriting old ones, and a
folder outside the table root can be attached as a named partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType, partition_keys: list[str]) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
    cols += [f"`{k}` string" for k in partition_keys if k not in schema.fieldNames()]
    return ", ".join(cols)


def _literal(v: str) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, name: str, schema: T.StructType, partition_keys: list[str],
                   fmt: str, location: str, options: dict | None = None,
                   discover: bool = True) -> str:
    """Create (if absent) an external table over ``location`` with string
    partition keys, then (``discover``) register the partition folders found."""
    opts = ", ".join(f"{_literal(k)} {_literal(v)}" for k, v in (options or {}).items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema, partition_keys)}) USING {fmt} "
        + (f"OPTIONS ({opts}) " if opts else "")
        + f"PARTITIONED BY ({', '.join(partition_keys)}) LOCATION {_literal(location)}"
    )
    if discover:
        refresh_partitions(spark, name)
    return name


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders that appeared since the last refresh."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def register_partition(spark: SparkSession, name: str, values: dict, location: str) -> None:
    """Attach one folder as a named partition; registering it again changes nothing."""
    spec = ", ".join(f"{k} = {_literal(v)}" for k, v in values.items())
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {_literal(location)}")
    spark.catalog.refreshTable(name)


def point_partition(spark: SparkSession, name: str, values: dict, location: str) -> None:
    """Make a partition of a table read another folder from now on; its old folder stays."""
    spec = ", ".join(f"{k} = {_literal(v)}" for k, v in values.items())
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {_literal(location)}")
    spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {_literal(location)}")
    spark.catalog.refreshTable(name)


def point_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Make an undivided Parquet table read another folder from now on; its old folder stays."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema, [])}) USING parquet LOCATION {_literal(location)}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_literal(location)}")
    spark.catalog.refreshTable(name)


def partitions_with_counts(spark: SparkSession, name: str, keys: list[str]) -> DataFrame:
    """Row count of every registered partition, read through the table."""
    return spark.table(name).groupBy(*keys).count()
