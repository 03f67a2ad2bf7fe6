"""Running values over ordered rows of a group, exact and parallel at any skew.

A window over a group runs in one task, however large the group.  Here rows
are range-partitioned by the whole sort key, so that a large group is cut into
slices, and each slice gets a window of its own.  What a slice takes over from
those before it comes from a summary with one row for each slice of the groups
that were cut: there are fewer than two such rows a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.operators.joins import materialize


class OrderedGroups:
    """Rows of a frame, ordered by ``order`` within ``group``; the order must leave no ties."""

    def __init__(self, df: DataFrame, group: list[str], order: list[str], partitions: int | None = None):
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.group, self.columns = group, df.columns
        self.rows = materialize(df.repartitionByRange(n, *group, *order).withColumn("_slice", F.spark_partition_id()))
        slices = self.rows.groupBy(*group).agg(F.min("_slice").alias("_first"), F.max("_slice").alias("_last"))
        #: Groups that lie in more than one slice: fewer than there are partitions.
        self.cut = F.broadcast(materialize(slices.filter("_first < _last").select(*group)))
        self.within = Window.partitionBy(*group, "_slice").orderBy(*order)
        self.slices = Window.partitionBy(*group).orderBy("_slice")

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add ``value`` of the row before as a column; missing for the first of a group."""
        ends = self.rows.withColumn("_value", value).join(self.cut, self.group, "left_semi")
        ends = ends.withColumn("_next", F.lead(F.lit(1)).over(self.within)).filter("_next IS NULL")
        before = ends.select(*self.group, "_slice", F.lag("_value").over(self.slices).alias("_before"))
        first = F.row_number().over(self.within) == 1
        return self._joined(name, before, F.when(first, F.col("_before")).otherwise(F.lag(value).over(self.within)))

    def with_last(self, name: str, value: Column) -> OrderedGroups:
        """Add the last ``value`` that isn't missing, up to and with each row."""
        ends = self.rows.join(self.cut, self.group, "left_semi").withColumn("_value", F.last(value, True).over(self.within))
        ends = ends.withColumn("_next", F.lead(F.lit(1)).over(self.within)).filter("_next IS NULL")
        earlier = self.slices.rowsBetween(Window.unboundedPreceding, -1)
        before = ends.select(*self.group, "_slice", F.last("_value", True).over(earlier).alias("_before"))
        return self._joined(name, before, F.coalesce(F.last(value, True).over(self.within), F.col("_before")))

    def _joined(self, name: str, before: DataFrame, value: Column) -> OrderedGroups:
        out = object.__new__(OrderedGroups)
        out.__dict__ = self.__dict__ | {"columns": [*self.columns, name]}
        out.rows = self.rows.join(F.broadcast(before), [*self.group, "_slice"], "left").withColumn(name, value).drop("_before")
        return out

    def frame(self) -> DataFrame:
        return self.rows.select(*self.columns)
