"""Columns of landed folders found from their files alone, and tables that hold them all.

Deliveries change: a column appears, goes away, moves, or turns from numbers to
text.  One pass over header lines or records tells, for each lowest folder, which
columns it has and what they hold.  From that follow one schema in which no value is
lost (numbers if all folders agree, else text; folder keys always text) and a
report of what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators.joins import materialize
from aerowx.sources.files import FLIGHT_CSV_OPTIONS

_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)'


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the files below ``root`` with its file and folder."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), (F.col("_metadata.file_block_start") == 0).alias("at_start")) \
        .withColumn("folder", F.regexp_replace("file", "/[^/]*$", ""))


def csv_headers(spark: SparkSession, root: str) -> DataFrame:
    """(file, folder, names): the header line of each CSV file, as column names in order."""
    placed = _lines(spark, root).filter("at_start").withColumn("place", F.monotonically_increasing_id())
    first = placed.groupBy("file", "folder").agg(F.min_by("value", "place").alias("header"))
    names = F.transform(F.regexp_extract_all("header", F.lit(_FIELD), F.lit(1)), lambda n: F.btrim(n, F.lit('"\r')))
    return first.select("file", "folder", names.alias("names"))


def _json_columns(spark: SparkSession, root: str) -> DataFrame:
    """(folder, column_name, numbers, texts) of newline-delimited JSON; lines that can't be read have no columns."""
    records = _lines(spark, root).select("folder", F.explode_outer(F.from_json("value", "map<string,variant>")).alias("column_name", "entry"))
    kind = F.schema_of_variant("entry")
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return records.groupBy("folder", "column_name").agg(
        F.coalesce(F.bool_or(number), F.lit(False)).alias("numbers"), F.coalesce(F.bool_or(~number & (kind != "VOID")), F.lit(False)).alias("texts"))


def landed_schema(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Columns of the ``csv`` or ``json`` files below ``root``, folder keys included.

    Columns: column_name, data_type ('double' or 'string'), is_partition_key, folders
    (how many of the lowest folders have it) and changed (a folder lacks it, or it
    holds numbers in one folder and text in another)."""
    if kind == "csv":
        found = csv_headers(spark, root).select("folder", F.explode("names").alias("column_name")).distinct()
        found = found.withColumns({"numbers": F.lit(False), "texts": F.lit(True)})
    else:
        found = _json_columns(spark, root)
    found = materialize(found)
    total = found.select("folder").distinct().count()
    either = F.count_if(F.col("numbers") | F.col("texts")) > 1
    columns = found.filter("column_name IS NOT NULL AND column_name <> ''").groupBy("column_name").agg(
        F.when(F.bool_or("numbers") & ~F.bool_or("texts"), "double").otherwise("string").alias("data_type"), F.lit(False).alias("is_partition_key"),
        F.count("*").alias("folders"), ((F.count("*") < total) | (F.bool_or("numbers") & F.bool_or("texts") & either)).alias("changed"))
    below = F.regexp_extract_all("folder", F.lit("/([^/=]+)=[^/]*"), F.lit(1))
    keys = found.select("folder").distinct().select("folder", F.explode(below).alias("column_name")).groupBy("column_name").agg(
        F.lit("string").alias("data_type"), F.lit(True).alias("is_partition_key"), F.count("*").alias("folders"), (F.count("*") < total).alias("changed"))
    return materialize(columns.unionByName(keys))


def read_landed(spark: SparkSession, root: str, kind: str, found: DataFrame | None = None) -> DataFrame:
    """All files below ``root`` with every column found; one that a file lacks is missing there.

    ``found`` is their ``landed_schema``, if it is known already.  CSV files are
    read by the names in their own headers, wherever a column stands."""
    columns = (found or landed_schema(spark, root, kind)).orderBy("is_partition_key", "column_name").collect()
    schema = [f"`{c['column_name']}` {c['data_type']}" for c in columns]
    if kind == "json":
        return spark.read.schema(", ".join(schema)).option("basePath", root).json(root)
    keys = [s for s, c in zip(schema, columns, strict=True) if c["is_partition_key"]]
    parts = []
    for group in csv_headers(spark, root).groupBy("names").agg(F.collect_list("file").alias("files")).collect():  # a row for each kind of header
        names = [f"`{n or f'_c{k}'}` string" for k, n in enumerate(group["names"])]
        parts.append(spark.read.schema(", ".join([*names, *keys])).options(**FLIGHT_CSV_OPTIONS).option("basePath", root).csv(group["files"]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*(f"`{c['column_name']}`" for c in columns))
