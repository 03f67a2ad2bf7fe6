"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerowx.llm.decontamination import drop_leaks
from aerowx.llm.jaccard_join import keep_one_of_each
from aerowx.llm.packing import pack_documents
from aerowx.llm.suffix_dedup import strip_repeats
from aerowx.llm.toxicity import drop_toxic
from aerowx.session import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts get shorter here, so their lengths are counted anew."""
    return strip_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


#: Each stage gets what the one before it kept.
STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; every stage is stored before the next one reads it."""
    docs, store = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{k}")
        docs = spark.read.parquet(f"{store}/{k}")
    return docs
