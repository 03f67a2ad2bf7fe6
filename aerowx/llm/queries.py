"""Corpus operators run over whole tables of a data folder, one row per document or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.llm.decontamination import find_leaks
from aerowx.llm.embedding_dedup import link_embeddings
from aerowx.llm.jaccard_join import link_similar
from aerowx.llm.language_id import identify_languages
from aerowx.llm.language_model import score_texts
from aerowx.llm.license_scan import scan_licenses
from aerowx.llm.packing import pack_documents
from aerowx.llm.substring_dedup import remove_repeated_passages
from aerowx.llm.suffix_dedup import remove_repeated_bytes
from aerowx.llm.toxicity import score_toxicity
from aerowx.session import workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    workspace(spark)  # operators store intermediate rows in the session's checkpoint folder
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once word sequences that the corpus holds more than once are removed."""
    return remove_repeated_passages(_table(spark, folder, "documents"), keep_text=False).drop("kept")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once byte strings that the corpus had before are removed."""
    return remove_repeated_bytes(_table(spark, folder, "documents"), keep_text=False).drop("kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, by Jaccard similarity of five-word shingles."""
    return link_similar(_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with equal labels and nearly equal directions."""
    return link_embeddings(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return pack_documents(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document; the columns n_base and base_labels hold licences called by name."""
    return scan_licenses(_table(spark, folder, "documents")).withColumnsRenamed({"n_names": "n_base", "name_labels": "base_labels"})


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from nine tenths of them."""
    return score_texts(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    return identify_languages(_table(spark, folder, "documents"))
