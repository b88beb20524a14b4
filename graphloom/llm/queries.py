"""Jobs over a folder of tables, one function per job.

Each applies an operator of this package to a whole table with the settings
meant for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.llm import (
    credentials, language, mixing, neighbours, packing, personal_data, phrases, shingle_join, top_k, toxicity,
)
from graphloom.llm.exact_copies import find_copies


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    return toxicity.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels").select("doc_id", "toxic"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), packing.read_vocabulary())


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = toxicity.held_out("doc_id", 4, 2)
    model = language.train(docs.where(~held_out & docs.doc_id.isNotNull()))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(_table(spark, folder, "documents")).drop("source")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.report(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return shingle_join.group_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return neighbours.nearest(_table(spark, folder, "embeddings"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth embedding."""
    return top_k.top_inner_products(_table(spark, folder, "embeddings"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return find_copies(_table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most closely tied phrases of every language."""
    return phrases.collocations(_table(spark, folder, "documents"))
