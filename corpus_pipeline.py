"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns the documents it keeps. The
result is written as Parquet and read again as the next stage's input, so a
stage can be rerun alone and no plan grows over several stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm import language, lines, mixing, ngram_join, tokens
from civicledger.llm.queries import byte_level_tokenizer, documents
from civicledger.session import store


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in one of the corpus's languages."""
    return language.in_known_language(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sources share; every document stays."""
    cleaned = lines.without_boilerplate(docs).drop("_lines", "_removed")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word sequences."""
    return ngram_join.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source weight; a document may be taken more than once."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return tokens.encode(docs, byte_level_tokenizer()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", identify_language),
    ("boilerplate", remove_boilerplate),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), "corpus", name)
    return docs
