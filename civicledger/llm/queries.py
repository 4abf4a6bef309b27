"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civicledger.llm import language, likelihood, lines, mixing, shards, substrings, tokens, vectors
from civicledger.llm.ngram_join import Similarity, similar_groups


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def byte_level_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word sequences."""
    return similar_groups(documents(spark, folder), Similarity(words=3, percent=90))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document's token ids and of the text decoded from them."""
    return tokens.token_digests(documents(spark, folder), byte_level_tokenizer())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and fingerprint in the token files written from the corpus."""
    return tokens.token_file_digests(documents(spark, folder), byte_level_tokenizer())


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return lines.boilerplate_report(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document to mix the sources by weight."""
    return mixing.mix_report(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_report(documents(spark, folder))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding vectors with their near duplicates, at a cosine of 0.95 or more."""
    return vectors.near_duplicates(embeddings(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, found among all others."""
    return vectors.nearest(embeddings(spark, folder), "vec_id % 50 = 0")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of thirteen words that an earlier document has too."""
    return substrings.repeat_report(documents(spark, folder))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a unigram model with subword spellings."""
    return likelihood.likelihood_report(documents(spark, folder), byte_level_tokenizer())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among sixteen shards of equal weight."""
    return shards.placement_report(documents(spark, folder))
