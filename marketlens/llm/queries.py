"""The operators applied to the tables of a snapshot folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    alignment,
    bpe,
    licenses,
    manifest,
    near_duplicates,
    neighbours,
    packing,
    personal,
    quality,
    repeats,
    rules,
    shards,
    windows,
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = _documents(spark, root)
    return quality.classify(docs, quality.learn(docs, spark.read.parquet(f"{root}/labels.parquet")))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return rules.judge(_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and place of every piece of every document."""
    return packing.pack(_documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    return repeats.digest_repeats(_documents(spark, root))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return licenses.scan_licenses(_documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth."""
    return neighbours.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicates(_documents(spark, root))


def sharding(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near equal size over all documents."""
    return shards.assign_shards(_documents(spark, root))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data and disclosing terms in every document."""
    return personal.find_personal_data(_documents(spark, root))


def token_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and hashes of ids and decoded text of every document."""
    return bpe.encode_documents(_documents(spark, root))


def ordered_packing(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and place of every piece of every document's tokens, in the documents' order."""
    return windows.pack_in_order(_documents(spark, root))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document checked against the manifest of all, a fifth of them changed."""
    docs = _documents(spark, root)
    return manifest.verify(docs, F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 == 0)


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document."""
    return alignment.align(_documents(spark, root))
