"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns, but for the last, which returns the packed pieces.  ``run`` writes the result of each
stage as Parquet into a folder of its own below the shared checkpoint folder and reads it again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import near_duplicates, packing, personal, quality, repeats
from marketlens.session import checkpoint_dir


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the text now has."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.score(docs, model) >= quality.PASS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each group of near duplicates."""
    others = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes and more that an earlier document has."""
    return _counted(repeats.remove_repeats(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that give it away."""
    return _counted(personal.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of fixed size."""
    return packing.pack(docs, with_text=True)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a snapshot folder; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
