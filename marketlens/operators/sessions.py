"""Inactivity-gap sessions per entity, built from pieces so no entity lands in one task.

A new session starts at an event whose gap to the entity's previous event exceeds the limit.
The events of each (entity, chunk of time) are first cut into pieces at such gaps and summed up,
one row for each piece.  Pieces of neighbouring chunks are then joined where the gap between them
is within the limit.  Events are shuffled once, and an entity has at most a few pieces for each
hour in which it was active, even one with a third of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _run(start: str, previous_end: Column, order: str, keys: list[str], gap_seconds: int) -> Column:
    """Running number of the session that a row belongs to, within ``keys``."""
    apart = F.unix_micros(start) - F.unix_micros(previous_end) > gap_seconds * 1_000_000
    return F.sum(F.when(apart, 1).otherwise(0)).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )


def summarize_sessions(
    events: DataFrame,
    entity: str,
    time: str,
    amount: str,
    gap_seconds: int = 1800,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """One row for each session of an entity: ``entity``, ``start``, ``end``, ``events`` and ``total``.

    ``time`` is a timestamp column without nulls; a gap of exactly ``gap_seconds`` stays in the
    session.  ``total`` sums ``amount`` without its nulls and is null if there is nothing else.
    """
    chunk = F.floor(F.unix_micros(time) / F.lit(chunk_seconds * 1_000_000))
    rows = events.select(entity, F.col(time).alias("at"), F.col(amount).alias("amount"), chunk.alias("chunk"))
    keys = [entity, "chunk"]
    rows = rows.withColumn("previous", F.lag("at").over(Window.partitionBy(*keys).orderBy("at")))
    pieces = (
        rows.withColumn("piece", _run("at", F.col("previous"), "at", keys, gap_seconds))
        .groupBy(*keys, "piece")
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("events"), F.sum("amount").alias("total"))
    )
    pieces = pieces.withColumn("previous", F.lag("end").over(Window.partitionBy(entity).orderBy("start")))
    return (
        pieces.withColumn("session", _run("start", F.col("previous"), "start", [entity], gap_seconds))
        .groupBy(entity, "session")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("total").alias("total"))
        .drop("session")
    )
