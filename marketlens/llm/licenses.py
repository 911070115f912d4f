"""License notices in texts, found by votes on diagonals.

The hashes of all three-word runs of all texts are joined to the places of the same runs in
a small set of license templates.  A match of word i of a text with word j of a template
votes for the diagonal i - j, the place where the template would start.  Votes are counted
for each diagonal, diagonals a few words apart are merged (words may be missing or added),
and the words of the matches are compared before a span counts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.license_texts import TEXTS

# A phrase counts wherever its words stand consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# A notice, like the whole texts of ``license_texts``, counts where most of it is found, nearly in one piece.
NOTICES = (
    ("apache-2", "licensed under the apache license version 2 0"),
    (
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-2", "free software foundation either version 2 of the license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "free software foundation either version 3 of the license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
)

K = 3
# Diagonals that differ by up to so many words belong to one span.
SHIFT = 2
# Share of the words that must be found of a notice, and of a whole text, which people edit more.
SHARE = 0.9
TEXT_SHARE, TEXT_WORDS = 0.8, 60

# Between words: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-cased words.  The sign for kelvin, which would become a plain k, is put aside."""
    return F.array_remove(F.split(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u212b"))), BETWEEN), "")


def _templates(spark: SparkSession) -> DataFrame:
    """One row for each three-word run of each template; about a thousand rows, whatever the data."""
    rows = []
    for number, (label, phrase) in enumerate(PHRASES + NOTICES + TEXTS):
        words = re.sub(BETWEEN, " ", phrase.lower()).split()
        for at in range(len(words) - K + 1):
            rows.append((number, label, number < len(PHRASES), len(words), at, words[at : at + K]))
    made = spark.createDataFrame(rows, "template int, label string, exact boolean, length int, at int, run array<string>")
    return made.withColumn("hash", F.xxhash64(*[F.get("run", F.lit(i)) for i in range(K)]))


def license_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every place of a phrase and every notice that is found in a text.

    Returns ``key``, ``text_hash`` (tells texts with equal keys apart), ``template``, ``label``,
    ``exact`` (a phrase), ``start`` (first word, from 0) and ``share`` (part of the template's
    words found there).
    """
    rows = docs.select(docs[key].alias(key), F.xxhash64(docs[text]).alias("text_hash"), _words(docs[text]).alias("_words"))
    runs = F.when(
        F.size("_words") >= K,
        F.transform(
            F.sequence(F.lit(0), F.size("_words") - K),
            lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(K)]),
        ),
    )
    votes = (
        rows.select(key, "text_hash", "_words", F.posexplode(runs).alias("_place", "hash"))
        .join(F.broadcast(_templates(docs.sparkSession)), "hash")
        .where(F.slice("_words", F.col("_place") + 1, K) == F.col("run"))  # hashes only propose
    )
    template = [key, "text_hash", "template", "label", "exact", "length"]
    diagonals = votes.groupBy(*template, (F.col("_place") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("found"))

    order = Window.partitionBy(key, "text_hash", "template").orderBy("start")
    apart = F.col("start") - F.lag("start").over(order) > F.when(F.col("exact"), 0).otherwise(SHIFT)
    places = F.array_distinct(F.flatten(F.transform("found", lambda a: F.sequence(a, a + (K - 1)))))
    return (
        diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("_span", F.sum("_new").over(order))
        .groupBy(*template, "_span")
        .agg(F.min("start").alias("start"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
        .withColumn("share", F.size(places) / F.col("length"))
        .where(F.col("share") >= F.when(F.col("exact"), 1.0).when(F.col("length") >= TEXT_WORDS, TEXT_SHARE).otherwise(SHARE))
        .select(key, "text_hash", "template", "label", "exact", "start", "share")
    )


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The license labels of every text.

    Returns ``key``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (the first and last of these places, null without any), ``base_labels`` (of phrases),
    ``labels`` (of phrases and notices; both sorted and joined by commas, empty without any) and
    ``score`` (the largest share of a template found, 0 without any).  A null text counts as
    empty.  Repeated rows get a row each; other columns are ignored.
    """
    exact = F.col("exact")

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    found = (
        license_spans(docs, text, key)
        .groupBy(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"))
        .agg(
            F.count_if(exact).alias("n_base"),
            F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
            joined(F.when(exact, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.max("share").alias("score"),
        )
    )
    rows = docs.select(
        docs[key].alias(key), F.xxhash64(docs[text]).alias("text_hash"), F.size(_words(docs[text])).cast("long").alias("n_words")
    )
    return rows.join(found, rows[key].eqNullSafe(found["_key"]) & (rows["text_hash"] == found["_hash"]), "left").select(
        rows[key],
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
