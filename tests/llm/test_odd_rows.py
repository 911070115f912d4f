"""Columns with clashing names, null keys next to large ones, and very long words."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from marketlens.llm import columns, near_duplicates, packing, personal, quality, repeats
from marketlens.llm.words import LONGEST, WordCache

LARGE = 9007199254740993  # the first whole number that a double cannot hold
# Texts made up for the test.
PASSAGE = "This passage of more than fifty bytes stands in two of the documents, word by word."
DOCS = [(None, PASSAGE, "a"), (LARGE, f"{PASSAGE} Mail bob@example.com now.", "a"), (LARGE + 2, f"Here again: {PASSAGE}", None), (5, None, "b")]


@pytest.fixture
def docs(spark):
    frame = spark.createDataFrame(DOCS, "doc_id long, text string, source string")
    clashing = ("_spans", "_terms", "_score", "_key", "_row", "spans", "terms", "row", "key", "id", "value", "part", "n", "_text")
    return frame.select("*", *[F.lit(i).alias(c) for i, c in enumerate(clashing)])


def keys(rows):
    return sorted((r.doc_id for r in rows), key=lambda k: (k is not None, k))


@pytest.mark.parametrize("operator", [personal.redact, repeats.remove_repeats])
def test_documents_keep_their_columns_and_keys(docs, operator):
    found = operator(docs)
    assert found.columns == docs.columns
    assert keys(found.collect()) == [None, 5, LARGE, LARGE + 2]
    assert found.drop("text").exceptAll(docs.drop("text")).count() == 0


@pytest.mark.parametrize("operator", [packing.pack, repeats.digest_repeats, near_duplicates.near_duplicates, personal.find_personal_data])
def test_digests_keep_large_keys_next_to_null(docs, operator):
    assert keys(operator(docs).collect()) == [None, 5, LARGE, LARGE + 2]


def test_scores_with_clashing_columns(spark, docs):
    labels = spark.createDataFrame([(LARGE, 1), (LARGE + 2, 0)], "doc_id long, quality int")
    model = quality.learn(docs, labels)
    assert docs.where(quality.score(docs, model).between(0, 1)).count() == 4


def test_word_caches_hold_short_words_of_one_operator():
    first, second = WordCache(len), WordCache(lambda word: -len(word))
    assert first[b"a"] == 1 and first[b"x" * 10**6] == 10**6 and [*first] == [b"a"]
    assert second[b"y" * LONGEST] == -LONGEST and not first and len(second) == 1


def test_shapes_of_words_count_whole():
    start = "Aa0-" * 5
    assert set(quality.indicators(start + "a")) != set(quality.indicators(start + "0"))
    assert quality._hashes(b"Aa0-Aa0-Aa0-a") & 0xFFFFFFFF != quality._hashes(b"Aa0-Aa0-Aa0-0") & 0xFFFFFFFF


def test_running_values_and_pieces(spark):
    rows = spark.createDataFrame([([*range(3, n + 3)],) for n in (1, 2, 3, 10, 50)], "v array<int>")
    for v, sums in rows.select("v", columns.running(F.col("v"), F.lit(0), lambda a, b: a + b)).collect():
        assert sums == [0, *itertools.accumulate(v)][:-1]
    text, starts, ends = "añb🙂" * 30, [0, 0, 7, 8, 100, 120, 9], [0, 3, 9, 16, 120, 120, 8]
    frame = spark.createDataFrame([(text, starts, ends)], "t string, s array<int>, e array<int>")
    assert frame.select(columns.pieces(F.col("t"), F.col("s"), F.col("e"), 8)).first()[0] == [text[a:b] for a, b in zip(starts, ends)]


def test_many_addresses_in_one_text(spark):
    text = " ".join(f"10.{i // 250}.{i % 250}.7" for i in range(20_000))
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal.find_personal_data(frame).first().n_ip == 20_000
    assert personal.redact(frame).first().text == " ".join(["<IP>"] * 20_000)
