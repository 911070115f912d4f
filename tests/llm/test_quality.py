"""The quality classifier: held-out accuracy on invented texts, bounds and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens.llm import quality

SCHEMA = "doc_id long, text string, score string"


def invented(n: int) -> list[tuple[int, str, int]]:
    """Made-up prose (1) and made-up junk: one word over and over, or shouting (0)."""
    rng = random.Random(4)
    parts = ["ta", "ri", "mon", "el", "sa", "ko", "bur", "ne"]

    def word():
        return "".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))

    rows = []
    for i in range(n):
        if i % 3:
            rows.append((i, " ".join(word() for _ in range(rng.randint(10, 200))).capitalize() + ".", 1))
        elif i % 2:
            rows.append((i, " ".join([word()] * rng.randint(10, 100)), 0))
        else:
            rows.append((i, " ".join(word().upper() + "!!" for _ in range(rng.randint(10, 100))), 0))
    return rows


@pytest.fixture(scope="module")
def frames(spark):
    rows = invented(900)
    odd = [(-1, None, None), (-2, "", None), (-3, "x" * 300_000, None), (None, "Tari mon elsa.", None)]
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in rows] + odd, SCHEMA)
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows] + [(-1, 0, 0), (-2, None, 0)], "doc_id long, quality int, toxic int")
    return rows, docs, labels


def test_held_out_accuracy(frames):
    rows, docs, labels = frames
    out = {r.doc_id: r for r in quality.classify(docs, quality.learn(docs, labels)).collect()}
    assert len(out) == len(rows) + 4
    held = [(out[i].predicted, q) for i, _, q in rows if out[i].held_out]
    assert 150 < len(held) < 300 and np.mean([a == b for a, b in held]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in out.values())
    assert out[-1].score == out[-2].score


def test_labels_of_held_out_documents_do_not_matter(frames):
    _, docs, labels = frames
    from pyspark.sql import functions as F

    turned = labels.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = quality.learn(docs, labels), quality.learn(docs, turned)
    assert np.array_equal(a.weights, b.weights) and a.offset == b.offset


def test_without_labels_every_text_scores_the_same(frames):
    _, docs, labels = frames
    model = quality.learn(docs, labels.limit(0))
    assert {r.score for r in quality.classify(docs.limit(20), model).collect()} == {0.5}
    assert quality.classify(docs.limit(0), model).count() == 0
