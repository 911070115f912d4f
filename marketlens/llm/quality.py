"""A quality classifier: naive Bayes support vectors over n-gram indicators.

A text is the set of its word unigrams and bigrams and of one to three successive word
shapes (the kinds of characters in a word, and whether it repeats the word before).  Each
indicator is scaled by the log ratio of its counts in good and bad texts; a linear model
with hinge loss is fitted on these by dual coordinate descent.

The fit takes a bounded sample of the labelled rows and happens on the driver; scoring runs
in tasks, with weights whose number is fixed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import WordCache

# Indicators are hashed to so many numbers.
BITS = 18
# At most about so many labelled rows are used to fit, whatever the data.
SAMPLE = 6000
# A document passes from this score on.
PASS = 0.7

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(word: bytes) -> int:
    """Hash of a word (upper 32 bits) and of its shape (lower 32 bits)."""
    shape = word
    for kind, letter in ((rb"[\x80-\xff]+", b"a"), (rb"[a-z]+", b"a"), (rb"[A-Z]+", b"A"), (rb"[0-9]+", b"0"), (rb"(.)\1+", rb"\1")):
        shape = re.sub(kind, letter, shape)
    return crc32(word) << 32 | crc32(shape)


_words = WordCache(_hashes)


def indicators(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a text; none for a null or empty one."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.int32)
    both = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    shape[1:] += (word[1:] == word[:-1]).astype(np.uint64) << np.uint64(33)
    grams = [word, shape + np.uint64(1 << 40)]
    for base, n in ((word, 2), (shape, 2), (shape, 3)):
        if len(words) >= n:
            gram = base[: len(words) - n + 1] * np.uint64(2 * n + 1)
            for i in range(1, n):
                gram = (gram ^ (gram >> np.uint64(29))) * _MIX + base[i : len(words) - n + 1 + i]
            grams.append(gram + np.uint64(n << 50))
    mixed = np.concatenate(grams) * _MIX
    return np.unique((mixed ^ mixed >> np.uint64(32)) * _MIX >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """Weights of scaled indicators, and the line from margins to the log odds of a good text."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        scale = self.ratios[found]
        norm = float(np.sqrt(scale @ scale)) or 1.0
        return float(self.weights[found] @ scale) / norm + self.bias

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that a text is good."""
        odds = self.slope * self.margin(indicators(text)) + self.offset
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    sums = [np.ones(1 << BITS), np.ones(1 << BITS)]
    for found, label in zip(texts, good):
        sums[int(label)][found] += 1
    return np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum())


def _fit_hinge(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, rounds: int, seed: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; both classes weigh the same."""
    sign = np.where(good, 1.0, -1.0)
    most = len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    dual = np.zeros(len(texts))
    weights, bias = np.zeros(1 << BITS), 0.0
    scaled = [ratios[t] / (np.sqrt(ratios[t] @ ratios[t]) or 1.0) for t in texts]
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(texts)):
            found, value = texts[i], scaled[i]
            gradient = sign[i] * (weights[found] @ value + bias) - 1
            new = min(max(dual[i] - gradient / (value @ value + 1), 0.0), most[i])
            if new != dual[i]:
                change = (new - dual[i]) * sign[i]
                weights[found] += change * value
                bias += change
                dual[i] = new
    return weights, bias


def _log_odds_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the margin, by Newton steps."""
    x = np.column_stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        line -= np.linalg.solve(hessian, x.T @ (p - good) + 1e-2 * (line - [1.0, 0.0]))
    return max(float(line[0]), 1e-3), float(line[1])


def fit(examples: DataFrame, rounds: int = 10, seed: int = 7) -> Model:
    """Fit on all rows of a bounded frame of ``text`` and ``label``.

    Labels are 1 for good and 0 for bad; other rows are left out.  Where one class is missing,
    every text gets the same score: the share of good examples, smoothed.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"found": [indicators(t).tobytes() for t in batch["text"]], "good": batch["good"]})

    rows = examples.where(F.col("label").isin(0, 1)).select("text", (F.col("label") == 1).alias("good"))
    drawn = rows.mapInPandas(run, "found binary, good boolean").collect()
    drawn.sort(key=lambda r: (crc32(r["found"]), r["good"]))
    texts = [np.frombuffer(r["found"], np.int32) for r in drawn]
    good = np.array([r["good"] for r in drawn], bool)
    if not 0 < good.sum() < len(good):
        zero = np.zeros(1 << BITS, np.float32)
        return Model(zero, zero, 0.0, 1.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    # one fifth, used for neither ratios nor weights, sets the line from margins to odds
    held = np.arange(len(good)) % 5 == 0
    if not 0 < good[~held].sum() < (~held).sum():
        held[:] = False
    train = np.flatnonzero(~held)
    ratios = _log_count_ratios([texts[i] for i in train], good[train])
    weights, bias = _fit_hinge([texts[i] for i in train], good[train], ratios, rounds, seed)
    model = Model(ratios.astype(np.float32), weights.astype(np.float32), bias, 1.0, 0.0)
    rest = np.flatnonzero(held) if held.any() else train
    slope, offset = _log_odds_line(np.array([model.margin(texts[i]) for i in rest]), good[rest])
    return Model(model.ratios, model.weights, bias, slope, offset)


def held_out(key: Column) -> Column:
    """Whether a document is never learned from: a quarter of all, by the hash of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on documents with a quality label that are not held out.

    About ``sample`` of these labels are drawn, by a hash of the document's key, so what is
    broadcast to find their texts and what the driver receives is bounded.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    part = min(1.0, sample / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)
    drawn = known.where(draw).select("doc_id", F.col("quality").alias("label"))
    return fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label"))


def score(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """The score of each text of ``docs``, from 0 to 1.  Null and empty texts get that of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return scores(docs[text])


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7 on) of each row."""
    scored = docs.select("doc_id", score(docs, model).alias("score"))
    passed = (F.col("score") >= PASS).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", passed.alias("predicted"))
