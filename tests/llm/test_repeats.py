"""Removal of repeated passages, and the merge of transforms below it, against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from marketlens.llm import repeats
from marketlens.llm.transforms import merge_transforms, shard_transform


@pytest.mark.parametrize("seed", range(40))
def test_merged_transforms_group_equal_prefixes(seed):
    rng = random.Random(seed)
    depth = rng.choice([2, 3, 5])
    shards = [[bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(1, 6))] for _ in range(rng.randint(1, 5))]
    made = [shard_transform(s, depth) for s in shards]
    suffixes = [(b"\xff".join(s) + b"\xff")[i:].split(b"\xff")[0] for s, (places, _) in zip(shards, made) for i in places]
    numbers = merge_transforms([before for _, before in made], depth).tolist()
    # a suffix that ends too soon is alone in its interval
    names = [s[:depth] if len(s) >= depth else i for i, s in enumerate(suffixes)]
    assert len(set(zip(names, numbers))) == len(set(names)) == len(set(numbers))
    full = sorted((n, s[:depth]) for n, s in zip(numbers, suffixes) if len(s) >= depth)
    assert [s for _, s in full] == sorted(s for _, s in full)


def brute_force(rows):
    first, out = {}, {}
    data = {i: (t or "").encode() for i, t, *_ in rows if i is not None}
    for i in sorted(data):
        text = data[i]
        gone = bytearray(len(text))
        for s in range(len(text) - 49):
            if first.setdefault(text[s : s + 50], i) < i:
                gone[s : s + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(1 for s in range(len(gone)) if gone[s] and (s == 0 or not gone[s - 1]))
        out[i] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def invented(seed: int, n: int) -> list[tuple]:
    """Made-up prose that shares passages of 20 to 300 bytes, copies, runs and odd texts."""
    rng = random.Random(seed)
    words = ["the", "of", "élan", "and", "straße", "river", "in", "a", "to", "stone", "\n", "😀"]

    def prose(k):
        return " ".join(rng.choice(words) if rng.random() < 0.6 else "%x" % rng.randrange(1 << 24) for _ in range(k))

    shared = [prose(rng.randint(4, 50)) for _ in range(12)] + ["z" * 70, "ab" * 40]
    texts = [prose(rng.randint(0, 40)) + "".join(rng.choice(["", " ", rng.choice(shared)[rng.randint(0, 9) :], prose(5)]) for _ in range(6)) for _ in range(n)]
    texts += [texts[3]] * 5 + [None, "", "x" * 49, "x" * 50, "x" * 51, "y" * 500, "y" * 60, "\x00" * 60, "\x00" * 60]
    rng.shuffle(texts)
    return [(i * 3, t, None, "k") for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, spans string, key string"


def digests(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.digest_repeats(docs).collect()}


def test_removed_bytes(spark):
    rows = invented(4, 150)
    assert digests(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("together", [1, 7])
def test_contexts_of_frequent_anchors_are_compared_in_groups(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = invented(4, 150)
    assert digests(spark, rows) == brute_force(rows)


def test_no_group_has_more_than_its_share_of_open_contexts():
    n = 40
    packed = {"anchor": np.full(n, 5, np.uint32), "whole": np.arange(n, dtype=np.uint64).view("V8").astype("V6"), "key": np.arange(n)}
    packed |= {"at": np.zeros(n, np.uint32), "size": np.full(n, 60, np.uint8)}
    out = repeats._compare(pd.DataFrame({c: [v.tobytes()] for c, v in packed.items()}), 3, 7)
    groups = np.frombuffer(b"".join(out["open"]), np.int32)
    assert len(groups) == n and groups.min() == 2 and np.bincount(groups).max() == 7


def test_spans_of_very_many_documents_stay_apart():
    key = np.arange((1 << 23) + 2)
    start = np.full(len(key), 7)
    joined = repeats._joined(key, start, start + 50)
    assert all(np.array_equal(a, b) for a, b in zip(joined, (key, start, start + 50)))


def test_long_texts_with_many_small_differences(spark):
    rng = random.Random(6)
    one = "".join(rng.choice("abcdefgh ") for _ in range(1_300_000))
    two = list(one[40_000:])
    for place in range(0, len(two), 150):
        two[place + rng.randrange(140)] = "#"
    rows = [(9, one, None, None), (5, "".join(two), None, None)]
    assert digests(spark, rows) == brute_force(rows)


def test_texts_without_repeats_keep_rows_and_columns(spark):
    passage = "a passage of more than fifty bytes that two documents share, word for word."
    rows = [(1, f"First. {passage} é", "s", None), (2, f"Second: {passage} And more.", None, "k"), (None, passage, "s", "k"), (4, None, None, None)]
    out = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {1: rows[0][1:], 2: ("Second:And more.", None, "k"), None: rows[2][1:], 4: rows[3][1:]}
    assert {i: (r.text, r.spans, r.key) for i, r in out.items()} == expected
    assert repeats.digest_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
