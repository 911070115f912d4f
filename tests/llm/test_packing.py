"""Packing: whole texts, full bins and no conflicts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from marketlens.llm import packing


def test_best_fit_takes_the_tightest_compatible_bin():
    sizes = np.array([7, 6, 5, 4, 3, 3])
    source = np.array([0, 1, 2, 1, 0, 3])
    bins, slots = packing.best_fit(sizes, source, np.array([0, 1, -1, -1, -1, 1]), 10)
    # 4 would fill the bin of 6 but shares its source; 3 shares one with the bin of 7
    assert bins.tolist() == [0, 1, 2, 2, 1, 0] and slots.tolist() == [0, 0, 0, 1, 1, 1]


def test_pieces_cover_all_texts_without_conflicts(spark):
    rng = random.Random(9)
    rows = [(i, "é" * rng.randint(0, 300) + str(i), "hot" if i % 3 else f"s{i % 17}", None) for i in range(2500)]
    rows += [(3000 + i, "copy " * 20, "hot", None) for i in range(700)]
    rows += [(5000, None, None, 1), (5001, "", "s1", 1), (5002, "long" * 1000, None, 1), (None, "x", "s2", 1), (5000, "x", "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, bin_id int")
    out = packing.pack(docs, 1000, with_text=True).collect()
    bins, texts = defaultdict(list), defaultdict(list)
    for r in out:
        bins[r.bin_id].append(r)
        texts[r.doc_id].append((r.piece, r.start, r.text))
        assert len(r.text) == r.n_chars
    for i, text, *_ in rows:
        if i not in (None, 5000):
            assert "".join(t for _, _, t in sorted(texts[i])) == text or text is None
    assert sorted(t for _, _, t in texts[5000]) == ["", "x"]
    for content in bins.values():
        assert sum(r.n_chars for r in content) <= 1000 and sorted(r.slot for r in content) == list(range(len(content)))
        assert sum(r.text.startswith("copy") for r in content) <= 1
    assert len(bins) < 1.1 * (700 + sum(r.n_chars for r in out) / 1000)
    few = packing.pack(docs.where("doc_id < 2500"), 1000).agg({"bin_id": "max", "n_chars": "sum"}).first()
    assert few["max(bin_id)"] < 1.1 * few["sum(n_chars)"] / 1000  # the bins of one group are nearly full
    assert packing.pack(docs.limit(0)).count() == 0
