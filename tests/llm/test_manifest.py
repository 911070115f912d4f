"""The manifest against one built naively in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlens.llm import manifest


def h(*values):
    return sha256("".join(values).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """Root of ``nodes`` and for each of them the siblings, level by level, and its places."""
    ways = [[] for _ in nodes]
    at = [*range(len(nodes))]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 16 :][:16]
            ways[i].append((place % 16, run[: place % 16] + run[place % 16 + 1 :]))
        nodes, at = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [p // 16 for p in at]
    return nodes[0], ways


def expected(rows, changed):
    """All result rows, by the plain definition."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    built = {s: climb([leaf(r) for r in t]) for s, t in trees.items()}
    root, onward = climb([built[s][0] for s in sources])
    for s, more in zip(sources, onward):
        for row, way in zip(trees[s], built[s][1]):
            own = leaf(row)
            node = leaf((*row[:4], row[4] and "".join(c.lower() if c.isascii() else c for c in row[4]))) if changed(row[0]) else own
            for place, others in way + more:
                node = h(*others[:place], node, *others[place:])
            yield row[0], own, built[s][0], root, h(*[x for _, others in way + more for x in others]), node, node == root


@pytest.mark.parametrize("n, n_sources", [(1, 1), (16, 1), (17, 1), (300, 2), (4097, 1), (5000, 3), (700, 700)])
def test_manifest_equals_the_plain_definition(spark, monkeypatch, n, n_sources):
    names = [None, "", "Web", "é", "~x", *(f"s{i}" for i in range(n_sources))][:n_sources]
    texts = ["Some Text", "ÄÖ only", None, "", "lower", "X" * 5000]  # made up for the test
    rows = [(i * 3, names[i % 5 % n_sources if n_sources < 5 else i % n_sources], None if i % 7 else "en", i, texts[i % 6]) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    docs = docs.withColumns({"tree": F.lit(1), "node": F.lit("x"), "key": F.lit(None).cast("int")})
    found = manifest.verify(docs, F.col("doc_id") % 2 == 0)
    assert {tuple(r) for r in found.collect()} == {*expected(rows, lambda i: i % 2 == 0)}
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def test_repeated_rows_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame(
        [(None, "a", "en", 1, "T"), (5, "a", "en", 1, "T"), (5, "a", "en", 1, "T")],
        "doc_id long, source string, lang string, n_chars int, text string",
    )
    assert manifest.verify(docs, F.lit(False)).where("verified").count() == 3
    assert manifest.verify(docs, F.lit(True)).where("not verified").count() == 3
    assert manifest.verify(docs.where("false"), F.lit(True)).count() == 0
