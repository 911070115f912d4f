"""Packing in order: every token once, in order, within full sequences; cuts as good as by trying all."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.token_ids import tokenizer_path
from marketlens.llm.windows import choose_cuts, pack_in_order

# Texts made up for the test.
TEXTS = [
    "One sentence. Another one! And a third?",
    "",
    None,
    "word " * 3000,
    " " * 400_000 + "x",
    "Ends <|endoftext|> here.",
    "Línea única\nzweite Zeile\r\n\t日本語。",
    "a" * 5000,
    "One sentence. Another one! And a third?",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def check(rows, expected, size):
    """Pieces rebuild each document's ids and lie in their sequences without gaps."""
    for key, ids in expected.items():
        pieces = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert [x for r in pieces for x in r.ids] == ids
        assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) > 0 for r in pieces)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    lengths = []
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        lengths.append(sum(r.length for r in pieces))
    assert max(lengths) <= size
    return lengths


@pytest.mark.parametrize("size", [16, 1024])
def test_every_token_is_packed_once(spark, tokenizer, size):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").withColumnRenamed("text", "body")
    docs = docs.selectExpr("doc_id", "body as text", "1 as start", "2 as ids", "3 as key").coalesce(1)
    rows = pack_in_order(docs, size, with_ids=True).collect()
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}
    lengths = check(rows, expected, size)
    total = sum(map(len, expected.values()))
    assert sum(lengths) == total and len(lengths) * size < total * 1.1 + size
    # Documents follow each other as the table holds them.
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset))] == sorted(r.doc_id for r in rows)


def test_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (9007199254740993, "a b"), (None, None)], "doc_id long, text string")
    found = sorted(pack_in_order(docs).collect(), key=str)
    assert sorted(str(r.doc_id) for r in found) == ["9007199254740993", "None", "None"]
    assert pack_in_order(docs.where("false")).count() == 0


def test_cuts_are_the_cheapest(spark):
    places, size = np.array([0, 2, 3, 5, 6, 9, 10, 13]), 5
    rng = np.random.default_rng(1)
    for _ in range(50):
        cost = rng.integers(0, 6, len(places))

        def total(cuts):
            return sum(size - b + a for a, b in zip(cuts, cuts[1:])) + sum(int(cost[places == c][0]) for c in cuts[1:])

        ways = []
        for taken in product([False, True], repeat=len(places) - 2):
            cuts = [0, *places[1:-1][list(taken)].tolist(), int(places[-1])]
            if all(b - a <= size for a, b in zip(cuts, cuts[1:])):
                ways.append(total(cuts))
        assert total(choose_cuts(places, cost, size).tolist()) == min(ways)
