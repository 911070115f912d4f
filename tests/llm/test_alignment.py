"""Token alignment against a version that compares all pairs of tokens."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm import alignment, token_ids
from marketlens.llm.bpe import byte_symbols
from marketlens.llm.token_ids import tokenizer_path

# Texts made up for the test.
TEXTS = [
    "The quick brown foxes, again and again.",
    "The quick brown foxes, again and again.",
    None,
    "",
    " ",
    "a",
    "  two  spaces\tand\n\nlines ",
    "Grüße aus Köln — 日本語 🙂 и по-русски",
    "it has ▁ inside",
    "<|endoftext|> <s> </s> <0x41>",
    "1234567 3.14159 don't we'll",
    "The quick brown foxes jump over supercalifragilistic words " * 20,
    "x" * 300,
]


def expected(texts):
    """Result rows by the plain definition."""
    byte_bpe = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    symbols = byte_symbols()

    def spelled(piece):
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(pieces.piece_to_id(piece)) else piece.replace("▁", " ").encode()

    aligned = []
    for text in texts:
        a = byte_bpe.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(symbols[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, spelled(pieces.id_to_piece(i))) for i in pieces.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in x) != whole for x in (a, b)):
            aligned.append(None)
            continue
        spans = []
        for tokens in (a, b):
            end, found = 0, []
            for i, t in tokens:
                found.append((i, end, end := end + len(t)))
            spans.append(found)
        links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in spans[0]} & {y[2] for y in spans[1]})
        groups = [["|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in spans)][0] for lo, hi in zip([0, *cuts], cuts)]
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(link for x in aligned if x for link in x[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i, x in enumerate(aligned):
        if x is None:
            yield i, 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, groups, links = x
            n_best = sum(counts[p] == best[p[1]] for p in links)
            total = sum(counts[p] for p in links)
            yield i, n_a, n_b, len(groups), len(links), n_best, total, sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 50])
def test_alignment_equals_the_plain_definition(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as copies", "'x' as digest", "2 as chunk", "3 as key")
    found = alignment.align(docs)
    assert {tuple(r) for r in found.collect()} == {*expected(TEXTS)}


def test_null_keys_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (9007199254740993, "a b"), (7, None), (7, None)], "doc_id long, text string")
    found = alignment.align(docs).collect()
    assert sorted((str(r.doc_id), r.n_a, r.count_sum) for r in found) == [("7", 0, 0), ("7", 0, 0), ("9007199254740993", 2, 4), ("None", 2, 4)]
    assert alignment.align(docs.where("false")).count() == 0
    assert alignment.align(docs.where("text is null")).count() == 2


def test_long_texts_in_parts_give_the_same(monkeypatch):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_path("piece_bpe_32k.model"), "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    texts = [t for t in TEXTS if t]
    whole = [aligner.text(t) for t in texts]
    monkeypatch.setattr(token_ids.parts, "__defaults__", (5,))
    for one, other in zip(whole, map(aligner.text, texts)):
        assert (one is None) == (other is None)
        assert one is None or (one[:3] == other[:3] and one[3].tolist() == other[3].tolist() and one[4] == other[4])


def test_parts_cut_only_between_words():
    text = "ab cd  ef g\n h " * 50
    found = [*token_ids.parts(text, 7)]
    assert "".join(found) == text and len(found) > 20
    assert all(p[0] == " " and not p[1].isspace() for p in found[1:]) and all(not p[-1].isspace() for p in found[:-1])
    assert [*token_ids.parts("", 7)] == [""] and [*token_ids.parts("x" * 99, 7)] == ["x" * 99]
