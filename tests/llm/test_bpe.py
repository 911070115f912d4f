"""BPE encoding against the ``tokenizers`` library."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe
from marketlens.llm.token_ids import tokenizer_path

# Texts made up for the test.
TEXTS = [
    None,
    "",
    " ",
    "Plain words, and more; don't we'll THEY'RE",
    "tabs\tand\r\nlines \n\n  and   spaces  ",
    "Ünïcödé 日本語 🙂🙂 ́ ‍ \x00\x7f",
    "before<|endoftext|>after <|endoftext|>",
    "x" * 10_000,
    " " * 70_000 + "end",
    "0123456789" * 5_000,
    "word and another " * 30_000,
]


def test_ids_and_decoded_texts_equal_the_library(spark):
    rng = random.Random(7)
    letters = "aaeeiionnstr  \n'.,-019éß語🙂ABC"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(500)]
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = bpe.encode_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), with_ids=True)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[i].ids == ids and rows[i].n_tokens == len(ids), text
        assert rows[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == sha256(decoded.encode()).hexdigest()


def test_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (9007199254740993, "a")], "doc_id long, text string").selectExpr("*", "1 as key", "2 as ids")
    assert sorted(str(r.doc_id) for r in bpe.encode_documents(docs).collect()) == ["9007199254740993", "None"]
    assert bpe.encode_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("word", ["x" * 100_000, "y" * 33])
def test_long_pieces_are_not_remembered(word):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = bpe.PrefixEncoder(file.read())
    assert [*encoder.encode(word + " a")] and word not in encoder.seen and " a" in encoder.seen
