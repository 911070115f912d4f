"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece of text has exactly one BPE encoding, so it has one last token.
An automaton over the vocabulary lists the tokens that end at each position; the last
token there is the only one that is compatible with the last token of the prefix before
it.  The ids follow from the stored last tokens, read backwards.  The work is linear in
the length of a piece, so a text without any spaces costs no more than prose.

The tokenizer file is read once by the driver (its size does not depend on the data) and
broadcast; texts are encoded inside tasks, one Arrow batch at a time.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How byte-level tokenizers split a text before any merge.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Encoded pieces remembered by each Python worker, their longest, and pieces handled at a time.
REMEMBERED = 400_000
SHORT = 32
BLOCK = 1 << 16


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PrefixEncoder:
    """Encodes and decodes with the vocabulary and merges of a ``tokenizers`` JSON file.

    Tokens are held as Latin-1 strings, one character for each byte.
    """

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        symbols = byte_symbols()

        def as_bytes(token: str) -> str:
            return "".join(chr(symbols[c]) for c in token)

        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.rank[left, right] = rank
            self.halves.setdefault(left + right, (left, right))
        self.bytes_of = {str(i): t.encode("latin-1") for t, i in self.ids.items()}
        self.special = {t["content"]: str(t["id"]) for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.split_special = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self.pieces = regex.compile(PIECES)
        self.spines: dict[tuple[str, int], list[tuple[str, float, float]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.seen: dict[str, str] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if self.stands_alone(token):
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()

    def spine(self, token: str, side: int) -> list[tuple[str, float, float]]:
        """The parts that lie at one edge of ``token`` while its bytes are merged.

        Each comes with the ranks of the merges that make it and that absorb it.
        """
        if (token, side) not in self.spines:
            parts, part, absorbed = [], token, math.inf
            while part in self.halves:
                made = self.rank[self.halves[part]]
                parts.append((part, made, absorbed))
                part, absorbed = self.halves[part][side], made
            self.spines[token, side] = [*parts, (part, -1, absorbed)]
        return self.spines[token, side]

    def bridge(self, left: str, right: str) -> float:
        """Rank of the first merge across the border of two tokens side by side, or infinity.

        Two edge parts merge if both exist at the same time and their merge comes before
        those that absorb them; of equal merges the one further left comes first.
        """
        first = math.inf
        for a, a_made, a_gone in self.spine(left, 1):
            for b, b_made, b_gone in self.spine(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and a_made < b_gone and b_made < a_gone and rank < a_gone and rank <= b_gone:
                    first = min(first, rank)
        return first

    def stands_alone(self, token: str) -> bool:
        """Whether the bytes of ``token`` are encoded as that one token."""
        if len(token) == 1:
            return True
        return token in self.halves and self.bridge(*self.halves[token]) == self.rank[self.halves[token]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when they follow each other."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 2 * REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = self.bridge(left, right) == math.inf
        return known

    def encode_piece(self, piece: str) -> str:
        """Comma-joined ids of one piece."""
        data = piece.encode().decode("latin-1")
        last: list[str | None] = [None] * (len(data) + 1)
        for end, token in self.automaton.iter(data):
            if last[end + 1] is None:
                start = end + 1 - len(token)
                if start == 0 or (last[start] is not None and self.compatible(last[start], token)):
                    last[end + 1] = token
        ids, end = [], len(data)
        while end:
            ids.append(str(self.ids[last[end]]))
            end -= len(last[end])
        return ",".join(reversed(ids))

    def encode(self, text: str, special: bool = True) -> Iterator[str]:
        """Comma-joined ids of consecutive blocks of ``text``; none for an empty text.

        Without ``special``, strings of special tokens in the text are ordinary text.
        """
        parts = self.split_special.split(text) if special and self.split_special else [text]
        seen = self.seen
        for part in parts:
            if special and part in self.special:
                yield self.special[part]
                continue
            found = (m.group() for m in self.pieces.finditer(part)) if len(part) > 16 * BLOCK else None
            block = list(islice(found, BLOCK)) if found else self.pieces.findall(part)
            while block:
                for piece in [p for p in {*block} if len(p) <= SHORT and p not in seen]:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                        break
                    seen[piece] = self.encode_piece(piece)
                yield ",".join([seen[p] if p in seen else self.encode_piece(p) for p in block])
                block = list(islice(found, BLOCK)) if found else []

    def decode(self, ids: str) -> bytes:
        """The bytes that comma-joined ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split(",")))


_encoders: dict[str, PrefixEncoder] = {}


def _encoder(file_text: str) -> PrefixEncoder:
    """One encoder for each Python worker and tokenizer file."""
    key = hashlib.sha256(file_text.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PrefixEncoder(file_text)
    return _encoders[key]


def encode_documents(
    docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = False, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8), and with ``with_ids`` the ids
    themselves as ``ids``.  A null text counts as empty: no tokens, hashes of the empty
    string.  Strings of special tokens in a text become those tokens.  Other columns of
    ``docs`` are ignored; repeated rows are encoded each.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library; without it
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names is used.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _encoder(spec.value)
            counts, of_ids, of_text, all_ids = [], [], [], []
            for value in batch.column(1):
                ids_hash, text_hash, n, kept = hashlib.sha256(), hashlib.sha256(), 0, []
                for i, block in enumerate(encoder.encode(value.as_py() or "")):
                    ids_hash.update((("," if i else "") + block).encode())
                    text_hash.update(encoder.decode(block))
                    n += block.count(",") + 1
                    if with_ids:
                        kept.append(block)
                counts.append(n)
                of_ids.append(ids_hash.hexdigest())
                of_text.append(text_hash.hexdigest())
                if with_ids:
                    all_ids.append([int(x) for block in kept for x in block.split(",")])
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)]
            names = [key, "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))
