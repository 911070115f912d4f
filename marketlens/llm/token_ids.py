"""Token ids of texts as numpy arrays, for operators that work on tokens.

A compiled byte-pair encoder does the bulk.  Texts of any length are handed to it in parts,
cut at single spaces between two words, where neither kind of tokenizer ever joins anything.
What it cannot take, such as a run of a million spaces, goes to the encoder of ``bpe``, which
is linear in the length of a text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import sentencepiece
import tiktoken

from marketlens.llm.bpe import PIECES, PrefixEncoder, byte_symbols

# Characters handed to an encoder at a time, about.
PART = 1 << 18
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, path: str | None = None) -> str:
    """``path``, or else the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of ``size`` characters or a little more; all but the first start with a space."""
    start = 0
    while len(text) - start > size and (cut := BETWEEN_WORDS.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class ByteTokens:
    """Ids by a byte-level BPE file of the ``tokenizers`` library whose ids follow its merges."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        symbols = byte_symbols()
        self.file_text = file_text
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bytes_of = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        self.encoder = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)
        self.linear: PrefixEncoder | None = None

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of ``text``; strings of special tokens in it count as these or, without ``special``, as text."""
        found = [self._part(part, special) for part in parts(text)]
        return found[0] if len(found) == 1 else np.concatenate(found)

    def _part(self, text: str, special: bool) -> np.ndarray:
        allowed = set(self.special) if special else set()
        try:
            return self.encoder.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:  # more white space in a row than the compiled pattern can take
            self.linear = self.linear or PrefixEncoder(self.file_text)
            blocks = [np.array(b.split(","), np.uint32) for b in self.linear.encode(text, special)]
            return np.concatenate(blocks)


class PieceTokens:
    """Ids by a ``sentencepiece`` model that puts a space before each text and falls back to bytes."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.bytes_of = {
            i: bytes([int(name[3:5], 16)]) if self.encoder.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        }

    def ids(self, text: str) -> np.ndarray:
        """Ids of a space and ``text``; that space belongs to the first token."""
        found = [self.encoder.encode(p if i == 0 else p[1:], num_threads=1) for i, p in enumerate(parts(text))]
        return np.concatenate([np.array(ids, np.uint32) for ids in found])
