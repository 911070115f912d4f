"""Packing of tokens into sequences of fixed size that keeps the order of the documents.

The tokens of consecutive documents form one stream.  It is cut into windows, and the cuts are
chosen all at once: a cut costs nothing at the end of a document, a little at the end of a
sentence and more inside a sentence, and every window costs the padding that it needs.  The
cheapest way to reach each possible cut follows from the cheapest among those at most one
window before it, which a monotone queue keeps at its front.

Each task packs the documents that it reads, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.token_ids import ByteTokens, tokenizer_path

# Tokens in a sequence; the token that ends each document.
SIZE = 1024
END = 0
# Cost of a cut in tokens of padding: at a sentence's end, and inside a sentence.
SENTENCE_COST = 2
INSIDE_COST = 8
# Inside a sentence, cuts may lie so many tokens apart.
STEP = 16
# Tokens for which cuts are chosen at a time.
STREAM = 1 << 20
SENTENCE_ENDS = tuple(c.encode() for c in (".", "!", "?", "\n", "。", "！", "？"))


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, closing: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream ``ids`` may be cut, ascending from 0 to its end, and what each costs.

    ``closing`` tells for each id whether its token ends a sentence.  Neighbours lie at most
    ``STEP`` or ``size`` tokens apart.
    """
    cost = np.full(len(ids) + 1, -1, np.int8)
    step = min(STEP, size)
    cost[::step] = INSIDE_COST
    cost[1:][closing[ids]] = SENTENCE_COST
    cost[doc_ends] = 0
    cost[[0, -1]] = 0
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def choose_cuts(places: np.ndarray, cost: np.ndarray, size: int) -> np.ndarray:
    """The cuts, first and last place included, that need the least padding and cost together.

    ``least[i]`` is the smallest sum of costs and window sizes of all ways to place i; less the
    place itself it is padding and costs.  The queue holds the places within a window before the
    current one that no later place undercuts, so the cheapest stands in front.
    """
    at, extra = places.tolist(), cost.tolist()
    before = [0] * len(at)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])
    for i in range(1, len(at)):
        oldest = at[i] - size
        while queue[0][1] < oldest:
            queue.popleft()
        least, _, before[i] = queue[0]
        least += size + extra[i]
        while queue and queue[-1][0] >= least:
            queue.pop()
        queue.append((least, at[i], i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = before[i]
    return np.array([0, *reversed(cuts)])


class _Stream:
    """Documents whose tokens wait to be packed: key, tokens left, tokens packed before, all tokens."""

    def __init__(self, closing: np.ndarray, size: int):
        self.closing, self.size = closing, size
        self.docs: list[tuple[object, np.ndarray, int, int]] = []
        self.waiting = 0
        self.sequence = TaskContext.get().partitionId() << 33

    def add(self, key: object, ids: np.ndarray) -> None:
        self.docs.append((key, ids, 0, len(ids)))
        self.waiting += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of all windows; unless it is the ``last`` time, the final window waits for more tokens."""
        ids = np.concatenate([d[1] for d in self.docs]).astype("<u4", copy=False)
        ends = np.cumsum([len(d[1]) for d in self.docs])
        cuts = choose_cuts(*possible_cuts(ids, ends, self.closing, self.size), self.size)
        if not last:
            cuts = cuts[:-1]
        until = cuts[-1]
        begins = np.r_[0, ends[:-1]]
        starts = np.union1d(cuts[:-1], begins[begins < until])
        stops = np.r_[starts[1:], until]
        doc = np.searchsorted(ends, starts, "right")
        window = np.searchsorted(cuts, starts, "right") - 1
        for a, b, d, w in zip(starts.tolist(), stops.tolist(), doc.tolist(), window.tolist()):
            key, _, packed, total = self.docs[d]
            yield key, packed + a - int(begins[d]), b - a, ids[a:b], total, self.sequence + w, a - int(cuts[w])
        self.sequence += len(cuts) - 1
        first = int(np.searchsorted(ends, until, "right"))
        rest = self.docs[first:]
        if rest:
            key, left, packed, total = rest[0]
            gone = int(until - begins[first])
            rest[0] = key, left[gone:].copy(), packed + gone, total
        self.docs, self.waiting = rest, int(len(ids) - until)


def pack_in_order(
    docs: DataFrame,
    size: int = SIZE,
    tokenizer_file: str | None = None,
    with_ids: bool = False,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Pack the tokens of all documents, each followed by ``END``, into sequences of at most ``size``.

    Documents keep the order in which each partition of ``docs`` holds them.  Returns a row for
    each piece of a document: ``key``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens`` (all of the
    document, ``END`` included), ``sequence_id``, ``offset`` (place in the sequence), and with
    ``with_ids`` the piece's ``ids``.

    A null or empty text is the one token ``END``; repeated rows and rows without a key are packed
    like others; an empty table gives no rows.  Other columns are ignored, whatever their names.
    ``tokenizer_file`` is as in ``bpe.encode_documents``.
    """
    with open(tokenizer_path("byte_bpe_50k.json", tokenizer_file), encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = stream = key_type = None

        def packed(last: bool) -> pa.RecordBatch:
            keys, starts, lengths, ids, totals, sequences, offsets = zip(*stream.pack(last))
            numbers = [starts, lengths, [*map(zlib.crc32, ids)], totals, sequences, offsets]
            columns = [pa.array(keys, key_type), *(pa.array(n, pa.int64()) for n in numbers)]
            if with_ids:
                columns.append(pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

        for batch in batches:
            if tokens is None:
                tokens, key_type = ByteTokens(spec.value), batch.schema.field(0).type
                closing = np.zeros(max(tokens.bytes_of) + 1, bool)
                closing[[i for i, t in tokens.bytes_of.items() if t.endswith(SENTENCE_ENDS)]] = True
                stream = _Stream(closing, size)
            for value, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(value, np.append(tokens.ids(content.as_py()), np.uint32(END)))
                if stream.waiting >= STREAM:
                    yield packed(last=False)
        if stream and stream.docs:
            yield packed(last=True)

    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))
