"""Exact removal of passages that repeat across documents.

A byte goes when it lies in a string of 50 bytes that also starts in a document with a smaller
key; the first document keeps the passage.

Every 50-byte string has an anchor: the 24 bytes in it with the smallest hash.  Successive
strings with the same anchor form a context, about 13 of them.  Equal strings have equal anchors,
so contexts only need to be compared with those of the same anchor.  Most are equal as a whole or
stand alone.  The rest, where a passage begins or ends, are sorted into Burrows-Wheeler transforms,
shard by shard; merging these yields the intervals of equal strings (see ``transforms``).  An anchor
with very many of them is split into groups; what is first in its group is then compared by string.

All tables are dealt by anchor or by document into parts whose number grows with the text, and
rows carry packed arrays, so a task holds a few megabytes, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marketlens.llm.transforms import merge_transforms, shard_transform
from marketlens.session import materialize

LENGTH, GRAM = 50, 24
GRAMS = LENGTH - GRAM + 1

# Bytes of text for each part and handled at a time in a task, chunks of text whose contexts are
# dealt out together, open contexts handled at a time, and strings in a transform.
PART_BYTES = 8 << 20
CHUNK = 1 << 18
TOGETHER_CHUNKS = 16
OPEN_CHUNK = 10_000
SHARD = 8192

# Open contexts of one anchor that are compared in one task.
TOGETHER = 1 << 15

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    if not _powers:
        base = 0xD6E8FEB86659FD93
        for b in (base, pow(base, -1, 1 << 64)):
            _powers.append(np.cumprod(np.r_[np.uint64(1), np.full(max(2 * CHUNK, 2 * OPEN_CHUNK * LENGTH), b, np.uint64)]))
    return _powers


def contexts(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The contexts of pieces of text, which lie in one array from ``starts`` to ``ends``.

    Returns for each context the hash of its anchor, the hash of all its bytes, its first byte,
    its number of bytes and the place of the anchor.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(GRAM, np.uint8)])
    gram = np.zeros(size, np.uint64)
    for at in range(0, GRAM, 8):
        gram = (gram ^ np.ndarray((size,), "<u8", padded, at, (1,))) * _MIX
        gram ^= gram >> np.uint64(29)
    gram *= _MIX
    least, width = (gram & ~_LOW) | np.arange(size, dtype=np.uint64), 1
    while 2 * width <= GRAMS:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (GRAMS - width)], least[GRAMS - width :])
    anchor = (least & _LOW).astype(np.int64)

    # a string may start wherever 50 bytes are left in its piece
    change = np.zeros(size + 1, np.int8)
    change[starts] += 1
    np.add.at(change, np.maximum(ends - LENGTH + 1, starts), -1)
    fits = np.cumsum(change[: len(anchor)], dtype=np.int8) > 0
    turns = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
    new = np.zeros(len(anchor) + 1, bool)
    new[[0, *turns, len(anchor)]] = True
    new[starts[starts < len(new)]] = True
    first = np.flatnonzero(fits & new[:-1])
    last = np.flatnonzero(fits & (new[1:] | ~np.r_[fits[1:], False]))

    up, down = _power_tables()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(gram * up[:size])])
    whole = (sums[last + GRAMS] - sums[first]) * down[first]
    return gram[anchor[first]], whole, first, last - first + LENGTH, anchor[first]


def _pieces(docs: Iterator[tuple[int, bytes]]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Documents in groups of about ``CHUNK`` bytes: keys, offsets and bytes; long texts in overlapping pieces."""
    keys, offsets, parts, size = [], [], [], 0
    for key, data in docs:
        for at in range(0, len(data) - LENGTH + 1, CHUNK):
            part = data[at : at + CHUNK + LENGTH - 1]
            keys.append(key)
            offsets.append(at)
            parts.append(part)
            size += len(part)
            if size >= CHUNK:
                yield keys, offsets, parts
                keys, offsets, parts, size = [], [], [], 0
    if parts:
        yield keys, offsets, parts


def _rows(part: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row for each part, with the packed values of its entries."""
    order = np.argsort(part, kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    packed = {name: [x.tobytes() for x in np.split(values[order], starts[1:])] for name, values in columns.items()}
    return pd.DataFrame({"part": numbers, **packed} if len(part) else {"part": [], **{c: [] for c in columns}})


def _unpacked(rows: pd.DataFrame, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[c]), kind) for c, kind in kinds.items()]


def _joined(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans united where they touch or overlap within a document, in order."""
    order = np.lexsort((start, key))
    key, start, end = key[order], start[order], end[order]
    if not len(key):
        return key, start, end
    # ends so far, kept apart by document
    document = np.cumsum(np.r_[0, key[1:] != key[:-1]])
    apart = document * (end.max() + 1)
    reach = np.maximum.accumulate(end + apart) - apart
    new = np.r_[True, (key[1:] != key[:-1]) | (start[1:] > reach[:-1])]
    first = np.flatnonzero(new)
    return key[first], start[first], reach[np.r_[first[1:], len(key)] - 1]


def _compare(rows: pd.DataFrame, parts: int, together: int) -> pd.DataFrame:
    """Compare whole contexts of the same anchors.

    A context that an earlier document has is a span to remove.  Where several differ, the first
    documents of each stay open: parts of their contexts may be equal.  ``open`` is 0 for spans and
    1 for open contexts, or from 2 on the group if an anchor has more than ``together`` of them.
    """
    anchor, whole, key, at, size = _unpacked(rows, anchor=np.uint32, whole=np.dtype("V6"), key=np.int64, at=np.uint32, size=np.uint8)
    whole = np.pad(whole.view(np.uint8).reshape(-1, 6), ((0, 0), (0, 2))).view(np.uint64)[:, 0]
    at = at.astype(np.int64)
    order = np.lexsort((key, whole, anchor))
    anchor, whole, key, at, size = (x[order] for x in (anchor, whole, key, at, size))
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new = new_anchor | np.r_[True, whole[1:] != whole[:-1]]
    owner = key[new][np.cumsum(new) - 1]
    group = np.cumsum(new_anchor) - 1
    starts = np.flatnonzero(new_anchor)
    differ = (np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts))[group]
    later = key != owner
    spans = _joined(key[later], at[later], at[later] + size[later])
    kept = ~later & differ
    own = group[kept]
    count = np.bincount(own, minlength=1)
    rank = np.arange(len(own)) - (np.cumsum(count) - count)[own]
    groups = np.where(count[own] > together, 2 + rank // together, 1)
    key = np.concatenate([spans[0], key[kept]])
    return _rows(
        key % parts,
        {
            "key": key,
            "start": np.concatenate([spans[1], at[kept]]),
            "end": np.concatenate([spans[2], at[kept] + size[kept]]),
            "open": np.concatenate([np.zeros(len(spans[0]), np.int32), groups.astype(np.int32)]),
        },
    )


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document, with its spans and its open contexts.

    An open context is packed as its first byte and, in one number, its group and its size.
    """
    key, start, end, group = _unpacked(rows, key=np.int64, start=np.int64, end=np.int64, open=np.int32)
    is_open = group > 0
    found: dict[int, list[bytes]] = {}
    spans = _joined(key[~is_open], start[~is_open], end[~is_open])
    order = np.lexsort((start[is_open], key[is_open]))
    for column, (k, s, e) in enumerate((spans, [x[is_open][order] for x in (key, start, end - start | group.astype(np.int64) << 8)])):
        numbers, firsts = np.unique(k, return_index=True)
        for number, places in zip(numbers, np.split(np.stack([s, e], axis=1), firsts[1:])):
            found.setdefault(int(number), [b"", b""])[column] = places.tobytes()
    return pd.DataFrame([(k, *v) for k, v in found.items()], columns=["key", "spans", "open"])


def _repeated_in(strings: list[bytes], key: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of the 50-byte strings in these contexts that a document with a smaller key has.

    Also returns the context and the offset in it of each string that none has.
    """
    shards = [strings[i : i + SHARD] for i in range(0, len(strings), SHARD)]
    sorted_shards = [shard_transform(shard, LENGTH) for shard in shards]
    interval = merge_transforms([before for _, before in sorted_shards], LENGTH)
    number, offset = [], []
    for i, (shard, (places, _)) in enumerate(zip(shards, sorted_shards)):
        begins = np.cumsum([0, *[len(s) + 1 for s in shard]])
        own = np.searchsorted(begins, places, side="right") - 1
        number.append(own + i * SHARD)
        offset.append(places - begins[own])
    number, offset = np.concatenate(number), np.concatenate(offset)
    full = offset + LENGTH <= np.array([len(s) for s in strings])[number]
    number, offset, interval = number[full], offset[full], interval[full]
    first = np.full(interval.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, interval, key[number])
    later = key[number] > first[interval]
    start = at[number[later]] + offset[later]
    return _joined(key[number[later]], start, start + LENGTH), number[~later], offset[~later]


def _may_share(strings: list[bytes], anchor: list[int]) -> np.ndarray:
    """Whether each context has most of some 50-byte string around its anchor in common with another.

    A string that holds the anchor has from 0 to 26 bytes before it and the rest behind it.  For
    each three such places, what lies in all three strings must occur twice; others cannot repeat.
    """
    spare, near = LENGTH - GRAM, 3
    shared = np.zeros(len(strings), bool)
    for before in range(0, spare + 1, near):
        end = GRAM + spare - min(before + near - 1, spare)
        middle = [hash(s[a - before : a + end]) if a >= before and a + end <= len(s) else ~i for i, (s, a) in enumerate(zip(strings, anchor))]
        _, inverse, count = np.unique(middle, return_inverse=True, return_counts=True)
        shared |= count[inverse] > 1
    return shared


def _compare_open(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Find equal strings in open contexts by merging the transforms of their shards.

    Parts from ``parts`` on are groups of a split anchor.  Their first strings may have an earlier
    document in another group, so they are returned too, dealt by their hash.
    """
    text, size, key, at, anchor = _unpacked(rows, text=np.uint8, size=np.uint8, key=np.int64, at=np.int64, anchor=np.uint8)
    ends = np.cumsum(size, dtype=np.int64)
    strings = [text[e - n : e].tobytes() for e, n in zip(ends, size)]
    split = rows["part"].iloc[0] >= parts
    kept = np.arange(len(strings)) if split else np.flatnonzero(_may_share(strings, anchor.tolist()))
    if not len(kept):
        return pd.DataFrame({c: [] for c in ("part", "key", "start", "end", "open", "string")})
    spans, number, offset = _repeated_in([strings[i] for i in kept], key[kept], at[kept])
    out = _rows(spans[0] % parts, {"key": spans[0], "start": spans[1], "end": spans[2], "open": np.zeros(len(spans[0]), np.int32)}).assign(string=None)
    if not split:
        return out
    hashes = b"".join(hashlib.blake2b(strings[n][o : o + LENGTH], digest_size=16).digest() for n, o in zip(number.tolist(), offset.tolist()))
    part = parts + (np.frombuffer(hashes, np.uint64)[::2] % np.uint64(parts)).astype(np.int64)
    start = at[number] + offset
    first = _rows(part, {"key": key[number], "start": start, "string": np.frombuffer(hashes, "V16")}).assign(end=None, open=None)
    return pd.concat([x for x in (out, first) if len(x)])[["part", "key", "start", "end", "open", "string"]]


def _settle(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """One row for each document, with the spans found in open contexts or by comparing the first strings of groups."""
    if rows["part"].iloc[0] < parts:
        return _by_document(rows)
    key, start, string = _unpacked(rows, key=np.int64, start=np.int64, string=np.dtype("V16"))
    halves = string.view(np.uint64).reshape(-1, 2)
    order = np.lexsort((key, halves[:, 1], halves[:, 0]))
    key, start, halves = key[order], start[order], halves[order]
    new = np.r_[True, (halves[1:] != halves[:-1]).any(axis=1)]
    later = key != key[new][np.cumsum(new) - 1]
    key, start = key[later], start[later]
    return _by_document(_rows(key * 0, {"key": key, "start": start, "end": start + LENGTH, "open": np.zeros(len(key), np.int32)}))


PLACES = "part long, key binary, start binary, end binary, open binary"


@F.pandas_udf(BinaryType())
def _compressed(texts: pd.Series) -> pd.Series:
    """Texts in UTF-8, compressed for a shuffle; null is empty."""
    press = zstandard.ZstdCompressor(level=3)
    return pd.Series([press.compress((t or "").encode()) for t in texts], dtype=object)


def _bytes(compressed: pd.Series) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, compressed)


def _keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``key`` and compressed ``text`` of each row, for joins."""
    return docs.select(docs[key].alias("key"), _compressed(docs[text]).alias("text"))


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` (packed pairs of first byte and end) of documents with something to remove."""
    long_enough = docs.where(docs[key].isNotNull() & (F.octet_length(docs[text]) >= LENGTH))
    rows = long_enough.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, together = max(8, int(total) // PART_BYTES), TOGETHER

    def dealt(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        anchor, whole, key, at, size = map(np.concatenate, zip(*found))
        # The part tells most of an anchor's hash, and whole contexts are compared within one
        # anchor only, so fewer bits do; different anchors taken for one merely stay open.
        short = {"anchor": (anchor // np.uint64(parts)).astype(np.uint32), "whole": whole.view("V8").astype("V6")}
        return _rows((anchor % np.uint64(parts)).astype(np.int64), {**short, "key": key, "at": at, "size": size})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for keys, offsets, pieces in _pieces((k, t.encode()) for k, t in zip(batch["key"], batch["text"])):
                ends = np.cumsum([len(p) for p in pieces])
                starts = np.r_[0, ends[:-1]]
                anchor, whole, first, size, _ = contexts(np.frombuffer(b"".join(pieces), np.uint8), starts, ends)
                piece = np.searchsorted(starts, first, side="right") - 1
                at = first - starts[piece] + np.array(offsets)[piece]
                found.append((anchor, whole, np.array(keys, np.int64)[piece], at.astype(np.uint32), size.astype(np.uint8)))
                if len(found) == TOGETHER_CHUNKS:
                    yield dealt(found)
                    found = []
            if found:
                yield dealt(found)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            strings, keys, at, groups = [], [], [], []
            for k, data, places in zip(batch["key"], _bytes(batch["text"]), batch["open"]):
                pairs = np.frombuffer(places, np.int64).reshape(-1, 2)
                pairs = pairs[pairs[:, 0] + (pairs[:, 1] & 255) <= len(data)]
                strings += [data[s : s + (n & 255)] for s, n in pairs.tolist()]
                keys += [k] * len(pairs)
                at.append(pairs[:, 0])
                groups.append(pairs[:, 1] >> 8)
            if strings:
                keys, at, groups, size = np.array(keys), np.concatenate(at), np.concatenate(groups), np.array([len(s) for s in strings])
                for i in range(0, len(strings), OPEN_CHUNK):
                    part = slice(i, i + OPEN_CHUNK)
                    ends = np.cumsum(size[part])
                    starts = np.r_[0, ends[:-1]]
                    joined = b"".join(strings[part])
                    anchor, _, first, _, place = contexts(np.frombuffer(joined, np.uint8), starts, ends)
                    own = np.searchsorted(first, starts)
                    number = (anchor[own] % np.uint64(parts)).astype(np.int64) + (groups[part] - 1) * parts
                    out = _rows(number, {"size": size[part].astype(np.uint8), "key": keys[part], "at": at[part], "anchor": (place[own] - starts).astype(np.uint8)})
                    order = np.argsort(number, kind="stable")
                    cuts = np.unique(number[order], return_index=True)[1]
                    out["text"] = [b"".join([strings[i + j] for j in group]) for group in np.split(order, cuts[1:])]
                    yield out

    arrays = "part long, anchor binary, whole binary, key binary, at binary, size binary"
    compared = rows.mapInPandas(cut, arrays).groupBy("part").applyInPandas(lambda x: _compare(x, parts, together), PLACES)
    found = materialize(compared.groupBy("part").applyInPandas(_by_document, "key long, spans binary, open binary"))
    unsettled = _keyed(long_enough, text, key).join(found.where(F.octet_length("open") > 0).select("key", "open"), "key")
    opened = unsettled.select("key", "text", "open").mapInPandas(extract, "part long, size binary, key binary, at binary, anchor binary, text binary")
    more = opened.groupBy("part").applyInPandas(lambda x: _compare_open(x, parts), f"{PLACES}, string binary")
    more = materialize(more.groupBy("part").applyInPandas(lambda x: _settle(x, parts), "key long, spans binary, open binary"))
    both = found.select("key", "spans").unionByName(more.select("key", "spans")).where(F.octet_length("spans") > 0)
    return both.groupBy("key").agg(F.array_join(F.collect_list(F.hex("spans")), "").alias("spans")).select(F.col("key").alias(key), F.unhex("spans").alias("spans"))


def _remaining(data: bytes, spans: bytes | None) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of maximal runs removed."""
    pairs = np.frombuffer(spans or b"", np.int64).reshape(-1, 2)
    _, start, end = _joined(np.zeros(len(pairs), np.int64), pairs[:, 0], np.minimum(pairs[:, 1], len(data)))
    places = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(places[::2], places[1::2])), len(start)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without repeated passages; all rows and columns stay.

    A character of which only a part was repeated goes as well.  Null and short texts stay as they
    are, and so do texts without a key.  Keys should be unique: rows that share one lose what any of
    them repeats.
    """
    spans = repeated_spans(docs, text, key).select(F.col(key).alias("_key"), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def clean(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or p is None else _remaining(t.encode(), p)[0].decode(errors="ignore") for t, p in zip(texts, places)], dtype=object)

    joined = docs.join(spans, docs[key] == spans["_key"], "left")
    return joined.select(*[clean(docs[c], spans["_spans"]).alias(c) if c == text else docs[c] for c in docs.columns])


def digest_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """What removal leaves of each document.

    Returns ``key``, ``n_bytes`` (of the text in UTF-8, 0 for null), ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256`` (of the remaining bytes).
    """
    spans = repeated_spans(docs, text, key).select(F.col(key).alias("_key"), F.col("spans").alias("_spans"))
    rows = _keyed(docs, text, key).join(spans, F.col("key") == F.col("_key"), "left")
    # as text, because pandas would round large keys next to a null one
    rows = rows.select(F.col("key").cast("string").alias("key"), "text", "_spans")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [*_bytes(batch["text"])]
            left = [_remaining(d, s) for d, s in zip(data, batch["_spans"])]
            yield pd.DataFrame(
                {
                    key: batch["key"],
                    "n_bytes": [len(d) for d in data],
                    "n_removed": [len(d) - len(kept) for d, (kept, _) in zip(data, left)],
                    "n_spans": [n for _, n in left],
                    "kept_sha256": [hashlib.sha256(kept).hexdigest() for kept, _ in left],
                }
            )

    found = rows.mapInPandas(run, f"`{key}` string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return found.withColumn(key, F.col(f"`{key}`").cast(docs.schema[key].dataType))
