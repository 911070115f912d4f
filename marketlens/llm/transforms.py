"""Burrows-Wheeler transforms of sets of short strings, and their merge."""

from __future__ import annotations

import numpy as np

END = 0  # stands after each string; bytes of UTF-8 text, plus one, are never 0 and fit a byte


def shard_transform(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all strings, sorted by at least their first ``depth`` bytes, and the byte before each.

    Suffixes are places in the joined strings, each followed by an end; ends sort first, in the
    order of their strings, and equal suffixes by place.
    """
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    ends = np.flatnonzero(text == END)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    # two ranks and a place fit one number, so that plain numbers are sorted
    bits = (len(text) + 257).bit_length()
    if 3 * bits > 63:
        raise ValueError("a shard may hold at most two million bytes")
    place = np.arange(len(text))
    after, step = np.zeros(len(text), np.int64), 1
    places = np.sort(rank << bits | place) & ((1 << bits) - 1)
    while step < depth:
        after[:-step], after[-step:] = rank[step:], 0
        key = np.sort((rank << bits | after) << bits | place)
        places, pair = key & ((1 << bits) - 1), key >> bits
        rank[places] = np.cumsum(np.r_[False, pair[1:] != pair[:-1]])
        step *= 2
    before = text[places - 1]
    before[places == 0] = END
    return places, before


def merge_transforms(transforms: list[np.ndarray], depth: int) -> np.ndarray:
    """For each entry of each transform, in turn, the number of its interval.

    Entries of all shards lie in one interval when the first ``depth`` bytes of their suffixes are
    equal and no string ends within them.  The interleave of the shards starts as one after the
    other and is refined once for each byte: entries are read in the present order, each from its
    own shard, and dealt out by the byte before them, which orders them by one byte more.  Where
    bytes or earlier intervals differ, a new interval begins, so common prefixes come along and no
    suffix is sorted again.
    """
    symbols = np.concatenate(transforms)
    small = np.uint8 if len(transforms) <= 256 else np.uint16
    owner = np.repeat(np.arange(len(transforms), dtype=small), [len(t) for t in transforms])
    ends = np.repeat(np.arange(len(transforms), dtype=small), [np.count_nonzero(t == END) for t in transforms])
    interval = np.zeros(len(symbols), np.int32)
    read = np.empty(len(symbols), np.uint8)
    for _ in range(depth):
        read[np.argsort(owner, kind="stable")] = symbols
        order = np.argsort(read, kind="stable")[len(ends) :]
        byte, old = read[order], interval[order]
        new = np.ones(len(symbols), np.int32)
        new[len(ends) + 1 :] = (byte[1:] != byte[:-1]) | (old[1:] != old[:-1])
        interval = np.cumsum(new, dtype=np.int32)
        owner = np.concatenate([ends, owner[order]])
    return interval[np.argsort(owner, kind="stable")]
