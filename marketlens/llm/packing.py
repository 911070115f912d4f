"""Packing of texts into sequences of fixed size, by best fit under conflicts.

Longest first, each piece of text goes into the open bin that it fills best.  Bins are ordered
by the room they have left and carry two bitmaps, of their sources and of their clusters of
duplicates; the search goes on from the tightest bin to the next until one has neither in
common with the piece.  Only then is a new bin opened.

Texts are dealt at random into groups of bounded size that are packed on their own, so the
work grows with the number of texts and no task holds more than one group.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters in a sequence; texts and characters packed together, at most about.
CAPACITY = 8192
GROUP_ROWS = 10_000
GROUP_CHARS = 32_000_000


def best_fit(sizes: np.ndarray, source: np.ndarray, cluster: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place within the bin's order of each piece; no two of a bin share a source or cluster.

    Sources and clusters are small numbers, negative for none.  Pieces come longest first.
    """
    free: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    filled: list[int] = []
    bins, slots = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        own_source = 1 << int(source[i]) if source[i] >= 0 else 0
        own_cluster = 1 << int(cluster[i]) if cluster[i] >= 0 else 0
        for at in range(bisect_left(free, (size, -1)), len(free)):
            room, b = free[at]
            if not (sources[b] & own_source or clusters[b] & own_cluster):
                del free[at]
                break
        else:
            room, b = capacity, len(filled)
            sources.append(0)
            clusters.append(0)
            filled.append(0)
        sources[b] |= own_source
        clusters[b] |= own_cluster
        bins[i], slots[i] = b, filled[b]
        filled[b] += 1
        if room > size or size == 0:
            insort(free, (room - size, b))
    return bins, slots


def _source_slots(source: pd.Series, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A number for each piece's source; frequent sources get several.

    A source may fill about twice its share of a bin, so a source with a third of all texts is
    spread over the bins without leaving them half empty.
    """
    codes, _ = pd.factorize(source)
    known = codes >= 0
    counts = np.bincount(codes[known]) if known.any() else np.zeros(1, np.int64)
    for_bin = len(sizes) * capacity / max(sizes.sum(), 1)
    slots = np.ceil(2 * counts / max(len(sizes), 1) * for_bin).clip(1, 64).astype(np.int64)
    first = np.r_[0, np.cumsum(slots)[:-1]]
    turn = pd.Series(codes).groupby(codes).cumcount().to_numpy()
    return np.where(known, first[codes] + turn % slots[codes], -1)


def pack(
    docs: DataFrame,
    capacity: int = CAPACITY,
    with_text: bool = False,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    cluster: Column | None = None,
) -> DataFrame:
    """Pack all texts into bins of at most ``capacity`` characters.

    Returns a row for each piece: ``bin_id``, ``slot`` (place in the bin, from 0), ``key``,
    ``piece`` (from 0), ``start`` (first character) and ``n_chars``, and with ``with_text`` the
    piece's ``text``.  Texts over the capacity are cut into full pieces and a rest.  Null and empty
    texts are one piece without characters.

    Duplicates, by ``cluster`` or else equal lower-cased texts, never share a bin, nor do pieces of
    one source beyond twice its share.  Null sources and clusters conflict with nothing.
    """
    value = F.coalesce(docs[text], F.lit(""))
    same = cluster if cluster is not None else F.when(value != "", F.xxhash64(F.lower(value)))
    chars = F.length(value)
    # the key as text, because pandas would round large ones next to a null one
    columns = [docs[key].cast("string").alias("key"), chars.alias("chars"), docs[source].cast("string").alias("source"), same.alias("cluster")]
    rows = docs.select(*columns, *([value.alias("text")] if with_text else []))
    total, length = docs.agg(F.count("*"), F.coalesce(F.sum(chars), F.lit(0))).first()
    groups = max(1, -(-total // GROUP_ROWS), -(-length // GROUP_CHARS))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key", "cluster", "chars"), F.lit(groups)))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["key", "cluster"], ignore_index=True)
        count = np.maximum(1, -(-part["chars"].to_numpy() // capacity))
        row = np.repeat(np.arange(len(part)), count)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        sizes = np.minimum(part["chars"].to_numpy()[row] - piece * capacity, capacity)
        order = np.lexsort((row, -sizes))
        row, piece, sizes = row[order], piece[order], sizes[order]
        clusters = pd.factorize(part["cluster"])[0][row]
        bins, slots = best_fit(sizes, _source_slots(part["source"].iloc[row], sizes, capacity), clusters, capacity)
        out = pd.DataFrame({"bin_id": part["part"].iat[0] << 32 | bins, "slot": slots, "key": part["key"].to_numpy()[row]})
        out["piece"], out["start"], out["n_chars"] = piece, piece * capacity, sizes
        if with_text:
            texts = part["text"].to_numpy()
            out["text"] = [texts[r][s : s + capacity] for r, s in zip(row, piece * capacity)]
        return out.sort_values(["bin_id", "slot"])

    schema = "bin_id long, slot int, key string, piece int, start long, n_chars long" + (", text string" if with_text else "")
    packed = dealt.groupBy("part").applyInPandas(run, schema)
    return packed.withColumn("key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key)
