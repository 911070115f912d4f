"""Counts of item pairs that occur together in baskets, combined inside each task.

Emitting one row per pair of items of every basket would multiply the data by
the basket sizes before the shuffle.  Here baskets are hash-partitioned on
their key and sorted, and each task enumerates the pairs of the baskets it
holds with vectorised numpy, adds them up per pair and emits one row per
distinct pair it saw.  The shuffle that follows carries at most
(distinct pairs x tasks) rows, and a basket never holds more items than the
catalogue, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOW = np.int64(0xFFFFFFFF)


def _pair_keys(items: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys (a << 32 | b) of every pair a < b inside each basket; ``items`` sorted within baskets."""
    n = len(items)
    sizes = np.diff(np.append(starts, n))
    basket = np.repeat(np.arange(len(starts)), sizes)
    later = sizes[basket] - (np.arange(n) - starts[basket]) - 1
    total = int(later.sum())
    if total == 0:
        return np.empty(0, dtype=np.int64)
    left = np.repeat(np.arange(n), later)
    first = np.repeat(np.cumsum(later) - later, later)
    right = left + (np.arange(total) - first) + 1
    return (items[left] << 32) | (items[right] & _LOW)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    if len(keys) == 0:
        return keys, counts
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[heads], np.add.reduceat(counts, heads)


def _count_task(batches: Iterator[pd.DataFrame], basket_cols: Sequence[str], item: str) -> Iterator[pd.DataFrame]:
    keys = np.empty(0, dtype=np.int64)
    counts = np.empty(0, dtype=np.int64)
    pending: list[np.ndarray] = []
    pending_size = 0
    carry: pd.DataFrame | None = None

    def flush() -> None:
        nonlocal keys, counts, pending, pending_size
        if pending:
            fresh = np.concatenate(pending)
            keys, counts = _merge(np.concatenate([keys, fresh]), np.concatenate([counts, np.ones(len(fresh), np.int64)]))
            pending, pending_size = [], 0

    def add(frame: pd.DataFrame) -> None:
        nonlocal pending_size
        if frame.empty:
            return
        ids = frame[list(basket_cols)]
        changed = (ids != ids.shift()).any(axis=1).to_numpy()
        changed[0] = True
        pairs = _pair_keys(frame[item].to_numpy(dtype=np.int64), np.flatnonzero(changed))
        pending.append(pairs)
        pending_size += len(pairs)
        # Combine the pairs seen so far once they outgrow a few million.
        if pending_size > 4_000_000:
            flush()

    for frame in batches:
        if carry is not None:
            frame = pd.concat([carry, frame], ignore_index=True)
        if frame.empty:
            continue
        # The last basket may continue in the next batch: hold it back.
        last = frame[list(basket_cols)].iloc[-1]
        tail = (frame[list(basket_cols)] == last).all(axis=1).to_numpy()
        carry = frame[tail].reset_index(drop=True)
        add(frame[~tail].reset_index(drop=True))
    if carry is not None:
        add(carry)
    flush()
    yield pd.DataFrame(
        {
            "item_a": (keys >> 32).astype(np.int32),
            "item_b": (keys & _LOW).astype(np.int32),
            "baskets": counts,
        }
    )


def pair_counts(baskets: DataFrame, basket_cols: Sequence[str], item: str) -> DataFrame:
    """Per unordered pair of distinct items (item_a < item_b): the number of baskets holding both.

    ``baskets`` has one row per (basket, item) – distinct items per basket –
    with integer item values; a basket is identified by ``basket_cols``.
    """
    cols = list(basket_cols)
    ordered = baskets.select(*cols, F.col(item).cast("int").alias(item)).repartition(*cols).sortWithinPartitions(
        *cols, item
    )
    partial = ordered.mapInPandas(
        lambda it: _count_task(it, cols, item), schema="item_a int, item_b int, baskets long"
    )
    return partial.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))
