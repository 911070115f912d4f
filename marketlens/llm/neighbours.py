"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal size that
separate few neighbours.  A small classifier learns in which parts the neighbours of a
vector lie.  It puts every vector into its likeliest part and sends each query to its several
likeliest ones, where all vectors are compared exactly.  How many these are follows from
vectors of the sample that the classifier has not seen: few where vectors form clusters,
most parts where they are spread evenly.

Parts are searched in blocks of bounded size, so a vector that a third of all rows repeat
spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

# Vectors that the partition is learned from, at most about; vectors and queries in a block.
SAMPLE = 12_000
BLOCK = 20_000
QUERY_BLOCK = 20_000
# Parts at most, and the share of neighbours that a query's parts must hold in the sample.
MOST_PARTS = 256
RECALL = 0.97


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component first, so that squares stay finite."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row."""
    out = np.empty((len(x), k), np.int64)
    for at in range(0, len(x), 1024):
        near = x[at : at + 1024] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at : at + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def _balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the neighbour graph into parts of nearly equal size.

    Halving along the direction of largest spread gives equal parts to begin with; then rows
    move to the part of most of their neighbours while there is room.
    """
    part = np.zeros(len(x), np.int64)
    stack = [(np.arange(len(x)), 0, parts)]
    while stack:
        rows, first, n = stack.pop()
        if n == 1:
            part[rows] = first
            continue
        centred = x[rows] - x[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ axis, kind="stable")]
        cut = len(rows) * (n // 2) // n
        stack += [(order[:cut], first, n // 2), (order[cut:], first + n // 2, n - n // 2)]
    room = int(np.ceil(1.1 * len(x) / parts)) - np.bincount(part, minlength=parts)
    for _ in range(8):
        moved = 0
        for i in rng.permutation(len(x)):
            votes = np.bincount(part[near[i]], minlength=parts)
            best = int(np.argmax(np.where(room > 0, votes, -1)))
            if votes[best] > votes[part[i]]:
                room[part[i]] += 1
                room[best] -= 1
                part[i] = best
                moved += 1
        if moved < len(x) // 200:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A classifier from unit vectors to parts, with one hidden layer.

    ``visits`` is the number of likeliest parts that hold the wanted share of neighbours.
    """

    hidden: np.ndarray
    out: np.ndarray
    visits: int = 1

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Unnormalised log probabilities of all parts for each row."""
        x = np.column_stack([x, np.ones(len(x))])
        return np.column_stack([np.maximum(x @ self.hidden, 0), x]) @ self.out


def learn_router(x: np.ndarray, parts: int, recall: float = RECALL, k: int = 10, width: int = 128, steps: int = 600, seed: int = 1) -> Router:
    """Partition the neighbour graph of the rows and learn where a row's neighbours lie."""
    rng = np.random.default_rng(seed)
    size = x.shape[1] + 1
    if parts == 1:
        return Router(np.zeros((size, 1)), np.zeros((size + 1, 1)))
    near = _neighbour_graph(x, min(k, len(x) - 1))
    part = _balanced_parts(x, near, parts, rng)
    goal = np.zeros((len(x), parts))
    np.add.at(goal, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 0.5 / near.shape[1])
    goal[np.arange(len(x)), part] += 0.5
    wide = np.column_stack([x, np.ones(len(x))])
    unseen = np.arange(len(x)) % 10 == 0
    seen = np.flatnonzero(~unseen)
    weights = [rng.normal(0, 1.5, (size, width)), np.zeros((width + size, parts))]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.choice(seen, min(1024, len(seen)))
        hidden = np.maximum(wide[rows] @ weights[0], 0)
        inner = np.column_stack([hidden, wide[rows]])
        odds = inner @ weights[1]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - goal[rows]) / len(rows)
        back = (error @ weights[1][:width].T) * (hidden > 0)
        for w, m, s, g in zip(weights, means, squares, (wide[rows].T @ back, inner.T @ error)):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    order = np.argsort(-Router(*weights).odds(x[unseen]), axis=1, kind="stable")
    places = np.argsort(order, axis=1)[np.arange(len(order))[:, None], part[near[unseen]]]
    return Router(*weights, visits=int(np.quantile(places, recall, method="higher")) + 1)


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _best(ids: np.ndarray, x: np.ndarray, query: int, q: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest other rows and their cosines, ties to the smaller id.

    The rough cosines come from a matrix product, whose last digits depend on the place of a
    row; all rows that they leave open are compared again one by one.
    """
    rough = np.where(ids == query, -np.inf, rough)
    least = np.partition(rough, len(rough) - k)[len(rough) - k] if len(rough) > k else -np.inf
    left = np.flatnonzero((rough >= least - 1e-9) & (ids != query))
    exact = (x[left] * q).sum(axis=1) / (np.sqrt((x[left] * x[left]).sum(axis=1)) * np.sqrt((q * q).sum()))
    order = np.lexsort((ids[left], -exact))[:k]
    return ids[left[order]], exact[order]


def nearest(
    vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", recall: float = RECALL
) -> DataFrame:
    """The ``k`` nearest rows to each row where ``queries`` holds, by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine in double
    precision).  A row is no neighbour of itself; of equal cosines the smaller key comes first.
    Rows take part if their key is not null and their vector has finite components, not all
    zero, and the length that most vectors have.  All are indexed; the neighbours found are the
    nearest in the parts that the query visits, about ``recall`` of the true ones.
    A query gets fewer than ``k`` rows only if there are fewer others.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(vectors[vector]) & vectors[key].isNotNull()).select(
        vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    lengths = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size, total = (lengths["size"], lengths["n"]) if lengths else (1, 0)
    rows = rows.where(F.size("v") == size)
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000)) < int(min(1.0, SAMPLE / max(total, 1)) * 1_000_000)
    sample = rows.where(draw).select("id", "v").toPandas().sort_values("id") if total else pd.DataFrame({"v": []})
    x = _unit(np.array([*map(np.asarray, sample["v"])], float)) if len(sample) else np.ones((1, size))
    parts = int(min(MOST_PARTS, np.sqrt(total) / 2, len(x) / 40))
    learned = learn_router(x, max(parts, 1), recall)
    router = spark.sparkContext.broadcast(learned)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["part"] = router.value.odds(_unit(np.stack(batch["v"]))).argmax(axis=1)
                yield batch

    indexed = materialize(rows.mapInPandas(place, "id long, v array<double>, asks boolean, part int"))
    counts = {r["part"]: (r["n"], r["asks"]) for r in indexed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("asks").alias("asks")).collect()}
    sizes = np.array([counts.get(p, (0, 0))[0] for p in range(max(parts, 1))])
    # a part is searched in blocks of rows against blocks of queries
    blocks = np.maximum(1, -(-sizes // BLOCK))
    asking = max(1, -(-sum(a for _, a in counts.values()) // QUERY_BLOCK))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            order = np.argsort(-router.value.odds(_unit(np.stack(batch["v"]))), axis=1, kind="stable")
            # more parts where the likeliest hold too few rows
            needed = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
            chosen = [o[: max(learned.visits, n)] for o, n in zip(order, needed)]
            pairs = [(i, p, b) for i, c in enumerate(chosen) for p in c for b in range(blocks[p])]
            at, part, block = map(np.array, zip(*pairs))
            yield pd.DataFrame({"id": batch["id"].to_numpy()[at], "v": [batch["v"].iat[i] for i in at], "part": part, "block": block})

    def dealt(to: np.ndarray | int) -> Column:
        n = F.get(F.array(*[F.lit(int(b)) for b in to]), F.col("part")) if isinstance(to, np.ndarray) else F.lit(int(to))
        return F.pmod(F.xxhash64("id"), n).cast("int")

    base = indexed.select("id", "v", "part", dealt(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(int(asking) - 1))).alias("asking"))
    asked = indexed.where("asks").select("id", "v").mapInPandas(visit, "id long, v array<double>, part int, block int").withColumn("asking", dealt(asking))

    def search(own: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(own) and len(query):
            ids, x = own["id"].to_numpy(), np.stack(own["v"])
            asks, q = query["id"].to_numpy(), np.stack(query["v"])
            unit = _unit(x).T
            for at in range(0, len(asks), 256):
                rough = _unit(q[at : at + 256]) @ unit
                for i, near in enumerate(rough, at):
                    near_ids, cosines = _best(ids, x, asks[i], q[i], near, k)
                    found += [(asks[i], n, c) for n, c in zip(near_ids, cosines)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    place_keys = ["part", "block", "asking"]
    found = asked.groupBy(*place_keys)
    found = base.groupBy(*place_keys).cogroup(found).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
