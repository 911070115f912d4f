"""Near duplicates by MinHash with tensored banding.

A text is the set of its five-word shingles.  Instead of hashing anew for every table, a few
small collections of three minimum hashes each are combined in pairs: every pair of
collections is the key of one table, so 20 collections (60 hashes) serve 190 tables.  Texts
that share a key are candidates, and full sets confirm each link.

Equal sets are joined first and stand for one text from there on.  Each text
is compared with the text that shares most keys with others of its tables; only those that
this leaves unconnected are compared with each other.  So a group of thousands of near copies costs a few comparisons for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.words import WordCache
from marketlens.session import materialize

WORDS = 5
SIMILAR = 75  # per cent of the union that two sets must share

# Collections and hashes in each: a pair of texts at the threshold is missed by all 190 tables
# with a probability below 0.0003, more similar ones far less often.
COLLECTIONS, HASHES = 20, 3
# Texts compared with each other, or with one first text, in a task; about.
BLOCK = 2000
PARTNERS = 500

_ODD, _FINE = (
    np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for n in (COLLECTIONS * HASHES, 2048)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


_words = WordCache(xxhash.xxh3_64_intdigest)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles.

    A to Z are lower-cased, and words end at ASCII white space.  Fewer words than five are one
    shingle; a text without words, or a null one, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    n = min(WORDS, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = _mixed(out) + each[i : len(words) - n + 1 + i]
    return np.unique(_mixed(out))


def _least(found: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash, a multiplication by an odd number."""
    parts = [(found[None, at : at + 1024] * odd[:, None]).min(axis=1) for at in range(0, len(found), 1024)]
    return np.minimum.reduce(parts)


def _bands(least: np.ndarray) -> np.ndarray:
    """One hash for the smallest values of each collection."""
    band = np.zeros(COLLECTIONS, np.uint64)
    for column in least.reshape(COLLECTIONS, HASHES).T:
        band = _mixed(band + column)
    return band


def _describe(texts: pd.Series) -> dict[str, list]:
    """For each text: size and fingerprint of its set, and its collections."""
    out: dict[str, list] = {c: [] for c in ("n", "f1", "f2", "bands")}
    for text in texts:
        found = shingles(text)
        out["n"].append(len(found))
        out["f1"].append(int(found.sum().astype(np.int64)) if len(found) else 0)
        out["f2"].append(int(_mixed(found).sum().astype(np.int64)) if len(found) else 0)
        least = _least(found, _ODD) if len(found) else np.zeros(len(_ODD), np.uint64)
        out["bands"].append(_bands(least).view(np.int64))
    return out


def _sketches(texts: DataFrame) -> DataFrame:
    """``id``, the set's size ``n``, its collections and one bit of the smallest value under each of 2048 hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            bits = [np.packbits(_mixed(_least(s, _FINE)) & np.uint64(1) == 1).tobytes() for s in sets]
            bands = [_bands(_least(s, _ODD)).tobytes() for s in sets]
            yield pd.DataFrame({"id": batch["id"], "n": [len(s) for s in sets], "bands": bands, "bits": bits})

    return texts.mapInPandas(run, "id long, n long, bands binary, bits binary")


def _likely_pairs(x: pd.DataFrame) -> pd.DataFrame:
    """Pairs of texts of one key and different groups that may be similar.

    Sizes and sketches rule out the others: sets at the threshold differ in 256 of 2048 bits on
    average, with a deviation of 15.  Of the keys that a pair shares, only the first yields it.
    """
    x = x.sort_values("id")
    ids, g, n = (x[c].to_numpy() for c in ("id", "g", "n"))
    bits, bands = (np.frombuffer(b"".join(x[c]), np.uint64).reshape(len(x), -1) for c in ("bits", "bands"))
    own = (x["i"].iat[0], x["j"].iat[0])
    out = []
    for at in range(0, len(x), 16):
        a, b = np.nonzero((g[at : at + 16, None] != g) & (np.arange(at, min(at + 16, len(x)))[:, None] < np.arange(len(x))))
        a += at
        fits = np.minimum(n[a], n[b]) * 100 >= np.maximum(n[a], n[b]) * SIMILAR
        a, b = a[fits], b[fits]
        same = bands[a] == bands[b]
        same[:, own[0]] = False
        fits = ~same[:, : own[1]].any(axis=1)
        a, b = a[fits], b[fits]
        fits = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64) <= 323
        out.append(pd.DataFrame({"a": ids[a[fits]], "b": ids[b[fits]]}))
    return pd.concat(out)


def _left_over_pairs(tables: DataFrame, sketches: DataFrame) -> DataFrame:
    """Likely pairs of all keys in ``tables``; a key of many texts is compared block by block."""
    counts = tables.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    rows = tables.join(counts, "key").withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("part")
    rows = rows.select(part, "i", "j", "id", "g").join(sketches, "id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            part = held["part"].to_numpy()
            ends = np.flatnonzero(part[1:] != part[:-1]) + 1
            starts = [0, *ends]
            found = [_likely_pairs(held.iloc[s:e]) for s, e in zip(starts, ends)]
            held = held.iloc[starts[-1] :]
            if found:
                yield pd.concat(found)
        if held is not None and len(held):
            yield _likely_pairs(held)

    return rows.repartition("part").sortWithinPartitions("part").mapInPandas(run, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar; ``texts`` has ``id`` and ``text``.

    The text of each first document meets those of its partners, in blocks if it has many; rows
    stream through a task in order, and only one set is held at a time.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("blocks"))
    block = pairs.join(blocks, "a").withColumn("block", F.pmod(F.xxhash64("b"), F.col("blocks"))).drop("blocks")
    roles = block.select(F.col("b").alias("id"), "a", "block").unionByName(block.select(F.col("a").alias("id"), "a", "block").distinct())
    rows = roles.join(texts, "id").select("a", "block", (F.col("id") != F.col("a")).alias("partner"), "id", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, own = None, np.empty(0, np.uint64)
        for batch in batches:
            found = []
            for a, partner, i, text in zip(batch["a"], batch["partner"], batch["id"], batch["text"]):
                if not partner:
                    first, own = a, shingles(text)
                elif a == first:
                    other = shingles(text)
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    if 100 * shared >= SIMILAR * (len(own) + len(other) - shared):
                        found.append((a, i))
            yield pd.DataFrame(found, columns=["a", "b"])

    dealt = rows.repartition("a", "block").sortWithinPartitions("a", "block", "partner")
    return dealt.select("a", "partner", "id", "text").mapInPandas(compare, "a long, b long")


def _origins(links: DataFrame) -> DataFrame:
    """``node`` and ``origin``, one text for most of a group, where each text has one link to a first text.

    Texts with the same origin are connected; two steps along the links do not always find it, and
    what they leave apart is compared again.
    """
    found = links.select(F.col("b").alias("node"), F.col("a").alias("origin"))
    for _ in range(2):
        step = found.select(F.col("node").alias("origin"), F.col("origin").alias("next"))
        after = F.coalesce("next", "origin")
        # two texts that point at each other meet at the smaller
        origin = F.when(after == F.col("node"), F.least("node", "origin")).otherwise(after)
        found = found.join(step, "origin", "left").select("node", origin.alias("origin"))
    return found


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The group of near duplicates of each document.

    Two documents are linked when their sets share at least 75 per cent of their union.  Returns
    ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable by links, itself
    included) and ``kept`` (whether that is the document itself).  Texts that are null or have no
    words are linked with nothing.  Rows with equal keys count as one document; rows without a key
    are linked with nothing and kept.
    """
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "known": batch["known"], **_describe(batch["text"])})

    # pandas would round large keys next to a null one
    keyed = rows.select(F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNotNull().alias("known"), "text")
    described = keyed.mapInPandas(describe, "id long, known boolean, n long, f1 long, f2 long, bands array<long>")
    sets = materialize(described.select(F.when(F.col("known"), F.col("id")).alias("id"), "n", "f1", "f2", "bands"))

    # equal sets: the smallest key stands for all
    named = sets.where("n > 0 and id is not null")
    firsts = named.groupBy("n", "f1", "f2").agg(F.min_by(F.struct("id", "bands"), "id").alias("s"))
    single = firsts.select("s.id", "n", "s.bands")

    # a key of two collections can only be shared if both are; most texts drop out here
    bands = single.select("id", F.posexplode("bands").alias("i", "h"))
    shared = bands.groupBy("i", "h").agg(F.count("*").alias("c")).where("c > 1").select("i", "h")
    left = materialize(
        bands.join(shared, ["i", "h"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("i", "h"))).alias("bands")).where(F.size("bands") > 1)
    )
    keys = F.flatten(
        F.transform("bands", lambda x, i: F.transform(F.slice("bands", i + 2, F.size("bands")), lambda y: F.struct(F.xxhash64(x["i"], x["h"], y["i"], y["h"]).alias("key"), x["i"].alias("i"), y["i"].alias("j"))))
    )
    tables = left.select("id", F.inline(keys))
    counts = tables.groupBy("key").agg(F.count("*").alias("c")).where("c > 1")
    tables = materialize(tables.join(counts, "key"))
    # the text that shares most keys is likeliest to be the origin of the others
    weight = tables.groupBy("id").agg(F.sum("c").alias("w"))
    tables = tables.join(weight, "id").select("key", "i", "j", "id", "w")
    texts = materialize(rows.join(left.select("id"), "id"))

    first = F.max_by("id", F.struct("w", -F.col("id"))).alias("a")
    heads = tables.groupBy("key").agg(first)
    pairs = tables.join(heads, "key").where("a <> id").groupBy("id", "a").agg(F.count("*").alias("c"))
    # each text meets the first text with which it shares most keys
    best = pairs.groupBy(F.col("id").alias("b")).agg(F.max_by("a", F.struct("c", -F.col("a"))).alias("a"))
    links = materialize(_confirmed(materialize(best.select("a", "b")), texts))
    groups = materialize(_origins(links))

    # what shares a key but no group yet is compared pair by pair
    marked = tables.join(groups.withColumnRenamed("node", "id"), "id", "left").select("key", "i", "j", "id", F.coalesce("origin", "id").alias("g"))
    open_keys = marked.groupBy("key").agg(F.min("g").alias("g1"), F.max("g").alias("g2")).where("g1 <> g2").select("key")
    left_over = materialize(marked.join(open_keys, "key"))
    sketches = materialize(_sketches(texts.join(left_over.select("id").distinct(), "id")))
    others = materialize(_left_over_pairs(left_over, sketches))
    links = links.unionByName(_confirmed(others, texts))
    groups = connected_components(links)

    owners = firsts.select("n", "f1", "f2", F.col("s.id").alias("node")).join(groups, "node", "left")
    owners = owners.select("n", "f1", "f2", F.coalesce("component", "node").alias("component"))
    found = sets.select("id", "n", "f1", "f2").join(owners, ["n", "f1", "f2"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
