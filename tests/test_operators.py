"""The distributed operators against brute-force versions on small built inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.operators.cooccurrence import pair_counts
from marketlens.operators.cumulative import cumulative_counts
from marketlens.operators.percentiles import discrete_percentiles
from marketlens.operators.positions import equal_tiles
from marketlens.operators.sessions import summarize_sessions
from marketlens.plans import quality
from tests.conftest import rows_match


def test_pair_counts_match_brute_force_across_small_batches(spark):
    rnd = random.Random(5)
    rows = set()
    for basket in range(300):
        size = rnd.choice([1, 1, 2, 3, 8, 40])  # single-item baskets have no pairs
        for item in rnd.sample(range(-3, 60), size):  # negative codes too
            rows.add((basket % 17, basket, item))
    rows = sorted(rows)
    df = spark.createDataFrame(rows, "player long, day long, item int")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # baskets straddle batches
    try:
        got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, ["player", "day"], "item").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    baskets: dict[tuple, list[int]] = {}
    for player, day, item in rows:
        baskets.setdefault((player, day), []).append(item)
    expected = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
    assert got == dict(expected)


def test_discrete_percentiles_with_a_hot_group(spark):
    rnd = random.Random(2)
    rows = [("hot", float(rnd.randrange(500))) for _ in range(5000)]
    rows += [("one", 3.0), ("pair", 1.0), ("pair", 2.0), ("nulls", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    levels = {"p01": 0.01, "p50": 0.5, "p99": 0.99, "p100": 1.0, "p29": 0.29}
    found = discrete_percentiles(df, "x", levels, by=["g"]).collect()
    got = {r.g: r for r in found}
    assert set(got) == {"hot", "one", "pair"}
    for g, r in got.items():
        values = sorted(x for k, x in rows if k == g and x is not None)
        assert r.n == len(values)
        for name, p in levels.items():
            position = max(math.ceil(round(p * 100) * len(values) / 100), 1)
            assert r[name] == values[position - 1]


def test_equal_tiles_match_ntile(spark):
    rnd = random.Random(9)
    rows = [(i, float(rnd.randrange(20)) if i % 13 else None) for i in range(1, 1004)]
    df = spark.createDataFrame(rows, "id long, x double")
    order = [F.col("x").desc_nulls_first(), F.col("id")]
    got = {r.id: r.tile for r in equal_tiles(df, 10, order).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    n, k = len(ordered), 10
    q, r = divmod(n, k)
    expected = {}
    pos = 0
    for tile in range(1, k + 1):
        for _ in range(q + (1 if tile <= r else 0)):
            expected[ordered[pos][0]] = tile
            pos += 1
    assert got == expected


def test_cumulative_counts_count_strictly_lower_values(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", 5.0), ("b", 7.0), ("b", None), (None, 3.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    found = cumulative_counts(df, "v", by=["g"]).collect()
    got = sorted((tuple(r) for r in found), key=str)
    assert got == sorted(
        [("a", 1.0, 2, 0, 4), ("a", 2.0, 1, 2, 4), ("a", 5.0, 1, 3, 4), ("b", 7.0, 1, 0, 1), (None, 3.0, 2, 0, 2)],
        key=str,
    )


def test_sessions_match_a_sequential_scan(spark):
    rnd = random.Random(4)
    base = dt.datetime(2024, 5, 1, 23, 0)
    rows = []
    for player in [*range(6), None]:
        t = base
        for n in range(60):
            # Gaps around the limit, exactly the limit, and across midnight.
            t += dt.timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 7200, 90000]))
            rows.append((player, t, float(n) if n % 3 else None))
    df = spark.createDataFrame(rows, "id long, at timestamp, amount double")
    expected = []
    for player in [*range(6), None]:
        previous = None
        for t, amount in sorted(((t, x) for p, t, x in rows if p == player), key=lambda e: e[0]):
            if previous is None or (t - previous).total_seconds() > 1800:
                expected.append([player, t, t, 0, None])
            last = expected[-1]
            last[2], last[3] = t, last[3] + 1
            if amount is not None:
                last[4] = (last[4] or 0) + amount
            previous = t
    for chunk_seconds in (600, 3600, 86400):
        rows_match(summarize_sessions(df, "id", "at", "amount", 1800, chunk_seconds).collect(), expected)


@pytest.mark.parametrize("tiles", [1, 3, 7])
def test_equal_tiles_sizes_differ_by_at_most_one(spark, tiles):
    df = spark.range(50).withColumn("x", F.lit(1.0))
    tiled = equal_tiles(df, tiles, [F.col("x"), F.col("id")])
    sizes = sorted(r["count"] for r in tiled.groupBy("tile").count().collect())
    assert sizes[-1] - sizes[0] <= 1 and sum(sizes) == 50


def test_repeated_keys_are_counted_from_the_keys_alone(spark):
    """Beside other aggregates, a task would hold a copy of all of them for each key."""
    rows = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (2, None)], "key long, other long")
    found = rows.agg(quality._rows_minus_distinct(rows, "key"), F.count("other"), F.count_if(F.col("other") > 5))
    assert tuple(found.first()) == (2, 3, 2)
    held = re.findall(r"Aggregate\(keys=\[key#\d+L?\], functions=\[(.*?)\]", found._jdf.queryExecution().executedPlan().toString())
    assert held and not any(held)
