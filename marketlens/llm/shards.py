"""Shards of near equal size, cut by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie side by side.  A sample of
these keys, weighted by size, gives the quantiles that split them into ranges; a range that
a frequent text overfills is subdivided by record.  The exact size of every range then tells
each record its place in the whole order, and the order is cut into shards of equal size.
Texts leave the executors that read them only as hashes.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

# Rows in a range, about; ranges for each shard, at least; sampled keys for each range.
RANGE_ROWS = 500_000
RANGES_PER_SHARD = 4
SAMPLES = 64
# Copies of a text stay in one shard while they take no more than this part of one.
TOGETHER = 0.05

# Keys are looked up by their first bits, then among the splitters that share these.
BITS = 12


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at or below ``key``."""
    inner: list[list[int]] = [[] for _ in range(1 << BITS)]
    for s in splitters:
        inner[(s >> (64 - BITS)) + (1 << BITS - 1)].append(s)
    below, count = [], 0
    for part in inner:
        below.append(count)
        count += len(part)
    place = (F.shiftright(key, 64 - BITS) + F.lit(1 << BITS - 1)).cast("int")
    counts = F.from_json(F.lit(json.dumps(below)), "array<int>")
    parts = F.from_json(F.lit(json.dumps(inner)), "array<array<bigint>>")
    return F.get(counts, place) + F.size(F.filter(F.get(parts, place), lambda s: s <= key))


def _share(*columns: str) -> Column:
    """A number from 0 to 1 that depends on the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def assign_shards(docs: DataFrame, shards: int = 40, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Deal all records into ``shards`` shards of near equal size in bytes.

    Returns ``key``, ``size`` (UTF-8 bytes of the text, none for null, plus 16), ``text_crc32``,
    ``law`` ('bytes'), ``shard`` (from 0), ``slot`` (place in the shard, from 0 without gaps) and
    ``grown_shard`` (null: this law keeps no shard in place when their number changes).

    Copies of a text share a shard unless they take over a twentieth of one or the next shard
    begins between them.  A shard's size differs from the mean by no more than that or one record.
    An empty table gives an empty result; repeated rows are dealt each.
    """
    value = F.coalesce(docs[text], F.lit(""))
    rows = materialize(
        docs.select(
            docs[key].alias("key"),
            (F.octet_length(value) + 16).cast("long").alias("size"),
            F.crc32(value.cast("binary")).alias("text_crc32"),
            F.xxhash64(value).alias("hash"),
        )
    )
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(RANGES_PER_SHARD * shards, -(-n_rows // RANGE_ROWS))

    # Sample: a record comes as often as its size over the step, rounded up or down at random.
    step = max(total / (ranges * SAMPLES), 1.0)
    times = F.floor(F.col("size") / step + _share("hash", "key")).cast("int")
    sample = rows.select("hash", times.alias("times")).where("times > 0").select("hash", F.explode(F.array_repeat("hash", F.col("times"))))
    quantiles = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("hash", quantiles, 10 * ranges)).first()[0] or []
    placed = rows.withColumn("range", _range_of(F.col("hash"), sorted({*found})))

    # Texts that overfill their range are subdivided; there are at most as many as ranges.
    mean = max(total / ranges, 1.0)
    sizes = placed.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * mean).select("range")
    frequent = (
        placed.join(F.broadcast(sizes), "range", "left_semi")
        .groupBy("hash")
        .agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > mean)
        .select("hash", F.ceil(F.col("bytes") / mean).cast("int").alias("parts"))
    )
    placed = placed.join(F.broadcast(frequent), "hash", "left").withColumn(
        "part", F.when(F.col("parts") > 1, 1 + F.floor(_share("key", "hash") * F.col("parts"))).otherwise(F.lit(0)).cast("int")
    )
    # A frequent text lies after the others of its range, its parts side by side.
    piece = ["range", "owner", "part"]
    placed = placed.withColumn("owner", F.when(F.col("part") > 0, F.col("hash")).otherwise(F.lit(-(1 << 63)))).drop("parts")
    offsets, rows_before, bytes_before = [], 0, 0
    for r in placed.groupBy(*piece).agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).orderBy(*piece).collect():
        offsets.append((r["range"], r["owner"], r["part"], rows_before, bytes_before))
        rows_before, bytes_before = rows_before + r["n"], bytes_before + r["bytes"]
    starts = docs.sparkSession.createDataFrame(offsets, "range int, owner long, part int, rows_before long, bytes_before long")

    ordered = Window.partitionBy(*piece).orderBy("hash", "key").rowsBetween(Window.unboundedPreceding, -1)
    numbered = Window.partitionBy(*piece).orderBy("hash", "key")
    copies = Window.partitionBy(*piece, "hash")
    middle = F.when(
        (F.col("part") == 0) & (F.col("copies") <= F.lit(TOGETHER * total / shards)), F.col("first") + F.col("copies") / 2
    ).otherwise(F.col("before") + F.col("size") / 2)
    dealt = materialize(
        placed.withColumn("in_piece", F.coalesce(F.sum("size").over(ordered), F.lit(0)))
        .withColumn("number", F.row_number().over(numbered))
        .withColumn("copies", F.sum("size").over(copies))
        .withColumn("first_in_piece", F.min("in_piece").over(copies))
        .join(F.broadcast(starts), piece)
        .withColumns(
            {
                "before": F.col("in_piece") + F.col("bytes_before"),
                "first": F.col("first_in_piece") + F.col("bytes_before"),
                "number": F.col("number") + F.col("rows_before") - 1,
            }
        )
        .select(
            "key", "size", "text_crc32", "number", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(total, 1)))).cast("int").alias("shard")
        )
    )
    firsts = dealt.groupBy("shard").agg(F.min("number").alias("first"))
    return dealt.join(F.broadcast(firsts), "shard").select(
        F.col("key").alias(key),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("number") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
