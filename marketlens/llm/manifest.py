"""Merkle manifest of a dataset: one digest that vouches for every record.

Records are the leaves of one tree for each source.  Sixteen neighbours become one node, again
and again, until a single node is left for the source; the sources' nodes form the last tree in
the same way.  A record is checked with its siblings on the way up, without any other record.

A changed record makes a version of the tree that copies only the nodes above it and shares all
others.  Trees are cut into aligned blocks of 4,096 neighbours, which reduce to one node each.
Blocks are built and versioned apart from each other; the way from a block to the root
is found once, among the blocks' few nodes, and every version of the block continues on it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.operators.positions import global_positions
from marketlens.session import materialize

# Nodes that become one; levels in a block.
RUN = 16
LEVELS = 3
BLOCK = RUN**LEVELS

WAY = "array<struct<place int, others string>>"


def digest(*columns: Column) -> Column:
    """Lowercase hex SHA-256 of the values, each as ``length:value`` in UTF-8, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_of(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes of one block level by level, for a tree of ``total`` nodes on the block's lowest level."""
    levels = [nodes]
    while total > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
        total = -(-total // RUN)
    return levels


def way_up(levels: list[list[str]], place: int) -> list[tuple[int, str]]:
    """On each level below the top, the node's place in its run and the others of the run joined."""
    way = []
    for nodes in levels[:-1]:
        first = place - place % RUN
        way.append((place - first, "".join(nodes[first:place] + nodes[place + 1 : first + RUN])))
        place //= RUN
    return way


def new_version(node: str, way: list[tuple[int, str]]) -> str:
    """The root of the version in which ``node`` is new and everything beside ``way`` is shared."""
    for place, others in way:
        node = sha256(f"{others[: 64 * place]}{node}{others[64 * place :]}".encode()).hexdigest()
    return node


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0) of each node in its tree and the tree's ``total``.

    A frequent source spreads over many ranges; each range learns how many of a tree lie before it.
    """
    ranged = materialize(
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("range", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id())
    )
    tree = Window.partitionBy("tree")
    starts = (
        ranged.groupBy("tree", "range")
        .agg(F.count("*").alias("n"), F.min("row").alias("first"))
        .withColumn("before", F.sum("n").over(tree.orderBy("range")) - F.col("n"))
        .withColumn("total", F.sum("n").over(tree))
        .drop("n")
    )
    return (
        ranged.join(starts, ["tree", "range"])
        .withColumn("place", F.col("before") + F.col("row") - F.col("first"))
        .drop("range", "row", "first", "before")
    )


def _blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """A row for each block of each tree, with its ``node`` digests and ``columns`` as arrays in order."""
    fields = ["place", "node", *columns]
    block = F.floor(F.col("place") / BLOCK).alias("block")
    grouped = nodes.groupBy("tree", "total", block).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("nodes"))
    return materialize(grouped.select("tree", "total", "block", *[F.col(f"nodes.{c}").alias(c) for c in fields[1:]]))


def _map(blocks: DataFrame, run: Callable[[dict], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``run`` makes of each block."""
    result = StructType.fromDDL(schema)
    types = to_arrow_schema(result)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                made = [*run(batch.slice(i, 1).to_pylist()[0])]
                yield pa.RecordBatch.from_pylist([dict(zip(types.names, r)) for r in made], types)

    return blocks.mapInArrow(rows, result)


def _ways(blocks: DataFrame, largest: int) -> DataFrame:
    """For each block of trees of up to ``largest`` blocks: its ``top``, the ``way`` from there and the ``root``."""
    tops = _map(
        blocks.select("tree", "total", "block", "node"),
        lambda b: iter([(b["tree"], -(-b["total"] // BLOCK), b["block"], levels_of(b["node"], b["total"])[-1][0])]),
        "tree string, total long, place long, node string",
    )
    if largest <= 1:
        return tops.select("tree", F.col("place").alias("block"), F.array().cast(WAY).alias("way"), F.col("node").alias("root"))
    upper = _blocks(tops)
    above = _ways(upper, -(-largest // BLOCK))

    def descend(b: dict) -> Iterator[tuple]:
        levels = levels_of(b["node"], b["total"])
        rest = [(step["place"], step["others"]) for step in b["way"]]
        for i in range(len(b["node"])):
            way = [{"place": p, "others": o} for p, o in way_up(levels, i) + rest]
            yield b["tree"], b["block"] * BLOCK + i, way, b["root"]

    return _map(upper.join(above, ["tree", "block"]), descend, f"tree string, block long, way {WAY}, root string")


def verify(
    docs: DataFrame,
    changed: Column,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Build the manifest of ``docs`` and check each record against it.

    A record's leaf is the digest of ``columns``.  Records for which ``changed`` holds are checked
    with A-Z in ``text`` lower-cased, which the manifest must notice wherever that alters the text.

    Returns ``key``, ``leaf``, ``subroot`` (of the source), ``root`` (of the dataset),
    ``proof_sha256`` (of all siblings on the way from leaf to root), ``folded_root`` (recomputed from
    the record and these siblings) and ``verified`` (whether it equals ``root``).

    Records of a source are ordered by key, those without one first, and equal keys by leaf.  A null source
    is a source of its own and comes first.  Null values have their own mark in a leaf, so null and
    empty texts differ.  An empty table gives no rows; columns not named are ignored.
    """
    lower = F.when(changed, F.translate(F.col(text), ascii_uppercase, ascii_lowercase)).otherwise(F.col(text))
    values = {c: docs[c] for c in columns}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("+"), docs[source].cast("string")), F.lit("")).alias("tree"),
        docs[key].alias("key"),
        digest(*values.values()).alias("node"),
        F.when(changed, digest(*(values | {text: lower}).values())).alias("other"),
    )
    # Stored before they are dealt by range, so that the texts are read once.
    blocks = _blocks(_numbered(materialize(leaves), ["key", "node"]), "key", "other")
    largest = blocks.agg(F.max("total")).first()[0] or 0
    within = materialize(_ways(blocks, -(-largest // BLOCK)))

    subroots = within.where("block = 0").select(F.col("tree").alias("name"), F.col("root").alias("node"))
    sources = global_positions(subroots, [F.col("name")], "place").withColumn("place", F.col("place") - 1).withColumn("tree", F.lit(""))
    top = _blocks(sources, "name")
    trees = top.agg(F.max("total")).first()[0] or 0
    last = _ways(top, -(-trees // BLOCK))

    def across(b: dict) -> Iterator[tuple]:
        levels = levels_of(b["node"], b["total"])
        rest = [(step["place"], step["others"]) for step in b["way"]]
        for i, name in enumerate(b["name"]):
            yield name, [{"place": p, "others": o} for p, o in way_up(levels, i) + rest], b["root"]

    whole = _map(top.join(last, ["tree", "block"]), across, f"tree string, onward {WAY}, top string")
    above = within.join(whole, "tree").select("tree", "block", F.concat("way", "onward").alias("way"), F.col("root").alias("subroot"), "top")

    def check(b: dict) -> Iterator[tuple]:
        levels = levels_of(b["node"], b["total"])
        rest = [(step["place"], step["others"]) for step in b["way"]]
        for i, (name, leaf, other) in enumerate(zip(b["key"], b["node"], b["other"])):
            way = way_up(levels, i) + rest
            proof = sha256("".join(others for _, others in way).encode()).hexdigest()
            folded = new_version(other or leaf, way)
            yield name, leaf, b["subroot"], b["top"], proof, folded, folded == b["top"]

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _map(blocks.join(above, ["tree", "block"]), check, schema)
