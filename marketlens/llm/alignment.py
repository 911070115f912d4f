"""How two tokenizers cut the same texts.

Copies of a text are brought together by a shuffle on the full text, and each different text is
tokenized and aligned once.  Both tokenizers cover the same bytes, so two tokens are linked if
their byte ranges overlap, and the places where both have a border cut a text into groups.

How often a pair of ids is linked anywhere is a count over all texts, each weighted by its
copies.  Texts are aligned in chunks of bounded size: a chunk sends each of its pairs once, gets
its counts back once, and adds them up for its texts.  The measures then return to the documents
by the texts' digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.token_ids import ByteTokens, PieceTokens, parts, tokenizer_path
from marketlens.session import materialize

# Characters in a chunk, about; a longer text is a chunk of its own.
CHUNK = 2_000_000

MEASURES = "n_a long, n_b long, n_groups long, n_links long"
CHUNKS = (
    f"chunk long, texts array<struct<digest binary, {MEASURES}, groups_sha256 string>>, "
    "pairs array<long>, weights array<long>, links binary"
)


class Aligner:
    """Aligns the ids of a byte-level BPE file with those of a ``sentencepiece`` model."""

    def __init__(self, byte_file: str, piece_model: bytes):
        self.a, self.b = ByteTokens(byte_file), PieceTokens(piece_model)
        self.lengths = [np.zeros(max(t.bytes_of) + 1, np.int64) for t in (self.a, self.b)]
        for lengths, tokens in zip(self.lengths, (self.a, self.b)):
            lengths[list(tokens.bytes_of)] = [len(x) for x in tokens.bytes_of.values()]
        ids = range(max(map(len, self.lengths)))
        shown = np.array([[f"{i}{mark}".encode() for mark in ",|;"] for i in ids])
        self.shown = shown.view(np.uint8).reshape(len(ids), 3, -1)

    def part(self, text: str) -> tuple[int, int, int, np.ndarray, bytes] | None:
        """Tokens of both kinds, groups, the pair of each link and the groups in decimal, for a space and ``text``.

        None if the pieces do not spell the text.
        """
        a, b = self.a.ids(" " + text, special=False), self.b.ids(text)
        if b"".join(map(self.b.bytes_of.__getitem__, b.tolist())) != b" " + text.encode():
            return None
        a_ends, b_ends = self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum()
        # Each stretch between neighbouring borders lies in one token of either kind: that is a link.
        ends = np.union1d(a_ends, b_ends)
        in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        shared = ends[(a_ends[in_a] == ends) & (b_ends[in_b] == ends)]
        pairs = b[in_b].astype(np.int64) << 32 | a[in_a]

        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        marks = np.concatenate([shared[a_group] == a_ends, 2 * (shared[b_group] == b_ends)])
        groups = self.shown[np.concatenate([a, b])[order], marks[order]].ravel()
        return len(a), len(b), len(shared), pairs, groups[groups != 0].tobytes()

    def text(self, text: str) -> tuple[int, int, int, np.ndarray, str] | None:
        """The same for a whole text of any length, with the groups' SHA-256."""
        counts, pairs, groups = np.zeros(3, np.int64), [], sha256()
        waiting = b""
        for i, part in enumerate(parts(text)):
            found = self.part(part if i == 0 else part[1:])
            if found is None:
                return None
            counts += found[:3]
            pairs.append(found[3])
            groups.update(waiting + found[4][:-1])
            waiting = b";"
        return *counts.tolist(), np.concatenate(pairs), groups.hexdigest()


def _aligned_chunks(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align each row's ``text``; a row for each chunk with its texts, its pairs and their weights."""
    context = texts.sparkSession.sparkContext
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    result = StructType.fromDDL(CHUNKS)
    types = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, found, links, copies, chars = None, [], [], [], 0
        number = TaskContext.get().partitionId() << 33

        def chunk() -> pa.RecordBatch:
            pairs, at = np.unique(np.concatenate(links), return_inverse=True)
            weights = np.bincount(at, np.repeat(copies, [len(x) for x in links])).astype(np.int64)
            packed = pa.compress(at.astype(np.int32).tobytes(), "zstd", asbytes=True)
            row = [[number], [found], [pairs], [weights], [packed]]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types.types)], schema=types)

        for batch in batches:
            aligner = aligner or Aligner(*files.value)
            for text, n in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                measured = aligner.text(text)
                if measured is None:
                    continue
                n_a, n_b, n_groups, pairs, groups = measured
                digest = sha256(text.encode()).digest()
                found.append(dict(digest=digest, n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=len(pairs), groups_sha256=groups))
                links.append(pairs)
                copies.append(n)
                chars += len(text)
                if chars >= CHUNK:
                    yield chunk()
                    number, found, links, copies, chars = number + 1, [], [], [], 0
        if found:
            yield chunk()

    return texts.mapInArrow(run, result)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each text's links; counts of a piece's most frequent pairs come negative."""
    for batch in batches:
        for texts, packed, counts in zip(*(batch.column(i) for i in range(3))):
            counts = counts.values.to_numpy()
            texts = pa.RecordBatch.from_struct_array(texts.values)
            sizes = texts.column("n_links").to_numpy()
            at = np.frombuffer(pa.decompress(packed.as_py(), int(4 * sizes.sum()), "zstd", asbytes=True), np.int32)
            starts = np.cumsum(sizes) - sizes
            best = np.add.reduceat((counts < 0).astype(np.int64)[at], starts)
            total = np.add.reduceat(np.abs(counts)[at], starts)
            yield pa.RecordBatch.from_arrays(
                [*texts.columns, pa.array(best), pa.array(total)], [*texts.schema.names, "n_best", "count_sum"]
            )


def align(
    docs: DataFrame,
    byte_file: str | None = None,
    piece_file: str | None = None,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and of a piece model (B) over every text.

    Returns a row for each document: ``key``; ``n_a`` and ``n_b``, tokens of a space and the text;
    ``n_groups``; ``n_links``; ``n_best``, links whose pair of ids is linked as often in the whole
    table as any other pair with the same B id; ``count_sum``, that count added up over the
    document's links; and ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one that B cannot spell exactly, has zeros and an empty hash.  Repeated
    rows count each.  An empty table gives no rows; other columns are ignored.  The files default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    distinct = rows.where(F.col("text") != "").groupBy("text").agg(F.count("*").alias("copies"))
    files = tokenizer_path("byte_bpe_50k.json", byte_file), tokenizer_path("piece_bpe_32k.model", piece_file)
    chunks = materialize(_aligned_chunks(distinct, *files))

    # A B id has at most as many pairs as A has ids.
    same_piece = Window.partitionBy(F.shiftright("pair", 32))
    counts = (
        chunks.select(F.explode(F.arrays_zip("pairs", "weights")).alias("p"))
        .groupBy(F.col("p.pairs").alias("pair"))
        .agg(F.sum("p.weights").alias("count"))
        .withColumn("count", F.when(F.col("count") == F.max("count").over(same_piece), -F.col("count")).otherwise(F.col("count")))
    )
    returned = (
        chunks.select("chunk", F.posexplode("pairs").alias("at", "pair"))
        .join(counts, "pair")
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list(F.struct("at", "count")))["count"].alias("counts"))
    )
    measures = (
        chunks.join(returned, "chunk")
        .select("texts", "links", "counts")
        .mapInArrow(_measured, f"digest binary, {MEASURES}, groups_sha256 string, n_best long, count_sum long")
    )
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = rows.select("key", F.unhex(F.sha2("text", 256)).alias("digest")).join(measures, "digest", "left")
    return found.select(
        F.col("key").alias(key),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
