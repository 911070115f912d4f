"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to ``value``, which is evaluated once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each place of a non-empty array, ``start`` merged with all values before it.

    Values are merged in blocks first, so an array of n values takes about n times the square root
    of n steps, not the square of n.
    """

    def merged(part: Column) -> Column:
        return F.aggregate(part, start, merge)

    def by_blocks(size: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.ceil(F.size(values) / size).cast("int") - 1), lambda j: merged(F.slice(values, j * size + 1, size)))
        before = bound(blocks, lambda b: F.transform(b, lambda _, j: merged(F.slice(b, F.lit(1), j))))

        def place(so_far: Column, i: Column) -> Column:
            inside = F.slice(values, i - i % size + 1, i % size)
            return F.aggregate(inside, F.get(so_far, F.floor(i / size).cast("int")), merge)

        return bound(before, lambda b: F.transform(values, lambda _, i: place(b, i)))

    return bound(F.ceil(F.sqrt(F.size(values))).cast("int"), by_blocks)


def pieces(text: Column, starts: Column, ends: Column, size: int = 4096) -> Column:
    """The substrings of ``text`` from each start to its end, in code points.

    The text is cut into blocks first, so that a piece costs its own length and not the way to it.
    """

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / size).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / size).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(near, start - first * size + 1, end - start)).otherwise(F.lit(""))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return bound(blocks, lambda b: F.zip_with(starts, ends, lambda s, e: piece(b, s, e)))
