"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

# Rows of a table of values that every task may hold.
BROADCAST_ROWS = 500_000
# Parts into which the rows of each key are dealt when there are more values than that.
SALTS = 16


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    ``EqualNullSafe`` keys still plan as hash or sort-merge joins.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__right_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__right_{k}" for k in keys])


def attach_values(rows: DataFrame, values: DataFrame, key: str, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Inner join of many ``rows`` with one row of ``values`` for each ``key``, whatever the keys' frequency.

    Up to ``broadcast_rows`` values go to every task, so the rows stay where they are.  Beyond that
    rows and values are shuffled; each value is copied into ``SALTS`` parts, among which the rows
    of a frequent key are dealt.
    """
    values = materialize(values)
    if values.count() <= broadcast_rows:
        return rows.join(F.broadcast(values), key)
    parts = values.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.lit(SALTS)).cast("int"))
    return dealt.join(parts, [key, "_part"]).drop("_part")
