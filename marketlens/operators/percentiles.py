"""Exact discrete percentiles that stay distributed for skewed and high-cardinality data.

The discrete percentile at level p of n sorted non-NULL values is the value at
1-based position ceil(p * n).  Spark's built-in ``percentile_disc`` keeps every
distinct value of a group in one aggregation buffer and merges a group in one
task, which breaks on a hot group with many distinct values.  This operator
instead:

1. collapses the rows to a histogram ``(group, value) -> count`` (map-side combine);
2. range-partitions the histogram on ``(group, value)`` so that even one hot group
   is spread over many ordered partitions, and checkpoints it so partition ids are
   stable;
3. sums counts per ``(group, partition)`` – a table of at most groups + partitions
   rows – to find, for every level, the one partition holding the target position;
4. runs a running count only inside those partitions and picks the first value
   whose cumulative count reaches the target.

No step holds a whole group in one task or sends data through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import join_null_safe
from marketlens.session import materialize


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def target_position(level: Column, n: Column) -> Column:
    """1-based position ceil(level * n), computed exactly in decimal, at least 1."""
    return F.greatest(F.ceil(level * n).cast("long"), F.lit(1).cast("long"))


def _level_structs(levels: Mapping[str, float]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(Decimal(repr(float(p)))).cast("decimal(12,9)").alias("p"),
            )
            for name, p in levels.items()
        ]
    )


def _by_ranges(hist: DataFrame, keys: list[str], levels: Mapping[str, float], count_name: str) -> DataFrame:
    """Percentiles from a range-partitioned histogram, a hot group spread over many partitions."""
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()]
    ranged = materialize(hist.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))

    part = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_pc"))
    group_w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before_w = group_w.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    part = part.select(
        *keys,
        "_pid",
        "_pc",
        F.coalesce(F.sum("_pc").over(before_w), F.lit(0)).alias("_before"),
        F.sum("_pc").over(group_w).alias("_n"),
    )

    targets = (
        part.select(*keys, "_pid", "_pc", "_before", "_n", F.explode(_level_structs(levels)).alias("_l"))
        .withColumn("_t", target_position(F.col("_l.p"), F.col("_n")))
        .where((F.col("_t") > F.col("_before")) & (F.col("_t") <= F.col("_before") + F.col("_pc")))
        .select(*keys, "_pid", F.col("_l.name").alias("_level"), (F.col("_t") - F.col("_before")).alias("_need"), "_n")
    )

    wanted = targets.select(*keys, "_pid").distinct()
    cand = join_null_safe(ranged, wanted, keys + ["_pid"], "left_semi")
    run_w = Window.partitionBy(*keys, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("_run", F.sum("_c").over(run_w))
    picked = (
        join_null_safe(cand, targets, keys + ["_pid"], "inner")
        .where(F.col("_run") >= F.col("_need"))
        .groupBy(*keys, "_level")
        .agg(F.min("_v").alias("_v"), F.max("_n").alias("_n"))
    )
    return picked.groupBy(*keys).agg(
        F.max("_n").alias(count_name),
        *[F.max(F.when(F.col("_level") == name, F.col("_v"))).alias(name) for name in levels],
    )


def discrete_percentiles(
    df: DataFrame,
    value: Column | str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    count_name: str = "n",
) -> DataFrame:
    """Exact discrete percentiles of ``value`` per group of ``by``.

    Returns one row per group with at least one non-NULL value: the ``by``
    columns, ``count_name`` (number of non-NULL values) and one column per entry
    of ``levels`` (name -> level in [0, 1]) holding a value of the input, with the
    input's type.
    """
    keys = list(by)
    vals = df.select(*keys, _col(value).alias("_v")).where(F.col("_v").isNotNull())
    hist = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return _by_ranges(hist, keys, levels, count_name)


def column_percentiles(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Discrete percentiles of several columns in one pass, as one row.

    The columns are stacked into ``(column, value)`` pairs so that one histogram,
    one range partitioning and one checkpoint serve all of them.  The row has a
    column ``{column}__{level}`` per pair, cast back to the column's type, and is
    NULL where a column has no values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_name"), F.col(c).cast("double").alias("_x")) for c in columns])
        ).alias("_s")
    ).select(F.col("_s._name").alias("_name"), F.col("_s._x").alias("_x"))
    per_column = discrete_percentiles(stacked, "_x", levels, by=["_name"])
    return per_column.agg(
        *[
            F.max(F.when(F.col("_name") == c, F.col(name))).cast(types[c]).alias(f"{c}__{name}")
            for c in columns
            for name in levels
        ]
    )
