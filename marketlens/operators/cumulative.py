"""Cumulative value counts within groups, without holding a hot group in one task.

For every distinct (group, value) the operator returns how many rows of the
group have a strictly smaller value.  Rows are first collapsed to a histogram,
range-partitioned on (group, value) and checkpointed; each partition then only
needs the counts of the earlier partitions of the same group, which form a
table of at most groups + partitions rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import join_null_safe
from marketlens.session import materialize


def cumulative_counts(df: DataFrame, value: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Columns: ``by``..., ``value``, ``rows`` (rows with it), ``below`` (rows strictly lower), ``n``.

    NULL values are left out.
    """
    keys = list(by)
    v = F.col(value) if isinstance(value, str) else value
    hist = (
        df.select(*keys, v.alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    group_w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("value").asc()]
    ranged = materialize(hist.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    part = ranged.groupBy(*keys, "_pid").agg(F.sum("rows").alias("_pc"))
    part = part.select(
        *keys,
        "_pid",
        F.coalesce(
            F.sum("_pc").over(group_w.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_pc").over(group_w).alias("n"),
    )
    within = Window.partitionBy(*keys, "_pid").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("rows").over(within), F.lit(0)))
    return join_null_safe(local, part, keys + ["_pid"], "inner").select(
        *keys, "value", "rows", (F.col("_before") + F.col("_local")).alias("below"), "n"
    )
