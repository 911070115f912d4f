"""Global ordinal positions and equal-size tiles without a single-partition window.

``ntile`` or ``row_number`` over an unpartitioned window moves every row into one
task.  Here rows are range-partitioned on the sort key (Spark samples the key to
choose balanced, ordered bounds, so a value shared by many rows is split by the
tie-breaker), sorted within partitions and numbered locally; per-partition counts
(one row per partition) give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    total: str = "total",
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and the row count.

    ``order`` must be a total order (end it with a unique key) for positions to be
    reproducible.  The dealt rows are checkpointed, so a lost executor cannot
    renumber them.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        "_base",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias(total),
    )
    # One row per partition of the range exchange: bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(position, F.col("_off") + F.col("_mid") - F.col("_base") + 1)
        .drop("_pid", "_mid", "_base", "_off")
    )


def _ceil_div(a: Column, b: Column) -> Column:
    return F.floor(F.try_divide(a + b - 1, b)).cast("long")


def tile_of_position(pos: Column, total: Column, tiles: int) -> Column:
    """Tile 1..tiles of a 1-based position when ``total`` rows are cut into equal tiles.

    Sizes differ by at most one and earlier tiles are larger: with q = total div
    tiles and r = total mod tiles, the first r tiles hold q + 1 rows.
    """
    k = F.lit(tiles).cast("long")
    q = F.floor(total / k).cast("long")
    r = total - q * k
    big = r * (q + 1)
    return F.when(pos <= big, _ceil_div(pos, q + 1)).otherwise(r + _ceil_div(pos - big, q)).cast("int")


def equal_tiles(
    df: DataFrame, tiles: int, order: Sequence[Column], tile: str = "tile"
) -> DataFrame:
    """Cut rows, in ``order``, into ``tiles`` consecutive tiles of equal size (±1)."""
    pos = global_positions(df, order, position="_pos", total="_total")
    return pos.withColumn(tile, tile_of_position(F.col("_pos"), F.col("_total"), tiles)).drop("_pos", "_total")
