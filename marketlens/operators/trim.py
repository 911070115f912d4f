"""Percentile outlier trimming of flats.

A flat is kept when total_area, rooms, balcony and ceiling_height are each strictly
below their upper percentile and ceiling_height is strictly above its lower one.
Bounds are discrete percentiles over all input rows; a NULL in any trimmed column,
or a NULL bound, drops the flat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.percentiles import column_percentiles

TRIM_COLUMNS = ("total_area", "rooms", "balcony", "ceiling_height")


def trim_bounds(flats: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """One row of the five bounds: ``{column}__upper`` for the four columns, ``ceiling_height__lower``."""
    limits = column_percentiles(flats, TRIM_COLUMNS, {"lower": lower, "upper": upper})
    return limits.select(*[f"{c}__upper" for c in TRIM_COLUMNS], "ceiling_height__lower")


def keep_condition(bounds: DataFrame) -> Column:
    """Strict inside-the-bounds test, with each bound a scalar subquery of the one-row ``bounds``.

    Catalyst merges the five subqueries over the same plan into one.
    """
    cond = None
    for c in TRIM_COLUMNS:
        test = F.col(c) < bounds.select(f"{c}__upper").scalar()
        cond = test if cond is None else cond & test
    return cond & (F.col("ceiling_height") > bounds.select("ceiling_height__lower").scalar())


def trim_outliers(flats: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Flats strictly inside the percentile bounds, every column unchanged."""
    bounds = trim_bounds(flats, lower, upper)
    return flats.where(F.coalesce(keep_condition(bounds), F.lit(False)))


def outlier_flags(flats: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Per flat, which bound it breaks: True breaks, False inside, NULL for a NULL value."""
    bounds = trim_bounds(flats, lower, upper)

    def hi(c: str) -> Column:
        return F.col(c) >= bounds.select(f"{c}__upper").scalar()

    lo = F.col("ceiling_height") <= bounds.select("ceiling_height__lower").scalar()
    return flats.select(
        "id",
        hi("total_area").alias("area_high"),
        hi("rooms").alias("rooms_high"),
        hi("balcony").alias("balcony_high"),
        hi("ceiling_height").alias("ceiling_high"),
        lo.alias("ceiling_low"),
        F.coalesce(keep_condition(bounds), F.lit(False)).alias("kept"),
    )
