"""Divisions that give NULL instead of failing on a zero or NULL divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` in double precision; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` in double precision; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def unit_price(price: Column | str, area: Column | str) -> Column:
    """Price per square metre of one listing; NULL when the area is 0 or NULL."""
    return ratio(price, area)
