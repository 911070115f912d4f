"""Category labels of the analyses and the expressions that assign them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payer category labels: "payer" and "non-payer".
PAYER = "Платящий"
NON_PAYER = "Неплатящий"

# Purchase-frequency tile labels, tile 1 to 3: "high", "medium", "low frequency".
FREQUENCY_LABELS = ("Высокая частота", "Средняя частота", "Низкая частота")

# The main city (Saint Petersburg) and the region around it (Leningrad Oblast).
MAIN_CITY = "Санкт-Петербург"
SURROUNDING_REGION = "Ленинградская область"

# Settlement type of a town.
TOWN = "город"

# Time-on-market buckets as (label, first day, last day), both ends inclusive:
# "month", "quarter", "half a year"; anything else is "more than half a year".
EXPOSITION_PERIODS = (("Месяц", 1, 30), ("Квартал", 31, 90), ("Пол года", 91, 180))
LONGER_EXPOSITION = "Более полугода"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payer_category(payer: Column | str = "payer") -> Column:
    """'Платящий' when payer = 1, otherwise (0, NULL, anything else) 'Неплатящий'."""
    return F.when(_col(payer) == 1, F.lit(PAYER)).otherwise(F.lit(NON_PAYER))


def region(city: Column | str = "city") -> Column:
    """The main city when the locality name equals it exactly, otherwise the region."""
    return F.when(_col(city) == MAIN_CITY, F.lit(MAIN_CITY)).otherwise(F.lit(SURROUNDING_REGION))


def bucket_ranges(
    value: Column | str, ranges: Sequence[tuple[str, float, float]], default: str
) -> Column:
    """Label of the first closed range holding the value; ``default`` otherwise."""
    value = _col(value)
    expr = None
    for label, low, high in ranges:
        cond = value.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def exposition_period(days: Column | str = "days_exposition") -> Column:
    """Time-on-market bucket of a listing's days of exposition."""
    return bucket_ranges(days, EXPOSITION_PERIODS, LONGER_EXPOSITION)


def tile_label(tile: Column | str, labels: Sequence[str] = FREQUENCY_LABELS) -> Column:
    """Map tile numbers 1..len(labels) to their labels."""
    tile = _col(tile)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(tile == i, F.lit(label)) if expr is None else expr.when(tile == i, F.lit(label))
    return expr
