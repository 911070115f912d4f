"""Tail probabilities that Spark SQL has no function for, for results of a few rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def chi_square_tail(x: float, df: int) -> float:
    """Probability that a chi-square variable with ``df`` >= 1 degrees of freedom is at least ``x``.

    For whole degrees of freedom the tail is a finite sum over h = x / 2, with powers 0, 1, 2, ...
    if ``df`` is even, and 1/2, 3/2, ... on top of erfc(sqrt(h)) if it is odd.
    """
    if x <= 0:
        return 1.0
    h = x / 2
    start = df % 2 / 2
    terms = [math.exp(-h + p * math.log(h) - math.lgamma(p + 1)) for p in np.arange(start, df / 2, 1.0)]
    return min(1.0, math.fsum([math.erfc(math.sqrt(h)) if df % 2 else 0.0, *terms]))


@pandas_udf(DoubleType())
def chi_square_tails(x: pd.Series, df: pd.Series) -> pd.Series:
    """``chi_square_tail`` for each row; null where either value is."""
    known = x.notna() & df.notna()
    return pd.Series([chi_square_tail(a, int(b)) if k else None for a, b, k in zip(x, df, known)], dtype="float64")
