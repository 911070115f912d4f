"""A monthly price index of flats that compares like with like."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start

FACTORS = ("month", "city_id", "rooms")
# Directions in which the scaled normal equations are flatter than this are undetermined.
FLAT = 1e-11


def _month_effects(sums: Iterable[Row]) -> dict:
    """For each month, its number of listings and its effect against the base month, None if undetermined.

    ``sums`` holds the number of listings and the sums of x, y, xx and xy for all rows, for each
    value of a factor and for each pair of values of two factors; these make up the normal equations.
    """
    # each factor's part of a key is (factor, value); a null value is one like any other
    by_key = {tuple((f, r[f]) for i, f in enumerate(FACTORS) if not r["left_out"] >> (2 - i) & 1): r for r in sums}
    if () not in by_key:  # there are no listings
        return {}
    total = by_key[()]
    x0, y0 = total["x"] / total["n"], total["y"] / total["n"]
    place = {key[0]: i for i, key in enumerate(k for k in by_key if len(k) == 1)}
    size = len(place) + 1
    equations, right = np.zeros((size, size)), np.zeros(size)
    for key, r in by_key.items():
        at = [place[k] for k in key]
        if len(at) == 2:
            equations[at[0], at[1]] = equations[at[1], at[0]] = r["n"]
        elif len(at) == 1:
            equations[at[0], at[0]] = r["n"]
            equations[at[0], -1] = equations[-1, at[0]] = r["x"] - r["n"] * x0
            right[at[0]] = r["y"] - r["n"] * y0
    equations[-1, -1] = max(total["xx"] - total["x"] * x0, 0.0)
    right[-1] = total["xy"] - total["x"] * y0

    diagonal = np.diag(equations)
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1))
    values, vectors = np.linalg.eigh(equations * scale * scale[:, None])
    free, fixed = vectors[:, values <= FLAT], vectors[:, values > FLAT]
    effects = scale * (fixed @ ((fixed.T @ (scale * right)) / values[values > FLAT]))

    listings = {value: by_key[((f, value),)]["n"] for f, value in place if f == "month"}
    base = min(listings, key=lambda m: (-listings[m], m))
    found = {}
    for month, n in listings.items():
        difference = np.zeros(size)
        difference[place["month", month]] += 1
        difference[place["month", base]] -= 1
        scaled = scale * difference
        known = np.linalg.norm(free.T @ scaled) <= 1e-6 * np.linalg.norm(scaled)
        found[month] = (n, float(difference @ effects) if known else None)
    return found


def flat_price_index(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Price level of each month of publication, 100 in the month with most listings (the earliest among ties).

    The logarithm of the price per square metre is explained by least squares with an effect of
    each month, locality and number of rooms and a slope for the logarithm of the area, so a
    changed mix of flats does not pass for a price change.  ``price_index`` is null where the data
    do not tell a month's effect, as for one whose localities occur in no other month.  Listings
    without locality, day of publication, positive area or positive price are left out.

    Spark sums up the listings by pairs of month, locality and rooms; only these sums, whose number
    depends on the months and localities and not on the listings, reach the driver.
    """
    kept = flats.join(listings, "id").where(
        F.col("city_id").isNotNull() & F.col("first_day_exposition").isNotNull() & (F.col("total_area") > 0) & (F.col("last_price") > 0)
    )
    x = F.log("total_area")
    rows = kept.select(month_start("first_day_exposition").alias("month"), "city_id", "rooms", x.alias("x"), (F.log("last_price") - x).alias("y"))
    cells = rows.groupBy(*FACTORS).agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy")
    )
    month, city, rooms = (F.col(f) for f in FACTORS)
    sets = [[month, city], [month, rooms], [city, rooms], [month], [city], [rooms], []]
    sums = cells.groupingSets(sets, month, city, rooms).agg(
        F.grouping_id().alias("left_out"), *(F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "xy"))
    )
    effects = _month_effects(sums.collect())
    result = [(m, n, None if effect is None else float(100 * np.exp(effect))) for m, (n, effect) in sorted(effects.items())]
    return flats.sparkSession.createDataFrame(result, "month date, listings long, price_index double")
