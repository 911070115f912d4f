"""The price index against a dense least-squares fit with one column for each effect."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from marketlens.plans.price_index import flat_price_index
from marketlens.sources.tables import read_table

FLATS = "id long, city_id int, rooms int, total_area double"
LISTINGS = "id long, first_day_exposition date, last_price double"


def _dense(rows):
    """Month -> (listings, index) of rows (month, city, rooms, area, price), without a check of what is determined."""
    levels = sorted({(i, r[i]) for r in rows for i in range(3)}, key=str)
    columns = [[float(r[i] == v) for r in rows] for i, v in levels] + [[math.log(r[3]) for r in rows]]
    effects = np.linalg.lstsq(np.array(columns).T, np.array([math.log(r[4] / r[3]) for r in rows]), rcond=None)[0]
    months = {v: (sum(r[0] == v for r in rows), effects[k]) for k, (i, v) in enumerate(levels) if i == 0}
    base = min(months, key=lambda m: (-months[m][0], m))
    return {m: (n, 100 * math.exp(e - months[base][1])) for m, (n, e) in months.items()}


def _index(spark, rows):
    flats = spark.createDataFrame([(i, r[1], r[2], r[3]) for i, r in enumerate(rows)], FLATS)
    listings = spark.createDataFrame([(i, r[0], r[4]) for i, r in enumerate(rows)], LISTINGS)
    return {r.month: (r.listings, r.price_index) for r in flat_price_index(flats, listings).collect()}


def _same(got, expected):
    assert got.keys() == expected.keys()
    for month, (n, index) in expected.items():
        assert got[month][0] == n
        assert got[month][1] == (None if index is None else pytest.approx(index, rel=1e-6))


def test_index_of_made_up_flats(spark):
    rnd = random.Random(8)
    rows = [
        (dt.date(2020, rnd.randint(1, 9), 1), rnd.randint(1, 5), rnd.choice([None, 1, 2, 3]), rnd.uniform(20, 90), rnd.uniform(1e6, 9e6))
        for _ in range(300)
    ]
    expected = _dense(rows)
    # a month whose only locality occurs in no other month
    apart = [(dt.date(2021, 1, 1), 99, 2, 40.0 + i, 3e6) for i in range(4)]
    left_out = [(dt.date(2021, 2, 1), None, 1, 40.0, 3e6), (dt.date(2021, 2, 1), 1, 1, 0.0, 3e6), (dt.date(2021, 2, 1), 1, 1, 40.0, None)]
    got = _index(spark, rows + apart + left_out)
    assert got.pop(dt.date(2021, 1, 1)) == (4, None)
    assert max(got.values())[1] == pytest.approx(100)
    full = _dense(rows + apart)
    _same(got, {m: full[m] for m in expected})

    dearer = [(*r[:4], r[4] * 7 if r[1] == 3 else r[4]) for r in rows]
    _same(_index(spark, dearer), expected)
    assert _index(spark, rows[:1]) == {rows[0][0]: (1, pytest.approx(100))}


def test_index_without_listings(spark):
    assert flat_price_index(spark.createDataFrame([], FLATS), spark.createDataFrame([], LISTINGS)).collect() == []


def test_index_of_a_snapshot(spark, data_dir, snapshots):
    rows = snapshots("sf0.01").sql(
        "SELECT date_trunc('month', first_day_exposition)::DATE, city_id, rooms, total_area, last_price "
        "FROM flats JOIN listings USING (id) WHERE city_id IS NOT NULL AND total_area > 0 AND last_price > 0"
    ).fetchall()
    flats, listings = (read_table(spark, os.path.join(data_dir, "sf0.01"), t) for t in ("flats", "listings"))
    got = {r.month: (r.listings, r.price_index) for r in flat_price_index(flats, listings).collect()}
    expected = _dense(rows)
    _same(got, {m: (n, None if got[m][1] is None else index) for m, (n, index) in expected.items()})
    assert sum(index is not None for _, index in got.values()) > len(got) / 2
