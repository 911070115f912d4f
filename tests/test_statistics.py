"""Tests of association, survival and usual prices on a few invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions.distributions import chi_square_tail
from marketlens.operators.joins import attach_values
from marketlens.plans import association, outliers, survival

PLAYERS = "id long, race_id int, class_id string, server string, registration_dt date, payer int"


@pytest.mark.parametrize(
    "x, df, tail",
    # Upper 5%, 1% and 0.1% points from printed tables of the distribution.
    [(3.841459, 1, 0.05), (6.634897, 1, 0.01), (5.991465, 2, 0.05), (16.266236, 3, 0.001), (18.307038, 10, 0.05), (124.342113, 100, 0.05)],
)
def test_chi_square_tail(x, df, tail):
    assert chi_square_tail(x, df) == pytest.approx(tail, rel=1e-5)
    assert chi_square_tail(0.0, df) == 1.0 and chi_square_tail(5000.0, df) < 1e-300


def test_association_of_traits_with_payers(spark):
    day = dt.date(2020, 5, 17)
    # class a: 3 payers of 4, class b: 1 of 4; one server; race 9 is unknown; payer 2 is no answer
    rows = [(i, 1 if i % 2 else 9, "a" if i < 4 else "b", "s", day, int(i in (0, 1, 2, 4))) for i in range(8)]
    rows += [(8, 1, "c", "s", day, 2), (9, 1, "c", "s", day, None), (10, 1, None, None, None, 1)]
    found = {
        r.characteristic: r[1:]
        for r in association.payer_characteristic_tests(
            spark.createDataFrame(rows, PLAYERS), spark.createDataFrame([(1, "orc"), (2, "elf")], "race_id int, race string")
        ).collect()
    }
    # Each of the four cells expects 2 players and has 1 more or less: 4 * 1 / 2 = 2, on one degree of freedom.
    assert found["class"] == (8, 2, pytest.approx(2.0), 1, 0.157299, pytest.approx(0.5))
    assert found["server"] == (8, 1, None, None, None, None)
    assert found["registration_month"] == (8, 1, None, None, None, None)
    assert found["race"] == (5, 1, None, None, None, None)


def test_association_without_players(spark):
    races = spark.createDataFrame([(1, "orc")], "race_id int, race string")
    found = association.payer_characteristic_tests(spark.createDataFrame([], PLAYERS), races).collect()
    assert sorted(tuple(r) for r in found) == sorted((c, 0, 0, None, None, None, None) for c in association.CHARACTERISTICS)


def test_survival_counts_open_listings_until_the_snapshot_day(spark):
    snapshot = survival.SNAPSHOT_DAY
    days = [(10.0, 500), (10.9, 500), (20.0, 500), (30.0, 500), (0.0, 500), (None, 10), (None, 15), (None, 30)]
    flats = spark.createDataFrame([(i, 1, 1) for i in range(len(days))], "id long, city_id int, type_id int")
    listings = spark.createDataFrame(
        [(i, snapshot - dt.timedelta(ago), d, 2e6) for i, (d, ago) in enumerate(days)],
        "id long, first_day_exposition date, days_exposition double, last_price double",
    )
    cities = spark.createDataFrame([(1, "Выборг")], "city_id int, city string")
    towns = spark.createDataFrame([(1, "город")], "type_id int, type string")
    found = [tuple(r)[1:] for r in survival.time_on_market_survival(flats, listings, cities, towns).orderBy("days").collect()]
    # 7 listings reach day 10 and 2 go; the ones open for 10 and 15 days leave the count; of 3 one goes, of 2 one goes
    expected = [(10, 7, 2, 5 / 7), (20, 3, 1, 5 / 7 * 2 / 3), (30, 2, 1, 5 / 7 * 2 / 3 / 2)]
    assert found == [(*e[:3], pytest.approx(e[3])) for e in expected]


PURCHASES = "transaction_id long, id long, item_code int, amount double"


def test_prices_far_over_the_usual(spark):
    rows = [(1, 1, 5, 1.0), (2, 1, 5, 1.0), (3, 1, 5, 100.0), (3, 1, 5, 100.0), (4, 1, 5, 99.0), (5, 1, 6, 900.0), (6, 1, None, 900.0), (7, 1, 5, None)]
    # amounts of item 5, the repeated delivery once: 1, 1, 99, 100
    found = outliers.purchase_price_outliers(spark.createDataFrame(rows, PURCHASES)).collect()
    assert [tuple(r) for r in found] == [(3, 1, 5, 100.0, 1.0, 100.0)]


@pytest.mark.parametrize("limit", [0, 100])
def test_values_reach_rows_of_a_frequent_key(spark, limit):
    rows = spark.range(2000).select(F.col("id").alias("n"), F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key"))
    values = spark.range(0, 3000, 20).select(F.col("id").alias("key"), (F.col("id") * 2).alias("double"))
    found = attach_values(rows, values, "key", limit)
    assert found.count() == 1800 + 100
    assert found.where("double <> key * 2").count() == 0


def test_shares_fall_and_stay_between_zero_and_one(spark, sf001):
    from marketlens import jobs

    by_region = {}
    for r in jobs.time_on_market_survival(spark, sf001).orderBy("region", "days").collect():
        by_region.setdefault(r.region, []).append(r.still_listed_share)
    assert by_region
    for shares in by_region.values():
        assert all(0 <= b <= a <= 1 for a, b in zip(shares, shares[1:])) and not math.isnan(shares[0])
