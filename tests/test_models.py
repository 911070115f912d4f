"""Models on invented rows with a known pattern, and on rows that the fit did not see."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.models import payers, sale_time

DAY = dt.date(2018, 1, 1)
FLATS = (
    "id long, city_id int, type_id int, total_area double, rooms int, ceiling_height double, floors_total int, living_area double, floor int, "
    "is_apartment int, open_plan int, kitchen_area double, balcony int, airports_nearest double, parks_around3000 int, ponds_around3000 int"
)
LISTINGS = "id long, first_day_exposition date, days_exposition double, last_price double"


def flat(i, city=1, area=50.0, rooms=2, ceiling=2.7):
    return (i, city, 1, area, rooms, ceiling, 9, 30.0, 3, 0, 0, 10.0, 1, 20_000.0, 1, 1)


def test_propensities_follow_purchases_and_hold_for_unseen_players(spark):
    rng = np.random.default_rng(5)
    often = rng.random(6000) < 0.5
    pays = rng.random(6000) < np.where(often, 0.6, 0.1)
    players = spark.createDataFrame(
        [(i, "a" if i % 2 else None, "s", 1, int(p) if i % 50 else None) for i, p in enumerate(pays)], "id long, class_id string, server string, race_id int, payer int"
    )
    bought = spark.createDataFrame([(i, i % 7, 5.0) for i, o in enumerate(often) for _ in range(20 if o else 1)], "id long, item_code int, amount double")
    scored = payers.payer_propensity_model(players, bought)
    means = scored.where("held_out").groupBy(F.col("id").isin([int(i) for i in np.flatnonzero(often)])).agg(F.avg("propensity"))
    found = {r[0]: r[1] for r in means.collect()}
    assert found[True] == pytest.approx(0.6, abs=0.05) and found[False] == pytest.approx(0.1, abs=0.05)
    assert scored.count() == 6000 and scored.where("propensity IS NULL OR propensity NOT BETWEEN 0 AND 1").count() == 0
    bands = payers.payer_propensity_calibration(scored).collect()
    assert sum(b.players for b in bands) == scored.where("held_out AND payer IS NOT NULL").count()
    assert all(abs(b.propensity - b.payer_share) < 0.1 for b in bands if b.players > 200)


@pytest.mark.parametrize("payer, share", [(None, 0.5), (1, 1.0)])
def test_propensities_without_both_kinds_of_players(spark, payer, share):
    players = spark.createDataFrame([(i, "a", "s", 1, payer) for i in range(20)], "id long, class_id string, server string, race_id int, payer int")
    none = spark.createDataFrame([], "id long, item_code int, amount double")
    assert {r.propensity for r in payers.payer_propensity_model(players, none).collect()} == {share}


def test_prices_of_unseen_listings(spark, sf001):
    """The model halves the variance that the general level leaves, and covers listings without a flat."""
    found = jobs.flat_price_model(spark, sf001)
    assert found.count() == spark.read.parquet(os.path.join(sf001, "listings.parquet")).count()
    assert found.where("predicted_price_per_sq_m IS NULL OR predicted_price_per_sq_m <= 0").count() == 0
    level = found.where("NOT held_out").agg(F.median("price_per_sq_m")).first()[0]
    errors = found.where("held_out AND price_per_sq_m > 0").agg(
        F.avg(F.abs(F.log(F.col("price_per_sq_m") / F.col("predicted_price_per_sq_m")))), F.avg(F.abs(F.log(F.col("price_per_sq_m") / level)))
    )
    by_model, by_level = errors.first()
    assert by_model < 0.8 * by_level


def test_sale_times_with_listings_still_open(spark):
    """Exponential times with mean 100 or 300 days by locality, seen for up to 200 days."""
    rng = np.random.default_rng(3)
    slow = np.arange(8000) % 2
    days = np.ceil(rng.exponential(np.where(slow, 300, 100)))
    ago = rng.integers(1, 200, 8000)
    flats = spark.createDataFrame([flat(i, int(s) + 1) for i, s in enumerate(slow)], FLATS)
    listings = [(i, sale_time.SNAPSHOT_DAY - dt.timedelta(int(a)), float(d) if d <= a else None, 1e6) for i, (d, a) in enumerate(zip(days, ago))]
    cities = spark.createDataFrame([(1, "A"), (2, "B")], "city_id int, city string")
    found = sale_time.listing_sale_time_model(flats, spark.createDataFrame(listings, LISTINGS), cities)
    assert found.count() == sum(d > a for d, a in zip(days, ago))
    # The median of an exponential time is ln 2 times its mean, and so is the median of what is left of it.
    for i, mean in enumerate((100, 300)):
        typical, left = found.where(F.col("id") % 2 == i).agg(F.avg("typical_days"), F.avg(F.col("predicted_days") - F.col("open_days"))).first()
        assert typical == pytest.approx(np.log(2) * mean, rel=0.2) and left == pytest.approx(np.log(2) * mean, rel=0.25)


def test_sale_times_when_nothing_was_sold(spark):
    listings = spark.createDataFrame([(i, DAY, None, 1e6) for i in range(5)], LISTINGS)
    cities = spark.createDataFrame([(1, "A")], "city_id int, city string")
    found = sale_time.listing_sale_time_model(spark.createDataFrame([flat(i) for i in range(5)], FLATS), listings, cities)
    assert [r.predicted_days for r in found.collect()] == [None] * 5


@pytest.mark.parametrize("model", ["payer_propensity_model", "item_recommendations", "flat_price_model", "listing_sale_time_model", "flat_kmeans_segments"])
def test_models_take_odd_tables(spark, odd, model):
    assert getattr(jobs, model)(spark, odd).count() > 0
