"""Analyses on a few invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.dates import parse_day, valid_time
from marketlens.plans import market
from marketlens.sources.schemas import PURCHASES
from marketlens.sources.store import VersionedTable
from marketlens.streaming import purchases as streams
from tests.conftest import rows_match


@pytest.fixture(scope="module")
def players(spark):
    return spark.createDataFrame([(1, 1, 1), (2, 0, 1), (3, 0, 1), (4, 0, 2)], "id long, payer int, race_id int")


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [(1, 1, "2020-01-01", 10, 10.0), (2, 1, "2020-01-05", 10, 30.0), (3, 1, "2020-01-07", 20, 20.0), (4, 2, "2020-01-02", 99, 0.0)]
    return spark.createDataFrame(rows, "transaction_id long, id long, date string, item_code int, amount double")


@pytest.fixture(scope="module")
def market_tables(spark):
    """Eleven town flats, all alike, that sold after the days at the borders of the buckets."""
    days = [0, 1, 30, 31, 90, 91, 180, 181, 364, 365, None]
    flats = [(i, 1, 1, 50.0, 2, 2.7, 5, 2, 1) for i in range(11)] + [(20, 1, 1, 50.0, 2, 2.7, 5, 2, 1)]
    listings = [(i, dt.date(2018, 1, 1), None if d is None else float(d), 2_000_000.0) for i, d in enumerate(days)]
    listings.append((20, dt.date(2018, 1, 1), 10.0, 1_000_000.0))  # at the price floor, not over it
    return (
        spark.createDataFrame(
            flats, "id long, city_id int, type_id int, total_area double, rooms int, ceiling_height double, floors_total int, floor int, balcony int"
        ),
        spark.createDataFrame(listings, "id long, first_day_exposition date, days_exposition double, last_price double"),
        spark.createDataFrame([(1, "Выборг")], "city_id int, city string"),
        spark.createDataFrame([(1, "город")], "type_id int, type string"),
    )


@pytest.mark.parametrize("analysis", [market.locality_duration_segments])
def test_time_on_market_buckets(market_tables, analysis):
    got = analysis(*market_tables).collect()
    # two listings in each of four buckets; 0 and 365 days, open listings and cheap ones are left out
    assert len(got) == 4
    for row in got:
        values = [v for v in row if isinstance(v, (int, float))]
        assert 2 in values and any(math.isclose(v, 25.0) or math.isclose(v, 0.25) for v in values)


def test_times_and_days_end_with_the_text(spark):
    rows = spark.createDataFrame([("10:00:00", "2024-02-29"), ("10:00:00\n", "2024-02-29\n")], "t string, d string")
    assert [tuple(r) for r in rows.select(valid_time("t"), parse_day("d").isNotNull()).collect()] == [(True, True), (False, False)]


def test_streams_keep_rows_that_arrive_out_of_order(spark, sf001, tmp_path):
    """Four arrival files, the latest quarter first, one for each batch, with a restart in between."""
    from pyspark.sql import Window

    raw = spark.read.schema(PURCHASES).parquet(f"{sf001}/purchases.parquet")
    quarter = F.ntile(4).over(Window.orderBy("received_at"))
    parts = raw.withColumn("_q", quarter).cache()
    for place, q in enumerate((4, 1, 3, 2)):
        parts.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(f"{tmp_path}/src/arrival-{place}")

    def table(name, schema):
        return VersionedTable(spark, f"{tmp_path}/{name}", schema)

    daily, late = table("daily", streams.DAILY_STATE), table("late", streams.LATE_STATE)
    hourly = table("hourly", streams.HOURLY_STATE)
    events, missed = table("events", streams.EVENT_STATE), table("missed", streams.LATE_STATE)
    for seen in ("arrival-[01]", "arrival-*"):
        source = f"{tmp_path}/src/{seen}"
        revenue = streams.stream_daily_revenue(spark, source, daily, late, f"{tmp_path}/c1", files_per_trigger=1)
        shares = streams.stream_hourly_zero_share(spark, source, hourly, f"{tmp_path}/c2", files_per_trigger=1)
        streams.stream_buyer_sessions(spark, source, events, missed, f"{tmp_path}/c3", files_per_trigger=1)

    once = streams.timed_events(raw.dropDuplicates(["transaction_id"])).cache()
    on_time, last_day = once.where(streams.on_time(72)), once.where(streams.on_time(24))
    assert late.read().agg(F.sum("late_rows")).first()[0] == once.count() - on_time.count() > 0
    assert missed.read().agg(F.sum("late_rows")).first()[0] == once.count() - last_day.count()
    assert revenue.agg(F.sum("purchases")).first()[0] == on_time.count()
    assert shares.agg(F.sum("purchases")).first()[0] == last_day.count()
    columns = ["transaction_id", "id", "event_at"]
    rows_match(events.read().select(*columns).collect(), last_day.select(*columns).collect())


def test_core_results_are_written_and_returned_in_order(spark, sf001):
    sales = [r.total_sales for r in jobs.item_popularity(spark, sf001).collect()]
    assert sales == sorted(sales, reverse=True)
    ranks = [(r.publication_rank, r.publication_month) for r in jobs.listing_seasonality(spark, sf001).collect()]
    assert ranks == sorted(ranks)
    ads = [r.total_ads for r in jobs.locality_market_summary(spark, sf001).collect()]
    assert ads == sorted(ads, reverse=True)
    written = {f.rsplit("/", 1)[0] for f in jobs.item_popularity(spark, sf001).inputFiles()}
    assert len(written) == 1 and spark.read.parquet(*written).count() == len(sales)
    assert written.isdisjoint({f.rsplit("/", 1)[0] for f in jobs.item_popularity(spark, sf001).inputFiles()})
    drivers = [r.ad_count for r in jobs.time_on_market_drivers(spark, sf001).collect()]
    assert drivers == [r.ad_count for r in jobs.listing_duration_segments(spark, sf001).collect()]
