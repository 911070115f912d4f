"""Invariants across analyses, independence from the partition count, and the shape of the plans."""

from __future__ import annotations

import inspect
import math

import pytest

from marketlens import jobs, operator_jobs
from tests.conftest import rows_match

# Jobs that write tables or run streams; their plans are checked through the analyses they reuse.
WRITERS = {
    "purchases_clean_load",
    "purchases_merge_upsert",
    "listings_enriched_load",
    "game_report_run",
    "property_report_run",
    "purchases_stream_ingest",
    "stream_daily_revenue",
    "stream_payer_activity",
    "stream_item_popularity",
    "stream_buyer_sessions",
    "stream_hourly_zero_share",
    "stream_listing_publications",
    "iterative_outlier_trim",
}


def test_the_two_payer_formulations_agree(spark, sf001):
    rows_match(jobs.payer_activity(spark, sf001).collect(), jobs.payer_activity_distinct(spark, sf001).collect())


def test_duration_segment_shares_add_up_to_100(spark, sf001):
    shares = [r.ad_share for r in jobs.listing_duration_segments(spark, sf001).collect()]
    assert math.isclose(sum(shares), 100.0, rel_tol=1e-9)


def test_monthly_race_funnel_adds_up_to_the_whole_period(spark, sf001):
    whole = {}
    for r in jobs.race_activity(spark, sf001).collect():
        if r.total_registered > 0:
            w = whole.setdefault(r.race, [0, 0, 0, 0.0])
            w[0] += r.total_registered
            w[1] += r.paying_users or 0
            w[2] += r.total_purchases
            w[3] += r.total_spent or 0.0
    months = {}
    for r in jobs.race_activity_by_month(spark, sf001).collect():
        m = months.setdefault(r.race, [0, 0, 0, 0.0])
        m[0] += r.registered
        m[1] += r.buyers
        m[2] += r.purchases
        m[3] += r.total_spent or 0.0
    assert sorted(whole) == sorted(months)
    for race, w in whole.items():
        assert months[race][:3] == w[:3], race
        assert math.isclose(months[race][3], w[3], rel_tol=1e-9), race


def test_locality_months_add_up_to_the_locality_total(spark, sf001):
    totals, listed = {}, {}
    for r in jobs.locality_seasonality(spark, sf001).collect():
        totals[r.city_id] = totals.get(r.city_id, 0) + r.publications
        listed[r.city_id] = r.locality_listings
        assert 1 <= r.month <= 12
    assert totals == listed
    assert all(n >= 50 for n in listed.values())


def test_race_counts_add_up_to_known_players(spark, sf001, duck_sf001):
    by_race = jobs.payer_share_by_race(spark, sf001).collect()
    known = duck_sf001.sql(
        "SELECT count(*) FROM players WHERE race_id IN (SELECT race_id FROM races)"
    ).fetchall()[0][0]
    assert sum(r.total_users for r in by_race) == known


@pytest.mark.parametrize("name", ["purchase_frequency", "item_amount_quantiles", "buyer_sessions", "item_pair_copurchase"])
def test_results_do_not_depend_on_the_partition_count(spark, sf001, name):
    job = getattr(jobs, name)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    rows_match(few, many)


def _read_only_jobs():
    found = {}
    for module in (jobs, operator_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = fn.__module__ == module.__name__ and not name.startswith("_")
            if public and params[:2] == ["spark", "root"] and name not in WRITERS:
                found[name] = fn
    return found


@pytest.mark.parametrize("name", sorted(_read_only_jobs()))
def test_plans_have_no_row_python_udf_and_no_cartesian_product(spark, data_dir, name):
    import os

    df = _read_only_jobs()[name](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
