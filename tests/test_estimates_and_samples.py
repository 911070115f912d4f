"""Analyses whose output is an estimate, a sample or an iteration, checked against exact values."""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right

import pytest

from marketlens import jobs

SNAPSHOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_item_buyers_within_five_percent_and_exact_when_small(spark, data_dir, snapshots, snapshot):
    got = {r.item_code: r for r in jobs.approx_item_buyers(spark, os.path.join(data_dir, snapshot)).collect()}
    exact = snapshots(snapshot).sql(
        "SELECT item_code, count(*), count(DISTINCT id) FROM purchases WHERE item_code IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {code for code, _, _ in exact}
    for code, sales, buyers in exact:
        assert got[code].sales == sales
        if buyers < 100:
            assert got[code].approx_buyers == buyers
        else:
            assert abs(got[code].approx_buyers - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_daily_buyers_within_three_percent(spark, data_dir, snapshots, snapshot):
    got = {r.day: r for r in jobs.approx_daily_buyers(spark, os.path.join(data_dir, snapshot)).collect()}
    exact = snapshots(snapshot).sql(
        "SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, count(*), count(DISTINCT id) FROM purchases "
        "WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL "
        "GROUP BY 1"
    ).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for day, rows, buyers in exact:
        assert got[day].purchases == rows
        assert abs(got[day].approx_buyers - buyers) <= 0.03 * buyers


def _rank_ok(sorted_values, value, p, slack):
    n = len(sorted_values)
    target = max(math.ceil(p * n), 1)
    first = bisect_left(sorted_values, value) + 1
    last = bisect_right(sorted_values, value)
    assert last >= first, f"{value} is not an input value"
    return first - slack <= target <= last + slack


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_amount_quantiles_rank_error(spark, data_dir, snapshots, snapshot):
    got = sorted((r.p, r.amount) for r in jobs.approx_amount_quantiles(spark, os.path.join(data_dir, snapshot)).collect())
    values = [v for (v,) in snapshots(snapshot).sql("SELECT amount FROM purchases WHERE amount IS NOT NULL ORDER BY 1").fetchall()]
    assert [p for p, _ in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    assert [a for _, a in got] == sorted(a for _, a in got)
    for p, amount in got:
        assert _rank_ok(values, amount, p, 0.001 * len(values))


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_locality_price_quantiles_rank_error(spark, data_dir, snapshots, snapshot):
    got = jobs.approx_locality_price_quantiles(spark, os.path.join(data_dir, snapshot)).collect()
    rows = snapshots(snapshot).sql(
        "SELECT c.city, a.last_price / NULLIF(f.total_area, 0) AS x FROM flats f JOIN listings a ON a.id = f.id "
        "JOIN localities c ON c.city_id = f.city_id"
    ).fetchall()
    by_city: dict[str, list[float]] = {}
    for city, x in rows:
        if x is not None:
            by_city.setdefault(city, []).append(x)
    assert {r.city for r in got} == set(by_city)
    for r in got:
        values = sorted(by_city[r.city])
        assert r.n == len(values)
        slack = max(0.01 * len(values), 1)
        assert _rank_ok(values, r.p50, 0.5, slack) and _rank_ok(values, r.p90, 0.9, slack)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_sample_takes_the_stated_fraction_of_every_locality(spark, data_dir, snapshots, snapshot):
    root = os.path.join(data_dir, snapshot)
    first = jobs.sample_listings_by_locality(spark, root).collect()
    again = jobs.sample_listings_by_locality(spark, root).collect()
    assert sorted(r.id for r in first) == sorted(r.id for r in again)
    sizes = dict(
        snapshots(snapshot).sql(
            "SELECT c.city, count(*) FROM flats f JOIN listings a ON a.id = f.id "
            "JOIN localities c ON c.city_id = f.city_id GROUP BY 1"
        ).fetchall()
    )
    taken: dict[str, int] = {}
    for r in first:
        taken[r.city] = taken.get(r.city, 0) + 1
    assert taken == {city: math.ceil(0.01 * n) for city, n in sizes.items()}
    assert len({r.id for r in first}) == len(first)


def test_iterative_trim_matches_a_brute_force_loop(spark, data_dir, snapshots):
    rows = snapshots("odd").sql("SELECT id, total_area, rooms, balcony, ceiling_height FROM flats").fetchall()

    def pct(values, p):
        values = sorted(v for v in values if v is not None)
        return values[max(math.ceil(p * len(values)), 1) - 1] if values else None

    current, rounds = rows, 0
    while True:
        rounds += 1
        hi = [pct([r[i] for r in current], 0.99) for i in range(1, 5)]
        lo = pct([r[4] for r in current], 0.01)
        kept = [
            r
            for r in current
            if all(r[i] is not None and hi[i - 1] is not None and r[i] < hi[i - 1] for i in range(1, 5))
            and lo is not None
            and r[4] > lo
        ]
        if len(kept) == len(current) or not kept:
            break
        current = kept
    got = jobs.iterative_outlier_trim(spark, os.path.join(data_dir, "odd")).collect()
    assert sorted(r.id for r in got) == sorted(r[0] for r in kept)
    assert {r.rounds for r in got} <= {rounds}
