"""Laws of the clean-table loads, the upsert, the atomic commits and the streams.

Inputs are small purchase tables built here: real-looking rows with copies,
invalid days and times, NULL and negative amounts and late deliveries, all made
up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.plans import loads, reports
from marketlens.sources.schemas import PURCHASES
from marketlens.sources.store import VersionedTable
from marketlens.streaming import purchases as streams
from tests.conftest import rows_match

UTC = dt.timezone.utc


def _row(tx, player, day, time, item, amount, received):
    return (tx, player, day, time, item, amount, None, received)


def made_up_purchases():
    """Deliveries over five receipt days; each tuple follows the purchases schema."""
    rows = []
    rnd = random.Random(11)
    tx = 1000
    for d in range(5):
        day = dt.date(2024, 3, 1 + d)
        for _ in range(40):
            tx += 1
            hour, minute = rnd.randrange(24), rnd.randrange(60)
            event = dt.datetime(day.year, day.month, day.day, hour, minute, 7, tzinfo=UTC)
            received = event + dt.timedelta(seconds=rnd.randrange(1, 90))
            amount = rnd.choice([0.0, 1.5, 20.0, 300.25])
            rows.append(_row(tx, rnd.randrange(1, 9), day.isoformat(), f"{hour:02d}:{minute:02d}:07",
                             rnd.choice([1, 2, 6534, 9999]), amount, received))
    # Copies of three transactions, identical to their first delivery.
    rows += [rows[3], rows[3], rows[77], rows[150]]
    base = dt.datetime(2024, 3, 2, 12, 0, tzinfo=UTC)
    rows += [
        _row(1, 3, "2024-02-30", "10:00:00", 1, 5.0, base),  # not a calendar day
        _row(2, 3, None, "10:00:00", 1, 5.0, base),
        _row(3, 3, "2024-03-02", "24:00:00", 1, 5.0, base),  # hour out of range
        _row(4, 3, "2024-03-02", None, 1, 5.0, base),
        _row(5, 3, "2024-03-02", "10:00:00", 1, None, base),
        _row(6, 3, "2024-03-02", "10:00:00", 1, -2.0, base),
        _row(7, 3, "2024-03-02", "10:00:00", None, 2.0, base),
        _row(7, 3, "2024-03-02", "10:00:00", None, 2.0, base),  # an invalid copy stays twice
        # Received four days after the event: on time for the clean table, late for the streams.
        _row(8, 4, "2024-03-01", "09:00:00", 2, 7.0, dt.datetime(2024, 3, 5, 9, 30, tzinfo=UTC)),
    ]
    return rows


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(made_up_purchases(), PURCHASES)


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def _tables(spark, folder, name):
    clean = VersionedTable(spark, f"{folder}/{name}/clean", loads.CLEAN_PURCHASES)
    quarantine = VersionedTable(spark, f"{folder}/{name}/quarantine", loads.QUARANTINE)
    return clean, quarantine


def test_clean_load_reasons_and_rerun(spark, raw, folder):
    clean, quarantine = _tables(spark, folder, "load")
    first = sorted(loads.load_clean_purchases(raw, clean, quarantine).collect())
    reasons = sorted(r.reason for r in quarantine.read().collect())
    assert reasons == sorted(
        ["bad_date", "bad_date", "bad_time", "bad_time", "null_amount", "negative_amount", "null_item", "null_item"]
    )
    assert len(first) == 201
    assert len({r.transaction_id for r in first}) == len(first)
    again = sorted(loads.load_clean_purchases(raw, clean, quarantine).collect())
    assert again == first
    assert clean.part_names() == [f"2024-03-0{d}" for d in range(1, 6)]


def test_merging_daily_batches_in_any_order_equals_the_load(spark, raw, folder):
    from pyspark.sql import functions as F

    expected_clean, expected_q = _tables(spark, folder, "load")
    expected = loads.load_clean_purchases(raw, expected_clean, expected_q).collect()

    clean, quarantine = _tables(spark, folder, "merge")
    by_day = raw.withColumn("_d", F.to_date("received_at"))
    days = sorted(r[0] for r in by_day.select("_d").distinct().collect())
    random.Random(3).shuffle(days)
    for day in days:
        batch = by_day.where(F.col("_d") == F.lit(day)).drop("_d")
        loads.merge_purchase_batch(batch, clean, quarantine, f"received:{day}")
    rows_match(clean.read().collect(), expected)
    assert quarantine.read().count() == expected_q.read().count()

    # Merging a batch again changes nothing.
    before = clean.manifest()["commit"]
    batch = by_day.where(F.col("_d") == F.lit(days[0])).drop("_d")
    loads.merge_purchase_batch(batch, clean, quarantine, f"received:{days[0]}")
    assert clean.manifest()["commit"] == before
    rows_match(clean.read().collect(), expected)


def test_first_merge_writes_its_rows_without_comparing_them(spark, raw, folder, monkeypatch):
    """Nothing is committed that they could be compared with, so no copy of them is stored on the way."""
    clean, quarantine = _tables(spark, folder, "first")
    monkeypatch.setattr(loads, "materialize", None)
    merged = loads.merge_purchase_batch(raw, clean, quarantine, "first").collect()
    rows_match(merged, loads.load_clean_purchases(raw, *_tables(spark, folder, "whole")).collect())


def test_stream_batches_are_kept_while_they_are_handled(spark, folder):
    batch = spark.createDataFrame([(1, dt.datetime(2024, 3, 1)), (1, dt.datetime(2024, 3, 1)), (2, dt.datetime(2024, 3, 2))], "transaction_id long, event_at timestamp")
    handled = []
    handle = streams.once_per_transaction(
        lambda rows, _: handled.append((rows.storageLevel.useDisk, rows.count())), VersionedTable(spark, f"{folder}/seen", streams.SEEN_STATE)
    )
    handle(batch, 0)
    handle(batch.unionAll(batch.withColumn("transaction_id", F.lit(3))), 1)
    assert handled == [(True, 2), (True, 1)]


def test_merging_a_fuller_batch_adds_its_other_rows(spark, raw, folder):
    expected_clean, expected_q = _tables(spark, folder, "load")
    expected = loads.load_clean_purchases(raw, expected_clean, expected_q).collect()
    clean, quarantine = _tables(spark, folder, "fuller")
    for batch in (raw.where("transaction_id % 2 = 0"), raw):
        loads.merge_purchase_batch(batch, clean, quarantine, "day")
    rows_match(clean.read().collect(), expected)
    assert quarantine.read().count() == expected_q.read().count()


def test_revenue_history_up_to_a_date_is_what_was_known_then(spark, raw):
    from pyspark.sql import functions as F

    full = sorted(loads.daily_revenue_history(raw).collect())
    middle = full[len(full) // 2].known_from
    then = loads.daily_revenue_history(raw.unionAll(raw).where(F.to_date("received_at") <= F.lit(middle))).collect()
    expected = [
        (r.day, r.known_from, None if r.known_until is None or r.known_until >= middle else r.known_until, *r[3:])
        for r in full
        if r.known_from <= middle
    ]
    rows_match(then, expected)


def test_report_plans_no_finished_analysis_again(spark, folder):
    planned = []

    def analysis(tables):
        planned.append(1)
        return tables["t"]

    for _ in range(2):
        rows = reports.run_report(spark, {"t": spark.range(7)}, {"numbers": analysis}, f"{folder}/report").collect()
        assert [tuple(r) for r in rows] == [("numbers", 7)]
    assert len(planned) == 1


def test_upsert_replaces_rows_and_stop_leaves_table_unchanged(spark, raw, folder, monkeypatch):
    clean, quarantine = _tables(spark, folder, "upsert")
    loads.load_clean_purchases(raw, clean, quarantine)
    before = sorted(clean.read().collect())
    changed = [list(r) for r in made_up_purchases()[:2]]
    for r in changed:
        r[5] = 999.0
    batch = spark.createDataFrame([tuple(r) for r in changed], PURCHASES)

    # A stop after the data is written but before the commit is published.
    def stop(*args, **kwargs):
        raise KeyboardInterrupt("stopped")

    monkeypatch.setattr(type(clean._fs), "write_new", stop)
    with pytest.raises(KeyboardInterrupt):
        loads.merge_purchase_batch(batch, clean, quarantine, "replay")
    monkeypatch.undo()
    assert sorted(clean.read().collect()) == before

    after = loads.merge_purchase_batch(batch, clean, quarantine, "replay").collect()
    assert len(after) == len(before)
    amounts = {r.transaction_id: r.amount for r in after}
    assert all(amounts[r[0]] == 999.0 for r in changed)


def _write_arrivals(spark, raw, source, parts):
    """Split deliveries into Parquet files by receipt day, ``parts`` groups of days, one folder each."""
    from pyspark.sql import functions as F

    by_day = raw.withColumn("_d", F.to_date("received_at"))
    days = sorted(r[0] for r in by_day.select("_d").distinct().collect())
    groups = [days[i::parts] for i in range(parts)]
    for i, group in enumerate(groups):
        chunk = by_day.where(F.col("_d").isin(group)).drop("_d")
        chunk.coalesce(1).write.parquet(f"{source}/arrival-{i}")
    return [f"{source}/arrival-{i}" for i in range(parts)]


def test_stream_ingest_restarts_without_loss_or_repeat(spark, raw, folder):
    expected_clean, expected_q = _tables(spark, folder, "load")
    expected = loads.load_clean_purchases(raw, expected_clean, expected_q).collect()

    arrivals = _write_arrivals(spark, raw, f"{folder}/src", 3)
    clean, quarantine = _tables(spark, folder, "stream")
    checkpoint = f"{folder}/stream/_checkpoint"
    # First run sees the first two arrivals, the restarted run the rest.
    streams.ingest_purchases(spark, f"{folder}/src/arrival-[01]", clean, quarantine, checkpoint, files_per_trigger=1)
    partial = clean.read().count()
    assert 0 < partial < len(expected)
    streams.ingest_purchases(spark, f"{folder}/src/arrival-*", clean, quarantine, checkpoint, files_per_trigger=1)
    rows_match(clean.read().collect(), expected)
    assert quarantine.read().count() == expected_q.read().count()
    assert len(arrivals) == 3


def test_stream_ingest_sorts_no_rows_before_copies_meet(spark, raw, folder, monkeypatch):
    """A task may read far more rows than it can hold, so it passes them on as they are."""
    plans = []
    commit = VersionedTable.commit

    def noted(table, df, *args, **kwargs):
        if table.schema == loads.CLEAN_PURCHASES:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return commit(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "commit", noted)
    _write_arrivals(spark, raw, f"{folder}/src", 1)
    streams.ingest_purchases(spark, f"{folder}/src/arrival-*", *_tables(spark, folder, "plan"), f"{folder}/plan/_checkpoint")
    assert len(plans) == 1
    before_shuffle = next(steps for steps in plans[0].split("Exchange") if "InMemoryTableScan" in steps)
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_stream_ingest_keeps_one_row_of_each_id_and_of_those_without(spark, folder):
    base = dt.datetime(2024, 3, 2, 12, 0, tzinfo=UTC)
    # Made up for the test: copies that differ, rows without an id, and a copy in the second batch.
    batches = [
        [
            _row(1, 3, "2024-03-02", "10:00:00", 1, 5.0, base),
            _row(1, 3, "2024-03-01", "10:00:00", 1, 6.0, base),
            _row(None, 4, "2024-03-02", "11:00:00", 1, 7.0, base),
            _row(None, 4, "2024-03-02", "11:00:00", 1, 7.0, base),
            _row(2, None, "2024-03-02", "11:00:00", 1, 8.0, None),
        ],
        [_row(2, None, "2024-03-02", "11:00:00", 1, 8.0, None), _row(3, 3, "2024-03-02", "10:00:00", 1, -5.0, base)],
    ]
    clean, quarantine = _tables(spark, folder, "ids")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PURCHASES).coalesce(1).write.parquet(f"{folder}/src/arrival-{i}")
        streams.ingest_purchases(spark, f"{folder}/src/arrival-*", clean, quarantine, f"{folder}/ids/_checkpoint")
    found = clean.read().select("transaction_id", "amount").collect()
    assert sorted((r[0] or 0) for r in found) == [0, 1, 2]
    assert {r.amount for r in found} <= {5.0, 6.0, 7.0, 8.0}
    assert [r.reason for r in quarantine.read().collect()] == ["negative_amount"]


def test_stream_daily_revenue_leaves_out_late_rows_and_replays_once(spark, raw, folder):
    from pyspark.sql import functions as F

    _write_arrivals(spark, raw, f"{folder}/src", 2)
    state = VersionedTable(spark, f"{folder}/daily/state", streams.DAILY_STATE)
    late = VersionedTable(spark, f"{folder}/daily/late", streams.LATE_STATE)
    result = streams.stream_daily_revenue(
        spark, f"{folder}/src/arrival-*", state, late, f"{folder}/daily/_checkpoint", files_per_trigger=1
    )
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("purchases", raw.toPandas())
    expected = con.sql(streams.STREAM_DAILY_REVENUE_SQL).fetchall()
    rows_match(result.collect(), expected)
    assert [tuple(r) for r in late.read().collect()] == [(dt.date(2024, 3, 1), 1)]

    # Folding a batch whose tag is already committed adds nothing.
    again = state.read().withColumn("rows", F.lit(100).cast("long"))
    streams.fold(state, again, ["day", "id"], ["rows", "revenue", "amounts"], F.date_format("day", "yyyy-MM-dd"), "batch:0")
    rows_match(streams.daily_revenue_view(state.read()).collect(), expected)


def test_folds_append_and_compaction_keeps_the_sums(spark, folder):
    from pyspark.sql import functions as F

    state = VersionedTable(spark, f"{folder}/fold/state", streams.LATE_STATE)
    partials = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 2), (dt.date(2024, 3, 2), 5), (dt.date(2024, 4, 1), 1)], streams.LATE_STATE
    )
    part = F.date_format("day", "yyyy-MM")
    for batch in range(7):
        streams.fold(state, partials, ["day"], ["late_rows"], part, f"batch:{batch}", compact_after=3)
    streams.fold(state, partials, ["day"], ["late_rows"], part, "batch:6", compact_after=3)  # a replay
    assert all(len(folders) <= 3 for folders in state.manifest()["parts"].values())
    got = sorted(tuple(r) for r in streams.totals(state.read(), ["day"], ["late_rows"]).collect())
    assert got == [(dt.date(2024, 3, 1), 14), (dt.date(2024, 3, 2), 35), (dt.date(2024, 4, 1), 7)]
