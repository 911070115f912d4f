"""Structured Streaming jobs over purchase deliveries and new listings.

Every job reads its source as a file stream with the declared schema and keeps
its progress in a checkpoint folder.  Repeated deliveries are dropped by an
anti-join with the table of transaction ids handled so far, so rows count once
in whatever order they arrive.

Each micro-batch is then folded, in ``foreachBatch``, into a state table of
additive partial sums keyed by the result's grouping (for example one row per
event day and player).  The fold appends the batch's sums and commits
atomically with the batch id as a tag, so a batch replayed after a restart is
recognised and skipped: no row is lost or counted twice.  Parts that collect
many appended files are compacted.  The current result is an ordinary
aggregate over the state table, so it reflects every batch committed so far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.functions.dates import event_time, month_start, parse_day, utc_day, utc_hour_start, valid_time
from marketlens.functions.ratios import ratio
from marketlens.plans.buyers import session_summary
from marketlens.plans.game import item_popularity_from_pairs, payer_activity_from_totals
from marketlens.plans.loads import (
    CLEAN_PURCHASES,
    QUARANTINE,
    clean_purchases,
    event_day,
    flag_purchases,
    quarantined_purchases,
)
from marketlens.sources.schemas import LISTINGS, PURCHASES
from marketlens.sources.store import VersionedTable

# Files in a micro-batch unless a job names another number, so that a backlog is taken in steps.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``source`` (a folder or a glob) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(source)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    """Process everything available now in micro-batches and stop; resumes from ``checkpoint``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        # The batch is used by several actions; keep it instead of recomputing the source and state.
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


SEEN_STATE = StructType([StructField("transaction_id", LongType())])


def once_per_transaction(handle: Callable[[DataFrame, int], None], seen: VersionedTable) -> Callable[[DataFrame, int], None]:
    """``handle`` for the rows of each batch whose transaction has not been handled before.

    The ids handled so far are kept per event day and only read for the days of a batch, so
    deliveries may arrive in any order and however late.  They are stored after ``handle`` is done;
    a batch that is replayed after a stop meets the same rows again.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch:{batch_id}"
        if seen.has_tag(tag):
            return
        days = [r[0] for r in batch.select(event_day()).distinct().collect()]
        fresh = batch.dropDuplicates(["transaction_id"]).join(seen.read(parts=days).select("transaction_id"), "transaction_id", "left_anti")
        # Kept, so that the rows are shuffled once for all that is written from them.
        fresh.persist()
        try:
            handle(fresh, batch_id)
            seen.commit(fresh.select("transaction_id", event_day().alias("_day")), part="_day", replace=False, tag=tag)
        finally:
            fresh.unpersist()

    return each


def seen_beside(table: VersionedTable) -> VersionedTable:
    """The table of handled transaction ids that belongs to a stream's state."""
    return VersionedTable(table.spark, f"{table.root}-transactions", SEEN_STATE)


def fold(
    state: VersionedTable,
    partials: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    part: Column,
    tag: str,
    compact_after: int = 16,
) -> None:
    """Add a batch's partial sums to the state table, once per ``tag``.

    The partials are appended as new files of their parts, so a batch costs a
    write of its own size whatever the size of the state.  A part that has
    collected more than ``compact_after`` appended file sets is rewritten as
    one, summed per ``keys``; readers sum per key anyway (:func:`totals`), so
    compaction never changes what they see.
    """
    if state.has_tag(tag):
        return
    state.commit(partials.withColumn("_part", part), part="_part", replace=False, tag=tag)
    crowded = [name for name, folders in state.manifest()["parts"].items() if len(folders) > compact_after]
    if crowded:
        merged = totals(state.read(parts=crowded).withColumn("_part", part), [*keys, "_part"], sums)
        state.commit(merged, part="_part", replace=True)


def totals(state: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """The state's partial sums added up per key."""
    return state.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def bucket(*cols: str, buckets: int = 64) -> Column:
    """A stable hash bucket of the key columns, as a part name."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("string")


# Ingest ---------------------------------------------------------------------------------------


def ingest_purchases(
    spark: SparkSession,
    source: str,
    clean: VersionedTable,
    quarantine: VersionedTable,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append newly arrived valid transactions to the clean table; quarantine invalid deliveries.

    A transaction already in the clean table is never written again: each
    batch's valid rows are anti-joined with the committed rows of their event
    days before they are appended.  Invalid rows are kept once per delivery.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch:{batch_id}"
        flagged = flag_purchases(batch)
        if not quarantine.has_tag(tag):
            quarantine.commit(
                quarantined_purchases(flagged).withColumn("_batch", F.lit(str(batch_id))),
                part="_batch",
                tag=tag,
            )
        if clean.has_tag(tag):
            return
        # Copies are few: sent to one task as they are, no task has to sort all rows that it reads to find them.
        fresh = clean_purchases(flagged.repartition("transaction_id")).withColumn("_day", event_day())
        if clean.part_names():
            days = [r[0] for r in flagged.where(F.col("reason").isNull()).select(event_day()).distinct().collect()]
            fresh = fresh.join(clean.read(parts=days).select("transaction_id"), "transaction_id", "left_anti")
        clean.commit(fresh, part="_day", replace=False, tag=tag)

    run_batches(read_stream(spark, source, PURCHASES, files_per_trigger), handle, checkpoint, "purchases_ingest")
    return clean.read()


# Shared preparation ---------------------------------------------------------------------------


def timed_events(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a valid day and time: who paid what, the UTC event time and the delay in microseconds."""
    day = parse_day("date")
    timed = deliveries.where(day.isNotNull() & valid_time("time")).withColumn("event_at", event_time(day, "time"))
    return timed.select("transaction_id", "id", "amount", "event_at", (F.unix_micros("received_at") - F.unix_micros("event_at")).alias("_delay"))


def on_time(max_hours: int) -> Column:
    return F.col("_delay") <= F.lit(max_hours * 3_600_000_000)


def count_late(late: VersionedTable, batch: DataFrame, max_hours: int, tag: str) -> None:
    """Side output: rows left out as late, per event day."""
    rows = batch.where(~on_time(max_hours)).groupBy(utc_day("event_at").alias("day")).agg(
        F.count(F.lit(1)).alias("late_rows")
    )
    fold(late, rows, ["day"], ["late_rows"], F.date_format("day", "yyyy-MM"), tag)


DAILY_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "day", "type": "date", "nullable": True, "metadata": {}},
            {"name": "id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "rows", "type": "long", "nullable": True, "metadata": {}},
            {"name": "revenue", "type": "double", "nullable": True, "metadata": {}},
            {"name": "amounts", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)

LATE_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "day", "type": "date", "nullable": True, "metadata": {}},
            {"name": "late_rows", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    state: VersionedTable,
    late: VersionedTable,
    checkpoint: str,
    max_late_hours: int = 72,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per event day: distinct transactions, distinct buyers and revenue, late deliveries left out."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch:{batch_id}"
        count_late(late, batch, max_late_hours, tag)
        partials = (
            batch.where(on_time(max_late_hours))
            .groupBy(utc_day("event_at").alias("day"), "id")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
                F.count("amount").alias("amounts"),
            )
        )
        fold(state, partials, ["day", "id"], ["rows", "revenue", "amounts"], F.date_format("day", "yyyy-MM-dd"), tag)

    stream = timed_events(read_stream(spark, source, PURCHASES, files_per_trigger))
    run_batches(stream, once_per_transaction(handle, seen_beside(state)), checkpoint, "daily_revenue")
    return daily_revenue_view(state.read())


def daily_revenue_view(state: DataFrame) -> DataFrame:
    """Per day: transactions, distinct buyers and revenue from the (day, player) partial sums."""
    per_buyer = totals(state, ["day", "id"], ["rows", "revenue", "amounts"])
    return per_buyer.groupBy("day").agg(
        F.sum("rows").cast("long").alias("purchases"),
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.when(F.sum("amounts") > 0, F.sum("revenue")).alias("revenue"),
    )


HOURLY_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "hour_start", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "purchases", "type": "long", "nullable": True, "metadata": {}},
            {"name": "zero_purchases", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_hourly_zero_share(
    spark: SparkSession,
    source: str,
    state: VersionedTable,
    checkpoint: str,
    max_late_hours: int = 24,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per UTC event hour: distinct transactions, those with a zero amount, and their share."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials = (
            batch.where(on_time(max_late_hours))
            .groupBy(utc_hour_start("event_at").alias("hour_start"))
            .agg(
                F.count(F.lit(1)).alias("purchases"),
                F.count_if(F.col("amount") == 0).alias("zero_purchases"),
            )
        )
        fold(
            state,
            partials,
            ["hour_start"],
            ["purchases", "zero_purchases"],
            F.substring(utc_day("hour_start").cast("string"), 1, 7),
            f"batch:{batch_id}",
        )

    stream = timed_events(read_stream(spark, source, PURCHASES, files_per_trigger))
    run_batches(stream, once_per_transaction(handle, seen_beside(state)), checkpoint, "hourly_zero_share")
    return totals(state.read(), ["hour_start"], ["purchases", "zero_purchases"]).select(
        "hour_start", "purchases", "zero_purchases", ratio("zero_purchases", "purchases").alias("zero_share")
    )


BUYER_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "positive_purchases", "type": "long", "nullable": True, "metadata": {}},
            {"name": "positive_spend", "type": "double", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_payer_activity(
    spark: SparkSession,
    source: str,
    players: DataFrame,
    state: VersionedTable,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The payer comparison over every delivery received so far, from per-buyer running totals."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        positive = F.col("amount") > 0
        partials = batch.groupBy("id").agg(
            F.count_if(positive).alias("positive_purchases"),
            F.sum(F.when(positive, F.col("amount")).otherwise(F.lit(0.0))).alias("positive_spend"),
        )
        fold(state, partials, ["id"], ["positive_purchases", "positive_spend"], bucket("id"), f"batch:{batch_id}")

    run_batches(read_stream(spark, source, PURCHASES, files_per_trigger), handle, checkpoint, "payer_activity")
    return payer_activity_from_totals(
        totals(state.read(), ["id"], ["positive_purchases", "positive_spend"]), players
    )


PAIR_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "item_code", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "rows", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_item_popularity(
    spark: SparkSession,
    source: str,
    item_catalog: DataFrame,
    state: VersionedTable,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Item sales and shares over every delivery received so far, from (item, player) row counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy("item_code", "id").agg(F.count(F.lit(1)).alias("rows"))
        fold(state, partials, ["item_code", "id"], ["rows"], bucket("item_code", "id"), f"batch:{batch_id}")

    run_batches(read_stream(spark, source, PURCHASES, files_per_trigger), handle, checkpoint, "item_popularity")
    return item_popularity_from_pairs(totals(state.read(), ["item_code", "id"], ["rows"]), item_catalog)


EVENT_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "transaction_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "event_at", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "amount", "type": "double", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_buyer_sessions(
    spark: SparkSession,
    source: str,
    events: VersionedTable,
    late: VersionedTable,
    checkpoint: str,
    max_late_hours: int = 24,
    gap_seconds: int = 1800,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Inactivity-gap sessions over the on-time events received so far.

    The stream keeps the deduplicated on-time events, stored by event day; the
    sessions are cut from them with the same distributed operator as the batch
    analysis, so a late but accepted event merges or splits sessions correctly.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch:{batch_id}"
        count_late(late, batch, max_late_hours, tag)
        if events.has_tag(tag):
            return
        kept = batch.where(on_time(max_late_hours)).select("transaction_id", "id", "event_at", "amount")
        events.commit(kept.withColumn("_day", event_day()), part="_day", replace=False, tag=tag)

    stream = timed_events(read_stream(spark, source, PURCHASES, files_per_trigger))
    run_batches(stream, once_per_transaction(handle, seen_beside(events)), checkpoint, "buyer_sessions")
    return session_summary(events.read(), gap_seconds)


PUBLICATION_STATE = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "month", "type": "date", "nullable": True, "metadata": {}},
            {"name": "listings", "type": "long", "nullable": True, "metadata": {}},
            {"name": "price_sum", "type": "double", "nullable": True, "metadata": {}},
            {"name": "prices", "type": "long", "nullable": True, "metadata": {}},
            {"name": "removed_known", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def stream_listing_publications(
    spark: SparkSession,
    source: str,
    state: VersionedTable,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per publication month: new listings, mean asking price and listings with a known removal."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy(month_start("first_day_exposition").alias("month")).agg(
            F.count(F.lit(1)).alias("listings"),
            F.coalesce(F.sum("last_price"), F.lit(0.0)).alias("price_sum"),
            F.count("last_price").alias("prices"),
            F.count("days_exposition").alias("removed_known"),
        )
        fold(
            state,
            partials,
            ["month"],
            ["listings", "price_sum", "prices", "removed_known"],
            F.date_format("month", "yyyy"),
            f"batch:{batch_id}",
        )

    run_batches(read_stream(spark, source, LISTINGS, files_per_trigger), handle, checkpoint, "listing_publications")
    return totals(state.read(), ["month"], ["listings", "price_sum", "prices", "removed_known"]).select(
        "month",
        "listings",
        ratio("price_sum", "prices").alias("avg_last_price"),
        "removed_known",
    )


__all__ = [
    "CLEAN_PURCHASES",
    "QUARANTINE",
    "ingest_purchases",
    "stream_daily_revenue",
    "stream_hourly_zero_share",
    "stream_payer_activity",
    "stream_item_popularity",
    "stream_buyer_sessions",
    "stream_listing_publications",
]


# Reference SQL (DuckDB) over the raw tables, registered as views under their names: the final
# result of each stream once the whole table has been consumed.

_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)
_TIME_OK = "coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"


def _timed_sql(max_hours: int) -> str:
    """Distinct deliveries with a valid day and time, received at most ``max_hours`` after the event."""
    return f"""
  SELECT DISTINCT transaction_id, id, amount, received_at, day, (day + CAST(time AS TIME))::TIMESTAMP AS event_at
  FROM (SELECT *, {_DAY} AS day FROM purchases)
  WHERE day IS NOT NULL AND {_TIME_OK}
    AND epoch_us(received_at) - epoch_us((day + CAST(time AS TIME))::TIMESTAMP) <= {max_hours} * 3600000000::BIGINT"""


STREAM_DAILY_REVENUE_SQL = f"""
WITH e AS ({_timed_sql(72)})
SELECT day, count(DISTINCT transaction_id)::BIGINT AS purchases, count(DISTINCT id)::BIGINT AS buyers,
       sum(amount) AS revenue
FROM e GROUP BY day
"""

STREAM_HOURLY_ZERO_SHARE_SQL = f"""
WITH e AS ({_timed_sql(24)})
SELECT date_trunc('hour', event_at) AS hour_start, count(DISTINCT transaction_id)::BIGINT AS purchases,
       (count(DISTINCT transaction_id) FILTER (WHERE amount = 0))::BIGINT AS zero_purchases,
       (count(DISTINCT transaction_id) FILTER (WHERE amount = 0))::DOUBLE / count(DISTINCT transaction_id)
         AS zero_share
FROM e GROUP BY 1
"""

STREAM_BUYER_SESSIONS_SQL = f"""
WITH e AS ({_timed_sql(24)}), g AS (
  SELECT *, CASE WHEN lag(event_at) OVER w IS NULL
                   OR event_at - lag(event_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
  FROM e WINDOW w AS (PARTITION BY id ORDER BY event_at, transaction_id)
), s AS (
  SELECT *, sum(start) OVER (PARTITION BY id ORDER BY event_at, transaction_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT id, min(event_at) AS session_start, max(event_at) AS session_end, count(*)::BIGINT AS purchases,
       sum(amount) AS spend
FROM s GROUP BY id, session
"""

STREAM_LISTING_PUBLICATIONS_SQL = """
SELECT date_trunc('month', first_day_exposition)::DATE AS month, count(*)::BIGINT AS listings,
       avg(last_price) AS avg_last_price, count(days_exposition)::BIGINT AS removed_known
FROM listings GROUP BY 1
"""
