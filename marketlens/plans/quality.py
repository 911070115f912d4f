"""Data-quality reports: rule-violation counts, repeated deliveries and delivery delays.

Each table is scanned once per report with every per-row rule as a conditional
count in one aggregate; rules that need another table (unknown references)
first reduce the large side to one row per key, so a shuffle carries keys with
row counts rather than raw rows.  Results are stacked into one (table, rule,
violations) row per rule, every rule listed even at 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, event_micros, parse_day, valid_time
from marketlens.functions.ratios import ratio


def _stack(table: str, counts: DataFrame, rules: Sequence[str]) -> DataFrame:
    """One-row frame of rule counts -> one row per rule."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])
    return counts.select(F.explode(pairs).alias("_r")).select(
        F.lit(table).alias("table_name"), F.col("_r.rule").alias("rule"), F.col("_r.violations").alias("violations")
    )


def _rows_minus_distinct(df: DataFrame, key: str) -> Column:
    """Aggregate: rows without the distinct values of ``key``.

    The values are counted in a query of their own, so tasks hold bare keys; beside other
    aggregates each key would carry a copy of all of them.
    """
    return F.count(F.lit(1)) - df.select(key).distinct().agg(F.count(key)).scalar()


def _dangling(rows_per_key: DataFrame, key: str, reference: DataFrame, ref_key: str | None = None) -> Column:
    """Scalar: rows whose non-NULL key is absent from ``reference``, from per-key row counts."""
    ref = reference.select(F.col(ref_key or key).alias(key)).where(F.col(key).isNotNull())
    missing = rows_per_key.where(F.col(key).isNotNull()).join(ref, key, "left_anti")
    return F.coalesce(missing.agg(F.sum("_rows")).scalar(), F.lit(0))


def _duplicate_names(df: DataFrame, name: str) -> Column:
    """Scalar: rows whose value of ``name``, exactly as stored, occurs more than once."""
    counts = df.groupBy(name).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return F.coalesce(counts.agg(F.sum("_n")).scalar(), F.lit(0))


def game_input_validation(
    players: DataFrame, races: DataFrame, purchases: DataFrame, item_catalog: DataFrame
) -> DataFrame:
    """Violations of each game-table rule, one row per (table_name, rule)."""
    race_rows = players.groupBy("race_id").agg(F.count(F.lit(1)).alias("_rows"))
    player_counts = players.agg(
        _rows_minus_distinct(players, "id").alias("duplicate_id"),
        F.count_if(F.col("race_id").isNull()).alias("null_race"),
        F.count_if(F.col("payer").isNull()).alias("null_payer"),
        F.count_if(~F.col("payer").isin(0, 1)).alias("payer_not_flag"),
    ).select(
        "duplicate_id",
        "null_race",
        _dangling(race_rows, "race_id", races).alias("unknown_race"),
        "null_payer",
        "payer_not_flag",
    )

    day = parse_day("date")
    ok_time = valid_time("time")
    delay = F.unix_micros("received_at") - event_micros(day, "time")
    buyer_rows = purchases.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    item_rows = purchases.groupBy("item_code").agg(F.count(F.lit(1)).alias("_rows"))
    purchase_counts = purchases.agg(
        _rows_minus_distinct(purchases, "transaction_id").alias("repeated_delivery"),
        F.count_if(F.col("item_code").isNull()).alias("null_item"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(day.isNull()).alias("bad_date"),
        F.count_if(~ok_time).alias("bad_time"),
        F.count_if(day.isNotNull() & ok_time & (delay > 24 * MICROS_PER_HOUR)).alias("late_delivery"),
    ).select(
        "repeated_delivery",
        _dangling(buyer_rows, "id", players).alias("unknown_player"),
        "null_item",
        _dangling(item_rows, "item_code", item_catalog).alias("unknown_item"),
        "null_amount",
        "zero_amount",
        "negative_amount",
        "bad_date",
        "bad_time",
        "late_delivery",
    )
    catalog_counts = item_catalog.agg(F.count(F.lit(1)).alias("_n")).select(
        _duplicate_names(item_catalog, "game_items").alias("duplicate_name")
    )
    return (
        _stack("players", player_counts, ["duplicate_id", "null_race", "unknown_race", "null_payer", "payer_not_flag"])
        .unionByName(
            _stack(
                "purchases",
                purchase_counts,
                [
                    "repeated_delivery",
                    "unknown_player",
                    "null_item",
                    "unknown_item",
                    "null_amount",
                    "zero_amount",
                    "negative_amount",
                    "bad_date",
                    "bad_time",
                    "late_delivery",
                ],
            )
        )
        .unionByName(_stack("item_catalog", catalog_counts, ["duplicate_name"]))
    )


def property_input_validation(
    flats: DataFrame, listings: DataFrame, localities: DataFrame, settlement_types: DataFrame
) -> DataFrame:
    """Violations of each property-table rule, one row per (table_name, rule)."""
    city_rows = flats.groupBy("city_id").agg(F.count(F.lit(1)).alias("_rows"))
    type_rows = flats.groupBy("type_id").agg(F.count(F.lit(1)).alias("_rows"))
    flat_ids = flats.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    listing_ids = listings.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    flat_counts = flats.agg(
        _rows_minus_distinct(flats, "id").alias("duplicate_id"),
        F.count_if(F.col("city_id").isNull()).alias("null_city"),
        F.count_if(F.col("living_area") > F.col("total_area")).alias("living_above_total"),
        F.count_if(F.col("floor") > F.col("floors_total")).alias("floor_above_top"),
    ).select(
        "duplicate_id",
        "null_city",
        _dangling(city_rows, "city_id", localities).alias("unknown_city"),
        _dangling(type_rows, "type_id", settlement_types).alias("unknown_type"),
        "living_above_total",
        "floor_above_top",
        _dangling(flat_ids, "id", listings).alias("no_listing"),
    )
    listing_counts = listings.agg(
        _rows_minus_distinct(listings, "id").alias("duplicate_id"),
        F.count_if(F.col("days_exposition").isNull()).alias("null_days"),
        F.count_if(F.col("last_price") <= 0).alias("non_positive_price"),
    ).select(
        "duplicate_id",
        _dangling(listing_ids, "id", flats).alias("no_flat"),
        "null_days",
        "non_positive_price",
    )
    locality_counts = localities.agg(F.count(F.lit(1)).alias("_n")).select(
        _duplicate_names(localities, "city").alias("duplicate_name")
    )
    return (
        _stack(
            "flats",
            flat_counts,
            [
                "duplicate_id",
                "null_city",
                "unknown_city",
                "unknown_type",
                "living_above_total",
                "floor_above_top",
                "no_listing",
            ],
        )
        .unionByName(_stack("listings", listing_counts, ["duplicate_id", "no_flat", "null_days", "non_positive_price"]))
        .unionByName(_stack("localities", locality_counts, ["duplicate_name"]))
    )


def duplicate_deliveries(purchases: DataFrame) -> DataFrame:
    """Transactions delivered more than once: copies and first and last arrival."""
    return (
        purchases.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


# Delivery-delay buckets as (label, lower bound in seconds inclusive); each ends where the next starts.
DELAY_BUCKETS = (
    ("negative", None),
    ("under_1h", 0),
    ("1h_to_1d", 3600),
    ("1d_to_7d", 86400),
    ("7d_to_30d", 7 * 86400),
    ("30d_plus", 30 * 86400),
)


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def late_arrival_profile(purchases: DataFrame) -> DataFrame:
    """Rows per delivery-delay bucket, their share and the largest delay in whole seconds.

    All six buckets are listed; empty ones have 0 rows and a NULL maximum.
    """
    day = parse_day("date")
    delay = F.unix_micros("received_at") - event_micros(day, "time")
    rows = purchases.where(day.isNotNull() & valid_time("time")).select(delay.alias("_us"))
    bucket = None
    for label, low in reversed(DELAY_BUCKETS):
        if low is None:
            bucket = bucket.otherwise(F.lit(label))
        else:
            cond = F.col("_us") >= F.lit(low * MICROS_PER_SECOND)
            bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    counted = rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("purchases"), F.max("_us").alias("_max_us")
    )
    total = rows.agg(F.count(F.lit(1))).scalar()
    labels = counted.sparkSession.createDataFrame([(b,) for b, _ in DELAY_BUCKETS], "bucket string")
    return labels.join(counted, "bucket", "left").select(
        "bucket",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        ratio(F.coalesce("purchases", F.lit(0)), total).alias("share"),
        _floor_div(F.col("_max_us"), MICROS_PER_SECOND).alias("max_delay_seconds"),
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.

_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)
_TIME_OK = "coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"
_DELAY_US = "(epoch_us(received_at) - epoch_us((day + CAST(time AS TIME))))"

GAME_INPUT_VALIDATION_SQL = f"""
WITH p AS (SELECT *, {_DAY} AS day FROM purchases)
SELECT * FROM (VALUES
  ('players', 'duplicate_id', (SELECT count(*) - count(DISTINCT id) FROM players)),
  ('players', 'null_race', (SELECT count(*) FROM players WHERE race_id IS NULL)),
  ('players', 'unknown_race', (SELECT count(*) FROM players WHERE race_id IS NOT NULL
                                 AND race_id NOT IN (SELECT race_id FROM races))),
  ('players', 'null_payer', (SELECT count(*) FROM players WHERE payer IS NULL)),
  ('players', 'payer_not_flag', (SELECT count(*) FROM players WHERE payer NOT IN (0, 1))),
  ('purchases', 'repeated_delivery', (SELECT count(*) - count(DISTINCT transaction_id) FROM purchases)),
  ('purchases', 'unknown_player', (SELECT count(*) FROM purchases WHERE id NOT IN (SELECT id FROM players))),
  ('purchases', 'null_item', (SELECT count(*) FROM purchases WHERE item_code IS NULL)),
  ('purchases', 'unknown_item', (SELECT count(*) FROM purchases WHERE item_code IS NOT NULL
                                   AND item_code NOT IN (SELECT item_code FROM item_catalog))),
  ('purchases', 'null_amount', (SELECT count(*) FROM purchases WHERE amount IS NULL)),
  ('purchases', 'zero_amount', (SELECT count(*) FROM purchases WHERE amount = 0)),
  ('purchases', 'negative_amount', (SELECT count(*) FROM purchases WHERE amount < 0)),
  ('purchases', 'bad_date', (SELECT count(*) FROM p WHERE day IS NULL)),
  ('purchases', 'bad_time', (SELECT count(*) FROM p WHERE NOT {_TIME_OK})),
  ('purchases', 'late_delivery', (SELECT count(*) FROM p WHERE day IS NOT NULL AND {_TIME_OK}
                                    AND {_DELAY_US} > 3600000000 * 24)),
  ('item_catalog', 'duplicate_name', (SELECT coalesce(sum(n), 0) FROM
      (SELECT count(*) AS n FROM item_catalog GROUP BY game_items HAVING count(*) > 1)))
) AS t(table_name, rule, violations)
"""

PROPERTY_INPUT_VALIDATION_SQL = """
SELECT table_name, rule, violations::BIGINT AS violations FROM (VALUES
  ('flats', 'duplicate_id', (SELECT count(*) - count(DISTINCT id) FROM flats)),
  ('flats', 'null_city', (SELECT count(*) FROM flats WHERE city_id IS NULL)),
  ('flats', 'unknown_city', (SELECT count(*) FROM flats WHERE city_id IS NOT NULL
                               AND city_id NOT IN (SELECT city_id FROM localities))),
  ('flats', 'unknown_type', (SELECT count(*) FROM flats WHERE type_id IS NOT NULL
                               AND type_id NOT IN (SELECT type_id FROM settlement_types))),
  ('flats', 'living_above_total', (SELECT count(*) FROM flats WHERE living_area > total_area)),
  ('flats', 'floor_above_top', (SELECT count(*) FROM flats WHERE floor > floors_total)),
  ('flats', 'no_listing', (SELECT count(*) FROM flats WHERE id NOT IN (SELECT id FROM listings))),
  ('listings', 'duplicate_id', (SELECT count(*) - count(DISTINCT id) FROM listings)),
  ('listings', 'no_flat', (SELECT count(*) FROM listings WHERE id NOT IN (SELECT id FROM flats))),
  ('listings', 'null_days', (SELECT count(*) FROM listings WHERE days_exposition IS NULL)),
  ('listings', 'non_positive_price', (SELECT count(*) FROM listings WHERE last_price <= 0)),
  ('localities', 'duplicate_name', (SELECT coalesce(sum(n), 0) FROM
      (SELECT count(*) AS n FROM localities GROUP BY city HAVING count(*) > 1)))
) AS t(table_name, rule, violations)
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT transaction_id, count(*)::BIGINT AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM purchases GROUP BY transaction_id HAVING count(*) > 1
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (
  SELECT {_DELAY_US} AS us FROM (SELECT *, {_DAY} AS day FROM purchases)
  WHERE day IS NOT NULL AND {_TIME_OK}
), b AS (
  SELECT CASE WHEN us >= 30 * 86400 * 1000000::BIGINT THEN '30d_plus'
              WHEN us >= 7 * 86400 * 1000000::BIGINT THEN '7d_to_30d'
              WHEN us >= 86400 * 1000000::BIGINT THEN '1d_to_7d'
              WHEN us >= 3600 * 1000000::BIGINT THEN '1h_to_1d'
              WHEN us >= 0 THEN 'under_1h' ELSE 'negative' END AS bucket, us FROM d
), labels AS (
  SELECT * FROM (VALUES ('negative'), ('under_1h'), ('1h_to_1d'), ('1d_to_7d'), ('7d_to_30d'), ('30d_plus')) t(bucket)
)
SELECT labels.bucket, count(b.us)::BIGINT AS purchases,
       count(b.us)::DOUBLE / NULLIF((SELECT count(*) FROM d), 0) AS share,
       floor(max(b.us) / 1000000.0)::BIGINT AS max_delay_seconds
FROM labels LEFT JOIN b ON b.bucket = labels.bucket
GROUP BY labels.bucket
"""
