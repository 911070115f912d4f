"""Loading raw deliveries into clean tables: validation, quarantine, upserts and the wide listings table.

The clean purchase table holds one row per valid transaction with a typed UTC
event time and is stored by event day, so an upsert only reads and rewrites
the days its batch touches.  Repeated deliveries are exact copies of one
transaction, so a transaction never moves between days.  Every write is an
atomic commit of a :class:`~marketlens.sources.store.VersionedTable`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlens.functions.dates import add_days, event_time, parse_day, utc_day, valid_time
from marketlens.functions.ratios import unit_price
from marketlens.session import materialize
from marketlens.sources.schemas import PLAYERS, PURCHASES
from marketlens.sources.store import VersionedTable

CLEAN_COLUMNS = ("transaction_id", "id", "event_at", "item_code", "amount", "seller_id", "received_at")

CLEAN_PURCHASES = StructType(
    [
        StructField("transaction_id", PURCHASES["transaction_id"].dataType),
        StructField("id", PURCHASES["id"].dataType),
        StructField("event_at", TimestampType()),
        StructField("item_code", PURCHASES["item_code"].dataType),
        StructField("amount", PURCHASES["amount"].dataType),
        StructField("seller_id", PURCHASES["seller_id"].dataType),
        StructField("received_at", PURCHASES["received_at"].dataType),
    ]
)

QUARANTINE = StructType(list(PURCHASES.fields) + [StructField("reason", StringType())])

# Validation rules in the order they are checked; a row's reason is the first one it fails.
RULES = ("bad_date", "bad_time", "null_amount", "negative_amount", "null_item")


def rejection_reason(day: Column) -> Column:
    """The first rule a raw purchase row fails, NULL for a valid row."""
    return (
        F.when(day.isNull(), F.lit("bad_date"))
        .when(~valid_time("time"), F.lit("bad_time"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("amount") < 0, F.lit("negative_amount"))
        .when(F.col("item_code").isNull(), F.lit("null_item"))
    )


def flag_purchases(purchases: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` (NULL when valid) and the typed ``event_at``."""
    day = parse_day("date")
    return purchases.select(
        *PURCHASES.fieldNames(),
        rejection_reason(day).alias("reason"),
        event_time(day, "time").alias("event_at"),
    )


def clean_purchases(flagged: DataFrame) -> DataFrame:
    """One row per valid transaction, with the clean table's columns."""
    return flagged.where(F.col("reason").isNull()).dropDuplicates(["transaction_id"]).select(*CLEAN_COLUMNS)


def quarantined_purchases(flagged: DataFrame) -> DataFrame:
    """Every invalid row, each copy kept, with its reason."""
    return flagged.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())


def event_day(c: str = "event_at") -> Column:
    """The UTC event day as 'YYYY-MM-DD', the part name of the clean table."""
    return utc_day(c).cast("string")


def load_clean_purchases(purchases: DataFrame, clean: VersionedTable, quarantine: VersionedTable) -> DataFrame:
    """Replace both tables with the validated content of ``purchases`` and return the clean table.

    The clean rows are committed per event day, the quarantine as one part;
    running it again on the same input commits identical content.
    """
    flagged = flag_purchases(purchases)
    quarantine.commit(quarantined_purchases(flagged), drop_others=True)
    valid = clean_purchases(flagged)
    clean.commit(valid.withColumn("_day", event_day()), part="_day", drop_others=True)
    return clean.read()


def merge_purchase_batch(
    batch: DataFrame, clean: VersionedTable, quarantine: VersionedTable, batch_id: str
) -> DataFrame:
    """Upsert one batch of raw deliveries into the clean table by transaction id.

    Valid rows replace the committed row of the same transaction or are
    inserted; invalid rows form the part ``batch_id`` of the quarantine.  Rows
    that are new are appended to their event day; a day is rewritten only when
    a committed row of it changes.  Merging a batch again changes nothing, and
    rows that it has gained since are added.
    """
    flagged = flag_purchases(batch)
    quarantine.commit(quarantined_purchases(flagged).withColumn("_batch", F.lit(batch_id)), part="_batch")
    valid = clean_purchases(flagged).withColumn("_day", event_day())
    if not clean.part_names():  # every row is new
        clean.commit(valid, part="_day")
        return clean.read()
    # One row per event day of the batch, here and below: bounded by the calendar span, not the rows.
    days = [r[0] for r in flagged.where(F.col("reason").isNull()).select(event_day()).distinct().collect()]
    stored = clean.read(parts=days).select("transaction_id", F.struct(*CLEAN_COLUMNS).alias("_stored"))
    rows = materialize(
        valid.join(stored, "transaction_id", "left")
        .where(~F.col("_stored").eqNullSafe(F.struct(*CLEAN_COLUMNS)))
        .select(*CLEAN_COLUMNS, "_day", F.col("_stored").isNotNull().alias("_changed"))
    )
    touched = {r[0]: r[1] for r in rows.groupBy("_day").agg(F.max("_changed")).collect()}
    if not touched:
        return clean.read()
    rewritten = [day for day, changed in touched.items() if changed]
    written = rows.drop("_changed")
    if rewritten:
        current = clean.read(parts=rewritten).withColumn("_day", event_day())
        written = written.unionByName(current.join(rows.select("transaction_id"), "transaction_id", "left_anti"))
    clean.commit(written, part="_day", replace=rewritten)
    return clean.read()


# The wide listings table --------------------------------------------------------------------

ENRICHED_LISTINGS = StructType(
    [
        StructField("id", LongType()),
        StructField("city_id", IntegerType()),
        StructField("city", StringType()),
        StructField("type_id", IntegerType()),
        StructField("type", StringType()),
        StructField("total_area", DoubleType()),
        StructField("rooms", IntegerType()),
        StructField("ceiling_height", DoubleType()),
        StructField("balcony", IntegerType()),
        StructField("first_day_exposition", DateType()),
        StructField("days_exposition", DoubleType()),
        StructField("last_price", DoubleType()),
        StructField("price_per_sq_m", DoubleType()),
        StructField("sale_date", DateType()),
    ]
)


def enriched_listings(
    flats: DataFrame, listings: DataFrame, localities: DataFrame, settlement_types: DataFrame
) -> DataFrame:
    """One row per id in both flats and listings, with locality and settlement names, unit price and sale day."""
    rows = (
        flats.join(listings, "id", "inner")
        .join(localities, "city_id", "left")
        .join(settlement_types, "type_id", "left")
    )
    return rows.select(
        "id",
        "city_id",
        "city",
        "type_id",
        "type",
        "total_area",
        "rooms",
        "ceiling_height",
        "balcony",
        "first_day_exposition",
        "days_exposition",
        "last_price",
        unit_price("last_price", "total_area").alias("price_per_sq_m"),
        add_days("first_day_exposition", "days_exposition").alias("sale_date"),
    )


def load_enriched_listings(
    flats: DataFrame,
    listings: DataFrame,
    localities: DataFrame,
    settlement_types: DataFrame,
    table: VersionedTable,
) -> DataFrame:
    """Replace the wide listings table, stored by publication year, and return it."""
    rows = enriched_listings(flats, listings, localities, settlement_types)
    table.commit(rows.withColumn("_year", F.year("first_day_exposition").cast("string")), part="_year", drop_others=True)
    return table.read()


# Player profiles and the history of daily revenue -------------------------------------------

PLAYER_PROFILES = StructType(
    [
        *(PLAYERS[c] for c in ("id", "tech_nickname", "class_id", "server", "registration_dt", "race_id")),
        StructField("race", StringType()),
        PLAYERS["payer"],
        StructField("purchases", LongType()),
        StructField("total_spent", DoubleType()),
        StructField("distinct_items", LongType()),
        StructField("first_purchase_at", TimestampType()),
        StructField("last_purchase_at", TimestampType()),
        StructField("favourite_item", PURCHASES["item_code"].dataType),
    ]
)


def player_profiles(players: DataFrame, races: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each registered player with the race's name and a summary of all valid purchases.

    Players without purchases have zero counts and spend and no times or favourite item, which is
    the item bought most often (the lowest code among ties).  Purchases are summed up per player
    and item first, so a player with very many of them reaches the last shuffle as few rows.
    """
    by_item = (
        clean_purchases(flag_purchases(purchases))
        .groupBy("id", "item_code")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("spent"), F.min("event_at").alias("first"), F.max("event_at").alias("last"))
    )
    bought = by_item.groupBy("id").agg(
        F.sum("n").alias("purchases"),
        F.sum("spent").alias("total_spent"),
        F.count("*").alias("distinct_items"),
        F.min("first").alias("first_purchase_at"),
        F.max("last").alias("last_purchase_at"),
        F.max_by("item_code", F.struct("n", -F.col("item_code").cast("long"))).alias("favourite_item"),
    )
    names = races.groupBy("race_id").agg(F.min("race").alias("race"))
    rows = players.join(names, "race_id", "left").join(bought, "id", "left")
    return rows.fillna(0, ["purchases", "total_spent", "distinct_items"]).select(*PLAYER_PROFILES.fieldNames())


def load_player_profiles(players: DataFrame, races: DataFrame, purchases: DataFrame, table: VersionedTable) -> DataFrame:
    """Replace the table of player profiles and return it."""
    table.commit(player_profiles(players, races, purchases), drop_others=True)
    return table.read()


def daily_revenue_history(purchases: DataFrame) -> DataFrame:
    """Every version of each day's revenue, as deliveries arrived.

    A day gets a new version on each UTC date on which some of its valid purchases were received;
    ``purchases``, ``buyers`` and ``revenue`` count all received up to the end of ``known_from``.
    The version holds until ``known_until``, null for the latest.  Purchases without a time of
    receipt never become known.

    A buyer counts from the first date on which a purchase of the day was known, so the running
    sums see one row for each day and date of receipt.
    """
    rows = clean_purchases(flag_purchases(purchases)).where(F.col("received_at").isNotNull())
    by_buyer = rows.groupBy(utc_day("event_at").alias("day"), "id", utc_day("received_at").alias("known_from")).agg(
        F.count("*").alias("purchases"), F.sum("amount").alias("revenue")
    )
    known_before = F.lag("known_from").over(Window.partitionBy("day", "id").orderBy("known_from"))
    arrived = (
        by_buyer.withColumn("new", F.col("id").isNotNull() & known_before.isNull())
        .groupBy("day", "known_from")
        .agg(F.sum("purchases").alias("purchases"), F.count_if("new").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    versions = Window.partitionBy("day").orderBy("known_from")
    so_far = versions.rowsBetween(Window.unboundedPreceding, 0)
    return arrived.select(
        "day",
        "known_from",
        F.date_sub(F.lead("known_from").over(versions), 1).alias("known_until"),
        *(F.sum(c).over(so_far).alias(c) for c in ("purchases", "buyers", "revenue")),
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.

_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)
_TIME_OK = "coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"

CLEAN_PURCHASES_SQL = f"""
SELECT DISTINCT transaction_id, id, (day + CAST(time AS TIME))::TIMESTAMP AS event_at, item_code, amount,
       seller_id, received_at
FROM (SELECT *, {_DAY} AS day FROM purchases)
WHERE day IS NOT NULL AND {_TIME_OK} AND amount IS NOT NULL AND amount >= 0 AND item_code IS NOT NULL
"""

QUARANTINE_SQL = f"""
SELECT transaction_id, id, date, time, item_code, amount, seller_id, received_at,
       CASE WHEN day IS NULL THEN 'bad_date' WHEN NOT {_TIME_OK} THEN 'bad_time'
            WHEN amount IS NULL THEN 'null_amount' WHEN amount < 0 THEN 'negative_amount'
            ELSE 'null_item' END AS reason
FROM (SELECT *, {_DAY} AS day FROM purchases)
WHERE NOT (day IS NOT NULL AND {_TIME_OK} AND amount IS NOT NULL AND amount >= 0 AND item_code IS NOT NULL)
"""

ENRICHED_LISTINGS_SQL = """
SELECT f.id, f.city_id, c.city, f.type_id, t.type, f.total_area, f.rooms, f.ceiling_height, f.balcony,
       a.first_day_exposition, a.days_exposition, a.last_price,
       a.last_price / NULLIF(f.total_area, 0) AS price_per_sq_m,
       a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS sale_date
FROM flats f JOIN listings a ON a.id = f.id
LEFT JOIN localities c ON c.city_id = f.city_id LEFT JOIN settlement_types t ON t.type_id = f.type_id
"""

PLAYER_PROFILES_SQL = f"""
WITH clean AS ({CLEAN_PURCHASES_SQL}), favourite AS (
  SELECT id, item_code FROM clean GROUP BY id, item_code
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, item_code) = 1
), bought AS (
  SELECT id, count(*) AS purchases, sum(amount) AS total_spent, count(DISTINCT item_code) AS distinct_items,
         min(event_at) AS first_purchase_at, max(event_at) AS last_purchase_at
  FROM clean GROUP BY id)
SELECT p.id, p.tech_nickname, p.class_id, p.server, p.registration_dt, p.race_id, r.race, p.payer,
       coalesce(b.purchases, 0) AS purchases, coalesce(b.total_spent, 0) AS total_spent,
       coalesce(b.distinct_items, 0) AS distinct_items, b.first_purchase_at, b.last_purchase_at,
       f.item_code AS favourite_item
FROM players p LEFT JOIN races r USING (race_id) LEFT JOIN bought b ON b.id = p.id LEFT JOIN favourite f ON f.id = p.id
"""

DAILY_REVENUE_HISTORY_SQL = f"""
WITH known AS (
  SELECT event_at::DATE AS day, received_at::DATE AS received, id, amount FROM ({CLEAN_PURCHASES_SQL})
), versions AS (SELECT DISTINCT day, received AS known_from FROM known)
SELECT v.day, v.known_from,
       (lead(v.known_from) OVER (PARTITION BY v.day ORDER BY v.known_from) - 1)::DATE AS known_until,
       count(*) AS purchases, count(DISTINCT k.id) AS buyers, sum(k.amount) AS revenue
FROM versions v JOIN known k ON k.day = v.day AND k.received <= v.known_from
GROUP BY v.day, v.known_from
"""
