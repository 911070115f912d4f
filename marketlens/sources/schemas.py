"""Declared schemas of the eight input tables.

Types are what the analyses rely on; a file whose column is missing or has
another type is rejected before any work starts.
"""

from __future__ import annotations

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


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RACES = _schema(("race_id", IntegerType()), ("race", StringType()))

ITEM_CATALOG = _schema(("item_code", IntegerType()), ("game_items", StringType()))

PLAYERS = _schema(
    ("id", LongType()),
    ("tech_nickname", StringType()),
    ("class_id", StringType()),
    ("server", StringType()),
    ("registration_dt", DateType()),
    ("race_id", IntegerType()),
    ("payer", IntegerType()),
)

PURCHASES = _schema(
    ("transaction_id", LongType()),
    ("id", LongType()),
    ("date", StringType()),
    ("time", StringType()),
    ("item_code", IntegerType()),
    ("amount", DoubleType()),
    ("seller_id", StringType()),
    ("received_at", TimestampType()),
)

SETTLEMENT_TYPES = _schema(("type_id", IntegerType()), ("type", StringType()))

LOCALITIES = _schema(("city_id", IntegerType()), ("city", StringType()))

FLATS = _schema(
    ("id", LongType()),
    ("city_id", IntegerType()),
    ("type_id", IntegerType()),
    ("total_area", DoubleType()),
    ("rooms", IntegerType()),
    ("ceiling_height", DoubleType()),
    ("floors_total", IntegerType()),
    ("living_area", DoubleType()),
    ("floor", IntegerType()),
    ("is_apartment", IntegerType()),
    ("open_plan", IntegerType()),
    ("kitchen_area", DoubleType()),
    ("balcony", IntegerType()),
    ("airports_nearest", DoubleType()),
    ("parks_around3000", IntegerType()),
    ("ponds_around3000", IntegerType()),
)

LISTINGS = _schema(
    ("id", LongType()),
    ("first_day_exposition", DateType()),
    ("days_exposition", DoubleType()),
    ("last_price", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "races": RACES,
    "item_catalog": ITEM_CATALOG,
    "players": PLAYERS,
    "purchases": PURCHASES,
    "settlement_types": SETTLEMENT_TYPES,
    "localities": LOCALITIES,
    "flats": FLATS,
    "listings": LISTINGS,
}

GAME_TABLES = ("players", "races", "purchases", "item_catalog")
PROPERTY_TABLES = ("flats", "listings", "localities", "settlement_types")
