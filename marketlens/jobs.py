"""Entry points: one ``(spark, root) -> DataFrame`` function per analysis.

``root`` is a snapshot folder holding one Parquet table per input
(``{root}/{table}.parquet``).  Every job reads its tables with their declared
schemas, failing on a missing column or a wrong type, and returns the result as a
DataFrame.  The thirteen core analyses also write theirs as a table.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import utc_day
from marketlens.models import payers, prices, recommendations, sale_time, segments
from marketlens.plans import association, buyers, game, items, loads, market, outliers, price_index, quality, reports, revenue, survival
from marketlens.plans import property as prop
from marketlens.session import materialize, output_dir
from marketlens.sources.store import VersionedTable, content_key
from marketlens.sources.tables import read_table, table_path
from marketlens.streaming import purchases as streams


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _out(spark: SparkSession, job: str, root: str) -> str:
    return output_dir(spark, f"{job}/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:16]}")


def _written(spark: SparkSession, root: str, name: str, result: DataFrame, *order: Column | str) -> DataFrame:
    """Write the result of analysis ``name`` as Parquet and return it as written, in its order.

    Every run writes a folder of its own, so readers of an earlier result are never disturbed.
    """
    path = f"{_out(spark, name, root)}/{uuid4().hex}"
    result.write.parquet(path)
    written = spark.read.schema(result.schema).parquet(path)
    return written.orderBy(*order) if order else written


# Game monetization -------------------------------------------------------------------------


def payer_share(spark: SparkSession, root: str) -> DataFrame:
    (players,) = _t(spark, root, "players")
    return _written(spark, root, "payer_share", game.payer_share(players))


def payer_share_by_race(spark: SparkSession, root: str) -> DataFrame:
    players, races = _t(spark, root, "players", "races")
    return _written(spark, root, "payer_share_by_race", game.payer_share_by_race(players, races), F.col("race").asc_nulls_last())


def purchase_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    (purchases,) = _t(spark, root, "purchases")
    return _written(spark, root, "purchase_amount_stats", game.purchase_amount_stats(purchases))


def zero_purchase_share(spark: SparkSession, root: str) -> DataFrame:
    (purchases,) = _t(spark, root, "purchases")
    return _written(spark, root, "zero_purchase_share", game.zero_purchase_share(purchases))


def payer_activity(spark: SparkSession, root: str) -> DataFrame:
    players, purchases = _t(spark, root, "players", "purchases")
    return _written(spark, root, "payer_activity", game.payer_activity(players, purchases))


def payer_activity_distinct(spark: SparkSession, root: str) -> DataFrame:
    players, purchases = _t(spark, root, "players", "purchases")
    return _written(spark, root, "payer_activity_distinct", game.payer_activity_distinct(players, purchases))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    purchases, items = _t(spark, root, "purchases", "item_catalog")
    return _written(spark, root, "item_popularity", game.item_popularity(purchases, items), F.col("total_sales").desc())


def race_activity(spark: SparkSession, root: str) -> DataFrame:
    races, players, purchases = _t(spark, root, "races", "players", "purchases")
    return _written(spark, root, "race_activity", game.race_activity(races, players, purchases))


def purchase_frequency(spark: SparkSession, root: str) -> DataFrame:
    purchases, players = _t(spark, root, "purchases", "players")
    return _written(spark, root, "purchase_frequency", game.purchase_frequency(purchases, players), F.col("frequency_category").asc_nulls_last())


def payer_share_by_server_and_race(spark: SparkSession, root: str) -> DataFrame:
    return game.payer_share_by_server_and_race(*_t(spark, root, "players", "races"))


def payer_characteristic_tests(spark: SparkSession, root: str) -> DataFrame:
    return association.payer_characteristic_tests(*_t(spark, root, "players", "races"))


# Property market ---------------------------------------------------------------------------


def flats_without_outliers(spark: SparkSession, root: str) -> DataFrame:
    (flats,) = _t(spark, root, "flats")
    return _written(spark, root, "flats_without_outliers", prop.flats_without_outliers(flats))


def listing_duration_segments(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, "listing_duration_segments", prop.listing_duration_segments(*_t(spark, root, "flats", "listings", "localities", "settlement_types")), "region", "exposition_period")


def listing_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, "listing_seasonality", prop.listing_seasonality(*_t(spark, root, "flats", "listings", "localities", "settlement_types")), "publication_rank", "publication_month")


def locality_market_summary(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, "locality_market_summary", prop.locality_market_summary(*_t(spark, root, "flats", "listings", "localities")), F.col("total_ads").desc())


# Players, buyers and revenue -----------------------------------------------------------------


def payer_share_by_server(spark: SparkSession, root: str) -> DataFrame:
    (players,) = _t(spark, root, "players")
    return game.payer_share_by_server(players)


def payer_share_by_registration_month(spark: SparkSession, root: str) -> DataFrame:
    players, purchases = _t(spark, root, "players", "purchases")
    return game.payer_share_by_registration_month(players, purchases)


def seller_sales(spark: SparkSession, root: str) -> DataFrame:
    (purchases,) = _t(spark, root, "purchases")
    return revenue.seller_sales(purchases)


def seller_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    (purchases,) = _t(spark, root, "purchases")
    return buyers.seller_revenue_concentration(purchases)


def first_purchase_delay(spark: SparkSession, root: str) -> DataFrame:
    players, purchases = _t(spark, root, "players", "purchases")
    return buyers.first_purchase_delay(players, purchases)


def payer_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    players, purchases = _t(spark, root, "players", "purchases")
    return game.payer_share_by_class(players, purchases)


def race_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    races, players, purchases = _t(spark, root, "races", "players", "purchases")
    return game.race_activity_by_month(races, players, purchases)


def non_buyers_by_race(spark: SparkSession, root: str) -> DataFrame:
    return game.non_buyers_by_race(*_t(spark, root, "races", "players", "purchases"))


def buyer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_purchase_summary(*_t(spark, root, "purchases"))


def buyer_purchase_days(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_purchase_days(*_t(spark, root, "purchases"))


def buyer_gap_deciles(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_gap_deciles(*_t(spark, root, "purchases"))


def buyer_spend_deciles(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_spend_deciles(*_t(spark, root, "purchases"))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return buyers.revenue_concentration(*_t(spark, root, "purchases"))


def buyer_sessions(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_sessions(*_t(spark, root, "purchases"))


def purchase_frequency_by_race(spark: SparkSession, root: str) -> DataFrame:
    return buyers.purchase_frequency_by_race(*_t(spark, root, "purchases", "players", "races"))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_revenue(*_t(spark, root, "purchases"))


def monthly_revenue_by_race(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue_by_race(*_t(spark, root, "purchases", "players", "races"))


def revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_running_total(*_t(spark, root, "purchases"))


def purchase_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return revenue.purchase_hour_profile(*_t(spark, root, "purchases"))


def buyer_monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    return revenue.buyer_monthly_retention(*_t(spark, root, "purchases"))


# Items -----------------------------------------------------------------------------------------


def top_items_per_race(spark: SparkSession, root: str) -> DataFrame:
    return items.top_items_per_race(*_t(spark, root, "purchases", "players", "races", "item_catalog"))


def item_popularity_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return items.item_popularity_by_payer(*_t(spark, root, "purchases", "players", "item_catalog"))


def item_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return items.item_amount_quantiles(*_t(spark, root, "purchases"))


def item_pair_copurchase(spark: SparkSession, root: str) -> DataFrame:
    return items.item_pair_copurchase(*_t(spark, root, "purchases"))


def payer_conversion_by_first_item(spark: SparkSession, root: str) -> DataFrame:
    return items.payer_conversion_by_first_item(*_t(spark, root, "purchases", "players", "item_catalog"))


def item_repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return items.item_repeat_buyers(*_t(spark, root, "purchases", "item_catalog"))


def approx_item_buyers(spark: SparkSession, root: str) -> DataFrame:
    return items.approx_item_buyers(*_t(spark, root, "purchases"))


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    return items.approx_daily_buyers(*_t(spark, root, "purchases"))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return items.approx_amount_quantiles(*_t(spark, root, "purchases"))


def heavy_hitter_items(spark: SparkSession, root: str) -> DataFrame:
    return items.heavy_hitter_items(*_t(spark, root, "purchases"))


# Data quality ----------------------------------------------------------------------------------


def game_input_validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.game_input_validation(*_t(spark, root, "players", "races", "purchases", "item_catalog"))


def property_input_validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.property_input_validation(*_t(spark, root, "flats", "listings", "localities", "settlement_types"))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_deliveries(*_t(spark, root, "purchases"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_profile(*_t(spark, root, "purchases"))


# Property market, further analyses -------------------------------------------------------------

_STAR = ("flats", "listings", "localities", "settlement_types")


def time_on_market_drivers(spark: SparkSession, root: str) -> DataFrame:
    return prop.time_on_market_drivers(*_t(spark, root, *_STAR))


def locality_duration_segments(spark: SparkSession, root: str) -> DataFrame:
    return market.locality_duration_segments(*_t(spark, root, *_STAR))


def locality_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return market.locality_seasonality(*_t(spark, root, "flats", "listings", "localities"))


def listing_price_change_proxy(spark: SparkSession, root: str) -> DataFrame:
    return market.listing_price_change_proxy(*_t(spark, root, "flats", "listings"))


def seasonality_by_year(spark: SparkSession, root: str) -> DataFrame:
    return market.seasonality_by_year(*_t(spark, root, *_STAR))


def price_per_sqm_by_rooms(spark: SparkSession, root: str) -> DataFrame:
    return market.price_per_sqm_by_rooms(*_t(spark, root, "flats", "listings", "localities"))


def floor_position_premium(spark: SparkSession, root: str) -> DataFrame:
    return market.floor_position_premium(*_t(spark, root, "flats", "listings", "localities"))


def sold_share_by_settlement_type(spark: SparkSession, root: str) -> DataFrame:
    return market.sold_share_by_settlement_type(*_t(spark, root, "flats", "listings", "settlement_types"))


def locality_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return market.locality_price_quantiles(*_t(spark, root, "flats", "listings", "localities"))


def approx_locality_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_locality_price_quantiles(*_t(spark, root, "flats", "listings", "localities"))


def monthly_median_price_per_sqm(spark: SparkSession, root: str) -> DataFrame:
    return market.monthly_median_price_per_sqm(*_t(spark, root, "flats", "listings", "localities"))


def days_on_market_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return market.days_on_market_quantiles(*_t(spark, root, *_STAR))


def listing_price_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    return market.listing_price_percent_rank(*_t(spark, root, "flats", "listings"))


def active_listings_monthly(spark: SparkSession, root: str) -> DataFrame:
    return market.active_listings_monthly(*_t(spark, root, "listings"))


def sample_listings_by_locality(spark: SparkSession, root: str) -> DataFrame:
    return market.sample_listings_by_locality(*_t(spark, root, "flats", "listings", "localities"))


def flat_percentile_limits(spark: SparkSession, root: str) -> DataFrame:
    return outliers.flat_percentile_limits(*_t(spark, root, "flats"))


def purchase_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers.purchase_price_outliers(*_t(spark, root, "purchases"))


def time_on_market_survival(spark: SparkSession, root: str) -> DataFrame:
    return survival.time_on_market_survival(*_t(spark, root, *_STAR))


def flat_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    return outliers.flat_outlier_flags(*_t(spark, root, "flats"))


def iterative_outlier_trim(spark: SparkSession, root: str) -> DataFrame:
    return outliers.iterative_outlier_trim(*_t(spark, root, "flats"))


# Models ----------------------------------------------------------------------------------------


def payer_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    return payers.payer_propensity_model(*_t(spark, root, "players", "purchases"))


def payer_propensity_calibration(spark: SparkSession, root: str) -> DataFrame:
    return payers.payer_propensity_calibration(payer_propensity_model(spark, root))


def item_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.item_recommendations(*_t(spark, root, "purchases", "item_catalog"))


def flat_price_model(spark: SparkSession, root: str) -> DataFrame:
    return prices.flat_price_model(*_t(spark, root, "flats", "listings", "localities"))


def listing_sale_time_model(spark: SparkSession, root: str) -> DataFrame:
    return sale_time.listing_sale_time_model(*_t(spark, root, "flats", "listings", "localities"))


def flat_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.flat_kmeans_segments(*_t(spark, root, "flats", "listings"))


# Loads, report runs and streams ----------------------------------------------------------------
#
# These jobs write tables.  They go under output_dir(spark, ...), in a folder per
# job and snapshot, so a rerun on the same snapshot finds its own earlier commits
# and checkpoints and resumes from them.


def stream_source(root: str, name: str) -> str:
    """A file-stream glob matching the Parquet file or folder of table ``name`` in ``root``."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def purchases_clean_load(spark: SparkSession, root: str) -> DataFrame:
    (purchases,) = _t(spark, root, "purchases")
    out = _out(spark, "purchases_clean_load", root)
    clean = VersionedTable(spark, f"{out}/clean", loads.CLEAN_PURCHASES)
    quarantine = VersionedTable(spark, f"{out}/quarantine", loads.QUARANTINE)
    return loads.load_clean_purchases(purchases, clean, quarantine)


def purchases_merge_upsert(spark: SparkSession, root: str, daily_batches: int = 7) -> DataFrame:
    """Builds the clean table by merges from empty: one batch of everything received before the
    last ``daily_batches`` UTC receipt days, then one batch per remaining day, then the last day
    merged again (which changes nothing)."""
    (purchases,) = _t(spark, root, "purchases")
    out = _out(spark, "purchases_merge_upsert", root)
    clean = VersionedTable(spark, f"{out}/clean", loads.CLEAN_PURCHASES)
    quarantine = VersionedTable(spark, f"{out}/quarantine", loads.QUARANTINE)
    received = purchases.withColumn("_received_day", utc_day("received_at"))
    # One row per receipt day: bounded by the calendar span.
    days = sorted(r[0] for r in received.select("_received_day").distinct().collect())
    tail = days[-daily_batches:]
    if not tail:
        return loads.merge_purchase_batch(purchases, clean, quarantine, "empty")
    first = received.where(F.col("_received_day") < F.lit(tail[0]))
    loads.merge_purchase_batch(first.drop("_received_day"), clean, quarantine, f"before:{tail[0]}")
    # Set apart once, so that a day's merge does not read all purchases.
    last = materialize(received.where(F.col("_received_day") >= F.lit(tail[0])))
    for day in tail + tail[-1:]:
        batch = last.where(F.col("_received_day") == F.lit(day)).drop("_received_day")
        loads.merge_purchase_batch(batch, clean, quarantine, f"received:{day}")
    return clean.read()


def flat_price_index(spark: SparkSession, root: str) -> DataFrame:
    return price_index.flat_price_index(*_t(spark, root, "flats", "listings"))


def player_profiles_load(spark: SparkSession, root: str) -> DataFrame:
    tables = _t(spark, root, "players", "races", "purchases")
    table = VersionedTable(spark, _out(spark, "player_profiles_load", root), loads.PLAYER_PROFILES)
    return loads.load_player_profiles(*tables, table)


def daily_revenue_history(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, "daily_revenue_history", loads.daily_revenue_history(*_t(spark, root, "purchases")))


def listings_enriched_load(spark: SparkSession, root: str) -> DataFrame:
    tables = _t(spark, root, *_STAR)
    table = VersionedTable(spark, _out(spark, "listings_enriched_load", root), loads.ENRICHED_LISTINGS)
    return loads.load_enriched_listings(*tables, table)


def _report_out(spark: SparkSession, job: str, root: str, *names: str) -> str:
    """The output folder of a report on what the snapshot's tables hold now."""
    return output_dir(spark, f"{job}/{content_key(spark, [table_path(root, n) for n in names])}")


def game_report_run(spark: SparkSession, root: str) -> DataFrame:
    return reports.game_report(spark, root, _report_out(spark, "game_report_run", root, "players", "races", "purchases", "item_catalog"))


def property_report_run(spark: SparkSession, root: str) -> DataFrame:
    return reports.property_report(spark, root, _report_out(spark, "property_report_run", root, *_STAR))


def _stream_tables(spark: SparkSession, job: str, root: str):
    out = _out(spark, job, root)
    return out, f"{out}/_checkpoint"


def purchases_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _stream_tables(spark, "purchases_stream_ingest", root)
    clean = VersionedTable(spark, f"{out}/clean", loads.CLEAN_PURCHASES)
    quarantine = VersionedTable(spark, f"{out}/quarantine", loads.QUARANTINE)
    return streams.ingest_purchases(spark, stream_source(root, "purchases"), clean, quarantine, cp)


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _stream_tables(spark, "stream_daily_revenue", root)
    state = VersionedTable(spark, f"{out}/state", streams.DAILY_STATE)
    late = VersionedTable(spark, f"{out}/late", streams.LATE_STATE)
    return streams.stream_daily_revenue(spark, stream_source(root, "purchases"), state, late, cp)


def stream_hourly_zero_share(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _stream_tables(spark, "stream_hourly_zero_share", root)
    state = VersionedTable(spark, f"{out}/state", streams.HOURLY_STATE)
    return streams.stream_hourly_zero_share(spark, stream_source(root, "purchases"), state, cp)


def stream_payer_activity(spark: SparkSession, root: str) -> DataFrame:
    (players,) = _t(spark, root, "players")
    out, cp = _stream_tables(spark, "stream_payer_activity", root)
    state = VersionedTable(spark, f"{out}/state", streams.BUYER_STATE)
    return streams.stream_payer_activity(spark, stream_source(root, "purchases"), players, state, cp)


def stream_item_popularity(spark: SparkSession, root: str) -> DataFrame:
    (item_catalog,) = _t(spark, root, "item_catalog")
    out, cp = _stream_tables(spark, "stream_item_popularity", root)
    state = VersionedTable(spark, f"{out}/state", streams.PAIR_STATE)
    return streams.stream_item_popularity(spark, stream_source(root, "purchases"), item_catalog, state, cp)


def stream_buyer_sessions(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _stream_tables(spark, "stream_buyer_sessions", root)
    events = VersionedTable(spark, f"{out}/events", streams.EVENT_STATE)
    late = VersionedTable(spark, f"{out}/late", streams.LATE_STATE)
    return streams.stream_buyer_sessions(spark, stream_source(root, "purchases"), events, late, cp)


def stream_listing_publications(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _stream_tables(spark, "stream_listing_publications", root)
    state = VersionedTable(spark, f"{out}/state", streams.PUBLICATION_STATE)
    return streams.stream_listing_publications(spark, stream_source(root, "listings"), state, cp)
