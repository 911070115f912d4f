"""Report runs: every analysis of one domain on one snapshot, each written as its own table.

The input tables are read once, with their schemas checked before any work,
and every analysis is planned on those same DataFrames.  Each result is a
:class:`~marketlens.sources.store.VersionedTable` under ``out/<analysis>``:
it is either committed whole or absent, and a restarted run skips the
analyses already committed, so it ends with the same tables and counts as an
uninterrupted one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.plans import game
from marketlens.plans import property as prop
from marketlens.sources.store import VersionedTable
from marketlens.sources.tables import read_tables

Analysis = Callable[[Mapping[str, DataFrame]], DataFrame]

GAME_ANALYSES: dict[str, Analysis] = {
    "payer_share": lambda t: game.payer_share(t["players"]),
    "payer_share_by_race": lambda t: game.payer_share_by_race(t["players"], t["races"]),
    "purchase_amount_stats": lambda t: game.purchase_amount_stats(t["purchases"]),
    "zero_purchase_share": lambda t: game.zero_purchase_share(t["purchases"]),
    "payer_activity": lambda t: game.payer_activity(t["players"], t["purchases"]),
    "payer_activity_distinct": lambda t: game.payer_activity_distinct(t["players"], t["purchases"]),
    "item_popularity": lambda t: game.item_popularity(t["purchases"], t["item_catalog"]),
    "race_activity": lambda t: game.race_activity(t["races"], t["players"], t["purchases"]),
    "purchase_frequency": lambda t: game.purchase_frequency(t["purchases"], t["players"]),
}

_STAR = ("flats", "listings", "localities", "settlement_types")

PROPERTY_ANALYSES: dict[str, Analysis] = {
    "flats_without_outliers": lambda t: prop.flats_without_outliers(t["flats"]),
    "listing_duration_segments": lambda t: prop.listing_duration_segments(*[t[n] for n in _STAR]),
    "listing_seasonality": lambda t: prop.listing_seasonality(*[t[n] for n in _STAR]),
    "locality_market_summary": lambda t: prop.locality_market_summary(t["flats"], t["listings"], t["localities"]),
}


def run_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    analyses: Mapping[str, Analysis],
    out: str,
) -> DataFrame:
    """Write every analysis not yet committed under ``out`` and return (analysis, row_count) rows."""
    counts = []
    for name, analysis in analyses.items():
        folder = f"{out.rstrip('/')}/{name}"
        # The count is committed last, so a table that has one is finished and is not planned again.
        rows = VersionedTable(spark, folder, StructType()).manifest()["rows"]
        if rows is None:
            result = analysis(tables)
            table = VersionedTable(spark, folder, result.schema)
            table.commit(result, drop_others=True)
            rows = table.read().count()
            table.commit(None, rows=rows)
        counts.append((name, int(rows)))
    return spark.createDataFrame(counts, "analysis string, row_count bigint")


def game_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The nine game analyses of snapshot ``root``, written under ``out``."""
    tables = read_tables(spark, root, ["players", "races", "purchases", "item_catalog"])
    return run_report(spark, tables, GAME_ANALYSES, out)


def property_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The four property analyses of snapshot ``root``, written under ``out``."""
    tables = read_tables(spark, root, list(_STAR))
    return run_report(spark, tables, PROPERTY_ANALYSES, out)
