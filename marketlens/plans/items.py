"""Item analyses: rankings per race, payer split, amount percentiles and sketches of item demand.

Purchase rows are reduced to one row per (item, player) before any join or
window, so the hot item that holds a tenth of all rows is only ever combined
map-side.  Exact percentiles per item go through the range-partitioned
percentile operator, which splits the hot item over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_day
from marketlens.functions.labels import payer_category
from marketlens.functions.ratios import ratio
from marketlens.operators.cooccurrence import pair_counts
from marketlens.operators.percentiles import discrete_percentiles
from marketlens.plans.game import item_buyer_pairs

AMOUNT_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def top_items_per_race(
    purchases: DataFrame, players: DataFrame, races: DataFrame, item_catalog: DataFrame, top: int = 5
) -> DataFrame:
    """The ``top`` most purchased catalogued items per race, with ties at the edge kept (rank <= top)."""
    per_race = (
        item_buyer_pairs(purchases)
        .join(players.select("id", "race_id"), "id", "inner")
        .groupBy("race_id", "item_code")
        .agg(F.sum("rows").alias("sales"))
        .join(races, "race_id", "inner")
        .join(item_catalog, "item_code", "inner")
    )
    # One row per (race, item): a race's window holds at most the catalogued items.
    rank = F.rank().over(Window.partitionBy("race_id").orderBy(F.col("sales").desc()))
    return (
        per_race.withColumn("item_rank", rank.cast("int"))
        .where(F.col("item_rank") <= top)
        .select("race_id", "race", "item_code", "game_items", F.col("sales").cast("long").alias("sales"), "item_rank")
    )


def item_popularity_by_payer(purchases: DataFrame, players: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Item sales and both shares computed within the payer and within the non-payer category.

    The category totals cover every joined row, including NULL and uncatalogued codes.
    """
    pairs = item_buyer_pairs(purchases).join(players.select("id", "payer"), "id", "inner").withColumn(
        "payer_category", payer_category("payer")
    )
    totals = pairs.groupBy("payer_category").agg(
        F.sum("rows").alias("_rows"), F.count_distinct("id").alias("_buyers")
    )
    per_item = (
        pairs.where(F.col("item_code").isNotNull())
        .groupBy("payer_category", "item_code")
        .agg(F.sum("rows").alias("total_sales"), F.count(F.lit(1)).alias("_item_buyers"))
    )
    return (
        per_item.join(totals, "payer_category", "inner")
        .join(item_catalog, "item_code", "inner")
        .select(
            "payer_category",
            "item_code",
            "game_items",
            F.col("total_sales").cast("long").alias("total_sales"),
            ratio("total_sales", "_rows").alias("sales_share"),
            ratio("_item_buyers", "_buyers").alias("buyer_share"),
        )
    )


def item_amount_quantiles(purchases: DataFrame) -> DataFrame:
    """Exact discrete median, 95th and 99th percentile of amounts per non-NULL item code."""
    rows = purchases.where(F.col("item_code").isNotNull())
    return discrete_percentiles(rows, "amount", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, by=["item_code"]).select(
        "item_code", F.col("n").cast("long").alias("n"), "p50", "p95", "p99"
    )


def approx_item_buyers(purchases: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Rows and estimated distinct buyers per item code, exact for items with few buyers.

    Buyers are estimated with HyperLogLog++ at relative standard deviation
    ``rsd``; codes whose estimate is under ``exact_below`` are recounted exactly
    from their (item, player) pairs, so small counts carry no sketch error.
    """
    coded = purchases.where(F.col("item_code").isNotNull())
    estimates = coded.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("sales"), F.approx_count_distinct("id", rsd).alias("_approx")
    )
    small = estimates.where(F.col("_approx") < exact_below).select("item_code")
    # The recount covers only codes with a small estimate: at most exact_below buyers each.
    exact = (
        coded.select("item_code", "id")
        .join(small, "item_code", "left_semi")
        .groupBy("item_code")
        .agg(F.count_distinct("id").alias("_exact"))
    )
    return estimates.join(exact, "item_code", "left").select(
        "item_code",
        F.col("sales").cast("long").alias("sales"),
        F.coalesce("_exact", "_approx").cast("long").alias("approx_buyers"),
    )


def approx_daily_buyers(purchases: DataFrame, rsd: float = 0.005, exact_below: int = 1000) -> DataFrame:
    """Exact rows and estimated distinct buyers per valid event day, exact for days with few buyers.

    HyperLogLog++ at relative standard deviation ``rsd`` estimates each day;
    days whose estimate is under ``exact_below`` are recounted exactly, since a
    relative bound leaves no room for error on a small count.
    """
    days = purchases.select("id", parse_day("date").alias("day")).where(F.col("day").isNotNull())
    estimates = days.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"), F.approx_count_distinct("id", rsd).alias("_approx")
    )
    small = estimates.where(F.col("_approx") < exact_below).select("day")
    # The recount covers only days with a small estimate: at most exact_below buyers each.
    exact = days.join(small, "day", "left_semi").groupBy("day").agg(F.count_distinct("id").alias("_exact"))
    return estimates.join(exact, "day", "left").select(
        "day",
        F.col("purchases").cast("long").alias("purchases"),
        F.coalesce("_exact", "_approx").cast("long").alias("approx_buyers"),
    )


def approx_amount_quantiles(purchases: DataFrame, levels=AMOUNT_LEVELS, accuracy: int = 10000) -> DataFrame:
    """Percentiles of the amount from one Greenwald-Khanna sketch, rank error about n / accuracy."""
    arr = F.percentile_approx("amount", list(levels), accuracy)
    sketch = purchases.agg(arr.alias("_q"))
    return sketch.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in levels]).alias("p"), F.col("_q").alias("amount")))
        .alias("_z")
    ).select(F.col("_z.p").alias("p"), F.col("_z.amount").cast("double").alias("amount"))


def heavy_hitter_items(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Item codes holding at least ``share`` of all purchase rows, with their row counts.

    Counting per code is a partial (map-side) aggregation whose shuffle carries
    one row per code and task, so the counts are exact at no extra cost; the
    threshold is applied against the total row count as a scalar subquery.
    """
    counts = purchases.groupBy("item_code").agg(F.count(F.lit(1)).alias("approx_sales"))
    total = counts.agg(F.sum("approx_sales")).scalar()
    return counts.where(
        F.col("item_code").isNotNull() & (F.col("approx_sales") >= F.lit(share) * total)
    ).select("item_code", F.col("approx_sales").cast("long").alias("approx_sales"))


def item_pair_copurchase(purchases: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Pairs of item codes found together in at least ``min_baskets`` baskets.

    A basket is the set of distinct item codes one player bought on one valid
    day.  An item in fewer than ``min_baskets`` baskets cannot be in such a
    pair, so those items are left out before pairs are counted (exactly, per
    task, by the co-occurrence operator).  support = baskets / all baskets;
    confidence_a_to_b = baskets / baskets holding item_a.
    """
    baskets = (
        purchases.where(F.col("item_code").isNotNull())
        .select("id", parse_day("date").alias("day"), "item_code")
        .where(F.col("day").isNotNull())
        .distinct()
    )
    per_item = baskets.groupBy("item_code").agg(F.count(F.lit(1)).alias("_item_baskets"))
    frequent = per_item.where(F.col("_item_baskets") >= min_baskets)
    total = baskets.select("id", "day").distinct().agg(F.count(F.lit(1))).scalar()
    pairs = pair_counts(baskets.join(frequent.select("item_code"), "item_code", "left_semi"), ["id", "day"], "item_code")
    return (
        pairs.where(F.col("baskets") >= min_baskets)
        .join(frequent.withColumnRenamed("item_code", "item_a"), "item_a", "inner")
        .select(
            "item_a",
            "item_b",
            F.col("baskets").cast("long").alias("baskets"),
            ratio("baskets", total).alias("support"),
            ratio("baskets", "_item_baskets").alias("confidence_a_to_b"),
        )
    )


def payer_conversion_by_first_item(purchases: DataFrame, players: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Known buyers grouped by the item of their first positive purchase: buyers, payers, payer share.

    The first purchase is the earliest valid day, ties broken by the lowest
    transaction id; ``min_by`` over that order is combined map-side, so a
    player with many purchases never meets a window.  Uncatalogued codes keep
    a NULL name.
    """
    first = (
        purchases.where(F.col("amount") > 0)
        .select("id", "transaction_id", "item_code", parse_day("date").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("id")
        .agg(F.min_by("item_code", F.struct("day", "transaction_id")).alias("item_code"))
    )
    known = first.join(players.select("id", "payer"), "id", "inner")
    per_item = known.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("payer") == 1).alias("payers")
    )
    return per_item.join(item_catalog, "item_code", "left").select(
        "item_code", "game_items", "buyers", "payers", ratio("payers", "buyers").alias("payer_share")
    )


def item_repeat_buyers(purchases: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Per catalogued item: distinct buyers, those with two or more purchase rows of it, and their share."""
    per_item = (
        item_buyer_pairs(purchases)
        .where(F.col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("rows") >= 2).alias("repeat_buyers"))
    )
    return per_item.join(item_catalog, "item_code", "inner").select(
        "item_code", "game_items", "buyers", "repeat_buyers", ratio("repeat_buyers", "buyers").alias("repeat_share")
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.

_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)

TOP_ITEMS_PER_RACE_SQL = """
WITH s AS (
  SELECT r.race_id, r.race, i.item_code, i.game_items, count(*) AS sales
  FROM purchases p JOIN players u ON u.id = p.id JOIN races r ON r.race_id = u.race_id
       JOIN item_catalog i ON i.item_code = p.item_code
  GROUP BY 1, 2, 3, 4
), k AS (SELECT *, rank() OVER (PARTITION BY race_id ORDER BY sales DESC) AS item_rank FROM s)
SELECT race_id, race, item_code, game_items, sales::BIGINT AS sales, item_rank::INTEGER AS item_rank
FROM k WHERE item_rank <= 5
"""

ITEM_POPULARITY_BY_PAYER_SQL = """
WITH j AS (
  SELECT p.item_code, p.id, CASE WHEN u.payer = 1 THEN 'Платящий' ELSE 'Неплатящий' END AS payer_category
  FROM purchases p JOIN players u ON u.id = p.id
), t AS (
  SELECT payer_category, count(*) AS n, count(DISTINCT id) AS b FROM j GROUP BY 1
), s AS (
  SELECT payer_category, item_code, count(*) AS total_sales, count(DISTINCT id) AS buyers
  FROM j WHERE item_code IS NOT NULL GROUP BY 1, 2
)
SELECT s.payer_category, s.item_code, i.game_items, s.total_sales::BIGINT AS total_sales,
       s.total_sales::DOUBLE / t.n AS sales_share, s.buyers::DOUBLE / t.b AS buyer_share
FROM s JOIN t ON t.payer_category = s.payer_category JOIN item_catalog i ON i.item_code = s.item_code
"""

ITEM_AMOUNT_QUANTILES_SQL = """
WITH v AS (
  SELECT item_code, amount, row_number() OVER (PARTITION BY item_code ORDER BY amount) AS rn,
         count(*) OVER (PARTITION BY item_code) AS n
  FROM purchases WHERE item_code IS NOT NULL AND amount IS NOT NULL
)
SELECT item_code, max(n)::BIGINT AS n,
       max(amount) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       max(amount) FILTER (WHERE rn = ceil(0.95 * n)) AS p95,
       max(amount) FILTER (WHERE rn = ceil(0.99 * n)) AS p99
FROM v GROUP BY item_code
"""

HEAVY_HITTER_ITEMS_SQL = """
SELECT item_code, count(*)::BIGINT AS approx_sales
FROM purchases WHERE item_code IS NOT NULL
GROUP BY item_code HAVING count(*) >= 0.01 * (SELECT count(*) FROM purchases)
"""

ITEM_PAIR_COPURCHASE_SQL = f"""
WITH b AS (
  SELECT DISTINCT id, {_DAY} AS day, item_code FROM purchases WHERE item_code IS NOT NULL
), v AS (SELECT * FROM b WHERE day IS NOT NULL),
n AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT id, day FROM v)),
i AS (SELECT item_code, count(*) AS baskets FROM v GROUP BY item_code),
p AS (
  SELECT x.item_code AS item_a, y.item_code AS item_b, count(*) AS baskets
  FROM v x JOIN v y ON x.id = y.id AND x.day = y.day AND x.item_code < y.item_code
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT p.item_a, p.item_b, p.baskets::BIGINT AS baskets, p.baskets::DOUBLE / n.baskets AS support,
       p.baskets::DOUBLE / i.baskets AS confidence_a_to_b
FROM p, n, i WHERE i.item_code = p.item_a
"""

PAYER_CONVERSION_BY_FIRST_ITEM_SQL = f"""
WITH p AS (
  SELECT id, transaction_id, item_code, {_DAY} AS day FROM purchases WHERE amount > 0
), f AS (
  SELECT id, item_code, row_number() OVER (PARTITION BY id ORDER BY day, transaction_id) AS rn
  FROM p WHERE day IS NOT NULL
)
SELECT f.item_code, i.game_items, count(*)::BIGINT AS buyers,
       (count(*) FILTER (WHERE u.payer = 1))::BIGINT AS payers,
       (count(*) FILTER (WHERE u.payer = 1))::DOUBLE / count(*) AS payer_share
FROM f JOIN players u ON u.id = f.id LEFT JOIN item_catalog i ON i.item_code = f.item_code
WHERE f.rn = 1
GROUP BY f.item_code, i.game_items
"""

ITEM_REPEAT_BUYERS_SQL = """
WITH b AS (SELECT item_code, id, count(*) AS n FROM purchases WHERE item_code IS NOT NULL GROUP BY 1, 2)
SELECT b.item_code, i.game_items, count(*)::BIGINT AS buyers,
       (count(*) FILTER (WHERE n >= 2))::BIGINT AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_share
FROM b JOIN item_catalog i ON i.item_code = b.item_code
GROUP BY b.item_code, i.game_items
"""
