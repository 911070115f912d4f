"""Outliers: percentile limits and flags of flats, iterated trimming, and purchases far over their item's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import attach_values
from marketlens.operators.percentiles import column_percentiles, discrete_percentiles
from marketlens.operators.trim import TRIM_COLUMNS, outlier_flags, trim_outliers
from marketlens.session import materialize

LIMIT_LEVELS = (0.01, 0.05, 0.95, 0.99)


def _level_name(p: float) -> str:
    return f"p{round(p * 100):02d}"


def flat_percentile_limits(flats: DataFrame, levels=LIMIT_LEVELS) -> DataFrame:
    """One row per level: the exact discrete percentile of each trimmed column over all flats."""
    names = {_level_name(p): p for p in levels}
    wide = column_percentiles(flats, TRIM_COLUMNS, names)
    rows = F.array(
        *[
            F.struct(F.lit(float(p)).alias("p"), *[F.col(f"{c}__{name}").alias(c) for c in TRIM_COLUMNS])
            for name, p in names.items()
        ]
    )
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")


def flat_outlier_flags(flats: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Per flat, which bound it breaks, and whether the 1%/99% trim keeps it."""
    return outlier_flags(flats, lower, upper).withColumnRenamed("kept", "kept_at_1_99")


def iterative_outlier_trim(
    flats: DataFrame, lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Repeat the percentile trim on its own survivors until a round removes nothing or none are left.

    Each round's survivors are checkpointed to the shared checkpoint folder, so
    the plan of round k does not grow with k and a lost executor recomputes one
    round at most.  The loop in the driver only counts rows, and ends because
    every round but the last removes some.
    """
    current = materialize(flats.select(*flats.columns))
    size = current.count()
    rounds = 0
    while True:
        rounds += 1
        survivors = materialize(trim_outliers(current, lower, upper))
        kept = survivors.count()
        if kept == size or kept == 0:
            break
        current, size = survivors, kept
    return survivors.select("id", F.lit(rounds).cast("int").alias("rounds"))


FLAT_PERCENTILE_LIMITS_SQL = """
WITH lv AS (SELECT * FROM (VALUES (0.01), (0.05), (0.95), (0.99)) t(p)),
a AS (SELECT total_area AS x, row_number() OVER (ORDER BY total_area) AS rn, count(*) OVER () AS n
      FROM flats WHERE total_area IS NOT NULL),
r AS (SELECT rooms AS x, row_number() OVER (ORDER BY rooms) AS rn, count(*) OVER () AS n
      FROM flats WHERE rooms IS NOT NULL),
b AS (SELECT balcony AS x, row_number() OVER (ORDER BY balcony) AS rn, count(*) OVER () AS n
      FROM flats WHERE balcony IS NOT NULL),
c AS (SELECT ceiling_height AS x, row_number() OVER (ORDER BY ceiling_height) AS rn, count(*) OVER () AS n
      FROM flats WHERE ceiling_height IS NOT NULL)
SELECT lv.p::DOUBLE AS p,
       (SELECT x FROM a WHERE rn = ceil(lv.p * n)) AS total_area,
       (SELECT x FROM r WHERE rn = ceil(lv.p * n)) AS rooms,
       (SELECT x FROM b WHERE rn = ceil(lv.p * n)) AS balcony,
       (SELECT x FROM c WHERE rn = ceil(lv.p * n)) AS ceiling_height
FROM lv
"""

FLAT_OUTLIER_FLAGS_SQL = """
WITH lim AS (
  SELECT
    (SELECT total_area FROM (SELECT total_area, row_number() OVER (ORDER BY total_area) AS rn,
       count(*) OVER () AS n FROM flats WHERE total_area IS NOT NULL) WHERE rn = ceil(0.99 * n)) AS area_hi,
    (SELECT rooms FROM (SELECT rooms, row_number() OVER (ORDER BY rooms) AS rn,
       count(*) OVER () AS n FROM flats WHERE rooms IS NOT NULL) WHERE rn = ceil(0.99 * n)) AS rooms_hi,
    (SELECT balcony FROM (SELECT balcony, row_number() OVER (ORDER BY balcony) AS rn,
       count(*) OVER () AS n FROM flats WHERE balcony IS NOT NULL) WHERE rn = ceil(0.99 * n)) AS balcony_hi,
    (SELECT ceiling_height FROM (SELECT ceiling_height, row_number() OVER (ORDER BY ceiling_height) AS rn,
       count(*) OVER () AS n FROM flats WHERE ceiling_height IS NOT NULL) WHERE rn = ceil(0.99 * n)) AS ceiling_hi,
    (SELECT ceiling_height FROM (SELECT ceiling_height, row_number() OVER (ORDER BY ceiling_height) AS rn,
       count(*) OVER () AS n FROM flats WHERE ceiling_height IS NOT NULL) WHERE rn = ceil(0.01 * n)) AS ceiling_lo
)
SELECT f.id, f.total_area >= l.area_hi AS area_high, f.rooms >= l.rooms_hi AS rooms_high,
       f.balcony >= l.balcony_hi AS balcony_high, f.ceiling_height >= l.ceiling_hi AS ceiling_high,
       f.ceiling_height <= l.ceiling_lo AS ceiling_low,
       coalesce(f.total_area < l.area_hi AND f.rooms < l.rooms_hi AND f.balcony < l.balcony_hi
                AND f.ceiling_height < l.ceiling_hi AND f.ceiling_height > l.ceiling_lo, false) AS kept_at_1_99
FROM flats f, lim l
"""


def purchase_price_outliers(purchases: DataFrame, factor: float = 100) -> DataFrame:
    """Purchases charged at least ``factor`` times their item's usual price, for review.

    The usual price is the discrete median of the item's positive amounts, a repeated delivery
    counted once and outliers included.  The medians come to the purchases, not the other way
    round, so a tenth of all rows for one item is no burden; only the few rows found are then
    freed of repeated deliveries.
    """
    charged = purchases.where(F.col("item_code").isNotNull() & (F.col("amount") > 0)).select("transaction_id", "id", "item_code", "amount")
    once = charged.dropDuplicates(["transaction_id"])
    usual = discrete_percentiles(once, "amount", {"usual_price": 0.5}, by=["item_code"]).select("item_code", "usual_price")
    return (
        attach_values(charged, usual, "item_code")
        .where(F.col("amount") >= factor * F.col("usual_price"))
        .dropDuplicates(["transaction_id"])
        .select("transaction_id", "id", "item_code", "amount", "usual_price", (F.col("amount") / F.col("usual_price")).alias("price_ratio"))
    )


PURCHASE_PRICE_OUTLIERS_SQL = """
WITH charged AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, id, item_code, amount
  FROM purchases WHERE item_code IS NOT NULL AND amount > 0
), usual AS (SELECT item_code, quantile_disc(amount, 0.5) AS usual_price FROM charged GROUP BY item_code)
SELECT transaction_id, id, item_code, amount, usual_price, amount / usual_price AS price_ratio
FROM charged JOIN usual USING (item_code) WHERE amount >= 100 * usual_price
"""
