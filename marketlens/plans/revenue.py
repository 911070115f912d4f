"""Revenue over time: per day, per month and race, by hour of the week, cumulative, and retention; sales per seller.

Purchase rows are reduced by their grouping keys (map-side partial aggregation)
before any join, so a join to players carries per-(player, period) totals, not
purchase rows.  Calendar tables are generated from the observed date range: their
size grows with the span of days covered, not with the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import iso_weekday, month_start, parse_day, valid_time
from marketlens.functions.ratios import ratio


def _with_day(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("day", parse_day("date")).where(F.col("day").isNotNull())


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Per valid event day: rows, distinct buyers, revenue (NULL when no amount) and zero-amount rows."""
    per_buyer = _with_day(purchases).groupBy("day", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("amount").alias("_revenue"),
        F.count_if(F.col("amount") == 0).alias("_zero"),
    )
    return per_buyer.groupBy("day").agg(
        F.sum("_rows").cast("long").alias("purchases"),
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.sum("_revenue").alias("revenue"),
        F.sum("_zero").cast("long").alias("zero_purchases"),
    )


def monthly_revenue_by_race(purchases: DataFrame, players: DataFrame, races: DataFrame) -> DataFrame:
    """Per (event month, race): rows, distinct buyers, revenue and revenue of payers.

    Rows without a known player or race are left out.
    """
    per_buyer = (
        _with_day(purchases)
        .groupBy(month_start("day").alias("month"), "id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_revenue"))
    )
    joined = per_buyer.join(players.select("id", "race_id", "payer"), "id", "inner").join(races, "race_id", "inner")
    return joined.groupBy("month", "race_id", "race").agg(
        F.sum("_rows").cast("long").alias("purchases"),
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.sum("_revenue").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("payer") == 1, F.col("_revenue"))), F.lit(0.0)).alias("payer_revenue"),
    )


def revenue_running_total(purchases: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last event day, with revenue, running total and 7-day mean.

    Days without purchases have revenue 0.  The running windows run over the
    calendar, one row per day of the covered span.
    """
    daily = _with_day(purchases).groupBy("day").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    calendar = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("day")
    )
    days = calendar.join(daily, "day", "left").select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    # One row per calendar day: the window is as large as the covered span.
    by_day = Window.orderBy("day")
    return days.select(
        "day",
        "revenue",
        F.sum("revenue").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(
            "cumulative_revenue"
        ),
        F.avg("revenue").over(by_day.rowsBetween(-6, Window.currentRow)).alias("trailing_7d_mean"),
    )


def purchase_hour_profile(purchases: DataFrame) -> DataFrame:
    """Rows, revenue and mean amount per ISO weekday (1 = Monday) and hour, for valid day and time."""
    rows = _with_day(purchases).where(valid_time("time"))
    return rows.groupBy(
        iso_weekday("day").cast("int").alias("weekday"),
        F.substring("time", 1, 2).cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("revenue"),
        F.avg("amount").alias("avg_amount"),
    )


def buyer_monthly_retention(purchases: DataFrame) -> DataFrame:
    """Buyer cohorts by first positive-purchase month and the members active in each later month."""
    active = (
        _with_day(purchases)
        .where(F.col("amount") > 0)
        .select("id", month_start("day").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active.join(cohorts, "id", "inner")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    return activity.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        ratio("active_buyers", "cohort_size").alias("retention"),
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.

_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)
_TIME_OK = "coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"

DAILY_REVENUE_SQL = f"""
SELECT day, count(*)::BIGINT AS purchases, count(DISTINCT id)::BIGINT AS buyers, sum(amount) AS revenue,
       (count(*) FILTER (WHERE amount = 0))::BIGINT AS zero_purchases
FROM (SELECT *, {_DAY} AS day FROM purchases) WHERE day IS NOT NULL
GROUP BY day
"""

MONTHLY_REVENUE_BY_RACE_SQL = f"""
SELECT date_trunc('month', p.day)::DATE AS month, r.race_id, r.race, count(*)::BIGINT AS purchases,
       count(DISTINCT p.id)::BIGINT AS buyers, sum(p.amount) AS revenue,
       coalesce(sum(p.amount) FILTER (WHERE u.payer = 1), 0)::DOUBLE AS payer_revenue
FROM (SELECT *, {_DAY} AS day FROM purchases) p
JOIN players u ON u.id = p.id JOIN races r ON r.race_id = u.race_id
WHERE p.day IS NOT NULL
GROUP BY 1, 2, 3
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH d AS (
  SELECT day, coalesce(sum(amount), 0)::DOUBLE AS revenue
  FROM (SELECT *, {_DAY} AS day FROM purchases) WHERE day IS NOT NULL GROUP BY day
), cal AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d
), full_days AS (
  SELECT cal.day, coalesce(d.revenue, 0)::DOUBLE AS revenue FROM cal LEFT JOIN d ON d.day = cal.day
)
SELECT day, revenue,
       sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
       avg(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_7d_mean
FROM full_days
"""

PURCHASE_HOUR_PROFILE_SQL = f"""
SELECT isodow(day)::INTEGER AS weekday, CAST(substr(time, 1, 2) AS INTEGER) AS hour,
       count(*)::BIGINT AS purchases, sum(amount) AS revenue, avg(amount) AS avg_amount
FROM (SELECT *, {_DAY} AS day FROM purchases)
WHERE day IS NOT NULL AND {_TIME_OK}
GROUP BY 1, 2
"""

BUYER_MONTHLY_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT id, date_trunc('month', day)::DATE AS month
  FROM (SELECT *, {_DAY} AS day FROM purchases) WHERE day IS NOT NULL AND amount > 0
), c AS (
  SELECT id, min(month) AS cohort_month FROM a GROUP BY id
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
)
SELECT c.cohort_month, datediff('month', c.cohort_month, a.month)::INTEGER AS months_since,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_buyers,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM a JOIN c ON c.id = a.id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
"""


# Sales per seller ----------------------------------------------------------------------------


def seller_sales(purchases: DataFrame) -> DataFrame:
    """Per seller id (NULL kept as its own group): purchase rows, distinct buyers, revenue,
    zero-amount rows and the seller's share of all revenue.

    Every purchase row counts, as in the other purchase totals.  The distinct
    buyer count is planned by Spark on (seller, buyer) pairs first, so a seller
    holding a large part of all rows is spread over many tasks; the revenue total
    is a one-row scalar subquery rather than a window over all sellers.
    """
    total = purchases.agg(F.sum("amount")).scalar()
    return purchases.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("id").alias("buyers"),
        F.sum("amount").alias("revenue"),
        F.count_if(F.col("amount") == 0).alias("zero_amount_purchases"),
        ratio(F.sum("amount"), total).alias("revenue_share"),
    )


SELLER_SALES_SQL = """
SELECT seller_id, count(*)::BIGINT AS purchases, count(DISTINCT id)::BIGINT AS buyers, sum(amount) AS revenue,
       (count(*) FILTER (WHERE amount = 0))::BIGINT AS zero_amount_purchases,
       sum(amount) / NULLIF((SELECT sum(amount) FROM purchases), 0) AS revenue_share
FROM purchases GROUP BY seller_id
"""
