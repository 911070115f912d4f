"""Per-buyer behaviour: summaries, purchase days, global tiles, sessions and spend concentration.

Purchases are first reduced to one row per buyer (or per buyer and day), so the
heavy-tailed players that buy thousands of times only ever meet map-side
partial aggregation.  Global orderings over all buyers use the range-partitioned
position operator instead of an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import event_time, parse_day, valid_time
from marketlens.functions.labels import FREQUENCY_LABELS, tile_label
from marketlens.functions.ratios import ratio
from marketlens.operators.positions import equal_tiles, global_positions
from marketlens.operators.sessions import summarize_sessions
from marketlens.plans.game import frequency_tiles


def buyer_purchase_summary(purchases: DataFrame) -> DataFrame:
    """One row per player id in purchases: rows, positive rows, positive spend, day range and mean gap.

    The mean gap telescopes over the positive rows with a valid day:
    (latest - earliest positive day) / those rows.
    """
    day = parse_day("date")
    positive = F.col("amount") > 0
    pos_day = F.when(positive, day)
    return purchases.groupBy("id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(positive).alias("positive_purchases"),
        F.coalesce(F.sum(F.when(positive, F.col("amount"))), F.lit(0.0)).alias("total_spent"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        ratio(F.datediff(F.max(pos_day), F.min(pos_day)), F.count(pos_day)).alias("avg_days_between_purchases"),
    )


def buyer_purchase_days(purchases: DataFrame) -> DataFrame:
    """Per (player, day) with positive purchases: the day's rows and days since the previous purchase day.

    The window runs per player over distinct days, never over purchase rows.
    """
    days = (
        purchases.where(F.col("amount") > 0)
        .select("id", parse_day("date").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("id", "day")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    previous = F.lag("day").over(Window.partitionBy("id").orderBy("day"))
    return days.select(
        "id",
        "day",
        "purchases",
        F.coalesce(F.datediff("day", previous), F.lit(0)).cast("int").alias("days_since_previous"),
    )


def buyer_gap_deciles(purchases: DataFrame, tiles: int = 10) -> DataFrame:
    """Buyers with a positive purchase in equal global tiles by mean gap (descending, NULL first, id)."""
    gaps = buyer_purchase_summary(purchases).where(F.col("positive_purchases") > 0)
    gaps = gaps.select("id", "avg_days_between_purchases")
    order = [F.col("avg_days_between_purchases").desc_nulls_first(), F.col("id").asc()]
    return equal_tiles(gaps, tiles, order, tile="tile")


def positive_spend(purchases: DataFrame) -> DataFrame:
    """One row per buyer with a positive amount: id and spend (sum of positive amounts)."""
    return (
        purchases.where(F.col("amount") > 0)
        .groupBy("id")
        .agg(F.sum("amount").alias("spend"))
    )


def buyer_spend_deciles(purchases: DataFrame, tiles: int = 10) -> DataFrame:
    """Equal tiles of buyers by spend (descending, ties by id) with spend range and share per tile."""
    spend = positive_spend(purchases)
    total = spend.agg(F.sum("spend")).scalar()
    tiled = equal_tiles(spend, tiles, [F.col("spend").desc(), F.col("id").asc()], tile="tile")
    return tiled.groupBy("tile").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
        F.sum("spend").alias("total_spend"),
        ratio(F.sum("spend"), total).alias("spend_share"),
    )


def concentration(totals: DataFrame, key: str, count_name: str) -> DataFrame:
    """How unequal ``spend`` is among the rows of ``totals``, one per ``key``.

    Returns one row: their number, the shares of the top 1% and 10%, and the Gini coefficient.
    With rows numbered j = 1..N by spend descending, the sum of |x_i - x_j| over
    ordered pairs is 2 * sum((N + 1 - 2j) * x_j), so the Gini coefficient needs
    one global numbering and one sum, not the pairs.
    """
    ranked = global_positions(totals, [F.col("spend").desc(), F.col(key).asc()], position="j", total="n")
    stats = ranked.agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum("spend").alias("_s"),
        F.sum(F.when(F.col("j") <= F.ceil(F.col("n") / 100), F.col("spend"))).alias("_top1"),
        F.sum(F.when(F.col("j") <= F.ceil(F.col("n") / 10), F.col("spend"))).alias("_top10"),
        F.sum((F.col("n") + 1 - 2 * F.col("j")).cast("double") * F.col("spend")).alias("_g"),
    )
    return stats.select(
        count_name,
        ratio(F.col("_top1"), F.col("_s")).alias("top1_share"),
        ratio(F.col("_top10"), F.col("_s")).alias("top10_share"),
        ratio(F.col("_g"), F.col(count_name) * F.col("_s")).alias("gini"),
    )


def revenue_concentration(purchases: DataFrame) -> DataFrame:
    """Buyers, spend shares of the top 1% and 10% of buyers, and the Gini coefficient of spend."""
    return concentration(positive_spend(purchases), "id", "buyers")


def seller_revenue_concentration(purchases: DataFrame) -> DataFrame:
    """The same for the positive revenue of sellers; purchases without a seller are left out."""
    sold = purchases.where(F.col("seller_id").isNotNull() & (F.col("amount") > 0))
    return concentration(sold.groupBy("seller_id").agg(F.sum("amount").alias("spend")), "seller_id", "sellers")


def valid_events(purchases: DataFrame) -> DataFrame:
    """Rows with a valid day and time, one per transaction, with their UTC event time."""
    return (
        purchases.where(valid_time("time"))
        .withColumn("_day", parse_day("date"))
        .where(F.col("_day").isNotNull())
        .select("transaction_id", "id", "amount", "received_at", event_time("_day", "time").alias("event_at"))
        .dropDuplicates(["transaction_id"])
    )


def session_summary(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each player's events (id, event_at, amount) with an inactivity gap."""
    return summarize_sessions(events, "id", "event_at", "amount", gap_seconds).select(
        "id",
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        F.col("events").alias("purchases"),
        F.col("total").alias("spend"),
    )


def buyer_sessions(purchases: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per player, sessions of purchases separated by more than ``gap_seconds`` without one."""
    return session_summary(valid_events(purchases), gap_seconds)


def purchase_frequency_by_race(
    purchases: DataFrame,
    players: DataFrame,
    races: DataFrame,
    min_purchases: int = 25,
    labels: tuple[str, ...] = FREQUENCY_LABELS,
) -> DataFrame:
    """The global purchase-frequency tiles, profiled per race of the known buyers."""
    tiled = frequency_tiles(purchases, min_purchases, len(labels))
    known = tiled.join(players.select("id", "race_id", "payer"), "id", "inner").join(races, "race_id", "inner")
    return known.groupBy("race_id", "race", tile_label("tile", labels).alias("frequency_category")).agg(
        F.count(F.lit(1)).alias("total_players"),
        F.count_if(F.col("payer") == 1).alias("paying_players"),
        F.avg("avg_days_between_purchases").alias("avg_days_between_purchases"),
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.

_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)
_TIME_OK = "coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"

BUYER_PURCHASE_SUMMARY_SQL = f"""
SELECT id, count(*)::BIGINT AS purchases, (count(*) FILTER (WHERE amount > 0))::BIGINT AS positive_purchases,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::DOUBLE AS total_spent,
       min(day) AS first_day, max(day) AS last_day,
       (max(day) FILTER (WHERE amount > 0) - min(day) FILTER (WHERE amount > 0))::DOUBLE
         / NULLIF(count(day) FILTER (WHERE amount > 0), 0) AS avg_days_between_purchases
FROM (SELECT *, {_DAY} AS day FROM purchases)
GROUP BY id
"""

BUYER_PURCHASE_DAYS_SQL = f"""
WITH d AS (
  SELECT id, day, count(*) AS purchases
  FROM (SELECT *, {_DAY} AS day FROM purchases) WHERE amount > 0 AND day IS NOT NULL
  GROUP BY id, day
)
SELECT id, day, purchases::BIGINT AS purchases,
       coalesce(day - lag(day) OVER (PARTITION BY id ORDER BY day), 0)::INTEGER AS days_since_previous
FROM d
"""

BUYER_GAP_DECILES_SQL = f"""
WITH g AS (
  SELECT id, (max(day) - min(day))::DOUBLE / NULLIF(count(day), 0) AS avg_days_between_purchases
  FROM (SELECT *, {_DAY} AS day FROM purchases) WHERE amount > 0
  GROUP BY id
)
SELECT id, avg_days_between_purchases,
       ntile(10) OVER (ORDER BY avg_days_between_purchases DESC NULLS FIRST, id)::INTEGER AS tile
FROM g
"""

BUYER_SPEND_DECILES_SQL = """
WITH s AS (SELECT id, sum(amount) AS spend FROM purchases WHERE amount > 0 GROUP BY id),
t AS (SELECT *, ntile(10) OVER (ORDER BY spend DESC, id) AS tile FROM s)
SELECT tile::INTEGER AS tile, count(*)::BIGINT AS buyers, min(spend) AS min_spend, max(spend) AS max_spend,
       sum(spend) AS total_spend, sum(spend) / (SELECT sum(spend) FROM s) AS spend_share
FROM t GROUP BY tile
"""

REVENUE_CONCENTRATION_SQL = """
WITH s AS (SELECT id, sum(amount) AS x FROM purchases WHERE amount > 0 GROUP BY id),
r AS (SELECT x, row_number() OVER (ORDER BY x DESC, id) AS j, count(*) OVER () AS n FROM s)
SELECT (SELECT count(*) FROM s)::BIGINT AS buyers,
       sum(x) FILTER (WHERE j <= ceil(0.01 * n)) / sum(x) AS top1_share,
       sum(x) FILTER (WHERE j <= ceil(0.1 * n)) / sum(x) AS top10_share,
       (SELECT sum(abs(a.x - b.x)) FROM s a, s b) / (2.0 * max(n) * sum(x)) AS gini
FROM r
"""

SELLER_REVENUE_CONCENTRATION_SQL = """
WITH s AS (SELECT seller_id, sum(amount) AS x FROM purchases WHERE amount > 0 AND seller_id IS NOT NULL GROUP BY seller_id),
r AS (SELECT x, row_number() OVER (ORDER BY x DESC, seller_id) AS j, count(*) OVER () AS n FROM s)
SELECT count(*) AS sellers,
       sum(x) FILTER (WHERE j <= ceil(n / 100)) / sum(x) AS top1_share,
       sum(x) FILTER (WHERE j <= ceil(n / 10)) / sum(x) AS top10_share,
       sum((n + 1 - 2 * j) * x) / (max(n) * sum(x)) AS gini
FROM r
"""

BUYER_SESSIONS_SQL = f"""
WITH e AS (
  SELECT DISTINCT transaction_id, id, amount,
         (day + CAST(time AS TIME)) AS event_at
  FROM (SELECT *, {_DAY} AS day FROM purchases) WHERE day IS NOT NULL AND {_TIME_OK}
), g AS (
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

PURCHASE_FREQUENCY_BY_RACE_SQL = f"""
WITH pos AS (
  SELECT id, {_DAY} AS day FROM purchases WHERE amount > 0
), per_buyer AS (
  SELECT id, count(*) AS n, (max(day) - min(day))::DOUBLE / NULLIF(count(day), 0) AS gap
  FROM pos GROUP BY id HAVING count(*) >= 25
), tiled AS (
  SELECT *, ntile(3) OVER (ORDER BY gap DESC NULLS FIRST, id) AS tile FROM per_buyer
)
SELECT r.race_id, r.race,
       CASE tile WHEN 1 THEN 'Высокая частота' WHEN 2 THEN 'Средняя частота'
                 ELSE 'Низкая частота' END AS frequency_category,
       count(*)::BIGINT AS total_players, (count(*) FILTER (WHERE u.payer = 1))::BIGINT AS paying_players,
       avg(gap) AS avg_days_between_purchases
FROM tiled JOIN players u ON u.id = tiled.id JOIN races r ON r.race_id = u.race_id
GROUP BY 1, 2, 3
"""


# Time from registration to the first purchase ------------------------------------------------


def first_purchase_delay(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per registration month: players, buyers and how soon buyers made their first purchase.

    A buyer is a player with at least one purchase row on a valid day; the delay
    is the whole days from registration to the earliest such day.  Buyers are
    counted in one of five delay groups (first purchase dated before registration,
    on the registration day, within a week, within a month, later) and the mean
    delay covers all of them.  Purchases are reduced to one row per buyer before
    the join with players.
    """
    first = (
        purchases.select("id", parse_day("date").alias("_day"))
        .where(F.col("_day").isNotNull())
        .groupBy("id")
        .agg(F.min("_day").alias("_first_day"))
    )
    rows = players.select("id", "registration_dt").join(first, "id", "left")
    delay = F.datediff("_first_day", "registration_dt")
    rows = rows.select(F.trunc("registration_dt", "month").alias("registration_month"), delay.alias("_delay"))
    d = F.col("_delay")
    return rows.groupBy("registration_month").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count(d).alias("buyers"),
        F.count_if(d < 0).alias("before_registration"),
        F.count_if(d == 0).alias("same_day"),
        F.count_if(d.between(1, 7)).alias("within_week"),
        F.count_if(d.between(8, 30)).alias("within_month"),
        F.count_if(d > 30).alias("later"),
        F.avg(d).cast("double").alias("avg_days_to_first_purchase"),
    )


FIRST_PURCHASE_DELAY_SQL = f"""
WITH first AS (
  SELECT id, min(day) AS first_day FROM (SELECT id, {_DAY} AS day FROM purchases) WHERE day IS NOT NULL GROUP BY id
), d AS (
  SELECT date_trunc('month', u.registration_dt)::DATE AS registration_month,
         (f.first_day - u.registration_dt) AS delay
  FROM players u LEFT JOIN first f ON f.id = u.id
)
SELECT registration_month, count(*)::BIGINT AS registered, count(delay)::BIGINT AS buyers,
       (count(*) FILTER (WHERE delay < 0))::BIGINT AS before_registration,
       (count(*) FILTER (WHERE delay = 0))::BIGINT AS same_day,
       (count(*) FILTER (WHERE delay BETWEEN 1 AND 7))::BIGINT AS within_week,
       (count(*) FILTER (WHERE delay BETWEEN 8 AND 30))::BIGINT AS within_month,
       (count(*) FILTER (WHERE delay > 30))::BIGINT AS later,
       avg(delay)::DOUBLE AS avg_days_to_first_purchase
FROM d GROUP BY registration_month
"""
