"""One job per building block of the analyses, applied to the snapshot tables where the analyses use it.

Each ``(spark, root) -> DataFrame`` function shows one operator on its own:
a scan, a projection, a filter, a case expression, a join, an aggregate, a
window or a scalar function, over the same tables and with the same semantics
as inside the analyses of :mod:`marketlens.plans`.  They double as small,
checkable specifications: every one has a DuckDB statement beside it.

Operators that are the whole of an analysis (the global aggregate, the
two-level aggregate, the percentile trim, sorts) are served by that
analysis's job in :mod:`marketlens.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import add_days, month_start, parse_day
from marketlens.functions.labels import exposition_period, payer_category, region
from marketlens.functions.ratios import percent, ratio, unit_price
from marketlens.operators.percentiles import discrete_percentiles
from marketlens.operators.trim import trim_outliers
from marketlens.plans.game import frequency_tiles
from marketlens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Scans, projections and filters --------------------------------------------------------------


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The purchases table with its declared columns and types."""
    return _t(spark, root, "purchases")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Purchases projected to player, transaction, parsed purchase day and amount."""
    return _t(spark, root, "purchases").select(
        "id", "transaction_id", parse_day("date").alias("purchase_date"), "amount"
    )


def project_star(spark: SparkSession, root: str) -> DataFrame:
    """Every listing column of the listings whose flat exists (all columns of one side of a join)."""
    listings = _t(spark, root, "listings").alias("a")
    flats = _t(spark, root, "flats").select("id").alias("f")
    return listings.join(flats, F.col("a.id") == F.col("f.id"), "inner").select("a.*")


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with a positive amount; NULL amounts fail the comparison."""
    return _t(spark, root, "purchases").where(F.col("amount") > 0)


def filter_conjunction(spark: SparkSession, root: str) -> DataFrame:
    """Listings removed within a year (0 < days < 365) and priced above one million."""
    return _t(spark, root, "listings").where(
        (F.col("days_exposition") > 0) & (F.col("days_exposition") < 365) & (F.col("last_price") > 1_000_000)
    )


def filter_between(spark: SparkSession, root: str) -> DataFrame:
    """Listings published in 2015 to 2018, both years included, written as a date range for pushdown."""
    day = F.col("first_day_exposition")
    return _t(spark, root, "listings").where(
        (day >= F.lit("2015-01-01").cast("date")) & (day < F.lit("2019-01-01").cast("date"))
    )


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Listings with a known time on market."""
    return _t(spark, root, "listings").where(F.col("days_exposition").isNotNull())


def case_simple(spark: SparkSession, root: str) -> DataFrame:
    """Each player's payer category; a NULL flag takes the default, non-payer."""
    return _t(spark, root, "players").select("id", "payer", payer_category("payer").alias("payer_category"))


def case_searched(spark: SparkSession, root: str) -> DataFrame:
    """Each locality's region: the main city by exact name, otherwise the surrounding region."""
    return _t(spark, root, "localities").select("city_id", "city", region("city").alias("region"))


def bucket_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's time-on-market bucket; NULL and in-between values fall to the last label."""
    return _t(spark, root, "listings").select(
        "id", "days_exposition", exposition_period("days_exposition").alias("exposition_period")
    )


def scalar_subquery_select(spark: SparkSession, root: str) -> DataFrame:
    """Rows per non-NULL item code as a share of all purchase rows, the total as a scalar subquery."""
    purchases = _t(spark, root, "purchases")
    per_code = purchases.groupBy("item_code").agg(F.count(F.lit(1)).alias("total_sales"))
    total = per_code.agg(F.sum("total_sales")).scalar()
    return per_code.where(F.col("item_code").isNotNull()).select(
        "item_code", "total_sales", ratio("total_sales", total).alias("sales_share")
    )


def scalar_subquery_filter(spark: SparkSession, root: str) -> DataFrame:
    """Flats strictly below the exact 99th percentile of total area over all flats."""
    flats = _t(spark, root, "flats")
    bound = discrete_percentiles(flats, "total_area", {"p99": 0.99}).select("p99")
    return flats.where(F.col("total_area") < bound.scalar())


# Joins ----------------------------------------------------------------------------------------


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Players with their race name; unknown or NULL races and races without players drop out."""
    return _t(spark, root, "players").select("id", "race_id").join(_t(spark, root, "races"), "race_id", "inner").select(
        "id", "race_id", "race"
    )


def join_star(spark: SparkSession, root: str) -> DataFrame:
    """Listings joined to their flat, locality and settlement type."""
    rows = (
        _t(spark, root, "flats")
        .join(_t(spark, root, "listings"), "id", "inner")
        .join(_t(spark, root, "localities"), "city_id", "inner")
        .join(_t(spark, root, "settlement_types"), "type_id", "inner")
    )
    return rows.select("id", "city", "type", "total_area", "rooms", "ceiling_height", "days_exposition", "last_price")


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every race with each of its players, a race without players once with a NULL player."""
    players = _t(spark, root, "players").select("id", "race_id")
    races = _t(spark, root, "races")
    # Races are few: an inner join broadcasts them and leaves the players where they are.
    matched = players.join(races, "race_id", "inner").select("race_id", "race", "id")
    without = races.join(players.select("race_id").distinct(), "race_id", "left_anti")
    return matched.unionByName(without.withColumn("id", F.lit(None).cast("long")))


def join_left_matched(spark: SparkSession, root: str) -> DataFrame:
    """Players left-joined to purchases, keeping matched rows: every purchase of a known player."""
    players = _t(spark, root, "players").select("id", "race_id", "payer")
    purchases = _t(spark, root, "purchases").select("id", "transaction_id", "amount")
    return (
        players.join(purchases, "id", "left")
        .where(F.col("transaction_id").isNotNull())
        .select("id", "race_id", "payer", "transaction_id", "amount")
    )


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Listings of flats kept by the 1%/99% percentile trim."""
    kept = trim_outliers(_t(spark, root, "flats")).select("id")
    return _t(spark, root, "listings").join(kept, "id", "left_semi")


# Aggregates -----------------------------------------------------------------------------------


def agg_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Players and payers per race id; NULL race ids form one group."""
    return _t(spark, root, "players").groupBy("race_id").agg(
        F.count(F.lit(1)).alias("players"), F.sum("payer").cast("long").alias("payers")
    )


def agg_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """Players per payer category, grouped by the computed label."""
    return _t(spark, root, "players").groupBy(payer_category("payer").alias("payer_category")).agg(
        F.count(F.lit(1)).alias("players")
    )


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Per race: rows of races left-joined to players (at least 1) against non-NULL players (0 when empty).

    Players are counted per race before the join, so the join carries one row per race.
    """
    per_race = _t(spark, root, "players").groupBy("race_id").agg(F.count("id").alias("_n"))
    return _t(spark, root, "races").join(per_race, "race_id", "left").select(
        "race_id",
        "race",
        F.coalesce("_n", F.lit(1)).cast("long").alias("rows"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("players"),
    )


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct buyers per non-NULL item code, from (item, player) pairs."""
    pairs = _t(spark, root, "purchases").where(F.col("item_code").isNotNull()).select("item_code", "id").distinct()
    return pairs.groupBy("item_code").agg(F.count("id").alias("buyers"))


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per purchasing player, the sum of amounts; NULL when every amount is NULL."""
    return _t(spark, root, "purchases").groupBy("id").agg(F.sum("amount").alias("total_amount"))


def agg_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per publication month, the mean of per-listing price per square metre (NULL ratios skipped)."""
    rows = _t(spark, root, "flats").join(_t(spark, root, "listings"), "id", "inner")
    return rows.groupBy(month_start("first_day_exposition").alias("month")).agg(
        F.avg(unit_price("last_price", "total_area")).alias("avg_price_per_sq_m")
    )


def agg_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest amount per item code."""
    return _t(spark, root, "purchases").groupBy("item_code").agg(
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount")
    )


def agg_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of amounts per item code; NULL for a single value."""
    return _t(spark, root, "purchases").groupBy("item_code").agg(F.stddev_samp("amount").alias("stddev_amount"))


def agg_percentile_disc(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete percentiles of the amount at the levels the analyses use, as one row."""
    levels = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return discrete_percentiles(_t(spark, root, "purchases"), "amount", levels).select("n", *levels)


def agg_count_if(spark: SparkSession, root: str) -> DataFrame:
    """Per purchasing player, the rows with a positive amount (0 when none)."""
    return _t(spark, root, "purchases").groupBy("id").agg(F.count_if(F.col("amount") > 0).alias("positive_purchases"))


def agg_sum_if(spark: SparkSession, root: str) -> DataFrame:
    """Per purchasing player, the sum of positive amounts (0 when none)."""
    positive = F.col("amount") > 0
    return _t(spark, root, "purchases").groupBy("id").agg(
        F.sum(F.when(positive, F.col("amount")).otherwise(F.lit(0.0))).alias("positive_spend")
    )


def agg_count_distinct_if(spark: SparkSession, root: str) -> DataFrame:
    """Per race id of known buyers, the distinct buyers who are payers.

    Purchases are reduced to distinct buyer ids first, so the conditional
    distinct count becomes a conditional count.
    """
    buyers = _t(spark, root, "purchases").select("id").distinct()
    joined = buyers.join(_t(spark, root, "players").select("id", "race_id", "payer"), "id", "inner")
    return joined.groupBy("race_id").agg(F.count_if(F.col("payer") == 1).alias("paying_buyers"))


def agg_having(spark: SparkSession, root: str) -> DataFrame:
    """Buyers with at least 25 positive purchases."""
    return (
        _t(spark, root, "purchases")
        .where(F.col("amount") > 0)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("positive_purchases"))
        .where(F.col("positive_purchases") >= 25)
    )


# Windows --------------------------------------------------------------------------------------


def _positive_days(spark: SparkSession, root: str) -> DataFrame:
    return (
        _t(spark, root, "purchases")
        .where(F.col("amount") > 0)
        .select("id", "transaction_id", parse_day("date").alias("purchase_date"))
        .where(F.col("purchase_date").isNotNull())
    )


def _previous_date(rows: DataFrame) -> DataFrame:
    """``lag(purchase_date, 1, purchase_date)`` per player in (day, transaction) order, without a player window.

    Only the first row of a player's day differs from its own day: it takes the
    player's previous purchase day.  That comes from a lag over one row per
    (player, day); the first row of a day from a window over that day's rows.
    """
    days = rows.select("id", "purchase_date").distinct()
    days = days.withColumn(
        "_previous_day", F.lag("purchase_date").over(Window.partitionBy("id").orderBy("purchase_date"))
    )
    first = F.row_number().over(Window.partitionBy("id", "purchase_date").orderBy("transaction_id"))
    return (
        rows.withColumn("_first", first == 1)
        .join(days, ["id", "purchase_date"], "inner")
        .withColumn(
            "previous_date",
            F.when(F.col("_first"), F.coalesce("_previous_day", "purchase_date")).otherwise(F.col("purchase_date")),
        )
        .drop("_first", "_previous_day")
    )


def window_lag_default(spark: SparkSession, root: str) -> DataFrame:
    """Each positive purchase with a valid day and the player's previous purchase day (its own for the first)."""
    return _previous_date(_positive_days(spark, root)).select("id", "transaction_id", "purchase_date", "previous_date")


def window_day_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each positive purchase with a valid day and the whole days since the player's previous one (0 first)."""
    return _previous_date(_positive_days(spark, root)).select(
        "id", "transaction_id", "purchase_date", F.datediff("purchase_date", "previous_date").alias("day_gap")
    )


def window_ntile(spark: SparkSession, root: str) -> DataFrame:
    """Regular buyers (25+ positive purchases) in three equal global tiles by mean gap, longest first."""
    return frequency_tiles(_t(spark, root, "purchases")).select(
        "id", "purchases", "avg_days_between_purchases", "tile"
    )


def window_rank_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Calendar months of publication ranked by listings published (ties share a rank, gaps follow)."""
    months = _t(spark, root, "listings").groupBy(F.month("first_day_exposition").alias("month")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    # At most twelve aggregated rows reach the window.
    return months.select("month", "listings", F.rank().over(Window.orderBy(F.col("listings").desc())).alias("rank"))


def window_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Listings per region as a percent of all joined listings."""
    rows = _t(spark, root, "flats").join(_t(spark, root, "listings"), "id", "inner").join(
        _t(spark, root, "localities"), "city_id", "inner"
    )
    per_region = rows.groupBy(region("city").alias("region")).agg(F.count(F.lit(1)).alias("listings"))
    # Two aggregated rows reach the window.
    return per_region.select(
        "region", "listings", percent("listings", F.sum("listings").over(Window.partitionBy())).alias("share")
    )


# Scalar functions -----------------------------------------------------------------------------


def math_float_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per item code, the fraction of rows with a zero amount, divided in double precision."""
    return _t(spark, root, "purchases").groupBy("item_code").agg(
        ratio(F.count_if(F.col("amount") == 0), F.count(F.lit(1))).alias("zero_share")
    )


def math_safe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per race, spend per buyer; NULL for a race without buyers instead of a division by zero."""
    per_player = _t(spark, root, "purchases").groupBy("id").agg(F.sum("amount").alias("_spent"))
    per_race = (
        per_player.join(_t(spark, root, "players").select("id", "race_id"), "id", "inner")
        .groupBy("race_id")
        .agg(F.count(F.lit(1)).alias("_buyers"), F.sum("_spent").alias("_spent"))
    )
    return _t(spark, root, "races").join(per_race, "race_id", "left").select(
        "race_id", "race", ratio("_spent", F.coalesce("_buyers", F.lit(0))).alias("spend_per_buyer")
    )


def math_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's price per square metre; NULL for a zero area."""
    rows = _t(spark, root, "flats").join(_t(spark, root, "listings"), "id", "inner")
    return rows.select("id", unit_price("last_price", "total_area").alias("price_per_sq_m"))


def math_percent(spark: SparkSession, root: str) -> DataFrame:
    """Per locality name, the percent of listings removed from sale (days_exposition > 0)."""
    rows = _t(spark, root, "flats").join(_t(spark, root, "listings"), "id", "inner").join(
        _t(spark, root, "localities"), "city_id", "inner"
    )
    return rows.groupBy("city").agg(
        percent(F.count_if(F.col("days_exposition") > 0), F.count(F.lit(1))).alias("sold_percent")
    )


def date_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase row's text day as a date; NULL when absent or not a real calendar day."""
    return _t(spark, root, "purchases").select("transaction_id", "date", parse_day("date").alias("purchase_date"))


def date_diff_days(spark: SparkSession, root: str) -> DataFrame:
    """Per purchasing player, whole days from the first to the last valid purchase day."""
    days = _t(spark, root, "purchases").select("id", parse_day("date").alias("day"))
    return days.groupBy("id").agg(F.datediff(F.max("day"), F.min("day")).alias("span_days"))


def date_extract_year(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's publication year."""
    return _t(spark, root, "listings").select("id", F.year("first_day_exposition").alias("publication_year"))


def date_extract_month(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's publication month and removal month (NULL without a removal)."""
    listings = _t(spark, root, "listings")
    return listings.select(
        "id",
        F.month("first_day_exposition").alias("publication_month"),
        F.month(add_days("first_day_exposition", "days_exposition")).alias("sale_month"),
    )


def date_add_days(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's removal day: publication plus the whole days on market; NULL without them."""
    return _t(spark, root, "listings").select(
        "id", add_days("first_day_exposition", "days_exposition").alias("sale_date")
    )


def string_concat(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's days on market as interval text, such as '45.0 days'; NULL propagates."""
    return _t(spark, root, "listings").select(
        "id", F.concat(F.col("days_exposition").cast("string"), F.lit(" days")).alias("exposition_text")
    )


def cast_literal_compare(spark: SparkSession, root: str) -> DataFrame:
    """Each player's payer flag compared with the quoted literal '1', read as an integer."""
    return _t(spark, root, "players").select(
        "id", "payer", (F.col("payer") == F.lit("1").cast("int")).alias("is_payer")
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.

_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)
_REGION = "CASE WHEN city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END"


def _pct(column: str, p: float) -> str:
    return (
        f"(SELECT {column} FROM (SELECT {column}, row_number() OVER (ORDER BY {column}) AS rn, "
        f"count(*) OVER () AS n FROM flats WHERE {column} IS NOT NULL) WHERE rn = ceil({p} * n))"
    )


_POSITIVE_DAYS = f"SELECT id, transaction_id, {_DAY} AS purchase_date FROM purchases WHERE amount > 0"

OPERATOR_SQL = {
    "scan_table": "SELECT transaction_id, id, date, time, item_code, amount, seller_id, received_at FROM purchases",
    "project_columns": f"SELECT id, transaction_id, {_DAY} AS purchase_date, amount FROM purchases",
    "project_star": "SELECT a.* FROM listings a JOIN flats f ON f.id = a.id",
    "filter_compare": "SELECT * FROM purchases WHERE amount > 0",
    "filter_conjunction": (
        "SELECT * FROM listings WHERE days_exposition > 0 AND days_exposition < 365 AND last_price > 1000000"
    ),
    "filter_between": "SELECT * FROM listings WHERE year(first_day_exposition) BETWEEN 2015 AND 2018",
    "filter_not_null": "SELECT * FROM listings WHERE days_exposition IS NOT NULL",
    "case_simple": (
        "SELECT id, payer, CASE WHEN payer = 1 THEN 'Платящий' ELSE 'Неплатящий' END AS payer_category FROM players"
    ),
    "case_searched": f"SELECT city_id, city, {_REGION} AS region FROM localities",
    "bucket_ranges": """
SELECT id, days_exposition,
       CASE WHEN days_exposition BETWEEN 1 AND 30 THEN 'Месяц' WHEN days_exposition BETWEEN 31 AND 90 THEN 'Квартал'
            WHEN days_exposition BETWEEN 91 AND 180 THEN 'Пол года' ELSE 'Более полугода' END AS exposition_period
FROM listings""",
    "scalar_subquery_select": """
SELECT item_code, count(*)::BIGINT AS total_sales, count(*)::DOUBLE / (SELECT count(*) FROM purchases) AS sales_share
FROM purchases WHERE item_code IS NOT NULL GROUP BY item_code""",
    "scalar_subquery_filter": f"SELECT * FROM flats WHERE total_area < {_pct('total_area', 0.99)}",
    "join_inner": "SELECT u.id, u.race_id, r.race FROM players u JOIN races r ON r.race_id = u.race_id",
    "join_star": """
SELECT f.id, c.city, t.type, f.total_area, f.rooms, f.ceiling_height, a.days_exposition, a.last_price
FROM flats f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id
JOIN settlement_types t ON t.type_id = f.type_id""",
    "join_left": "SELECT r.race_id, r.race, u.id FROM races r LEFT JOIN players u ON u.race_id = r.race_id",
    "join_left_matched": """
SELECT u.id, u.race_id, u.payer, e.transaction_id, e.amount
FROM players u LEFT JOIN purchases e ON e.id = u.id WHERE e.transaction_id IS NOT NULL""",
    "join_semi": f"""
SELECT * FROM listings WHERE id IN (
  SELECT id FROM flats WHERE total_area < {_pct('total_area', 0.99)} AND rooms < {_pct('rooms', 0.99)}
    AND balcony < {_pct('balcony', 0.99)} AND ceiling_height < {_pct('ceiling_height', 0.99)}
    AND ceiling_height > {_pct('ceiling_height', 0.01)})""",
    "agg_grouped": "SELECT race_id, count(*)::BIGINT AS players, sum(payer)::BIGINT AS payers FROM players GROUP BY race_id",
    "agg_by_expression": """
SELECT CASE WHEN payer = 1 THEN 'Платящий' ELSE 'Неплатящий' END AS payer_category, count(*)::BIGINT AS players
FROM players GROUP BY 1""",
    "agg_count": """
SELECT r.race_id, r.race, count(*)::BIGINT AS rows, count(u.id)::BIGINT AS players
FROM races r LEFT JOIN players u ON u.race_id = r.race_id GROUP BY r.race_id, r.race""",
    "agg_count_distinct": (
        "SELECT item_code, count(DISTINCT id)::BIGINT AS buyers FROM purchases WHERE item_code IS NOT NULL GROUP BY 1"
    ),
    "agg_sum": "SELECT id, sum(amount) AS total_amount FROM purchases GROUP BY id",
    "agg_avg": """
SELECT date_trunc('month', a.first_day_exposition)::DATE AS month,
       avg(a.last_price / NULLIF(f.total_area, 0)) AS avg_price_per_sq_m
FROM flats f JOIN listings a ON a.id = f.id GROUP BY 1""",
    "agg_min_max": "SELECT item_code, min(amount) AS min_amount, max(amount) AS max_amount FROM purchases GROUP BY 1",
    "agg_stddev": "SELECT item_code, stddev_samp(amount) AS stddev_amount FROM purchases GROUP BY 1",
    "agg_percentile_disc": """
WITH v AS (SELECT amount, row_number() OVER (ORDER BY amount) AS rn, count(*) OVER () AS n
           FROM purchases WHERE amount IS NOT NULL)
SELECT max(n)::BIGINT AS n, max(amount) FILTER (WHERE rn = ceil(0.01 * n)) AS p01,
       max(amount) FILTER (WHERE rn = ceil(0.05 * n)) AS p05, max(amount) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       max(amount) FILTER (WHERE rn = ceil(0.95 * n)) AS p95, max(amount) FILTER (WHERE rn = ceil(0.99 * n)) AS p99
FROM v""",
    "agg_count_if": "SELECT id, (count(*) FILTER (WHERE amount > 0))::BIGINT AS positive_purchases FROM purchases GROUP BY id",
    "agg_sum_if": (
        "SELECT id, sum(CASE WHEN amount > 0 THEN amount ELSE 0 END)::DOUBLE AS positive_spend FROM purchases GROUP BY id"
    ),
    "agg_count_distinct_if": """
SELECT u.race_id, (count(DISTINCT u.id) FILTER (WHERE u.payer = 1))::BIGINT AS paying_buyers
FROM players u JOIN purchases e ON e.id = u.id GROUP BY u.race_id""",
    "agg_having": """
SELECT id, count(*)::BIGINT AS positive_purchases FROM purchases WHERE amount > 0
GROUP BY id HAVING count(*) >= 25""",
    "window_lag_default": f"""
SELECT id, transaction_id, purchase_date,
       lag(purchase_date, 1, purchase_date) OVER (PARTITION BY id ORDER BY purchase_date, transaction_id)
         AS previous_date
FROM ({_POSITIVE_DAYS}) WHERE purchase_date IS NOT NULL""",
    "window_day_gap": f"""
SELECT id, transaction_id, purchase_date,
       (purchase_date - lag(purchase_date, 1, purchase_date)
          OVER (PARTITION BY id ORDER BY purchase_date, transaction_id))::INTEGER AS day_gap
FROM ({_POSITIVE_DAYS}) WHERE purchase_date IS NOT NULL""",
    "window_ntile": f"""
WITH g AS (
  SELECT id, count(*) AS purchases, (max(purchase_date) - min(purchase_date))::DOUBLE / NULLIF(count(purchase_date), 0)
           AS avg_days_between_purchases
  FROM ({_POSITIVE_DAYS}) GROUP BY id HAVING count(*) >= 25
)
SELECT id, purchases::BIGINT AS purchases, avg_days_between_purchases,
       ntile(3) OVER (ORDER BY avg_days_between_purchases DESC NULLS FIRST, id)::INTEGER AS tile
FROM g""",
    "window_rank_by_count": """
SELECT month(first_day_exposition)::INTEGER AS month, count(*)::BIGINT AS listings,
       (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rank
FROM listings GROUP BY 1""",
    "window_share_of_total": f"""
SELECT {_REGION} AS region, count(*)::BIGINT AS listings, 100.0 * count(*) / sum(count(*)) OVER () AS share
FROM flats f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id GROUP BY 1""",
    "math_float_ratio": """
SELECT item_code, (count(*) FILTER (WHERE amount = 0))::DOUBLE / count(*) AS zero_share FROM purchases GROUP BY 1""",
    "math_safe_ratio": """
WITH s AS (
  SELECT u.race_id, count(DISTINCT u.id) AS buyers, sum(e.amount) AS spent
  FROM players u JOIN purchases e ON e.id = u.id GROUP BY u.race_id
)
SELECT r.race_id, r.race, s.spent / NULLIF(s.buyers, 0) AS spend_per_buyer
FROM races r LEFT JOIN s ON s.race_id = r.race_id""",
    "math_unit_price": (
        "SELECT f.id, a.last_price / NULLIF(f.total_area, 0) AS price_per_sq_m FROM flats f JOIN listings a ON a.id = f.id"
    ),
    "math_percent": """
SELECT c.city, 100.0 * count(*) FILTER (WHERE a.days_exposition > 0) / count(*) AS sold_percent
FROM flats f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id GROUP BY c.city""",
    "date_cast": f"SELECT transaction_id, date, {_DAY} AS purchase_date FROM purchases",
    "date_diff_days": f"""
SELECT id, (max(day) - min(day))::INTEGER AS span_days FROM (SELECT id, {_DAY} AS day FROM purchases) GROUP BY id""",
    "date_extract_year": "SELECT id, year(first_day_exposition)::INTEGER AS publication_year FROM listings",
    "date_extract_month": """
SELECT id, month(first_day_exposition)::INTEGER AS publication_month,
       month(first_day_exposition + CAST(floor(days_exposition) AS INTEGER))::INTEGER AS sale_month
FROM listings""",
    "date_add_days": (
        "SELECT id, first_day_exposition + CAST(floor(days_exposition) AS INTEGER) AS sale_date FROM listings"
    ),
    "string_concat": "SELECT id, CAST(days_exposition AS VARCHAR) || ' days' AS exposition_text FROM listings",
    "cast_literal_compare": "SELECT id, payer, payer = CAST('1' AS INTEGER) AS is_payer FROM players",
}
