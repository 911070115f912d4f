"""Further property-market analyses: prices by room count, floor and locality, time on market,
monthly activity, percentile ranks and samples.

Flats and listings meet in one equi-join on the flat id; localities and
settlement types are fixed-size dimensions.  Per-locality orderings and
percentiles never use a window partitioned by locality, because the main city
holds about two thirds of all rows: they go through the range-partitioned
percentile and cumulative-count operators instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import add_days, month_start
from marketlens.functions.labels import TOWN, exposition_period, region
from marketlens.functions.ratios import percent, ratio, unit_price
from marketlens.operators.cumulative import cumulative_counts
from marketlens.operators.percentiles import discrete_percentiles
from marketlens.operators.trim import trim_outliers
from marketlens.plans.property import limits_sql, listing_rows, sold_town_listings


def locality_duration_segments(
    flats: DataFrame,
    listings: DataFrame,
    localities: DataFrame,
    settlement_types: DataFrame,
    min_price: float = 1_000_000,
    max_days: float = 365,
) -> DataFrame:
    """Time-on-market buckets per locality name, with each bucket's share of the locality's listings."""
    kept = sold_town_listings(flats, listings, localities, settlement_types, min_price, max_days)
    cells = kept.groupBy("city", exposition_period("days_exposition").alias("exposition_period")).agg(
        F.count(F.lit(1)).alias("ad_count"),
        F.avg(unit_price("last_price", "total_area")).alias("avg_price_per_sq_m"),
        F.avg("total_area").alias("avg_total_area"),
    )
    # At most four buckets per locality: the window rows are aggregated cells.
    city_total = F.sum("ad_count").over(Window.partitionBy("city"))
    return cells.select(
        "city",
        "exposition_period",
        "ad_count",
        percent("ad_count", city_total).alias("ad_share"),
        "avg_price_per_sq_m",
        "avg_total_area",
    )


def seasonality_by_year(
    flats: DataFrame,
    listings: DataFrame,
    localities: DataFrame,
    settlement_types: DataFrame,
    lower: float = 0.05,
    upper: float = 0.95,
) -> DataFrame:
    """Publications, sales and mean price per m² per calendar month of trimmed town listings, years kept apart."""
    trimmed = trim_outliers(flats, lower, upper)
    rows = listing_rows(trimmed, listings, localities, settlement_types).where(F.col("type") == TOWN)
    price = unit_price("last_price", "total_area")
    cells = rows.groupBy(
        month_start("first_day_exposition").alias("pub_month"),
        month_start(add_days("first_day_exposition", "days_exposition")).alias("sale_month"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(price).alias("price_sum"), F.count(price).alias("price_n"))
    published = cells.select(
        F.col("pub_month").alias("month"), F.col("n").alias("pub"), F.lit(0).cast("long").alias("sold"),
        "price_sum", "price_n",
    )
    sold = cells.where(F.col("sale_month").isNotNull()).select(
        F.col("sale_month").alias("month"), F.lit(0).cast("long").alias("pub"), F.col("n").alias("sold"),
        F.lit(None).cast("double").alias("price_sum"), F.lit(0).cast("long").alias("price_n"),
    )
    return (
        published.unionByName(sold)
        .groupBy("month")
        .agg(
            F.sum("pub").cast("long").alias("publications"),
            F.sum("sold").cast("long").alias("sales"),
            ratio(F.sum("price_sum"), F.sum("price_n")).alias("avg_price_per_sqm"),
        )
    )


def price_per_sqm_by_rooms(flats: DataFrame, listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Listings, mean price per m² and mean area per region and room count (no trim, no filter)."""
    rows = listing_rows(flats, listings, localities)
    return rows.groupBy(region("city").alias("region"), "rooms").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(unit_price("last_price", "total_area")).alias("avg_price_per_sq_m"),
        F.avg("total_area").alias("avg_total_area"),
    )


def floor_position_premium(flats: DataFrame, listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Listings and mean price per m² for ground, top and other floors, per region."""
    position = (
        F.when(F.col("floor") == 1, F.lit("first"))
        .when(F.col("floor") == F.col("floors_total"), F.lit("last"))
        .otherwise(F.lit("other"))
    )
    rows = listing_rows(flats, listings, localities)
    return rows.groupBy(region("city").alias("region"), position.alias("floor_position")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(unit_price("last_price", "total_area")).alias("avg_price_per_sq_m"),
    )


def sold_share_by_settlement_type(flats: DataFrame, listings: DataFrame, settlement_types: DataFrame) -> DataFrame:
    """Listings, percent removed (days_exposition > 0) and mean days on market per settlement type."""
    rows = flats.join(listings, "id", "inner").join(settlement_types, "type_id", "inner")
    return (
        rows.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("total_ads"),
            F.count_if(F.col("days_exposition") > 0).alias("_sold"),
            F.avg("days_exposition").alias("avg_exposition_days"),
        )
        .select("type", "total_ads", percent("_sold", "total_ads").alias("sold_ads_share"), "avg_exposition_days")
    )


def _price_rows(flats: DataFrame, listings: DataFrame, localities: DataFrame) -> DataFrame:
    return listing_rows(flats, listings, localities).withColumn(
        "price_per_sq_m", unit_price("last_price", "total_area")
    )


def locality_price_quantiles(flats: DataFrame, listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Exact discrete quartiles and 90th percentile of price per m² per locality name."""
    levels = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    q = discrete_percentiles(_price_rows(flats, listings, localities), "price_per_sq_m", levels, by=["city"])
    return q.select("city", F.col("n").cast("long").alias("n"), *levels)


def approx_locality_price_quantiles(
    flats: DataFrame, listings: DataFrame, localities: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Median and 90th percentile of price per m² per locality from a bounded-size sketch per locality.

    Each locality's sketch is merged from per-task partial sketches, so the main
    city's rows are summarised in parallel; the rank error is about n / accuracy.
    """
    rows = _price_rows(flats, listings, localities).where(F.col("price_per_sq_m").isNotNull())
    q = F.percentile_approx("price_per_sq_m", [0.5, 0.9], accuracy)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "city", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def monthly_median_price_per_sqm(flats: DataFrame, listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Listings and exact discrete median price per m² per region and publication month."""
    rows = _price_rows(flats, listings, localities).select(
        region("city").alias("region"), month_start("first_day_exposition").alias("month"), "price_per_sq_m"
    )
    counts = rows.groupBy("region", "month").agg(F.count(F.lit(1)).alias("listings"))
    medians = discrete_percentiles(rows, "price_per_sq_m", {"median_price_per_sq_m": 0.5}, by=["region", "month"])
    return counts.join(medians.drop("n"), ["region", "month"], "left")


def days_on_market_quantiles(
    flats: DataFrame, listings: DataFrame, localities: DataFrame, settlement_types: DataFrame
) -> DataFrame:
    """Exact discrete quartiles and mean of days on market of removed listings per region and settlement type."""
    rows = (
        listing_rows(flats, listings, localities, settlement_types)
        .where(F.col("days_exposition") > 0)
        .select(region("city").alias("region"), "type", "days_exposition")
    )
    means = rows.groupBy("region", "type").agg(F.avg("days_exposition").alias("mean_days"))
    q = discrete_percentiles(rows, "days_exposition", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["region", "type"])
    return q.join(means, ["region", "type"], "inner").select(
        "region", "type", F.col("n").cast("long").alias("n"), "p25", "p50", "p75", "mean_days"
    )


def listing_price_percent_rank(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Each listing's share of its locality's other listings with a strictly lower price per m².

    Equal to ``percent_rank`` within the locality, computed from cumulative value
    counts so that the main city is spread over many tasks.
    """
    rows = (
        flats.where(F.col("city_id").isNotNull())
        .join(listings, "id", "inner")
        .select("id", "city_id", unit_price("last_price", "total_area").alias("price_per_sq_m"))
        .where(F.col("price_per_sq_m").isNotNull())
    )
    ranks = cumulative_counts(rows, "price_per_sq_m", by=["city_id"]).select(
        "city_id",
        F.col("value").alias("price_per_sq_m"),
        F.coalesce(F.try_divide(F.col("below").cast("double"), (F.col("n") - 1).cast("double")), F.lit(0.0)).alias(
            "percent_rank"
        ),
    )
    return rows.join(ranks, ["city_id", "price_per_sq_m"], "inner").select(
        "id", "city_id", "price_per_sq_m", "percent_rank"
    )


def active_listings_monthly(listings: DataFrame) -> DataFrame:
    """Per month of the publication range: listings published, removed, and open at the month end.

    A listing is open from its first day until the day before its removal day, or
    indefinitely without one, so the open count at a month end is the running
    count of publications minus that of removals up to that day.
    """
    removal = add_days("first_day_exposition", "days_exposition")
    published = listings.groupBy(month_start("first_day_exposition").alias("month")).agg(
        F.count(F.lit(1)).alias("published")
    )
    removed = (
        listings.where(removal.isNotNull())
        .groupBy(month_start(removal).alias("month"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    calendar = published.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    months = (
        calendar.join(published, "month", "left")
        .join(removed, "month", "left")
        .select(
            "month",
            F.coalesce("published", F.lit(0)).cast("long").alias("published"),
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        )
    )
    # One row per month of the covered span.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "month",
        "published",
        "removed",
        (F.sum("published").over(upto) - F.sum("removed").over(upto)).cast("long").alias("open_at_month_end"),
    )


def sample_listings_by_locality(
    flats: DataFrame, listings: DataFrame, localities: DataFrame, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A stratified sample: from every locality name, the ceil(fraction × n) listings with the lowest random key.

    The random key is a seeded hash of the listing id, so the sample is
    reproducible and a rerun after a lost executor draws the same rows; the
    per-locality ranks come from cumulative value counts, not a locality window.
    """
    rows = listing_rows(flats, listings, localities).select(
        "id", "city_id", "city", "total_area", "rooms", "first_day_exposition", "days_exposition", "last_price",
        F.xxhash64(F.lit(seed), "id").alias("sample_key"),
    )
    ranks = cumulative_counts(rows, "sample_key", by=["city"]).select(
        "city", F.col("value").alias("sample_key"), "below", "n"
    )
    return (
        rows.join(ranks, ["city", "sample_key"], "inner")
        .where(F.col("below") < F.ceil(F.lit(fraction) * F.col("n")))
        .drop("below", "n")
    )


# Reference SQL (DuckDB) over the raw tables, registered as views under their names.

_REGION = (
    "CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END"
)
_PRICE = "a.last_price / NULLIF(f.total_area, 0)"

PRICE_PER_SQM_BY_ROOMS_SQL = f"""
SELECT {_REGION} AS region, f.rooms, count(*)::BIGINT AS listings, avg({_PRICE}) AS avg_price_per_sq_m,
       avg(f.total_area) AS avg_total_area
FROM flats f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id
GROUP BY 1, 2
"""

FLOOR_POSITION_PREMIUM_SQL = f"""
SELECT {_REGION} AS region,
       CASE WHEN f.floor = 1 THEN 'first' WHEN f.floor = f.floors_total THEN 'last' ELSE 'other' END
         AS floor_position,
       count(*)::BIGINT AS listings, avg({_PRICE}) AS avg_price_per_sq_m
FROM flats f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id
GROUP BY 1, 2
"""

SOLD_SHARE_BY_SETTLEMENT_TYPE_SQL = """
SELECT t.type, count(*)::BIGINT AS total_ads,
       100.0 * count(*) FILTER (WHERE a.days_exposition > 0) / count(*) AS sold_ads_share,
       avg(a.days_exposition) AS avg_exposition_days
FROM flats f JOIN listings a ON a.id = f.id JOIN settlement_types t ON t.type_id = f.type_id
GROUP BY t.type
"""

LOCALITY_PRICE_QUANTILES_SQL = f"""
WITH v AS (
  SELECT c.city, {_PRICE} AS x
  FROM flats f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id
), r AS (
  SELECT city, x, row_number() OVER (PARTITION BY city ORDER BY x) AS rn, count(*) OVER (PARTITION BY city) AS n
  FROM v WHERE x IS NOT NULL
)
SELECT city, max(n)::BIGINT AS n,
       max(x) FILTER (WHERE rn = ceil(0.25 * n)) AS p25, max(x) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       max(x) FILTER (WHERE rn = ceil(0.75 * n)) AS p75, max(x) FILTER (WHERE rn = ceil(0.9 * n)) AS p90
FROM r GROUP BY city
"""

MONTHLY_MEDIAN_PRICE_PER_SQM_SQL = f"""
WITH v AS (
  SELECT {_REGION} AS region, date_trunc('month', a.first_day_exposition)::DATE AS month, {_PRICE} AS x
  FROM flats f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id
), r AS (
  SELECT region, month, x,
         row_number() OVER (PARTITION BY region, month ORDER BY x) AS rn,
         count(x) OVER (PARTITION BY region, month) AS n
  FROM v
)
SELECT region, month, count(*)::BIGINT AS listings,
       max(x) FILTER (WHERE x IS NOT NULL AND rn = ceil(0.5 * n)) AS median_price_per_sq_m
FROM r GROUP BY region, month
"""

DAYS_ON_MARKET_QUANTILES_SQL = f"""
WITH v AS (
  SELECT {_REGION} AS region, t.type, a.days_exposition AS x
  FROM flats f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id
       JOIN settlement_types t ON t.type_id = f.type_id
  WHERE a.days_exposition > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY region, type ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY region, type) AS n
  FROM v
)
SELECT region, type, max(n)::BIGINT AS n,
       max(x) FILTER (WHERE rn = ceil(0.25 * n)) AS p25, max(x) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       max(x) FILTER (WHERE rn = ceil(0.75 * n)) AS p75, avg(x) AS mean_days
FROM r GROUP BY region, type
"""

LISTING_PRICE_PERCENT_RANK_SQL = """
WITH v AS (
  SELECT f.id, f.city_id, a.last_price / NULLIF(f.total_area, 0) AS price_per_sq_m
  FROM flats f JOIN listings a ON a.id = f.id WHERE f.city_id IS NOT NULL
)
SELECT id, city_id, price_per_sq_m,
       percent_rank() OVER (PARTITION BY city_id ORDER BY price_per_sq_m) AS percent_rank
FROM v WHERE price_per_sq_m IS NOT NULL
"""

ACTIVE_LISTINGS_MONTHLY_SQL = """
WITH l AS (
  SELECT first_day_exposition AS d0,
         first_day_exposition + CAST(floor(days_exposition) AS INTEGER) AS d1 FROM listings
), cal AS (
  SELECT unnest(generate_series(date_trunc('month', min(d0)), date_trunc('month', max(d0)),
                                INTERVAL 1 MONTH))::DATE AS month FROM l
)
SELECT month,
       (SELECT count(*) FROM l WHERE date_trunc('month', d0) = month)::BIGINT AS published,
       (SELECT count(*) FROM l WHERE date_trunc('month', d1) = month)::BIGINT AS removed,
       (SELECT count(*) FROM l WHERE d0 <= last_day(month) AND (d1 IS NULL OR last_day(month) < d1))::BIGINT
         AS open_at_month_end
FROM cal
"""

SEASONALITY_BY_YEAR_SQL = f"""
WITH {limits_sql(0.05, 0.95)}, rows AS (
  SELECT date_trunc('month', a.first_day_exposition)::DATE AS pub_month,
         date_trunc('month', a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER))::DATE AS sale_month,
         a.last_price / NULLIF(f.total_area, 0) AS price
  FROM trimmed f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id
       JOIN settlement_types t ON t.type_id = f.type_id
  WHERE t.type = 'город'
), m AS (
  SELECT pub_month AS month FROM rows UNION SELECT sale_month FROM rows WHERE sale_month IS NOT NULL
)
SELECT m.month,
       (SELECT count(*) FROM rows WHERE pub_month = m.month)::BIGINT AS publications,
       (SELECT count(*) FROM rows WHERE sale_month = m.month)::BIGINT AS sales,
       (SELECT avg(price) FROM rows WHERE pub_month = m.month) AS avg_price_per_sqm
FROM m
"""


# Per-locality seasonality and price by time on market --------------------------------------


def locality_seasonality(
    flats: DataFrame,
    listings: DataFrame,
    localities: DataFrame,
    first_year: int = 2015,
    last_year: int = 2018,
    min_listings: int = 50,
    lower: float = 0.05,
    upper: float = 0.95,
) -> DataFrame:
    """Publications and removals per calendar month (years pooled) for each large locality.

    Flats are trimmed at the ``lower``/``upper`` discrete percentiles, listings
    published from ``first_year`` to ``last_year`` are kept, and only localities
    with at least ``min_listings`` such listings are reported.  Each listing is
    counted once in its publication month and, when removed, once in its removal
    month.  The listings are reduced to (locality, publication month, removal
    month) cells before anything else, so the per-locality total is a window over
    at most twelve rows per locality however skewed the localities are.
    """
    trimmed = trim_outliers(flats, lower, upper)
    rows = listing_rows(trimmed, listings, localities).where(
        (F.col("first_day_exposition") >= F.lit(f"{first_year:04d}-01-01").cast("date"))
        & (F.col("first_day_exposition") < F.lit(f"{last_year + 1:04d}-01-01").cast("date"))
    )
    price = unit_price("last_price", "total_area")
    cells = rows.groupBy(
        "city_id",
        "city",
        F.month("first_day_exposition").alias("pub_month"),
        F.month(add_days("first_day_exposition", "days_exposition")).alias("sale_month"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(price).alias("price_sum"), F.count(price).alias("price_n"))
    published = cells.select(
        "city_id", "city", F.col("pub_month").alias("month"), F.col("n").alias("pub"),
        F.lit(0).cast("long").alias("removed"), "price_sum", "price_n",
    )
    removed = cells.where(F.col("sale_month").isNotNull()).select(
        "city_id", "city", F.col("sale_month").alias("month"), F.lit(0).cast("long").alias("pub"),
        F.col("n").alias("removed"), F.lit(None).cast("double").alias("price_sum"), F.lit(0).cast("long").alias("price_n"),
    )
    per_month = published.unionByName(removed).groupBy("city_id", "city", "month").agg(
        F.sum("pub").cast("long").alias("publications"),
        F.sum("removed").cast("long").alias("removals"),
        ratio(F.sum("price_sum"), F.sum("price_n")).alias("avg_price_per_sqm"),
    )
    # Every listing is published exactly once, so the locality total is the sum of its publications.
    total = F.sum("publications").over(Window.partitionBy("city_id")).cast("long")
    return (
        per_month.withColumn("locality_listings", total)
        .where(F.col("locality_listings") >= min_listings)
        .select(
            "city_id", "city", F.col("month").cast("int").alias("month"), "publications", "removals",
            "avg_price_per_sqm", "locality_listings",
        )
    )


def listing_price_change_proxy(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean price per m² of removed listings by publication year and time-on-market bucket.

    A listing's last price is the only price recorded, so comparing buckets within
    a publication year shows whether listings that stayed longer were priced higher
    (or cut their price less).  Listings still open (no removal day) are left out.
    """
    rows = flats.select("id", "total_area").join(
        listings.where(F.col("days_exposition") > 0).select("id", "first_day_exposition", "days_exposition", "last_price"),
        "id",
        "inner",
    )
    return rows.groupBy(
        F.year("first_day_exposition").alias("publication_year"),
        exposition_period("days_exposition").alias("exposition_period"),
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(unit_price("last_price", "total_area")).alias("avg_price_per_sqm"),
        F.avg("total_area").alias("avg_total_area"),
    )


LOCALITY_SEASONALITY_SQL = f"""
WITH {limits_sql(0.05, 0.95)}, rows AS (
  SELECT f.city_id, c.city, month(a.first_day_exposition) AS pub_month,
         month(a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER)) AS sale_month,
         a.last_price / NULLIF(f.total_area, 0) AS price
  FROM trimmed f JOIN listings a ON a.id = f.id JOIN localities c ON c.city_id = f.city_id
  WHERE year(a.first_day_exposition) BETWEEN 2015 AND 2018
), big AS (
  SELECT city_id, count(*) AS n FROM rows GROUP BY city_id HAVING count(*) >= 50
), m AS (
  SELECT city_id, city, pub_month AS month FROM rows
  UNION SELECT city_id, city, sale_month FROM rows WHERE sale_month IS NOT NULL
)
SELECT m.city_id, m.city, m.month::INTEGER AS month,
       (SELECT count(*) FROM rows r WHERE r.city_id = m.city_id AND r.pub_month = m.month)::BIGINT AS publications,
       (SELECT count(*) FROM rows r WHERE r.city_id = m.city_id AND r.sale_month = m.month)::BIGINT AS removals,
       (SELECT avg(price) FROM rows r WHERE r.city_id = m.city_id AND r.pub_month = m.month) AS avg_price_per_sqm,
       big.n::BIGINT AS locality_listings
FROM m JOIN big ON big.city_id = m.city_id
"""

LISTING_PRICE_CHANGE_PROXY_SQL = f"""
SELECT year(a.first_day_exposition)::INTEGER AS publication_year,
       CASE WHEN a.days_exposition BETWEEN 1 AND 30 THEN 'Месяц'
            WHEN a.days_exposition BETWEEN 31 AND 90 THEN 'Квартал'
            WHEN a.days_exposition BETWEEN 91 AND 180 THEN 'Пол года'
            ELSE 'Более полугода' END AS exposition_period,
       count(*)::BIGINT AS listings, avg({_PRICE}) AS avg_price_per_sqm, avg(f.total_area) AS avg_total_area
FROM flats f JOIN listings a ON a.id = f.id
WHERE a.days_exposition > 0
GROUP BY 1, 2
"""
