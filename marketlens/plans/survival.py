"""How long listings stay on the market, with those still open counted for as long as they were seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import MAIN_CITY, SURROUNDING_REGION, TOWN, region
from marketlens.plans.property import listing_rows

# The day on which the tables were taken: listings without an end were still open then.
SNAPSHOT_DAY = dt.date(2019, 5, 3)


def observed_days(snapshot_day: dt.date = SNAPSHOT_DAY) -> Column:
    """Whole days on the market: until removal, or until ``snapshot_day`` for an open listing."""
    open_days = F.datediff(F.lit(snapshot_day), F.col("first_day_exposition"))
    return F.coalesce(F.floor("days_exposition").cast("int"), open_days)


def time_on_market_survival(
    flats: DataFrame,
    listings: DataFrame,
    localities: DataFrame,
    settlement_types: DataFrame,
    min_price: float = 1_000_000,
    snapshot_day: dt.date = SNAPSHOT_DAY,
) -> DataFrame:
    """Share of town listings still on the market after each number of days (Kaplan-Meier), by region.

    A row for each region and number of days after which listings were removed: how many were still
    observed then (``at_risk``), how many of these were ``removed``, and the ``still_listed_share``
    from there on.  Listings removed within a day are left out; open ones count in ``at_risk`` up
    to ``snapshot_day``.

    Listings are counted by region and day first, so the running sums see one row for each day.
    """
    rows = listing_rows(flats, listings, localities, settlement_types).where(
        (F.col("type") == TOWN)
        & (F.col("last_price") > min_price)
        & (F.col("days_exposition").isNull() | (F.col("days_exposition") >= 1))
    )
    by_day = rows.groupBy(region().alias("region"), observed_days(snapshot_day).alias("days")).agg(
        F.count("*").alias("seen"), F.count("days_exposition").alias("removed")
    )
    from_the_end = Window.partitionBy("region").orderBy(F.desc("days"))
    so_far = Window.partitionBy("region").orderBy("days")
    return (
        by_day.withColumn("at_risk", F.sum("seen").over(from_the_end))
        .where("removed > 0")
        .select(
            "region",
            "days",
            "at_risk",
            "removed",
            F.product(1 - F.col("removed") / F.col("at_risk")).over(so_far).alias("still_listed_share"),
        )
    )


TIME_ON_MARKET_SURVIVAL_SQL = f"""
WITH seen AS (
  SELECT CASE WHEN c.city = '{MAIN_CITY}' THEN '{MAIN_CITY}' ELSE '{SURROUNDING_REGION}' END AS region,
         coalesce(floor(a.days_exposition)::INT, DATE '{SNAPSHOT_DAY}' - a.first_day_exposition) AS days,
         a.days_exposition IS NOT NULL AS removed
  FROM flats f JOIN listings a USING (id) JOIN localities c USING (city_id) JOIN settlement_types t USING (type_id)
  WHERE t.type = '{TOWN}' AND a.last_price > 1000000 AND (a.days_exposition IS NULL OR a.days_exposition >= 1)
), steps AS (
  SELECT e.region, e.days, e.removed,
         (SELECT count(*) FROM seen s WHERE s.region = e.region AND s.days >= e.days) AS at_risk
  FROM (SELECT region, days, count(*) AS removed FROM seen WHERE removed GROUP BY ALL) e)
SELECT s.region, s.days, s.at_risk, s.removed,
       (SELECT product(1 - b.removed / b.at_risk) FROM steps b WHERE b.region = s.region AND b.days <= s.days) AS still_listed_share
FROM steps s
"""
