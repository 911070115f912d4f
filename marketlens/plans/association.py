"""Which traits of players and their characters go with buying in-game currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.distributions import chi_square_tails

CHARACTERISTICS = ("race", "class", "server", "registration_month")


def trait_counts(players: DataFrame, races: DataFrame) -> DataFrame:
    """Players and payers for each value of each characteristic, from one scan of the players.

    Only players whose payer is 0 or 1 count.  A race counts if ``races`` has it.  Each task reduces
    its players to one row for each value, so a value that most players share costs nothing extra.
    """
    values = {
        "race": F.col("race_id").cast("string"),
        "class": F.col("class_id"),
        "server": F.col("server"),
        "registration_month": F.trunc("registration_dt", "month").cast("string"),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("characteristic"), value.alias("value")) for name, value in values.items()])
    counts = (
        players.where(F.col("payer").isin(0, 1))
        .select("payer", F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("characteristic", "value")
        .agg(F.count("*").alias("players"), F.sum("payer").alias("payers"))
    )
    known = races.select(F.lit("race").alias("characteristic"), F.col("race_id").cast("string").alias("value"), F.lit(True).alias("known"))
    return counts.join(known.distinct(), ["characteristic", "value"], "left").where("known OR characteristic <> 'race'").drop("known")


def payer_characteristic_tests(players: DataFrame, races: DataFrame) -> DataFrame:
    """Pearson's chi-square test of each characteristic against being a payer, and Cramér's V.

    Always four rows.  ``players`` are those with a value, ``categories`` the different values.  The
    test has ``categories - 1`` degrees of freedom and no continuity correction; its results are
    null where there is a single category or all players are payers, or none.  ``cramers_v`` tells
    how strong the association is, from 0 to 1: with many players even a weak one is significant.
    """
    whole = Window.partitionBy("characteristic")
    counts = trait_counts(players, races).select(
        "*", F.sum("players").over(whole).alias("n"), F.sum("payers").over(whole).alias("n_payers")
    )
    # Both cells of a value are equally far from what independence expects.
    expected = F.col("players") * F.col("n_payers") / F.col("n")
    cells = F.pow(F.col("payers") - expected, 2) * (F.try_divide(F.lit(1.0), expected) + F.try_divide(F.lit(1.0), F.col("players") - expected))
    tests = counts.groupBy("characteristic").agg(
        F.sum("players").alias("players"),
        F.count("*").alias("categories"),
        F.sum(cells).alias("chi_square"),
        F.max(F.col("n_payers").between(1, F.col("n") - 1)).alias("both"),
    )
    possible = (F.col("categories") > 1) & F.col("both")
    rows = players.sparkSession.createDataFrame([(c,) for c in CHARACTERISTICS], "characteristic string")
    return (
        rows.join(tests, "characteristic", "left")
        .select(
            "characteristic",
            F.coalesce("players", F.lit(0)).alias("players"),
            F.coalesce("categories", F.lit(0)).alias("categories"),
            F.when(possible, F.col("chi_square")).alias("chi_square"),
            F.when(possible, F.col("categories") - 1).alias("degrees_of_freedom"),
        )
        .withColumn("p_value", F.round(chi_square_tails("chi_square", "degrees_of_freedom"), 6))
        .withColumn("cramers_v", F.sqrt(F.col("chi_square") / F.col("players")))
    )


# The counts and the statistic; the tail probability has no function in SQL.
PAYER_CHARACTERISTIC_TESTS_SQL = """
WITH traits AS (
  SELECT 'race' AS characteristic, CAST(race_id AS VARCHAR) AS value, payer FROM players SEMI JOIN races USING (race_id)
  UNION ALL SELECT 'class', class_id, payer FROM players
  UNION ALL SELECT 'server', server, payer FROM players
  UNION ALL SELECT 'registration_month', strftime(registration_dt, '%Y-%m'), payer FROM players
), kept AS (SELECT * FROM traits WHERE value IS NOT NULL AND payer IN (0, 1)
), cells AS (
  SELECT v.characteristic, v.value, p.payer, v.n * p.n / t.n AS expected, coalesce(o.n, 0) AS observed
  FROM (SELECT characteristic, value, count(*)::DOUBLE AS n FROM kept GROUP BY ALL) v
  JOIN (SELECT characteristic, payer, count(*)::DOUBLE AS n FROM kept GROUP BY ALL) p USING (characteristic)
  JOIN (SELECT characteristic, count(*)::DOUBLE AS n FROM kept GROUP BY ALL) t USING (characteristic)
  LEFT JOIN (SELECT characteristic, value, payer, count(*) AS n FROM kept GROUP BY ALL) o
    ON o.characteristic = v.characteristic AND o.value = v.value AND o.payer = p.payer
), summed AS (
  SELECT characteristic, count(DISTINCT value) AS k, count(DISTINCT payer) AS kinds,
         sum((observed - expected) ^ 2 / expected) AS chi, sum(observed)::BIGINT AS n
  FROM cells GROUP BY characteristic)
SELECT c.characteristic, coalesce(n, 0) AS players, coalesce(k, 0) AS categories,
       CASE WHEN k > 1 AND kinds = 2 THEN chi END AS chi_square,
       CASE WHEN k > 1 AND kinds = 2 THEN k - 1 END AS degrees_of_freedom,
       CASE WHEN k > 1 AND kinds = 2 THEN sqrt(chi / n) END AS cramers_v
FROM (SELECT unnest(['race', 'class', 'server', 'registration_month']) AS characteristic) c
LEFT JOIN summed USING (characteristic)
"""
