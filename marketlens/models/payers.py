"""How likely a player is to buy in-game currency."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.models.features import fold
from marketlens.session import materialize

TRAITS = ("race_id", "class_id", "server")


def behaviour(purchases: DataFrame) -> DataFrame:
    """What each buyer bought: purchases, different items, mean logarithm and largest of the positive amounts."""
    positive = F.when(F.col("amount") > 0, F.log("amount"))
    per_item = purchases.groupBy("id", "item_code").agg(
        F.count("*").alias("n"), F.sum(positive).alias("logs"), F.count(positive).alias("positive"), F.max(positive).alias("largest")
    )
    return per_item.groupBy("id").agg(
        F.log1p(F.sum("n")).alias("purchases"),
        F.log1p(F.count("item_code")).alias("items"),
        F.coalesce(F.try_divide(F.sum("logs"), F.sum("positive")), F.lit(0.0)).alias("amount"),
        F.coalesce(F.max("largest"), F.lit(0.0)).alias("largest"),
    )


def payer_propensity_model(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Probability of being a payer for every player, from race, class, server and purchases.

    A logistic regression over all players with a known ``payer`` but the held-out fifth.  Returns
    ``id``, ``payer``, ``held_out`` and ``propensity`` (0 to 1).  Unknown traits are a category of
    their own, players without purchases have their own offset, and players whose ``payer`` is
    unknown are scored like others.  With no or only one kind of payer to learn from, every player
    gets the share of payers among those known (0.5 if none is).
    """
    numbers = ["purchases", "items", "amount", "largest"]
    rows = players.select("id", "payer", *[F.concat(F.lit("="), F.coalesce(F.col(t).cast("string"), F.lit(""))).alias(t) for t in TRAITS], fold().alias("fold"))
    rows = rows.join(behaviour(purchases), "id", "left").withColumn("buyer", F.col("purchases").isNotNull().cast("double"))
    # Rounded, because a fit cannot scale numbers that differ in their last bits only.
    rows = materialize(rows.fillna(0.0, numbers).withColumns({n: F.round(n, 6) for n in numbers}))
    learn = rows.where("fold > 0 AND payer IN (0, 1)")
    share, kinds = learn.agg(F.avg("payer"), F.count_distinct("payer")).first()
    columns = ["id", "payer", (F.col("fold") == 0).alias("held_out")]
    if kinds < 2:
        return rows.select(*columns, F.lit(0.5 if share is None else float(share)).alias("propensity"))
    codes, bits = [f"{t}_code" for t in TRAITS], [f"{t}_bits" for t in TRAITS]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=[*TRAITS], outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=bits),
            VectorAssembler(inputCols=[*bits, "buyer", *numbers], outputCol="features"),
            LogisticRegression(labelCol="payer", regParam=1e-4, maxIter=50),
        ]
    ).fit(learn)
    return model.transform(rows).select(*columns, F.get(vector_to_array("probability"), F.lit(1)).alias("propensity"))


def payer_propensity_calibration(scored: DataFrame, bands: int = 20) -> DataFrame:
    """Whether the propensities of held-out players hold: by band, the mean ``propensity`` and the ``payer_share``.

    ``scored`` is the result of :func:`payer_propensity_model`.  ``band`` counts from 0, in equal
    steps of the propensity; bands without players give no row.
    """
    band = F.least(F.floor(F.col("propensity") * bands), F.lit(bands - 1)).cast("int").alias("band")
    return (
        scored.where("held_out AND payer IN (0, 1)")
        .groupBy(band)
        .agg(F.count("*").alias("players"), F.avg("propensity").alias("propensity"), F.avg("payer").alias("payer_share"))
        .orderBy("band")
    )
