"""What a square metre of a flat should cost."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ratios import unit_price
from marketlens.models.features import flat_features, fold, with_group_level
from marketlens.session import materialize


def flat_price_model(flats: DataFrame, listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Expected asking price per square metre of every listing, from its flat, locality and day.

    A linear regression of the price's logarithm.  It is fitted with the Huber loss, so the few
    prices that are twenty times the usual have little pull.  A locality enters by how far its
    prices lie from the general level, drawn towards it where listings are few.

    Returns ``id``, ``price_per_sq_m`` (null without a flat, area or price), ``predicted_price_per_sq_m``
    and ``held_out`` (true for the fifth that the fit did not see).  A listing without a flat gets
    the prediction for a flat of which nothing is known; one in a locality missing from
    ``localities`` counts as in none.  If no listing has a price, predictions are null.
    """
    known = localities.select("city_id", F.col("city_id").alias("locality")).dropDuplicates(["city_id"])
    rows = listings.join(flats, "id", "left").join(known, "city_id", "left")
    price = unit_price("last_price", "total_area")
    features = flat_features()
    rows = rows.select(
        "id",
        "locality",
        fold().alias("fold"),
        F.when(price > 0, price).alias("price_per_sq_m"),
        *[value.alias(name) for name, value in features.items()],
    ).withColumn("label", F.log("price_per_sq_m"))
    rows = materialize(with_group_level(materialize(rows), "locality", "label", "locality_level"))
    rows = VectorAssembler(inputCols=[*features, "locality_level"], outputCol="features").transform(rows)
    learn = rows.where("fold > 0 AND label IS NOT NULL")
    columns = ["id", "price_per_sq_m", "predicted_price_per_sq_m", (F.col("fold") == 0).alias("held_out")]
    if learn.isEmpty():
        return rows.withColumn("predicted_price_per_sq_m", F.lit(None).cast("double")).select(*columns)
    model = LinearRegression(loss="huber", regParam=1e-4, maxIter=60).fit(learn)
    return model.transform(rows).withColumn("predicted_price_per_sq_m", F.exp("prediction")).select(*columns)
