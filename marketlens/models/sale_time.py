"""When a flat that is still listed will be sold."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.models.features import flat_features, fold, with_group_level
from marketlens.plans.survival import SNAPSHOT_DAY, observed_days
from marketlens.session import materialize


def median_days(scale: Column, sigma: float, waited: Column | float = 0.0) -> Column:
    """Median of Weibull times that are known to exceed ``waited``.

    A share exp(-(t / scale) ** (1 / sigma)) lasts longer than t; half of those that waited do so at the median.
    """
    gone = F.pow(waited / scale if isinstance(waited, Column) else F.lit(waited), F.lit(1 / sigma))
    return scale * F.pow(gone + math.log(2), F.lit(sigma))


def fit_and_score(flats: DataFrame, listings: DataFrame, localities: DataFrame, snapshot_day: dt.date = SNAPSHOT_DAY) -> tuple[DataFrame, float]:
    """All listings seen for at least a day, with the ``scale`` of their Weibull time on the market, and its sigma.

    The regression uses open listings for what they tell: that they took longer than until
    ``snapshot_day``.  Rows also have ``days`` (seen), ``sold`` (0 or 1) and ``fold`` (0: not fitted).
    """
    known = localities.select("city_id", F.col("city_id").alias("locality")).dropDuplicates(["city_id"])
    features = flat_features(listing_year=False)
    # The month as a place on the yearly circle: a month in which nothing was sold yet stays near its neighbours.
    turn = F.month("first_day_exposition") * (math.pi / 6)
    features |= {"season_sin": F.coalesce(F.sin(turn), F.lit(0.0)), "season_cos": F.coalesce(F.cos(turn), F.lit(0.0))}
    rows = (
        listings.join(flats, "id", "left")
        .join(known, "city_id", "left")
        .select(
            "id",
            "locality",
            fold().alias("fold"),
            observed_days(snapshot_day).cast("double").alias("days"),
            F.col("days_exposition").isNotNull().cast("double").alias("sold"),
            *[value.alias(name) for name, value in features.items()],
        )
        .where("days >= 1")
        .withColumn("log_days", F.when(F.col("sold") == 1, F.log("days")))
    )
    rows = materialize(with_group_level(materialize(rows), "locality", "log_days", "locality_level"))
    rows = VectorAssembler(inputCols=[*features, "locality_level"], outputCol="features").transform(rows)
    learn = rows.where("fold > 0")
    if learn.where("sold = 1").isEmpty():
        return rows.withColumn("scale", F.lit(None).cast("double")), 1.0
    model = AFTSurvivalRegression(labelCol="days", censorCol="sold", predictionCol="scale", maxIter=60).fit(learn)
    return model.transform(rows), model.scale


def listing_sale_time_model(flats: DataFrame, listings: DataFrame, localities: DataFrame, snapshot_day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """For each open listing, after how many days on the market it will probably be gone.

    Returns ``id``, ``open_days`` (until ``snapshot_day``), ``typical_days`` (the median for such a
    flat when it is listed) and ``predicted_days`` (the median given that it is still open, so
    always more than ``open_days``).  Listings published on ``snapshot_day`` or later give no row.
    If no listing was ever sold, the last two are null.
    """
    scored, sigma = fit_and_score(flats, listings, localities, snapshot_day)
    return scored.where("sold = 0").select(
        "id",
        F.col("days").cast("int").alias("open_days"),
        median_days(F.col("scale"), sigma).alias("typical_days"),
        median_days(F.col("scale"), sigma, F.col("days")).alias("predicted_days"),
    )
