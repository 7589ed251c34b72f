"""Arrival-delay risk: a logistic regression on schedule features, trained and scored with Spark ML.

Only facts known before departure are used as features: airline, origin,
destination, month, stated weekday, scheduled departure hour and distance.
Training and scoring are distributed; the fitted model is a vector of
coefficients whose size is bounded by the number of distinct codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flights import code, scheduled_hour
from skytally.schema import RAW_COLUMNS

CATEGORICAL = ["f_airline", "f_origin", "f_destination", "f_month", "f_weekday", "f_hour"]
LATE_MINUTES = 15


def usable_rows(valid: DataFrame) -> DataFrame:
    """Flights that arrived (not cancelled or diverted) with a known arrival delay, labelled."""
    arrived = (
        ~F.coalesce(F.col("cancelled") == 1, F.lit(False))
        & ~F.coalesce(F.col("diverted") == 1, F.lit(False))
        & F.col("arrival_delay").isNotNull()
    )
    return valid.where(arrived).withColumn(
        "label", F.when(F.col("arrival_delay") >= LATE_MINUTES, 1).otherwise(0).cast("int")
    )


def features(df: DataFrame) -> DataFrame:
    """Feature columns beside the stored ones, so scored rows keep their codes.

    Category values get a prefix so that a blank code is still a named category.
    """

    def category(c) -> F.Column:
        return F.concat(F.lit("v:"), c)

    return df.withColumns(
        {
            "f_airline": category(code("airline")),
            "f_origin": category(code("origin_airport")),
            "f_destination": category(code("destination_airport")),
            "f_month": category(F.col("month").cast("string")),
            "f_weekday": category(F.col("day_of_week").cast("string")),
            "f_hour": category(F.coalesce(scheduled_hour().cast("string"), F.lit(""))),
            "distance_f": F.coalesce(F.col("distance"), F.lit(0)).cast("double"),
        }
    )


def pipeline() -> Pipeline:
    idx = [
        StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL
    ]
    ohe = OneHotEncoder(
        inputCols=[f"{c}_i" for c in CATEGORICAL],
        outputCols=[f"{c}_v" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    asm = VectorAssembler(
        inputCols=[f"{c}_v" for c in CATEGORICAL] + ["distance_f"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*idx, ohe, asm, lr])


def train_and_score(valid: DataFrame, cutoff: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Fit on flights up to `cutoff`, score the distinct flights after it."""
    rows = usable_rows(valid)
    train = features(rows.where(F.col("flight_date") <= F.lit(cutoff)))
    test = rows.where(F.col("flight_date") > F.lit(cutoff)).select(
        *RAW_COLUMNS, "flight_date", "label"
    ).dropDuplicates()
    model = pipeline().fit(train)
    scored = model.transform(features(test))
    return scored.select(
        "flight_date",
        "airline",
        "flight_number",
        "origin_airport",
        "loaded_at",
        "label",
        vector_to_array("probability")[1].alias("probability"),
    )


def auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of probability against label."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC"
    )
    if scored.limit(1).count() == 0:
        return None
    return ev.evaluate(scored.withColumn("label", F.col("label").cast("double")))
