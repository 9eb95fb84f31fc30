"""Logistic regression model of the probability that a shopper buys in the next 24 hours.

Training uses point-in-time examples for each of the last few days: features as of the start of the day,
labelled by whether the user bought on that day. Data at or after the cutoff is excluded from training.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.times import HOUR, micros, micros_between, period_number
from eventlens.plans.behavior import BUY, CART, FAVOURITE, VIEW, is_behavior
from eventlens.plans.holdout import (
    days_before_cutoff,
    filter_holdout_day,
    filter_training_rows,
)
from eventlens.scratch import materialize
from eventlens.sinks.editions import get_latest_version, publish_version

LABELLED_DAYS = 3

_BEHAVIORS = (VIEW, CART, FAVOURITE, BUY)
_L2_REG_PARAM = 0.001


def daily_activity(behavior: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate activity per user and day before the cutoff, with ``age`` 1 for the most recent day.

    This is the model's only input.
    """
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), F.pmod(period_number("ts", HOUR), F.lit(24)).cast("int")
    )
    by_user_day = drop_null_rows(
        filter_training_rows(behavior, cutoff), "user_id"
    ).groupBy("user_id", days_before_cutoff(cutoff).alias("age"))
    return materialize(
        by_user_day.agg(
            *(F.count_if(is_behavior(name)).alias(name) for name in _BEHAVIORS),
            F.bit_count(F.bit_or(hour_bit)).alias("active_hours"),
            (micros_between(F.max("ts"), F.lit(cutoff)) / micros(HOUR)).alias(
                "hours_to_cutoff"
            ),
        )
    )


def fit(
    activity: DataFrame, model_dir: str, labelled_days: int = LABELLED_DAYS
) -> None:
    """Train on ``daily_activity`` and save the model as a new version.

    Each user contributes one example for each of the last ``labelled_days``, with features from all prior history.
    """
    examples, num_features = _build_examples(
        activity, list(range(1, labelled_days + 1))
    )
    # One positive and one negative all-zero example act as a weak prior that keeps the fit defined on any data.
    prior = activity.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)).alias("features"),
        F.col("id").alias("label"),
    )
    # With about a dozen features, iteratively reweighted least squares needs a tenth of the passes of gradient descent.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_REG_PARAM, tol=1e-4
    )
    model = regression.fit(
        materialize(examples.select("features", "label").union(prior))
    )
    publish_version(activity.sparkSession, model_dir, model.save)


def score(activity: DataFrame, model_dir: str) -> DataFrame:
    """Return ``user_id, probability`` for the 24 hours after the cutoff, using the latest saved model."""
    model = GeneralizedLinearRegressionModel.load(
        get_latest_version(activity.sparkSession, model_dir)
    )
    return model.transform(_build_examples(activity, [0])[0]).select(
        "user_id", F.col("prediction").alias("probability")
    )


def quality(scores: DataFrame, behavior: DataFrame, cutoff: datetime) -> DataFrame:
    """Evaluate scores on the holdout day, returning one row with ROC AUC and predicted and actual purchase rates."""
    buyers = (
        filter_holdout_day(behavior, cutoff)
        .filter(is_behavior(BUY))
        .select("user_id", F.lit(True).alias("bought"))
        .distinct()
    )
    score_bins = (
        scores.join(buyers, "user_id", "left")
        .groupBy(F.round("probability", 4).alias("band"))
        .agg(F.count("bought").alias("buyers"), F.count("*").alias("users"))
    )
    negatives = F.col("users") - F.col("buyers")
    negatives_below = F.sum(negatives).over(Window.orderBy("band")) - negatives / 2
    pair_count = F.sum("buyers").cast("double") * F.sum(negatives)
    return score_bins.withColumn("outranked", negatives_below).agg(
        F.sum("users").alias("users"),
        F.try_divide(F.sum(F.col("buyers") * F.col("outranked")), pair_count).alias(
            "roc_area"
        ),
        (F.sum(F.col("band") * F.col("users")) / F.sum("users")).alias(
            "predicted_share"
        ),
        (F.sum("buyers") / F.sum("users")).alias("true_share"),
    )


def _build_examples(
    activity: DataFrame, day_offsets: list[int]
) -> tuple[DataFrame, int]:
    """Return ``user_id, features, label`` as of each day offset before the cutoff, and the number of features."""
    history_days = activity.agg(F.count_distinct("age")).first()[0]
    is_history = F.col("age") > F.col("back")
    is_previous_day = F.col("age") == F.col("back") + 1
    # Earlier examples have a shorter history, so scale their totals up to the full history length.
    scale_factor = history_days / F.greatest(history_days - F.col("back"), F.lit(1))

    def sum_if(value, condition=is_history):
        return F.sum(F.when(condition, value).otherwise(0))

    daily_metrics = [
        *map(F.col, _BEHAVIORS),
        F.col("active_hours"),
        F.lit(1),
        F.sign(BUY),
    ]
    features = [
        *(sum_if(value) * scale_factor for value in daily_metrics),
        *(sum_if(F.col(name), is_previous_day) for name in (VIEW, CART, BUY)),
        F.min(F.when(is_history, F.col("hours_to_cutoff"))) - 24 * F.col("back"),
    ]
    examples = (
        activity.withColumn("back", F.explode(F.lit(day_offsets)))
        .groupBy("user_id", "back")
        .agg(
            F.array(*map(F.log1p, features)).alias("features"),
            F.sign(sum_if(F.col(BUY), F.col("age") == F.col("back"))).alias("label"),
            F.bool_or(is_history).alias("is_known"),
        )
        .filter("is_known")
    )
    return examples.withColumn("features", array_to_vector("features")), len(features)
