"""K-means shopper segmentation on per-user view, cart, favourite and purchase counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.plans.behavior import BUY, CART, FAVOURITE, VIEW, is_behavior
from eventlens.sinks.editions import get_latest_version, publish_version

_BEHAVIOR_BY_COUNT_COLUMN = {
    "page_views": VIEW,
    "carts": CART,
    "favs": FAVOURITE,
    "purchases": BUY,
}


def activity_counts(behavior: DataFrame) -> DataFrame:
    """Count each user's events by type, returning ``user_id, page_views, carts, favs, purchases``."""
    count_exprs = (
        F.count_if(is_behavior(kind)).alias(name)
        for name, kind in _BEHAVIOR_BY_COUNT_COLUMN.items()
    )
    return drop_null_rows(behavior, "user_id").groupBy("user_id").agg(*count_exprs)


def differ(counts: DataFrame) -> bool:
    """Return whether at least two users have different counts, which is required to fit a model."""
    return bool(
        counts.agg(
            F.greatest(
                *(F.min(name) < F.max(name) for name in _BEHAVIOR_BY_COUNT_COLUMN)
            )
        ).first()[0]
    )


def fit(
    counts: DataFrame, model_dir: str, num_segments: int = 4, seed: int = 0
) -> None:
    """Fit k-means on ``activity_counts`` and publish a new model version. The counts must satisfy ``differ``.

    Users with identical counts are grouped into one weighted point, so training runs on far fewer rows than users.
    """
    weighted_points = _with_features(counts.groupBy(*_BEHAVIOR_BY_COUNT_COLUMN).count())
    model = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=1e-3
    ).fit(weighted_points)
    publish_version(counts.sparkSession, model_dir, model.save)


def assign(counts: DataFrame, model_dir: str) -> DataFrame:
    """Add each user's ``segment`` from the latest model's nearest centroid. Also works for users unseen in training."""
    predictions = KMeansModel.load(
        get_latest_version(counts.sparkSession, model_dir)
    ).transform(_with_features(counts))
    return predictions.select(*counts.columns, F.col("prediction").alias("segment"))


def _with_features(counts: DataFrame) -> DataFrame:
    """Add a ``features`` vector, log-scaled so that outliers such as crawlers do not form their own cluster."""
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, _BEHAVIOR_BY_COUNT_COLUMN)))
    )
