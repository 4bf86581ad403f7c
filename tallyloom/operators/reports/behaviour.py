"""User behaviour models: churn prediction and user segmentation."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bool_and,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallyloom.functions.times import DAY, TimeLike, to_utc_date
from tallyloom.functions.values import all_not_null
from tallyloom.operators.classifier import predict_probability
from tallyloom.sources.reuse import checkpoint

# K-means has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-2


def predict_churn(
    user_days: DataFrame,
    cutoff: TimeLike,
    lookback_days: int = 28,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each recently active user's probability of being inactive for `horizon_days` from the `cutoff` date.

    `user_days` has `user_id`, `day` and `events`; recently active users have a row in the `lookback_days` before
    the cutoff. The model is trained on examples from one horizon earlier, so no data from the cutoff onwards
    leaks into training. `churned` is the observed label, based on the data available.
    """
    cutoff_date = to_utc_date(cutoff)
    user_days = checkpoint(user_days)
    training_df = checkpoint(
        _build_churn_examples(
            user_days, cutoff_date - horizon_days * DAY, lookback_days, horizon_days
        )
    )
    scoring_df = _build_churn_examples(
        user_days, cutoff_date, lookback_days, horizon_days
    )
    feature_cols = [
        name for name in scoring_df.columns if name not in ("user_id", "churned")
    ]
    return predict_probability(training_df, scoring_df, feature_cols, "churned").select(
        "user_id", "churned", "score"
    )


def _build_churn_examples(
    user_days: DataFrame, cutoff_date: date, lookback_days: int, horizon_days: int
) -> DataFrame:
    days_ago = datediff(lit(cutoff_date), "day")
    before_cutoff = days_ago > 0
    examples = (
        user_days.filter(days_ago.between(1 - horizon_days, lookback_days))
        .groupBy("user_id")
        .agg(
            bool_and(before_cutoff).alias("churned"),
            F.min(when(before_cutoff, days_ago)).alias("days_away"),
            log(F.min(when(before_cutoff, days_ago))).alias("log_days_away"),
            log(F.max(when(before_cutoff, days_ago))).alias("log_days_known"),
            log(count_if(before_cutoff)).alias("log_active_days"),
            log(F.sum(when(before_cutoff, col("events")))).alias("log_events"),
            log1p(count_if(days_ago.between(1, 7))).alias("log_days_last_week"),
        )
    )
    return examples.filter(all_not_null("days_away"))


def segment_users(
    users: DataFrame, count_cols: Sequence[str], k: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each user a `segment` from 0 to k - 1 using k-means on the log-transformed, standardized `count_cols`.

    Users with identical counts are clustered as one weighted point. Segments are numbered from the least
    to the most active.
    """
    users = checkpoint(users)
    features = _standardize(users, [log1p(name) for name in count_cols])
    points = checkpoint(
        users.groupBy(*count_cols)
        .count()
        .select(array(*features).alias("position"), "count")
    )
    centroids = sorted(
        _fit_centroids(points, k, seed), key=lambda centroid: (sum(centroid), centroid)
    )
    return users.withColumn(
        "segment", _nearest_centroid_index(_squared_distances(features, centroids))
    )


def refine_centroids(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Run k-means iterations on distinct points (`position`, `count`) until convergence with no empty clusters.

    An empty cluster's centroid is reinitialized to the point farthest from its nearest centroid. Like a regular
    update, this reduces the sum of squared distances, so the loop terminates.
    """
    features = [col("position")[axis] for axis in range(len(centroids[0]))]
    weighted_mean = array(
        *(F.sum(feature * col("count")) / F.sum("count") for feature in features)
    )
    while True:
        distances = _squared_distances(features, centroids)
        cluster_means = dict(
            points.groupBy(_nearest_centroid_index(distances))
            .agg(weighted_mean)
            .collect()
        )
        if empty_clusters := set(range(len(centroids))) - cluster_means.keys():
            farthest_point = (
                points.orderBy(array_min(distances).desc(), "position").first().position
            )
            centroids = [
                farthest_point if i == min(empty_clusters) else centroid
                for i, centroid in enumerate(centroids)
            ]
        elif all(
            math.dist(centroid, cluster_means[i]) <= _CONVERGENCE_TOLERANCE
            for i, centroid in enumerate(centroids)
        ):
            return centroids
        else:
            centroids = [cluster_means[i] for i in range(len(centroids))]


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit `k` centroids to the weighted points, or return the points themselves if there are at most `k`."""
    first_points = points.take(k + 1)
    if len(first_points) <= k:
        return [point.position for point in first_points]
    kmeans = KMeans(k=k, seed=seed, weightCol="count", tol=_CONVERGENCE_TOLERANCE)
    model = kmeans.fit(points.withColumn("features", array_to_vector("position")))
    return refine_centroids(
        points, [centroid.tolist() for centroid in (model.clusterCenters() * k)[:k]]
    )


def _squared_distances(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = (
        sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    )
    return array(*distances).cast("array<double>")


def _nearest_centroid_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.agg(
        *(
            struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
            for feature in features
        )
    ).first()
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
