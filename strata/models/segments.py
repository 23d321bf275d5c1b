"""Customer segmentation: k-means over log-scaled recency, number of carts and revenue (RFM).

The model is a small table with one row per segment, so that it can be stored in the warehouse and
applied to new customers without MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import top_k

RFM_FEATURES = ("recency_days", "n_carts", "revenue")


def fit(
    customers: DataFrame,
    n_segments: int = 5,
    max_runs: int = 5,
    target_cost_ratio: float = 0.3,
) -> DataFrame:
    """Fit the k-means model and return one row per `segment`, numbered by ascending mean revenue.

    Each row holds the centroid (`centre`) and the `means` and standard deviations (`spreads`) used for scaling.
    K-means can converge to a poor local optimum, so it is restarted until the unexplained fraction of the
    variance is at most `target_cost_ratio`. Otherwise the best of `max_runs` runs is kept.
    """
    log_features = [F.log1p(name) for name in RFM_FEATURES]
    n_customers, n_distinct_points, means, stddevs = customers.agg(
        F.count("*"),
        F.count_distinct(*RFM_FEATURES),
        F.array(*[F.zeroifnull(F.avg(col)) for col in log_features]),
        F.array(
            *[
                F.when(F.max(col) > F.min(col), F.stddev_pop(col)).otherwise(0.0)
                for col in log_features
            ]
        ),
    ).first()
    features = _scale_features(means, stddevs)
    training_df = customers.select(
        array_to_vector(F.array(*features)).alias("features")
    )
    total_sum_of_squares = n_customers * sum(stddev > 0 for stddev in stddevs)
    k = min(n_segments, n_distinct_points)

    centroids = [[0.0] * len(RFM_FEATURES)]
    best_cost = total_sum_of_squares
    for seed in range(max_runs):
        if best_cost <= target_cost_ratio * total_sum_of_squares:
            break
        # MLlib fails if initialisation finds fewer than k points; each initialisation step finds at least one more.
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=50, tol=0.01).fit(
            training_df
        )
        if model.summary.trainingCost < best_cost and all(model.summary.clusterSizes):
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
            best_cost = model.summary.trainingCost

    cluster_revenue = customers.groupBy(
        _nearest_centroid(features, centroids).alias("cluster")
    ).agg(F.avg("revenue").alias("mean_revenue"))
    return top_k(cluster_revenue, ["mean_revenue", "cluster"], n_segments).select(
        (F.col("row_rank") - 1).alias("segment"),
        F.lit(centroids)[F.col("cluster")].alias("centre"),
        F.lit(means).alias("means"),
        F.lit(stddevs).alias("spreads"),
    )


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer, including those unseen in training, to the `segment` with the nearest centroid."""
    segments = sorted(model.collect(), key=lambda row: row.segment)
    if not segments:
        return customers.withColumn("segment", F.lit(None).cast("int"))
    features = _scale_features(segments[0].means, segments[0].spreads)
    return customers.withColumn(
        "segment", _nearest_centroid(features, [row.centre for row in segments])
    )


def _scale_features(means: Sequence[float], stddevs: Sequence[float]) -> list[Column]:
    feature_stats = zip(RFM_FEATURES, means, stddevs)
    return [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in feature_stats
    ]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = F.array(
        *[
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
