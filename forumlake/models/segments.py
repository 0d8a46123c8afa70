"""User segmentation by k-means clustering of forum usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.analytics.users import summarize_user_activity
from forumlake.functions.measures import row_count
from forumlake.sources.forum import Forum
from forumlake.sources.scratch import materialize, materialize_with_count

USAGE_FEATURES = ("views", "messages", "topics", "errors", "active_days")


def segment_users(forum: Forum, num_segments: int = 5, seed: int = 42) -> DataFrame:
    """Return usage counts and a k-means ``segment`` for each user in the log, numbered from least to most active.

    Counts are log-transformed so that a few very active users do not dominate the clustering.
    """
    users = materialize(
        summarize_user_activity(forum).select("user_id", *USAGE_FEATURES)
    )
    features = [F.log1p(name) for name in USAGE_FEATURES]
    # Many users have identical counts, so fit on deduplicated points weighted by frequency.
    points, num_points = materialize_with_count(
        users.groupBy(*USAGE_FEATURES).agg(row_count().alias("weight"))
    )
    if num_points < 2:
        return users.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="weight", maxIter=100, tol=0.005
    )
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(F.array(*features)))
    )
    distances = F.array(
        *[
            sum(
                (feature - float(coordinate)) ** 2
                for feature, coordinate in zip(features, centroid)
            )
            for centroid in sorted(model.clusterCenters(), key=sum)
        ]
    )
    nearest_cluster = F.array_position("distances", F.array_min("distances")) - 1
    return users.withColumn("distances", distances).select(
        *users.columns, nearest_cluster.cast("int").alias("segment")
    )
