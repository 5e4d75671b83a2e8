"""Segment HN authors by their numbers of comments, submissions and active days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.silver.posts import get_authored_posts, is_hn_post
from chatterlake.sources.lake import Lake
from chatterlake.sources.scratch import materialize_with_count
from chatterlake.sources.table import Table, create_literal_df

FEATURE_COLUMNS = ("n_comments", "n_submissions", "active_days")
_CENTROID_COLUMNS = {"segment": "int", "centre": "array<double>"}
_MAX_ATTEMPTS = 10


def compute_author_activity(posts: DataFrame) -> DataFrame:
    """Count each HN author's comments, non-comment posts and active days."""
    is_comment = F.col("post_type") == "comment"
    return (
        get_authored_posts(posts)
        .filter(is_hn_post())
        .groupBy("author_username")
        .agg(
            F.count_if(is_comment).alias("n_comments"),
            F.count_if(~is_comment).alias("n_submissions"),
            F.count_distinct("date").alias("active_days"),
        )
    )


def centroids_table(lake: Lake) -> Table:
    """Return the table that stores each segment's centroid."""
    return Table(lake.root / "models/author_segments", _CENTROID_COLUMNS)


def fit_segments(
    lake: Lake, activity: DataFrame, n_segments: int = 5, seed: int = 7
) -> None:
    """Fit k-means on the log-transformed features and save the centroids.

    Most authors share their feature values with many others, so points are deduplicated and
    weighted by author count.
    """
    distinct = (
        activity.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(_log_features().alias("point"), "count")
    )
    points, n_points = materialize_with_count(
        distinct.sortWithinPartitions("point"), "points"
    )
    if n_points <= n_segments:
        centroids = [row.point for row in points.collect()]
    else:
        centroids = _fit_centroids(points, n_segments, seed)
    centroids.sort(key=sum)
    records = [
        {"segment": segment, "centre": centroid}
        for segment, centroid in enumerate(centroids)
    ]
    centroids_table(lake).replace(
        create_literal_df(lake.spark, records, _CENTROID_COLUMNS)
    )


def _fit_centroids(points: DataFrame, n_segments: int, seed: int) -> list[list[float]]:
    """Run k-means, retrying with the next seed in the rare case that a cluster is empty."""
    features = points.withColumn("features", array_to_vector(F.col("point")))
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=n_segments, weightCol="count", seed=seed + attempt, maxIter=100
        )
        model = kmeans.fit(features)
        if all(model.summary.clusterSizes):
            break
    return [centroid.tolist() for centroid in model.clusterCenters()]


def assign_segments(lake: Lake, activity: DataFrame) -> DataFrame:
    """Assign each author the ``segment`` of the nearest saved centroid; 0 is the least active."""
    point = _log_features()

    def squared_distance(centroid: list[float]) -> Column:
        return sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))

    distances = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in centroids_table(lake).read().collect()
    ]
    nearest = (
        F.array_min(F.array(*distances))["segment"]
        if distances
        else F.lit(None).cast("int")
    )
    return activity.withColumn("segment", nearest)


def _log_features() -> Column:
    return F.array(*map(F.log1p, FEATURE_COLUMNS))
