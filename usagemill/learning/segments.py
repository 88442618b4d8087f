"""Cluster members by their feature usage profiles with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from usagemill.adoption.weekly import dated_events, aggregate_feature_usage
from usagemill.parallel import run_concurrently
from usagemill.storage.workspace import materialize

N_SEGMENTS = 5
MIN_USE_DAYS = 10

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2)

_MEMBERS_PER_TASK = 1_000_000


def cluster_members_by_usage(
    events: DataFrame, n_segments: int = N_SEGMENTS, min_use_days: int = MIN_USE_DAYS
) -> DataFrame:
    """Return each member's `segment` and the `distance` from their profile to its centroid.

    A profile holds each feature's share of the member's `use_days`, the number of distinct
    (feature, date) pairs. Members below `min_use_days` have too little data and are excluded.
    """
    usage = materialize(aggregate_feature_usage(dated_events(events)), "usage")
    feature_index = row_number().over(Window.orderBy("feature")) - 1
    feature_names = usage.select("feature").distinct()
    features = materialize(feature_names.withColumn("place", feature_index), "features")
    entries = sort_array(collect_list(struct("place", "use_days")))
    shares = transform("entries.use_days", lambda days: days / col("use_days"))
    profile = _sparse_vector(features.count(), col("entries.place"), shares)
    profiles = materialize(
        usage.join(features, "feature")
        .groupBy("member_id")
        .agg(entries.alias("entries"), F.sum("use_days").alias("use_days"))
        .filter(col("use_days") >= min_use_days)
        .select("member_id", "use_days", profile.alias("profile")),
        "profiles",
    )
    n_members = profiles.count()
    if not n_members:
        return profiles.drop("profile").withColumns(
            {"segment": lit(0), "distance": lit(0.0)}
        )

    parallelism = events.sparkSession.sparkContext.defaultParallelism
    model = _fit_best_kmeans(
        profiles, n_segments, max(parallelism, n_members // _MEMBERS_PER_TASK)
    )
    return _with_centroid_distance(model.transform(profiles))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector via a JSON round trip, since no SQL function creates one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]


def _fit_best_kmeans(
    profiles: DataFrame, n_segments: int, n_partitions: int
) -> KMeansModel:
    """Return the model with the most non-empty clusters, breaking ties by lowest training cost."""
    # Deduplicate profiles into weighted points. Fixed partitioning and row order make the seeded
    # fits reproducible.
    points = (
        profiles.groupBy("profile")
        .agg(count("*").alias("weight"), F.min("member_id").alias("member_id"))
        .repartition(n_partitions, "member_id")
        .sortWithinPartitions("member_id")
        .persist()
    )
    kmeans = KMeans(
        k=n_segments,
        featuresCol="profile",
        weightCol="weight",
        predictionCol="segment",
        # Enough steps to find a distinct initial centroid for every segment.
        initSteps=n_segments - 1,
        maxIter=100,
        tol=1e-3,
    )
    try:
        fit_jobs = (partial(kmeans.fit, points, {kmeans.seed: seed}) for seed in SEEDS)
        return max(run_concurrently(points.sparkSession, *fit_jobs), key=_score_model)
    finally:
        points.unpersist()


def _score_model(model: KMeansModel) -> tuple[int, float]:
    return (
        sum(size > 0 for size in model.summary.clusterSizes),
        -model.summary.trainingCost,
    )


def _with_centroid_distance(predictions: DataFrame) -> DataFrame:
    """Add the Euclidean distance from each profile to the exact mean of its segment.

    There is only one mean per cluster, so the means are safe to broadcast.
    """
    profile = col("profile")
    centroids = predictions.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(profile)).alias("mean")
    )
    diffs = zip_with(vector_to_array(profile), "mean", lambda share, mean: share - mean)
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    return predictions.join(broadcast(centroids), "segment").select(
        "member_id", "use_days", "segment", distance.alias("distance")
    )
