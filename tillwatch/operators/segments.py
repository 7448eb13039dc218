"""Account segmentation by order volume, spend and number of distinct countries."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.prices import priced
from tillwatch.runtime.workspace import materialize

SEGMENT_FEATURES = ("total_orders", "mean_amount", "countries")


def account_features(orders: DataFrame) -> DataFrame:
    """Compute the order count, mean amount and distinct country count per account."""
    return (
        priced(orders)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.avg("amount").alias("mean_amount"),
            F.count_distinct("country_code").alias("countries"),
        )
    )


def segment_accounts(
    features: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``segment_no`` by running k-means on the log-transformed, standardised features.

    Every segment is populated if there are at least ``num_segments`` distinct feature vectors. When
    k-means leaves a cluster empty, the point farthest from its centroid becomes a new centroid.
    """
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment_no", F.lit(0))
    points = features.withColumn("point", _standardise_features(features))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01, solver="row")
    model = kmeans.fit(points.select(array_to_vector(F.col("point")).alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        distances = _squared_distances(centroids)
        min_distance = F.array_min(distances)
        assignments = points.withColumn(
            "segment_no", (F.array_position(distances, min_distance) - 1).cast("int")
        )
        farthest = F.max(F.struct(min_distance.alias("distance"), "point")).alias(
            "outermost"
        )
        nonempty_clusters = assignments.groupBy("segment_no").agg(farthest).collect()
        max_distance, farthest_point = max(
            row["outermost"] for row in nonempty_clusters
        )
        if len(nonempty_clusters) == num_segments or max_distance == 0:
            return assignments.drop("point")
        centroids = [
            *(centroids[row["segment_no"]] for row in nonempty_clusters),
            farthest_point,
        ]


def _standardise_features(features: DataFrame) -> Column:
    log_features = [F.log1p(name) for name in SEGMENT_FEATURES]
    stats = features.select(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    return F.array(
        *(
            (col - mean) / std if std else F.lit(0.0)
            for col, (mean, std) in zip(log_features, stats)
        )
    )


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
    point = F.col("point")
    return F.array(
        *(
            sum((point[dim] - value) ** 2 for dim, value in enumerate(centroid))
            for centroid in centroids
        )
    )
