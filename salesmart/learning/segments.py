"""Buyer segmentation with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from salesmart.customers.value import SCORING_DATE, compute_rfm_metrics
from salesmart.plans.sales import BUYER_KEY
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize, create_local_dataframe
from salesmart.storage.table import publish

# Maps each log-transformed feature to its source RFM metric.
FEATURES = {
    "log_recency": "recency_days",
    "log_frequency": "frequency",
    "log_revenue": "revenue",
}

_SEED = 1
_BUYERS_PER_TASK = 100_000
_MIN_TASKS = 4
# Floating-point sums differ in their last bits between runs; rounding keeps the result reproducible.
_DECIMALS = 8


def segment_buyers(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    segments: int = 5,
    as_of: date = SCORING_DATE,
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend; segment 1 has the lowest spend.

    The metrics are long-tailed, so they are log-transformed and standardised before clustering. The scaling
    parameters and centroids are written to `segment_model`, which is enough to assign a new buyer to a segment.
    """
    buyers = materialize(
        compute_rfm_metrics(Feeds(spark, feed_dir, strict=True), as_of), "buyers"
    )
    log_cols = {
        name: log1p(greatest(F.col(metric).cast("double"), lit(0.0)))
        for name, metric in FEATURES.items()
    }
    stat_exprs = [
        array(F.round(avg(col), _DECIMALS), F.round(stddev_pop(col), _DECIMALS))
        for col in log_cols.values()
    ]
    buyer_count, *feature_stats = buyers.agg(count("*"), *stat_exprs).collect()[0]
    scaling = dict(zip(FEATURES, feature_stats, strict=True))
    points = buyers.withColumns(
        {
            name: (log_cols[name] - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in scaling.items()
        }
    )
    if any(stddev for _, stddev in feature_stats):
        centroids = _sort_centroids_by_revenue(
            points, _fit_centroids(points, buyer_count, segments)
        )
    else:
        centroids = [[0.0] * len(FEATURES)]

    model_rows = [
        (segment, name, *scaling[name], value)
        for segment, centroid in enumerate(centroids, start=1)
        for name, value in zip(FEATURES, centroid, strict=True)
    ]
    schema = "segment int, feature string, mean double, standard_deviation double, centre double"
    publish(
        create_local_dataframe(spark, model_rows, schema), output_dir, "segment_model"
    )
    return points.select(*buyers.columns, nearest_centroid(centroids).alias("segment"))


def nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to the row's scaled features."""
    squared_distance_exprs = [
        " + ".join(
            f"pow({name} - {value:.17e}, 2)"
            for name, value in zip(FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    ]
    distances = expr(
        f"CAST(array({', '.join(squared_distance_exprs)}) AS array<double>)"
    )
    return array_position(distances, array_min(distances)).cast("int")


def _fit_centroids(
    points: DataFrame, point_count: int, segments: int
) -> list[list[float]]:
    """Fit k-means. MLlib samples initial centroids per partition, so partition and sort deterministically first."""
    n_partitions = max(point_count // _BUYERS_PER_TASK, _MIN_TASKS)
    partitioned = points.repartition(n_partitions, *BUYER_KEY).sortWithinPartitions(
        *BUYER_KEY
    )
    vectors = partitioned.select(array_to_vector(array(*FEATURES)).alias("features"))
    model = KMeans(k=segments, seed=_SEED, maxIter=50, tol=0.005).fit(vectors)
    return [centroid.round(_DECIMALS).tolist() for centroid in model.clusterCenters()]


def _sort_centroids_by_revenue(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    cluster_means = points.groupBy(nearest_centroid(centroids).alias("centre")).agg(
        avg("log_revenue").alias("revenue")
    )
    ranked = sorted(
        (round(row.revenue, _DECIMALS), row.centre) for row in cluster_means.collect()
    )
    return [centroids[cluster_id - 1] for _, cluster_id in ranked]
