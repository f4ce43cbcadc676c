"""Cluster symbols by volatility and liquidity, as an alternative to the fixed risk tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop, struct, when

from marketmart.functions.numbers import has_variation
from marketmart.functions.prices import STAGED_PRICE_COLUMNS
from marketmart.models.fitting import save_model_table
from marketmart.sources.scratch import materialize
from marketmart.sources.staging import STOCK_PRICES, Staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

CLUSTER_FEATURES = ("volatility", "mean_volume")

# Centroids are stored as z-scores: (log(feature) - log_mean) / log_deviation.
RISK_CLUSTER_MODEL = Table(
    "risk_cluster_model",
    {
        "cluster_no": "int",
        "measure": "string",
        "centre": "double",
        "log_mean": "double",
        "log_deviation": "double",
    },
)

_MIN_VOLATILITY = 1e-9
_MAX_KMEANS_ATTEMPTS = 20


def build_symbol_features(prices_df: DataFrame) -> DataFrame:
    """Compute volatility and mean volume per symbol, keeping symbols where both are positive."""
    return (
        prices_df.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            STAGED_PRICE_COLUMNS.volatility().alias("volatility"),
            avg("volume").alias("mean_volume"),
        )
        .filter((col("volatility") > _MIN_VOLATILITY) & (col("mean_volume") > 0))
    )


def _compute_scaling_stats(features_df: DataFrame) -> Row:
    def build_log_stats(feature: str) -> Column:
        log_value = log(feature)
        stddev = when(has_variation(log_value), stddev_pop(log_value))
        return struct(avg(log_value).alias("log_mean"), stddev.alias("log_deviation"))

    return features_df.agg(
        *[build_log_stats(feature).alias(feature) for feature in CLUSTER_FEATURES]
    ).first()


def _standardize(feature: str, stats: Row) -> Column:
    if not stats.log_deviation:
        return lit(0.0)
    return (log(feature) - stats.log_mean) / stats.log_deviation


def _assign_clusters(points_df: DataFrame, k: int) -> tuple[DataFrame, list[Row]]:
    """Return the points with their ``cluster``, and the ``centre`` of each of the ``k`` clusters.

    K-means can leave a cluster empty, in which case it is retried with a different seed.
    """
    centroid = array(
        *[avg(col("point")[axis]) for axis in range(len(CLUSTER_FEATURES))]
    )
    vectors_df = points_df.withColumn("features", array_to_vector(col("point")))
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        if k < 2:
            assigned_df = points_df.withColumn("cluster", lit(0))
        else:
            kmeans = KMeans(
                k=k, seed=seed, maxIter=300, tol=1e-3, predictionCol="cluster"
            )
            assigned_df = kmeans.fit(vectors_df).transform(vectors_df)
        centroids = (
            assigned_df.groupBy("cluster").agg(centroid.alias("centre")).collect()
        )
        if len(centroids) == k:
            return assigned_df, centroids
    raise RuntimeError(
        f"k-means left one of {k} clusters empty in all {_MAX_KMEANS_ATTEMPTS} starts"
    )


def symbol_risk_clusters(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    clusters: int = 3,
) -> DataFrame:
    """Cluster symbols by log volatility and log volume, numbering clusters by ascending volatility.

    Saves the centroids and scaling statistics. If there are fewer distinct feature vectors than
    ``clusters``, each one forms its own cluster.
    """
    features_df = materialize(
        build_symbol_features(Staging(spark, input_dir).raw(STOCK_PRICES))
    )
    scaling_stats = _compute_scaling_stats(features_df)
    point = array(
        *[_standardize(feature, scaling_stats[feature]) for feature in CLUSTER_FEATURES]
    )
    points_df = features_df.withColumn("point", point)
    assigned_df, centroids = _assign_clusters(
        points_df, points_df.select("point").distinct().limit(clusters).count()
    )

    cluster_no = lit(None).cast("int")
    model_rows = []
    for rank, row in enumerate(sorted(centroids, key=lambda row: row.centre), start=1):
        cluster_no = when(col("cluster") == row.cluster, rank).otherwise(cluster_no)
        model_rows += [
            {
                "cluster_no": rank,
                "measure": feature,
                "centre": coordinate,
                **scaling_stats[feature].asDict(),
            }
            for feature, coordinate in zip(CLUSTER_FEATURES, row.centre)
        ]
    save_model_table(Warehouse(spark, warehouse_dir), RISK_CLUSTER_MODEL, *model_rows)
    return assigned_df.select(*features_df.columns, cluster_no.alias("cluster_no"))
