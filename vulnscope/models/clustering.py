"""K-means clustering of images by severity distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, struct

from vulnscope.operators.placement import repartition_deterministically
from vulnscope.schemas import SEVERITY_COUNTERS
from vulnscope.session import materialize
from vulnscope.sources.store import Store
from vulnscope.sources.warehouse import Warehouse

_SHARE_COUNTERS = {
    f"{label.lower()}_share": counter for label, counter in SEVERITY_COUNTERS.items()
}


def cluster_severity_profiles(
    warehouse: Warehouse, output: str, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster images with k-means on the severity shares of their latest scan.

    Images whose latest scan found no vulnerabilities are excluded. Each cluster's size and centroid
    are written to the `centres` table at `output`. `distance` is the Euclidean distance from an
    image to its saved centroid.
    """
    profiles = materialize(_latest_severity_profiles(warehouse.scans))
    assignments = materialize(_assign_clusters(profiles, num_clusters, seed))
    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("image_count"),
        *[avg(share).alias(share) for share in _SHARE_COUNTERS],
    )
    saved_centroids = (
        Store.open(profiles.sparkSession, output)
        .write(centres=centroids)
        .read("centres")
    )
    squared_distance = " + ".join(
        f"pow(image.{share} - centre.{share}, 2)" for share in _SHARE_COUNTERS
    )
    return (
        assignments.alias("image")
        .join(saved_centroids.alias("centre"), "cluster_id")
        .selectExpr(
            "image_id",
            "scanned_at",
            "cluster_id",
            f"sqrt({squared_distance}) AS distance",
        )
    )


def _latest_severity_profiles(scans: DataFrame) -> DataFrame:
    shares = [
        f"{counter} / total_vulnerabilities AS {share}"
        for share, counter in _SHARE_COUNTERS.items()
    ]
    scan_struct = struct(
        "scanned_at", "total_vulnerabilities", *_SHARE_COUNTERS.values()
    )
    return (
        scans.groupBy("image_id")
        .agg(F.max(scan_struct).alias("latest"))
        .select("image_id", "latest.*")
        .where("total_vulnerabilities > 0")
        .selectExpr("image_id", "scanned_at", *shares)
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a `cluster_id` to each profile. Duplicate profiles are fitted as one weighted point."""
    features = array_to_vector(array(*_SHARE_COUNTERS)).alias("features")
    profile_counts = repartition_deterministically(
        profiles.groupBy(*_SHARE_COUNTERS).count(), *_SHARE_COUNTERS
    )
    points = materialize(profile_counts.select(features, "count"))
    if points.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    # The block solver fails when initialisation yields fewer than k centroids.
    estimator = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row")
    estimator.setParams(weightCol="count", predictionCol="cluster_id")
    return (
        estimator.fit(points).transform(profiles.select("*", features)).drop("features")
    )
