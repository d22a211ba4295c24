"""Cluster filers into peer groups by line count and mean amount, a fairer benchmark than the overall mean."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.expenses import aggregate_positive_by_filer

Point = tuple[float, float]


def peer_groups(ledger: DataFrame, num_groups: int = 5, seed: int = 1) -> DataFrame:
    """Assign each filer a k-means ``peer_group`` from the ``log_lines`` and ``log_mean`` of its positive lines.

    Groups are numbered from 0 by ascending volume. There are ``num_groups`` unless there are fewer distinct points.
    """
    # Divide in whole cents so that filers with the same mean get exactly the same coordinate.
    mean = (F.col("total") * 100).cast("double") / F.col("line_count") / 100
    filers = aggregate_positive_by_filer(ledger).select(
        "reg_id", F.log("line_count").alias("log_lines"), F.log(mean).alias("log_mean")
    )
    if filers.isEmpty():
        return filers.withColumn("peer_group", F.lit(0))
    points = filers.select(
        array_to_vector(F.array("log_lines", "log_mean")).alias("features")
    )
    model = KMeans(k=num_groups, seed=seed, maxIter=100, tol=1e-3).fit(points)
    centroids = _fill_empty_groups(
        filers,
        [tuple(map(float, point)) for point in model.clusterCenters()],
        num_groups,
    )
    return filers.withColumn("peer_group", _nearest_centre(centroids)["group"])


def _fill_empty_groups(
    filers: DataFrame, centroids: list[Point], num_groups: int
) -> list[Point]:
    """Reseed each cluster that k-means left empty at the filer farthest from its nearest centroid."""
    while True:
        centroids = sorted(set(centroids))
        assignments = filers.withColumn("nearest", _nearest_centre(centroids))
        farthest = F.max(F.struct("nearest.distance", "log_lines", "log_mean"))
        farthest_by_group = dict(
            assignments.groupBy("nearest.group").agg(farthest).collect()
        )
        centroids = [centroids[group] for group in sorted(farthest_by_group)]
        distance, *point = max(farthest_by_group.values())
        if len(centroids) == num_groups or distance == 0:
            return centroids
        centroids.append(tuple(point))


def _nearest_centre(centroids: list[Point]) -> Column:
    def build_candidate(group, centroid):
        distance = F.hypot(
            F.col("log_lines") - centroid[0], F.col("log_mean") - centroid[1]
        )
        return F.struct(distance.alias("distance"), F.lit(group).alias("group"))

    return F.array_min(
        F.array(
            *(
                build_candidate(group, centroid)
                for group, centroid in enumerate(centroids)
            )
        )
    )
