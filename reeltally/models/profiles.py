"""Cluster movies by the shape of their star histograms, such as favourable, average or polarised.

Uses k-means, initialised with equal-sized groups of movies ordered by mean star. Unlike random
initialisation, this is deterministic, and the inertia can never exceed that of the initial groups.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, floor, get, struct, transform

from reeltally.functions.literals import array_literal
from reeltally.operators.aggregate import STAR_COLUMNS, star_counts
from reeltally.operators.ordered import with_global_row_number
from reeltally.rules import STARS
from reeltally.sources.tables import read_table

MAX_STEPS = 1000

# Convergence tolerance: stop once an iteration reduces the inertia by less than this fraction.
MIN_GAIN = 0.002

# Proportions are summed as fixed-point integers so the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 2.0**50


def profile_clusters(
    events: DataFrame, num_clusters: int = 5, min_ratings: int = 30
) -> DataFrame:
    """Return each movie's ``cluster_id`` and its profile's squared ``distance`` to the centroid."""
    count = col("rating_count")
    mean_star = sum(col(name) * star for star, name in zip(STARS, STAR_COLUMNS)) / count
    profiles = (
        star_counts(events)
        .filter(count >= min_ratings)
        .withColumns(
            {"mean_star": mean_star, **{s: col(s) / count for s in STAR_COLUMNS}}
        )
    )
    profiles = with_global_row_number(profiles, ["mean_star", "movie_id"], "position")
    assignment = floor(col("position") * num_clusters / max(profiles.count(), 1)).cast(
        "int"
    )
    centroids, inertia = _compute_centroids(profiles, assignment)
    for _ in range(MAX_STEPS):
        assignment = _nearest_centroid(centroids)
        previous_inertia = inertia
        centroids, inertia = _compute_centroids(profiles, assignment)
        if inertia >= previous_inertia * (1 - MIN_GAIN):
            break
    else:
        raise RuntimeError(f"the clusters did not converge in {MAX_STEPS} steps")

    ordered_centroids = [
        centroids.get(cluster_id) for cluster_id in range(num_clusters)
    ]
    assigned_centroid = get(
        array_literal(ordered_centroids, "array<double>"), col("cluster_id")
    )
    return profiles.withColumn("cluster_id", assignment).select(
        "movie_id",
        "rating_count",
        "cluster_id",
        _squared_distance(assigned_centroid).alias("distance"),
    )


def cluster_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies with enough ratings into five clusters by the shape of their star histograms."""
    return profile_clusters(read_table(spark, data_dir, "rating_events"))


def _squared_distance(centre: Column) -> Column:
    return sum(
        (col(name) - centre[index]) ** 2 for index, name in enumerate(STAR_COLUMNS)
    )


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    distances = transform(
        array_literal(list(centroids.values()), "array<double>"),
        lambda centre, index: struct(_squared_distance(centre), index.alias("number")),
    )
    return array_min(distances)["number"]


def _compute_centroids(
    profiles: DataFrame, assignment: Column
) -> tuple[dict[int, list[float]], float]:
    """Return each non-empty cluster's centroid, and the inertia (sum of squared distances)."""
    values = [*map(col, STAR_COLUMNS), sum(col(name) ** 2 for name in STAR_COLUMNS)]
    sums = [
        F.sum((value * _FIXED_POINT_SCALE).cast("long").cast("decimal(18,0)"))
        for value in values
    ]
    by_cluster = profiles.withColumn("cluster_id", assignment).groupBy("cluster_id")
    centroids, inertia = {}, 0.0
    for cluster_id, size, *totals in sorted(
        by_cluster.agg(F.count("*"), *sums).collect()
    ):
        *centroid, mean_square = (
            float(total) / _FIXED_POINT_SCALE / size for total in totals
        )
        centroids[cluster_id] = centroid
        inertia += size * (mean_square - sum(proportion**2 for proportion in centroid))
    return centroids, inertia
