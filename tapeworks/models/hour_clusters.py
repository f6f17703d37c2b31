"""Cluster symbols by their intraday trading profiles."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    lit,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tapeworks.analytics.activity import HOURS_PER_DAY, compute_intraday_profiles
from tapeworks.functions.aggregates import or_zero
from tapeworks.sources.scratch import materialize

_MAX_ITERATIONS = 200

# Centroids have converged once an iteration moves none of them further than this.
_CONVERGENCE_TOLERANCE = 1e-4

Centroids = Sequence[Sequence[float]]


def cluster_symbols_by_hours(
    hour_bars: DataFrame, k: int = 4, min_bars: int = 5
) -> DataFrame:
    """Group symbols with at least ``min_bars`` active hours into ``k`` non-empty k-means clusters.

    A symbol's profile is its share of trades in each UTC hour of the day. With fewer than ``k``
    distinct profiles, each gets its own cluster. ``centre_distance`` is the distance from the
    profile to its cluster's mean.
    """
    by_hour = (try_element_at("by_hour", lit(hour)) for hour in range(HOURS_PER_DAY))
    shares = (
        or_zero(totals["num_transactions"]) / col("num_transactions")
        for totals in by_hour
    )
    intraday_activity = compute_intraday_profiles(hour_bars).filter(
        col("num_bars") >= min_bars
    )
    profiles = materialize(
        intraday_activity.select("symbol", "num_bars", array(*shares).alias("profile")),
        "profiles",
    )
    k = profiles.select("profile").distinct().limit(k).count()
    if k > 1:
        vectors = profiles.select(array_to_vector(col("profile")).alias("features"))
        model = KMeans(
            k=k, seed=1, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
        ).fit(vectors)
        initial = [centroid.tolist() for centroid in model.clusterCenters()]
    else:
        initial = [[0.0] * HOURS_PER_DAY]
    centroids, means = (
        refine_centroids(profiles, initial, k) if k else (initial, initial)
    )
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids)).select(
        "symbol",
        "num_bars",
        "cluster_id",
        _centroid_distances(means)[col("cluster_id")].alias("centre_distance"),
    )


def refine_centroids(
    profiles: DataFrame, centroids: Centroids, k: int
) -> tuple[Centroids, Centroids]:
    """Iterate until ``k`` non-empty clusters converge; return the centroids and cluster means.

    Spark's k-means may leave a cluster empty. An empty cluster is reseeded with the profile
    furthest from its nearest cluster mean. Usually none is empty, and this takes a single pass.
    """
    mean = array(*(avg(col("profile")[dim]) for dim in range(len(centroids[0]))))
    for _ in range(_MAX_ITERATIONS):
        clusters = profiles.groupBy(_nearest_centroid(centroids)).agg(mean).collect()
        means = [cluster_mean for _, cluster_mean in sorted(clusters)]
        if len(means) < k:
            furthest = profiles.orderBy(
                array_min(_centroid_distances(means)).desc(), "profile"
            ).first()
            centroids = [*means, furthest.profile]
        elif np.allclose(means, centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE):
            return centroids, means
        else:
            centroids = means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from a row's profile to each centroid."""

    def distance_to(centroid: Sequence[float]) -> Column:
        squared_diffs = zip_with(
            "profile", lit(np.array(centroid)), lambda a, b: (a - b) * (a - b)
        )
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return array(*(distance_to(centroid) for centroid in centroids))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to a row's profile."""
    indexed = transform(
        _centroid_distances(centroids), lambda dist, i: struct(dist, i.alias("number"))
    )
    return array_min(indexed)["number"]
