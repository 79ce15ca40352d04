"""Cluster loans by their first-year repayment curves using k-means.

Lloyd's algorithm is initialized from equal-sized quantile buckets of month-12 MOIC and never
increases the sum of squared distances. The result therefore fits at least as well as those buckets
and needs no random seed, neither of which MLlib's k-means guarantees.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    lit,
    sqrt,
    when,
)

from lendcurve.functions.dates import cohort_age
from lendcurve.functions.money import zero_if_null, ratio
from lendcurve.models.features import HORIZON
from lendcurve.operators.loans import loan_periods
from lendcurve.operators.ordering import OrderedGroups

SHAPE = tuple(f"moic_{month}" for month in range(HORIZON + 1))

# Stop iterating when at most this fraction of loans would be reassigned.
_CONVERGENCE_THRESHOLD = 0.02
_MAX_ITERATIONS = 100

Centroids = list[tuple[float, ...]]


@dataclass(frozen=True)
class ShapeClusters:
    """Each loan's ``cluster_no`` and ``distance``, and each cluster's size and centroid."""

    loans: DataFrame
    clusters: DataFrame


def repayment_shapes(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Return the cumulative MOIC at months 0 to 12 for each loan at least 12 months old."""
    moic = ratio("cumulative_collections", "total_advance")
    moic_columns = (
        zero_if_null(
            F.max(when(col("months_on_book") <= month, col("multiple")))
        ).alias(name)
        for month, name in enumerate(SHAPE)
    )
    return (
        loan_periods(cleaned, "months_on_book")
        .filter(cohort_age(as_of) >= HORIZON)
        .withColumn("multiple", moic)
        .groupBy("asset_id", "cohort")
        .agg(*moic_columns)
    )


def cluster_shapes(shapes: DataFrame, cluster_count: int = 5) -> ShapeClusters:
    """Group shapes into non-empty clusters, numbered from 1 by ascending month-12 MOIC.

    Returns fewer than ``cluster_count`` clusters only if there are fewer distinct shapes.
    """
    ordered = OrderedGroups(shapes, [], [SHAPE[-1], "asset_id"])
    shapes = ordered.source
    loan_count = shapes.count()
    cluster, centroids = lit(0), [(0.0,) * len(SHAPE)]
    if loan_count:
        bucket = floor((col("place") - 1) * cluster_count / loan_count)
        initial_centroids, _ = _update_centroids(
            ordered.number("place").rows, bucket, bucket
        )
        cluster, centroids = _run_kmeans(
            shapes, initial_centroids, cluster_count, loan_count
        )

    labels = (
        np.argsort(np.argsort([centroid[-1] for centroid in centroids], kind="stable"))
        + 1
    )
    assignments = shapes.withColumn("cluster", cluster).withColumns(
        {
            "cluster_no": lit(labels.tolist())[col("cluster")],
            "distance": sqrt(_squared_distances(centroids)[col("cluster")]),
        }
    )
    return ShapeClusters(
        assignments.select("asset_id", "cohort", SHAPE[-1], "cluster_no", "distance"),
        assignments.groupBy("cluster_no").agg(
            count("*").alias("loan_count"), *(avg(name).alias(name) for name in SHAPE)
        ),
    )


def _run_kmeans(
    shapes: DataFrame, initial_centroids: Centroids, k: int, loan_count: int
) -> tuple[Column, Centroids]:
    """Run Lloyd's algorithm and return the zero-based cluster assignment and the centroids."""
    cluster, centroids = _assign_clusters(shapes, initial_centroids, k)
    for _ in range(_MAX_ITERATIONS):
        new_cluster = _nearest_centroid(centroids)
        new_centroids, reassigned_count = _update_centroids(
            shapes, new_cluster, cluster
        )
        if reassigned_count <= _CONVERGENCE_THRESHOLD * loan_count:
            return cluster, centroids
        if len(new_centroids) == k:
            cluster, centroids = new_cluster, new_centroids
        else:
            cluster, centroids = _assign_clusters(shapes, new_centroids, k)
    raise ArithmeticError(
        f"the clusters did not settle in {_MAX_ITERATIONS} iterations"
    )


def _assign_clusters(
    shapes: DataFrame, centroids: Centroids, k: int
) -> tuple[Column, Centroids]:
    """Assign shapes to the nearest centroid, reseeding empty clusters with the farthest shape."""
    while True:
        (used_indices,) = shapes.agg(collect_set(_nearest_centroid(centroids))).first()
        centroids = [centroids[index] for index in sorted(used_indices)]
        if len(centroids) == k:
            break
        sq_dist = array_min(_squared_distances(centroids))
        farthest = (
            shapes.filter(sq_dist > 0)
            .orderBy(sq_dist.desc(), *SHAPE)
            .select(*SHAPE)
            .first()
        )
        if farthest is None:
            break
        centroids.append(tuple(farthest))
    cluster = _nearest_centroid(centroids)
    return cluster, _update_centroids(shapes, cluster, cluster)[0]


def _update_centroids(
    shapes: DataFrame, cluster: Column, before: Column
) -> tuple[Centroids, int]:
    """Compute the centroids of non-empty clusters and count reassigned shapes in one pass."""
    summary = (
        shapes.withColumns({"cluster": cluster, "before": before})
        .groupBy("cluster")
        .agg(count_if(col("cluster") != col("before")).alias("moved"), *map(avg, SHAPE))
        .collect()
    )
    return [tuple(row[2:]) for row in sorted(summary)], sum(
        row.moved for row in summary
    )


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(SHAPE, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1
