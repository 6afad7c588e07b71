"""K-means clustering of customers on recency, frequency and monetary value.

Centroids are initialized from the RFM segments rather than at random, so the result is deterministic and its
within-cluster variance never exceeds that of the segments. Each iteration is one aggregation with a row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.columns import make_struct
from tillbook.operators.joins import with_broadcast_aggregate
from tillbook.operators.rfm import MEASURES, SEGMENTS
from tillbook.storage import materialize

SCALED_COLUMNS = tuple(f"scaled_{name}" for name in MEASURES)

Centroids = Sequence[Sequence[float]]


def with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add `SCALED_COLUMNS`: the log of each measure, standardized to zero mean and unit variance (0 if constant)."""
    logs = {
        column: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for column, name in zip(SCALED_COLUMNS, MEASURES)
    }
    moments = make_struct(
        **{
            column: make_struct(mean=F.avg(log), deviation=F.stddev_pop(log))
            for column, log in logs.items()
        }
    )
    scaled = {
        column: F.zeroifnull(
            F.try_divide(
                log - F.col(f"_moments.{column}.mean"), f"_moments.{column}.deviation"
            )
        )
        for column, log in logs.items()
    }
    return (
        with_broadcast_aggregate(customers, "_moments", moments)
        .withColumns(scaled)
        .drop("_moments")
    )


def _squared_distances_sql(centroids: Centroids) -> str:
    """Build a SQL expression for the array of squared distances from a row to each centroid."""
    squared_diffs = (
        [
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(SCALED_COLUMNS, centroid)
        ]
        for centroid in centroids
    )
    return f"array({', '.join(' + '.join(terms) for terms in squared_diffs)})"


def _nearest_centroid(centroids: Centroids) -> Column:
    return F.expr(
        f"int(array_position({_squared_distances_sql(centroids)}, array_min({_squared_distances_sql(centroids)}))) - 1"
    )


def _groups(
    points: DataFrame, assignment: Column, previous_assignment: Column
) -> list[Row]:
    aggregates = [
        F.array(*map(F.avg, SCALED_COLUMNS)).alias("centre"),
        F.count("*").alias("members"),
        F.count_if(F.col("group") != previous_assignment).alias("newcomers"),
        F.avg(F.col("monetary").cast("double")).alias("spend"),
    ]
    return sorted(
        points.withColumn("group", assignment)
        .groupBy("group")
        .agg(*aggregates)
        .collect()
    )


def _pad_centroids(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Add the farthest points as centroids until there are `k`, or every point coincides with a centroid."""
    while len(centroids) < k:
        distances = points.select(
            F.expr(f"array_min({_squared_distances_sql(centroids)})").alias("gap"),
            *SCALED_COLUMNS,
        )
        max_distance, *farthest_point = distances.orderBy(
            F.desc("gap"), *SCALED_COLUMNS
        ).first()
        if max_distance < 1e-18:
            break
        centroids = [*centroids, farthest_point]
    return centroids


def cluster_customers(
    segments: DataFrame, tolerance: float = 0.01, max_passes: int = 1000
) -> DataFrame:
    """Assign each `rfm_segments` customer with a recency to one of four clusters, numbered by ascending mean spend.

    Converges when the fraction of customers closer to another cluster's centroid is at most `tolerance`.
    Raises `RuntimeError` if it has not converged after `max_passes` iterations.
    """
    customers = segments.filter(F.isnotnull("recency")).select(
        "customer_id", *MEASURES, "segment"
    )
    points = materialize(with_scaled_features(customers))
    clusters = _groups(points, F.col("segment"), F.col("segment"))
    if not clusters:
        return points.select("customer_id", *MEASURES, F.lit(1).alias("cluster"))

    assignment = F.lit(-1)
    for _ in range(max_passes):
        centroids = _pad_centroids(
            points, [row.centre for row in clusters], len(SEGMENTS)
        )
        new_assignment = _nearest_centroid(centroids)
        new_clusters = _groups(points, new_assignment, assignment)
        reassigned_fraction = sum(row.newcomers for row in new_clusters) / sum(
            row.members for row in new_clusters
        )
        if reassigned_fraction <= tolerance and len(clusters) == len(centroids):
            break
        assignment, clusters = new_assignment, new_clusters
    else:
        raise RuntimeError(f"the clusters have not settled after {max_passes} passes")

    ids_by_spend = [row.group for row in sorted(clusters, key=lambda row: row.spend)]
    cluster = F.array_position(F.lit(ids_by_spend), assignment).cast("int")
    return points.select("customer_id", *MEASURES, cluster.alias("cluster"))
