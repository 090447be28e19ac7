"""K-means segmentation of users by their genre distribution.

Genre shares and centroids are stored in long format, one row per observed genre, so any number of genres is supported.
MLlib computes the initial clusters on fixed-width feature vectors; exact iterations then refine them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from halfstar.functions.expressions import double, named_exprs, stack_sql
from halfstar.operators.joins import (
    estimate_partition_count,
    repartition_with_salt,
    lookup_join,
)
from halfstar.operators.ranking import with_running_totals
from halfstar.storage.scratch import materialize, materialize_with_metrics
from halfstar.storage.store import create_small_df

MAX_FEATURE_DIM = 64
# A narrow row uses about as much memory as this many feature vector elements.
VECTOR_ELEMENTS_PER_ROW = 8
# Distances that differ by less than this are treated as equal, to allow for rounding error.
DISTANCE_TOLERANCE = 1e-9
MEMBER_SCHEMA = "user_id bigint, segment int, distance double"
CENTROID_SCHEMA = "segment int, users bigint, genre string, share double"


@dataclass(frozen=True)
class Segmentation:
    """Each user's segment and distance to its centroid, and each centroid's ``share`` of every genre."""

    members: DataFrame
    centres: DataFrame


def segment_users(
    genre_counts: DataFrame,
    num_segments: int,
    seed: int = 1,
    convergence_threshold: float = 0.02,
) -> Segmentation:
    """Cluster users from their rating count ``n`` per ``user_id`` and ``genre``.

    Each centroid is the exact mean of its users. No segment is empty if there are enough distinct genre distributions.

    :param convergence_threshold: stop once at most this fraction of users is closer to another centroid.
    """
    spark = genre_counts.sparkSession
    genre_shares = materialize(
        genre_counts.selectExpr(
            "user_id", "genre", "n / sum(n) OVER (PARTITION BY user_id) AS share"
        )
    )
    if genre_shares.isEmpty():
        return Segmentation(
            create_small_df(spark, [], MEMBER_SCHEMA),
            create_small_df(spark, [], CENTROID_SCHEMA),
        )

    members = _initialize_segments(genre_shares, num_segments, seed)
    while True:
        members, counts = materialize_with_metrics(
            members, **{str(i): f"count_if(segment = {i})" for i in range(num_segments)}
        )
        sizes = {int(segment): size for segment, size in counts.items() if size}
        centroids, distances = _compute_centroids_and_distances(
            _repartition_by_user(genre_shares).join(members, "user_id"), sizes
        )
        members, metrics = materialize_with_metrics(
            distances, unsettled="avg(int(nearest != segment))", worst="max(distance)"
        )
        if len(sizes) < num_segments and metrics["worst"] > DISTANCE_TOLERANCE:
            # k-means can leave a segment empty; reseed it with the user farthest from their own centroid.
            farthest_user_id = (
                members.orderBy(desc("distance"), "user_id").first().user_id
            )
            segment_sql = f"if(user_id = {farthest_user_id}, {min(set(range(num_segments)) - set(sizes))}, segment)"
        elif metrics["unsettled"] > convergence_threshold:
            segment_sql = "nearest"
        else:
            break
        members = members.selectExpr("user_id", f"{segment_sql} AS segment")

    stack_rows = (
        f"{segment}, {size}L, genre, centre_{segment}"
        for segment, size in sizes.items()
    )
    return Segmentation(
        members.drop("nearest"),
        centroids.selectExpr(stack_sql("segment, users, genre, share", stack_rows)),
    )


def _repartition_by_user(genre_shares: DataFrame) -> DataFrame:
    """Repartition large inputs by user to bound task size before aggregations much wider than their input rows."""
    num_partitions = estimate_partition_count(genre_shares)
    return (
        repartition_with_salt(genre_shares, "user_id", tasks=num_partitions)
        if num_partitions
        else genre_shares
    )


def _initialize_segments(
    genre_shares: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Run MLlib k-means on vectors with one dimension per frequent genre; rarer genres share those dimensions."""
    genres, metrics = materialize_with_metrics(
        genre_shares.groupBy("genre").count(), genres="count(*)"
    )
    feature_dim = min(metrics["genres"], MAX_FEATURE_DIM)
    ranked = with_running_totals(genres, [desc("count"), "genre"], rank="1")
    feature_indices = ranked.selectExpr("genre", f"rank % {feature_dim} AS place")
    features_sql = ", ".join(
        f"sum(if(place = {i}, share, 0))" for i in range(feature_dim)
    )
    indexed_shares = lookup_join(
        _repartition_by_user(genre_shares),
        feature_indices,
        "genre",
        origin=genre_shares,
    )
    user_arrays = materialize(
        indexed_shares.groupBy("user_id").agg(
            *named_exprs(mix=f"array({features_sql})")
        )
    )
    features = train = user_arrays.withColumn("features", array_to_vector("mix"))
    if num_partitions := estimate_partition_count(
        user_arrays, 1 + feature_dim / VECTOR_ELEMENTS_PER_ROW
    ):
        # The arrays are mostly zeros, so a small file expands into a large partition of the dense vectors MLlib caches.
        train = user_arrays.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
        train = train.withColumn("features", array_to_vector("mix"))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
    )
    return kmeans.fit(train).transform(features).select("user_id", "segment")


def _compute_centroids_and_distances(
    assigned_shares: DataFrame, sizes: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Return the centroids by genre, and each user's ``distance`` to their own centroid and ``nearest`` segment."""
    mean_exprs = {
        f"centre_{i}": f"sum(if(segment = {i}, share, 0)) / {size}"
        for i, size in sizes.items()
    }
    centroids, squared_norms = materialize_with_metrics(
        assigned_shares.groupBy("genre").agg(*named_exprs(**mean_exprs)),
        **{column: f"sum({column} * {column})" for column in mean_exprs},
    )

    def build_distance_sql(column: str) -> str:
        # Genres the user has not rated add the remainder of the centroid's squared norm, unless that is rounding error.
        remainder = f"{double(squared_norms[column])} - sum({column} * {column})"
        return f"sqrt(sum(pow(share - {column}, 2)) + if({remainder} > {double(squared_norms[column] * 1e-14)}, {remainder}, 0))"

    assigned_distance_sql = (
        f"CASE segment {' '.join(f'WHEN {i} THEN to_{i}' for i in sizes)} END"
    )
    nearest_sql = f"array_min(array({', '.join(f'struct(to_{i} AS distance, {i} AS segment)' for i in sizes)}))"
    return centroids, (
        lookup_join(assigned_shares, centroids, "genre")
        .groupBy("user_id", "segment")
        .agg(
            *named_exprs(
                **{f"to_{i}": build_distance_sql(f"centre_{i}") for i in sizes}
            )
        )
        .selectExpr(
            "user_id",
            "segment",
            f"{assigned_distance_sql} AS distance",
            f"{nearest_sql} AS best",
        )
        .withColumn(
            "nearest",
            expr(
                f"if(best.distance < distance - {double(DISTANCE_TOLERANCE)}, best.segment, segment)"
            ),
        )
        .drop("best")
    )
