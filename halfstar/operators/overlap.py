"""Movie pairs with overlapping audiences, found by MinHash LSH and then verified exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.expressions import double, named_exprs
from halfstar.operators.joins import repartition_with_salt, lookup_join
from halfstar.storage.scratch import materialize

HASHES_PER_BAND = 3
# The probability of missing a pair exactly at the threshold. It drops quickly as similarity increases.
FALSE_NEGATIVE_RATE = 0.015
# The low bits of each hash hold a tag for the user that produced it.
USER_TAG_MASK = 0xFFFF
MOVIES_PER_BUCKET_SHARD = 500


def find_overlapping_audiences(
    ratings: DataFrame, min_jaccard: float, min_audience: int
) -> DataFrame:
    """Return pairs ``movie_a < movie_b`` whose audiences have a Jaccard index of at least ``min_jaccard``.

    ``common`` and ``jaccard`` are exact, so there are no false positives, but a few qualifying pairs
    may be missed. Movies with fewer than ``min_audience`` users are excluded.
    """
    if not 0 < min_jaccard < 1:
        raise ValueError(
            f"the Jaccard threshold must lie between 0 and 1, not {min_jaccard}"
        )
    audiences = materialize(ratings.select("movie_id", "user_id").distinct())
    candidates = materialize(
        _candidates(
            _assign_lsh_buckets(audiences, min_jaccard, min_audience), min_jaccard
        )
    )

    # Expand only the smaller audience of each pair, so that a huge one is never replicated per candidate.
    smaller_audiences = lookup_join(audiences, candidates, "movie_id", "inner")
    larger_ids = candidates.select("other_id").distinct()
    larger_audiences = lookup_join(
        audiences.toDF("other_id", "user_id"), larger_ids, "other_id", "left_semi"
    )
    common_users = lookup_join(
        smaller_audiences,
        materialize(larger_audiences),
        ["other_id", "user_id"],
        "left_semi",
    )
    return (
        common_users.groupBy(candidates.columns)
        .agg(*named_exprs(common="count(*)"))
        .selectExpr(
            "least(movie_id, other_id) AS movie_a",
            "greatest(movie_id, other_id) AS movie_b",
            "common",
            "common / (size + other_size - common) AS jaccard",
        )
        .where(f"jaccard >= {double(min_jaccard)}")
    )


def _assign_lsh_buckets(
    audiences: DataFrame, min_jaccard: float, min_audience: int
) -> DataFrame:
    """Assign each movie, with its audience ``size``, to one ``bucket`` per band of its MinHash signature."""
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log(1 - min_jaccard**HASHES_PER_BAND)
    )
    minhashes = (
        f"min(xxhash64(user_id, {seed}) & {~USER_TAG_MASK} | tag)"
        for seed in range(num_bands * HASHES_PER_BAND)
    )
    signatures = materialize(
        repartition_with_salt(audiences, "movie_id")
        .withColumn("tag", expr(f"xxhash64(user_id) & {USER_TAG_MASK}"))
        .groupBy("movie_id")
        .agg(*named_exprs(size="count(*)", signature=f"array({', '.join(minhashes)})"))
        .where(f"size >= {min_audience}")
    )

    first_hash, *other_hashes = (
        f"signature[band * {HASHES_PER_BAND} + {i}]" for i in range(HASHES_PER_BAND)
    )
    banded = signatures.withColumn(
        "band", expr(f"explode(sequence(0, {num_bands - 1}))")
    )
    if min_jaccard * min_audience >= HASHES_PER_BAND:
        # Drop bands whose hashes all come from one user, as they would pair up every movie that user rated.
        banded = banded.where(
            " OR ".join(
                f"({first_hash} ^ {other}) & {USER_TAG_MASK} != 0"
                for other in other_hashes
            )
        )
    return banded.selectExpr(
        "movie_id",
        "size",
        f"xxhash64(band, {first_hash}, {', '.join(other_hashes)}) AS bucket",
    )


def _candidates(buckets: DataFrame, min_jaccard: float) -> DataFrame:
    """Pair each movie with the larger movies in its buckets, skipping those too large to reach ``min_jaccard``."""
    shared_buckets = buckets.groupBy("bucket").count().where("count > 1")
    shard_counts = materialize(
        shared_buckets.selectExpr(
            "bucket", f"ceil(count / {MOVIES_PER_BUCKET_SHARD}) AS shards"
        )
    )
    members = lookup_join(buckets, shard_counts, "bucket", "inner")
    smaller = members.selectExpr(
        "bucket", "pmod(xxhash64(movie_id), shards) AS shard", "movie_id", "size"
    )
    larger = members.selectExpr(
        "bucket",
        "explode(sequence(0L, shards - 1)) AS shard",
        "movie_id AS other_id",
        "size AS other_size",
    )
    return (
        smaller.join(larger, ["bucket", "shard"])
        .where("size < other_size OR (size = other_size AND movie_id < other_id)")
        .where(f"size / other_size >= {double(min_jaccard)}")
        .select("movie_id", "size", "other_id", "other_size")
        .distinct()
    )
