"""Aggregations over packed blocks match plain DataFrame results, however the ratings are partitioned."""

import numpy as np
import pyarrow as pa
import pytest
from halfstar.operators.packed_blocks import (
    PackedBlocks,
    sum_replies,
    make_sum_reply,
    with_columns,
)
from tests.support import assert_same_rows, plan_of

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("add_repeats", [False, True])
def test_user_and_movie_sums_match_plain_join(cramped, add_repeats):
    ratings_df = cramped.range(200, numPartitions=2).selectExpr(
        "if(id % 2 = 0, -1, nullif(id % 41, 0)) AS user_id",
        "nullif(id % 13, 0) AS movie_id",
        "double(id) AS value",
    )
    weights_df = cramped.range(10, numPartitions=1).selectExpr(
        "id AS movie_id", "id / 4 AS weight"
    )
    products_df = ratings_df.join(weights_df, "movie_id", "left").selectExpr(
        "*", "value * coalesce(weight, 0) AS product"
    )
    blocks = PackedBlocks.in_scratch(ratings_df, add_repeats=add_repeats)
    movies = blocks.joined(weights_df)

    def compute_weighted_values(block):
        return (
            block.cells["value"] * np.nan_to_num(block.of_movies("weight"))[block.movie]
        )

    def build_user_totals(block, totals):
        return pa.table({"user_id": block.users, "total": next(totals)}).filter(
            block.at_home
        )

    schema = "user_id bigint, total double"
    by_user = blocks.map_with_sums(
        movies,
        lambda block: [block.per_user(compute_weighted_values(block))],
        build_user_totals,
        schema,
    )
    by_movie = blocks.exchange(
        movies,
        ["weight"],
        lambda block: (
            make_sum_reply([block.per_movie(compute_weighted_values(block))]),
            {"value": block.cells["value"].sum()},
        ),
        lambda shard, replies: (
            with_columns(shard, total=sum_replies(replies, 1, len(shard))[0]),
            {"n": len(shard)},
        ),
    )
    assert (
        list(blocks.homes) == [-1]
        and "Exchange" not in plan_of(by_user).partition("FileScan")[0]
    )
    assert (by_movie.total("value"), by_movie.total("n")) == (sum(range(200)), 13)
    for key, actual_df in {
        "user_id": by_user,
        "movie_id": by_movie.table(total="double"),
    }.items():
        assert_same_rows(
            actual_df, products_df.groupBy(key).sum("product").toDF(key, "total")
        )
