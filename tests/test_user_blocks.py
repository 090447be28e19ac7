"""Aggregations over user blocks match a plain join without shuffling the stored cells."""

import numpy as np
import pyarrow as pa

from halfstar.operators.user_blocks import BLOCK_COLUMN, UserBlocks
from tests.support import assert_same_rows, plan_of


def test_skewed_user_is_split_across_blocks_and_gets_one_complete_total(cramped):
    ratings_df = cramped.range(200, numPartitions=4).selectExpr(
        "if(id % 2 = 0, -1, nullif(id % 41, 0)) AS user_id",
        "nullif(id % 13, 0) AS movie_id",
        "double(id) AS value",
    )
    movies_df = cramped.range(10).selectExpr("id AS movie_id", "id / 4 AS weight")
    blocks = UserBlocks.in_scratch(ratings_df)

    def compute_partial_sums(block):
        yield block.per_user(
            block.cells["value"] * np.nan_to_num(block.of_movies("weight"))[block.movie]
        )

    def build_user_totals(block, totals):
        return pa.table({"user_id": block.users, "total": next(totals)}).filter(
            block.at_home
        )

    actual_df = blocks.map_with_sums(
        movies_df,
        compute_partial_sums,
        build_user_totals,
        "user_id bigint, total double",
    )
    plan_above_scan = plan_of(actual_df).partition("FileScan")[0]
    assert "CoGroups" in plan_above_scan and "Exchange" not in plan_above_scan
    products_df = ratings_df.join(movies_df, "movie_id", "left").selectExpr(
        "user_id", "value * coalesce(weight, 0) AS product"
    )
    assert_same_rows(
        actual_df,
        products_df.groupBy("user_id").sum("product").toDF("user_id", "total"),
    )
    assert (
        blocks.cells.where("user_id = -1").select(BLOCK_COLUMN).distinct().count() > 1
    )
