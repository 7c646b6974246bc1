"""Test hard negative mining against a SQL reference that scores every pair. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfgap.llm.hard_negatives import MiningConfig, mine_hard_negatives
from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.sqltext import render_statement
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpus import connect_duckdb_with_tables

SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(tile_anchors=20, tile_rows=30)]
)
def test_triplets_match_brute_force_with_many_ties(spark, mining):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 4, (400, 3)) / 200).tolist()
    labels = np.where(rng.random(400) < 1 / 3, 0, rng.integers(0, 60, 400)).tolist()
    edge_cases = [
        (None, 0),
        ([1, None, 1], 0),
        ([1, math.nan, 1], 1),
        ([-math.inf, 1, 1], 1),
        ([1, 1, 1], None),
        ([0] * 3, 0),
    ]
    rows = [
        *zip(range(400), vectors, labels),
        *((400 + 4 * n, *row) for n, row in enumerate(edge_cases)),
    ]
    labelled_df = create_small_dataframe(spark, rows, SCHEMA).withColumn(
        "is_anchor", col("vec_id") % 4 == 0
    )
    result = mine_hard_negatives(labelled_df, col("is_anchor"), mining).toArrow()
    assert len(result) > 500
    assert (
        assert_matches_sql(
            result,
            connect_duckdb_with_tables(labelled_vectors=labelled_df),
            render_statement("mined_negatives"),
        )
        == []
    )


def test_overlapping_score_ranges_include_both_bounds(spark):
    positives = [(1, [100], 0), (2, [80], 0), (3, [-5], 0)]
    negatives = [
        (10 + n, [score], 1) for n, score in enumerate([96, 95, 76, 49, 40, 39, -4])
    ]
    vectors_df = create_small_dataframe(
        spark, [(0, [1.0], 0), *positives, *negatives], SCHEMA
    )
    triplets_df = mine_hard_negatives(
        vectors_df, col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert values(triplets_df, "positive_score", "rank", "negative_score") == [
        *[(80, 1, 76), (80, 2, 49), (80, 3, 40)],
        *[(100, 1, 95), (100, 2, 76)],
    ]


def test_handles_duplicates_null_ids_ragged_vectors_large_scores_and_column_conflicts(
    spark,
):
    large = 2**30 + 1
    rows = [
        (0, [large, 1.0], 0),
        (1, [large], 0),
        (2, [large - 2**28, 1, 7], 1),
        (None, [large * 0.9], 1),
        (3, [1e30], 0),
    ]
    dirty_df = create_small_dataframe(
        spark, [*rows, *rows, (4, [], 1)], SCHEMA
    ).selectExpr("*", "1 AS id", "1 AS is_anchor")
    triplets_df = mine_hard_negatives(
        dirty_df, col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert values(triplets_df) == [
        (0, 1, 1, 2, large * large, large * (large - 2**28) + 1)
    ]


def test_handles_empty_input(spark):
    assert (
        mine_hard_negatives(
            create_small_dataframe(spark, [], SCHEMA), col("vec_id") == 0
        ).collect()
        == []
    )
