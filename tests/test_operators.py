"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import asc, desc, desc_nulls_last

from shelfgap.operators.bitmaps import count_distinct_from_bitmaps, to_bitmaps
from shelfgap.operators.components import connected_components
from shelfgap.operators.joins import (
    semi_join_filter,
    join_crowded,
    join_time_band,
    lookup_matching_nulls,
)
from shelfgap.operators.percentiles import exact_percentile
from shelfgap.operators.ranking import (
    deduplicate_by_key,
    get_top_rows,
    with_global_row_number,
)
from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.operators.sequences import with_previous_row, with_streak_id
from shelfgap.operators.windows import sum_forward_window
from shelfgap.runtime import changed_settings
from shelfgap.scratch import materialize
from tests.brute_force import find_connected_components
from tests.builders import values
from tests.plans import get_physical_plan, count_scanned_rows, without_jobs

HOUR_NANOS = 3_600 * 10**9


def test_global_row_number_is_contiguous_across_partitions_and_ties(spark):
    rng = random.Random(1)
    rows = [(row_id, rng.choice([None, 0.0, rng.random()])) for row_id in range(3_000)]
    order = [desc_nulls_last("score"), asc("id")]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_global_row_number(
            create_small_dataframe(spark, rows, "id bigint, score double"),
            order,
            "place",
        )
    assert len(ranked_df.inputFiles()) > 1
    expected = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert values(ranked_df, "place", "id") == [
        (row_number, row[0]) for row_number, row in enumerate(expected, 1)
    ]


def test_global_row_number_handles_empty_input_and_top_rows_are_ranked(spark):
    assert with_global_row_number(spark.range(0), [asc("id")], "place").count() == 0
    assert values(get_top_rows(spark.range(5), [desc("id")], 2)) == [(1, 4), (2, 3)]


def test_deduplicate_by_key_sorts_nulls_last_and_keeps_whole_rows(spark):
    rows = [
        ("a", None, 1),
        ("a", "z", 2),
        ("a", "y", 3),
        ("b", None, 4),
        (None, "x", 5),
    ]
    deduplicated_df = deduplicate_by_key(
        create_small_dataframe(spark, rows, "key string, name string, other int"),
        "key",
        "name",
    )
    assert values(deduplicated_df) == [("a", "y", 3), ("b", None, 4)]


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.9, 1.0])
def test_percentile_is_exact_even_with_a_coarse_sketch(spark, fraction):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.lognormal(size=5_000).tolist(),
        "tied": rng.integers(0, 3, size=2_001).astype(float).tolist(),
        "just_large": rng.normal(size=101).tolist(),
        "small": [1.0, 2.0, 10.0],
        "single": [-4.0],
        None: rng.normal(size=700).tolist(),
    }
    rows = [(key, x) for key, xs in groups.items() for x in [*xs, None]] + [
        ("empty", None)
    ]
    result_df = exact_percentile(
        create_small_dataframe(spark, rows, "key string, x double"),
        ["key"],
        "x",
        fraction,
        "p",
        100,
    )
    assert dict(values(result_df)) == pytest.approx(
        {key: np.quantile(xs, fraction) for key, xs in groups.items()}
    )


def test_previous_row_is_found_across_periods(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), rng.choice([1, 2, 5, 9]), step, rng.choice([None, step]))
        for step in range(200)
    ]
    df = create_small_dataframe(
        spark, rows, "key string, period int, step int, note int"
    )
    actual = with_previous_row(df, "key", ["period"], ["step"], ["note"]).collect()

    expected, last_by_key = {}, {}
    for key, _, step, note in sorted(rows, key=lambda row: row[:3]):
        expected[step], last_by_key[key] = last_by_key.get(key), (note,)
    assert {
        row.step: row.previous and tuple(row.previous) for row in actual
    } == expected


def test_date_gap_starts_new_streak(spark):
    days_df = create_small_dataframe(
        spark,
        [("a", date(2024, 1, day)) for day in (1, 2, 3, 5, 6, 9)],
        "key string, day date",
    )
    assert values(
        with_streak_id(days_df, ["key"], "day").groupBy("streak").count(), "count"
    ) == [(1,), (2,), (3,)]


def test_time_band_join_returns_each_pair_once(spark):
    rng = random.Random(4)
    starts = [
        0,
        3 * HOUR_NANOS + 999,
        3 * HOUR_NANOS + 999,
        40 * HOUR_NANOS,
        -20 * HOUR_NANOS,
        None,
    ]
    edge_cases = [
        -HOUR_NANOS - 1,
        -HOUR_NANOS,
        6 * HOUR_NANOS + 999,
        6 * HOUR_NANOS + 1_000,
        2 * HOUR_NANOS,
        None,
    ]
    event_times = edge_cases + [
        rng.randrange(-30 * HOUR_NANOS, 50 * HOUR_NANOS) for _ in range(300)
    ]
    anchors_df = create_small_dataframe(
        spark, enumerate(starts), "anchor int, start bigint"
    )
    events_df = create_small_dataframe(
        spark, enumerate(event_times), "event int, at bigint"
    )
    joined_df = join_time_band(
        anchors_df, events_df, "start", "at", timedelta(hours=1), timedelta(hours=6)
    )
    expected = [
        (anchor, event)
        for (anchor, start), (event, event_time) in product(
            enumerate(starts), enumerate(event_times)
        )
        if None not in (start, event_time)
        and -HOUR_NANOS // 1000
        <= event_time // 1000 - start // 1000
        <= 6 * HOUR_NANOS // 1000
    ]
    assert values(joined_df, "anchor", "event") == expected


@pytest.mark.parametrize("more_keys", [0, 5_000])
def test_semi_join_filter_matches_and_is_pushed_down_for_any_key_count(
    spark, tmp_path, more_keys
):
    for file_keys in (["a", "a", "b", "bx"], ["x", None]):
        create_small_dataframe(
            spark, [[key] for key in file_keys], "key string"
        ).coalesce(1).write.parquet(str(tmp_path), "append")
    facts_df = spark.read.parquet(str(tmp_path))
    keys = ["a", "b", "c", None, *(f"b{i}" for i in range(more_keys))]
    keys = materialize(
        create_small_dataframe(spark, [[key] for key in keys], "key string")
    )
    with without_jobs(spark):
        predicate = semi_join_filter(keys)
        assert "GreaterThanOrEqual(key," in get_physical_plan(facts_df.where(predicate))
    assert count_scanned_rows(facts_df.where(predicate), tmp_path) == 4
    assert values(facts_df.where(predicate)) == [("a",), ("a",), ("b",)]
    assert values(facts_df.where(~predicate.eqNullSafe(True))) == [
        (None,),
        ("bx",),
        ("x",),
    ]


def test_semi_join_filter_uses_bloom_filter_when_keys_cannot_be_broadcast(spark):
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    facts_df = materialize(spark.range(9_000))
    keys_df = materialize(spark.range(0, 9_000, 100))
    with changed_settings(spark, large_data_conf):
        filtered_df = facts_df.where(semi_join_filter(keys_df))
        assert (
            "might_contain" in get_physical_plan(filtered_df)
            and filtered_df.count() == 90
        )


def test_join_with_skew_on_both_sides_returns_each_pair_once(spark):
    left_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id % 200 AS a"
    )
    right_df = spark.range(600).selectExpr(
        "if(id % 3 < 2, id % 3, nullif(id % 70, 7)) AS key", "id % 200 AS b"
    )
    assert values(join_crowded(left_df, right_df, "key", least_cell_rows=1)) == values(
        left_df.join(right_df, "key")
    )


def test_forward_window_sums_match_brute_force(spark):
    rng, window_length = random.Random(5), 25
    starts = [
        (rng.choice("aab?"), rng.choice([None, *range(-60, 60)])) for _ in range(200)
    ]
    events = [
        (rng.choice("aaabc"), rng.choice([None, *range(-50, 50)]), rng.randint(-9, 9))
        for _ in range(150)
    ]
    expected = set()
    for key, start in (row for row in starts if None not in row):
        in_window = [
            (ts, qty)
            for event_key, ts, qty in events
            if event_key == key and ts is not None and 0 < ts - start <= window_length
        ]
        expected.add(
            (
                key,
                start,
                sum(qty for _, qty in in_window),
                min((ts for ts, _ in in_window), default=None),
            )
        )
    schema = "key string, at long"
    input_dfs = create_small_dataframe(spark, starts, schema), create_small_dataframe(
        spark, events, f"{schema}, qty int"
    )
    result_df = sum_forward_window(
        *input_dfs,
        "key",
        ["qty"],
        timedelta(microseconds=window_length),
        step=timedelta(microseconds=7),
    )
    assert values(result_df) == sorted(expected, key=lambda row: row[:2])


def test_merged_bitmaps_give_exact_distinct_counts_across_buckets(spark):
    daily_df = spark.range(150_000).selectExpr(
        "id % 2 AS half", "id % 7 AS day", "id % 100000 + 1 AS number"
    )
    assert values(
        count_distinct_from_bitmaps(to_bitmaps(daily_df, ["half", "day"]), ["half"])
    ) == [(0, 50_000), (1, 50_000)]


def test_semi_join_filter_without_keys_matches_nothing(spark):
    assert spark.range(3).where(semi_join_filter(spark.range(0))).count() == 0


def test_null_safe_lookup_matches_null_keys(spark):
    facts_df = create_small_dataframe(spark, [["a"], [None], [""]], "key string")
    lookup_df = create_small_dataframe(
        spark, [("a", 1), (None, 2)], "key string, detail int"
    )
    assert values(lookup_matching_nulls(facts_df, lookup_df, ["key"])) == [
        (None, 2),
        ("", None),
        ("a", 1),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1_000, leaf) for leaf in range(1_001, 1_500)]
    random_edges = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_400, 2_800)) for _ in range(400)
    ]
    edges = path_edges + star_edges + random_edges + random_edges[:20]
    components = defaultdict(set)
    for node, label in connected_components(
        create_small_dataframe(spark, [*edges, (-1, -1)], "a bigint, b bigint")
    ).collect():
        components[label].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )
