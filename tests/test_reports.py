"""Test mart, request, dashboard and diagnostic behaviour that the SQL parity tests do not fully cover."""

import json
import math
import random
from datetime import timedelta

import pytest

from shelfgap.dashboard import drilldown, requests, today, trends
from shelfgap.diagnostics.queries import approx_listing_coverage, dc_transfer_plan
from shelfgap.diagnostics.stock import plan_stock_transfers
from shelfgap.marts import daily, serving
from shelfgap.marts.queries import approx_rule_daily_kpis
from shelfgap.sqltext import render_statement
from tests import brute_force
from tests.builders import (
    TODAY,
    make_alert_rows,
    allocated,
    make_dataframe,
    make_listing_row,
    session,
    make_tables,
    values,
    write_data_folder,
)
from tests.comparison import assert_same_rows, connect_duckdb_to_folder, fetch_sql_rows


def history(spark, *rows: dict):
    return make_dataframe(spark, "alert_history", make_alert_rows(*rows))


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_rollup_has_61_columns_and_reports_missing_rules_as_zero(spark):
    alerts_df = history(
        spark,
        *({"severity": score, "store": "W"} for score in (1.0, 2.0, 10.0, None)),
        {"rule_id": "X"},
    )
    rollup_df = daily.daily_rollup(alerts_df, TODAY)
    row = rollup_df.first()
    assert len(rollup_df.columns) == 61
    assert (row.r1_alert_count, row.r1_total_severity, row.r1_p90_severity) == (
        4,
        13,
        pytest.approx(8.4),
    )
    assert (row.r2_alert_count, row.r2_p90_severity, row.all_alert_count) == (
        0,
        None,
        5,
    )


@pytest.mark.parametrize(
    "raw, expected",
    [
        (None, 20),
        ("", 20),
        ("ten", 20),
        (0, 1),
        ("-3", 1),
        (" 7 rows", 7),
        ("9" * 5_000, 500),
    ],
)
def test_limits_are_clamped(raw, expected):
    assert serving.parse_clamped_int(raw, 20, 500) == expected


def test_request_parameters_are_not_interpreted_as_sql(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    alerts_df = history(
        spark, {"session_id": "S", "store": "W"}, {"session_id": "S", "store": payload}
    )
    assert values(serving.session_drill(alerts_df, "S", store=payload), "alert_id") == [
        (2,)
    ]
    assert serving.session_drill(alerts_df, payload).count() == 0
    counts = [
        serving.filter_by_run_date(alerts_df, day).count()
        for day in (TODAY, "2024-01-29", "2024-13-45", payload, None)
    ]
    assert counts == [2, 0, 0, 2, 2]


@pytest.mark.parametrize("session_id", [None, ""])
def test_session_drill_requires_session_id(spark, session_id):
    with pytest.raises(ValueError, match="session_id"):
        serving.session_drill(history(spark), session_id)


def test_dashboard_handles_empty_alert_history(spark):
    empty_df = history(spark)
    assert {
        (row.rule_filter, row.alert_count)
        for row in today.digest(empty_df, TODAY).collect()
    } == {("ALL", 0)}
    assert values(trends.build_daily_series(empty_df, TODAY), "r1") == [(0.0,)] * 60
    assert today.build_heatmap(empty_df, TODAY).count() == 0


def test_weekly_change_handles_zero_baseline(spark):
    last_week = TODAY - timedelta(7)
    alerts_df = history(
        spark,
        {"rule_id": "R1", "lost_qty": 5.0, "run_date": TODAY - timedelta(6)},
        {"rule_id": "R2", "lost_qty": 9.0, "run_date": TODAY - timedelta(14)},
        {"rule_id": "R3", "lost_qty": 10.0, "run_date": last_week},
        {"rule_id": "R3", "lost_qty": 5.0},
    )
    changes = values(
        trends.compute_weekly_change(alerts_df, TODAY), "position", "rule_id", "pct"
    )
    assert changes == [(1, "R1", 100), (2, "R2", 0), (3, "R3", -50)]


def test_drill_levels_sum_to_parent_totals(spark):
    listing_df = make_dataframe(
        spark,
        "listing_history",
        [
            make_listing_row(opt_req=10.0, clr="INK"),
            make_listing_row(gen_art_number=2, opt_req=5.0),
        ],
    )
    alloc_df = make_dataframe(
        spark,
        "alloc_history",
        [allocated(alloc_qty=2.0, sz=size) for size in ("S", "S", "M", None)],
    )
    breakdown_df = drilldown.compute_gap_breakdown(listing_df, alloc_df)
    assert set(
        values(
            breakdown_df.where("level IN ('session', 'majcat', 'grid')"),
            "req",
            "allocated",
        )
    ) == {(15, 8)}
    assert values(
        breakdown_df.where("level = 'size' AND grid_attr = 'CLR'"),
        "combo",
        "sz",
        "req",
        "band",
    ) == [
        (None, None, 5.0, "red"),
        ("INK", None, 3.333333, "amber"),
        ("INK", "M", 3.333333, "amber"),
        ("INK", "S", 3.333333, "green"),
    ]


def test_drill_path_allows_nulls_and_requires_valid_dimension(spark):
    listing_df = make_dataframe(
        spark,
        "listing_history",
        [
            make_listing_row(opt_req=10.0, clr="INK"),
            make_listing_row(gen_art_number=2, opt_req=5.0),
        ],
    )
    joined_df = drilldown.join_lines_with_sizes(
        listing_df, make_dataframe(spark, "alloc_history", [])
    )
    assert values(
        drilldown.children(joined_df, ["TEE", "CLR"]), "combo", "req", "parent_req"
    ) == [
        (None, 5, 15),
        ("INK", 10, 15),
    ]
    lines_df = drilldown.children(joined_df, ["TEE", "CLR", None, None])
    assert values(lines_df, "level", "store", "gen_art_number") == [
        ("store_article", "W", 2)
    ]
    with pytest.raises(ValueError, match="dimension"):
        drilldown.children(joined_df, ["TEE", "werks"])


def test_drill_request_supports_any_session_and_store_filter(spark):
    listing_rows = [
        make_listing_row(opt_req=10.0, clr="INK"),
        make_listing_row(werks="V", opt_req=6.0),
        make_listing_row(gen_art_number=2, opt_req=2.0),
    ]
    tables = make_tables(
        spark,
        listing_history=listing_rows,
        alloc_history=[allocated(1.0, alloc_qty=2.0, sz="M")],
    )
    columns = ("position", "combo", "gap", "shipped", "parent_req", "parent_gap")
    assert values(
        requests.drill_request(tables, "S", "combo", ["TEE", "CLR"]), *columns
    ) == [
        (1, "INK", 8, 1, 18, 16),
        (2, None, 8, 0, 18, 16),
    ]
    assert set(
        values(
            requests.drill_request(tables, "S", "grid", ["TEE"], store="V"),
            "req",
            "parent_req",
        )
    ) == {(6, 6)}
    lines_df = requests.drill_request(
        tables, "S", "store_article", ["TEE", "CLR", None, None]
    )
    assert values(lines_df, "position", "store", "gen_art_number") == [
        (1, "V", 1),
        (2, "W", 2),
    ]
    # Synthetic SQL injection payload.
    assert requests.drill_request(tables, "x' OR '1'='1", "majcat").count() == 0


@pytest.mark.parametrize(
    "serve, parameters",
    [
        (requests.drill_request, ("", "majcat")),
        (requests.drill_request, ("S", "shelf")),
        (requests.drill_request, ("S", "grid")),
        (requests.drill_request, ("S", "combo", ["TEE", "werks"])),
        (requests.leaf_request, ("S", None, 1)),
        (requests.leaf_request, ("S", "W", "")),
    ],
)
def test_invalid_requests_are_rejected(spark, serve, parameters):
    with pytest.raises(ValueError):
        serve(make_tables(spark), *parameters)


def test_leaf_request_handles_missing_listing_or_allocation(spark):
    alloc_rows = [allocated(2.0, gen_art_number=0)] * 2
    tables = make_tables(
        spark,
        listing_sessions=[session()],
        listing_history=[make_listing_row(opt_req=3.0)],
        alloc_history=alloc_rows,
    )
    alloc_only, listing_only, neither = (
        requests.leaf_request(tables, "S", "W", article).first()
        for article in (0, "1", 2)
    )
    assert alloc_only[3:9] == ("alloc_only", 0, 2, None, 0, None)
    assert json.loads(alloc_only.alloc_json) == [
        row | {"run_date": str(TODAY)} for row in alloc_rows
    ]
    assert (
        listing_only[3:8] == ("listing_only", 1, 0, 3, None)
        and json.loads(listing_only.listing_json)[0]["elig_reason"] == "OK"
    )
    assert neither[3:] == ("none", 0, 0, None, None, None, None)


def test_recent_days_applies_default_requested_and_maximum_lookback(spark):
    alerts_df = history(
        spark, *({"run_date": TODAY - timedelta(days)} for days in (0, 91, 365, 366))
    )
    assert [
        serving.recent_days(alerts_df, TODAY, days).count() for days in (None, 365, 999)
    ] == [1, 3, 3]


def test_stored_coverage_is_reused_after_shorter_window_request(spark, tmp_path):
    def compute_coverage(name: str, session_ids: list[str], **options) -> list[tuple]:
        sessions = [session("old", 5), session()]
        listing_rows = [
            make_listing_row(session_id=session_id) for session_id in session_ids
        ]
        folder = write_data_folder(
            tmp_path / name, listing_sessions=sessions, listing_history=listing_rows
        )
        coverage_df = approx_listing_coverage(
            spark, folder, summary_path=str(tmp_path / "days"), **options
        )
        return values(coverage_df, "window_days", "row_count")

    assert compute_coverage("first", ["old", "S"], windows=[7]) == [(7, 2)]
    assert compute_coverage("short", ["S"], windows=[1]) == [(1, 1)]
    assert compute_coverage("again", ["S", "S"], windows=[7], refresh_days=1) == [
        (7, 3)
    ]


def test_leaf_rows_round_trip_through_json(spark):
    listing_row = make_listing_row(
        parked_at=1706595516327519601, gen_art_desc='a "tée"'
    )
    alloc_row = allocated(2.5, sz="")
    base_alert = {"session_id": "S", "store": "W", "severity": 1.0}
    alerts_df = history(
        spark, *(base_alert | {"gen_art_number": article} for article in (1, 2, None))
    )
    result_df = drilldown.get_top_alert_source_rows(
        alerts_df,
        make_dataframe(spark, "listing_history", [listing_row]),
        make_dataframe(spark, "alloc_history", [alloc_row, alloc_row]),
        TODAY,
    )
    parsed = [
        (side, row_json and json.loads(row_json))
        for side, row_json in values(result_df, "side", "row_json")
    ]
    assert parsed == [
        ("alloc", alloc_row),
        ("alloc", alloc_row),
        ("listing", listing_row),
        ("none", None),
    ]


def test_transfers_match_greedy_reference_with_ties_and_many_centres(spark):
    rng = random.Random(6)
    balances = [
        {"gen_art_number": article, "rdc": rdc, "balance": rng.randrange(-6, 7) / 2}
        for article in range(80)
        for rdc in rng.sample(["A", "B", "C", "a", "b", "é", ""], rng.randrange(1, 8))
    ]
    keys = [
        {"gen_art_number": row["gen_art_number"], "rdc": row["rdc"]} for row in balances
    ]
    demand_rows = [
        make_listing_row(**key, opt_req=3 - row["balance"])
        for key, row in zip(keys, balances)
    ]
    stock_rows = [key | {"stk_qty": 3.0, "stock_date": TODAY} for key in keys]
    ignored_stock_rows = [
        key | {"stk_qty": 99.0, "stock_date": day}
        for key in keys
        for day in (None, TODAY - timedelta(7))
    ]
    listing_df = make_dataframe(
        spark,
        "listing_history",
        [
            *demand_rows,
            *demand_rows,
            make_listing_row(opt_req=9.0, rdc="A", werks=None),
        ],
    )
    transfers_df = plan_stock_transfers(
        listing_df, make_dataframe(spark, "dc_stock", stock_rows + ignored_stock_rows)
    )
    assert_same_rows(transfers_df, brute_force.compute_greedy_transfers(balances))


def test_transfers_match_greedy_reference_on_sample_data(spark, dirty_folder):
    expected = brute_force.compute_greedy_transfers(
        fetch_sql_rows(
            connect_duckdb_to_folder(dirty_folder), render_statement("centre_balances")
        )
    )
    assert expected
    assert_same_rows(dc_transfer_plan(spark, dirty_folder), expected)


def test_approx_coverage_is_within_tolerance(spark, dirty_folder):
    exact_rows = fetch_sql_rows(
        connect_duckdb_to_folder(dirty_folder),
        render_statement("exact_listing_coverage"),
    )
    estimates = {
        (row.window_days, row.maj_cat): row
        for row in approx_listing_coverage(spark, dirty_folder).collect()
    }
    assert len(estimates) == len(exact_rows) > 0
    for exact in exact_rows:
        estimate = estimates[exact["window_days"], exact["maj_cat"]]
        assert estimate.row_count == exact["row_count"]
        assert all(
            is_within_tolerance(estimate[name], exact[name])
            for name in ("articles", "store_articles")
        )


def test_approx_kpis_are_within_tolerance_on_sample_data(spark, dirty_folder):
    exact_rows = fetch_sql_rows(
        connect_duckdb_to_folder(dirty_folder), render_statement("rule_daily_kpis")
    )
    estimates = {
        (row.run_date, row.rule_id): row
        for row in approx_rule_daily_kpis(spark, dirty_folder).collect()
    }
    assert len(estimates) == len(exact_rows) > 0
    for exact in exact_rows:
        estimate = estimates[exact["run_date"], exact["rule_id"]]
        assert estimate.alert_count == exact["alert_count"]
        assert (estimate.p90_severity is None) == (exact["p90_severity"] is None)
        assert all(
            is_within_tolerance(estimate[name], exact[name])
            for name in ("distinct_stores", "distinct_majcats")
        )


def test_approx_kpis_are_within_tolerance_on_high_volume_day(spark):
    alerts_df = spark.range(200_000).selectExpr(
        f"DATE '{TODAY}' AS run_date",
        "'R1' AS rule_id",
        "double(id) AS severity",
        "1D AS lost_qty",
        "string(id % 90000) AS store",
        "if(id % 2 = 0, '', NULL) AS maj_cat",
    )
    estimate = daily.approx_daily_kpis(alerts_df, TODAY).first()
    assert 178_000 <= estimate.p90_severity <= 182_000
    assert (
        is_within_tolerance(estimate.distinct_stores, 90_000)
        and estimate.distinct_majcats == 1
    )
    assert math.isclose(
        daily.daily_kpis(alerts_df, TODAY).first().p90_severity, 0.9 * 199_999
    )
