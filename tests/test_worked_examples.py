"""Tests for named queries on small synthetic tables, with hand-computed results for ties, null keys and window boundaries."""

from datetime import datetime, timedelta

import pytest

from shelfgap.catalog import get_named_queries
from tests.builders import (
    TODAY,
    make_alert_rows,
    allocated,
    make_listing_row,
    to_epoch_nanos,
    session,
    values,
    write_data_folder,
)

QUERIES = get_named_queries()
START = to_epoch_nanos(f"{TODAY} 06:00")
HOUR = 3_600 * 10**9

# Timestamps just outside and just inside each bound of the time window around a session's start.
WINDOW_BOUNDARIES = [
    START - HOUR - 1,
    START - HOUR,
    START + 6 * HOUR + 999,
    START + 6 * HOUR + 1_000,
]


def date_days_ago(days: int):
    return TODAY - timedelta(days)


def make_stock_row(
    rdc: str | None, days_ago: int | None, units: float | None, **overrides
) -> dict:
    stock_date = None if days_ago is None else date_days_ago(days_ago)
    return {
        "rdc": rdc,
        "gen_art_number": 1,
        "stock_date": stock_date,
        "stk_qty": units,
    } | overrides


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes input tables and returns a query runner.

    The runner takes a query name and space-separated column names, and returns the sorted result rows.
    """

    def write_tables(**rows_by_table):
        folder = write_data_folder(
            tmp_path, **{"listing_sessions": [session()]} | rows_by_table
        )

        def run_query(name: str, columns: str, **options) -> list[tuple]:
            rows = values(QUERIES[name](spark, folder, **options), *columns.split())
            return [
                tuple(
                    round(value, 6) if isinstance(value, float) else value
                    for value in row
                )
                for row in rows
            ]

        return run_query

    return write_tables


def test_sessions_preserve_run_date_and_are_listed_newest_first(given):
    late_session = {
        "session_id": "late",
        "started_at": to_epoch_nanos("2024-01-30") - 1,
    }
    sessions = [late_session, session("B"), session("a"), {"session_id": "undated"}]
    run_query = given(
        listing_sessions=sessions,
        alloc_history=[
            allocated(session_id=session_id) for session_id in ("late", "gone")
        ],
    )
    assert run_query("silver_sessions", "run_hour started_at")[-1] == (
        23,
        datetime(2024, 1, 29, 23, 59, 59, 999_999),
    )
    assert run_query("silver_alloc", "session_id run_date") == [
        ("gone", None),
        ("late", date_days_ago(1)),
    ]
    assert run_query("list_sessions", "position session_id") == [
        (1, "a"),
        (2, "B"),
        (3, "late"),
        (4, "undated"),
    ]
    assert run_query(
        "list_sessions", "session_id", requests={"day": {"run_date": "2024-01-29"}}
    ) == [("late",)]


def test_jobs_and_approvals_join_to_sessions_with_microsecond_precision(given):
    statuses = ("DONE", "FAILED", None, "DONE")
    session_ids = ("S", "other", None, "S")
    run_query = given(
        listing_sessions=[session(), session("week", 7), session("idle", 3)],
        majcat_queue=[
            {"maj_cat": "TEE", "created_at": ts, "status": status}
            for ts, status in zip(WINDOW_BOUNDARIES, statuses)
        ]
        + [{"maj_cat": "TEE", "created_at": START - 7 * 24 * HOUR, "status": "DONE"}]
        * 2,
        pending_allocs=[
            {"approved_at": ts, "session_id": session_id, "qty": 2}
            for ts, session_id in zip(WINDOW_BOUNDARIES, session_ids)
        ],
    )
    expected_statuses = [
        ("S", None),
        ("S", "FAILED"),
        ("idle", None),
        ("week", "DONE"),
        ("week", "DONE"),
    ]
    assert (
        run_query("silver_session_majcat", "session_id majcat_status")
        == expected_statuses
    )
    assert run_query("category_success_rates", "run_date runs success_rate") == [
        (date_days_ago(7), 2, 1),
        (TODAY, 4, 0.5),
    ]
    approvals = run_query(
        "approvals_by_session_band",
        "session_id total_qty own_lines other_lines unlabelled_lines",
    )
    assert approvals == [("S", 4, 0, 1, 1), ("idle", 0, 0, 0, 0), ("week", 0, 0, 0, 0)]
    assert run_query("silver_pending", "approved_at")[2] == (datetime(2024, 1, 30, 12),)


def test_listing_rows_are_enriched_without_join_fan_out(given):
    run_query = given(
        listing_history=[
            make_listing_row(st_rank=3, fit="SLIM"),
            make_listing_row(werks="new", listing=0),
            make_listing_row(mj_req=None),
        ],
        store_master=[{"st_cd": "W", "st_nm": name} for name in (None, "b", "Z")],
        product_master=[
            {"gen_art_number": 1, "article_number": n, "mrp": float(n)}
            for n in ("9", "10")
        ],
    )
    assert run_query(
        "silver_listing", "store_name store_priority mrp fit elig_flag elig_reason"
    ) == [
        ("Z", 0.05, 10, None, 0, "OK"),
        ("Z", 0.9, 10, None, 1, "OK"),
        ("new", 0.05, 10, None, 1, "NOT_LISTED"),
    ]
    expected_funnel = [
        (0, "OK", 0.333333),
        (1, "NOT_LISTED", 0.333333),
        (1, "OK", 0.333333),
    ]
    assert (
        run_query("eligibility_funnel", "elig_flag elig_reason session_share")
        == expected_funnel
    )


def test_requirement_aggregates_include_every_upload(given):
    uploads = [
        {"ten_digit": 1, "listing": 1, "manual_density": density}
        for density in (1.0, 4.0, None)
    ]
    run_query = given(requirement_inputs=[*uploads, {"upload_datetime": 1_999}])
    aggregates = run_query(
        "silver_requirement",
        "werks gen_art_count listing_cnt core_cnt avg_manual_density last_upload_at",
    )
    assert aggregates == [(None, 1, 3, 0, 2.5, datetime(1970, 1, 1, microsecond=1))]


def test_stock_totals_for_all_snapshots_and_latest_snapshot(given):
    rdc_a_stock = [
        make_stock_row("A", 7, 50.0, article_number="S"),
        *[make_stock_row("A", 0, 3.0, article_number="M")] * 2,
    ]
    requirements = [("b", 1, 4.0), ("B", 1, 4.0), ("A", None, 1.0)]
    run_query = given(
        dc_stock=[
            *rdc_a_stock,
            make_stock_row("A", None, 100.0),
            make_stock_row("B", 7, 6.0),
            make_stock_row("C", None, 9.0),
            make_stock_row("D", 0, -2.0),
        ],
        listing_history=[
            make_listing_row(rdc="A", werks=store, st_rank=rank, opt_req=required_qty)
            for store, rank, required_qty in requirements
        ],
    )
    expected_other_rdcs = [
        ("B", 0, 6, date_days_ago(7)),
        ("C", 0, 9, None),
        ("D", 0, -2, TODAY),
    ]
    columns = "rdc var_art_count stk_qty_total snapshot_date"
    assert run_query("silver_dc_stock", columns) == [
        ("A", 2, 156, TODAY),
        *expected_other_rdcs,
    ]
    assert run_query("silver_dc_stock_latest", columns) == [
        ("A", 1, 6, TODAY),
        *expected_other_rdcs,
    ]
    assert run_query("network_stock_latest", "*") == [
        (1, 10, 3, 2, "A", 6, date_days_ago(7), 60)
    ]
    assert run_query("stock_cover_by_rank", "queue_position store covered_qty") == [
        (1, "B", 4),
        (2, "b", 2),
        (3, "A", 0),
    ]
    assert ("dc_stock", 0, 2, 2) in run_query(
        "source_freshness", "table_name days_behind recent_days undated_rows"
    )


def test_category_priority_uses_rule_specific_shipment_totals(given):
    run_query = given(
        listing_sessions=[
            session(),
            session("failed", 30, "00:00", "FAILED"),
            session("old", 31, "23:59"),
        ],
        listing_history=[
            make_listing_row(),
            make_listing_row(),
            make_listing_row(gen_art_number=2, maj_cat=None),
            make_listing_row(werks="V", maj_cat="CAP"),
        ],
        alloc_history=[
            allocated(40.0),
            allocated(-10.0, werks="unlisted"),
            allocated(10.0, maj_cat=None, gen_art_number=2),
            allocated(10.0, maj_cat="CAP", gen_art_number=None),
            allocated(30.0, maj_cat="CAP", session_id="failed"),
            allocated(999.0, session_id="old"),
        ],
    )
    shares = run_query("category_priority", "maj_cat rule_id ship_qty priority")
    assert {
        rule: (units, share)
        for category, rule, units, share in shares
        if category == "TEE"
    } == {
        "R1": (40, 40 / 50),
        "R2": (30, round(30 / 70, 6)),
        "R3": (40, 40 / 80),
        "R4": (30, 30 / 80),
        "R5": (30, 30 / 50),
        "R7": (30, 30 / 40),
        "R9": (30, round(30 / 70, 6)),
        "R10": (30, 30 / 60),
    }
    assert ("CAP", "R1") not in [row[:2] for row in shares]


def test_zero_total_gives_neutral_priority_except_for_regression_rule(given):
    run_query = given(
        listing_history=[make_listing_row()], alloc_history=[allocated(None)]
    )
    expected = dict.fromkeys(["R1", "R2", "R4", "R5", "R7", "R10"], 0.5) | {"R9": 0}
    assert dict(run_query("category_priority", "rule_id priority")) == expected


def test_store_priorities_handle_rank_zero_and_null_store(given):
    ranks = [
        ("A", 0, "TEE"),
        ("A", 4, "CAP"),
        ("B", 6, "TEE"),
        ("C", None, "CAP"),
        (None, 10, "TEE"),
    ]
    listing_rows = [
        make_listing_row(
            werks=store, st_rank=rank, maj_cat=category, gen_art_number=ord(category[0])
        )
        for store, rank, category in ranks
    ]
    run_query = given(
        listing_history=listing_rows,
        alloc_history=[allocated(5.0, gen_art_number=ord("T"))],
    )
    assert run_query(
        "store_priority_session", "store maj_cat r1_priority r4_priority"
    ) == [
        ("A", "CAP", 0.6, 1),
        ("A", "TEE", 1, 1),
        ("B", "TEE", 0.4, 0.5),
        ("C", "CAP", 0.5, 0.5),
    ]
    expected_global = [("A", 1, 1), ("B", 0.5, 0), ("C", 0.5, 0.5)]
    assert (
        run_query("store_priority_global", "store r2_priority r10_priority")
        == expected_global
    )
    assert run_query("store_category_priority", "*") == [
        ("A", 200, 0.75),
        ("B", 100, 1),
        ("C", 100, 0.5),
    ]


def test_drill_mart_groups_null_keys_and_prioritizes_blocking_reason(given):
    base_alert = {
        "session_id": "S",
        "store": "W",
        "maj_cat": "TEE",
        "gen_art_number": 1,
        "lost_qty": 1.0,
    }
    run_query = given(
        alert_history=make_alert_rows(
            *(base_alert | {"rule_id": rule} for rule in ("R2", "R10", "R2")),
            *(base_alert | {"run_date": date_days_ago(days)} for days in (14, 15, -1)),
            *(
                base_alert | {key: None}
                for key in ("gen_art_number", "store", "session_id")
            ),
        ),
        listing_history=[
            make_listing_row(),
            make_listing_row(stk_ttl=0.0, mj_req=7.0),
            make_listing_row(gen_art_number=None),
        ],
    )
    columns = "store gen_art_number alert_count rules_fired mj_req elig_reason smc_alert_count sess_total_lost_qty"
    assert run_query("mart_drill_session", columns) == [
        (None, 1, 1, "R1", None, None, 1, 6),
        ("W", None, 1, "R1", None, None, 5, 6),
        ("W", 1, 4, "R1,R10,R2", 100, "NO_STOCK", 5, 6),
    ]
    drill_rows = run_query(
        "drill_store_category",
        "position gen_art_number",
        requests={"store": {"store": "W"}},
    )
    assert drill_rows == [(1, 1), (2, None)]
    expected_overlaps = [("R1", "R10", 1, 1), ("R1", "R2", 1, 2), ("R10", "R2", 1, 1)]
    assert (
        run_query("rule_overlap", "rule_a rule_b jaccard shared_lost_qty")
        == expected_overlaps
    )


def test_latest_alerts_by_day_rank_and_severity_bucket(given):
    run_query = given(
        alert_history=make_alert_rows(
            {
                "run_date": date_days_ago(3),
                "severity": 5_000.5,
                "store": "A",
                "maj_cat": "TEE",
                "lost_qty": 3.0,
            },
            {"run_date": date_days_ago(2), "store": "A", "maj_cat": "TEE"},
            {
                "run_date": date_days_ago(2),
                "severity": 100.0,
                "store": "B",
                "maj_cat": "CAP",
            },
            {"run_date": date_days_ago(4), "severity": 7.0},
            {"run_date": date_days_ago(-1), "rule_id": "R2"},
        )
    )
    assert run_query("top_alerts", "position alert_id severity_rank") == [
        (1, 3, 2),
        (2, 2, 3),
        (3, 1, 1),
    ]
    assert run_query(
        "top_alerts",
        "alert_id",
        requests={"one": {"limit": 0, "run_date": "yesterday"}},
    ) == [(3,)]
    expected_digest = {
        ("ALL", 3, 3),
        ("CRITICAL", 1, 3),
        ("HIGH", 0, 0),
        ("MEDIUM", 0, 0),
        ("LOW", 2, 0),
    }
    assert (
        set(run_query("alert_digest", "bucket_filter alert_count total_lost_qty"))
        == expected_digest
    )
    expected_cells = [
        ("CAP", "A", 0, "none"),
        ("CAP", "B", 1, "low"),
        ("TEE", "A", 5, "high"),
        ("TEE", "B", 0, "none"),
    ]
    assert run_query("severity_heatmap", "maj_cat store score band") == expected_cells
    assert run_query("alert_audit", "*") == [
        ("R1", 4, 5_107.5, 0, None, date_days_ago(2), date_days_ago(-1)),
        ("R2", 1, None, 0, None, date_days_ago(-1), date_days_ago(-1)),
    ]


def test_lost_value_rollup_includes_unknown_regions(given):
    losses = [("W", 1, 0), ("W", 2, 7), ("lost", 1, 0), ("W", 1, 8), (None, 1, 0)]
    alerts = [
        {
            "store": store,
            "gen_art_number": article,
            "run_date": date_days_ago(days),
            "lost_qty": 2.0,
        }
        for store, article, days in losses
    ]
    run_query = given(
        alert_history=make_alert_rows(*alerts),
        store_master=[{"st_cd": "W", "st_zone": "North"}],
        product_master=[{"gen_art_number": 1, "mrp": 5.0}],
    )
    rollup_rows = run_query(
        "lost_value_by_region", "level store_zone lost_qty lost_value unpriced_alerts"
    )
    assert rollup_rows[0] == ("network", None, 6, 20, 1)
    assert rollup_rows[-2:] == [("zone", None, 2, 10, 0), ("zone", "North", 4, 10, 1)]


def test_eligibility_transitions_orphan_allocations_and_fill_rates(given):
    run_query = given(
        listing_sessions=[
            session("first", 4),
            session("failed", 2, status="FAILED"),
            session(),
        ],
        listing_history=[
            make_listing_row(session_id="first"),
            make_listing_row(session_id="failed", stk_ttl=0.0),
            make_listing_row(opt_req=6.0),
            make_listing_row(listing=None),
        ],
        alloc_history=[
            allocated(50.0, sz="M", alloc_qty=4.0, maj_cat="CAP"),
            allocated(sz=None),
            *(
                allocated(**overrides)
                for overrides in (
                    {"werks": "w"},
                    {"gen_art_number": 2},
                    {"gen_art_number": None},
                )
            ),
        ],
    )
    assert run_query(
        "eligibility_transitions", "elig_reason prev_session_id days_between"
    ) == [("NOT_LISTED", "first", 4)]
    expected_orphans = [
        ("W", None, "null_key"),
        ("W", 2, "article_not_listed"),
        ("w", 1, "store_not_listed"),
    ]
    assert (
        run_query("orphan_allocations", "werks gen_art_number kind") == expected_orphans
    )
    expected_fill_rates = [
        ("S", "W", 0.25, 0.5),
        ("S", "w", None, None),
        ("first", "W", 0, 0),
    ]
    assert (
        run_query("store_fill_by_session", "session_id store summed_fill category_fill")
        == expected_fill_rates
    )
    assert run_query("drill_store_article", "sz req gap gap_pct") == [
        (None, 3, 3, 100),
        ("M", 3, -1, 0),
    ]
    assert run_query("drill_store_article", "session_id req", session_id="failed") == [
        ("failed", 0)
    ]
    assert run_query("drill_navigation", "level key gap") == [("majcat", "TEE", 2)]


def test_expected_size_mix_uses_sales_and_falls_back_to_plan(given):
    sales = [
        ("W", "S", 1.0, 7),
        ("W", "M", 3.0, 0),
        ("W", "S", 99.0, 8),
        ("zero", "S", 0.0, 0),
        ("back", "S", -1.0, 0),
    ]
    run_query = given(
        alloc_history=[
            allocated(4.0, werks=store, sz="M") for store in ("W", "zero", "back")
        ],
        daily_sales=[
            {
                "store_code": store,
                "article_number": size,
                "sale_qty": units,
                "sales_date": to_epoch_nanos(str(date_days_ago(days))),
            }
            for store, size, units, days in sales
        ],
        product_master=[
            {"article_number": size, "maj_cat": "TEE", "sz": size} for size in "SMM"
        ],
        size_plan=[
            {"maj_cat": "TEE", "sz": "M", "cont": share} for share in (40.0, 60.0)
        ],
    )
    expected_shares = [("W", "M", 0.75), ("W", "S", 0.25), ("zero", "M", 0.5)]
    assert run_query("expected_size_mix", "store sz expected_share") == expected_shares
    expected_drift = [("W", 0.333333, 1), ("back", 0, 0), ("zero", 0.5, 0)]
    assert run_query("size_mix_detail", "store chi_sq unsent_sizes") == expected_drift


def test_attribute_mix_shares_cap_pressure_and_drift_explanation(given):
    colour_plans = [
        ("INK", 0.25, 3.0),
        ("INK", 0.75, 6.0),
        ("SKY", None, 9.0),
        (None, 0.5, 8.0),
    ]
    run_query = given(
        listing_history=[
            make_listing_row(clr=clr, clr_cont=share, clr_req=required_qty, mj_mbq=8.0)
            for clr, share, required_qty in colour_plans
        ],
        alloc_history=[
            allocated(units, clr=clr)
            for clr, units in [("ink", 1.0), (None, 2.0), ("INK", -5.0)]
        ],
    )
    assert run_query(
        "attribute_mix_alignment", "attr_val plan_share actual_share presence"
    ) == [
        ("INK", 0.5, 0, "listed_only"),
        ("SKY", 0, 0, "listed_only"),
        ("ink", 0, 0.333333, "shipped_only"),
    ]
    expected_caps = [(None, 1, 1, 4, 1), ("INK", 2, 1, 1, 0.375)]
    assert (
        run_query(
            "cap_pressure", "attr_val listed_rows binding_rows clipped_qty needed_share"
        )
        == expected_caps
    )
    ((likely_cause, root_cause, detail_json),) = run_query(
        "explain_attribute_mix_drift", "likely_cause root_cause detail_json"
    )
    assert (
        likely_cause == "colour_stock_gap"
        and "INK" in root_cause
        and "-50%" in root_cause
        and '"lost_qty":1.5,' in detail_json
    )


def test_stock_gap_explanation_includes_article_details(given):
    run_query = given(
        listing_history=[
            make_listing_row(rdc="A", gen_art_desc=description)
            for description in ("Tee", "tee", None)
        ],
        dc_stock=[
            make_stock_row("A", 0, -1.0, hold_qty=2.0),
            make_stock_row("B", 0, 30_000_001.0),
        ],
    )
    ((reason, root_cause, detail_json),) = run_query(
        "explain_dc_stock_gap", "inferred_reason root_cause detail_json"
    )
    assert (
        reason == "RDC_PARTIAL_STOCK"
        and "A is 101 units" in root_cause
        and "holds 30000000." in root_cause
    )
    assert (
        '"gen_art_desc":"tee"' in detail_json
        and '"rdc_hold_qty":2.0' in detail_json
        and "st_rank" not in detail_json
    )


def test_despatch_reconciliation_reports_first_stage_with_shortfall(given):
    base_line = {"id": 1, "session_id": "S", "st_cd": "W", "maj_cat": "TEE"}
    run_query = given(
        listing_sessions=[session() | {"alloc_rows": 3}, session("silent")],
        alloc_history=[allocated(5.0), allocated(1.0, werks="V")],
        pending_allocs=[
            base_line | {"qty": 5},
            base_line | {"qty": 3, "bdc_qty": 5.0},
            base_line | {"id": None, "qty": 9},
        ],
    )
    expected_stages = [("V", 0, "approval"), ("W", 5, "delivery_order")]
    assert (
        run_query("despatch_reconciliation", "store approved_qty stalled_at")
        == expected_stages
    )
    expected_totals = [("S", 6, 1), ("silent", 0, None)]
    assert (
        run_query("session_reconciliation", "session_id written_ship_qty missing_rows")
        == expected_totals
    )


def test_failures_are_classified_by_first_matching_cause_and_skips_are_counted(given):
    errors = [
        ("DEADLOCK after\nTimed Out", 5),
        ("deadlock", 5),
        ("odd", 3),
        ("", 2),
        (None, None),
    ]
    failed_jobs = [
        {"status": "FAILED", "error_msg": message, "attempts": attempts}
        for message, attempts in errors
    ]
    run_query = given(
        majcat_queue=[*failed_jobs, {"status": "Failed", "error_msg": "missing"}],
        alloc_history=[
            allocated(alloc_status="SKIPPED", m_vnd_cd=vendor_code)
            for vendor_code in ("007", None)
        ]
        + [allocated()],
    )
    expected_causes = ["deadlock", "no_message", "other", "persistent", "timeout"]
    assert run_query("queue_failure_causes", "cause failures") == [
        (cause, 1) for cause in expected_causes
    ]
    expected_skips = [
        ("article", "1", 2, 2),
        ("store", "W", 2, 2),
        ("vendor", "007", 1, 1),
    ]
    assert (
        run_query("approx_frequent_skips", "kind subject skipped_rows total_rows")
        == expected_skips
    )
