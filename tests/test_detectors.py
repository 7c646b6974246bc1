"""Tests for each detector, using hand-computed cases on both sides of its thresholds."""

import json
from datetime import timedelta

import pytest

from shelfgap.detectors.attribute_mix_drift import AttributeMixDrift
from shelfgap.detectors.base import SCORE_FACTORS
from shelfgap.detectors.binding_cap import BindingCap
from shelfgap.detectors.category_regression import CategoryRegression
from shelfgap.detectors.dc_stock_gap import DcStockGap
from shelfgap.detectors.hold_heavy import HoldHeavy
from shelfgap.detectors.queries import explain_all_alerts, explain_unallocated_demand
from shelfgap.detectors.registry import DETECTORS, build_detectors
from shelfgap.detectors.size_mix_drift import SizeMixDrift
from shelfgap.detectors.stalled_despatch import StalledDespatch
from shelfgap.detectors.store_starvation import StoreStarvation
from shelfgap.detectors.unallocated_demand import UnallocatedDemand
from shelfgap.domain import RULE_IDS
from tests.builders import (
    TODAY,
    allocated,
    make_audit,
    make_listing_row,
    to_epoch_nanos,
    session,
)


def collect_findings_by_key(detector, audit, key: str) -> dict:
    """Return the findings indexed by a unique key, with each JSON payload's fields merged into its row."""
    rows = [
        json.loads(row.detail_json) | row.asDict()
        for row in detector.findings(audit).collect()
    ]
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def select_finding_fields(findings: dict, *fields: str) -> dict:
    return {
        key: tuple(row.get(field) for field in fields) for key, row in findings.items()
    }


def test_unallocated_demand_patterns_and_actions(spark):
    stores = ["absent", "skipped", "half", "most", "full", "elsewhere", None]
    audit = make_audit(
        spark,
        listing_history=[
            *(make_listing_row(werks=store) for store in stores),
            make_listing_row(werks="half"),
            make_listing_row(werks="unlisted", listing=0),
        ],
        alloc_history=[
            allocated(None, werks="skipped", alloc_status="SKIPPED"),
            allocated(25.0, werks="half"),
            allocated(25.0, werks="half", maj_cat="OTHER"),
            allocated(51.0, werks="most"),
            allocated(100.0, werks="full"),
            allocated(100.0, werks="elsewhere", gen_art_number=2),
            allocated(100.0, werks=None),
        ],
    )
    findings = collect_findings_by_key(UnallocatedDemand(), audit, "store")
    assert select_finding_fields(
        findings, "fix_action", "lost_qty", "detected_pattern"
    ) == {
        "absent": ("investigate", 100, "NO_ALLOC_ROW"),
        "elsewhere": ("investigate", 100, "NO_ALLOC_ROW"),
        None: ("investigate", 100, "NO_ALLOC_ROW"),
        "skipped": ("manual_force", 100, "ALL_SKIPPED"),
        "half": ("dc_redistribute", 50, "PARTIAL_UNDERFILL"),
        "most": ("lift_cap", 49, "PARTIAL_UNDERFILL"),
    }
    assert "store ? needed 100 units of TEE" in findings[None]["root_cause"]


def test_only_successful_sessions_in_lookback_window_are_evaluated(spark):
    sessions = [
        session("first_midnight", 7, "00:00"),
        session("just_before", 8, "23:59:59.999999"),
        session("tomorrow", -1, "00:00"),
        session("failed", status="FAILED"),
        session("other_case", status="Success"),
        {"session_id": "undated", "status": "SUCCESS"},
    ]
    held_allocations = [
        allocated(hold_qty=1.0, session_id=row["session_id"]) for row in sessions
    ]
    audit = make_audit(spark, listing_sessions=sessions, alloc_history=held_allocations)
    assert set(collect_findings_by_key(HoldHeavy(), audit, "session_id")) == {
        "first_midnight"
    }
    assert set(collect_findings_by_key(HoldHeavy(days=8), audit, "session_id")) == {
        "first_midnight",
        "just_before",
    }


def test_size_mix_drift_against_sales_plan_and_returns(spark):
    size_mixes = {1: (80.0, 20.0), 2: (70.0, 30.0), 3: (100.0, 0.0)}
    allocations = [
        allocated(qty, gen_art_number=art, sz=sz)
        for art, mix in size_mixes.items()
        for sz, qty in zip("SM", mix)
    ]
    base_sale = {"sales_date": to_epoch_nanos("2024-01-29"), "sale_qty": 5.0}
    audit = make_audit(
        spark,
        alloc_history=[
            *allocations,
            allocated(10.0, werks="no_sales", gen_art_number=4, sz="S"),
            allocated(10.0, werks="returns", gen_art_number=5, sz="S"),
        ],
        product_master=[
            {"article_number": sz, "maj_cat": "TEE", "sz": sz} for sz in "SMM"
        ],
        daily_sales=[
            *(base_sale | {"store_code": "W", "article_number": sz} for sz in "SM"),
            base_sale
            | {"store_code": "returns", "article_number": "S", "sale_qty": -1.0},
        ],
        size_plan=[
            {"maj_cat": "TEE", "sz": "S", "cont": cont} for cont in (20.0, 30.0)
        ],
    )
    findings = collect_findings_by_key(SizeMixDrift(), audit, "gen_art_number")
    assert select_finding_fields(findings, "chi_sq", "lost_qty", "demand_source") == {
        1: (0.36, 30, "SALES_L7D"),
        3: (0.5, 50, "SALES_L7D"),
        4: (2.25, 7.5, "BASELINE_CONT_SZ"),
    }
    assert findings[1]["size_mix"]["M"] == {
        "sent_qty": 20,
        "sent_pct": 0.2,
        "demand_pct": 0.5,
    }

    strict_findings = collect_findings_by_key(
        SizeMixDrift(threshold=0.36, include_unsent=True), audit, "gen_art_number"
    )
    assert select_finding_fields(strict_findings, "chi_sq") == {3: (1.0,), 4: (2.25,)}


def test_attribute_mix_drift_reports_value_with_largest_drift(spark):
    plan = {"INK": 0.5, "ROSE": 0.25, "SAND": 0.25}
    shipped = {
        "near": (60, 20, 20),
        "edge": (65, 20, 15),
        "over": (75, 13, 12),
        "far": (90, 5, 5),
        "under": (25, 38, 37),
    }
    audit = make_audit(
        spark,
        listing_history=[
            make_listing_row(maj_cat=cat, clr=clr, clr_cont=plan[clr])
            for cat in shipped
            for clr in plan
        ],
        alloc_history=[
            allocated(float(qty), maj_cat=cat, clr=clr)
            for cat, mix in shipped.items()
            for clr, qty in zip(plan, mix)
        ],
    )
    assert select_finding_fields(
        collect_findings_by_key(AttributeMixDrift(), audit, "maj_cat"),
        "attr_val",
        "fix_action",
        "lost_qty",
    ) == {
        "over": ("INK", "investigate", 25),
        "far": ("INK", "escalate", 40),
        "under": ("INK", "dc_redistribute", 25),
    }


def test_fit_plan_is_ignored_unless_use_fit_is_enabled(spark):
    audit = make_audit(
        spark,
        listing_history=[
            make_listing_row(fit="SLIM", fit_cont=1.0, fit_req=50.0, mj_mbq=10.0)
        ],
        alloc_history=[allocated(8.0, fit="SLIM")],
    )
    assert select_finding_fields(
        collect_findings_by_key(AttributeMixDrift(), audit, "attr_dim"), "lost_qty"
    ) == {"FIT": (8,)}
    assert not collect_findings_by_key(
        AttributeMixDrift(use_fit=True), audit, "attr_dim"
    )
    assert not collect_findings_by_key(BindingCap(), audit, "attr_dim")
    assert select_finding_fields(
        collect_findings_by_key(BindingCap(use_fit=True), audit, "attr_dim"), "lost_qty"
    ) == {"FIT": (40,)}


def test_binding_cap_ranks_by_row_count_then_lost_qty_then_name(spark):
    def make_row(store, article, **caps):
        return make_listing_row(
            werks=store,
            gen_art_number=article,
            mj_mbq=100.0,
            fab_cont=0.25,
            clr_cont=0.5,
            **caps,
        )

    audit = make_audit(
        spark,
        listing_history=[
            make_row("rows", 2, fab="SILK", fab_req=30.0, clr="INK", clr_req=90.0),
            make_row("rows", 1, fab=None, fab_req=30.0),
            make_row("units", None, fab=None, fab_req=45.0, clr="INK", clr_req=60.0),
            make_row("name", 1, fab="SILK", fab_req=35.0, clr="INK", clr_req=60.0),
            make_row("loose", 1, fab="SILK", fab_req=25.0),
        ],
    )
    findings = collect_findings_by_key(BindingCap(), audit, "store")
    assert select_finding_fields(
        findings,
        "attr_dim",
        "attr_val",
        "gen_art_number",
        "lost_qty",
        "binding_art_count",
    ) == {
        "rows": ("FAB", "SILK", 1, 10, 2),
        "units": ("FAB", None, None, 20, 1),
        "name": ("CLR", "INK", 1, 10, 1),
    }


def test_dc_stock_gap_requires_stock_in_another_non_null_rdc(spark):
    stock_by_article = {
        1: {"B": 5},
        2: {"A": 4, "B": 5},
        3: {"A": 4, "B": 0},
        4: {"A": 10, "B": 5},
        5: {None: 5},
    }
    stock_rows = [
        {
            "gen_art_number": article,
            "rdc": rdc,
            "stk_qty": float(qty),
            "stock_date": TODAY,
        }
        for article, qty_by_rdc in stock_by_article.items()
        for rdc, qty in qty_by_rdc.items()
    ]
    older_snapshot = {
        "gen_art_number": 2,
        "rdc": "A",
        "stk_qty": 1.0,
        "stock_date": TODAY - timedelta(7),
    }
    listing_rows = [
        make_listing_row(gen_art_number=article, rdc="A", mj_req_no_exc=10.0, st_rank=4)
        for article in stock_by_article
    ]
    audit = make_audit(
        spark, listing_history=listing_rows, dc_stock=[*stock_rows, older_snapshot]
    )
    assert select_finding_fields(
        collect_findings_by_key(DcStockGap(), audit, "gen_art_number"),
        "lost_qty",
        "inferred_reason",
        "severity",
    ) == {
        1: (10, "RDC_ZERO_STOCK", pytest.approx(10 * 0.25 * 0.5 * 0.8)),
        2: (5, "RDC_PARTIAL_STOCK", pytest.approx(5 * 0.25 * 0.5 * 0.8)),
    }
    assert (
        collect_findings_by_key(DcStockGap(latest_only=True), audit, "gen_art_number")[
            2
        ]["lost_qty"]
        == 6
    )


def test_hold_heavy_tiers_and_score(spark):
    ship_hold_splits = {
        "ok": (70, 30),
        "lift": (60, 40),
        "move": (50, 50),
        "worst": (30, 70),
        "negative": (-10, 5),
    }
    audit = make_audit(
        spark,
        listing_sessions=[session(days_ago=2)],
        alloc_history=[
            allocated(float(ship), hold_qty=float(hold), maj_cat=cat)
            for cat, (ship, hold) in ship_hold_splits.items()
        ],
    )
    findings = collect_findings_by_key(HoldHeavy(), audit, "maj_cat")
    assert select_finding_fields(findings, "fix_action") == {
        "lift": ("lift_cap",),
        "move": ("dc_redistribute",),
        "worst": ("escalate",),
    }
    assert findings["lift"]["severity"] == pytest.approx(
        40 * 0.5 * (60 / 200) * 0.95**2 * 0.5
    )
    assert "lift held back 40%" in findings["lift"]["root_cause"]
    assert set(collect_findings_by_key(HoldHeavy(threshold=0.6), audit, "maj_cat")) == {
        "worst"
    }


def test_stalled_despatch_counts_only_open_lines_in_window(spark):
    def make_line(store, qty, **overrides):
        return {
            "st_cd": store,
            "qty": qty,
            "approved_at": to_epoch_nanos("2024-01-30 08:00"),
        } | overrides

    pending = [
        make_line("small", 1),
        make_line(None, 50_000),
        make_line("large", 50_000, is_closed=0, bdc_qty=0.0),
        make_line("closed", 9, is_closed=1),
        make_line("confirmed", 9, bdc_qty=1.0),
        make_line("at_midnight", 9, approved_at=to_epoch_nanos("2024-01-29") + 999),
        make_line("tomorrow", 9, approved_at=to_epoch_nanos("2024-01-31")),
    ]
    audit = make_audit(
        spark,
        listing_sessions=[session("B"), session("A"), session("0", 1)],
        pending_allocs=pending,
    )
    (finding,) = collect_findings_by_key(
        StalledDespatch(top=2), audit, "session_id"
    ).values()
    assert (finding["session_id"], finding["severity"], finding["store_count"]) == (
        "A",
        150_001.5,
        3,
    )
    assert [store.get("werks") for store in finding["top_stores"]] == ["large", None]

    assert not collect_findings_by_key(
        StalledDespatch(threshold=100_001), audit, "session_id"
    )
    no_session_audit = make_audit(
        spark, listing_sessions=[session(days_ago=2)], pending_allocs=pending
    )
    assert not collect_findings_by_key(
        StalledDespatch(), no_session_audit, "session_id"
    )


def test_category_regression_derives_cause_and_action_from_error(spark):
    jobs_by_category = {
        "twice": [
            {"status": "DONE", "ship_qty": 7.0},
            {"status": "FAILED"},
            {"status": "FAILED"},
        ],
        "paused": [{"status": "DONE"}, {"status": "PENDING"}, {"status": "FAILED"}],
        "slow": [
            {"status": "DONE"},
            {"status": "DONE"},
            {"status": "FAILED", "error_msg": "step Timed Out"},
        ],
        "stuck": [{"status": "DONE"}, {"status": "FAILED", "error_msg": "x\nDEADLOCK"}],
        "gap": [{"status": "DONE"}, {"status": "FAILED", "error_msg": "plan missing"}],
        "retried": [
            {"status": "DONE"},
            {"status": "FAILED", "error_msg": "plan missing", "attempts": 3},
        ],
    }
    runs = [
        session(f"S{days_ago}", days_ago, status="FAILED") for days_ago in (2, 1, 0)
    ]
    audit = make_audit(
        spark,
        listing_sessions=runs,
        majcat_queue=[
            job | {"maj_cat": category, "created_at": run["started_at"]}
            for category, jobs in jobs_by_category.items()
            for run, job in zip(runs, jobs)
        ],
        alloc_history=[allocated(3.0, hold_qty=2.0, session_id="S0", maj_cat="slow")],
    )
    findings = collect_findings_by_key(CategoryRegression(), audit, "maj_cat")
    assert select_finding_fields(
        findings, "session_id", "prev_session_id", "cause", "fix_action", "lost_qty"
    ) == {
        "twice": ("S1", "S2", "trend", "escalate", 7),
        "slow": ("S0", "S1", "timeout", "investigate", 5),
        "stuck": ("S1", "S2", "deadlock", "escalate", 0),
        "gap": ("S1", "S2", "data_gap", "manual_force", 0),
        "retried": ("S1", "S2", "data_gap", "escalate", 0),
    }


def test_starvation_counts_sessions_by_default_and_days_when_per_day_is_set(spark):
    start_times = {
        "1": (4, "06:00"),
        "2": (3, "06:00"),
        "2b": (3, "14:00"),
        "3": (2, "06:00"),
        "4": (1, "06:00"),
    }
    sessions_by_store = {
        "steady": ["1", "2", "3"],
        "gap": ["1", "2", "4"],
        "split": ["1", "2", "2b", "3"],
        "bridged": ["1", "2", "2b", "4"],
        "half": ["1", "2", "3"],
    }
    audit = make_audit(
        spark,
        listing_sessions=[
            session(session_id, *start_time)
            for session_id, start_time in start_times.items()
        ],
        listing_history=[
            make_listing_row(werks=store, session_id=session_id)
            for store, session_ids in sessions_by_store.items()
            for session_id in session_ids * 2
        ],
        alloc_history=[allocated(100.0, werks="half", session_id="2")],
    )
    per_session_findings = collect_findings_by_key(StoreStarvation(), audit, "store")
    assert select_finding_fields(per_session_findings, "session_id", "lost_qty") == {
        "steady": ("3", 600),
        "bridged": ("4", 600),
    }
    assert (
        "from 2024-01-26 to 2024-01-28" in per_session_findings["steady"]["root_cause"]
    )

    per_day_findings = collect_findings_by_key(
        StoreStarvation(per_day=True, dedupe_requirement=True), audit, "store"
    )
    assert select_finding_fields(per_day_findings, "days_below", "lost_qty") == {
        "steady": (3, 300),
        "split": (3, 400),
    }


def test_severity_is_reproducible_from_payload_score_factors(spark, dirty_folder):
    findings = explain_all_alerts(spark, dirty_folder).collect()
    assert {row.rule_id for row in findings} == set(RULE_IDS)
    for row in findings:
        payload = json.loads(row.detail_json)
        store_priority, category_priority, recency, weight = (
            payload[factor] for factor in SCORE_FACTORS
        )
        partial_score = row.lost_qty * store_priority * recency * weight
        # R3 reports its category priority rounded to four decimal places.
        tolerance = abs(partial_score) * 0.5e-4 if row.rule_id == "R3" else None
        assert row.severity == pytest.approx(
            partial_score * category_priority, abs=tolerance
        )
        assert (
            set(SCORE_FACTORS)
            < set(payload)
            <= {*DETECTORS[row.rule_id].evidence, *SCORE_FACTORS}
        )
        assert row.root_cause


def test_unallocated_demand_payload_matches_evidence_columns(spark, sample_folder):
    for row in explain_unallocated_demand(spark, sample_folder).collect():
        non_null_evidence = {
            name: row[name]
            for name in UnallocatedDemand.evidence
            if row[name] is not None
        }
        assert json.loads(row.detail_json) == non_null_evidence
        assert (
            f"store {row.store or '?'} needed {row.mj_req:.0f} units of {row.maj_cat or '?'}"
            in row.root_cause
        )


def test_registry_applies_settings_and_rejects_unknown_rules_and_settings():
    assert build_detectors(["R7", "R7"], {"R7": {"threshold": 0.4}}) == [
        HoldHeavy(threshold=0.4)
    ]
    assert tuple(DETECTORS) == RULE_IDS
    with pytest.raises(ValueError, match="R6"):
        build_detectors(["R6"])
    with pytest.raises(ValueError, match="R7 has no settings .'limit'."):
        build_detectors(settings={"R7": {"limit": 0.4}})
