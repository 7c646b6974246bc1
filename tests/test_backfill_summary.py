"""Tests that a backfill summarizes each session only once."""

from datetime import timedelta

import pytest

from shelfgap.detectors.unallocated_demand import UnallocatedDemand
from shelfgap.plans import jobs
from shelfgap.plans.warehouse import Warehouse
from shelfgap.silver import summary
from tests.builders import (
    TODAY,
    allocated,
    make_audit,
    make_listing_row,
    session,
    values,
)


def test_backfill_builds_summary_once_and_filters_sessions_per_day(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_summary = summary.session_summary
    monkeypatch.setattr(
        summary,
        "session_summary",
        lambda *args: calls.append(args) or original_summary(*args),
    )
    monkeypatch.setattr(Warehouse, "publish_marts", lambda *args: None)
    audit = make_audit(
        spark,
        listing_sessions=[session("early", 10), session()],
        listing_history=[
            make_listing_row(session_id="early", maj_cat="CAP"),
            make_listing_row(),
        ],
        alloc_history=[allocated(20.0, session_id="early"), allocated(60.0)],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    jobs.backfill(
        warehouse, audit, [TODAY, TODAY - timedelta(10)], [UnallocatedDemand()]
    )
    severities = dict(values(warehouse.alerts.read(), "session_id", "severity"))
    assert (
        severities == pytest.approx({"early": 80 * 0.5, "S": 40 * 0.5 * 0.75})
        and len(calls) == 1
    )
