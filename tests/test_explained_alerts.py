"""Tests that explaining all alerts reuses one session summary and that single-rule shipment tasks are bounded in size."""

import re

from shelfgap.detectors.queries import explain_all_alerts
from shelfgap.silver import summary
from shelfgap.sources.schemas import ALLOC_HISTORY, LISTING_HISTORY
from tests.builders import (
    allocated,
    make_listing_row,
    session,
    values,
    write_data_folder,
)
from tests.plans import get_physical_plan


def test_all_rules_read_aggregates_from_shared_summary(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(summary, "article_shipments")
    monkeypatch.delattr(summary, "store_figures")
    tables = {
        "listing_sessions": [session()],
        "listing_history": [make_listing_row()],
        "alloc_history": [allocated(40.0)],
    }
    alerts = explain_all_alerts(spark, write_data_folder(tmp_path, **tables))
    assert values(alerts.where("rule_id = 'R1'"), "lost_qty") == [(60,)]


def test_article_shipments_shuffle_partitions_scale_with_row_count(spark):
    lines_df = spark.range(40_000_000).selectExpr(
        "string(id % 3) AS session_id", "id AS gen_art_number"
    )
    plan = get_physical_plan(
        summary.article_shipments(
            lines_df.to(LISTING_HISTORY.schema), lines_df.to(ALLOC_HISTORY.schema)
        )
    )
    assert re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan) == ["200", "200"]
