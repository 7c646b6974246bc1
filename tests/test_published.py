"""Test that warehouse readers see up-to-date marts and the current view definitions."""

from datetime import timedelta
from pathlib import Path

import pytest

from shelfgap.cli import main
from shelfgap.detectors.registry import build_detectors
from shelfgap.detectors.unallocated_demand import UnallocatedDemand
from shelfgap.marts.published import refresh_daily_kpis
from shelfgap.marts.reach import refresh_daily_bitmaps, compute_reach_by_span
from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import run_concurrently
from shelfgap.silver.definitions import InvalidDefinitionError
from tests.builders import (
    TODAY,
    make_alert_rows,
    allocated,
    corrupt_partition,
    make_dataframe,
    make_listing_row,
    to_epoch_nanos,
    session,
    values,
)


@pytest.fixture
def writer(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def reader(spark, writer):
    return Warehouse(spark.newSession(), writer.root)


@pytest.fixture
def load(spark, writer):
    def overwrite_tables(**rows_by_table: list[dict]) -> None:
        def overwrite_table(name: str) -> None:
            writer.raw.copies[name].overwrite(
                writer.raw.prepare(
                    name, make_dataframe(spark, name, rows_by_table[name])
                )
            )

        run_concurrently(spark, overwrite_table, rows_by_table)
        writer.views.publish()

    return overwrite_tables


def test_open_reader_sees_alert_master_and_audit_day_updates_but_no_partial_writes(
    spark, writer, reader, load
):
    def read_top_alerts() -> list[tuple]:
        return values(
            reader.sql(
                "SELECT severity_rank, store_name, days_since FROM mart_alerts_top"
            )
        )

    load(store_master=[{"st_cd": "W", "st_nm": "Westside"}])
    writer.publish_marts(TODAY)
    schemas = {name: reader.table(name).dtypes for name in writer.marts}
    original_publish = writer.alerts._publish
    reads_during_write = []

    def read_then_publish(*args, **kwargs):
        reads_during_write.append(read_top_alerts())
        original_publish(*args, **kwargs)

    writer.alerts._publish = read_then_publish
    writer.alerts.append(
        make_dataframe(
            spark, "alert_history", make_alert_rows({"session_id": "S", "store": "W"})
        )
    )
    assert (reads_during_write, read_top_alerts()) == ([[]], [(1, "Westside", 0)])
    load(store_master=[{"st_cd": "W", "st_nm": "Westend"}])
    writer.audit_day.set(TODAY + timedelta(1))
    files_before = set(Path(writer.root).rglob("*"))
    assert (
        read_top_alerts() == [(1, "Westend", 1)]
        and set(Path(writer.root).rglob("*")) == files_before
    )
    assert {name: reader.table(name).dtypes for name in writer.marts} == schemas

    # Once rematerialized, the mart is served without reading the alerts, and another store() does not rewrite it.
    for _ in range(2):
        writer.marts["mart_alerts_top"].store()
        corrupt_partition(writer.alerts.path)
    assert read_top_alerts() == [(1, "Westend", 1)]


def test_daily_kpis_and_bitmaps_are_recomputed_only_for_changed_days(spark, writer):
    def append_and_refresh(*rows: dict) -> tuple[list, list]:
        writer.alerts.append(
            make_dataframe(spark, "alert_history", make_alert_rows(*rows))
        )
        kpis_df = refresh_daily_kpis(writer.alerts, f"{writer.root}/kpis", TODAY)
        reach_df = compute_reach_by_span(
            refresh_daily_bitmaps(writer.alerts, writer.root, TODAY),
            TODAY,
            spans=[0, 7],
        )
        return values(kpis_df, "rule_id", "distinct_stores"), values(
            reach_df, "span_days", "rule_id", "stores", "articles"
        )

    last_week = TODAY - timedelta(7)
    append_and_refresh(
        *({"run_date": last_week, "store": store} for store in ("B", "C", "C", None))
    )
    corrupt_partition(writer.alerts.path, f"run_date={last_week}")
    kpis, reach = append_and_refresh(
        {"store": "A", "gen_art_number": -1}, {"store": "B", "rule_id": "R2"}
    )
    assert kpis == [("R1", 1), ("R1", 2), ("R2", 1)]
    assert reach[:3] == [(0, "ALL", 2, 1), (0, "R1", 1, 1), (0, "R2", 1, 0)]
    assert reach[3:] == [(7, "ALL", 3, 1), (7, "R1", 3, 1), (7, "R2", 1, 0)]


CENTRE_STOCK_SQL = """SELECT * EXCEPT (elig_flag, approved_by), int(msa_fnl_q > 0) AS Elig_Flag, '{}' AS added
                     FROM silver_listing;"""


def test_view_definition_change_propagates_to_readers_detector_and_drill_mart(
    spark, tmp_path, writer, reader, load
):
    def get_unallocated_stores() -> list[tuple]:
        return values(UnallocatedDemand().findings(writer.audit(TODAY)), "store")

    listing_rows = [
        make_listing_row(msa_fnl_q=0.0, parked_at=1_000),
        make_listing_row(werks="V", msa_fnl_q=5.0),
    ]
    load(listing_sessions=[session()], listing_history=listing_rows)
    alert_key = {"session_id": "S", "store": "W", "maj_cat": "TEE", "gen_art_number": 1}
    writer.alerts.append(
        make_dataframe(spark, "alert_history", make_alert_rows(alert_key))
    )
    writer.audit_day.set(TODAY)
    writer.marts["mart_drill_session"].store()
    assert get_unallocated_stores() == [("V",), ("W",)]

    (tmp_path / "listing.sql").write_text(CENTRE_STOCK_SQL)
    command = ["define-view", "--warehouse", writer.root, "silver_listing"]
    assert main([*command, str(tmp_path / "listing.sql")], spark) == 0
    load(store_master=[{"st_cd": "W", "st_nm": "Westside"}])
    view_df = reader.table("silver_listing")
    assert values(view_df, "store_name", "elig_flag", "added") == [
        ("V", 1, "{}"),
        ("Westside", 0, "{}"),
    ]
    assert (
        "approved_by" not in view_df.columns
        and writer.raw.copies["listing_history"].version() == 1
    )
    assert get_unallocated_stores() == [("V",)]
    assert values(reader.table("mart_drill_session"), "elig_flag") == [(0,)]

    assert main(command, spark) == 0
    assert (
        values(reader.table("silver_listing"), "elig_flag", "approved_by")
        == [(1, None)] * 2
    )


def test_other_detectors_use_replaced_view_definitions(spark, writer, load):
    def make_job_row(days_ago: int, status: str) -> dict:
        return {
            "maj_cat": "TEE",
            "status": status,
            "created_at": session(days_ago=days_ago)["started_at"],
        }

    load(
        listing_sessions=[session(status="Success"), session("before", 1)],
        listing_history=[make_listing_row(rdc="near")],
        alloc_history=[allocated(10.0, hold_qty=40.0)],
        majcat_queue=[make_job_row(1, "DONE"), make_job_row(0, "failed")],
        pending_allocs=[
            {"qty": 60_000, "approved_at": to_epoch_nanos(f"{TODAY} 01:00")}
        ],
        dc_stock=[{"rdc": "far", "gen_art_number": 1, "stk_qty": 0.0, "fnl_q": 9.0}],
    )
    column_overrides = {
        "silver_sessions": ("status", "upper(status)"),
        "silver_alloc": ("hold_qty", "hold_qty + 1"),
        "silver_pending": ("qty", "2 * qty"),
        "silver_dc_stock": ("stk_qty_total", "fnl_q_total"),
        "silver_session_majcat": ("majcat_status", "upper(majcat_status)"),
    }
    for view, (column, expression) in column_overrides.items():
        writer.views.replace(
            view, f"SELECT * EXCEPT ({column}), {expression} AS {column} FROM {view}"
        )
    audit = writer.audit(TODAY)
    detectors = build_detectors(["R5", "R7", "R8", "R9"])
    lost_quantities = run_concurrently(
        spark,
        lambda detector: values(detector.findings(audit), "session_id", "lost_qty"),
        detectors,
    )
    assert lost_quantities == [[("S", 100)], [("S", 41)], [("S", 120_000)], [("S", 51)]]


@pytest.mark.parametrize(
    "text, fault",
    [
        ("SELECT *, nothing FROM silver_alloc", "nothing"),
        ("SELECT * EXCEPT (ship_qty) FROM silver_alloc", "ship_qty is missing"),
        ("SELECT *, 1 AS MRP FROM silver_alloc", "mrp is there twice"),
        (
            "SELECT * EXCEPT (ship_qty), 'many' AS ship_qty FROM alloc_history",
            "ship_qty",
        ),
        ("SELECT * FROM only_in_this_session", "only_in_this_session"),
        ("DROP VIEW only_in_this_session", "keeps its definition"),
    ],
)
def test_invalid_view_definition_is_rejected_with_descriptive_error(
    spark, writer, text, fault
):
    make_dataframe(spark, "alloc_history", []).createOrReplaceTempView(
        "only_in_this_session"
    )
    writer.views.publish()
    views_before = writer.views.current()
    with pytest.raises(InvalidDefinitionError, match=fault):
        writer.views.replace("silver_alloc", text)
    assert writer.views.current() == views_before
