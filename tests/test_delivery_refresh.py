"""Tests that a refresh after new files land detects changed sessions without hashing the history tables."""

from shelfgap.plans.warehouse import Warehouse
from shelfgap.sources import digests
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from shelfgap.streaming.ingest import AlertRefresh
from tests.builders import (
    TODAY,
    allocated,
    corrupt_partition,
    make_dataframe,
    make_listing_row,
    session,
    values,
    write_data_folder,
)


def test_new_batch_retracts_alert_without_reading_other_sessions(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_path = str(tmp_path / "landing")
    session_ids = ("quiet", "busy")
    static_tables = {
        "listing_sessions": [*map(session, session_ids)],
        "listing_history": [
            make_listing_row(session_id=session_id) for session_id in session_ids
        ],
    }
    source = FolderSource(
        spark, write_data_folder(tmp_path / "source", **static_tables)
    )
    replicate(
        source,
        warehouse.raw,
        Mode.FULL,
        warehouse.raw.specs.keys() - {AlertRefresh.feed},
    )
    monkeypatch.delattr(digests, "digests_of")

    def ingest_and_get_hold_alerts(*rows: dict) -> list[tuple]:
        make_dataframe(spark, AlertRefresh.feed, rows).write.mode("append").parquet(
            landing_path
        )
        AlertRefresh(warehouse, landing_path, as_of=TODAY).catch_up()
        return values(
            warehouse.alerts.read().where("rule_id = 'R7'"), "session_id", "lost_qty"
        )

    hold_heavy_rows = [
        allocated(10.0, hold_qty=40.0, session_id=session_id)
        for session_id in session_ids
    ]
    assert ingest_and_get_hold_alerts(*hold_heavy_rows) == [("busy", 40), ("quiet", 40)]
    corrupt_partition(warehouse.raw.copies[AlertRefresh.feed].path, "SESSION_ID=quiet")
    assert ingest_and_get_hold_alerts(allocated(500.0, session_id="busy")) == [
        ("quiet", 40)
    ]
