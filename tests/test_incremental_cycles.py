"""Tests that an incremental cycle avoids unnecessary scans and shuffles of the wide history tables."""

import re
from uuid import uuid4

from shelfgap.detectors.hold_heavy import HoldHeavy
from shelfgap.marts.drill import drill_rows
from shelfgap.plans import jobs
from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import changed_settings
from shelfgap.sources import digests, stored_table
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode
from shelfgap.sources.schemas import ALERT_HISTORY, ALLOC_HISTORY, LISTING_HISTORY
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
from tests.plans import get_physical_plan


def test_cycles_process_only_changed_sessions_without_hashing_listing_history(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    hashed_tables = set()
    original_digests_of = digests.digests_of

    def spy_digests_of(df, spec, table):
        hashed_tables.add(spec.name)
        return original_digests_of(df, spec, table)

    def run_cycle(hold_qty_by_session: dict[str, float]) -> list[tuple]:
        folder = write_data_folder(
            tmp_path / uuid4().hex,
            listing_sessions=[session("quiet"), session("odd/id")],
            listing_history=[
                make_listing_row(session_id=session_id, parked_at=1)
                for session_id in hold_qty_by_session
            ],
            alloc_history=[
                allocated(10.0, hold_qty=qty, session_id=session_id)
                for session_id, qty in hold_qty_by_session.items()
            ],
        )
        jobs.run_cycle(
            warehouse,
            FolderSource(spark, folder),
            TODAY,
            [HoldHeavy()],
            Mode.INCREMENTAL,
        )
        return values(warehouse.alerts.read(), "session_id", "lost_qty")

    monkeypatch.setattr(digests, "digests_of", spy_digests_of)
    assert (
        run_cycle({"quiet": 40.0, "odd/id": 50.0}) == [("odd/id", 50), ("quiet", 40)]
        and not hashed_tables
    )
    assert run_cycle({"quiet": 40.0, "odd/id": 60.0}) == [("odd/id", 60), ("quiet", 40)]
    corrupt_partition(warehouse.raw.copies["alloc_history"].path, "SESSION_ID=quiet")
    assert (
        run_cycle({"quiet": 40.0, "odd/id": 0.0}) == [("quiet", 40)]
        and "listing_history" not in hashed_tables
    )


def test_partition_folders_and_digests_yield_same_session_ids(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    session_ids = {"S", "", None, "~53", "odd/id", "é", "__HIVE_DEFAULT_PARTITION__"}
    listing_df = make_dataframe(
        spark,
        "listing_history",
        [make_listing_row(session_id=session_id) for session_id in session_ids],
    )
    warehouse.raw.copies["listing_history"].append(
        warehouse.raw.prepare("listing_history", listing_df)
    )
    for by_content in (True, False):
        assert (
            warehouse.audit(TODAY, by_content)._kept.sessions_in("listing_history")
            == session_ids
        )


def test_initial_load_of_large_history_tables_is_not_shuffled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "BULK_ROWS", 2)
    monkeypatch.setattr(stored_table, "BULK_FILE_ROWS", 2)
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), (LISTING_HISTORY, ALLOC_HISTORY)
    )
    tables = {
        "listing_history": [
            make_listing_row(parked_at=1),
            make_listing_row(parked_at=2),
        ],
        "alloc_history": [allocated()] * 2,
    }
    source = FolderSource(spark, write_data_folder(tmp_path / "source", **tables))
    for expected_count in (2, 0):
        jobs._load_raw_layer(source, warehouse.raw, TODAY, Mode.INCREMENTAL, None)
        assert [
            progress.rows_loaded for progress in warehouse.raw.progress().values()
        ] == [expected_count, expected_count]
    for table in warehouse.raw.copies.values():
        assert [folder[:13] for folder in table.partitions()["S"]] == ["write_id=bulk"]


def test_drill_mart_shuffles_listing_context_once(spark):
    key_exprs = [
        f"string(id % 3) AS {name}"
        for name in ("session_id", "store", "werks", "maj_cat")
    ]
    lines_df = spark.range(100_000).selectExpr(
        *key_exprs,
        "id AS gen_art_number",
        "string(id) AS clr",
        f"DATE '{TODAY}' AS run_date",
    )
    alerts_df = lines_df.where("gen_art_number % 2 = 0").to(ALERT_HISTORY.schema)
    listing_df = lines_df.to(LISTING_HISTORY.schema)
    # At this threshold, sessions and stores are small enough to broadcast but the alerted groups are not.
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        mart_df = drill_rows(
            alerts_df,
            listing_df,
            make_dataframe(spark, "store_master", [{"st_cd": "W"}]),
            TODAY,
        )
        assert (
            len(re.findall(r"\) Exchange\nInput.*\bclr#", get_physical_plan(mart_df)))
            == 1
        )
        assert (
            values(mart_df, "gen_art_number", "clr")
            == values(lines_df, "gen_art_number", "clr")[::2]
        )
