"""Tests that a cycle processes only changed data yet yields the same tables and alerts as a full load and refresh."""

from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest

from shelfgap.audit import Audit
from shelfgap.detectors.hold_heavy import HoldHeavy
from shelfgap.detectors.registry import build_detectors
from shelfgap.detectors.runner import run_detectors
from shelfgap.files import VersionedTextFile
from shelfgap.operators.reshape import create_small_dataframe, union_all
from shelfgap.plans import jobs
from shelfgap.plans.reports import build_cycle_report
from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import run_concurrently, utc_now
from shelfgap.silver.kept import MaterializedTable, materialize_incrementally
from shelfgap.sources.digests import DigestCache
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from shelfgap.sources.schemas import (
    ALLOC_HISTORY,
    DAILY_SALES,
    FINDING_SCHEMA,
    STORE_MASTER,
)
from tests.builders import (
    TODAY,
    allocated,
    corrupt_partition,
    make_dataframe,
    make_listing_row,
    to_epoch_nanos,
    session,
    make_tables,
    values,
    write_data_folder,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def source(spark, tmp_path):
    return lambda **tables: FolderSource(
        spark, write_data_folder(tmp_path / uuid4().hex, **tables)
    )


@pytest.fixture
def raw(spark, tmp_path):
    return RawLayer(
        spark, str(tmp_path / "raw"), [ALLOC_HISTORY, DAILY_SALES, STORE_MASTER]
    )


@pytest.fixture
def load(spark, source, raw):
    """Load changed data, assert that the raw tables match the given rows, and return the rows written per table."""

    def load_and_verify(**tables) -> list[int]:
        results = {
            result.table_name: result
            for result in replicate(source(**tables), raw, Mode.CHANGED, tables)
        }
        for name in tables:
            assert values(raw.read(name)) == values(
                make_dataframe(spark, name, tables[name])
            )
        return [results[name].progress.rows_loaded for name in tables]

    return load_and_verify


def stop(*args, **kwargs):
    raise RuntimeError("stopped on purpose")


def test_only_changed_sessions_are_written(raw, load):
    unchanged = [
        allocated(1.0, session_id=session_id)
        for session_id in ("same", "same", "", "odd/id")
    ]
    before = [
        allocated(1.0, hold_qty=None, session_id="swapped"),
        *[allocated(session_id="gone"), allocated(session_id=None)],
        *(allocated(qty, session_id="repeats") for qty in (1.0, 1.0, 2.0)),
    ]
    after = [
        allocated(None, hold_qty=1.0, session_id="swapped"),
        *[allocated(session_id="new"), allocated(5.0, session_id=None)],
        *(allocated(qty, session_id="repeats") for qty in (1.0, 2.0, 2.0)),
    ]
    table = raw.copies["alloc_history"]
    assert load(alloc_history=unchanged + before) == [10]
    original_partitions = table.partitions()
    assert (
        load(alloc_history=(unchanged + before)[::-1]) == [0] and table.version() == 1
    )
    assert load(alloc_history=unchanged + after) == [6]
    assert (
        sum(
            original_partitions.get(name) == folders
            for name, folders in table.partitions().items()
        )
        == 3
    )


def test_syncs_late_undated_and_deleted_rows_and_updates_watermark(raw, load):
    def make_sales(*days) -> list[dict]:
        return [
            {"store_code": "W", "sales_date": day and to_epoch_nanos(f"2024-01-{day}")}
            for day in days
        ]

    assert load(daily_sales=make_sales(10, 20, 30), store_master=[{"st_cd": "W"}]) == [
        3,
        1,
    ]
    assert load(
        daily_sales=make_sales(10, 11, 20, None), store_master=[{"st_cd": "W"}]
    ) == [2, 0]
    progress = raw.progress()["daily_sales"]
    assert progress.watermark_nanos == to_epoch_nanos(
        "2024-01-20"
    ) and progress.describes(raw.copies["daily_sales"])
    assert load(daily_sales=[], store_master=[]) == [0, 0]


def test_digests_handle_failures_and_external_writes_without_rereading_sessions(
    spark, source, raw, load, monkeypatch
):
    rows = [allocated(session_id="quiet"), allocated(1.0)]
    load(alloc_history=rows[:1])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(DigestCache, "save", stop)
        load(alloc_history=rows)
    assert load(alloc_history=rows) == [0]

    table = raw.copies["alloc_history"]
    table.append(
        raw.prepare("alloc_history", make_dataframe(spark, "alloc_history", rows[1:]))
    )
    corrupt_partition(table.path, "SESSION_ID=quiet")
    replicate(source(alloc_history=rows), raw, Mode.CHANGED, ["alloc_history"])
    assert values(table.read().where("session_id = 'S'"), "ship_qty") == [(1,)]


def test_materialization_builds_keys_once_even_if_empty_and_drops_removed_keys(
    spark, tmp_path
):
    build_calls = []

    def build(keys):
        build_calls.append(keys)
        return create_small_dataframe(
            spark,
            [(key, len(build_calls)) for key in keys - {"empty"}],
            "key string, build int",
        )

    def materialize(inputs: dict) -> list[tuple]:
        return values(
            materialize_incrementally(spark, str(tmp_path), "key", inputs, build)
        )

    inputs = {"a": 1, "b": 1, "empty": 1, None: 1}
    assert materialize(inputs) == materialize(inputs) == [(None, 1), ("a", 1), ("b", 1)]
    assert materialize({"a": 2, "empty": 1, None: 1}) == [(None, 1), ("a", 2)]
    assert build_calls == [set(inputs), {"a"}]


def test_materialized_table_is_built_once_per_state_and_invalidated_by_failed_update(
    spark, tmp_path, monkeypatch
):
    table = MaterializedTable(spark, str(tmp_path))
    table.update("first", lambda: spark.range(1))
    table.update("first", stop)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(VersionedTextFile, "update", stop)
        table.update("second", lambda: spark.range(2))
    assert not table.is_current("first") and not table.is_current("second")


def make_session_rows(*sessions: tuple[str, str]) -> dict[str, list[dict]]:
    """Build rows that trigger all four per-session rules for each (session ID, category) pair."""
    cap_fields = {
        "clr": "INK",
        "clr_cont": 0.1,
        "clr_req": 50.0,
        "mj_mbq": 100.0,
        "st_rank": 1,
    }
    return {
        "listing_sessions": [session("old", 2), session("new")],
        "listing_history": [
            make_listing_row(session_id=session_id, maj_cat=category, **cap_fields)
            for session_id, category in sessions
        ],
        "alloc_history": [
            allocated(
                10.0, hold_qty=40.0, clr="INK", session_id=session_id, maj_cat=category
            )
            for session_id, category in sessions
        ],
    }


def test_per_session_rules_read_only_new_session_and_rescore_old_session(
    spark, tmp_path, source
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rules = build_detectors(["R1", "R3", "R4", "R7"])

    def refresh_and_get_old_severities(tables: dict) -> list[float]:
        replicate(source(**tables), warehouse.raw, Mode.CHANGED, tables)
        run_detectors(warehouse.alerts, warehouse.audit(TODAY), rules)
        return [
            row[1]
            for row in values(
                warehouse.alerts.read().where("session_id = 'old'"),
                "rule_id",
                "severity",
            )
        ]

    initial_severities = refresh_and_get_old_severities(
        make_session_rows(("old", "TEE"))
    )
    corrupt_partition(f"{warehouse.root}/raw", "SESSION_ID=old")
    both_sessions = make_session_rows(("old", "TEE"), ("new", "CAP"))
    assert len(initial_severities) == 4 and refresh_and_get_old_severities(
        both_sessions
    ) == pytest.approx([severity / 2 for severity in initial_severities])

    full_audit = Audit(make_tables(spark, **both_sessions), TODAY).for_many_rules()
    expected = union_all(
        run_concurrently(spark, lambda rule: rule.findings(full_audit), rules)
    )
    assert_same_rows(
        warehouse.alerts.read().select(FINDING_SCHEMA.names),
        expected.toArrow().to_pylist(),
    )


def test_size_and_stock_rules_read_only_changed_sessions_and_tables(
    spark, tmp_path, source
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rules = build_detectors(["R2", "R5"])

    def make_sessions(*session_ids: str) -> dict[str, list[dict]]:
        return {
            "listing_sessions": [session(session_id) for session_id in session_ids],
            "listing_history": [
                make_listing_row(session_id=session_id, rdc="NEAR")
                for session_id in session_ids
            ],
            "alloc_history": [
                allocated(10.0, session_id=session_id, sz="S")
                for session_id in session_ids
            ],
        }

    def make_stock_and_sales(
        near_stock: float, small_sold: float
    ) -> dict[str, list[dict]]:
        stock_by_rdc = {"NEAR": near_stock, "FAR": 500.0}
        sales_by_size = {"S": small_sold, "M": 10 - small_sold}
        base_sale = {
            "store_code": "W",
            "sales_date": to_epoch_nanos(str(TODAY - timedelta(7))),
        }
        return {
            "dc_stock": [
                {"rdc": rdc, "gen_art_number": 1, "stk_qty": qty}
                for rdc, qty in stock_by_rdc.items()
            ],
            "daily_sales": [
                base_sale | {"article_number": size, "sale_qty": qty}
                for size, qty in sales_by_size.items()
            ],
            "product_master": [
                {"article_number": size, "maj_cat": "TEE", "sz": size}
                for size in sales_by_size
            ],
        }

    def compute_findings(audit: Audit):
        return union_all(
            run_concurrently(spark, lambda rule: rule.findings(audit), rules)
        )

    def collect_lost_qty(as_of=TODAY) -> list[tuple]:
        return values(compute_findings(warehouse.audit(as_of)), "rule_id", "lost_qty")

    def load_tables(tables: dict, mode: Mode) -> None:
        jobs.raise_on_load_failure(
            replicate(source(**tables), warehouse.raw, mode, tables)
        )

    load_tables(make_sessions("old") | make_stock_and_sales(30.0, 1.0), Mode.FULL)
    assert collect_lost_qty() == [("R2", 9), ("R5", 70)]

    corrupt_partition(f"{warehouse.root}/raw", "SESSION_ID=old")
    for name in make_stock_and_sales(30.0, 1.0):
        corrupt_partition(warehouse.raw.copies[name].path)
    load_tables(make_sessions("old", "new"), Mode.CHANGED)
    expected = compute_findings(
        Audit(
            make_tables(
                spark, **make_sessions("old", "new"), **make_stock_and_sales(30.0, 1.0)
            ),
            TODAY,
        )
    ).toArrow()
    assert len(expected) == 4
    assert_same_rows(compute_findings(warehouse.audit(TODAY)), expected.to_pylist())

    load_tables(make_stock_and_sales(45.0, 4.0), Mode.FULL)
    assert collect_lost_qty() == [("R2", 6), ("R2", 6), ("R5", 55), ("R5", 55)]
    # One day later the sales fall outside the lookback window, even though no table has changed.
    assert collect_lost_qty(TODAY + timedelta(1)) == [("R5", 55), ("R5", 55)]


def test_cycle_resumes_after_failure_is_idempotent_and_applies_new_settings(
    spark, tmp_path, source, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    folder_source = source(**make_session_rows(("old", "TEE")))

    def run_cycle(rule: HoldHeavy = HoldHeavy()) -> list[tuple]:
        started_at = utc_now()
        jobs.run_cycle(warehouse, folder_source, TODAY, [rule])
        return values(
            build_cycle_report(warehouse, started_at),
            "session_id",
            "reloaded",
            "alert_count",
        )

    def list_data_files() -> set[Path]:
        files = Path(warehouse.root).rglob("*.parquet")
        return {
            file for file in files if not {"watermarks", "digests"} & set(file.parts)
        }

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Warehouse, "publish_marts", stop)
        run_cycle()
    assert (
        run_cycle() == [("old", False, 1)]
        and warehouse.table("mart_alerts_top").count() == 1
    )
    files_before = list_data_files()
    assert run_cycle() == [("old", False, 1)] and list_data_files() == files_before
    assert run_cycle(HoldHeavy(threshold=0.9)) == []
