"""Tests for the scheduled jobs and the CLI, run against a small warehouse."""

from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext

from shelfgap.alerts.table import RuleRun
from shelfgap.audit import Audit
from shelfgap.cli import main
from shelfgap.detectors.hold_heavy import HoldHeavy
from shelfgap.detectors.unallocated_demand import UnallocatedDemand
from shelfgap.plans import jobs
from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import utc_now
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from shelfgap.sources.schemas import ALERT_HISTORY, FINDING_SCHEMA
from shelfgap.sources.tables import read_table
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

ROWS = {
    "listing_sessions": [session("early", 8), session("both", 3), session("S")],
    "listing_history": [make_listing_row(parked_at=1)],
    "alloc_history": [
        allocated(10.0, hold_qty=40.0, session_id=session_id)
        for session_id in ("early", "both", "S")
    ],
    "store_master": [{"st_cd": "W", "st_nm": "Westside"}],
    "pending_allocs": [
        {"id": 1, "approved_at": 1, "remarks": "open"},
        {"id": 1, "last_bdc_at": 2, "remarks": "sent"},
    ],
}


@dataclass(frozen=True, kw_only=True)
class BrokenRule(UnallocatedDemand):
    def gaps(self, audit):
        raise RuntimeError("broken on purpose")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_failed_rule_keeps_its_alerts_and_does_not_block_other_rules_or_marts(
    spark, warehouse
):
    warehouse.alerts.overwrite(
        make_dataframe(spark, "alert_history", make_alert_rows({"session_id": "S"}))
    )
    with pytest.raises(RuntimeError, match="on purpose"):
        jobs.refresh(
            warehouse,
            Audit(make_tables(spark, **ROWS), TODAY),
            [BrokenRule(), HoldHeavy()],
        )
    assert values(warehouse.alerts.read(), "rule_id", "session_id") == [
        ("R1", "S"),
        ("R7", "S"),
        ("R7", "both"),
    ]
    assert values(
        warehouse.marts["mart_alerts_top"].read(), "severity_rank", "rule_id"
    ) == [(1, "R7"), (2, "R1")]


def test_backfill_rescores_only_in_scope_sessions_and_is_idempotent(spark, warehouse):
    audit = Audit(make_tables(spark, **ROWS), TODAY)
    earlier_date = TODAY - timedelta(2)
    jobs.backfill(warehouse, audit, [earlier_date], [HoldHeavy()])
    jobs.backfill(warehouse, audit, [TODAY, earlier_date], [HoldHeavy()])
    alerts_df = warehouse.alerts.read()
    expected = {"early": 10 * 0.95**6, "both": 10 * 0.95**3, "S": 10}
    assert dict(values(alerts_df, "session_id", "severity")) == pytest.approx(expected)
    assert alerts_df.count() == alerts_df.select("alert_id").distinct().count() == 3
    assert values(warehouse.marts["mart_alerts_top"].read(), "session_id") == [("S",)]


def test_cycle_does_not_write_alerts_when_load_fails(spark, tmp_path, warehouse):
    source = FolderSource(
        spark,
        write_data_folder(tmp_path / "source", **ROWS),
        {"alloc_history": str(tmp_path / "gone")},
    )
    with pytest.raises(jobs.LoadFailed, match="alloc_history"):
        jobs.run_cycle(warehouse, source, TODAY)
    assert warehouse.alerts.version() == 0


def test_cycle_reloads_only_recent_allocations_after_initial_load(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(jobs, "refresh", lambda *args: None)
    for ship_qty in (1.0, 2.0):
        rows = ROWS | {
            "alloc_history": [
                allocated(ship_qty, session_id=session_id)
                for session_id in ("early", "S")
            ]
        }
        source = FolderSource(
            spark, write_data_folder(tmp_path / str(ship_qty), **rows)
        )
        jobs.run_cycle(warehouse, source, TODAY, reload_days=7)
    assert values(warehouse.raw.read("alloc_history"), "session_id", "ship_qty") == [
        ("S", 2.0),
        ("early", 1.0),
    ]


def test_cycle_loads_missing_sessions_outside_reload_window(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(jobs, "refresh", lambda *args: None)
    for i, session_ids in enumerate(
        [["withdrawn", "early"], ["early", "early", "both", "S", "unknown", None]]
    ):
        alloc_rows = [
            allocated(1.0, session_id=session_id) for session_id in session_ids
        ]
        source = FolderSource(
            spark,
            write_data_folder(
                tmp_path / str(i), **ROWS | {"alloc_history": alloc_rows}
            ),
        )
        jobs.run_cycle(warehouse, source, TODAY, reload_days=1)
    assert values(warehouse.raw.read("alloc_history")) == values(
        make_dataframe(spark, "alloc_history", alloc_rows)
    )
    assert warehouse.raw.progress()["alloc_history"].describes(
        warehouse.raw.copies["alloc_history"]
    )

    reader_session = spark.newSession()
    Warehouse(reader_session, warehouse.root).open_views()
    assert (
        warehouse.table("silver_alloc").count()
        == reader_session.table("silver_alloc").count()
        == 6
    )


def test_session_summaries_are_rebuilt_only_for_changed_sessions(spark, warehouse):
    def append_rows(table_name: str, *rows: dict) -> None:
        warehouse.raw.copies[table_name].append(
            warehouse.raw.prepare(table_name, make_dataframe(spark, table_name, rows))
        )

    def get_shipped_qty() -> list[tuple]:
        return values(warehouse.audit(TODAY).summary(30), "session_id", "ship_qty")

    append_rows("listing_sessions", *ROWS["listing_sessions"])
    append_rows("alloc_history", *ROWS["alloc_history"])
    assert get_shipped_qty() == [("S", 10), ("both", 10), ("early", 10)]

    alloc_table = warehouse.raw.copies["alloc_history"]
    alloc_table.overwrite_partitions(alloc_table.read().limit(0), dropping=["both"])
    for file in Path(alloc_table.path).rglob("SESSION_ID=early/*.parquet"):
        file.write_bytes(b"damaged on purpose, to show that it is not read")
    append_rows("alloc_history", allocated(5.0))
    assert get_shipped_qty() == get_shipped_qty() == [("S", 15), ("early", 10)]


def test_rule_files_overwrite_their_own_scope_and_invalid_files_are_rejected(
    spark, tmp_path, warehouse
):
    finding_columns = (
        "session_id, run_date, 2 AS lost_qty, datediff(:as_of, run_date) AS severity"
    )
    rule_files = {
        "A_columns.sql": "SELECT session_id, 'today' AS run_date, 1 AS lost_qty, 1 AS extra FROM scope_sessions",
        "B.sql": f"SELECT {finding_columns} FROM silver_sessions",
        "C.sql": "DROP VIEW IF EXISTS alerts",
        "R6.sql": f"-- days: 3\nWITH s AS (SELECT * FROM scope_sessions) SELECT {finding_columns}, '{{}}' root_cause FROM s;",
    }
    for name, sql in rule_files.items():
        (tmp_path / name).write_text(sql)
    audit = Audit(make_tables(spark, **ROWS), TODAY)
    paths = [str(tmp_path / name) for name in rule_files]
    existing_alerts = make_alert_rows(
        *(
            {"rule_id": r, "session_id": s}
            for r, s in [("A", "S"), ("R6", "S"), ("R6", "early")]
        )
    )
    warehouse.alerts.overwrite(make_dataframe(spark, "alert_history", existing_alerts))
    assert (
        list(jobs.run_rule_files(warehouse, audit, paths)) == ["A"]
        and warehouse.alerts.version() == 1
    )

    errors = jobs.run_rule_files(warehouse, audit, paths, keep_going=True)
    assert "severity is missing, run_date is string, extra is unknown" in errors["A"]
    assert "outside its scope" in errors["B"] and errors["C"] and errors["R6"] is None
    assert values(
        warehouse.alerts.read(), "rule_id", "session_id", "severity", "root_cause"
    ) == [
        ("A", "S", None, None),
        ("R6", "S", 0, "{}"),
        ("R6", "both", 3, "{}"),
        ("R6", "early", None, None),
    ]
    assert values(
        warehouse.marts["mart_daily_rollup"].read(), "all_total_lost_qty"
    ) == [(2,), (2,)]


def test_store_history_reads_only_new_sessions_and_is_rebuilt_after_full_load(
    spark, tmp_path, warehouse
):
    def load_and_get_history(mode: Mode, *ranks: int) -> list[tuple]:
        sessions = enumerate(zip([None, "unknown", "S"], ranks))
        listing_rows = [
            make_listing_row(
                session_id=session_id, parked_at=ts, st_rank=rank, werks=None
            )
            for ts, (session_id, rank) in sessions
        ]
        source = FolderSource(
            spark,
            write_data_folder(tmp_path / str(ranks), listing_history=listing_rows),
        )
        replicate(source, warehouse.raw, mode, ["listing_history"])
        return values(
            warehouse.audit(TODAY).store_history(),
            "rank_sum",
            "ranked_rows",
            "nonzero_ranked_rows",
        )

    assert load_and_get_history(Mode.INCREMENTAL) == []
    assert load_and_get_history(Mode.INCREMENTAL, 2, 0) == [(2, 2, 1)]
    for file in Path(warehouse.raw.copies["listing_history"].path).rglob("*.parquet"):
        file.write_bytes(b"damaged on purpose, to show that it is not read")
    assert (
        load_and_get_history(Mode.INCREMENTAL, 2, 0, 5)
        == load_and_get_history(Mode.INCREMENTAL, 2, 0, 5)
        == [(7, 3, 2)]
    )
    assert load_and_get_history(Mode.FULL, 9) == [(9, 1, 1)]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, sample_folder, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    class FlakySource(FolderSource):
        def read(self, spec, after=None):
            return (
                super()
                .read(spec, after)
                .repartition(3)
                .mapInArrow(fail_on_first_attempt, spec.schema)
            )

    source = FlakySource(spark, sample_folder)
    (load_result,) = [
        result
        for result in replicate(source, warehouse.raw, Mode.FULL, ["daily_sales"])
        if result.progress
    ]
    expected = values(read_table(spark, sample_folder, "daily_sales"))
    assert (
        values(warehouse.raw.read("daily_sales")),
        load_result.progress.rows_loaded,
    ) == (expected, len(expected))

    findings_df = source.read(ALERT_HISTORY).select(*FINDING_SCHEMA.names)
    warehouse.alerts.record(
        [RuleRun.of("R1", Audit(make_tables(spark), TODAY).scope(7), findings_df)],
        utc_now(),
    )
    alert_ids = values(warehouse.alerts.read(), "alert_id")
    assert (
        len(set(alert_ids))
        == len(alert_ids)
        == read_table(spark, sample_folder, "alert_history").count()
    )


def test_cli_end_to_end(spark, tmp_path, warehouse, capsys):
    def run_cli(*argv: str) -> str:
        assert main(argv, spark) == 0
        return capsys.readouterr().out

    warehouse_args = ("--warehouse", warehouse.root)
    as_of_args = ("--as-of", str(TODAY))
    assert main(["refresh", *warehouse_args], spark) == 1

    initial_folder = write_data_folder(tmp_path / "morning", **ROWS)
    assert "mart_drill_session" in run_cli(
        "bootstrap", *warehouse_args, *as_of_args, "--source-folder", initial_folder
    )
    assert "Westside" in run_cli("top", *warehouse_args, "--limit", "1")
    assert "PARTIAL_UNDERFILL" not in run_cli(
        "top", *warehouse_args, "--run-date", "2024-01-29"
    )
    assert "Westside" in run_cli(
        "drill", *warehouse_args, "--session-id", "S", "--store", "W"
    )
    assert "2024-01-27" in run_cli(
        "trends", *warehouse_args, *as_of_args, "--days", "3"
    )
    assert "early" in run_cli("sessions", *warehouse_args)
    assert "Westside" in run_cli(
        "sql",
        *warehouse_args,
        "SELECT store_name FROM silver_listing JOIN alerts USING (session_id)",
    )

    updated_rows = ROWS | {"alloc_history": [*ROWS["alloc_history"], allocated(90.0)]}
    source_args = (
        "--source-folder",
        write_data_folder(tmp_path / "noon", **updated_rows),
    )
    assert "replaced" in run_cli(
        "reload-allocations", *warehouse_args, *as_of_args, *source_args, "--days", "0"
    )
    run_cli(
        "cycle",
        *warehouse_args,
        *as_of_args,
        *source_args,
        "--rules",
        "R1",
        "R7",
        "--settings",
        '{"R7": {"days": 0}}',
    )
    run_cli(
        "query",
        "session_summary",
        "--folder",
        warehouse.root,
        "--output",
        str(tmp_path / "summary"),
    )
    summary_df = spark.read.parquet(str(tmp_path / "summary"))
    assert values(summary_df, "session_id", "alert_count") == [
        ("S", 0),
        ("both", 1),
        ("early", 0),
    ]
    run_cli(
        "backfill",
        *warehouse_args,
        *as_of_args,
        "--days",
        "2024-01-28",
        "--rules",
        "R7",
    )
    assert values(warehouse.alerts.read(), "session_id") == [("both",), ("early",)]
    assert "skipped" in run_cli(
        "load",
        *warehouse_args,
        *source_args,
        "--incremental",
        "--tables",
        "store_master",
    )
    assert "sent" in run_cli("merge-despatch-lines", *warehouse_args, *source_args)
    assert "reloaded" in run_cli(
        "repair",
        *warehouse_args,
        "--source-folder",
        initial_folder,
        "--tables",
        "alloc_history",
    )
    assert "files_after" in run_cli("compact", *warehouse_args)
    assert "silver_dc_stock" in run_cli("views", *warehouse_args)
    assert "mart_daily_rollup" in run_cli(
        "marts", *warehouse_args, "--move-to", str(TODAY)
    )
    assert "ALL" in run_cli("reach", *warehouse_args, *as_of_args, "--spans", "30")
    run_cli("colocate", *warehouse_args, "--buckets", "2")
    assert "unlisted" in run_cli("articles", *warehouse_args)
    assert "TEE" in run_cli(
        "gaps",
        *warehouse_args,
        "--session-id",
        "S",
        "--level",
        "size",
        "--path",
        "TEE",
        "CLR",
        "NULL",
    )
    assert "both" in run_cli(
        "leaf", *warehouse_args, "--session-id", "S", "--store", "W", "--article", "1"
    )
    assert (
        main(
            [
                "run-rules",
                *warehouse_args,
                *as_of_args,
                str(tmp_path / "R6_absent.sql"),
            ],
            spark,
        )
        == 1
    )
    assert "/marts/mart_alerts_top/data/" in run_cli("retired", *warehouse_args)


@pytest.mark.parametrize(
    "words", [["load", "--warehouse", "unused"], ["drill", "--warehouse", "unused"], []]
)
def test_cli_rejects_missing_arguments(words):
    with pytest.raises(SystemExit):
        main(words)
