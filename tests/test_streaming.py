"""Tests for the streaming jobs on hand-built micro-batches, with a crash injected during the second batch."""

import random
from datetime import date, datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfgap.cli import main
from shelfgap.plans.warehouse import Warehouse
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from shelfgap.sources.stored_table import StoredTable
from shelfgap.streaming.ingest import (
    AlertRefresh,
    ListingIngest,
    SalesIngest,
    WatermarkedSalesIngest,
)
from shelfgap.streaming.regressions import QueueRegressionMonitor
from shelfgap.streaming.rollups import DailyKpiRollup, TrailingDemandRollup
from shelfgap.streaming.watches import DespatchBacklogWatch, HoldRatioMonitor
from tests.builders import (
    TODAY,
    make_alert_rows,
    allocated,
    make_arrow_table,
    corrupt_partition,
    make_dataframe,
    make_listing_row,
    to_epoch_nanos,
    session,
    make_tables,
    values,
    write_data_folder,
)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a function that runs a new job instance after each batch lands and returns the last instance.

    The second batch crashes right after its first table commit, before Spark has checkpointed its
    progress, so it is reprocessed on restart. A final run finds no new files.
    """
    original_publish = StoredTable._publish

    def publish_then_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    def run(job_type, batches, static_tables=None, **options):
        landing = tmp_path / "landing"
        tables = make_tables(spark, **static_tables or {})
        landing.mkdir()

        def create_job():
            return job_type(
                Warehouse(spark, str(tmp_path / "warehouse")),
                str(landing),
                tables,
                **options,
            )

        for batch_number, rows in enumerate(batches, 1):
            pq.write_table(
                make_arrow_table(job_type.feed, rows),
                landing / f"{batch_number}.parquet",
            )
            if batch_number == 2:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="on purpose"
                ):
                    patch.setattr(StoredTable, "_publish", publish_then_crash)
                    create_job().catch_up()
            create_job().catch_up()
        create_job().catch_up()
        return create_job()

    return run


def test_listing_ingest_stores_input_rows_exactly_once(spark, replay):
    batches = [
        [make_listing_row(parked_at=9_000)] * 2,
        [make_listing_row(parked_at=1, werks="late"), {}],
        [make_listing_row(parked_at=9_000)],
    ]
    job = replay(ListingIngest, batches)
    assert values(job.ingested()) == values(
        make_dataframe(spark, "listing_history", sum(batches, []))
    )
    assert values(job.result()) == [
        (None, 1, 0, 0, None),
        ("S", 4, 2, 0, datetime(1970, 1, 1, microsecond=9)),
    ]
    assert (
        job.warehouse.raw.copies["listing_history"]
        .read()
        .where("_LOADED_AT IS NULL")
        .count()
        == 0
    )


def test_sales_ingest_deduplicates_and_rejects_null_keys(replay):
    def make_sale(qty, store="W"):
        return {
            "store_code": store,
            "article_number": "A",
            "sales_date": to_epoch_nanos("2024-01-02"),
            "sale_qty": qty,
        }

    job = replay(
        SalesIngest,
        [
            [make_sale(2.0), make_sale(2.0), make_sale(None)],
            [make_sale(-1.0), make_sale(5.0, None)],
            [make_sale(None)],
        ],
    )
    assert values(job.result()) == [("W", date(2024, 1, 2), 3, 1.0, 1)]
    assert values(job.rejects().read(), "sale_qty") == [(5.0,)]


def test_later_allocations_retract_an_alert(replay):
    static_tables = {
        "listing_sessions": [session()],
        "listing_history": [make_listing_row(), make_listing_row(werks="short")],
    }
    batches = [[allocated(40.0)], [allocated(60.0), allocated(30.0, werks="short")]]
    job = replay(AlertRefresh, batches, static_tables, as_of=TODAY)
    assert values(job.result()) == [("R1", "S", 1, 70.0, 35.0)]
    assert values(job.warehouse.marts["mart_alerts_top"].read(), "store") == [
        ("short",)
    ]


def test_running_stream_picks_up_sessions_loaded_after_start(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = tmp_path / "landing"
    landing.mkdir()
    query = AlertRefresh(warehouse, str(landing), as_of=TODAY).start(every="1 second")
    try:
        source = FolderSource(
            spark, write_data_folder(tmp_path / "source", listing_sessions=[session()])
        )
        replicate(source, warehouse.raw, Mode.FULL, ["listing_sessions"])
        pq.write_table(
            make_arrow_table("alloc_history", [allocated(1.0, hold_qty=8.0)]),
            tmp_path / "upload",
        )
        (tmp_path / "upload").rename(landing / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.alerts.read(), "rule_id", "lost_qty") == [("R7", 8.0)]

    assert (
        main(
            [
                "stream",
                "alerts",
                "--warehouse",
                warehouse.root,
                "--landing",
                str(landing),
            ],
            spark,
        )
        == 0
    )
    assert "R7" in capsys.readouterr().out
    assert warehouse.raw.read("alloc_history").count() == 1


def test_hold_ratio_is_computed_from_running_totals(replay, monkeypatch):
    monkeypatch.setattr(HoldRatioMonitor, "FOLD_EVERY", 2)
    batches = [
        [allocated(0.0, hold_qty=4.0), allocated(1.0, hold_qty=9.0, maj_cat="CAP")],
        [
            allocated(10.0),
            allocated(1.0, session_id="unknown"),
            allocated(1.0, maj_cat=None),
        ],
        [allocated(6.0), allocated(None, maj_cat="NIL")],
    ]
    assert values(
        replay(HoldRatioMonitor, batches, {"listing_sessions": [session()]}).result()
    ) == [
        ("S", "CAP", TODAY, 1, 9, 0.9, "escalate"),
        ("S", "NIL", TODAY, 0, 0, None, None),
        ("S", "TEE", TODAY, 16, 4, 0.2, None),
    ]


def test_settled_line_is_permanently_removed_from_backlog(replay):
    def make_line(line_id, **overrides):
        return {"id": line_id, "st_cd": "W", "qty": 5, "approved_at": 1_000} | overrides

    large_id = 1 << 30
    batches = [
        [
            make_line(1),
            make_line(2, is_closed=1),
            make_line(large_id, approved_at=3_000),
        ],
        [
            make_line(1, bdc_qty=2.0),
            make_line(3, qty=None, approved_at=None),
            make_line(None),
        ],
        [make_line(1), make_line(2), make_line(3, qty=7, approved_at=2_000)],
    ]
    backlog_df = replay(DespatchBacklogWatch, batches).result()
    assert values(backlog_df) == [("W", 2, 2, 12, datetime(1970, 1, 1, microsecond=2))]


def make_job_row(
    category: str, day: int, status: str | None, ship_qty: float | None = None
) -> dict:
    created_at = to_epoch_nanos(str(date(2023, 12, 31) + timedelta(day)))
    return dict(
        maj_cat=category,
        created_at=created_at,
        batch_id=f"B{day}",
        status=status,
        ship_qty=ship_qty,
    )


def test_late_arriving_jobs_raise_update_and_retract_regressions_across_weeks(replay):
    batches = [
        [
            make_job_row("split", 1, "DONE", 1.0),
            make_job_row("split", 50, "FAILED"),
            make_job_row("fixed", 1, "DONE"),
            make_job_row("fixed", 50, "FAILED"),
        ],
        [
            make_job_row("split", 20, "DONE", 2.0),
            make_job_row("split", 1, "DONE", 9.0),
            make_job_row("fixed", 1, "DONE", 7.0),
        ],
        [make_job_row("split", 30, "RUNNING"), make_job_row("split", 10, "FAILED")],
    ]
    columns = (
        "maj_cat",
        "prev_batch_id",
        "batch_id",
        "prev_ship_qty",
        "raised_in",
        "retracted_in",
    )
    assert values(replay(QueueRegressionMonitor, batches).record(), *columns) == [
        ("fixed", "B1", "B50", 7.0, 1, None),
        ("split", "B1", "B10", 9.0, 3, None),
        ("split", "B1", "B50", 1.0, 1, 2),
        ("split", "B20", "B50", 2.0, 2, 3),
    ]


def test_regressions_from_out_of_order_batches_match_full_recompute(replay):
    rng = random.Random(1)
    statuses = ["DONE", "DONE", "FAILED", "FAILED", "RUNNING"]
    rows = [
        (rng.choice("abcde"), rng.randrange(100), rng.choice(statuses), rng.random())
        for _ in range(150)
    ]
    batches = [[] for _ in range(4)]
    for row in rows:
        # Most rows arrive in the same batch as the rest of their week; the weeks arrive out of order.
        batches[
            (row[1] - 1) // 7 * 3 % 4 if rng.random() < 0.95 else rng.randrange(4)
        ].append(make_job_row(*row))

    deduplicated_jobs = sorted({row[:3]: row for row in sorted(rows)}.values())
    expected_pairs = [
        (prev, curr)
        for prev, curr in pairwise(deduplicated_jobs)
        if (prev[0], prev[2], curr[2]) == (curr[0], "DONE", "FAILED")
    ]
    actual = values(replay(QueueRegressionMonitor, batches).result().drop("created_at"))
    assert actual == sorted(
        (curr[0], f"B{curr[1]}", f"B{prev[1]}", prev[3])
        for prev, curr in expected_pairs
    )


def test_regressions_are_detected_once_across_batches(replay):
    batches = [
        [
            make_job_row("next", 1, "DONE", 3.0),
            make_job_row("next", 1, "DONE", 8.0),
            make_job_row("quiet", 1, "DONE"),
            make_job_row("paused", 1, "DONE"),
        ],
        [
            make_job_row("next", 3, "FAILED"),
            make_job_row("next", 2, "FAILED"),
            make_job_row("paused", 2, "RUNNING"),
            make_job_row("quiet", 2, None),
        ],
        [
            make_job_row("next", 4, "FAILED"),
            make_job_row("quiet", 4, "FAILED"),
            make_job_row("paused", 4, "FAILED"),
        ],
    ]
    regressions_df = replay(QueueRegressionMonitor, batches).result()
    assert values(
        regressions_df, "maj_cat", "batch_id", "prev_batch_id", "prev_ship_qty"
    ) == [
        ("next", "B2", "B1", 8.0),
        ("quiet", "B4", "B1", None),
    ]


def test_daily_kpis_include_late_alerts_and_count_distinct_stores(replay):
    old_run_date = TODAY - timedelta(400)
    alerts = make_alert_rows(
        {"store": "A", "severity": 6000.0},
        {"store": "A", "lost_qty": 2.0, "severity": 5000.0},
        {"run_date": None},
        {"store": "B"},
        {"run_date": old_run_date},
    )
    assert values(
        replay(DailyKpiRollup, [alerts[:1], alerts[1:3], alerts[3:]]).result()
    ) == [
        (old_run_date, "R1", 1, 0, 0, None, 0, 0),
        (TODAY, "R1", 3, 2, 11_000, 6_000, 1, 2),
    ]


def test_sale_contributes_to_eight_trailing_windows(replay):
    def make_sale(day, qty, variant="A"):
        return {
            "store_code": "W",
            "article_number": variant,
            "sales_date": to_epoch_nanos(f"2024-01-{day}"),
            "sale_qty": qty,
        }

    static_tables = {
        "product_master": [{"article_number": "A", "maj_cat": "TEE", "sz": "M"}] * 2
    }
    batches = [
        [make_sale(17, 3.0)],
        [make_sale(10, -1.0), make_sale(10, 9.0, "unknown")],
        [make_sale(17, None)],
    ]
    demand_df = replay(TrailingDemandRollup, batches, static_tables).result()
    assert [
        (day.day, row_count, qty)
        for day, row_count, qty in values(
            demand_df, "audit_day", "sale_rows", "demand_qty"
        )
    ] == [
        *((day, 1, -1) for day in range(10, 17)),
        (17, 3, 2),
        *((day, 2, 3) for day in range(18, 25)),
    ]


def make_sale_row(day: str) -> dict:
    return {
        "store_code": "W",
        "article_number": "A",
        "sales_date": to_epoch_nanos(day),
        "sale_qty": 1.0,
    }


def test_watermarked_ingest_deduplicates_late_and_preexisting_sales(
    spark, tmp_path, replay
):
    raw = Warehouse(spark, str(tmp_path / "warehouse")).raw
    raw.copies["daily_sales"].append(
        raw.prepare(
            "daily_sales",
            make_dataframe(spark, "daily_sales", [make_sale_row("2024-01-01")]),
        )
    )
    days_by_batch = [
        ["01-01", "01-02", "01-02", "01-20"],
        ["01-20", "01-21", "01-18"],
        ["01-02", "01-03", "01-03", "01-21"],
    ]
    batches = [
        [make_sale_row(f"2024-{day}") for day in batch_days]
        for batch_days in days_by_batch
    ]
    batches[2] += [
        make_sale_row("2024-01-18"),
        make_sale_row("1969-12-31"),
        {"sale_qty": 5.0},
    ]
    job = replay(WatermarkedSalesIngest, batches)
    assert values(job.result(), "row_count") == [(1,)] * 7
    assert values(job.rejects().read(), "sale_qty") == [(5.0,)]


def test_watermarked_state_is_bounded_and_on_time_rows_skip_table_scan(spark, tmp_path):
    job = WatermarkedSalesIngest(
        Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "landing"), days=1
    )
    (tmp_path / "landing").mkdir()
    state_metrics = []
    for batch_number, day in enumerate([10, 10, 14, 18, 22]):
        sales = [
            make_sale_row(f"2024-01-{day}") | {"sale_qty": float(qty)}
            for qty in range(50)
        ]
        pq.write_table(
            make_arrow_table("daily_sales", sales),
            tmp_path / "landing" / f"{batch_number}.parquet",
        )
        query = job.start()
        query.awaitTermination()
        state_metrics += query.recentProgress[0].stateOperators
        corrupt_partition(tmp_path / "warehouse" / "raw")
    assert [metrics.numRowsTotal for metrics in state_metrics] == [
        50,
        50,
        100,
        100,
        100,
    ]
    assert any(name.startswith("rocksdb") for name in state_metrics[-1].customMetrics)
    assert [
        len(folders)
        for folders in job.warehouse.raw.copies["daily_sales"].partitions().values()
    ] == [1] * 4


@pytest.mark.parametrize(
    "job_type, bystander, changing",
    [
        (HoldRatioMonitor, allocated(session_id="other"), allocated()),
        (DailyKpiRollup, *make_alert_rows({"run_date": TODAY - timedelta(1)}, {})),
        (
            TrailingDemandRollup,
            make_sale_row("2024-01-02"),
            make_sale_row("2024-01-10"),
        ),
        (SalesIngest, make_sale_row("2024-01-02"), make_sale_row("2024-01-03")),
        (DespatchBacklogWatch, {"id": 1, "st_cd": "W"}, {"id": 70_000, "st_cd": "W"}),
    ],
)
def test_micro_batch_does_not_read_unaffected_partitions(
    spark, tmp_path, job_type, bystander, changing
):
    tables = make_tables(
        spark, product_master=[{"article_number": "A", "maj_cat": "TEE", "sz": "M"}]
    )
    job = job_type(
        Warehouse(spark, str(tmp_path / "warehouse")), str(tmp_path / "landing"), tables
    )
    (tmp_path / "landing").mkdir()
    for batch_number, row in enumerate([bystander, changing]):
        for file in tmp_path.glob("warehouse/**/data/**/*.parquet"):
            file.write_bytes(b"damaged on purpose, to show that it is not read")
        pq.write_table(
            make_arrow_table(job_type.feed, [row]),
            tmp_path / "landing" / f"{batch_number}.parquet",
        )
        job.catch_up()
    assert job.warehouse.retired_folders() == []
