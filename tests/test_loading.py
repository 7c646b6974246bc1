"""Tests for replication, extract ingestion, session reloads, upserts, clustering and data quality checks."""

from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.types import StructType

from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.runtime import changed_settings
from shelfgap.silver.scope import Scope
from shelfgap.sources.clustering import Layout, write_clustered
from shelfgap.sources.despatch_lines import DespatchLines
from shelfgap.sources.landing import (
    profile_columns,
    ingest_extract,
    normalize_columns,
    normalize_name,
    get_undeclared_column,
)
from shelfgap.sources.quality import validate_schema, find_invalid_rows
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import FolderSource, JdbcSource
from shelfgap.sources.repair import reconcile_raw_tables
from shelfgap.sources.replication import Mode, build_load_report, replicate
from shelfgap.sources.schemas import (
    ALLOC_HISTORY,
    DAILY_SALES,
    DC_STOCK,
    FULL_MANIFEST,
    MANIFEST,
    STORE_MASTER,
)
from shelfgap.sources.session_reload import reload_sessions
from shelfgap.sources.tables import read_table
from tests.builders import (
    allocated,
    make_dataframe,
    to_epoch_nanos,
    session,
    make_tables,
    values,
    write_data_folder,
)
from tests.plans import get_physical_plan


def sales(*timestamps) -> list[dict]:
    return [{"store_code": "W", "sales_date": ts} for ts in timestamps]


@pytest.fixture
def raw(spark, tmp_path):
    return RawLayer(spark, str(tmp_path / "raw"), [DAILY_SALES, DC_STOCK, STORE_MASTER])


@pytest.fixture
def load(spark, tmp_path, raw):
    """Return a function that replicates the given rows and reports each table's action and rows written, or its status."""

    def run_load(mode=Mode.INCREMENTAL, **rows_by_table):
        source = FolderSource(
            spark, write_data_folder(tmp_path / uuid4().hex, **rows_by_table)
        )
        results = replicate(source, raw, mode, tables=list(rows_by_table))
        return {
            result.table_name: (
                (result.action, result.progress.rows_loaded)
                if result.progress
                else result.status
            )
            for result in results
            if result.table_name in rows_by_table
        }

    return run_load


def test_declared_schemas_match_sample_tables(spark, sample_folder):
    assert len(FULL_MANIFEST) == 20
    for spec in MANIFEST:
        assert spark.read.parquet(spec.path_in(sample_folder)).schema == spec.schema


def test_incremental_load_applies_watermark_with_nanosecond_precision(raw, load):
    initial_sales = sales(1_000, 1_001, 1_001, None)
    initial_stock = [{"stock_date": date(2024, 1, 16)}]
    assert load(
        daily_sales=initial_sales,
        dc_stock=initial_stock,
        store_master=[{"st_cd": "old"}],
    )["daily_sales"] == ("full", 4)

    updated_rows = {
        "daily_sales": initial_sales + sales(1_002, 1_002),
        "dc_stock": [*initial_stock, {"stock_date": date(2024, 1, 17)}],
        "store_master": [{"st_cd": "new"}],
    }
    assert load(**updated_rows) == {
        "daily_sales": ("append", 2),
        "dc_stock": ("append", 1),
        "store_master": ("full", 1),
    }
    assert load(**updated_rows)["daily_sales"] == ("append", 0)
    assert raw.progress()["daily_sales"].watermark_nanos == 1_002
    assert values(raw.row_counts()) == [
        ("daily_sales", 6),
        ("dc_stock", 2),
        ("store_master", 1),
    ]


def test_crash_before_recording_watermark_does_not_duplicate_rows(
    raw, load, monkeypatch
):
    load(daily_sales=sales(1))
    with monkeypatch.context() as patch:
        patch.setattr(RawLayer, "record", lambda self, watermarks: None)
        load(daily_sales=sales(1, 2))
    assert load(daily_sales=sales(1, 2, 3)) == {"daily_sales": ("resume", 1)}
    assert values(raw.read("daily_sales"), "sales_date") == [(1,), (2,), (3,)]


def test_target_with_only_null_timestamps_is_fully_reloaded(raw, load):
    load(daily_sales=sales(None))
    assert load(daily_sales=sales(None, 5)) == {"daily_sales": ("full", 2)}


def test_unreadable_target_fails_instead_of_being_treated_as_empty(
    raw, load, monkeypatch
):
    monkeypatch.setattr(RawLayer, "record", lambda self, watermarks: None)
    load(daily_sales=sales(1))
    for file in Path(raw.copies["daily_sales"].path).rglob("*.parquet"):
        file.write_bytes(b"damaged on purpose for this test")
    assert load(daily_sales=sales(1, 2)) == {"daily_sales": "failed"}
    assert raw.copies["daily_sales"].version() == 1


def test_failed_table_keeps_existing_data_and_does_not_block_other_tables(
    spark, tmp_path, raw, load
):
    load(
        Mode.FULL,
        daily_sales=sales(7_000),
        dc_stock=[{"stock_date": date(2024, 1, 16)}],
    )
    folder = write_data_folder(
        tmp_path / "next", store_master=[{"st_cd": "A"}, {"st_cd": "A"}]
    )
    source = FolderSource(spark, folder, {"daily_sales": str(tmp_path / "nowhere")})
    report_df = build_load_report(
        raw, replicate(source, raw, "full", ["daily_sales", "store_master"])
    )
    assert values(
        report_df, "table_name", "status", "rows_loaded", "target_rows", "watermark"
    ) == [
        ("daily_sales", "failed", None, 1, datetime(1970, 1, 1, microsecond=7)),
        ("dc_stock", "skipped", None, 1, datetime(2024, 1, 16)),
        ("store_master", "ok", 2, 2, None),
    ]
    assert values(report_df.where("error LIKE '%nowhere%'"), "table_name") == [
        ("daily_sales",)
    ]


@pytest.mark.parametrize(
    "mode, tables", [(None, None), ("everything", None), ("full", ["no_such_table"])]
)
def test_load_rejects_invalid_mode_and_unknown_tables(spark, raw, mode, tables):
    with pytest.raises(ValueError):
        replicate(FolderSource(spark, "unused"), raw, mode, tables)


def test_load_normalizes_names_and_timestamps_and_fails_without_watermark_column(
    spark, tmp_path, raw
):
    columns = "'W' AS `Store-Code`, 'A' AS `Article Number`, TIMESTAMP_NTZ '2024-01-02' AS SALES_DATE, '2' AS Sale_Qty"
    spark.sql(f"SELECT {columns}").write.parquet(f"{tmp_path}/a")
    source = FolderSource(spark, "unused", dict.fromkeys(raw.specs, f"{tmp_path}/a"))
    for _ in range(2):
        assert [
            result.status for result in replicate(source, raw, Mode.INCREMENTAL)
        ] == ["ok", "failed", "failed"]
    assert values(raw.read("daily_sales")) == [
        ("W", "A", to_epoch_nanos("2024-01-02"), 2)
    ]


def test_schema_drift_is_tolerated_unless_required_column_is_missing(
    spark, tmp_path, raw, load
):
    def load_export(rows, schema):
        path = str(tmp_path / uuid4().hex)
        create_small_dataframe(
            spark, rows, f"store_code string, article_number string, {schema}"
        ).write.parquet(path)
        source = FolderSource(spark, "unused", {"daily_sales": path})
        return replicate(source, raw, Mode.INCREMENTAL, ["daily_sales"])[0]

    start_nanos = to_epoch_nanos("2024-01-02")
    load(daily_sales=sales(start_nanos + 1))
    timestamps = [
        "2024-01-02 00:00:00.000000001",
        "2024-01-02 00:00:00.000000002",
        "2024-01-02 00:00:00.0000012",
        "n/a",
    ]
    added_col_result = load_export(
        [("W", "A", ts, 1.0, 7) for ts in timestamps],
        "sales_date string, sale_qty double, `Till No` int",
    )
    assert (added_col_result.status, added_col_result.drift) == (
        "ok",
        ((), ("till_no",)),
    )
    expected = [(start_nanos + 1, None), (start_nanos + 2, 7), (start_nanos + 1_200, 7)]
    till_col = get_undeclared_column("Till No", "int")
    assert values(raw.copies["daily_sales"].read(), "sales_date", till_col) == expected

    renamed_col_result = load_export(
        [("W", "A", start_nanos + 5_000, 1.0)], "sales_date bigint, units double"
    )
    assert (renamed_col_result.status, renamed_col_result.drift) == (
        "failed",
        (("sale_qty",), ("units",)),
    ) and "sale_qty" in renamed_col_result.error
    assert raw.progress()["daily_sales"] == added_col_result.progress

    load(daily_sales=sales(start_nanos + 9_000))
    assert values(raw.copies["daily_sales"].read(), "sales_date", till_col) == [
        *expected,
        (start_nanos + 9_000, None),
    ]


@pytest.mark.parametrize("mode", [Mode.INCREMENTAL, Mode.CHANGED])
def test_undeclared_column_can_change_type(spark, tmp_path, raw, mode):
    for ts, till_literal in enumerate(["7", "'7b'"]):
        export_df = make_dataframe(
            spark, "daily_sales", sales(ts if mode == Mode.INCREMENTAL else 0)
        )
        export_df.selectExpr("*", f"{till_literal} AS till").write.parquet(
            DAILY_SALES.path_in(tmp_path / str(ts))
        )
        assert (
            replicate(
                FolderSource(spark, str(tmp_path / str(ts))), raw, mode, ["daily_sales"]
            )[0].status
            == "ok"
        )
    till_values = values(
        raw.copies["daily_sales"].read(),
        get_undeclared_column("till"),
        get_undeclared_column("till", "int"),
    )
    assert till_values == (
        [("7", 7), ("7b", None)] if mode == Mode.INCREMENTAL else [("7b", None)]
    )


def test_reconcile_reloads_only_mismatched_partitions(
    spark, tmp_path, raw, load, monkeypatch
):
    def make_sale(day, store="W", article=None):
        return {
            "store_code": store,
            "article_number": article,
            "sales_date": day and to_epoch_nanos(f"2024-01-0{day}"),
        }

    load(
        daily_sales=[
            make_sale(1),
            make_sale(2, None, "W"),
            *[make_sale(3)] * 4,
            make_sale(9),
        ]
    )
    unchanged_files = {
        file for file in raw.read("daily_sales").inputFiles() if "2024-01-01" in file
    }
    source_rows = [
        make_sale(1),
        make_sale(2),
        make_sale(3),
        make_sale(3),
        make_sale(4),
        make_sale(None),
    ]
    source = FolderSource(
        spark, write_data_folder(tmp_path / "truth", daily_sales=source_rows)
    )
    with monkeypatch.context() as patch:
        patch.setattr(RawLayer, "record", lambda self, watermarks: None)
        assert values(
            reconcile_raw_tables(source, raw, ["daily_sales"]).drop("table_name")
        ) == [
            (None, "reloaded", 1, 0, 0, 1),
            ("2024-01-01", "kept", 0, 0, 1, 1),
            ("2024-01-02", "reloaded", 1, 1, 1, 1),
            ("2024-01-03", "reloaded", 0, 2, 4, 2),
            ("2024-01-04", "reloaded", 1, 0, 0, 1),
            ("2024-01-09", "reloaded", 0, 1, 1, 0),
        ]
    assert (
        values(reconcile_raw_tables(source, raw, ["daily_sales"]), "action")
        == [("kept",)] * 5
    )
    assert values(raw.read("daily_sales")) == values(
        make_dataframe(spark, "daily_sales", source_rows)
    )
    assert raw.progress()["daily_sales"].watermark_nanos == to_epoch_nanos("2024-01-04")
    assert unchanged_files and unchanged_files <= set(
        raw.read("daily_sales").inputFiles()
    )


def test_jdbc_rows_load_exactly_once_with_native_timestamps_and_unnormalized_names(
    spark, raw
):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )

    def insert_sales(*timestamps):
        rows = [("W ", "A", ts and datetime.fromisoformat(ts), 2) for ts in timestamps]
        schema = "`Store Code` string, ARTICLE_NUMBER string, `Sales-Date` timestamp_ntz, SALE_QTY int"
        create_small_dataframe(spark, rows, schema).write.jdbc(
            url, "till_rolls", "append"
        )

    source_conf = {
        "spark.shelfgap.source.url": url,
        "spark.shelfgap.source.table.daily_sales": "till_rolls",
    }
    with changed_settings(spark, source_conf):
        source = JdbcSource.from_settings(spark)
    initial_timestamps = [
        None,
        "2024-01-01",
        "2024-01-01",
        "2024-01-09",
        "2024-01-20 10:00:00.000001",
    ]
    insert_sales(*initial_timestamps)
    assert source.read(DAILY_SALES).rdd.getNumPartitions() > 1
    assert replicate(source, raw, Mode.INCREMENTAL, ["daily_sales"])[0].error is None

    new_timestamps = ["2024-01-20 10:00:00.000002", "2024-01-21"]
    insert_sales(*new_timestamps)
    physical_plan = get_physical_plan(
        source.read(DAILY_SALES, to_epoch_nanos(initial_timestamps[-1]))
    )
    assert f"""("Sales-Date" >= '{new_timestamps[0]}')""" in physical_plan
    assert (
        replicate(source, raw, Mode.INCREMENTAL, ["daily_sales"])[
            0
        ].progress.rows_loaded
        == 2
    )
    assert values(raw.read("daily_sales")) == [
        ("W ", "A", ts and to_epoch_nanos(ts), 2.0)
        for ts in initial_timestamps + new_timestamps
    ]


def test_jdbc_source_requires_url_config_and_hides_password_in_repr(spark):
    with pytest.raises(ValueError, match="spark.shelfgap.source.url"):
        JdbcSource.from_settings(spark)
    # Dummy password, not a real credential.
    assert "swordfish" not in repr(
        JdbcSource(spark, {"url": "jdbc:none", "password": "swordfish"})
    )


@pytest.mark.parametrize(
    "header, name",
    [
        ("10 digit", "_10_DIGIT"),
        ("Sale-Qty", "SALE_QTY"),
        ("größe", "GR__E"),
        ("_a.b", "_A_B"),
    ],
)
def test_normalizes_header_names(header, name):
    assert normalize_name(header) == name


def test_rejects_headers_that_collide_after_normalization(spark):
    with pytest.raises(ValueError, match="collide"):
        normalize_columns(spark.sql("SELECT 1 AS `Sale Qty`, 2 AS `sale-qty`"))


def test_ingest_extract_casts_to_declared_schema_and_appends(spark, tmp_path):
    extract_df = create_small_dataframe(
        spark,
        [("", "12", "x"), (None, None, "y")],
        "`St.Cd` string, `10 d` string, extra string",
    )
    schema = StructType.fromDDL("st_cd string, _10_d bigint, absent double")
    loaded_at = datetime(2024, 1, 30, 12)
    ingest_extract(extract_df, schema, str(tmp_path), loaded_at)
    ingested_df = ingest_extract(extract_df, schema, str(tmp_path), loaded_at).read()
    assert (
        values(ingested_df)
        == [(None, None, None, loaded_at)] * 2 + [("", 12, None, loaded_at)] * 2
    )
    assert values(profile_columns(ingested_df, extract_df.columns)) == [
        ("ABSENT", None, "double", 0, 0),
        ("ST_CD", "St.Cd", "string", 2, 1),
        ("_10_D", "10 d", "bigint", 2, 1),
        ("_LOADED_AT", None, "timestamp_ntz", 4, 1),
    ]


def test_session_reload_is_idempotent_and_does_not_rewrite_other_partitions(
    spark, tmp_path
):
    raw = RawLayer(spark, str(tmp_path / "raw"), [ALLOC_HISTORY])
    initial_rows = [
        allocated(1.0, session_id=session_id)
        for session_id in ("old", None, "changed", "withdrawn")
    ]
    replicate(
        FolderSource(
            spark, write_data_folder(tmp_path / "before", alloc_history=initial_rows)
        ),
        raw,
        Mode.FULL,
    )
    unchanged_files = {
        file
        for file in raw.read("alloc_history").inputFiles()
        if "SESSION_ID=old" in file
    }

    updated_rows = initial_rows[:2] + [
        allocated(2.0, session_id=session_id)
        for session_id in ("changed", "changed", "new")
    ]
    source = FolderSource(
        spark, write_data_folder(tmp_path / "after", alloc_history=updated_rows)
    )
    scope = Scope(
        make_dataframe(
            spark,
            "listing_sessions",
            [session(session_id) for session_id in ("changed", "withdrawn", "new")],
        )
    )
    assert values(reload_sessions(source, raw, scope)) == [
        (None, "kept", 1, 1, 1.0),
        ("changed", "replaced", 1, 2, 4.0),
        ("new", "added", 0, 1, 2.0),
        ("old", "kept", 1, 1, 1.0),
    ]
    reload_sessions(source, raw, scope)
    assert values(raw.read("alloc_history")) == values(
        make_dataframe(spark, "alloc_history", updated_rows)
    )
    assert unchanged_files and unchanged_files <= set(
        raw.read("alloc_history").inputFiles()
    )


def test_despatch_lines_upsert_is_independent_of_batch_order(spark, tmp_path):
    large_id = 1 << 40
    older_batch = [
        {"id": 1, "approved_at": 10, "qty": 9},
        {"id": large_id, "qty": 1},
        {"qty": 5},
    ]
    newer_batch = [
        {"id": 1, "approved_at": 10, "last_bdc_at": 11, "qty": 2, "bdc_qty": 0.0},
        {"id": 1, "approved_at": 11, "qty": 3},
        {"qty": 5},
    ]
    for name, batches in {
        "forward": [older_batch, newer_batch, newer_batch],
        "backward": [newer_batch, older_batch],
    }.items():
        lines = DespatchLines(spark, str(tmp_path / name))
        for rows in batches:
            lines.merge(make_dataframe(spark, "pending_allocs", rows))
        assert values(lines.read(), "id", "qty") == [(1, 2), (large_id, 1)]
        assert values(lines.without_id.read(), "qty") == [(5,)]


def test_despatch_lines_catch_up_merges_late_and_undated_rows_and_skips_unchanged_partitions(
    spark, tmp_path
):
    lines = DespatchLines(spark, str(tmp_path))
    pending_rows = [
        {"id": 1, "approved_at": to_epoch_nanos("2024-01-01")},
        {"id": 70_000, "approved_at": to_epoch_nanos("2099-01-01")},
    ]
    lines.catch_up(make_dataframe(spark, "pending_allocs", pending_rows))
    unchanged_files = {
        file for file in lines.read().inputFiles() if "id_block=0" not in file
    }

    closed_row = pending_rows[0] | {
        "last_do_at": to_epoch_nanos("2024-01-19"),
        "is_closed": 1,
    }
    lines.catch_up(
        make_dataframe(
            spark,
            "pending_allocs",
            [*pending_rows, closed_row, {"id": 2}, {"id": 3, "approved_at": 5}],
        )
    )
    assert values(lines.read(), "id", "is_closed") == [
        (1, 1),
        (2, None),
        (3, None),
        (70_000, None),
    ]
    assert unchanged_files and unchanged_files <= set(lines.read().inputFiles())


def test_clustering_preserves_rows_sorts_files_and_enables_partition_pruning(
    spark, sample_folder, tmp_path
):
    stock_df = read_table(spark, sample_folder, "dc_stock")
    clustered_df = write_clustered(
        stock_df, str(tmp_path), Layout("rdc", "gen_art_number")
    ).read()
    assert values(clustered_df) == values(stock_df)
    for file in clustered_df.inputFiles():
        articles = [
            row[0] or 0
            for row in spark.read.parquet(file).select("gen_art_number").collect()
        ]
        assert articles == sorted(articles)

    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != "rdc=DC01":
            file.write_bytes(b"damaged on purpose, to show that it is not read")
    assert (
        clustered_df.where("rdc = 'DC01'").count()
        == stock_df.where("rdc = 'DC01'").count()
    )


def test_invalid_rows_are_labelled_with_first_failed_check(spark):
    tables = make_tables(
        spark,
        listing_sessions=[session()],
        store_master=[{"st_cd": "W"}, {"st_cd": "W"}, {}],
        product_master=[{"gen_art_number": 1}],
        alloc_history=[
            *[allocated(1.0)] * 3,
            allocated(2.0),
            *[allocated(3.0, werks=None, session_id="gone")] * 2,
            allocated(4.0, session_id="gone", werks="w"),
            allocated(5.0, werks="w", gen_art_number=2),
            allocated(6.0, gen_art_number=2),
        ],
    )
    assert values(
        find_invalid_rows(tables, "alloc_history"), "ship_qty", "verdict", "row_count"
    ) == [
        (1, "repeated", 2),
        (3, "null_key", 2),
        (4, "unknown_session", 1),
        (5, "unknown_store", 1),
        (6, "unknown_article", 1),
    ]


def test_schema_validation_reports_every_mismatch(spark):
    with pytest.raises(
        ValueError, match="sz is absent.*cont is string, declared double.*note is int"
    ):
        validate_schema(
            "size_plan", StructType.fromDDL("maj_cat string, cont string, note int")
        )
