"""Test the physical plan properties that the jobs need in order to scale to large, skewed tables."""

import re
from datetime import timedelta
from statistics import median

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from shelfgap.audit import Audit
from shelfgap.catalog import get_named_queries
from shelfgap.dashboard.requests import drill_request, leaf_request
from shelfgap.detectors.binding_cap import BindingCap
from shelfgap.detectors.hold_heavy import HoldHeavy
from shelfgap.detectors.registry import build_detectors
from shelfgap.detectors.stalled_despatch import StalledDespatch
from shelfgap.diagnostics.articles import compute_article_fill
from shelfgap.marts.daily import daily_kpis, daily_rollup
from shelfgap.operators.joins import (
    join_crowded,
    join_time_band,
    lookup,
    lookup_matching_nulls,
)
from shelfgap.plans import jobs
from shelfgap.plans.warehouse import Warehouse
from shelfgap.priorities.stores import session_rank_figures
from shelfgap.runtime import changed_settings
from shelfgap.silver.summary import select_listing_metrics
from shelfgap.sources.clustering import Layout, write_clustered
from shelfgap.sources.colocated import ColocatedHistories
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from tests.builders import TODAY, values
from tests.plans import get_physical_plan, count_scanned_rows, without_jobs

SLOW_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")

# Small thresholds, so that a test-sized hot key counts as skewed and nothing is broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def audit(spark, sample_folder):
    return Audit.of_folder(spark, sample_folder, TODAY)


@pytest.mark.parametrize(
    "detector", build_detectors(), ids=lambda detector: detector.rule_id
)
def test_detectors_use_equi_joins_without_forced_broadcasts(spark, audit, detector):
    with changed_settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(detector.findings(audit))
    assert not SLOW_OPERATORS.search(plan)
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    "name", ["silver_session_majcat", "approvals_by_session_band", "mart_drill_session"]
)
def test_band_joins_and_subtotals_avoid_nested_loops_and_windows(
    spark, sample_folder, name
):
    plan = get_physical_plan(get_named_queries()[name](spark, sample_folder))
    assert not SLOW_OPERATORS.search(plan) and "Window" not in plan


def test_listing_scans_use_column_pruning_and_predicate_pushdown(audit):
    ranks_df = session_rank_figures(
        select_listing_metrics(audit.listing(audit.scope(7)))
    )
    plans = get_physical_plan(BindingCap().gaps(audit)) + get_physical_plan(ranks_df)
    scans = re.findall(
        r"listing_history.*\nPushedFilters: (.*)\nReadSchema: (.*)", plans
    )
    assert sorted(schema.count(":") for _, schema in scans) == [3, 26]
    assert all("In(session_id" in filters for filters, _ in scans)


@pytest.fixture(scope="module")
def warehouse(spark, audit, sample_folder, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    replicate(FolderSource(spark, sample_folder), warehouse.raw, Mode.FULL)
    warehouse.alerts.overwrite(audit.tables["alert_history"])
    return warehouse


def test_live_table_scans_prune_session_and_date_partitions(warehouse):
    audit = Audit(warehouse.tables(), TODAY)
    cases = [
        ("SESSION_ID", HoldHeavy().gaps(audit)),
        ("_DAY", StalledDespatch().gaps(audit)),
        ("_DAY", audit.tables.recent("daily_sales", TODAY, 7)),
        ("STOCK_DATE", audit.tables["dc_stock"].where(col("stock_date") >= TODAY)),
        ("run_date", daily_rollup(warehouse.alerts.read(), TODAY, 7)),
    ]
    for partition_column, df in cases:
        assert re.search(
            rf"PartitionFilters: \[.*{partition_column}.* (>=|IN|INSET) ",
            get_physical_plan(df),
        )


def test_refresh_scans_history_tables_at_most_nine_times(warehouse, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    jobs.refresh(warehouse, warehouse.audit(TODAY))
    assert (
        2
        < len(
            re.findall(r"Location: .*/raw/(?:listing|alloc)_history/", "".join(plans))
        )
        <= 9
    )


def test_latest_stock_query_uses_two_scans(spark, sample_folder):
    assert (
        get_physical_plan(
            get_named_queries()["silver_dc_stock_latest"](spark, sample_folder)
        ).count("Location:")
        == 2
    )


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(80_000, numPartitions=8).selectExpr(
        "string(id div 90000) AS rdc", "id AS article"
    )
    with changed_settings(spark, LARGE_DATA_CONF):
        stored_df = write_clustered(df, str(tmp_path), Layout("rdc", "article")).read()
    assert stored_df.count() == 80_000 and len(stored_df.inputFiles()) >= 4


@pytest.mark.parametrize("join", [lookup, lookup_matching_nulls])
def test_skewed_join_key_is_split_across_tasks(spark, join):
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with changed_settings(spark, LARGE_DATA_CONF):
        result_df = join(facts_df, facts_df.groupBy("key").count(), ["key"]).agg(
            F.max("count"), count("*"), F.max("text")
        )
        assert result_df.collect()[0][:2] == (30_000, 90_000)
        assert "skew=true" in get_physical_plan(result_df)


def test_time_band_join_balances_skewed_events_across_partitions(spark):
    hour_nanos = 3_600 * 10**9
    anchors_df = spark.range(3_000).selectExpr(
        "id AS anchor", f"id * {hour_nanos // 30} AS start"
    )
    interval_expr = f"if(id % 3 = 0, {hour_nanos // 90_000}, {hour_nanos // 900})"
    events_df = spark.range(90_000).selectExpr(
        "id AS event", f"id * {interval_expr} AS at"
    )

    def measure_skew_and_pair_count(join) -> tuple[float, int]:
        pairs_df = join_time_band(
            anchors_df,
            events_df,
            "start",
            "at",
            timedelta(),
            timedelta(minutes=3),
            join=join,
        )
        partition_stats = (
            pairs_df.groupBy(spark_partition_id())
            .agg(count_distinct("event"), count("*"))
            .collect()
        )
        return max(row[1] for row in partition_stats) / median(
            row[1] for row in partition_stats
        ), sum(row[2] for row in partition_stats)

    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with changed_settings(spark, LARGE_DATA_CONF | no_aqe_conf):
        (baseline_skew, expected_count), (balanced_skew, actual_count) = map(
            measure_skew_and_pair_count, [DataFrame.join, join_crowded]
        )
    assert actual_count == expected_count and balanced_skew < 3 < baseline_skew


def test_bucketed_histories_join_without_shuffle_in_any_spark_session(
    spark, audit, tmp_path
):
    ColocatedHistories(spark, str(tmp_path / "a folder")).write(audit.tables, buckets=4)
    for table in spark.catalog.listTables(pattern="listing_history_*|alloc_history_*"):
        # Simulate an application restart: the catalog entry is dropped but the data files remain.
        spark.sql(f"DROP TABLE {table.name}")
    history_dfs = ColocatedHistories(spark, str(tmp_path / "a folder")).read()
    with changed_settings(spark, LARGE_DATA_CONF):
        for joined_df in (
            compute_article_fill(*history_dfs),
            history_dfs[0].join(history_dfs[1], ["session_id", "gen_art_number"]),
        ):
            assert "Join" in get_physical_plan(
                joined_df
            ) and "Exchange" not in get_physical_plan(joined_df)
    assert [len(df.inputFiles()) for df in history_dfs] == [4, 4]
    assert [*map(values, history_dfs)] == [
        values(audit.tables[name]) for name in ("listing_history", "alloc_history")
    ]


def test_leaf_request_skips_row_groups_using_bloom_filter(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    alloc_df = spark.range(0, 100_000, 2).selectExpr(
        "'S' AS session_id", "'W' AS werks", "id AS gen_art_number"
    )
    warehouse.raw.copies["alloc_history"].overwrite(
        warehouse.raw.prepare("alloc_history", alloc_df)
    )
    leaf_df = leaf_request(warehouse.tables(), "S", "W", 50_001)
    assert count_scanned_rows(leaf_df, tmp_path) == 0
    with changed_settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert count_scanned_rows(leaf_df, tmp_path) > 0


def test_drill_request_triggers_no_spark_jobs(spark, audit):
    with without_jobs(spark):
        drill_request(audit.tables, "S", "store_article", ["TEE", "CLR", "INK", "M"])


def test_daily_distinct_counts_avoid_expand_operator(audit):
    assert "Expand" not in get_physical_plan(
        daily_kpis(audit.tables["alert_history"], TODAY)
    )
