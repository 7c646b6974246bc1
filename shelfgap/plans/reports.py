"""Summary reports on the tables written by the jobs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from shelfgap.alerts.table import aggregate_alert_totals
from shelfgap.functions.columns import alias_columns, total, zero_fill_columns
from shelfgap.functions.time import nanos_to_timestamp, timestamp_ntz_literal
from shelfgap.operators.reshape import create_small_dataframe, union_all
from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import run_concurrently
from shelfgap.silver.kept import HISTORY_TABLES
from shelfgap.sources.clustering import LAYOUTS, with_layout_keys
from shelfgap.sources.landing import LOADED_AT, UNDECLARED
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.schemas import DAY

# The date or timestamp column used to measure each view's freshness.
VIEW_TIME_COLUMNS = {
    "silver_sessions": "started_at",
    "silver_session_majcat": "majcat_created_at",
    "silver_listing": "parked_at",
    "silver_alloc": "run_date",
    "silver_requirement": "last_upload_at",
    "silver_pending": "approved_at",
    "silver_dc_stock": "snapshot_date",
}


def build_view_report(spark: SparkSession, root: str) -> DataFrame:
    """Return each view's row count, dated row count and latest timestamp, opening the warehouse from `root` alone."""
    warehouse = Warehouse(spark, root)
    return union_all(
        warehouse.table(name).agg(
            *alias_columns(
                view_name=lit(name),
                row_count="count(*)",
                dated_rows=f"count({time_col})",
            ),
            F.max(time_col).cast("timestamp_ntz").alias("latest_at"),
        )
        for name, time_col in VIEW_TIME_COLUMNS.items()
    )


def build_cycle_report(warehouse: Warehouse, started_at: datetime) -> DataFrame:
    """Return stored alert totals per session and rule, flagging sessions `reloaded` since `started_at`."""
    is_reloaded = col(LOADED_AT) >= timestamp_ntz_literal(started_at)
    reloaded_df = union_all(
        warehouse.raw.copies[name].read().where(is_reloaded).select("session_id")
        for name in HISTORY_TABLES
    )
    totals_df = aggregate_alert_totals(warehouse.alerts.read(), "session_id", "rule_id")
    flagged_df = totals_df.join(
        reloaded_df.distinct().withColumn("reloaded", lit(True)), "session_id", "left"
    )
    return flagged_df.select(
        *totals_df.columns[:2],
        *alias_columns(reloaded="reloaded IS TRUE"),
        *totals_df.columns[2:],
    )


def build_mart_report(warehouse: Warehouse) -> DataFrame:
    """Return current metrics per mart and day, including counts of rows, underlying alerts and rows with a store name."""
    top_alert_aggs = {
        "named_rows": "count(store_name)",
        "best_rank": "min(severity_rank)",
    }
    metric_specs = {
        "mart_alerts_top": ("run_date", "1L", "severity", top_alert_aggs),
        "mart_daily_rollup": ("run_date", "all_alert_count", "all_total_severity", {}),
        "mart_drill_session": (
            "last_run_date",
            "alert_count",
            "total_severity",
            {"named_rows": top_alert_aggs["named_rows"]},
        ),
    }

    def summarize_mart(name: str) -> DataFrame:
        date_col, count_expr, severity_col, extra_aggs = metric_specs[name]
        grouped = warehouse.table(name).groupBy(
            *alias_columns(mart_name=lit(name), run_date=date_col)
        )
        return grouped.agg(
            *alias_columns(
                row_count="count(*)",
                alert_count=total(count_expr),
                total_severity=total(severity_col),
                **extra_aggs,
            )
        )

    return union_all(run_concurrently(warehouse.spark, summarize_mart, metric_specs))


def build_column_report(raw: RawLayer) -> DataFrame:
    """Profile each declared and undeclared source column in the raw layer: type, non-null count and max (bigint only)."""

    def profile_table(table_name: str) -> DataFrame:
        raw_df = raw.copies[table_name].read()
        declared_df = raw_df.drop(LOADED_AT, UNDECLARED, DAY)
        column_stats = [
            struct(
                *alias_columns(
                    column_name=lit(name.lower()),
                    data_type=lit(dtype),
                    filled_rows=f"count({name})",
                ),
                *alias_columns(
                    highest=f"max({name})" if dtype == "bigint" else "bigint(NULL)"
                ),
            )
            for name, dtype in declared_df.dtypes
        ]
        declared_stats_df = declared_df.agg(
            array(*column_stats).alias("columns")
        ).select(inline("columns"))
        undeclared_df = raw_df.select(
            explode(col(UNDECLARED).cast("map<string, variant>"))
        )
        undeclared_stats_df = undeclared_df.groupBy(
            *alias_columns(column_name="lower(key)")
        ).agg(
            *alias_columns(
                data_type="replace(lower(schema_of_variant_agg(value)), 'void', 'string')",
                filled_rows="count(string(value))",
                highest="max(if(schema_of_variant(value) = 'BIGINT', bigint(value), NULL))",
            )
        )
        return declared_stats_df.unionByName(undeclared_stats_df).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(map(profile_table, raw.copies))


def build_layout_report(warehouse: Warehouse) -> DataFrame:
    """Return each large table's row count, number of distinct clustering key pairs, and watermark."""
    tables = warehouse.tables()
    counts_df = union_all(
        with_layout_keys(tables, name)
        .groupBy(*layout)
        .count()
        .agg(
            *alias_columns(
                table_name=lit(name),
                row_count="coalesce(sum(count), 0)",
                key_pairs="count(*)",
            )
        )
        for name, layout in LAYOUTS.items()
    )
    watermarks_df = warehouse.raw.watermarks.read().withColumn(
        "watermark", nanos_to_timestamp("watermark_nanos")
    )
    return counts_df.join(
        watermarks_df.select("table_name", "watermark"), "table_name", "left"
    )


def build_rule_report(alerts: DataFrame, errors: Mapping[str, str | None]) -> DataFrame:
    """Return the status (ok, failed or skipped) and alert totals of each rule that ran or has stored alerts."""
    runs_df = create_small_dataframe(
        alerts.sparkSession, errors.items(), "rule_id string, error string"
    )
    rules_df = aggregate_alert_totals(alerts, "rule_id").join(
        runs_df.withColumn("ran", lit(True)), "rule_id", "full"
    )
    metrics = zero_fill_columns("alert_count", "total_lost_qty", "total_severity")
    status_expr = "CASE WHEN error IS NOT NULL THEN 'failed' WHEN ran THEN 'ok' ELSE 'skipped' END"
    return rules_df.select(
        "rule_id",
        *alias_columns(status=status_expr),
        "error",
        *alias_columns(**metrics),
    )
