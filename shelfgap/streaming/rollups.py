"""Incremental rollups that merge each micro-batch's aggregates into the affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, explode, sequence

from shelfgap.functions.columns import alias_columns, all_not_null, total, totals
from shelfgap.functions.scoring import BUCKET_THRESHOLDS
from shelfgap.functions.time import nanos_to_date
from shelfgap.scratch import materialize
from shelfgap.silver.masters import enrich_sales_with_size
from shelfgap.sources.stored_table import MicroBatchId, StoredTable
from shelfgap.streaming.base import StreamJob

_KPI_COLUMNS = """run_date date, rule_id string, alert_count bigint, total_lost_qty double,
                  total_severity double, max_severity double, critical_count bigint"""


class DailyKpiRollup(StreamJob):
    """Maintains KPIs per day and rule, including alerts that arrive long after their run date."""

    name = "daily_kpis"
    feed = "alert_history"

    KEYS = ("run_date", "rule_id")

    def per_store(self) -> StoredTable:
        """Return the store-level KPI table, which keeps the distinct store count exact across micro-batches."""
        return self.own_table(
            "per_store", f"{_KPI_COLUMNS}, store string", ["run_date"]
        )

    def kpis(self) -> StoredTable:
        """Return the table of KPIs per day and rule."""
        return self.own_table(
            "kpis", f"{_KPI_COLUMNS}, distinct_stores bigint", ["run_date"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(all_not_null("run_date")).select(
            "run_date",
            "rule_id",
            "store",
            *alias_columns(
                alert_count="1L",
                total_lost_qty="lost_qty",
                total_severity="severity",
                max_severity="severity",
                critical_count=f"if(severity > {BUCKET_THRESHOLDS[-1]}, 1L, 0L)",
            ),
        )

    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        per_store_table = self.per_store()
        per_store_table.merge(
            rows,
            lambda df: df.groupBy(*self.KEYS, "store").agg(*_kpi_merge_aggregates()),
            micro_batch,
        )
        by_day_rule = per_store_table.partitions_of(rows).groupBy(*self.KEYS)
        updated_df = by_day_rule.agg(
            *_kpi_merge_aggregates(), *alias_columns(distinct_stores="count(store)")
        )
        self.kpis().overwrite_partitions(updated_df, micro_batch)

    def result(self) -> DataFrame:
        """Return the current KPIs for every day and rule."""
        return self.kpis().read()


def _kpi_merge_aggregates() -> list[Column]:
    sums = totals("alert_count", "total_lost_qty", "total_severity", "critical_count")
    return [*sums, *alias_columns(max_severity="max(max_severity)")]


class TrailingDemandRollup(StreamJob):
    """Maintains sales per store, category and size over the trailing window ending on each audit day."""

    name = "trailing_demand"
    feed = "daily_sales"

    DAYS = 7
    SERIES = ("store_code", "maj_cat", "sz")

    def demand(self) -> StoredTable:
        """Return the table of trailing-window totals."""
        schema = "audit_day date, store_code string, maj_cat string, sz string, sale_rows bigint, demand_qty double"
        return self.own_table("demand", schema, ["audit_day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(all_not_null("store_code", "sales_date"))

    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        # Pre-aggregate by day before exploding each day into its eight windows.
        daily_df = materialize(
            enrich_sales_with_size(rows, self.tables()["product_master"])
            .groupBy(nanos_to_date("sales_date").alias("day"), *self.SERIES)
            .agg(*alias_columns(sale_rows="count(*)", demand_qty=total("sale_qty")))
        )
        windows_df = daily_df.withColumn(
            "audit_day", explode(sequence("day", date_add("day", self.DAYS)))
        ).drop("day")
        self.demand().merge(windows_df, self._summed, micro_batch)

    def _summed(self, windows_df: DataFrame) -> DataFrame:
        return windows_df.groupBy("audit_day", *self.SERIES).agg(
            *totals("sale_rows", "demand_qty")
        )

    def result(self) -> DataFrame:
        """Return the current totals for every window with at least one sale."""
        return self.demand().read()
