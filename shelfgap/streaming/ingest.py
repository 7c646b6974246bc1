"""Streaming jobs that ingest into the raw layer, including one that also refreshes the alerts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from shelfgap.alerts.table import aggregate_alert_totals
from shelfgap.audit import Audit
from shelfgap.files import VersionedTextFile
from shelfgap.functions.columns import alias_columns, all_not_null, total
from shelfgap.functions.time import (
    day_start_nanos,
    nanos_to_date,
    nanos_to_micros,
    nanos_to_timestamp,
)
from shelfgap.operators.sizing import use_small_splits
from shelfgap.plans.jobs import refresh
from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import utc_now
from shelfgap.scratch import materialize
from shelfgap.sources.schemas import TABLE_SPECS
from shelfgap.sources.stored_table import MicroBatchId, StoredTable
from shelfgap.sources.tables import Tables
from shelfgap.streaming.base import StreamJob


class RawIngest(StreamJob):
    """Appends every incoming row, with a load timestamp, to the feed's raw table."""

    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        raw = self.warehouse.raw
        raw.copies[self.feed].append(raw.prepare(self.feed, rows), micro_batch)

    def ingested(self) -> DataFrame:
        """Read the feed's raw table."""
        return self.warehouse.raw.read(self.feed)


class ListingIngest(RawIngest):
    """Ingests listing files as is, including late and duplicate rows.

    The rows are wide, so large micro-batches are sorted within each task and written without a shuffle.
    """

    name = "listing"
    feed = "listing_history"

    def start(
        self, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        with use_small_splits(self.spark):
            return super().start(every, max_files)

    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        raw = self.warehouse.raw
        raw.copies[self.feed].append_files(raw.prepare(self.feed, rows), micro_batch)

    def result(self) -> DataFrame:
        """Summarize the ingested rows per session."""
        by_session = self.ingested().groupBy("session_id")
        return by_session.agg(
            *alias_columns(
                row_count="count(*)",
                store_count="count(DISTINCT werks)",
                total_opt_req=total("opt_req"),
                last_parked_at=nanos_to_timestamp("max(parked_at)"),
            )
        )


class SalesIngest(RawIngest):
    """Ingests sales rows, dropping exact duplicates no matter how late they arrive.

    Each micro-batch is deduplicated against only the stored day partitions that it has rows for.
    """

    name = "sales"
    feed = "daily_sales"

    KEY = ("store_code", "article_number", "sales_date")

    def rejects(self) -> StoredTable:
        """Return the quarantine table for rows with a null store, variant or date."""
        return self.own_table("rejects", TABLE_SPECS[self.feed].schema)

    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        self.rejects().append(rows.where(~all_not_null(*self.KEY)), micro_batch)
        super().store(self.unseen(rows.where(all_not_null(*self.KEY))), micro_batch)

    def unseen(self, sales_df: DataFrame) -> DataFrame:
        """Return the distinct rows of `sales_df` that are not already stored."""
        raw = self.warehouse.raw
        return sales_df.subtract(
            raw.copies[self.feed]
            .partitions_of(raw.prepare(self.feed, sales_df))
            .select(sales_df.columns)
        )

    def result(self) -> DataFrame:
        """Return the row count, net quantity and number of returns per store and day."""
        by_store_day = self.ingested().groupBy(
            "store_code", nanos_to_date("sales_date").alias("sales_day")
        )
        return by_store_day.agg(
            *alias_columns(
                row_count="count(*)",
                net_qty=total("sale_qty"),
                return_rows="count_if(sale_qty < 0)",
            )
        )


class WatermarkedSalesIngest(SalesIngest):
    """Like `SalesIngest`, but deduplicates recent rows in the state store without reading stored data.

    The state store holds the latest `days` days of rows and evicts older ones as the watermark advances, so state is
    bounded. Spark would drop rows that arrive behind the watermark, so those bypass the state store and are
    deduplicated against their stored day partitions. Do not change `days` while reusing the same checkpoint.
    """

    name = "watermarked_sales"
    settings = {
        # RocksDB keeps state on the executors' disks and checkpoints only the changelog.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        tables: Tables | None = None,
        days: int = 3,
    ):
        super().__init__(warehouse, landing, tables)
        self.days = days

    def transform(self, stream_df: DataFrame) -> DataFrame:
        deduplicated_df = (
            stream_df.where(all_not_null(*self.KEY))
            .withColumn("sold_at", timestamp_micros(nanos_to_micros("sales_date")))
            .withWatermark("sold_at", f"{self.days} days")
            .dropDuplicatesWithinWatermark(stream_df.columns)
        )
        return deduplicated_df.selectExpr(
            *stream_df.columns, "true AS via_state"
        ).union(stream_df.selectExpr("*", "false"))

    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        is_recent = all_not_null(*self.KEY) & (
            col("sales_date") >= day_start_nanos(self._remembered_from(micro_batch))
        )
        super().store(
            materialize(rows.where(col("via_state") == is_recent)), micro_batch
        )

    def unseen(self, sales_df: DataFrame) -> DataFrame:
        recent_df, late_df = (
            sales_df.where(predicate).drop("via_state")
            for predicate in ("via_state", "NOT via_state")
        )
        return recent_df.union(super().unseen(late_df))

    def _remembered_from(self, micro_batch: MicroBatchId) -> date:
        """Return the first day from which the state store covers every stored row.

        This is after both the watermark, which starts in 1970, and all data stored before the state was initialized.
        """
        stored_days = [
            name
            for name in self.warehouse.raw.copies[self.feed].partitions()
            if name[0].isdigit()
        ]
        latest_day = max(["1970-01-01", *stored_days])
        initial_day_file = VersionedTextFile(
            self.spark, f"{self._root}/newest_day_at_start/{micro_batch.stream}"
        )
        if not initial_day_file.last_number():
            initial_day_file.update(latest_day)
        cutoff_day = max(
            date.fromisoformat(initial_day_file.read()),
            date.fromisoformat(latest_day) - timedelta(self.days),
        )
        return cutoff_day + timedelta(1)


class AlertRefresh(RawIngest):
    """Ingests allocations and refreshes all alerts and marts as of `as_of` after each micro-batch.

    New rows change the category priorities, and therefore every severity, and may invalidate an alert. Each
    rule's entire scope is therefore overwritten, reusing the stored gaps of unchanged sessions. `as_of`
    defaults to the current UTC date.
    """

    name = "alerts"
    feed = "alloc_history"

    def __init__(
        self,
        warehouse: Warehouse,
        landing: str,
        tables: Tables | None = None,
        as_of: date | None = None,
    ):
        super().__init__(warehouse, landing, tables)
        self.as_of = as_of

    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        super().store(rows, micro_batch)
        as_of = self.as_of or utc_now().date()
        if self._tables is None:
            audit = self.warehouse.audit(as_of, by_content=False)
        else:
            audit = Audit(self._tables.replacing(alloc_history=self.ingested()), as_of)
        refresh(self.warehouse, audit)

    def result(self) -> DataFrame:
        """Return the stored alerts' totals per rule and session."""
        return aggregate_alert_totals(
            self.warehouse.alerts.read(), "rule_id", "session_id"
        )
