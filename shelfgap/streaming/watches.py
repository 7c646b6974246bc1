"""Streaming monitors for early warnings between refreshes: hold ratios and the despatch backlog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfgap.detectors.hold_heavy import HoldHeavy
from shelfgap.detectors.stalled_despatch import IS_SETTLED_SQL
from shelfgap.functions.columns import alias_columns, all_not_null, total, totals
from shelfgap.functions.time import nanos_to_timestamp
from shelfgap.silver.scope import Scope
from shelfgap.sources.despatch_lines import id_block
from shelfgap.sources.stored_table import MicroBatchId, StoredTable
from shelfgap.streaming.base import StreamJob


class HoldRatioMonitor(StreamJob):
    """Track running hold ratios per session and category. The aggregates are small enough for Spark's state store."""

    name = "hold_ratio"
    feed = "alloc_history"
    output_mode = "update"

    KEYS = ("session_id", "maj_cat")
    FOLD_EVERY = 32

    def quantities(self) -> StoredTable:
        """Return the changelog of totals updated by each micro-batch. The latest row per key is the current one."""
        schema = "session_id string, maj_cat string, ship_qty double, hold_qty double, delivery bigint"
        return self.own_table("changed_quantities", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where(all_not_null(*self.KEYS))
            .groupBy(*self.KEYS)
            .agg(*totals("ship_qty", "hold_qty"))
        )

    def store(self, rows: DataFrame, batch_id: MicroBatchId) -> None:
        # Do not skip a replayed micro-batch: Spark only commits its state when the rows are consumed.
        # Replays are safe because the rows are running totals, not increments.
        table = self.quantities()
        table.append(rows.withColumn("delivery", lit(batch_id.number)))
        if (batch_id.number + 1) % self.FOLD_EVERY == 0:
            table.overwrite(self._latest(table.read()))

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        latest = expr("max(struct(delivery, ship_qty, hold_qty)) AS latest")
        return (
            changelog_df.groupBy(*self.KEYS).agg(latest).select(*self.KEYS, "latest.*")
        )

    def result(self) -> DataFrame:
        """Return hold ratios for known sessions. Joining at read time keeps rows that arrive before their session."""
        dated_df = Scope(self.tables()["listing_sessions"]).with_run_date(
            self._latest(self.quantities().read())
        )
        return HoldHeavy().rated(
            dated_df.select(*self.KEYS, "run_date", "ship_qty", "hold_qty")
        )


class DespatchBacklogWatch(StreamJob):
    """Track open despatch lines per store. Once any micro-batch marks a line as settled, it stays settled."""

    name = "despatch_backlog"
    feed = "pending_allocs"

    def lines(self) -> StoredTable:
        """Return the state table of all despatch lines seen so far."""
        schema = "id bigint, st_cd string, settled boolean, qty bigint, approved_at bigint, id_block int"
        return self.own_table("lines", schema, ["id_block"])

    def backlog(self) -> StoredTable:
        """Return the table of totals per store and id block, so a micro-batch recomputes only affected partitions."""
        schema = """st_cd string, open_lines bigint, settled_lines bigint, open_qty bigint,
                    oldest_open_at timestamp_ntz, id_block int"""
        return self.own_table("backlog", schema, ["id_block"])

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.where(all_not_null("id", "st_cd"))
        return valid_df.select(
            "id",
            "st_cd",
            *alias_columns(settled=IS_SETTLED_SQL),
            "qty",
            "approved_at",
            id_block(),
        )

    def store(self, rows: DataFrame, batch_id: MicroBatchId) -> None:
        lines_table = self.lines()
        lines_table.merge(rows, _aggregate_line_states, batch_id)
        by_store_and_block = lines_table.partitions_of(rows).groupBy(
            "st_cd", "id_block"
        )
        backlog_df = by_store_and_block.agg(
            *alias_columns(
                open_lines="count_if(NOT settled)",
                settled_lines="count_if(settled)",
                open_qty=total("if(settled, 0, qty)"),
                oldest_open_at=nanos_to_timestamp(
                    "min(if(settled, NULL, approved_at))"
                ),
            )
        )
        self.backlog().overwrite_partitions(backlog_df, batch_id)

    def result(self) -> DataFrame:
        """Return each store's open and settled line counts, open quantity and oldest open approval time."""
        by_store = self.backlog().read().groupBy("st_cd")
        return by_store.agg(
            *totals("open_lines", "settled_lines", "open_qty"),
            *alias_columns(oldest_open_at="min(oldest_open_at)"),
        )


def _aggregate_line_states(rows: DataFrame) -> DataFrame:
    max_exprs = {name: f"max({name})" for name in ("settled", "qty", "approved_at")}
    return rows.groupBy("id", "st_cd", "id_block").agg(*alias_columns(**max_exprs))
