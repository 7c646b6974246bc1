"""Detects category jobs that failed immediately after a successful one, handling arbitrarily late queue rows.

A late job can reveal a regression, or invalidate one by falling between its two jobs. It changes the predecessor of
at most one other job, so each micro-batch reprocesses only the affected weeks and the first job after each. Other
weeks are represented only by their first and last job.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, lead, lit, struct, trunc

from shelfgap.functions.columns import alias_columns, all_not_null
from shelfgap.functions.time import nanos_to_date
from shelfgap.operators.reshape import union_all
from shelfgap.operators.sequences import with_previous_row
from shelfgap.scratch import materialize
from shelfgap.sources.stored_table import MicroBatchId, StoredTable
from shelfgap.streaming.base import StreamJob

_WEEK_KEYS = ("maj_cat", "week")
_ORDER_COLUMNS = ("created_at", "batch_id", "status")
_JOB_SCHEMA = "created_at bigint, batch_id string, status string, ship_qty double"

_FAILED_JOB_KEYS = ["maj_cat", "batch_id", "created_at"]
_JOB_PAIR_KEYS = [*_FAILED_JOB_KEYS, "prev_batch_id", "prev_created_at"]


class QueueRegressionMonitor(StreamJob):
    """Raises, updates and retracts regressions. The active set does not depend on micro-batch boundaries or order.

    Rows with the same category, time, batch and status are deduplicated into one job with the maximum `ship_qty`.
    """

    name = "queue_regressions"
    feed = "majcat_queue"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where(all_not_null("maj_cat", *_ORDER_COLUMNS))
        return valid_df.select(
            "maj_cat",
            *alias_columns(week=trunc(nanos_to_date("created_at"), "week")),
            *_ORDER_COLUMNS,
            "ship_qty",
        )

    def store(self, rows: DataFrame, micro_batch: MicroBatchId) -> None:
        jobs_table = self.own_table(
            "jobs", f"maj_cat string, week date, {_JOB_SCHEMA}", ["week"]
        )
        jobs_table.merge(rows, _deduplicate_jobs, micro_batch)
        affected_df = jobs_table.partitions_of(rows)
        jobs_df = _deduplicate_jobs(
            union_all([affected_df, self._neighbours(affected_df, micro_batch)]),
            is_bystander="every",
        )
        paired_df = with_previous_row(
            jobs_df,
            "maj_cat",
            ["week"],
            _ORDER_COLUMNS,
            carry=[*_ORDER_COLUMNS, "ship_qty"],
        )
        failures_df = paired_df.where("status = 'FAILED' AND is_bystander IS NOT TRUE")
        self._revise(
            materialize(failures_df.select(*_FAILED_JOB_KEYS, "week", "previous")),
            micro_batch,
        )

    def record(self) -> DataFrame:
        """Return every regression ever raised, with the 1-based micro-batch numbers that raised and retracted it."""
        return self._record().read().drop("week")

    def result(self) -> DataFrame:
        """Return the regressions that have not been retracted."""
        return (
            self.record()
            .where("retracted_in IS NULL")
            .select(*_FAILED_JOB_KEYS, "prev_batch_id", "prev_ship_qty")
        )

    def _record(self) -> StoredTable:
        schema = """maj_cat string, batch_id string, created_at bigint, prev_batch_id string, prev_created_at bigint,
                    prev_ship_qty double, raised_in int, retracted_in int, week date"""
        return self.own_table("record", schema, ["week"])

    def _neighbours(
        self, affected_df: DataFrame, micro_batch: MicroBatchId
    ) -> DataFrame:
        """Update each week's stored first and last job, and return the jobs adjacent to the affected weeks.

        Preceding jobs are flagged `is_bystander`: they only provide context, as their own predecessor is unchanged.
        """
        schema = f"maj_cat string, week date, first struct<{_JOB_SCHEMA}>, last struct<{_JOB_SCHEMA}>, is_touched boolean"
        weeks_table = self.own_table("weeks", schema)
        job_struct = struct(*_ORDER_COLUMNS, "ship_qty")
        updates_df = affected_df.select(
            *_WEEK_KEYS,
            *alias_columns(first=job_struct, last=job_struct, is_touched="true"),
        )
        by_week = (
            weeks_table.read()
            .withColumn("is_touched", lit(False))
            .union(updates_df)
            .groupBy(*_WEEK_KEYS)
        )
        boundary_aggs = alias_columns(
            first="min(first)", last="max(last)", is_touched="any(is_touched)"
        )
        weeks_table.overwrite(by_week.agg(*boundary_aggs), micro_batch)

        window = Window.partitionBy("maj_cat").orderBy("week")
        adjacency_flags = {
            "follows": lag("is_touched").over(window),
            "precedes": lead("is_touched").over(window),
        }
        unaffected_df = (
            weeks_table.read().withColumns(adjacency_flags).where("NOT is_touched")
        )
        next_jobs_df = unaffected_df.where("follows").selectExpr(
            *_WEEK_KEYS, "first.*", "false AS is_bystander"
        )
        return next_jobs_df.union(
            unaffected_df.where("precedes").selectExpr(*_WEEK_KEYS, "last.*", "true")
        )

    def _revise(self, failures_df: DataFrame, micro_batch: MicroBatchId) -> None:
        """Update the regression history from the current `previous` job of each reprocessed failure."""
        history_table = self._record()
        batch_number = micro_batch.number + 1
        existing_df = history_table.partitions_of(failures_df)
        is_still_valid = """previous.status = 'DONE' AND previous.batch_id = prev_batch_id
                    AND previous.created_at = prev_created_at"""
        updated_df = existing_df.join(
            failures_df.drop("week"), _FAILED_JOB_KEYS, "left"
        ).withColumns(
            {
                "prev_ship_qty": expr(
                    f"if({is_still_valid}, previous.ship_qty, prev_ship_qty)"
                ),
                "retracted_in": expr(
                    f"coalesce(retracted_in, if(NOT ({is_still_valid}), {batch_number}, NULL))"
                ),
            }
        )
        prev_columns = {
            f"prev_{name}": f"previous.{name}"
            for name in ("batch_id", "created_at", "ship_qty")
        }
        detected_df = failures_df.where("previous.status = 'DONE'").select(
            *_FAILED_JOB_KEYS, "week", *alias_columns(**prev_columns)
        )
        new_df = detected_df.join(existing_df, _JOB_PAIR_KEYS, "left_anti").withColumn(
            "raised_in", lit(batch_number)
        )
        history_table.overwrite_partitions(union_all([updated_df, new_df]), micro_batch)


def _deduplicate_jobs(rows: DataFrame, **merges: str) -> DataFrame:
    agg_exprs = {
        name: f"{agg_function}({name})"
        for name, agg_function in ({"ship_qty": "max"} | merges).items()
    }
    return rows.groupBy(*_WEEK_KEYS, *_ORDER_COLUMNS).agg(*alias_columns(**agg_exprs))
