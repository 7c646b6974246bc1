"""Allocator health reports: category job failures, session total reconciliation and skipped allocations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, unix_date, when

from shelfgap.detectors.category_regression import (
    CAUSE_PHRASES,
    EXCERPT_LENGTH,
    PERSISTENT_ATTEMPTS,
)
from shelfgap.functions.columns import (
    alias_columns,
    all_not_null,
    total,
    zero_fill_columns,
)
from shelfgap.functions.text import classify_text
from shelfgap.functions.time import nanos_to_timestamp
from shelfgap.silver.views import conform_sessions, join_sessions_to_jobs


def summarize_failure_causes(queue_df: DataFrame) -> DataFrame:
    """Count failed jobs per category and cause, with their total duration and a sample error message."""
    cause = coalesce(
        classify_text("error_msg", CAUSE_PHRASES),
        when(col("attempts") >= PERSISTENT_ATTEMPTS, "persistent"),
        expr("if(error_msg IS NULL, 'no_message', 'other')"),
    )
    failed_df = queue_df.where("status = 'FAILED'")
    return failed_df.groupBy("maj_cat", cause.alias("cause")).agg(
        *alias_columns(
            failures="count(*)",
            lost_seconds=total("duration_sec"),
            last_created_at=nanos_to_timestamp("max(created_at)"),
            sample_message=f"left(min(error_msg), {EXCERPT_LENGTH})",
        )
    )


def compute_trailing_success_rates(
    sessions_df: DataFrame, queue_df: DataFrame, days: int = 7
) -> DataFrame:
    """Compute job counts and success rate per category and run date, over that date and the preceding `days` days."""
    count_exprs = {
        "runs": "count(*)",
        "done": "count_if(majcat_status = 'DONE')",
        "failed": "count_if(majcat_status = 'FAILED')",
    }
    jobs_df = join_sessions_to_jobs(
        sessions_df, queue_df.where(all_not_null("maj_cat"))
    )
    daily_counts_df = jobs_df.groupBy("maj_cat", "run_date").agg(
        *alias_columns(**count_exprs)
    )
    trailing_window = (
        Window.partitionBy("maj_cat")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-days, 0)
    )
    trailing_counts_df = daily_counts_df.withColumns(
        {name: F.sum(name).over(trailing_window) for name in count_exprs}
    )
    return trailing_counts_df.withColumn("success_rate", expr("done / runs"))


def reconcile_session_totals(sessions_df: DataFrame, alloc_df: DataFrame) -> DataFrame:
    """Compare the totals the allocator reported for each session with the totals of the rows it wrote.

    A positive `missing_rows` means the load is incomplete and the session should be reloaded.
    """
    written_df = alloc_df.groupBy("session_id").agg(
        *alias_columns(
            written_rows="count(*)",
            written_majcats="count(DISTINCT maj_cat)",
            written_ship_qty="sum(ship_qty)",
            written_hold_qty="sum(hold_qty)",
        )
    )
    reported_df = conform_sessions(sessions_df).select(
        "session_id",
        "run_date",
        "status",
        *alias_columns(
            reported_rows="alloc_rows",
            reported_majcats="majcat_count",
            reported_ship_qty="ship_qty_total",
            reported_hold_qty="hold_qty_total",
        ),
    )
    joined_df = reported_df.join(written_df, "session_id", "left").withColumns(
        zero_fill_columns(*written_df.columns[1:])
    )
    return joined_df.withColumn("missing_rows", expr("reported_rows - written_rows"))


def find_frequent_skips(alloc_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the articles, stores and vendors that account for at least `min_share` of skipped allocation rows.

    Partial aggregation before the shuffle makes exact counts only slightly more expensive than a sketch.
    """
    skip_counts_df = (
        alloc_df.where("alloc_status = 'SKIPPED'")
        .selectExpr(
            "string(gen_art_number) AS article", "werks AS store", "m_vnd_cd AS vendor"
        )
        .unpivot([], None, "kind", "subject")
        .where(all_not_null("subject"))
        .groupBy("kind", "subject")
        .agg(*alias_columns(skipped_rows="count(*)"))
    )
    # Safe to broadcast: one row per kind (article, store, vendor).
    kind_totals_df = skip_counts_df.groupBy("kind").agg(
        *alias_columns(total_rows="sum(skipped_rows)")
    )
    return skip_counts_df.join(broadcast(kind_totals_df), "kind").where(
        expr("skipped_rows / total_rows") >= min_share
    )
