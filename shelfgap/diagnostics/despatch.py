"""Track allocated units through the downstream stages: approval, confirmation and delivery order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfgap.functions.columns import (
    alias_columns,
    all_not_null,
    totals,
    zero_fill_columns,
)
from shelfgap.operators.joins import join_crowded, join_time_band
from shelfgap.operators.reshape import union_all
from shelfgap.silver.views import JOB_WINDOW_AFTER_START, JOB_WINDOW_BEFORE_START


def count_approvals_near_sessions(
    sessions_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Count the despatch lines approved around each session's start time, and how many match its session ID."""
    agg_exprs = {
        "line_count": "count(*)",
        "total_qty": "sum(qty)",
        "store_count": "count(DISTINCT st_cd)",
        "own_lines": "count_if(labelled = session_id)",
        "other_lines": "count_if(labelled != session_id)",
        "unlabelled_lines": "count_if(labelled IS NULL)",
    }
    lines_df = pending_df.selectExpr(
        "session_id AS labelled", "st_cd", "qty", "approved_at"
    )
    session_starts_df = sessions_df.select("session_id", "started_at")
    joined_df = join_time_band(
        session_starts_df,
        lines_df,
        "started_at",
        "approved_at",
        JOB_WINDOW_BEFORE_START,
        JOB_WINDOW_AFTER_START,
        join=join_crowded,
    )
    metrics_df = joined_df.groupBy("session_id").agg(*alias_columns(**agg_exprs))
    return (
        sessions_df.select("session_id")
        .join(metrics_df, "session_id", "left")
        .withColumns(zero_fill_columns(*agg_exprs))
    )


def reconcile_despatch_stages(alloc_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Sum units at each stage per session, store and category, and flag the first stage where the quantity drops.

    A despatch line is repeated as it progresses, so lines are deduplicated by taking the maximum of each quantity.
    """
    keys = ["session_id", "store", "maj_cat"]
    shipped_df = alloc_df.selectExpr(
        "session_id", "werks AS store", "maj_cat", "ship_qty AS shipped_qty"
    )
    deduplicated_lines_df = (
        pending_df.where(all_not_null("id"))
        .withColumnRenamed("st_cd", "store")
        .groupBy("id", *keys)
        .agg(
            *alias_columns(
                approved_qty="max(qty)",
                confirmed_qty="max(bdc_qty)",
                ordered_qty="max(do_qty)",
            )
        )
    )
    stage_totals_df = (
        union_all([shipped_df, deduplicated_lines_df])
        .where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*totals("shipped_qty", "approved_qty", "confirmed_qty", "ordered_qty"))
    )
    return stage_totals_df.withColumn(
        "stalled_at",
        expr(
            """CASE WHEN approved_qty < shipped_qty THEN 'approval'
                    WHEN confirmed_qty < approved_qty THEN 'confirmation'
                    WHEN ordered_qty < confirmed_qty THEN 'delivery_order' ELSE 'none' END"""
        ),
    )
