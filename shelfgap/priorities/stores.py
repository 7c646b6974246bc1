"""Store priorities derived from the ranks in the listing history. A lower rank means a higher priority.

Every function pre-aggregates the listing by store, so a store with many rows does not cause skew.
Rows with a null store code count as one extra store when computing rank bounds, except for R10.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shelfgap.functions.columns import alias_columns, all_not_null, total, totals
from shelfgap.functions.scoring import coalesce_priority, scaled_priority
from shelfgap.silver.summary import select_listing_metrics


def session_rank_figures(metrics_df: DataFrame) -> DataFrame:
    """Compute rank statistics per session and store.

    Returns `mean_rank`, that mean scaled within the session as `r4_priority`, and the session's
    `best_rank` and `worst_rank`, the bounds R1 uses to scale individual ranks.

    `metrics_df` is the output of `select_listing_metrics`, or a summary of it.
    """
    mean_rank_expr = "try_divide(sum(rank_sum), sum(ranked_rows))"
    store_ranks_df = metrics_df.groupBy("session_id", "werks").agg(
        *alias_columns(
            mean_rank=mean_rank_expr, lowest="min(lowest_rank)", highest="max(st_rank)"
        )
    )
    session_window = Window.partitionBy("session_id")
    with_bounds_df = store_ranks_df.withColumns(
        {
            "best_rank": F.min("lowest").over(session_window),
            "worst_rank": F.max("highest").over(session_window),
            "best_mean": F.min("mean_rank").over(session_window),
            "worst_mean": F.max("mean_rank").over(session_window),
        }
    )
    return with_bounds_df.select(
        "session_id",
        "werks",
        "mean_rank",
        "best_rank",
        "worst_rank",
        scaled_priority("mean_rank", "best_mean", "worst_mean").alias("r4_priority"),
    )


def session_store_priority(listing_df: DataFrame) -> DataFrame:
    """Compute the R1 and R4 priorities per session, store and category."""
    category_ranks_df = (
        listing_df.where(all_not_null("session_id", "werks"))
        .groupBy("session_id", "werks", "maj_cat")
        .agg(*alias_columns(st_rank="max(st_rank)"))
    )
    return category_ranks_df.join(
        session_rank_figures(select_listing_metrics(listing_df)),
        ["session_id", "werks"],
    ).select(
        "session_id",
        *alias_columns(store="werks"),
        "maj_cat",
        "st_rank",
        scaled_priority("st_rank", "best_rank", "worst_rank").alias("r1_priority"),
        "mean_rank",
        "r4_priority",
    )


def store_history(listing_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the full listing history into rank and requirement totals per store and category.

    All long-term priorities derive from this, so the history is scanned once. `extra_keys` adds grouping columns.
    """
    return listing_df.groupBy(*extra_keys, "werks", "maj_cat").agg(
        *alias_columns(
            rank_sum="sum(double(st_rank))",
            ranked_rows="count(st_rank)",
            nonzero_ranked_rows="count_if(st_rank != 0)",
            requirement=total("mj_req"),
        )
    )


def merge_store_histories(partial_aggs_df: DataFrame) -> DataFrame:
    """Merge partial `store_history` aggregates into one row per store and category."""
    group_keys = ["werks", "maj_cat"]
    return partial_aggs_df.groupBy(*group_keys).agg(
        *totals(*partial_aggs_df.drop(*group_keys).columns)
    )


def global_store_priority(history_df: DataFrame) -> DataFrame:
    """Scale each store's mean rank from `store_history` across all stores, for R2 and (excluding rank 0) R10."""
    mean_ranks_df = history_df.groupBy("werks").agg(
        *alias_columns(
            mean_rank="try_divide(sum(rank_sum), sum(ranked_rows))",
            mean_nonzero_rank="try_divide(sum(rank_sum), sum(nonzero_ranked_rows))",
        )
    )
    bounds_df = mean_ranks_df.agg(
        struct(
            *alias_columns(
                best="min(mean_rank)",
                worst="max(mean_rank)",
                best_nonzero="min(mean_nonzero_rank) FILTER (WHERE werks IS NOT NULL)",
                worst_nonzero="max(mean_nonzero_rank) FILTER (WHERE werks IS NOT NULL)",
            )
        )
    )
    return (
        mean_ranks_df.where(all_not_null("werks"))
        .withColumn("bounds", bounds_df.scalar())
        .select(
            *alias_columns(
                store="werks",
                mean_rank="mean_rank",
                r2_priority=scaled_priority("mean_rank", "bounds.best", "bounds.worst"),
                mean_nonzero_rank="mean_nonzero_rank",
                r10_priority=scaled_priority(
                    "mean_nonzero_rank", "bounds.best_nonzero", "bounds.worst_nonzero"
                ),
            )
        )
    )


def weighted_category_priority(
    history_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Compute each store's mean `priority` over its categories in `store_history`, weighted by requirement."""
    with_priority_df = (
        history_df.where(all_not_null("werks"))
        .join(categories_df.select("maj_cat", "priority"), "maj_cat", "left")
        .withColumn("value", coalesce_priority("priority"))
    )
    return with_priority_df.groupBy(*alias_columns(store="werks")).agg(
        *alias_columns(
            total_weight="sum(requirement)",
            priority=coalesce_priority(
                "try_divide(sum(requirement * value), sum(requirement))"
            ),
        )
    )
