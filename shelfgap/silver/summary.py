"""Listing and allocation metrics per session, store and category, which are the input to most rules.

Row-level metrics use the same column names and are aggregated by sum, min or max. A step that needs only
listings or only allocations can therefore accept either row-level data or the much smaller summary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfgap.functions.columns import alias_columns, all_not_null, total, totals
from shelfgap.functions.eligibility import is_eligible, with_eligibility
from shelfgap.operators.reshape import union_all
from shelfgap.operators.sizing import estimate_task_count

GRAIN = ["session_id", "werks", "maj_cat"]
# Sorting is fastest when the leading key has high cardinality.
ARTICLE_KEYS = ["gen_art_number", "session_id"]

# Maps allocation metrics to their names once attributed to the category under which the store lists the article.
OUTPUT_COLUMN_NAMES = {
    "ship_qty": "shipped_qty",
    "alloc_qty": "alloc_qty_total",
    "ok_rows": "alloc_rows_ok",
    "skipped_rows": "alloc_rows_skipped",
    "alloc_rows": "alloc_rows_total",
}

_MIN_MAX_AGGREGATES = {
    "mj_req": "max",
    "st_rank": "max",
    "lowest_rank": "min",
    "eligible_article": "max",
}


def select_listing_metrics(listing: DataFrame) -> DataFrame:
    """Select row-level listing metrics."""
    return with_eligibility(listing).select(
        *GRAIN,
        "gen_art_number",
        "mj_req",
        "st_rank",
        *alias_columns(
            listed_rows="1",
            eligible_rows=when(is_eligible(), 1),
            eligible_article=when(is_eligible(), col("gen_art_number")),
            summed_req="mj_req",
            lowest_rank="st_rank",
            rank_sum="double(st_rank)",
            ranked_rows="int(st_rank IS NOT NULL)",
        ),
    )


def select_allocation_metrics(alloc: DataFrame) -> DataFrame:
    """Select row-level allocation metrics, keyed by the allocation's own category."""
    return alloc.select(
        *GRAIN,
        "gen_art_number",
        *alias_columns(
            **{
                name: f"coalesce({name}, 0)"
                for name in ("ship_qty", "hold_qty", "alloc_qty")
            },
            positive_qty="if(ship_qty > 0, ship_qty, NULL)",
            alloc_rows="1",
            ok_rows="if(alloc_status IN ('ALLOCATED', 'PARTIAL'), 1, 0)",
            skipped_rows="if(alloc_status = 'SKIPPED', 1, 0)",
        ),
    )


def store_figures(listing: DataFrame, alloc: DataFrame) -> DataFrame:
    """Aggregate both tables per session, store and category, omitting the summary's article-level metrics."""
    metrics = union_all(
        [select_listing_metrics(listing), select_allocation_metrics(alloc)]
    )
    return metrics.groupBy(*GRAIN).agg(*_merge_aggregates(metrics))


def article_shipments(listing: DataFrame, alloc: DataFrame) -> DataFrame:
    """Compute only the summary's `article_ship_qty`, per session, article and category in which it is listed."""
    num_partitions = estimate_task_count(listing, alloc)
    shipped = (
        alloc.repartition(num_partitions, *ARTICLE_KEYS)
        .groupBy(*ARTICLE_KEYS)
        .agg(*alias_columns(article_ship_qty=total("ship_qty")))
    )
    return (
        listing.select(*ARTICLE_KEYS, "maj_cat")
        .repartition(num_partitions, *ARTICLE_KEYS)
        .distinct()
        .join(shipped, ARTICLE_KEYS)
    )


def aggregate_category_allocations(metrics: DataFrame) -> DataFrame:
    """Aggregate units, rows, stores and articles per session and category.

    Accepts either the output of `select_allocation_metrics` or the session summary.
    """
    if "allocated_articles" in metrics.columns:
        counts = alias_columns(
            store_count="count(werks)", gen_art_count=total("allocated_articles")
        )
    else:
        counts = alias_columns(
            store_count="count(DISTINCT werks)",
            gen_art_count="count(DISTINCT gen_art_number)",
        )
    sums = totals("ship_qty", "hold_qty", "alloc_qty", "alloc_rows")
    return metrics.groupBy("session_id", "maj_cat").agg(*sums, *counts)


def session_summary(listing: DataFrame, alloc: DataFrame) -> DataFrame:
    """Aggregate listing and allocation metrics per session, store and category in one pass over each table.

    A table's metrics are null where it has no rows. Also adds the `OUTPUT_COLUMN_NAMES` metrics, and two that are
    meaningful only when summed over a session's stores: `allocated_articles`, and `article_ship_qty`, the units
    shipped of the articles that any store lists in the category.
    Rows are pre-aggregated, so the windows see one row per article, store and category despite any duplicates.
    Input rows are counted first, so that larger tables get more tasks rather than larger ones.
    """
    metrics = union_all(
        [select_listing_metrics(listing), select_allocation_metrics(alloc)]
    )
    article_metrics = (
        metrics.repartition(estimate_task_count(metrics), *ARTICLE_KEYS)
        .groupBy(*GRAIN, "gen_art_number")
        .agg(*_merge_aggregates(metrics))
    )

    def is_first_store(count_column: str) -> Column:
        """Flag the lowest store with a positive `count_column`, so each article counts once per category."""
        store = when(col(count_column) > 0, struct("werks"))
        return all_not_null(*ARTICLE_KEYS) & (
            store == F.min(store).over(Window.partitionBy(*ARTICLE_KEYS, "maj_cat"))
        )

    is_listed = all_not_null(*ARTICLE_KEYS, "werks", "listed_rows")
    base_window = Window.partitionBy(*ARTICLE_KEYS).orderBy("werks")
    store_window = base_window.rangeBetween(Window.currentRow, Window.currentRow)
    article_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributed = article_metrics.withColumns(
        {
            output_name: when(is_listed, F.sum(metric).over(store_window))
            for metric, output_name in OUTPUT_COLUMN_NAMES.items()
        }
        | {
            "article_ship_qty": when(
                is_first_store("listed_rows"), F.sum("ship_qty").over(article_window)
            ),
            "allocated_articles": when(is_first_store("alloc_rows"), 1),
        }
    )
    return attributed.groupBy(*GRAIN).agg(*_merge_aggregates(attributed))


def _merge_aggregates(metrics: DataFrame) -> list[Column]:
    metric_names = metrics.drop(*GRAIN, "gen_art_number").columns
    return alias_columns(
        **{
            name: f"{_MIN_MAX_AGGREGATES.get(name, 'sum')}({name})"
            for name in metric_names
        }
    )
