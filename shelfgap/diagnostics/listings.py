"""Listing reports: eligibility, coverage and orphan allocations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lag, lit, struct, when

from shelfgap.functions.columns import alias_columns, all_not_null, totals
from shelfgap.functions.eligibility import (
    OK_CODE,
    eligibility_flag,
    eligibility_reason,
    reason_code,
    reason_name,
)
from shelfgap.functions.sketches import distinct_sketch
from shelfgap.operators.joins import lookup
from shelfgap.operators.reshape import union_all
from shelfgap.silver.scope import Scope

LINE_KEYS = ["session_id", "werks", "gen_art_number"]


def build_eligibility_funnel(listing_df: DataFrame) -> DataFrame:
    """Count rows, stores and articles per session, eligibility flag and reason, with each group's share of session rows."""
    funnel_df = listing_df.groupBy(
        "session_id",
        *alias_columns(elig_flag=eligibility_flag(), elig_reason=eligibility_reason()),
    ).agg(
        *alias_columns(
            row_count="count(*)",
            store_count="count(DISTINCT werks)",
            article_count="count(DISTINCT gen_art_number)",
        )
    )
    session_row_count = F.sum("row_count").over(Window.partitionBy("session_id"))
    return funnel_df.withColumn("session_share", col("row_count") / session_row_count)


def find_newly_blocked_articles(listing_df: DataFrame, scope: Scope) -> DataFrame:
    """Return articles that were eligible at a store in one session and blocked the next time they were listed.

    Rows are first deduplicated to one per session, store and article, which bounds the size of each window partition.
    """
    eligibility_df = (
        scope.rows_of(listing_df)
        .where(all_not_null(*LINE_KEYS))
        .groupBy(*LINE_KEYS)
        .agg(F.min(reason_code()).alias("code"))
        .join(
            scope.with_run_date(scope.sessions.select("session_id", "started_at")),
            "session_id",
        )
    )
    history_window = Window.partitionBy("werks", "gen_art_number").orderBy(
        "started_at", "session_id"
    )
    lagged_df = eligibility_df.withColumn(
        "before", lag(struct("code", "session_id", "run_date")).over(history_window)
    )
    return lagged_df.where(
        (col("before.code") == OK_CODE) & (col("code") != OK_CODE)
    ).select(
        *alias_columns(store="werks"),
        "gen_art_number",
        "session_id",
        "run_date",
        *alias_columns(
            elig_reason=reason_name(col("code")),
            prev_session_id="before.session_id",
            days_between="datediff(run_date, before.run_date)",
        ),
    )


def find_orphan_allocations(alloc_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return allocation lines with no matching listing row in the same session, with the mismatch type in `kind`."""
    combined_df = union_all(
        [
            alloc_df.selectExpr(*LINE_KEYS, "ship_qty", "1 AS alloc_rows"),
            listing_df.select(*LINE_KEYS),
        ]
    )
    unmatched_df = (
        combined_df.groupBy(*LINE_KEYS)
        .agg(
            *totals("alloc_rows", "ship_qty"),
            *alias_columns(listing_rows="count(*) - count(alloc_rows)"),
        )
        .where("alloc_rows > 0")
        .where(expr("listing_rows = 0") | ~all_not_null(*LINE_KEYS))
    )
    listed_stores_df = (
        listing_df.select("session_id", "werks")
        .distinct()
        .withColumn("store_is_listed", lit(True))
    )
    mismatch_kind = (
        when(~all_not_null(*LINE_KEYS), "null_key")
        .when(col("store_is_listed"), "article_not_listed")
        .otherwise("store_not_listed")
    )
    enriched_df = lookup(unmatched_df, listed_stores_df, ["session_id", "werks"])
    return enriched_df.select(
        *LINE_KEYS, "alloc_rows", "ship_qty", mismatch_kind.alias("kind")
    )


def build_daily_coverage_sketches(listing_df: DataFrame, scope: Scope) -> DataFrame:
    """Compute the row count and fixed-size HLL sketches of articles and store-article pairs per day and category."""
    scoped_df = scope.with_run_date(
        scope.rows_of(listing_df).where(
            all_not_null("maj_cat", "werks", "gen_art_number")
        )
    )
    return scoped_df.groupBy("run_date", "maj_cat").agg(
        *alias_columns(
            row_count="count(*)",
            article_sketch=distinct_sketch("gen_art_number"),
            store_article_sketch=distinct_sketch("werks", "gen_art_number"),
        )
    )


def estimate_trailing_coverage(
    sketches_df: DataFrame, as_of: date, windows: Sequence[int]
) -> DataFrame:
    """Estimate coverage per category and trailing window by merging the output of `build_daily_coverage_sketches`."""
    exploded_df = sketches_df.withColumn("window_days", explode(lit(list(windows))))
    in_window_df = exploded_df.where(
        datediff(lit(as_of), "run_date").between(0, col("window_days"))
    )
    return in_window_df.groupBy("window_days", "maj_cat").agg(
        *alias_columns(
            row_count="sum(row_count)",
            articles="hll_sketch_estimate(hll_union_agg(article_sketch))",
            store_articles="hll_sketch_estimate(hll_union_agg(store_article_sketch))",
        )
    )
