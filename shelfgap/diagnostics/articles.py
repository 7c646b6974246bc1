"""Article fill metrics per session, aggregated across all stores."""

from pyspark.sql import DataFrame

from shelfgap.functions.columns import (
    alias_columns,
    all_not_null,
    total,
    totals,
    zero_fill_columns,
)
from shelfgap.silver.summary import ARTICLE_KEYS


def compute_article_fill(listing_df: DataFrame, alloc_df: DataFrame) -> DataFrame:
    """Compare listed stores and required units with shipments to all stores, per session and article.

    `outcome` is unlisted or unallocated when one side of the join is missing, otherwise filled, short or unshipped.
    No shuffle is needed when the inputs are the bucketed tables from `ColocatedHistories`.
    """
    listing_totals_df = (
        listing_df.where(all_not_null(*ARTICLE_KEYS))
        .groupBy(*ARTICLE_KEYS)
        .agg(
            *alias_columns(
                listed_stores="count(DISTINCT werks)", required_qty=total("opt_req")
            )
        )
    )
    alloc_totals_df = (
        alloc_df.where(all_not_null(*ARTICLE_KEYS))
        .groupBy(*ARTICLE_KEYS)
        .agg(
            *alias_columns(
                served_stores="count(DISTINCT if(ship_qty > 0, werks, NULL))"
            ),
            *totals("ship_qty", "hold_qty")
        )
    )
    outcome_sql = """CASE WHEN listed_stores IS NULL THEN 'unlisted' WHEN served_stores IS NULL THEN 'unallocated'
                      WHEN ship_qty >= required_qty THEN 'filled' WHEN ship_qty > 0 THEN 'short' ELSE 'unshipped' END"""
    joined_df = listing_totals_df.join(alloc_totals_df, ARTICLE_KEYS, "full")
    return joined_df.select(
        *ARTICLE_KEYS,
        *alias_columns(
            **zero_fill_columns(*joined_df.drop(*ARTICLE_KEYS).columns),
            outcome=outcome_sql
        )
    )
