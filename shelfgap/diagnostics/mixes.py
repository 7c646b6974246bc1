"""Detailed reports on size mixes, attribute shares and caps, including those that did not raise an alert."""

from pyspark.sql import DataFrame

from shelfgap.audit import Audit
from shelfgap.detectors.attribute_mix_drift import compare_attribute_shares
from shelfgap.detectors.binding_cap import compute_capped_demand
from shelfgap.detectors.size_mix_drift import (
    compare_size_mixes,
    get_recent_sized_shipments,
    with_expected_mix,
)
from shelfgap.domain import DIMENSIONS
from shelfgap.functions.columns import alias_columns


def compute_expected_size_shares(audit: Audit, days: int) -> DataFrame:
    """Return the expected share of each size for every store and category that received a shipment."""
    store_categories_df = (
        get_recent_sized_shipments(audit, days).select("werks", "maj_cat").distinct()
    )
    size_shares_df = with_expected_mix(store_categories_df, audit, days).selectExpr(
        "*", "explode(expected) AS (sz, expected_share)"
    )
    return size_shares_df.selectExpr(
        "werks AS store",
        "maj_cat",
        "sz",
        "demand_source",
        "sold[sz] AS demand_qty",
        "expected_share",
    )


def compare_sizes_to_demand(audit: Audit, days: int) -> DataFrame:
    """Compare each shipped article's size mix with demand, including sizes that had demand but were not shipped."""
    return compare_size_mixes(audit, days, include_unsent=True).selectExpr(
        "session_id",
        "werks AS store",
        "maj_cat",
        "gen_art_number",
        "sent_total",
        "size_mix",
        "chi_sq",
        "bigint(size(map_filter(size_mix, (sz, s) -> s.sent_qty = 0))) AS unsent_sizes",
    )


def compare_all_attribute_shares(
    listing_df: DataFrame, alloc_df: DataFrame
) -> DataFrame:
    """Compare planned and shipped shares for every value of all eight dimensions."""
    return compare_attribute_shares(listing_df, alloc_df, DIMENSIONS).select(
        "session_id",
        "maj_cat",
        "attr_dim",
        "attr_val",
        "plan_share",
        "ship_qty",
        "actual_share",
        "presence",
    )


def summarize_cap_impact(listing_df: DataFrame) -> DataFrame:
    """Return the clipped quantity and required share for each category and attribute value with a binding cap."""
    capped_demand_df = compute_capped_demand(listing_df, DIMENSIONS).selectExpr(
        "*", "clipped > 0 AS binds"
    )
    cap_impact_df = capped_demand_df.groupBy("maj_cat", "attr_dim", "attr_val").agg(
        *alias_columns(
            listed_rows="count(*)",
            binding_rows="count_if(binds)",
            clipped_qty="sum(clipped) FILTER (WHERE binds)",
            binding_stores="count(DISTINCT if(binds, werks, NULL))",
            needed_share="max(needed_share) FILTER (WHERE binds)",
        )
    )
    return cap_impact_df.where("binding_rows > 0")
