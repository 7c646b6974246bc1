"""Category priority: a category's share of the units shipped in the last 30 days.

The calculation differs slightly between rules; `VARIANTS` holds the configuration for each.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from shelfgap.domain import SUCCESS
from shelfgap.functions.columns import alias_columns, all_not_null
from shelfgap.functions.scoring import NEUTRAL_PRIORITY
from shelfgap.silver.scope import Scope

PRIORITY_DAYS = 30


class CategorySource(Enum):
    """The source used to look up an allocation's category."""

    OWN = "the allocation row itself"
    STORE_LISTING = "the listing rows of its session, store and article"
    SESSION_LISTING = "the listing rows of its session and article"


@dataclass(frozen=True)
class PriorityVariant:
    """Rule-specific options for aggregating shipments into a category priority."""

    basis: CategorySource = CategorySource.OWN
    successful_only: bool = False
    positive_only: bool = False
    total_has_null_category: bool = False
    negative_total_is_empty: bool = False
    empty_total_priority: float = NEUTRAL_PRIORITY


VARIANTS = {
    "R1": PriorityVariant(
        CategorySource.STORE_LISTING, successful_only=True, total_has_null_category=True
    ),
    "R2": PriorityVariant(negative_total_is_empty=True),
    "R3": PriorityVariant(positive_only=True),
    "R4": PriorityVariant(total_has_null_category=True),
    "R5": PriorityVariant(successful_only=True, total_has_null_category=True),
    "R7": PriorityVariant(successful_only=True),
    "R9": PriorityVariant(empty_total_priority=0.0),
    "R10": PriorityVariant(CategorySource.SESSION_LISTING, successful_only=True),
}


def category_shares(
    metrics_df: DataFrame, scope: Scope, category_source: CategorySource
) -> DataFrame:
    """Compute `rule_id`, `maj_cat`, `ship_qty` and `priority` in one pass for all rules using `category_source`.

    `metrics_df` is the session summary for the sessions in `scope`. For `CategorySource.OWN`, the output of
    `select_allocation_metrics` is sufficient.
    """
    variants = {
        rule_id: variant
        for rule_id, variant in VARIANTS.items()
        if variant.basis is category_source
    }
    sum_exprs = {
        _units_column(variant): f"sum({_units_column(variant)})"
        for variant in variants.values()
    }
    rule_structs = [
        struct(*alias_columns(rule_id=lit(rule_id), units=_counted_units_sql(variant)))
        for rule_id, variant in variants.items()
    ]
    shipments_df = (
        metrics_df.groupBy("session_id", "maj_cat")
        .agg(*alias_columns(**sum_exprs))
        .join(scope.sessions.select("session_id", "status"), "session_id")
        .select("maj_cat", inline(array(*rule_structs)))
        .where(all_not_null("units"))
        .groupBy("rule_id", "maj_cat")
        .agg(*alias_columns(ship_qty="sum(units)"))
        .withColumn("all_units", F.sum("ship_qty").over(Window.partitionBy("rule_id")))
    )
    priority = coalesce(
        *(
            when(col("rule_id") == rule_id, _shipment_share(variant))
            for rule_id, variant in variants.items()
        )
    )
    return shipments_df.where(all_not_null("maj_cat")).select(
        "rule_id", "maj_cat", "ship_qty", priority.alias("priority")
    )


def _units_column(variant: PriorityVariant) -> str:
    default_col = "positive_qty" if variant.positive_only else "ship_qty"
    return {
        CategorySource.STORE_LISTING: "shipped_qty",
        CategorySource.SESSION_LISTING: "article_ship_qty",
    }.get(variant.basis, default_col)


def _counted_units_sql(variant: PriorityVariant) -> str:
    """Build a SQL expression for the units per session and category, null if the variant excludes all their allocations."""
    filters = {
        f"status = '{SUCCESS}'": variant.successful_only,
        "maj_cat IS NOT NULL": not variant.total_has_null_category,
    }
    predicate = (
        " AND ".join(condition for condition, enabled in filters.items() if enabled)
        or "true"
    )
    return f"if({predicate}, {_units_column(variant)}, NULL)"


def _shipment_share(variant: PriorityVariant) -> Column:
    has_valid_total = (
        "all_units > 0" if variant.negative_total_is_empty else "all_units != 0"
    )
    return expr(
        f"if({has_valid_total}, ship_qty / all_units, {variant.empty_total_priority}D)"
    )
