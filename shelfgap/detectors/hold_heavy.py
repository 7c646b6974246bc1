"""R7: a session held back too much of what it allocated in a category."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from shelfgap.audit import Audit
from shelfgap.detectors.base import SessionDetector
from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns, all_not_null
from shelfgap.functions.text import render_template
from shelfgap.silver.scope import Scope
from shelfgap.silver.summary import aggregate_category_allocations


@dataclass(frozen=True, kw_only=True)
class HoldHeavy(SessionDetector):
    """Flag each session and category whose hold ratio exceeds `threshold`."""

    rule_id = "R7"
    evidence = (
        "ship_qty",
        "hold_qty",
        "alloc_qty",
        "hold_ratio",
        "threshold",
        "store_count",
        "gen_art_count",
        "alloc_rows",
    )

    weight: float = RULE_WEIGHTS["R7"]
    threshold: float = 0.30
    redistribute_from: float = 0.50
    escalate_from: float = 0.70

    def session_gaps(self, audit: Audit, scope: Scope) -> DataFrame:
        category_totals = aggregate_category_allocations(
            scope.rows_of(audit.allocated(self.days)).where(all_not_null("maj_cat"))
        )
        return (
            self.rated(category_totals)
            .where(all_not_null("fix_action"))
            .select(
                "*",
                *alias_columns(
                    lost_qty="hold_qty",
                    threshold=lit(self.threshold),
                    root_cause=render_template(
                        "{maj_cat} held back {hold_ratio:%} of its allocation:"
                        " {hold_qty:n} units stayed and {ship_qty:n} shipped."
                    ),
                ),
            )
        )

    def rated(self, quantities: DataFrame) -> DataFrame:
        """Derive `hold_ratio` from `ship_qty` and `hold_qty`, and add `fix_action` (null unless above `threshold`)."""
        ratio = expr(
            "CASE WHEN ship_qty + hold_qty > 0 THEN hold_qty / (ship_qty + hold_qty) END"
        )
        return quantities.withColumn("hold_ratio", ratio).withColumn(
            "fix_action", self._fix_action()
        )

    def _fix_action(self) -> Column:
        ratio = col("hold_ratio")
        action = (
            when(ratio >= self.escalate_from, "escalate")
            .when(ratio >= self.redistribute_from, "dc_redistribute")
            .otherwise("lift_cap")
        )
        return when(ratio > self.threshold, action)
