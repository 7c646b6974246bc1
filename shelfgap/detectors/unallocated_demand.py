"""R1: detect a store's category requirement that was not fully allocated despite having eligible articles."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, when

from shelfgap.audit import Audit
from shelfgap.detectors.base import SessionDetector
from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns
from shelfgap.functions.scoring import scaled_priority
from shelfgap.functions.text import render_template
from shelfgap.silver.scope import Scope
from shelfgap.silver.summary import GRAIN, OUTPUT_COLUMN_NAMES


@dataclass(frozen=True, kw_only=True)
class UnallocatedDemand(SessionDetector):
    """Emit one finding per session, store and category with no allocation, only skipped rows, or too few units.

    A shortfall of at least the `redistribute_from` fraction of the requirement suggests low stock rather than a cap.
    """

    rule_id = "R1"
    evidence = (
        "mj_req",
        "st_rank",
        "elig_gen_art_count",
        "total_gen_art_count",
        *OUTPUT_COLUMN_NAMES.values(),
        "detected_pattern",
    )

    weight: float = RULE_WEIGHTS["R1"]
    redistribute_from: float = 0.5

    def shared_steps(self, audit: Audit) -> list[Callable[[], DataFrame]]:
        return [
            *super().shared_steps(audit),
            partial(audit.session_rank_figures, self.days),
        ]

    def session_gaps(self, audit: Audit, scope: Scope) -> DataFrame:
        return find_unmet_requirements(
            scope.rows_of(audit.summary(self.days))
        ).withColumn("fix_action", self._fix_action())

    def with_store_priority(self, gaps_df: DataFrame, audit: Audit) -> DataFrame:
        ranked_df = gaps_df.join(
            audit.session_rank_figures(self.days), ["session_id", "werks"], "left"
        )
        return ranked_df.withColumn(
            "store_priority", scaled_priority("st_rank", "best_rank", "worst_rank")
        )

    def _fix_action(self) -> Column:
        pattern = col("detected_pattern")
        return (
            when(pattern == "NO_ALLOC_ROW", "investigate")
            .when(pattern == "ALL_SKIPPED", "manual_force")
            .when(
                col("lost_qty") >= col("mj_req") * self.redistribute_from,
                "dc_redistribute",
            )
            .otherwise("lift_cap")
        )


def find_unmet_requirements(summary_df: DataFrame) -> DataFrame:
    """Return the unmet requirements in a session summary, with their pattern, lost quantity and root cause."""
    # Treat a requirement with a null category as having no allocations.
    alloc_exprs = {
        name: f"if(maj_cat IS NULL, 0, coalesce({name}, 0))"
        for name in OUTPUT_COLUMN_NAMES.values()
    }
    classified_df = (
        summary_df.where("eligible_rows > 0")
        .select(
            *GRAIN,
            "mj_req",
            "st_rank",
            *alias_columns(
                elig_gen_art_count="eligible_rows",
                total_gen_art_count="listed_rows",
                gen_art_number="eligible_article",
                **alloc_exprs,
            ),
        )
        .select(
            "*",
            *alias_columns(
                lost_qty="greatest(mj_req - shipped_qty, 0)",
                detected_pattern="""CASE WHEN alloc_rows_total = 0 THEN 'NO_ALLOC_ROW'
                    WHEN alloc_rows_skipped > 0 AND alloc_rows_ok = 0 THEN 'ALL_SKIPPED'
                    WHEN shipped_qty < mj_req THEN 'PARTIAL_UNDERFILL' END""",
            ),
        )
    )
    return classified_df.where("detected_pattern IS NOT NULL").withColumn(
        "root_cause", _format_root_cause()
    )


def _format_root_cause() -> Column:
    pattern = col("detected_pattern")
    reason = (
        when(
            pattern == "NO_ALLOC_ROW",
            "the allocator wrote no row for any eligible article.",
        )
        .when(
            pattern == "ALL_SKIPPED",
            "the allocator skipped every line that it decided on.",
        )
        .otherwise("what was allocated fell short.")
    )
    message_prefix = render_template(
        "{detected_pattern}: store {werks} needed {mj_req:n} units of {maj_cat} and got {shipped_qty:n}; "
    )
    return concat(message_prefix, reason)
