"""R10: detect stores that received less than half of their requirement in consecutive runs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfgap.audit import Audit
from shelfgap.detectors.base import Detector
from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns, all_not_null, total, totals
from shelfgap.functions.text import render_template
from shelfgap.operators.sequences import with_streak_id


@dataclass(frozen=True, kw_only=True)
class StoreStarvation(Detector):
    """Emit one finding per streak of at least `min_run` sessions with a fill rate below `threshold`.

    By default the streak counts sessions, so a second session on one day can split a streak or bridge
    a gap; `per_day` counts calendar days instead. By default the requirement is summed over all listing
    rows, although it is duplicated per article; `dedupe_requirement` counts it once per category.
    """

    rule_id = "R10"
    evidence = (
        "run_start",
        "run_end",
        "days_below",
        "threshold_fill_pct",
        "avg_fill_pct",
        "total_req",
        "total_ship",
        "total_hold",
        "total_lost_qty",
        "latest_session_id",
    )

    days: int = 30
    weight: float = RULE_WEIGHTS["R10"]
    threshold: float = 0.5
    min_run: int = 3
    per_day: bool = False
    dedupe_requirement: bool = False

    def shared_steps(self, audit: Audit) -> list[Callable[[], DataFrame]]:
        return [*super().shared_steps(audit), audit.store_history]

    def gaps(self, audit: Audit) -> DataFrame:
        store_priority_df = audit.global_store_priority().selectExpr(
            "store AS werks", "r10_priority AS store_priority"
        )
        majcat_priority_df = audit.store_category_priority().selectExpr(
            "store AS werks", "priority AS majcat_priority"
        )
        return (
            self.streaks(audit)
            .join(store_priority_df, "werks", "left")
            .join(majcat_priority_df, "werks", "left")
            .select(
                "*",
                *alias_columns(
                    session_id="latest_session_id",
                    run_date="run_end",
                    lost_qty="total_lost_qty",
                    fix_action="'rerank_store'",
                    threshold_fill_pct=lit(self.threshold),
                    root_cause=render_template(
                        "Store {werks} was starved {days_below} times in a row, from {run_start} to"
                        " {run_end}, getting {avg_fill_pct:%} of its requirement on average."
                    ),
                ),
            )
        )

    def streaks(self, audit: Audit) -> DataFrame:
        """Return each store's low-fill streaks of length `min_run` or more, with their date ranges and totals."""
        requirement_col = "category_req" if self.dedupe_requirement else "summed_req"
        fill_df = aggregate_store_fill(audit, self.days).withColumnRenamed(
            requirement_col, "req"
        )
        if self.per_day:
            fill_df = fill_df.groupBy("werks", "run_date").agg(
                *totals("req", "ship_qty", "hold_qty"),
                *alias_columns(session_id="max(session_id)"),
            )
        low_fill_df = fill_df.withColumn("fill", expr(fill_rate_sql("req"))).where(
            col("fill") < self.threshold
        )
        streak_rows_df = with_streak_id(
            low_fill_df, ["werks"], "run_date", ties=["session_id"]
        )
        streaks_df = streak_rows_df.groupBy("werks", "streak").agg(
            *alias_columns(
                run_start="min(run_date)",
                run_end="max(run_date)",
                days_below="count(*)",
                avg_fill_pct="avg(fill)",
                total_req="sum(req)",
                total_ship="sum(ship_qty)",
                total_hold="sum(hold_qty)",
                total_lost_qty="sum(req - ship_qty)",
                latest_session_id="max(session_id)",
            )
        )
        return streaks_df.where(col("days_below") >= self.min_run).drop("streak")


def aggregate_store_fill(audit: Audit, days: int) -> DataFrame:
    """Sum required, shipped and held units per session and store, for stores with listing or allocation rows.

    `summed_req` sums the requirement over all listing rows; `category_req` counts it once per category.
    """
    return audit.scope(days).with_run_date(
        audit.store_figures(days)
        .where(all_not_null("werks"))
        .groupBy("session_id", "werks")
        .agg(
            *totals("summed_req", "ship_qty", "hold_qty"),
            *alias_columns(category_req=total("mj_req")),
        )
    )


def fill_rate_sql(requirement_col: str) -> str:
    """Return a SQL expression for shipped units divided by the requirement, null unless the requirement is positive."""
    return f"CASE WHEN {requirement_col} > 0 THEN ship_qty / {requirement_col} END"
