"""R8: detect a large network-wide backlog of approved units with no despatch confirmation."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfgap.audit import Audit
from shelfgap.detectors.base import Detector
from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns, total
from shelfgap.functions.text import render_template
from shelfgap.functions.time import NANOS_PER_MICRO, day_start_nanos, nanos_to_timestamp

# A despatch row is settled once it is closed or has a non-zero confirmed quantity.
IS_SETTLED_SQL = "coalesce(is_closed, 0) != 0 OR coalesce(bdc_qty, 0) != 0"


@dataclass(frozen=True, kw_only=True)
class StalledDespatch(Detector):
    """Emit a single finding when the backlog exceeds `threshold` units.

    The finding is assigned to the latest successful session in the window. If there is none, nothing is emitted.
    """

    rule_id = "R8"
    evidence = (
        "total_lost_qty",
        "total_rows",
        "store_count",
        "threshold_qty",
        "window_days",
        "top_stores",
    )

    days: int = 1
    weight: float = RULE_WEIGHTS["R8"]
    threshold: int = 100_000
    top: int = 25

    def gaps(self, audit: Audit) -> DataFrame:
        scope = self.scope(audit)
        stalled_df = (
            self.backlog(
                audit.tables.recent("pending_allocs", audit.as_of, self.days),
                audit.as_of,
            )
            .where(col("total_lost_qty") > self.threshold)
            .withColumn(
                "session_id", scope.latest().sessions.select("session_id").scalar()
            )
        )
        return scope.with_run_date(stalled_df).select(
            "*",
            *alias_columns(
                attr_dim="'PIPELINE'",
                attr_val="'BDC'",
                lost_qty="double(total_lost_qty)",
                fix_action="'escalate'",
                store_priority="1",
                majcat_priority="1",
                threshold_qty=lit(self.threshold),
                window_days=lit(self.days),
                root_cause=render_template(
                    "Despatch looks stalled: {total_lost_qty} approved units for {store_count} stores"
                    " are neither confirmed nor closed."
                ),
            ),
        )

    def backlog(self, pending_df: DataFrame, as_of: date) -> DataFrame:
        """Aggregate unsettled rows approved in the window into one row of totals and the top stores by backlog.

        The window starts just after 00:00 on `as_of - days` and runs to the end of `as_of`.
        """
        start_nanos = (
            day_start_nanos(as_of - timedelta(days=self.days)) + NANOS_PER_MICRO
        )
        end_nanos = day_start_nanos(as_of + timedelta(days=1)) - 1
        store_totals_df = (
            pending_df.where(col("approved_at").between(start_nanos, end_nanos))
            .where(f"NOT ({IS_SETTLED_SQL})")
            .groupBy(*alias_columns(werks="st_cd"))
            .agg(
                *alias_columns(
                    lost_qty=total("qty"),
                    row_count="count(*)",
                    majcats="count(DISTINCT maj_cat)",
                    gen_arts="count(DISTINCT gen_art_number)",
                    last_approved=nanos_to_timestamp("max(approved_at)"),
                    last_bdc=nanos_to_timestamp("max(last_bdc_at)"),
                )
            )
        )
        sortable_df = store_totals_df.selectExpr(
            "struct(-lost_qty, werks IS NULL, werks, struct(*) AS store) AS entry"
        )
        top_stores_df = (
            sortable_df.orderBy("entry")
            .limit(self.top)
            .agg(expr("sort_array(collect_list(entry)).store"))
        )
        network_totals_df = store_totals_df.agg(
            *alias_columns(
                total_lost_qty=total("lost_qty"),
                total_rows=total("row_count"),
                store_count="count(*)",
            )
        )
        return network_totals_df.withColumn("top_stores", top_stores_df.scalar())
