"""Track new, persisting and cleared findings from one alert day to the next."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shelfgap.functions.columns import alias_columns

# The columns that identify the same open finding across days.
LIFECYCLE_KEYS = ["rule_id", "store", "maj_cat", "gen_art_number", "attr_dim"]


def compute_daily_lifecycle(alerts: DataFrame, as_of: date) -> DataFrame:
    """Count new, persisting and cleared findings per alert day and rule.

    Each alert is emitted for its own day and for the next day that has any alerts. A single
    aggregation can then compare both days of every finding without sorting or self-joining the alerts.
    """
    dated_alerts = alerts.where(col("run_date") <= as_of)

    # One row per distinct run date, regardless of alert volume.
    calendar = (
        dated_alerts.agg(*alias_columns(days="sort_array(collect_set(run_date))"))
        .selectExpr("days", "posexplode(days) AS (place, run_date)")
        .selectExpr("run_date", "get(days, place + 1) AS next_day")
    )

    stacked_alerts = dated_alerts.join(broadcast(calendar), "run_date").selectExpr(
        *LIFECYCLE_KEYS,
        "stack(2, run_date, true, next_day, false) AS (day, is_current)"
    )
    findings = (
        stacked_alerts.where("day IS NOT NULL")
        .groupBy("day", *LIFECYCLE_KEYS)
        .agg(
            *alias_columns(
                is_open="bool_or(is_current)", was_open="bool_or(NOT is_current)"
            )
        )
    )
    return findings.groupBy(*alias_columns(run_date="day"), "rule_id").agg(
        *alias_columns(
            new_count="count_if(NOT was_open)",
            persisting_count="count_if(is_open AND was_open)",
            cleared_count="count_if(NOT is_open)",
        )
    )
