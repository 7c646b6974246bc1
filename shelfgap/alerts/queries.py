"""Named queries over the `alert_history` table in a data folder."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from shelfgap.alerts.follow_through import match_follow_up_despatches
from shelfgap.alerts.identity import identify_duplicate_findings
from shelfgap.alerts.incidents import group_into_incidents
from shelfgap.alerts.lifecycle import compute_daily_lifecycle
from shelfgap.alerts.overlap import find_overlapping_rules
from shelfgap.alerts.rescoring import rescore
from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.functions.time import timestamp_ntz_literal
from shelfgap.sources.tables import read_table

DEFAULT_CREATED_AT = datetime.combine(DEFAULT_AUDIT_DAY, time(hour=12))


def stamp_alerts(
    spark: SparkSession, folder: str, created_at: datetime = DEFAULT_CREATED_AT
) -> DataFrame:
    """Assign each finding a stable id and a creation timestamp, and identify duplicates."""
    alerts = read_table(spark, folder, "alert_history")
    return identify_duplicate_findings(alerts).withColumn(
        "created_at", timestamp_ntz_literal(created_at)
    )


def rescore_stored_alerts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Recompute stored severities as of the audit day, with the old and new severity buckets."""
    return rescore(read_table(spark, folder, "alert_history"), as_of)


def alert_lifecycle(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Count new, persisting and cleared findings per day and rule."""
    return compute_daily_lifecycle(read_table(spark, folder, "alert_history"), as_of)


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each pair of rules fires on the same session, store and category."""
    return find_overlapping_rules(read_table(spark, folder, "alert_history"))


def alert_incident_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group alerts into incidents by shared stores, categories and articles."""
    return group_into_incidents(read_table(spark, folder, "alert_history"))


def alert_follow_through(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the despatches approved for each alert's subject within one day of its creation."""
    return match_follow_up_despatches(
        read_table(spark, folder, "alert_history"),
        read_table(spark, folder, "pending_allocs"),
    )
