"""The alert table shared by all rules."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfgap.functions.columns import alias_columns, total
from shelfgap.functions.time import timestamp_ntz_literal
from shelfgap.operators.ranking import ROW_ID_BITS
from shelfgap.operators.reshape import union_all
from shelfgap.operators.sizing import use_small_shuffle_reads
from shelfgap.scratch import materialize
from shelfgap.silver.scope import Scope
from shelfgap.sources.schemas import ALERT_HISTORY
from shelfgap.sources.stored_table import StoredTable


class RuleRun(NamedTuple):
    """A rule's materialized findings for the sessions in its scope, with unique ids between 1 and `id_span`."""

    rule_id: str
    scope: Scope
    findings: DataFrame
    id_span: int

    @classmethod
    def of(cls, rule_id: str, scope: Scope, findings: DataFrame) -> "RuleRun":
        """Materialize the findings and assign ids, so a failing rule raises before any alert is modified.

        Each partition numbers its own rows and gets an id range sized to the largest partition, which
        avoids a shuffle and puts no limit on the number of partitions.
        """
        observation = Observation()
        row_number_expr = f"monotonically_increasing_id() % {1 << ROW_ID_BITS} + 1"
        indexed = findings.select(
            "*",
            *alias_columns(_task="bigint(spark_partition_id())", _row=row_number_expr),
        )
        materialized = materialize(
            indexed.observe(
                observation, *alias_columns(tasks="max(_task) + 1", rows="max(_row)")
            )
        )
        num_partitions, max_rows = (
            observation.get[name] or 0 for name in ("tasks", "rows")
        )
        findings_with_ids = materialized.select(
            *findings.columns, *alias_columns(alert_id=f"_task * {max_rows} + _row")
        )
        return cls(rule_id, scope, findings_with_ids, num_partitions * max_rows)


def in_rule_scopes(scopes: Mapping[str, Scope]) -> Column:
    """Return a predicate for alerts of the given rules that are in their rule's scope, matched by session, not date."""

    def build_scope_predicate(scope: Scope) -> Column:
        return (
            col("rule_id").isin(
                [rule_id for rule_id in scopes if scopes[rule_id] is scope]
            )
            & scope.contains
        )

    return reduce(or_, map(build_scope_predicate, dict.fromkeys(scopes.values())))


class AlertTable(StoredTable):
    """Alert table partitioned by run date and sorted by rule, since every report filters on a date range."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            ALERT_HISTORY.schema,
            ALERT_HISTORY.partition_by,
            ALERT_HISTORY.sort_by,
        )

    def highest_id(self) -> int:
        """Return the maximum stored alert id, or 0 if there are no alerts."""
        return (self.version() and self.read().agg(F.max("alert_id")).first()[0]) or 0

    def days(self, as_of: date, lookback_days: int) -> dict[str, list[str]]:
        """Map each day with alerts in the lookback window to its partition folders, which change with its alerts."""
        partitions = self.partitions()
        return {
            day: partitions[day]
            for days_ago in range(lookback_days + 1)
            if (day := str(as_of - timedelta(days_ago))) in partitions
        }

    def replace_scope(self, rule_id: str, scope: Scope, alerts: DataFrame) -> None:
        """Atomically delete a rule's alerts for the sessions in `scope` and insert `alerts` unchanged.

        In-scope sessions with no rows in `alerts` are cleared. All other alerts are unaffected.
        """
        self.replace_where(in_rule_scopes({rule_id: scope}), alerts)

    def record(self, runs: Sequence[RuleRun], created_at: datetime) -> None:
        """Atomically replace the alerts in the scopes of all `runs`, assigning the next free ids and `created_at`."""
        if not runs:
            return
        id_offset, alert_dfs = self.highest_id(), []
        for run in runs:
            alert_dfs.append(
                run.findings.withColumn("alert_id", col("alert_id") + id_offset)
            )
            id_offset += run.id_span
        new_alerts = union_all(alert_dfs).withColumn(
            "created_at", timestamp_ntz_literal(created_at)
        )
        with use_small_shuffle_reads(self.spark):
            self.replace_where(
                in_rule_scopes({run.rule_id: run.scope for run in runs}), new_alerts
            )


def aggregate_alert_totals(alerts: DataFrame, *keys: str) -> DataFrame:
    """Return the alert count, total lost quantity and total severity, grouped by `keys`."""
    return alerts.groupBy(*keys).agg(
        *alias_columns(
            alert_count="count(*)",
            total_lost_qty=total("lost_qty"),
            total_severity=total("severity"),
        )
    )


def summarize_refresh_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the alerts that a refresh kept, removed and inserted per rule, with the post-refresh totals.

    Inserted alerts are identified by their ids, which are greater than all pre-refresh ids.
    """
    previous_max_id = before.agg(F.max("alert_id")).scalar()
    is_kept = coalesce(col("alert_id") <= previous_max_id, lit(False))
    combined = union_all(
        [
            after.withColumn("is_kept", is_kept),
            before.selectExpr("rule_id", "true AS was_stored"),
        ]
    )
    return combined.groupBy("rule_id").agg(
        *alias_columns(
            kept="count_if(is_kept)",
            removed="count(was_stored) - count_if(is_kept)",
            inserted="count_if(NOT is_kept)",
            total_lost_qty=total("lost_qty"),
            total_severity=total("severity"),
        )
    )
