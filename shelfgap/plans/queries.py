"""Entry points that run the scheduled jobs on the tables in a data folder and return a report of the output.

If no `root` is given, they use a new warehouse on scratch storage.
"""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfgap.alerts.table import aggregate_alert_totals, summarize_refresh_changes
from shelfgap.audit import Audit
from shelfgap.detectors.registry import build_detectors
from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.plans import jobs
from shelfgap.plans.warehouse import Warehouse
from shelfgap.scratch import new_scratch_path
from shelfgap.sources.readers import FolderSource

LAST_THREE_WEEKS = tuple(
    DEFAULT_AUDIT_DAY - timedelta(weeks=weeks) for weeks in (2, 1, 0)
)


def _open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_scratch_path(spark, "warehouse"))


def bootstrap_warehouse(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    root: str | None = None,
) -> DataFrame:
    """Build the warehouse from scratch and return the row counts for each layer."""
    warehouse = _open_warehouse(spark, root)
    jobs.bootstrap(warehouse, FolderSource(spark, folder), as_of)
    return warehouse.inventory()


def refresh_alerts(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    rules: Iterable[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Refresh the alerts and marts, and return a summary of alert changes per rule.

    If the warehouse has no alert table yet, it is seeded from the folder's `alert_history`.
    """
    detectors = build_detectors(rules)
    warehouse = _open_warehouse(spark, root)
    audit = Audit.of_folder(spark, folder, as_of)
    if not warehouse.alerts.version():
        warehouse.alerts.overwrite(audit.tables["alert_history"])
    previous_alerts = warehouse.alerts.read()
    jobs.refresh(warehouse, audit, detectors)
    return summarize_refresh_changes(previous_alerts, warehouse.alerts.read())


def backfill_alerts(
    spark: SparkSession,
    folder: str,
    days: Collection[date] = LAST_THREE_WEEKS,
    root: str | None = None,
) -> DataFrame:
    """Backfill the alert history for past audit days and return totals per day and rule."""
    warehouse = _open_warehouse(spark, root)
    jobs.backfill(warehouse, Audit.of_folder(spark, folder, max(days)), days)
    return aggregate_alert_totals(warehouse.alerts.read(), "run_date", "rule_id")
