"""The three published marts of a warehouse, which always return up-to-date results.

A mart is a view over the stored alerts, the master tables and the audit day. A refresh materialises it and records
the state of its inputs. Reads use the materialised rows while that state is unchanged, and otherwise compute
the view from the current tables.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgap import __version__
from shelfgap.alerts.table import AlertTable
from shelfgap.files import VersionedTextFile
from shelfgap.functions.columns import is_in_null_safe
from shelfgap.marts.daily import (
    HISTORY_DAYS,
    daily_kpis,
    daily_rollup,
    pivot_daily_kpis,
)
from shelfgap.marts.drill import drill_rows
from shelfgap.marts.top import ranked_alerts
from shelfgap.silver.definitions import ViewDefinitions
from shelfgap.silver.kept import MaterializedTable, materialize_incrementally
from shelfgap.sources.schemas import ALERT_HISTORY
from shelfgap.sources.stored_table import StoredTable
from shelfgap.sources.tables import ALERT_FOLDER, RAW_FOLDER, Tables

# Maps each mart to its builder and the input tables passed to it before the audit day.
MARTS = {
    "mart_alerts_top": (
        ranked_alerts,
        (ALERT_HISTORY.name, "store_master", "product_master"),
    ),
    "mart_daily_rollup": (daily_rollup, (ALERT_HISTORY.name,)),
    "mart_drill_session": (
        drill_rows,
        (ALERT_HISTORY.name, "listing_history", "store_master"),
    ),
}


class AuditDay:
    """The as-of date used to read a warehouse's marts."""

    def __init__(self, spark: SparkSession, root: str):
        self._history = VersionedTextFile(spark, f"{root}/marts/audit_day")

    def get(self) -> date | None:
        """Return the audit day, or None if the marts have not been published."""
        text = self._history.read()
        return date.fromisoformat(text) if text else None

    def set(self, day: date) -> None:
        """Set the audit day for all readers."""
        self._history.update(day.isoformat())


class Mart:
    """One of the `MARTS` of the warehouse at `root`."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark, self._root = spark, root
        self._build, self._inputs = MARTS[name]
        self._kept = MaterializedTable(spark, f"{root}/marts/{name}")
        self.stored = self._kept.stored

    def read(self) -> DataFrame:
        """Return the mart, reflecting all committed writes. Reading never modifies the warehouse."""
        as_of, state = self._state()
        if self._kept.is_current(state):
            return self.stored.read()
        tables = self._tables()
        return self._build(*(tables[name] for name in self._inputs), as_of)

    def store(self, external_tables: Tables | None = None) -> None:
        """Materialise the mart unless it is up to date. `external_tables` supplies inputs with no warehouse copy."""
        as_of, state = self._state()
        self._kept.update(state, lambda: self._rows_to_store(as_of, external_tables))

    def _rows_to_store(self, as_of: date, external_tables: Tables | None) -> DataFrame:
        if self._build is daily_rollup:
            alerts = AlertTable(self._spark, f"{self._root}/{ALERT_FOLDER}")
            return pivot_daily_kpis(
                refresh_daily_kpis(alerts, f"{self._root}/summaries/daily_kpis", as_of)
            )
        warehouse_tables = self._tables()

        def is_in_warehouse(name: str) -> bool:
            raw_table = StoredTable(self._spark, f"{self._root}/{RAW_FOLDER}/{name}")
            return name == ALERT_HISTORY.name or raw_table.version() > 0

        return self._build(
            *(
                (
                    warehouse_tables
                    if is_in_warehouse(name)
                    else external_tables or warehouse_tables
                )[name]
                for name in self._inputs
            ),
            as_of,
        )

    def _state(self) -> tuple[date, str]:
        as_of = AuditDay(self._spark, self._root).get()
        if as_of is None:
            raise FileNotFoundError(f"no marts have been published in {self._root}")
        return as_of, repr(
            (
                __version__,
                as_of,
                ViewDefinitions(self._spark, self._root).state_of(self._inputs),
            )
        )

    def _tables(self) -> Tables:
        return ViewDefinitions(self._spark, self._root).applied_to(
            Tables.in_warehouse(self._spark, self._root)
        )


def refresh_daily_kpis(
    alerts: AlertTable, path: str, as_of: date, days: int = HISTORY_DAYS
) -> DataFrame:
    """Incrementally materialise `daily_kpis` at `path` and return it, recomputing only days written since the last call."""

    def build_partitions(changed_days: Collection[str]) -> DataFrame:
        return daily_kpis(
            alerts.read().where(is_in_null_safe("run_date", changed_days)), as_of, days
        )

    return materialize_incrementally(
        alerts.spark, path, "run_date", alerts.days(as_of, days), build_partitions
    )
