"""The warehouse: all persisted audit data, under one root folder."""

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfgap.alerts.table import AlertTable
from shelfgap.audit import Audit
from shelfgap.domain import RULE_IDS
from shelfgap.files import Folder
from shelfgap.functions.columns import alias_columns, total
from shelfgap.marts.published import MARTS, AuditDay, Mart
from shelfgap.operators.reshape import create_small_dataframe, union_all
from shelfgap.operators.user_sql import run_user_query
from shelfgap.runtime import run_concurrently
from shelfgap.silver.definitions import ViewDefinitions
from shelfgap.silver.kept import MaterializationStore
from shelfgap.silver.views import conformed_view
from shelfgap.sources.despatch_lines import DespatchLines
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.schemas import ALERT_HISTORY, MANIFEST, TableSpec
from shelfgap.sources.stored_table import StoredTable
from shelfgap.sources.tables import ALERT_FOLDER, RAW_FOLDER, Tables


class Warehouse:
    """Provides access to the raw layer, views, alert table and marts.

    All state is stored in files under `root`, so an instance can serve as a long-lived reader in any process:
    each call to `sql` or `table` sees all committed writes and no in-progress ones.
    """

    def __init__(
        self, spark: SparkSession, root: str, manifest: tuple[TableSpec, ...] = MANIFEST
    ):
        self.spark = spark
        self.root = root
        self.manifest = manifest
        self.alerts = AlertTable(spark, f"{root}/{ALERT_FOLDER}")
        self.views = ViewDefinitions(spark, root)
        self.audit_day = AuditDay(spark, root)
        self.marts = {name: Mart(spark, root, name) for name in MARTS}

    @cached_property
    def raw(self) -> RawLayer:
        """The raw layer, which holds replicas of the source tables."""
        return RawLayer(self.spark, f"{self.root}/{RAW_FOLDER}", self.manifest)

    def despatch_lines(self) -> DespatchLines:
        """Return the table holding the latest record for each despatch line."""
        return DespatchLines(self.spark, f"{self.root}/despatch_lines")

    def tables(self) -> Tables:
        """Return the inputs for an audit or report: the raw tables with published views applied, and the stored alerts."""
        return self.views.applied_to(Tables.in_warehouse(self.spark, self.root))

    def audit(self, as_of: date, by_content: bool = True) -> Audit:
        """Create an audit of the raw tables that recomputes per-session results only for new and changed sessions.

        Jobs that never rewrite unchanged sessions can disable `by_content` to skip hashing the history tables.
        """
        materialization_store = MaterializationStore(self.spark, self.root, by_content)
        return Audit(self.tables(), as_of, materialization_store)

    def sql(self, text: str) -> DataFrame:
        """Run a SQL query against the published views, marts and `alerts` table."""
        return run_user_query(self.spark, text, self._published())

    def table(self, name: str) -> DataFrame:
        """Read a published view, a mart or the `alerts` table by name."""
        published = self._published()
        if name not in published:
            raise FileNotFoundError(
                f"{name} has not been published in {self.root}; there are {list(published)}"
            )
        return published[name]()

    def _published(self) -> dict[str, Callable[[], DataFrame]]:
        tables = self.tables()
        views = {
            name: partial(conformed_view, name, tables) for name in self.views.current()
        }
        marts = {
            name: mart.read
            for name, mart in self.marts.items()
            if mart.stored.version()
        }
        return views | marts | {"alerts": self.alerts.read}

    def create(self) -> None:
        """Create the raw, watermark and alert tables if they do not exist."""
        self.raw.create()
        self.alerts.create()

    def publish_marts(self, as_of: date, external_tables: Tables | None = None) -> None:
        """Publish the marts as of the given date, materializing those whose inputs have changed.

        `external_tables` supplies the master data and listing when the warehouse has no replica of them.
        """
        self.audit_day.set(as_of)
        run_concurrently(
            self.spark, lambda mart: mart.store(external_tables), self.marts.values()
        )

    def open_views(self) -> None:
        """Register a snapshot of the published views, alerts and marts as temp views in this Spark session."""
        if not self.views.current():
            raise FileNotFoundError(f"no views have been published in {self.root}")
        published = self._published()
        run_concurrently(
            self.spark,
            lambda name: published[name]().createOrReplaceTempView(name),
            published,
        )

    def compact(self) -> DataFrame:
        """Compact small files in the raw and alert tables, and return each table's file count before and after.

        Rows and watermarks are unchanged. Each table commits atomically, so an interruption cannot lose or duplicate data.
        """
        tables = self.raw.copies | {ALERT_HISTORY.name: self.alerts}
        valid_watermarks = [
            watermark
            for name, watermark in self.raw.progress().items()
            if name in tables and watermark.describes(tables[name])
        ]

        def compact_table(name: str) -> tuple[str, int, int]:
            files_before = len(tables[name].read().inputFiles())
            tables[name].compact()
            return name, files_before, len(tables[name].read().inputFiles())

        file_counts = run_concurrently(self.spark, compact_table, tables)
        self.raw.record(
            watermark._replace(target_version=tables[watermark.table_name].version())
            for watermark in valid_watermarks
        )
        return create_small_dataframe(
            self.spark,
            file_counts,
            "table_name string, files_before bigint, files_after bigint",
        )

    def inventory(self) -> DataFrame:
        """Return the stored row count for each raw table, rule and mart, plus the total lost quantity per rule."""
        raw_counts_df = self.raw.row_counts().selectExpr(
            "'bronze' AS layer", "table_name AS name", "target_rows AS row_count"
        )
        all_rules_df = create_small_dataframe(
            self.spark, [[rule_id] for rule_id in RULE_IDS], "rule_id string"
        )
        rule_counts_df = (
            union_all([self.alerts.read(), all_rules_df])
            .groupBy(*alias_columns(layer="'alerts'", name="rule_id"))
            .agg(
                *alias_columns(
                    row_count="count(alert_id)", total_lost_qty=total("lost_qty")
                )
            )
        )
        mart_count_dfs = [
            mart.read().agg(
                *alias_columns(layer="'mart'", name=lit(name), row_count="count(*)")
            )
            for name, mart in self.marts.items()
            if mart.stored.version()
        ]
        return union_all([raw_counts_df, rule_counts_df, *mart_count_dfs])

    def retired_folders(self) -> list[str]:
        """List the data folders no longer referenced by any table under the root, including streaming tables."""
        root = Folder(self.spark, self.root)
        version_dirs = [
            entry
            for depth in (1, 2, 3)
            for entry in root.matching("*/" * depth + "versions")
        ]
        tables = [
            StoredTable(self.spark, f"{root.path}/{entry.removesuffix('/versions')}")
            for entry in version_dirs
        ]
        return [folder for table in tables for folder in table.retired_folders()]
