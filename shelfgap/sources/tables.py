"""Access to the audit's input tables by name, independent of where they are stored."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgap.files import Folder
from shelfgap.functions.time import in_trailing_days, nanos_in_trailing_days
from shelfgap.runtime import OnceCache
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.schemas import ALERT_HISTORY, DAY, TABLE_SPECS
from shelfgap.sources.stored_table import StoredTable

# Warehouse subfolders for the raw layer and the alert table.
RAW_FOLDER, ALERT_FOLDER = "raw", "alerts"


class Tables:
    """Loads each table lazily and reuses its DataFrame, so all steps of a job see the same snapshot.

    `replaced_views` holds loaders for the conformed views that a warehouse overrides.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        replaced_views: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.replaced_views = replaced_views or {}
        self._open = load_table
        self._once = OnceCache()

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, declared: bool = True
    ) -> "Tables":
        """Return the tables in `folder`, which is either a warehouse or holds one `<name>.parquet` per table.

        If `declared` is false, schemas are inferred from the Parquet files instead of using the declared ones.
        """
        if Folder(spark, folder).matching(f"{RAW_FOLDER}/*/versions"):
            return cls.in_warehouse(spark, folder)

        def load_table(name: str) -> DataFrame:
            reader = (
                spark.read.schema(TABLE_SPECS[name].schema) if declared else spark.read
            )
            return reader.parquet(TABLE_SPECS[name].path_in(folder))

        return cls(spark, load_table)

    @classmethod
    def in_warehouse(cls, spark: SparkSession, root: str) -> "Tables":
        """Return a warehouse's raw tables, with its stored alerts exposed as `alert_history`."""

        def load_table(name: str) -> DataFrame:
            spec = TABLE_SPECS[name]
            if spec is ALERT_HISTORY:
                return StoredTable(
                    spark, f"{root}/{ALERT_FOLDER}", spec.schema, spec.partition_by
                ).read()
            return RawLayer(spark, f"{root}/{RAW_FOLDER}", [spec]).read(
                name, with_day=True
            )

        return cls(spark, load_table)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new `Tables` with the named tables overridden by the given DataFrames."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.with_day(name),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_day(name).drop(DAY)

    def recent(self, name: str, as_of: date, days: int) -> DataFrame:
        """Return rows whose watermark column is from `as_of - days` through `as_of`, pruning other day partitions."""
        df = self.with_day(name).where(
            nanos_in_trailing_days(TABLE_SPECS[name].watermark, as_of, days)
        )
        return (
            df.where(in_trailing_days(DAY, as_of, days)).drop(DAY)
            if DAY in df.columns
            else df
        )

    def with_day(self, name: str) -> DataFrame:
        """Return a table, including its `DAY` column if it is partitioned by day."""
        return self._once(name, lambda: self._open(name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a data folder with its declared schema."""
    return Tables.in_folder(spark, folder)[name]
