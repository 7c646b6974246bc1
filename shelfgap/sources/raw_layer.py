"""The raw (bronze) layer: a replica of each source table and its load watermark."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import VariantType

from shelfgap.functions.columns import alias_columns, totals
from shelfgap.functions.time import nanos_to_date, to_nanos
from shelfgap.operators.reshape import create_small_dataframe, union_all
from shelfgap.runtime import run_concurrently, utc_now
from shelfgap.sources.landing import (
    UNDECLARED,
    conform_to_schema,
    normalize_name,
    to_raw_schema,
)
from shelfgap.sources.schemas import DATE, DAY, MANIFEST, TableSpec
from shelfgap.sources.stored_table import StoredTable

WATERMARK_SCHEMA = "table_name string, watermark_nanos bigint, rows_loaded bigint, target_version bigint"


class Watermark(NamedTuple):
    """A table's load state: the latest timestamp loaded, at full precision, and the last load's row count.

    `target_version` is the raw table version that the watermark applies to. If the table has a newer version,
    a load was interrupted between writing its rows and recording its watermark, so the watermark is stale.
    """

    table_name: str
    watermark_nanos: int | None
    rows_loaded: int
    target_version: int

    def describes(self, raw_table: StoredTable) -> bool:
        """Return whether the raw table is still at the version this watermark was recorded for."""
        return self.target_version == raw_table.version()


def watermark_aggregate(spec: TableSpec) -> Column:
    """Return the aggregate expression for a table's watermark in epoch nanoseconds."""
    if spec.watermark is None:
        return F.max(lit(None).cast("bigint"))
    return F.max(to_nanos(spec.watermark, spec.schema[spec.watermark].dataType))


def _open_raw_table(spark: SparkSession, root: str, spec: TableSpec) -> StoredTable:
    schema = to_raw_schema(spec.schema).add(UNDECLARED, VariantType())
    if DAY in spec.partition_by:
        schema.add(DAY, DATE)
    partition_by, sort_by = (
        [*map(normalize_name, keys)] for keys in (spec.partition_by, spec.sort_by)
    )
    options = {
        f"parquet.bloom.filter.enabled#{normalize_name(name)}": "true"
        for name in spec.looked_up_by
    }
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    return StoredTable(
        spark, f"{root}/{spec.name}", schema, partition_by, sort_by, options
    )


class RawLayer:
    """The raw tables for `manifest` and their watermark table, stored under `root`."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: Sequence[TableSpec] = MANIFEST
    ):
        self.spark = spark
        self.root = root
        self.specs = {spec.name: spec for spec in manifest}
        self.copies = {
            spec.name: _open_raw_table(spark, root, spec) for spec in manifest
        }
        self.watermarks = StoredTable(spark, f"{root}/watermarks", WATERMARK_SCHEMA)

    def create(self) -> None:
        """Create empty raw tables and an empty watermark table if they do not exist."""
        run_concurrently(
            self.spark, StoredTable.create, [*self.copies.values(), self.watermarks]
        )

    def prepare(
        self, table_name: str, df: DataFrame, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Conform source rows to the raw schema, adding the load timestamp and the `DAY` partition column, if any."""
        spec = self.specs[table_name]
        df = conform_to_schema(df, spec.schema, loaded_at or utc_now(), spec.times)
        return (
            df.withColumn(DAY, nanos_to_date(spec.watermark))
            if DAY in spec.partition_by
            else df
        )

    def read(self, table_name: str, with_day: bool = False) -> DataFrame:
        """Read a raw table's declared columns under their declared names. Filtering on `DAY`, if present, prunes partitions."""
        spec = self.specs[table_name]
        day_columns = [DAY] if with_day and DAY in spec.partition_by else []
        return self.copies[table_name].read().select(*spec.schema.names, *day_columns)

    def row_counts(self) -> DataFrame:
        """Return the row count of each raw table as `table_name` and `target_rows`."""

        def tag_rows(table_name: str) -> DataFrame:
            return (
                self.copies[table_name]
                .read()
                .select(*alias_columns(table_name=lit(table_name), target_rows="1"))
            )

        table_names_df = create_small_dataframe(
            self.spark,
            [[table_name] for table_name in self.copies],
            "table_name string",
        )
        tagged_df = union_all(
            [table_names_df, *run_concurrently(self.spark, tag_rows, self.copies)]
        )
        return tagged_df.groupBy("table_name").agg(*totals("target_rows"))

    def progress(self) -> dict[str, Watermark]:
        """Collect the stored watermarks by table name. There is at most one row per source table."""
        return {
            row.table_name: Watermark(*row) for row in self.watermarks.read().collect()
        }

    def measured_watermark(self, table_name: str, rows_loaded: int) -> Watermark:
        """Compute a watermark from the raw table's current contents."""
        raw_table = self.copies[table_name]
        spec = self.specs[table_name]
        watermark_nanos = (
            raw_table.read().agg(watermark_aggregate(spec)).first()[0]
            if spec.watermark
            else None
        )
        return Watermark(table_name, watermark_nanos, rows_loaded, raw_table.version())

    def record(self, watermarks: Iterable[Watermark]) -> None:
        """Upsert watermarks by table name."""
        merged = self.progress() | {
            watermark.table_name: watermark for watermark in watermarks
        }
        self.watermarks.overwrite(
            create_small_dataframe(
                self.spark, merged.values(), WATERMARK_SCHEMA
            ).coalesce(1)
        )
