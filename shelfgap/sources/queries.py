"""Ingestion jobs for the tables in a data folder. Output goes to scratch storage unless `root` is given."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.scratch import new_scratch_path
from shelfgap.sources.clustering import cluster_tables
from shelfgap.sources.freshness import compute_freshness
from shelfgap.sources.quality import audit_quality
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, build_load_report, replicate
from shelfgap.sources.tables import Tables


def replicate_full(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Run a full load of every source table, overwriting existing raw tables, and return the load report."""
    source = FolderSource(spark, folder)
    raw_layer = RawLayer(spark, root or new_scratch_path(spark, "raw"))
    report_df = build_load_report(raw_layer, replicate(source, raw_layer, Mode.FULL))
    return report_df.select(
        "table_name", "status", "rows_loaded", "target_rows", "watermark"
    )


def write_clustered_tables(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the six large tables clustered by the keys that queries filter on, and report the resulting layout."""
    return cluster_tables(
        Tables.in_folder(spark, folder), root or new_scratch_path(spark, "clustered")
    )


def source_quality_audit(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Validate the large fact tables, write invalid rows to reject tables, and return row counts per verdict."""
    tables = Tables.in_folder(spark, folder, declared=False)
    return audit_quality(tables, root or new_scratch_path(spark, "rejects"))


def source_freshness(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Report each dated table's lag behind the audit day and its coverage of the last week."""
    return compute_freshness(Tables.in_folder(spark, folder), as_of)
