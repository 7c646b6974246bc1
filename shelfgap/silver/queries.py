"""Entry points that build the conformed views from the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.silver import views
from shelfgap.sources.tables import Tables, read_table


def silver_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return allocator sessions with decoded timestamps, run date and run hour."""
    return views.conform_sessions(read_table(spark, folder, "listing_sessions"))


def silver_session_majcat(spark: SparkSession, folder: str) -> DataFrame:
    """Return category jobs joined to sessions by job creation time."""
    tables = Tables.in_folder(spark, folder)
    return views.conform_session_jobs(
        tables["listing_sessions"], tables["majcat_queue"]
    )


def silver_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing history enriched with eligibility, store names, prices and seasons."""
    tables = Tables.in_folder(spark, folder)
    return views.conform_listing(
        tables["listing_history"], tables["store_master"], tables["product_master"]
    )


def silver_alloc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allocation history with each row's run date."""
    tables = Tables.in_folder(spark, folder)
    return views.conform_alloc(tables["alloc_history"], tables["listing_sessions"])


def silver_requirement(spark: SparkSession, folder: str) -> DataFrame:
    """Return planner inputs aggregated by store and category."""
    return views.conform_requirement(read_table(spark, folder, "requirement_inputs"))


def silver_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Return despatch lines with decoded timestamps."""
    return views.conform_pending(read_table(spark, folder, "pending_allocs"))


def silver_dc_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stock snapshots aggregated by distribution centre and article."""
    return views.conform_dc_stock(read_table(spark, folder, "dc_stock"))


def silver_dc_stock_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stock snapshot per distribution centre and article, aggregated across sizes."""
    return views.conform_dc_stock(
        read_table(spark, folder, "dc_stock"), latest_only=True
    )
