"""Entry points that compute the priorities used in severity scores from the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgap.audit import Audit
from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.operators.reshape import union_all
from shelfgap.priorities import stores
from shelfgap.priorities.categories import CategorySource
from shelfgap.runtime import run_concurrently
from shelfgap.scratch import materialize
from shelfgap.sources.tables import read_table


def store_priority_session(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's priority within a session, as used by the unallocated-demand and cap rules."""
    return stores.session_store_priority(read_table(spark, folder, "listing_history"))


def store_priority_global(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's priority over the full history, as used by the size-drift and starvation rules."""
    history_df = stores.store_history(read_table(spark, folder, "listing_history"))
    return stores.global_store_priority(materialize(history_df))


def category_priority(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return each category's share of recent shipments for every rule that has a priority variant."""
    audit = Audit.of_folder(spark, folder, as_of).for_many_rules()
    return union_all(run_concurrently(spark, audit.category_shares, CategorySource))


def store_category_priority(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return each store's mean category priority, weighted by its requirement per category."""
    return Audit.of_folder(spark, folder, as_of).store_category_priority()
