"""Partition and sort the large tables so that a single session, centre or day can be read without a full scan."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfgap.functions.columns import alias_columns
from shelfgap.functions.time import nanos_to_date
from shelfgap.operators.reshape import union_all
from shelfgap.runtime import run_concurrently
from shelfgap.sources.stored_table import StoredTable
from shelfgap.sources.tables import Tables


class Layout(NamedTuple):
    """A storage layout: partitioned by `group_by`, with each file sorted by `order_by`."""

    group_by: str
    order_by: str


LAYOUTS = {
    "listing_history": Layout("session_id", "werks"),
    "alloc_history": Layout("session_id", "werks"),
    "pending_allocs": Layout("session_id", "st_cd"),
    "dc_stock": Layout("rdc", "gen_art_number"),
    "daily_sales": Layout("sales_day", "store_code"),
    "alert_history": Layout("run_date", "rule_id"),
}


def write_clustered(df: DataFrame, path: str, layout: Layout) -> StoredTable:
    """Overwrite the table at `path` using `layout`. A large partition is written by many tasks, one file each."""
    table = StoredTable(
        df.sparkSession, path, partition_by=[layout.group_by], sort_by=[layout.order_by]
    )
    table.overwrite(df)
    return table


def with_layout_keys(tables: Tables, name: str) -> DataFrame:
    """Return a table with its partition and sort columns. Adds `sales_day`, the UTC date of `sales_date`, to sales."""
    return (
        tables[name].withColumn("sales_day", nanos_to_date("sales_date"))
        if name == "daily_sales"
        else tables[name]
    )


def cluster_tables(tables: Tables, root: str) -> DataFrame:
    """Write every table in `LAYOUTS` under `root` and return per-partition statistics of the written data."""

    def cluster_table(name: str) -> DataFrame:
        df = with_layout_keys(tables, name)
        layout = LAYOUTS[name]
        stored_df = write_clustered(df, f"{root}/{name}", layout).read()
        grouped = stored_df.groupBy(
            *alias_columns(table_name=lit(name), first_key=f"string({layout.group_by})")
        )
        return grouped.agg(
            *alias_columns(
                row_count="count(*)", second_keys=f"count(DISTINCT {layout.order_by})"
            )
        )

    return union_all(run_concurrently(tables.spark, cluster_table, LAYOUTS))
