"""Reconcile raw tables with their sources after rows were missed, updated or deleted.

Watermark-based loads cannot detect those changes, so the large tables are compared by slice (one session
or one day), and only the mismatched slices are reloaded.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfgap.functions.columns import (
    alias_columns,
    is_in_null_safe,
    row_hash,
    totals,
    zero_fill_columns,
)
from shelfgap.operators.joins import lookup_matching_nulls
from shelfgap.operators.reshape import union_all
from shelfgap.runtime import run_concurrently, utc_now
from shelfgap.scratch import materialize
from shelfgap.sources.landing import select_source_content
from shelfgap.sources.raw_layer import RawLayer, Watermark
from shelfgap.sources.readers import Source
from shelfgap.sources.schemas import DAY

# The column that each raw table is sliced by. Each distinct value, including null, is one slice.
SLICE_KEYS = {
    "listing_history": "session_id",
    "alloc_history": "session_id",
    "pending_allocs": "session_id",
    "dc_stock": "stock_date",
    "daily_sales": DAY,
}


def reconcile_raw_tables(
    source: Source, raw_layer: RawLayer, tables: Iterable[str] | None = None
) -> DataFrame:
    """Reload every slice that differs from the source in the given tables (default: all of `SLICE_KEYS`).

    Returns one row per slice in the source or target: whether it was kept or reloaded, its missing and surplus
    row counts, and its row counts before and after. Each table is updated atomically, and an interrupted run
    can be completed by rerunning it.
    """
    tables = list(SLICE_KEYS if tables is None else tables)
    if unknown := sorted(set(tables) - set(SLICE_KEYS)):
        raise ValueError(
            f"cannot repair {unknown} by slice; choose from {list(SLICE_KEYS)}"
        )
    loaded_at = utc_now()
    stored_watermarks = raw_layer.progress()

    def reconcile_table(table_name: str) -> tuple[DataFrame, Watermark]:
        target = raw_layer.copies[table_name]
        slice_key = SLICE_KEYS[table_name]
        source_df = raw_layer.prepare(
            table_name, source.read(raw_layer.specs[table_name]), loaded_at
        )
        before_df = target.read()
        slices_df = materialize(
            _compute_slice_checksums(
                _build_signed_hashes(source_df, before_df, slice_key), slice_key
            )
        )
        mismatched_df = slices_df.where("differs").select(slice_key)

        watermark = stored_watermarks.get(table_name)
        if not mismatched_df.isEmpty():
            watermark = reload_slices(raw_layer, table_name, source_df, mismatched_df)
        elif watermark is None or not watermark.describes(target):
            watermark = raw_layer.measured_watermark(table_name, rows_loaded=0)
        changes_df = _build_signed_hashes(target.read(), before_df, slice_key).where(
            _slice_filter(mismatched_df)
        )
        return (
            _build_reconciliation_report(table_name, slices_df, changes_df),
            watermark,
        )

    reports, watermarks = zip(
        *run_concurrently(raw_layer.spark, reconcile_table, tables)
    )
    raw_layer.record(watermarks)
    return union_all(reports)


def reload_slices(
    raw_layer: RawLayer, table_name: str, source_df: DataFrame, slices_df: DataFrame
) -> Watermark:
    """Overwrite the given slices of a raw table from the prepared `source_df` and return the updated watermark."""
    predicate = _slice_filter(slices_df)
    target = raw_layer.copies[table_name]
    target.replace_where(predicate, source_df.where(predicate))
    return raw_layer.measured_watermark(
        table_name, target.read().where(predicate).count()
    )


def _slice_filter(slices_df: DataFrame) -> Column:
    return is_in_null_safe(
        slices_df.columns[0], {value for (value,) in slices_df.collect()}
    )


def _build_signed_hashes(
    expected_df: DataFrame, stored_df: DataFrame, slice_key: str
) -> DataFrame:
    """Return each row's slice key and content hash, with `sign` 1 for expected rows and -1 for stored rows."""
    return union_all(
        df.select(
            slice_key, *alias_columns(digest=row_hash(*df.columns), sign=lit(sign))
        )
        for sign, df in (
            (1, select_source_content(expected_df)),
            (-1, select_source_content(stored_df)),
        )
    )


def _compute_slice_checksums(signed_hashes_df: DataFrame, slice_key: str) -> DataFrame:
    """Flag slices whose signed hashes do not cancel out. Partial aggregation shuffles only one row per slice and task."""
    return signed_hashes_df.groupBy(slice_key).agg(
        *alias_columns(
            rows_before="count_if(sign < 0)",
            differs="sum(sign) != 0 OR sum(sign * CAST(digest AS DECIMAL(20))) != 0",
        )
    )


def _build_reconciliation_report(
    table_name: str, slices_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    slice_key = SLICE_KEYS[table_name]
    net_counts_df = changes_df.groupBy(slice_key, "digest").agg(*totals("sign"))
    diff_counts_df = net_counts_df.groupBy(slice_key).agg(
        *alias_columns(
            missing_rows="sum(greatest(sign, 0))",
            surplus_rows="sum(greatest(-sign, 0))",
        )
    )
    metrics_df = lookup_matching_nulls(
        slices_df, diff_counts_df, [slice_key]
    ).withColumns(zero_fill_columns("missing_rows", "surplus_rows"))
    return metrics_df.select(
        *alias_columns(
            table_name=lit(table_name),
            slice_key=f"string({slice_key})",
            action="if(differs, 'reloaded', 'kept')",
        ),
        "missing_rows",
        "surplus_rows",
        "rows_before",
        *alias_columns(rows_after="rows_before + missing_rows - surplus_rows"),
    )
