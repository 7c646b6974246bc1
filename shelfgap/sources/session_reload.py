"""Session-level refresh of the allocation history, which has no timestamp column to use as a watermark."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from shelfgap.functions.columns import alias_columns, totals
from shelfgap.operators.reshape import union_all
from shelfgap.silver.scope import Scope
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import Source
from shelfgap.sources.repair import reload_slices
from shelfgap.sources.schemas import ALLOC_HISTORY


def catch_up_sessions(
    source: Source, raw: RawLayer, scope: Scope, loaded_at: datetime | None = None
) -> None:
    """Reload the sessions in `scope`, plus any session of any age whose row count differs from the source.

    This covers missing, partially loaded and deleted sessions, including null and unknown IDs. Only the ID
    column is read for other sessions. In-place updates to old rows are handled by `reconcile_raw_tables`.
    """
    table_name = ALLOC_HISTORY.name
    source_df = raw.prepare(table_name, source.read(ALLOC_HISTORY), loaded_at)
    deltas_df = source_df.selectExpr("session_id", "1 AS rows").union(
        raw.read(table_name).selectExpr("session_id", "-1")
    )
    mismatched_df = (
        deltas_df.groupBy("session_id")
        .agg(*totals("rows"))
        .where("rows != 0")
        .select("session_id")
    )
    raw.record(
        [
            reload_slices(
                raw,
                table_name,
                source_df,
                mismatched_df.union(scope.sessions.select("session_id")),
            )
        ]
    )


def reload_sessions(
    source: Source, raw: RawLayer, scope: Scope, loaded_at: datetime | None = None
) -> DataFrame:
    """Atomically replace the stored allocations of the sessions in `scope` with the source rows.

    Only those sessions are fetched; files of other sessions are not rewritten. Returns one row per
    stored session with the action taken, the row counts before and after, and the shipped quantity.
    """
    table_name = ALLOC_HISTORY.name
    before_df = raw.read(table_name)
    source_df = raw.prepare(table_name, source.read(ALLOC_HISTORY), loaded_at)
    raw.record(
        [reload_slices(raw, table_name, source_df, scope.sessions.select("session_id"))]
    )

    combined_df = union_all(
        [
            before_df.selectExpr("session_id", "1 AS rows_before"),
            raw.read(table_name).selectExpr(
                "session_id", "1 AS rows_after", "ship_qty"
            ),
        ]
    )
    metric_columns = ("rows_before", "rows_after", "ship_qty")
    sessions_df = (
        combined_df.groupBy("session_id")
        .agg(*totals(*metric_columns))
        .where("rows_after > 0")
    )
    action = when(
        scope.contains, expr("if(rows_before > 0, 'replaced', 'added')")
    ).otherwise("kept")
    return sessions_df.select(
        "session_id", *alias_columns(action=action), *metric_columns
    )
