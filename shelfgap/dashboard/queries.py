"""Dashboard queries over the tables in a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgap.audit import Audit
from shelfgap.dashboard import drilldown, requests, summaries, today, trends
from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.marts.serving import matching
from shelfgap.operators.reshape import union_all
from shelfgap.scratch import materialize
from shelfgap.sources.tables import Tables, read_table


def alert_digest(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return totals of the day's top alerts for every combination of rule and severity filters."""
    return today.digest(read_table(spark, folder, "alert_history"), as_of)


def severity_heatmap(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the full category-by-store grid for the latest alerts."""
    return today.build_heatmap(read_table(spark, folder, "alert_history"), as_of)


def trend_series(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return daily alert counts and lost units for charting, with one column per rule."""
    return trends.build_daily_series(read_table(spark, folder, "alert_history"), as_of)


def week_over_week(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the week-over-week change in lost units per rule, ranked by largest increase."""
    return trends.compute_weekly_change(
        read_table(spark, folder, "alert_history"), as_of
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return every allocator run with the count and lost units of its stored alerts."""
    tables = Tables.in_folder(spark, folder)
    return summaries.summarize_alerts_by_session(
        tables["listing_sessions"], tables["alert_history"]
    )


def lost_value_by_region(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the retail value of the week's lost units, rolled up from store to network level."""
    tables = Tables.in_folder(spark, folder)
    return summaries.lost_value(
        tables["alert_history"], tables["store_master"], tables["product_master"], as_of
    )


def drill_breakdown(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, days: int = 7
) -> DataFrame:
    """Return required versus allocated units at every drill level for recent successful sessions."""
    audit = Audit.of_folder(spark, folder, as_of)
    scope = audit.scope(days)
    return drilldown.compute_gap_breakdown(audit.listing(scope), audit.alloc(scope))


def _session_rows(
    spark: SparkSession, folder: str, as_of: date, session_id: str | None
) -> list[DataFrame]:
    """Return the listing and allocation rows for one session, by default the latest successful one."""
    audit = Audit.of_folder(spark, folder, as_of)
    history_tables = [audit.tables["listing_history"], audit.tables["alloc_history"]]
    if session_id:
        return [matching(df, session_id=session_id) for df in history_tables]
    return list(map(audit.scope(days=None).latest().rows_of, history_tables))


def drill_store_article(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    session_id: str | None = None,
) -> DataFrame:
    """Return the lowest drill level for a session, by default the latest successful one."""
    return drilldown.compute_store_article_gaps(
        *_session_rows(spark, folder, as_of, session_id)
    )


def drill_navigation(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    session_id: str | None = None,
    path: Sequence[str | None] = (),
) -> DataFrame:
    """Return the child nodes at each step of `path` for a session, by default the latest successful one."""
    line_sizes = materialize(
        drilldown.join_lines_with_sizes(
            *_session_rows(spark, folder, as_of, session_id)
        )
    )

    def get_nodes_at_depth(depth: int) -> DataFrame:
        nodes = drilldown.children(line_sizes, path[:depth])
        key_sql = " || '/' || ".join(list(drilldown.LEVEL_KEYS.values())[depth])
        parent_totals = (
            "parent_req AS total_req",
            "parent_allocated AS total_allocated",
        )
        return nodes.selectExpr(
            "level",
            f"{key_sql} AS key",
            *drilldown.SUM_COLUMNS,
            "gap",
            "gap_pct",
            "band",
            *parent_totals,
        )

    return union_all(map(get_nodes_at_depth, range(len(path) + 1)))


def drill_any_session(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each run's largest gap from category level down to stores and articles."""
    return requests.trace_worst_gaps(Tables.in_folder(spark, folder))


def lookup_leaf_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing and allocation rows for every session, store and article with an alert or despatch line."""
    tables = Tables.in_folder(spark, folder)
    alert_keys = tables["alert_history"].select("session_id", "store", "gen_art_number")
    despatch_keys = tables["pending_allocs"].select(
        "session_id", "st_cd", "gen_art_number"
    )
    return requests.get_leaf_rows(tables, alert_keys.union(despatch_keys))


def drill_leaf(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the raw source rows for the week's 100 most severe article-level alerts."""
    tables = Tables.in_folder(spark, folder)
    return drilldown.get_top_alert_source_rows(
        tables["alert_history"],
        tables["listing_history"],
        tables["alloc_history"],
        as_of,
    )
