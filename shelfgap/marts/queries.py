"""Mart and serving queries over the `alert_history` table of a data folder.

The serving queries take a batch of named `requests`, each a dictionary of parameters.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfgap.audit import Audit
from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.functions.time import in_trailing_days
from shelfgap.marts import daily, reach, serving
from shelfgap.marts.drill import drill_rows
from shelfgap.marts.top import ranked_alerts
from shelfgap.operators.bitmaps import DictionaryEncoder
from shelfgap.scratch import materialize, new_scratch_path
from shelfgap.silver.scope import Scope
from shelfgap.silver.views import conform_sessions
from shelfgap.sources.tables import Tables, read_table

DEFAULT_REQUESTS = {"default": {}}

# The mart columns shown in the alert list and the drill-down table.
ALERT_LIST_COLUMNS = """alert_id rule_id session_id run_date store store_name maj_cat gen_art_number
    gen_art_desc lost_qty root_cause fix_action severity severity_rank severity_bucket""".split()
DRILL_TABLE_COLUMNS = (
    """session_id store maj_cat gen_art_number store_name alert_count total_severity
    total_lost_qty rules_fired mj_req opt_req elig_reason smc_alert_count smc_total_lost_qty
    sess_alert_count sess_total_lost_qty""".split()
)


def mart_alerts_top(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the latest two days of alerts ranked by severity, with store and product details."""
    tables = Tables.in_folder(spark, folder)
    return ranked_alerts(
        tables["alert_history"], tables["store_master"], tables["product_master"], as_of
    )


def rule_daily_kpis(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return exact daily KPIs per rule for the last 90 days."""
    return daily.daily_kpis(read_table(spark, folder, "alert_history"), as_of)


def approx_rule_daily_kpis(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return daily KPIs per rule with an approximate percentile and approximate distinct counts."""
    return daily.approx_daily_kpis(read_table(spark, folder, "alert_history"), as_of)


def mart_daily_rollup(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the daily KPIs pivoted to one row per day, with a column group for each rule."""
    return daily.daily_rollup(read_table(spark, folder, "alert_history"), as_of)


def alert_reach(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    spans: Sequence[int] = reach.SPAN_DAYS,
) -> DataFrame:
    """Return exact distinct counts of alerted stores, categories and articles over trailing windows, per rule and overall."""
    alerts = read_table(spark, folder, "alert_history").where(
        in_trailing_days("run_date", as_of, max(spans))
    )
    bitmaps = reach.daily_bitmaps(
        alerts, DictionaryEncoder(spark, new_scratch_path(spark, "numbers"))
    )
    return reach.compute_reach_by_span(bitmaps, as_of, spans)


def mart_drill_session(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return two weeks of alerts aggregated by session, store, category and article, with context and subtotals."""
    tables = Audit.of_folder(spark, folder, as_of).tables
    return drill_rows(
        tables["alert_history"],
        tables["listing_history"],
        tables["store_master"],
        as_of,
    )


def alert_audit(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the post-refresh summary: alert count and severity per rule, and the latest run date."""
    return daily.build_refresh_summary(
        read_table(spark, folder, "alert_history"), as_of
    )


def top_alerts(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    requests: Mapping = DEFAULT_REQUESTS,
) -> DataFrame:
    """Return the highest-priority alerts for each request's `limit` and `run_date`."""
    mart = materialize(
        mart_alerts_top(spark, folder, as_of).select(*ALERT_LIST_COLUMNS)
    )
    return serving.serve_requests(partial(serving.most_pressing, mart), requests)


def alert_trends(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    days: int | str | None = None,
) -> DataFrame:
    """Return the daily rollup for the last `days` days, oldest first."""
    return serving.recent_days(read_table(spark, folder, "alert_history"), as_of, days)


def list_sessions(
    spark: SparkSession, folder: str, requests: Mapping = DEFAULT_REQUESTS
) -> DataFrame:
    """List the allocator sessions available for drill-down, for each request's `run_date`."""
    sessions = conform_sessions(read_table(spark, folder, "listing_sessions"))
    return serving.serve_requests(partial(serving.newest_sessions, sessions), requests)


def drill_store_category(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    requests: Mapping = DEFAULT_REQUESTS,
) -> DataFrame:
    """Return the latest successful session's drill-down rows for each request's `store` and `maj_cat`."""
    tables = Audit.of_folder(spark, folder, as_of).tables
    latest_session = (
        Scope.trailing(tables["listing_sessions"], as_of, days=None)
        .latest()
        .sessions.first()
    )
    if latest_session is None:
        raise ValueError(f"no successful session to drill into on or before {as_of}")

    # Subtotals never span sessions, so the mart only needs to be built for this session.
    alerts = serving.matching(
        tables["alert_history"], session_id=latest_session.session_id
    )
    mart = drill_rows(alerts, tables["listing_history"], tables["store_master"], as_of)
    mart = materialize(mart.select(*DRILL_TABLE_COLUMNS))
    return serving.serve_requests(
        partial(serving.session_drill, mart, latest_session.session_id), requests
    )
