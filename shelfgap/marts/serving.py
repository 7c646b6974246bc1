"""Queries that serve dashboard requests.

Parameters may be raw text from a URL. They are validated here and only ever used as literal values.
Every result row includes a 1-based `position`.
"""

import re
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, desc_nulls_last, lit

from shelfgap.marts.daily import daily_rollup
from shelfgap.operators.ranking import get_top_rows
from shelfgap.operators.reshape import union_all

DEFAULT_ALERTS, MAX_ALERTS = 20, 500
DEFAULT_TREND_DAYS, MAX_TREND_DAYS = 30, 365
MAX_SESSIONS = 500
MAX_DRILL_ROWS = 5_000


def parse_clamped_int(value: int | str | None, default: int, max_value: int) -> int:
    """Parse the leading integer of `value` and clamp it to [1, `max_value`]. Return `default` if there is none."""
    match = re.match(r"\s*[+-]?[0-9]+", str(value))
    return int(min(max(float(match.group()), 1), max_value)) if match else default


def filter_by_run_date(df: DataFrame, run_date: date | str | None) -> DataFrame:
    """Filter to a YYYY-MM-DD run date. Other formats are ignored; an invalid calendar date matches no rows."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(run_date)):
        return df
    return df.where(col("run_date") == lit(str(run_date)).try_cast("date"))


def matching(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping missing or empty filter values."""
    for name, value in filters.items():
        if value:
            df = df.where(col(name) == lit(value))
    return df


def most_pressing(
    ranked_alerts: DataFrame,
    limit: int | str | None = None,
    run_date: date | str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of the top-alerts mart, ordered by newest run date, then severity rank."""
    order = [desc("run_date"), asc("severity_rank")]
    return get_top_rows(
        filter_by_run_date(ranked_alerts, run_date),
        order,
        parse_clamped_int(limit, DEFAULT_ALERTS, MAX_ALERTS),
    )


def recent_days(
    alerts: DataFrame, as_of: date, days: int | str | None = None
) -> DataFrame:
    """Return the daily rollup since `as_of - days`, oldest first, computed on demand for just that range."""
    days = parse_clamped_int(days, DEFAULT_TREND_DAYS, MAX_TREND_DAYS)
    return get_top_rows(daily_rollup(alerts, as_of, days), [asc("run_date")], days + 1)


def newest_sessions(
    sessions: DataFrame, run_date: date | str | None = None
) -> DataFrame:
    """List the conformed sessions available for drill-down, newest first."""
    selected = filter_by_run_date(sessions, run_date).select(
        "session_id", "status", "run_date", "started_at", "finished_at"
    )
    return get_top_rows(
        selected, [desc_nulls_last("run_date"), desc("session_id")], MAX_SESSIONS
    )


def session_drill(
    drill_rows: DataFrame,
    session_id: str | None = None,
    store: str | None = None,
    maj_cat: str | None = None,
) -> DataFrame:
    """Return one session's rows from the drill mart, optionally filtered by store or category."""
    if not session_id:
        raise ValueError("a drill request needs a session_id")
    filtered = matching(drill_rows, session_id=session_id, store=store, maj_cat=maj_cat)
    order = [asc_nulls_last(name) for name in ("store", "maj_cat", "gen_art_number")]
    return get_top_rows(filtered, order, MAX_DRILL_ROWS)


def serve_requests(
    handler: Callable[..., DataFrame], requests: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Run `handler` for each named request and union the results, labelling each row with its `request`."""
    return union_all(
        handler(**parameters).select(lit(name).alias("request"), "*")
        for name, parameters in requests.items()
    )
