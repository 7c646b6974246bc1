"""Alert aggregates by allocator run and by geography."""

from datetime import date

from pyspark.sql import DataFrame

from shelfgap.functions.columns import (
    alias_columns,
    all_not_null,
    total,
    totals,
    zero_fill_columns,
)
from shelfgap.functions.time import in_trailing_days
from shelfgap.operators.joins import lookup
from shelfgap.operators.reshape import rollup_level_name
from shelfgap.silver.masters import get_article_details, get_store_details
from shelfgap.silver.views import conform_sessions


def summarize_alerts_by_session(sessions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per allocator run with its alert count, distinct rule and store counts, and lost units."""
    metrics = {
        "alert_count": "count(*)",
        "rule_count": "count(DISTINCT rule_id)",
        "store_count": "count(DISTINCT store)",
        "total_lost_qty": "sum(lost_qty)",
    }
    runs = conform_sessions(sessions).select("session_id", "run_date", "status")
    alert_totals = alerts.groupBy("session_id").agg(*alias_columns(**metrics))
    return runs.join(alert_totals, "session_id", "left").withColumns(
        zero_fill_columns(*metrics)
    )


def lost_value(
    alerts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    as_of: date,
    days: int = 7,
) -> DataFrame:
    """Aggregate recent lost units and their retail value per store, rolled up to state, zone and network."""
    metrics = {
        "alert_count": "count(*)",
        "lost_qty": total("lost_qty"),
        "lost_value": total("lost_qty * mrp"),
        "unpriced_alerts": "count_if(mrp IS NULL)",
    }
    recent_alerts = alerts.where(
        in_trailing_days("run_date", as_of, days) & all_not_null("store")
    )
    priced_alerts = lookup(
        recent_alerts, get_article_details(products, "mrp"), "gen_art_number"
    )
    store_totals = (
        priced_alerts.groupBy("store")
        .agg(*alias_columns(**metrics))
        .join(get_store_details(stores), "store", "left")
    )

    rollup_keys = ["store_zone", "store_state", "store"]
    nodes = store_totals.rollup(*rollup_keys).agg(
        rollup_level_name("network", "zone", "state", "store"), *totals(*metrics)
    )
    return nodes.select("level", *rollup_keys, *metrics)
