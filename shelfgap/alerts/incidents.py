"""Group related alerts into incidents that a planner can handle together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions.columns import alias_columns, all_not_null, total
from shelfgap.operators.components import connected_components
from shelfgap.operators.joins import lookup
from shelfgap.operators.sequences import with_streak_id
from shelfgap.scratch import materialize

ARTICLE_DAY_KEYS = ["gen_art_number", "run_date"]


def group_into_incidents(alerts: DataFrame) -> DataFrame:
    """Return each dated alert with its incident's id (the lowest alert id), size, date range and lost quantity.

    Alerts are linked if they share a store and category at most one day apart, or an article on the
    same day. An incident is a connected component of that graph. To avoid generating pairwise edges,
    all alerts in a streak of consecutive days for a store and category collapse into one node, and
    nodes that share an article and day are connected only to the lowest node among them.
    """
    dated_alerts = alerts.where(all_not_null("run_date"))
    alert_nodes = materialize(
        lookup(
            dated_alerts,
            _find_store_streaks(dated_alerts),
            ["store", "maj_cat", "run_date"],
        ).select(
            "alert_id",
            *ARTICLE_DAY_KEYS,
            "lost_qty",
            *alias_columns(node="coalesce(store_node, alert_id)")
        )
    )
    shared_article_days = (
        alert_nodes.where(all_not_null("gen_art_number"))
        .groupBy(*ARTICLE_DAY_KEYS)
        .agg(*alias_columns(lowest="min(node)", highest="max(node)"))
        .where("lowest < highest")
    )
    edges = lookup(
        alert_nodes, shared_article_days, ARTICLE_DAY_KEYS, "inner"
    ).selectExpr("node AS a", "lowest AS b")

    members = materialize(
        alert_nodes.join(connected_components(edges), "node", "left").select(
            "alert_id",
            "run_date",
            "lost_qty",
            *alias_columns(component="coalesce(component, node)")
        )
    )
    incidents = members.groupBy("component").agg(
        *alias_columns(
            incident_id="min(alert_id)",
            incident_size="count(*)",
            first_date="min(run_date)",
            last_date="max(run_date)",
            incident_lost_qty=total("lost_qty"),
        )
    )
    return lookup(members.select("alert_id", "component"), incidents, "component").drop(
        "component"
    )


def _find_store_streaks(dated_alerts: DataFrame) -> DataFrame:
    """Return, per store, category and day, the lowest alert id in its streak of consecutive days."""
    keys = ["store", "maj_cat"]
    daily_min_ids = (
        dated_alerts.where(all_not_null(*keys))
        .groupBy(*keys, "run_date")
        .agg(*alias_columns(lowest="min(alert_id)"))
    )
    node_id = F.min("lowest").over(Window.partitionBy(*keys, "streak"))
    return with_streak_id(daily_min_ids, keys, "run_date").select(
        *keys, "run_date", node_id.alias("store_node")
    )
