"""Daily KPIs per rule: in long format, as the wide rollup mart, and as a post-refresh summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate

from shelfgap.domain import RULE_IDS
from shelfgap.functions.columns import alias_columns, total
from shelfgap.functions.sketches import distinct_sketch
from shelfgap.functions.time import in_trailing_days
from shelfgap.operators.percentiles import exact_percentile

HISTORY_DAYS = 90
DAY_RULE_KEYS = ["run_date", "rule_id"]

# Maps each daily per-rule metric to the rollup column that aggregates it across all rules.
_ROLLUP_METRICS = {
    "alert_count": "all_alert_count",
    "total_lost_qty": "all_total_lost_qty",
    "total_severity": "all_total_severity",
    "p90_severity": "all_p90_severity_max",
    "distinct_stores": "all_distinct_stores_sum",
    "distinct_majcats": "all_distinct_majcats_sum",
}


def daily_kpis(alerts: DataFrame, as_of: date, days: int = HISTORY_DAYS) -> DataFrame:
    """Compute exact KPIs per day and rule: alerts, lost units, total and p90 severity, distinct stores and categories."""
    recent_alerts = alerts.where(in_trailing_days("run_date", as_of, days))
    metrics = recent_alerts.groupBy(*DAY_RULE_KEYS).agg(
        *alias_columns(
            alert_count="count(*)",
            total_lost_qty=total("lost_qty"),
            total_severity=total("severity"),
            # A retail network has a few thousand stores and fewer categories, so these sets stay small. Two
            # count(DISTINCT) aggregates would expand every alert into three rows before the shuffle.
            distinct_stores="bigint(size(collect_set(store)))",
            distinct_majcats="bigint(size(collect_set(maj_cat)))",
        )
    )
    percentiles = exact_percentile(
        recent_alerts, DAY_RULE_KEYS, "severity", 0.9, "p90_severity"
    )
    return metrics.join(percentiles, DAY_RULE_KEYS, "left").select(
        *DAY_RULE_KEYS, *_ROLLUP_METRICS
    )


def approx_daily_kpis(
    alerts: DataFrame, as_of: date, days: int = HISTORY_DAYS
) -> DataFrame:
    """Count alerts and estimate the p90 and distinct counts of `daily_kpis` with mergeable sketches, in one scan and shuffle."""
    recent_alerts = alerts.where(in_trailing_days("run_date", as_of, days))
    return recent_alerts.groupBy(*DAY_RULE_KEYS).agg(
        *alias_columns(
            alert_count="count(*)",
            p90_severity="percentile_approx(severity, 0.9, 1000)",
            distinct_stores=hll_sketch_estimate(distinct_sketch("store")),
            distinct_majcats=hll_sketch_estimate(distinct_sketch("maj_cat")),
        )
    )


def daily_rollup(alerts: DataFrame, as_of: date, days: int = HISTORY_DAYS) -> DataFrame:
    """Return the daily KPIs for the last `days` days in wide format (see `pivot_daily_kpis`)."""
    return pivot_daily_kpis(daily_kpis(alerts, as_of, days))


def pivot_daily_kpis(kpis: DataFrame) -> DataFrame:
    """Pivot `daily_kpis` to one row per day, with six columns per rule and six totals.

    A rule with no alerts gets zeros and a null percentile. The totals take the maximum percentile and
    sum the distinct counts, so a store flagged by two rules is counted twice.
    """

    def build_agg_expr(metric: str, filter_clause: str = "") -> str:
        return (
            f"max({metric}) {filter_clause}"
            if metric == "p90_severity"
            else f"coalesce(sum({metric}) {filter_clause}, 0)"
        )

    per_rule_aggs = {
        f"{rule_id.lower()}_{metric}": build_agg_expr(
            metric, f"FILTER (WHERE rule_id = '{rule_id}')"
        )
        for rule_id in RULE_IDS
        for metric in _ROLLUP_METRICS
    }
    overall_aggs = {
        name: build_agg_expr(metric) for metric, name in _ROLLUP_METRICS.items()
    }
    return kpis.groupBy("run_date").agg(*alias_columns(**per_rule_aggs, **overall_aggs))


def build_refresh_summary(alerts: DataFrame, as_of: date, days: int = 1) -> DataFrame:
    """Summarise each rule's alert count and severity, overall and for the last `days` days, with the latest run date."""
    rule_summary = (
        alerts.withColumn("recent", in_trailing_days("run_date", as_of, days))
        .groupBy("rule_id")
        .agg(
            *alias_columns(
                alert_count="count(*)",
                severity_sum="sum(severity)",
                recent_count="count_if(recent)",
                recent_severity_sum="sum(severity) FILTER (WHERE recent)",
                latest_run_date="max(run_date)",
            )
        )
    )
    return rule_summary.withColumn(
        "table_latest_run_date", alerts.agg(F.max("run_date")).scalar()
    )
