"""The drill-down mart: recent alerts per session, store, category and article, enriched with listing context."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.columns import alias_columns, all_not_null, total
from shelfgap.functions.eligibility import with_eligibility
from shelfgap.functions.time import in_trailing_days
from shelfgap.operators.joins import (
    semi_join_filter,
    lookup,
    lookup_matching_nulls,
    bloom_prefilter,
)
from shelfgap.operators.sizing import estimate_task_count
from shelfgap.scratch import materialize
from shelfgap.silver.masters import get_store_details

DRILL_DAYS = 14
GRAIN = ["session_id", "store", "maj_cat", "gen_art_number"]

_SUBTOTAL_COLUMNS = ("alert_count", "total_severity", "total_lost_qty")


def _max_aggregates(*names: str) -> dict[str, str]:
    return {name: f"max({name})" for name in names}


_CONTEXT_AGGREGATES = {
    **_max_aggregates(
        "gen_art_desc",
        "clr",
        "mj_req",
        "mj_mbq",
        "mj_disp_q",
        "mj_stk_ttl",
        "mj_opt_cnt",
        "mj_cont",
    ),
    "art_stk_ttl": "max(stk_ttl)",
    "art_str": "max(str)",
    **_max_aggregates("opt_req", "opt_mbq", "per_opt_sale", "elig_flag"),
    "elig_reason": "coalesce(max(nullif(elig_reason, 'OK')), 'OK')",
    **_max_aggregates(
        "listing", "is_new", "opt_type", "age", "excess_stk", "art_excess"
    ),
}


def drill_rows(
    alerts: DataFrame,
    listing: DataFrame,
    stores: DataFrame,
    as_of: date,
    days: int = DRILL_DAYS,
) -> DataFrame:
    """Aggregate alerts to the drill-down grain, with listing context, store details and two levels of subtotals.

    Null keys are grouped together and match no context. The subtotals, per store and category (`smc_`) and
    per session (`sess_`), are aggregated separately and joined back, because a window would put a whole session
    in one task. The context is joined last, so that its many columns are shuffled only once.
    """
    recent_alerts = alerts.where(
        in_trailing_days("run_date", as_of, days) & all_not_null("session_id")
    )
    alert_totals = materialize(
        recent_alerts.groupBy(*GRAIN).agg(
            *alias_columns(
                alert_count="count(*)",
                total_severity=total("severity"),
                total_lost_qty=total("lost_qty"),
                max_severity="max(severity)",
                rules_fired="array_join(sort_array(collect_set(rule_id)), ',')",
                last_run_date="max(run_date)",
            )
        )
    )
    enriched = lookup(alert_totals, get_store_details(stores), "store")
    for prefix, keys in (("smc", GRAIN[:3]), ("sess", GRAIN[:1])):
        subtotals = alert_totals.groupBy(*keys).agg(
            *(F.sum(name).alias(f"{prefix}_{name}") for name in _SUBTOTAL_COLUMNS)
        )
        enriched = lookup_matching_nulls(enriched, subtotals, keys)
    detail_columns = enriched.drop(*alert_totals.columns).columns
    return enriched.join(
        _aggregate_listing_context(listing, alert_totals), GRAIN, "left"
    ).select(*alert_totals.columns, *_CONTEXT_AGGREGATES, *detail_columns)


def _aggregate_listing_context(
    listing: DataFrame, alert_totals: DataFrame
) -> DataFrame:
    """Aggregate listing rows for the alerted keys, plus Bloom filter false positives. A blocking reason overrides OK."""
    session_listing = listing.where(
        semi_join_filter(materialize(alert_totals.select("session_id").distinct()))
    )
    prefiltered = bloom_prefilter(
        session_listing.withColumnRenamed("werks", "store"), alert_totals.select(*GRAIN)
    )
    return (
        with_eligibility(prefiltered)
        .repartition(estimate_task_count(alert_totals), *GRAIN)
        .groupBy(*GRAIN)
        .agg(*alias_columns(**_CONTEXT_AGGREGATES))
    )
