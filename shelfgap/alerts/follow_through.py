"""Match alerts to the despatches approved shortly after they were raised."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from shelfgap.functions.columns import alias_columns, zero_fill_columns
from shelfgap.functions.time import (
    NANOS_PER_MICRO,
    nanos_to_micros,
    nanos_to_timestamp,
    timestamp_to_micros,
)
from shelfgap.operators.joins import lookup
from shelfgap.operators.windows import sum_forward_window

# Rules that raise article-level alerts. Other rules include an article only as an example.
ARTICLE_RULES = ("R2", "R5")

_SUBJECT_KEYS = ("store", "maj_cat", "gen_art_number")
_DESPATCH_METRICS = {
    "line_count": "1L",
    "approved_qty": "qty",
    "manual_qty": "if(session_id IS NULL, qty, 0)",
}


def match_follow_up_despatches(
    alerts: DataFrame, pending_allocs: DataFrame, within: timedelta = timedelta(days=1)
) -> DataFrame:
    """Aggregate the despatch lines approved for each alert's subject after its creation and at most `within` later.

    A null subject key on an alert is a wildcard, so one line can match many alerts. `manual_qty` is the manually entered
    quantity. `outcome` is `none` if no lines match, `covered` if they add up to at least `lost_qty`, and `partial` otherwise.
    """
    article = when(col("rule_id").isin(*ARTICLE_RULES), col("gen_art_number"))
    keyed_alerts = alerts.withColumn("gen_art_number", article).select(
        "alert_id",
        "rule_id",
        "lost_qty",
        *alias_columns(
            subject=struct(*_SUBJECT_KEYS), at=timestamp_to_micros("created_at")
        ),
    )
    # Explode each line into every combination of its subject keys and null wildcards (at most eight rows).
    lines = pending_allocs.withColumnRenamed("st_cd", "store")
    for key in _SUBJECT_KEYS:
        lines = lines.withColumn(
            key, expr(f"explode(array_distinct(array(NULL, {key})))")
        )
    approvals = lines.select(
        *alias_columns(
            subject=struct(*_SUBJECT_KEYS),
            at=nanos_to_micros("approved_at"),
            **_DESPATCH_METRICS,
        )
    )

    joined = lookup(
        keyed_alerts,
        sum_forward_window(
            keyed_alerts, approvals, "subject", list(_DESPATCH_METRICS), within
        ),
        ["at", "subject"],
    )
    outcome = """CASE WHEN line_count = 0 THEN 'none' WHEN approved_qty >= coalesce(lost_qty, 0) THEN 'covered'
                      ELSE 'partial' END"""
    return joined.withColumns(zero_fill_columns(*_DESPATCH_METRICS)).select(
        *("alert_id", "rule_id", "lost_qty", *_DESPATCH_METRICS),
        *alias_columns(
            first_approved_at=nanos_to_timestamp(f"first_at * {NANOS_PER_MICRO}"),
            outcome=outcome,
        ),
    )
