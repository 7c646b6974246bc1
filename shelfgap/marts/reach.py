"""Exact distinct counts of alerted stores, categories and articles over a date range, computed from daily bitmaps.

The daily rollup can only sum its distinct counts, which counts a store once for each day and rule it appears in.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, explode, lit

from shelfgap.alerts.table import AlertTable
from shelfgap.functions.columns import alias_columns, is_in_null_safe, total
from shelfgap.marts.daily import DAY_RULE_KEYS
from shelfgap.operators.bitmaps import (
    DictionaryEncoder,
    count_distinct_from_bitmaps,
    to_bitmaps,
)
from shelfgap.scratch import materialize
from shelfgap.silver.kept import materialize_incrementally

SPAN_DAYS = (1, 7, 30, 90)
ALL_RULES = "ALL"

_REACH_DIMENSIONS = {
    "stores": "store",
    "categories": "maj_cat",
    "articles": "string(gen_art_number)",
}


def daily_bitmaps(alerts: DataFrame, encoder: DictionaryEncoder) -> DataFrame:
    """Build bitmaps of the distinct stores, categories and articles for each day and rule."""
    dimensions = alerts.select(*DAY_RULE_KEYS, *alias_columns(**_REACH_DIMENSIONS))
    values = materialize(
        dimensions.unpivot(
            DAY_RULE_KEYS, list(_REACH_DIMENSIONS), "dimension", "value"
        ).distinct()
    )
    return to_bitmaps(encoder.numbered(values), [*DAY_RULE_KEYS, "dimension"])


def refresh_daily_bitmaps(
    alerts: AlertTable, folder: str, as_of: date, days: int = max(SPAN_DAYS)
) -> DataFrame:
    """Refresh and return the `daily_bitmaps` stored in `folder`, reading only days written since the last call."""
    encoder = DictionaryEncoder(alerts.spark, f"{folder}/subject_numbers")

    def build(changed_days: Collection[str]) -> DataFrame:
        return daily_bitmaps(
            alerts.read().where(is_in_null_safe("run_date", changed_days)), encoder
        )

    return materialize_incrementally(
        alerts.spark,
        f"{folder}/daily_bitmaps",
        "run_date",
        alerts.days(as_of, days),
        build,
    )


def compute_reach_by_span(
    bitmaps: DataFrame, as_of: date, spans: Sequence[int] = SPAN_DAYS
) -> DataFrame:
    """Count distinct values per dimension from `as_of - span_days` through `as_of`, per rule and for `ALL_RULES`."""
    span_bitmaps = (
        bitmaps.withColumn("span_days", explode(lit(sorted(set(spans)))))
        .where(datediff(lit(as_of), "run_date").between(0, col("span_days")))
        .withColumn("rule_id", explode(array("rule_id", lit(ALL_RULES))))
    )
    keys = ["span_days", "rule_id"]
    counts = {
        name: total(f"if(dimension = '{name}', distinct_values, 0)")
        for name in _REACH_DIMENSIONS
    }
    return (
        count_distinct_from_bitmaps(span_bitmaps, [*keys, "dimension"])
        .groupBy(*keys)
        .agg(*alias_columns(**counts))
    )
