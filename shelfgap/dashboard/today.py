"""Summaries of the latest alerts: a digest for every filter combination and the severity heatmap."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
)

from shelfgap.functions.columns import alias_columns, all_not_null, totals
from shelfgap.functions.scoring import BUCKETS, bucket_weight, severity_bucket
from shelfgap.marts.serving import DEFAULT_ALERTS, MAX_ALERTS
from shelfgap.marts.top import get_latest_alerts
from shelfgap.operators.reshape import union_all
from shelfgap.scratch import materialize

NO_FILTER = "ALL"


def digest(
    alerts: DataFrame, as_of: date, limits: Sequence[int] = (DEFAULT_ALERTS, MAX_ALERTS)
) -> DataFrame:
    """Compute the count and lost units of the top alerts for each limit, rule filter and bucket filter.

    Filters apply after the limit. The scan keeps only the top `max(limits)` rows, so the combinations
    are computed on a few hundred alerts regardless of table size.
    """
    top_alerts = (
        get_latest_alerts(alerts, as_of)
        .orderBy(desc("run_date"), desc_nulls_last("severity"), "alert_id")
        .limit(max(limits))
        .withColumn("bucket", severity_bucket("severity"))
        .agg(
            *alias_columns(
                top="""sort_array(collect_list(struct(
                    -unix_date(run_date), severity IS NULL, -severity, alert_id, rule_id, bucket, lost_qty)))"""
            )
        )
    )
    filter_combinations = (
        top_alerts.withColumn("top_n", explode(lit(list(limits))))
        .select(
            "top_n",
            *alias_columns(
                kept="slice(top, 1, top_n)",
                rules="sort_array(array_distinct(kept.rule_id))",
            ),
        )
        .withColumn("rule_filter", explode(array_prepend("rules", NO_FILTER)))
        .withColumn("bucket_filter", explode(lit([NO_FILTER, *BUCKETS])))
    )
    filtered = filter_combinations.withColumn(
        "shown",
        F.filter(
            "kept",
            lambda alert: col("rule_filter").isin(NO_FILTER, alert.rule_id)
            & col("bucket_filter").isin(NO_FILTER, alert.bucket),
        ),
    )
    return filtered.select(
        "top_n",
        "rule_filter",
        "bucket_filter",
        *alias_columns(
            alert_count="bigint(size(shown))",
            total_lost_qty="aggregate(shown, 0D, (so_far, alert) -> so_far + coalesce(alert.lost_qty, 0))",
            rules_present="rules",
        ),
    )


def build_heatmap(alerts: DataFrame, as_of: date) -> DataFrame:
    """Compute the alert count, bucket-weighted score and band for every category and store in the latest alerts.

    The report requires the full grid, hence the cross join. Spark broadcasts a side only if its measured size allows.
    """
    populated_cells = materialize(
        get_latest_alerts(alerts, as_of)
        .where(all_not_null("maj_cat", "store"))
        .groupBy("maj_cat", "store")
        .agg(
            *alias_columns(
                alert_count="count(*)", score=F.sum(bucket_weight("severity"))
            )
        )
    )
    full_grid = (
        populated_cells.select("store")
        .distinct()
        .crossJoin(populated_cells.select("maj_cat").distinct())
    )
    cells = (
        union_all([populated_cells, full_grid])
        .groupBy("maj_cat", "store")
        .agg(*totals("alert_count", "score"))
    )
    return cells.withColumn(
        "band",
        expr(
            """CASE WHEN score = 0 THEN 'none' WHEN score < 2 THEN 'low' WHEN score < 5 THEN 'med'
                    WHEN score < 10 THEN 'high' ELSE 'crit' END"""
        ),
    )
