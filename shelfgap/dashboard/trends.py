"""Alert volumes over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from shelfgap.domain import RULE_IDS
from shelfgap.functions.columns import alias_columns, total, zero_fill_columns
from shelfgap.functions.time import in_trailing_days

CHART_DAYS = 30
METRICS = ("count", "lost_qty")


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per `run_date` from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(start_date), expr("int(id)")).alias("run_date"))


def build_daily_series(
    alerts: DataFrame, as_of: date, num_days: int = CHART_DAYS
) -> DataFrame:
    """Pivot daily metrics to one column per rule for the `num_days` days ending on `as_of`, zero-filling gaps."""
    pivot_exprs = {
        rule_id.lower(): f"sum(value) FILTER (WHERE rule_id = '{rule_id}')"
        for rule_id in RULE_IDS
    }
    daily_metrics = (
        alerts.where(in_trailing_days("run_date", as_of, num_days - 1))
        .groupBy("run_date", "rule_id")
        .agg(*alias_columns(count="double(count(*))", lost_qty="sum(lost_qty)"))
        .unpivot(["run_date", "rule_id"], METRICS, "metric", "value")
        .groupBy("run_date", "metric")
        .agg(*alias_columns(**pivot_exprs))
    )
    date_spine = build_date_spine(
        alerts.sparkSession, as_of - timedelta(days=num_days - 1), as_of
    )
    metric_spine = date_spine.withColumn("metric", explode(lit(list(METRICS))))
    return metric_spine.join(daily_metrics, ["run_date", "metric"], "left").withColumns(
        zero_fill_columns(*pivot_exprs)
    )


def compute_weekly_change(
    alerts: DataFrame, as_of: date, num_days: int = CHART_DAYS
) -> DataFrame:
    """Compare each charted rule's lost units in the seven days ending on `as_of` with the previous seven days."""
    weekly_totals = (
        alerts.where(in_trailing_days("run_date", as_of, num_days - 1))
        .withColumn("age", datediff(lit(as_of), "run_date"))
        .groupBy("rule_id")
        .agg(
            *alias_columns(
                this_week=total("if(age div 7 = 0, lost_qty, 0)"),
                last_week=total("if(age div 7 = 1, lost_qty, 0)"),
            )
        )
        .select(
            "*",
            *alias_columns(
                delta="this_week - last_week",
                pct="coalesce(try_divide(100 * delta, last_week), if(this_week > 0, 100, 0))",
            ),
        )
    )
    # The unpartitioned window is safe because there is only one row per rule.
    return weekly_totals.withColumn(
        "position", row_number().over(Window.orderBy(desc("delta"), "rule_id"))
    )
