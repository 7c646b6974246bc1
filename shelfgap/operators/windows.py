"""Sum events over many overlapping time windows without joining each window to its events.

A window's total is the suffix sum at its start minus the suffix sum at its end. One running total per key therefore
serves all its windows, and the cost is O(windows + events) rather than O(windows * events).
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, least, lit

from shelfgap.functions.columns import alias_columns, all_not_null, totals
from shelfgap.operators.joins import lookup
from shelfgap.operators.reshape import union_all
from shelfgap.scratch import materialize

_MICROSECOND = timedelta(microseconds=1)


def sum_forward_window(
    starts: DataFrame,
    events: DataFrame,
    key: str,
    measures: Sequence[str],
    duration: timedelta,
    step: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """For each distinct `key` and `at` in `starts`, sum the `measures` of that key's events in (at, at + duration].

    `at` is in epoch microseconds on both sides, and a null `at` matches nothing. `first_at` is the time of the
    window's earliest event, or null if it has none. The measures should be integers, since the running totals
    are subtracted.

    Each key's timeline is split into slices of length `step`. A task sorts either the timestamps within individual
    slices or one row per slice of a key, so a hot key or a peak hour never ends up in a single task.
    """
    duration_micros = duration // _MICROSECOND
    starts = materialize(starts.where(all_not_null("at")).select(key, "at").distinct())
    matched_events = lookup(
        events.where(all_not_null("at")),
        starts.select(key).distinct(),
        key,
        "left_semi",
    )
    points = union_all(
        [
            matched_events.selectExpr(key, "at", *measures, "at AS first_at"),
            starts.selectExpr(key, "at", "true AS opens"),
            starts.selectExpr(key, f"at + {duration_micros} AS at", "true AS closes"),
        ]
    )
    aggregates = [*totals(*measures), *alias_columns(first_at="min(first_at)")]
    timeline = points.groupBy(key, "at").agg(
        *aggregates, *alias_columns(opens="any(opens)", closes="any(closes)")
    )
    timeline = materialize(
        timeline.withColumn("slice", expr(f"at div {step // _MICROSECOND}"))
    )

    def build_suffix_aggregates(
        prefix: str, order_by: str, *partition_by: str
    ) -> list[Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(desc(order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sums = [
            coalesce(F.sum(name).over(window), lit(0)).alias(prefix + name)
            for name in measures
        ]
        return [*sums, F.min("first_at").over(window).alias(f"{prefix}first_at")]

    cross_slice_sums = (
        timeline.groupBy(key, "slice")
        .agg(*aggregates)
        .select(key, "slice", *build_suffix_aggregates("far_", "slice", key))
    )
    within_slice_sums = timeline.select(
        key,
        "slice",
        "at",
        "opens",
        "closes",
        *build_suffix_aggregates("near_", "at", key, "slice"),
    )
    signed_boundaries = (
        within_slice_sums.where("opens OR closes")
        .join(cross_slice_sums, [key, "slice"])
        .withColumn(
            "sign",
            expr(
                "explode(array_compact(array(if(opens, 1, NULL), if(closes, -1, NULL))))"
            ),
        )
        .withColumn("next_at", least("near_first_at", "far_first_at"))
    )
    window_totals = signed_boundaries.groupBy(
        key, *alias_columns(start=f"if(sign > 0, at, at - {duration_micros})")
    ).agg(
        *alias_columns(
            **{name: f"sum(sign * (near_{name} + far_{name}))" for name in measures}
        ),
        *alias_columns(
            first_at=f"min(next_at) FILTER (WHERE sign > 0 AND next_at <= at + {duration_micros})"
        ),
    )
    return window_totals.withColumnRenamed("start", "at")
