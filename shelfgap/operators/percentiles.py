"""Exact percentiles computed without holding a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, when

from shelfgap.functions.columns import alias_columns
from shelfgap.operators.joins import lookup_matching_nulls
from shelfgap.scratch import materialize

SKETCH_ACCURACY = 10_000


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    fraction: float,
    output_column: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the linearly interpolated percentile of each group's non-null values, omitting all-null groups.

    Spark's `percentile` collects every distinct value of a group in one task. Here a sketch first
    finds narrow bounds that must contain the percentile. Clamping the values to those bounds leaves
    the result unchanged and collapses all but about 0.1% of a large group into two counts before
    the shuffle. `accuracy` trades sketch size against the width of the bounds; the result is always exact.
    """
    values = df.select(*keys, *alias_columns(_value=value_expr)).where(
        "_value IS NOT NULL"
    )
    bounds = materialize(_estimate_percentile_bounds(values, keys, fraction, accuracy))
    counts = (
        lookup_matching_nulls(values, bounds, keys)
        .groupBy(*keys, *alias_columns(_value="least(greatest(_value, _low), _high)"))
        .agg(*alias_columns(_rows="count(*)"))
    )

    cumulative_window = Window.partitionBy(*keys).orderBy("_value")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.withColumns(
        {
            "_last_index": F.sum("_rows").over(cumulative_window) - 1,
            "_target": (F.sum("_rows").over(group_window) - 1) * fraction,
        }
    )
    neighbours = ranked.groupBy(*keys).agg(
        *alias_columns(
            _below="min(_value) FILTER (WHERE _last_index >= floor(_target))",
            _above="min(_value) FILTER (WHERE _last_index >= ceil(_target))",
            _weight="max(_target - floor(_target))",
        )
    )
    return neighbours.select(
        *keys, expr("_below + (_above - _below) * _weight").alias(output_column)
    )


def _estimate_percentile_bounds(
    values: DataFrame, keys: Sequence[str], fraction: float, accuracy: int
) -> DataFrame:
    """Return safe lower and upper bounds on the percentile, for groups of more than `accuracy` rows.

    The sketch's relative rank error is at most 1 / accuracy. A margin of five times that leaves at least four
    ranks to spare on each side. A bound is null (unbounded) if its margin reaches the end of the group.
    """
    low = fraction - 5 / accuracy
    high = fraction + 5 / accuracy
    estimates = values.groupBy(*keys).agg(
        percentile_approx("_value", [max(low, 0.0), min(high, 1.0)], accuracy).alias(
            "_bounds"
        ),
        *alias_columns(_rows="count(*)"),
    )
    return estimates.where(col("_rows") > accuracy).select(
        *keys,
        when(lit(low > 0), expr("_bounds[0]")).alias("_low"),
        when(lit(high < 1), expr("_bounds[1]")).alias("_high"),
    )
