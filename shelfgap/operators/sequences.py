"""Order-dependent operators: skew-resistant lag and streaks of consecutive days (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, lag, struct


def with_previous_row(
    df: DataFrame,
    key: str,
    period: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the `carry` columns from the preceding row with the same `key`.

    Rows are ordered by the `period` columns and then by the `order` expressions, all ascending with
    nulls first; `key` and `period` must not be null. The window is partitioned by key and period, so no task
    sorts a hot key's whole history. The first row of a period gets the last row of the previous period,
    looked up in an aggregate with one row per key and period.
    """
    with_structs = df.withColumns(
        {"_order": struct(*map(expr, order)), "_carry": struct(*carry)}
    )
    period_boundaries = (
        with_structs.groupBy(key, *period)
        .agg(expr("max(struct(_order, _carry))._carry AS _last"))
        .withColumn(
            "_handover", lag("_last").over(Window.partitionBy(key).orderBy(*period))
        )
        .drop("_last")
    )
    period_window = Window.partitionBy(key, *period).orderBy("_order", "_carry")
    return (
        with_structs.withColumn("_neighbour", lag("_carry").over(period_window))
        .join(period_boundaries, [key, *period])
        .select(*df.columns, expr("coalesce(_neighbour, _handover) AS previous"))
    )


def with_streak_id(
    df: DataFrame, keys: Sequence[str], date_column: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Add `streak`, each row's date minus its row number among the rows with the same `keys`.

    With one row per key and day, the value is constant across each run of consecutive calendar days. Pass rows
    already aggregated to one per day or per allocator run, so that window partitions stay small.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(date_column, *ties)
    )
    return df.withColumn("streak", date_sub(date_column, row_number))
