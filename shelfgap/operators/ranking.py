"""Ranking operators: global row numbers, top-N rows and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.scratch import materialize

# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
ROW_ID_BITS = 33


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a consecutive, 1-based row number following `order`, which should have no ties.

    An unpartitioned window would sort everything in one task. Here each range partition is sorted and
    numbered by its own task, then offset by the row count of the preceding partitions. The sorted rows
    are materialized first, because recomputing them could produce different partition boundaries.
    """
    numbered = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_range", shiftright("_id", ROW_ID_BITS))

    # Collects only one row per shuffle partition, regardless of table size.
    offsets, preceding_rows = [], 0
    for partition_id, row_count in sorted(numbered.groupBy("_range").count().collect()):
        offsets.append(
            (partition_id, preceding_rows + 1 - (partition_id << ROW_ID_BITS))
        )
        preceding_rows += row_count
    offsets = create_small_dataframe(
        df.sparkSession, offsets, "_range bigint, _shift bigint"
    )

    with_offsets = numbered.join(broadcast(offsets), "_range")
    return with_offsets.select(*df.columns, expr("_id + _shift").alias(output_column))


def get_top_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows in `order`, with a 1-based `position`.

    Each task emits only its local top rows, so the unpartitioned window sees at most `limit` rows.
    """
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def deduplicate_by_key(df: DataFrame, key: str, by: str) -> DataFrame:
    """Keep the row with the lowest `by` (nulls last) for each non-null `key`; the other columns break ties."""
    tiebreakers = ", ".join(name for name in df.columns if name not in (key, by))
    min_row = expr(
        f"min(struct({by} IS NULL AS _missing, {by}, {tiebreakers})) AS _row"
    )
    deduplicated = df.where(f"{key} IS NOT NULL").groupBy(key).agg(min_row)
    return deduplicated.select(key, "_row.*").drop("_missing")
