"""Exact, mergeable distinct counts using Spark bitmaps over dictionary-encoded values.

Distinct counts are not additive, and sketches are only approximate. Daily bitmaps can be merged over any date
range without rescanning the source rows. Each set is split into fixed-size buckets, so a large one is
spread over many rows and tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col

from shelfgap.functions.columns import alias_columns
from shelfgap.operators.ranking import with_global_row_number
from shelfgap.sources.stored_table import StoredTable


class DictionaryEncoder:
    """Map strings to consecutive integer IDs, persisted at `path`. IDs are stable, so old bitmaps stay valid."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, "dimension string, value string, number bigint"
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add the ID (`number`) for each row's `dimension` and `value`. Rows with a null value are dropped."""
        keys = ["dimension", "value"]
        dictionary = self._table.read()
        new_values = (
            df.select(*keys).dropna().distinct().join(dictionary, keys, "left_anti")
        )
        new_entries = with_global_row_number(new_values, [*map(asc, keys)], "number")
        if not new_entries.isEmpty():
            self._table.append(
                new_entries.withColumn("number", col("number") + dictionary.count())
            )
        return df.join(self._table.read(), keys)


def to_bitmaps(encoded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's `number` values into one `bitmap` per non-empty `bucket`."""
    buckets = encoded.groupBy(
        *keys, *alias_columns(bucket="bitmap_bucket_number(number)")
    )
    return buckets.agg(
        *alias_columns(bitmap="bitmap_construct_agg(bitmap_bit_position(number))")
    )


def count_distinct_from_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's bitmaps and return the cardinality as `distinct_values`."""
    buckets = bitmaps.groupBy(*keys, "bucket").agg(
        *alias_columns(bits="bitmap_count(bitmap_or_agg(bitmap))")
    )
    return buckets.groupBy(*keys).agg(*alias_columns(distinct_values="sum(bits)"))
