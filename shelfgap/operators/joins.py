"""Join helpers for skewed keys, null-safe keys, time ranges and semi-join filters."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    pmod,
    xxhash64,
)

from shelfgap.functions.time import nanos_to_micros

_MICROSECOND = timedelta(microseconds=1)
_KEYS_PER_WORD = 6


def semi_join_filter(keys: DataFrame) -> Column:
    """Build a predicate matching rows whose column of the same name has a value in the single-column `keys`.

    Combines a semi-join with a min/max range filter on the keys. Evaluation is lazy: at run time Spark pushes the
    range down to the scan, and applies a Bloom filter before the shuffle if there are too many keys to
    broadcast. Keys derived from a large table should be materialized, so that Spark knows their size.
    """
    (key_column,) = keys.columns
    # Spark would merge min and max into one subquery, whose fields it cannot push down to a scan.
    bounds = (
        keys.orderBy(order(key_column)).limit(1).scalar()
        for order in (asc_nulls_last, desc_nulls_last)
    )
    in_range = col(key_column).between(*bounds)
    # Filtering the keys side triggers dynamic partition pruning, which also skips partitions between the keys.
    return in_range & col(key_column).isin(keys.where(in_range))


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, max_words: int = 1 << 21
) -> DataFrame:
    """Keep the rows of `df` that match `keys` on its columns, plus a few percent false positives, without shuffling `df`.

    Use this before an exact join when there are too many keys to broadcast. It broadcasts a Bloom filter of at
    most `max_words` 64-bit words, whose false positive rate rises once it saturates. `keys` is read twice.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
    # Cast to a common type, because equal values of different types hash differently.
    common_schema = df.select(keys.columns).union(keys).schema
    hash_expr = f"xxhash64({', '.join(f'CAST({field.name} AS {field.dataType.simpleString()})' for field in common_schema)})"
    word_index = expr(f"shiftrightunsigned({hash_expr}, 18) % {num_words}")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) == bit_mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def lookup(
    facts: DataFrame, details: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `facts` to `details` that are aggregated by the join keys.

    Spark broadcasts `details` if it turns out to be small. Otherwise, AQE can split a skewed partition
    only when both sides come directly from a shuffle, and Spark would not reshuffle an aggregate already
    partitioned on the join keys. Wrapping one key in a no-op expression forces that shuffle.
    """
    key = keys if isinstance(keys, str) else keys[0]
    return facts.join(
        details.withColumn(key, expr(f"greatest({key}, {key})")), keys, how
    )


def lookup_matching_nulls(
    facts: DataFrame, details: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe equality, so that null keys match each other as they do in `groupBy`."""
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return facts.join(details.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )


def join_crowded(
    left: DataFrame, right: DataFrame, key: str, least_cell_rows: int = 1_000
) -> DataFrame:
    """Inner join two large DataFrames with salting, where either side may be skewed on `key`.

    Rows are first counted per key. A key that exceeds one cell (a quarter of an average task's rows, and at least
    `least_cell_rows`) is split into a grid: each side is salted along one axis and replicated along the other.
    """
    num_cells = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    key_counts = tagged_keys.groupBy(key).agg(
        expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
    )
    rows_per_cell = key_counts.agg(
        expr(f"greatest(sum(lefts + rights) / {num_cells}, {least_cell_rows})")
    ).scalar()
    grid_sizes = key_counts.withColumn("cell_rows", rows_per_cell).selectExpr(
        key, "ceil(lefts / cell_rows) AS _height", "ceil(rights / cell_rows) AS _width"
    )
    # Safe to broadcast: fewer than `num_cells` keys can each hold more than 1 / `num_cells` of all rows.
    skewed_keys = broadcast(grid_sizes.where("_height * _width > 1"))

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        # Salt by row hash so that a retried task assigns each row to the same cell.
        return df.join(skewed_keys, key, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), expr(f"coalesce({salt_axis}, 1)")).alias(
                f"{salt_axis}_at"
            ),
            expr(
                f"explode(sequence(0, coalesce({replica_axis}, 1) - 1)) AS {replica_axis}_at"
            ),
        )

    salt_columns = ["_height_at", "_width_at"]
    return (
        salt_and_replicate(left, "_height", "_width")
        .join(salt_and_replicate(right, "_width", "_height"), [key, *salt_columns])
        .drop(*salt_columns)
    )


def join_time_band(
    anchors: DataFrame,
    events: DataFrame,
    anchor_nanos: str,
    event_nanos: str,
    before: timedelta,
    after: timedelta,
    bucket: timedelta = timedelta(hours=1),
    join: Callable[[DataFrame, DataFrame, str], DataFrame] = DataFrame.join,
) -> DataFrame:
    """Range join each anchor to the events in the inclusive interval [anchor - `before`, anchor + `after`].

    A plain range condition would compare every anchor with every event. Instead, each anchor is exploded
    into the few time buckets its interval overlaps and each event is assigned to one bucket, giving an
    equi-join that finds each pair once. Times are truncated to microseconds; null times match nothing.
    For large inputs, pass `join_crowded` as `join`, or all rows of a skewed bucket end up in a single task.
    """
    bucket_micros = bucket // _MICROSECOND
    anchor_time = nanos_to_micros(anchor_nanos)
    bucketed_anchors = anchors.withColumns(
        {
            "_from": anchor_time - before // _MICROSECOND,
            "_to": anchor_time + after // _MICROSECOND,
        }
    ).selectExpr(
        "*",
        f"explode(sequence(_from div {bucket_micros}, _to div {bucket_micros})) AS _bucket",
    )
    bucketed_events = events.withColumn("_at", nanos_to_micros(event_nanos)).selectExpr(
        "*", f"_at div {bucket_micros} AS _bucket"
    )
    pairs = join(bucketed_anchors, bucketed_events, "_bucket").where(
        "_at >= _from AND _at <= _to"
    )
    return pairs.drop("_bucket", "_from", "_to", "_at")
