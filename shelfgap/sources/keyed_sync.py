"""Synchronize a raw table with its source by key, regardless of row timestamps.

Joining source and target would shuffle both in full to find a handful of changes. Instead, key hashes are split into
a Merkle-style tree of ranges, each with a checksum of its rows on either side. Only ranges whose checksums differ
are subdivided, and only the rows in mismatched leaves are shuffled and compared column by column.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, lit, shiftright

from shelfgap.functions.columns import checksum, alias_columns, row_hash, totals
from shelfgap.operators.reshape import union_all
from shelfgap.runtime import run_concurrently, utc_now
from shelfgap.scratch import materialize
from shelfgap.sources.landing import select_source_content
from shelfgap.sources.raw_layer import RawLayer, Watermark
from shelfgap.sources.readers import Source

# Each range has 2 ** BITS_PER_LEVEL child ranges.
BITS_PER_LEVEL = 10
LEAF_ROWS = 64


class KeyChanges(NamedTuple):
    """The changes needed to make a target table match its source.

    `keys` lists each changed key with its `change` (insert, update or delete), `rows_before` and `rows_after`.
    `rows` holds the source rows for those keys, and `contains` is a predicate that matches them on either side.
    """

    keys: DataFrame
    rows: DataFrame
    contains: Column


def sync_by_key(
    source: Source, raw_layer: RawLayer, keys_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Sync each table in `keys_by_table` with its source and return the changed keys, labelled with `table_name`.

    Keys may be non-unique or null. Rows of unchanged keys keep their load time, and a table with no changes is not
    written. Each table is updated atomically, so an interrupted run is completed by the next one.
    """
    for name, key_columns in keys_by_table.items():
        if (
            name not in raw_layer.specs
            or not key_columns
            or not set(key_columns) <= set(raw_layer.specs[name].schema.names)
        ):
            raise ValueError(
                f"{list(key_columns)} of {name} are not columns of a table in the manifest"
            )
    loaded_at = utc_now()
    progress = raw_layer.progress()
    new_watermarks = list[Watermark]()

    def sync_table(name: str) -> DataFrame:
        target = raw_layer.copies[name]
        changes = diff_by_key(
            raw_layer.prepare(name, source.read(raw_layer.specs[name]), loaded_at),
            target.read(),
            keys_by_table[name],
        )
        if not changes.keys.isEmpty():
            target.replace_where(changes.contains, changes.rows)
        if name not in progress or not progress[name].describes(target):
            new_watermarks.append(
                raw_layer.measured_watermark(name, changes.rows.count())
            )
        return changes.keys.select(lit(name).alias("table_name"), "*")

    try:
        return union_all(run_concurrently(raw_layer.spark, sync_table, keys_by_table))
    finally:
        if new_watermarks:
            raw_layer.record(new_watermarks)


def diff_by_key(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    leaf_rows: int = LEAF_ROWS,
) -> KeyChanges:
    """Find the keys whose rows differ in the columns of `target_df`, ignoring load times.

    The comparison is null-safe and takes duplicate rows into account.
    """

    def select_content(df: DataFrame) -> DataFrame:
        return select_source_content(df.select(*target_df.columns))

    is_candidate = differing_ranges_filter(
        select_content(source_df), select_content(target_df), keys, leaf_rows
    )
    candidates = materialize(source_df.where(is_candidate))
    combined = _union_with_side_flag(
        select_content(candidates), select_content(target_df.where(is_candidate))
    )
    row_counts = combined.groupBy(*select_content(target_df).columns).agg(
        *alias_columns(
            rows_before="count_if(NOT _wanted)", rows_after="count_if(_wanted)"
        )
    )
    key_diffs = row_counts.groupBy(*keys).agg(
        *alias_columns(_differs="any(rows_before != rows_after)"),
        *totals("rows_before", "rows_after"),
    )
    change_type = "CASE WHEN rows_before = 0 THEN 'insert' WHEN rows_after = 0 THEN 'delete' ELSE 'update' END"
    changed_keys = materialize(
        key_diffs.where("_differs").select(
            *keys, *alias_columns(change=change_type), "rows_before", "rows_after"
        )
    )

    # Hash collisions are harmless: an unchanged key with the same hash is in the same leaf, so it is just reloaded.
    is_changed = row_hash(*keys).isin(changed_keys.select(row_hash(*keys)))
    return KeyChanges(changed_keys, candidates.where(is_changed), is_changed)


def differing_ranges_filter(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str], leaf_rows: int
) -> Column:
    """Return a predicate for the key-hash ranges, of at most about `leaf_rows` rows each, in which two tables differ.

    Each table is scanned once and reduced to two hashes per row. Each level then shuffles one row per range and task.
    """
    observation = Observation()
    hashed = _union_with_side_flag(source_df, target_df).select(
        "_wanted",
        *alias_columns(place=row_hash(*keys), hash=row_hash(*target_df.columns)),
    )
    hashed = materialize(hashed.observe(observation, count("*").alias("rows")))
    checksums_match = checksum("if(_wanted, hash, NULL)").eqNullSafe(
        checksum("if(_wanted, NULL, hash)")
    )

    candidates = hashed
    for prefix_bits in range(BITS_PER_LEVEL, 64, BITS_PER_LEVEL):
        prefix = shiftright("place", 64 - prefix_bits)
        ranges = candidates.groupBy(prefix.alias("prefix")).agg(
            checksums_match.alias("is_same")
        )
        mismatched_prefixes = materialize(ranges.where("NOT is_same").select("prefix"))
        if (
            observation.get["rows"] >> prefix_bits <= leaf_rows
            or mismatched_prefixes.isEmpty()
        ):
            break
        candidates = hashed.where(prefix.isin(mismatched_prefixes))
    return shiftright(row_hash(*keys), 64 - prefix_bits).isin(mismatched_prefixes)


def _union_with_side_flag(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    return source_df.withColumn("_wanted", lit(True)).union(
        target_df.withColumn("_wanted", lit(False))
    )
