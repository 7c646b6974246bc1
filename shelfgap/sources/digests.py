"""Content digests of the raw tables: one per session or day partition, or one for an unpartitioned table.

A digest is a row count and a sum of row hashes. It is independent of row order, file layout and load time, but
sensitive to any change in values, nulls or duplicates. Each task pre-aggregates its rows to one digest per partition,
so hashing a table of any size shuffles very little data.
"""

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from shelfgap.functions.columns import checksum, alias_columns, wide_row_hash
from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.runtime import OnceCache
from shelfgap.sources.landing import select_source_content
from shelfgap.sources.raw_layer import RawLayer, watermark_aggregate
from shelfgap.sources.schemas import TableSpec
from shelfgap.sources.stored_table import StoredTable

_SCHEMA = "table_name string, files string, keys array<string>, rows bigint, checksum string, highest bigint"

# Part of the cache key: digests saved under another hashing scheme are recomputed, never compared with current ones.
_HASHING = "values, then null masks"


class PartitionDigest(NamedTuple):
    """A partition's key values as strings, row count, sum of row hashes, and maximum watermark value."""

    keys: list[str | None]
    rows: int
    checksum: str
    highest: int | None


def digests_of(
    rows: DataFrame, spec: TableSpec, copy: StoredTable
) -> dict[str, PartitionDigest]:
    """Compute the digests of prepared or stored rows, keyed by the name of their partition in `copy`."""
    content = select_source_content(rows)
    grouped = content.withColumn("_hash", wide_row_hash(*content.columns)).groupBy(
        *copy.partition_by
    )
    aggregated = grouped.agg(
        *alias_columns(
            rows="count(*)",
            checksum=checksum("_hash").cast("string"),
            highest=watermark_aggregate(spec),
        )
    )
    key_values = array(*(col(key).cast("string") for key in copy.partition_by)).cast(
        "array<string>"
    )
    digests_df = aggregated.where("rows > 0").select(
        copy.partition_name(aggregated), key_values, *PartitionDigest._fields[1:]
    )
    return {
        partition: PartitionDigest(*fields)
        for partition, *fields in digests_df.collect()
    }


class DigestCache:
    """A persistent cache of partition digests for the raw tables.

    Data files are immutable, so each digest is keyed by the files it was computed from and cannot go stale.
    Only rewritten partitions are rescanned, once each, regardless of which job wrote them or whether it finished.
    """

    def __init__(self, raw_layer: RawLayer):
        self._raw = raw_layer
        self._table = StoredTable(raw_layer.spark, f"{raw_layer.root}/digests", _SCHEMA)
        self._once = OnceCache()
        self._fresh: dict[str, dict[str, PartitionDigest]] = {}

    def of(self, name: str) -> dict[str, PartitionDigest]:
        """Return the current digests of a raw table, keyed by partition name."""
        table = self._raw.copies[name]
        partitions = table.partitions()
        cache_keys = {
            part: sha256(repr((_HASHING, folders)).encode()).hexdigest()
            for part, folders in partitions.items()
        }
        cached = self._saved().get(name, {}) | self._fresh.get(name, {})
        digests = {
            part: cached[cache_keys[part]]
            for part in cache_keys
            if cache_keys[part] in cached
        }
        if len(digests) < len(cache_keys):
            digests |= digests_of(
                table.read(skipping=digests), self._raw.specs[name], table
            )
        self._fresh[name] = {
            cache_keys[part]: digests[part] for part in cache_keys if part in digests
        }
        return digests

    def save(self) -> None:
        """Persist the digests computed so far for later jobs."""
        if not self._fresh:
            return
        merged = {
            name: digests
            for name, digests in (self._saved() | self._fresh).items()
            if digests
        }
        if merged != self._saved():
            rows = [
                (name, cache_key, *digest)
                for name, digests in merged.items()
                for cache_key, digest in digests.items()
            ]
            self._table.overwrite(
                create_small_dataframe(self._raw.spark, rows, _SCHEMA).coalesce(1)
            )

    def _saved(self) -> dict[str, dict[str, PartitionDigest]]:
        def load_digests() -> dict[str, dict[str, PartitionDigest]]:
            saved: dict[str, dict[str, PartitionDigest]] = {}
            for name, cache_key, *fields in self._table.read().collect():
                saved.setdefault(name, {})[cache_key] = PartitionDigest(*fields)
            return saved

        return self._once("saved", load_digests)
