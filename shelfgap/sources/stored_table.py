"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes the target before the new rows are durable, and cannot read the table
it is writing. Each change here is therefore a regular Spark write to a new folder under `data/`, followed
by a small numbered manifest under `versions/` that lists the table's current folders. A job that fails
before committing leaves the table unchanged, and existing readers keep their snapshot. Files are never
deleted; `retired_folders` lists what a retention job may remove.

Only one application should write to a table at a time; its threads may write different partitions concurrently.
A commit is rejected if another writer, such as an overlapping run, has modified the same partitions in the meantime.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType, StructType

from shelfgap.files import Folder, VersionedTextFile
from shelfgap.runtime import run_concurrently

COMPACT_BYTES = 128 << 20

# Minimum total rows and minimum average rows per output file for a bulk write to skip the shuffle.
BULK_ROWS, BULK_FILE_ROWS = 500_000, 2_000

# Folder name prefixes for regular writes and for shuffle-free bulk writes.
_WRITE = "write_id=w"
_BULK_WRITE = "write_id=bulk"

# Spark's folder name for a null partition value.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


class MicroBatchId(NamedTuple):
    """Identifies a stream's micro-batch. Tables use it to make writes idempotent on replay."""

    stream: str
    number: int


class ConcurrentWrite(RuntimeError):
    """Another writer modified the same partitions first. Nothing was committed; retry the job."""


class StoredTable:
    """A table at `path` with each file sorted by `sort_by`. If `schema` is omitted, it is taken from the written data.

    `options` are passed to Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._options = options or {}
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._data = Folder(spark, f"{path}/data")
        self._versions = VersionedTextFile(spark, f"{path}/versions", "json")
        self._publishing = Lock()

    def version(self) -> int:
        """Return the latest committed version number, or 0 if the table does not exist yet."""
        return self._versions.last_number()

    def read(self, skipping: Collection[str] = ()) -> DataFrame:
        """Read the current snapshot, excluding the partitions in `skipping`. Later commits do not affect the result."""
        manifest = self._current()
        folders = [
            folder
            for folder in manifest["folders"]
            if _parse_partition_name(folder) not in skipping
        ]
        return self._scan(folders, self._schema(manifest)).drop("_folder")

    def partitions(self) -> dict[str, list[str]]:
        """Return the folders of each stored partition, keyed by `partition_name`."""
        folders_by_partition: dict[str, list[str]] = {}
        for folder in sorted(self._current()["folders"]):
            folders_by_partition.setdefault(_parse_partition_name(folder), []).append(
                folder
            )
        return folders_by_partition

    def partition_name(self, rows: DataFrame) -> Column:
        """Return a column expression for the partition name of each row in `rows`."""
        string_keys = self._text_keys(rows.schema)
        values = [
            (
                _encode_partition_value(key)
                if key in string_keys
                else col(key).cast("string")
            )
            for key in self.partition_by
        ]
        return concat_ws(
            "/", *(coalesce(value, lit(_NULL_PARTITION_NAME)) for value in values)
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        manifest = self._current()
        if not manifest["version"]:
            self._publish(manifest, self._schema(manifest), add=[])

    def append(
        self,
        rows: DataFrame,
        delivery: MicroBatchId | None = None,
        observe: Sequence = (),
    ) -> None:
        """Append `rows`. `observe` holds `DataFrame.observe` arguments for collecting metrics during the write."""
        manifest = self._current()
        if _is_new_batch(delivery, manifest):
            schema = self._declared or rows.schema
            self._publish(
                manifest, schema, self._write(rows, schema, observe), delivery=delivery
            )

    def overwrite(
        self,
        rows: DataFrame,
        delivery: MicroBatchId | None = None,
        observe: Sequence = (),
    ) -> None:
        """Replace all rows. Takes the same arguments as `append`; `rows` may be derived from this table."""
        manifest = self._current()
        if _is_new_batch(delivery, manifest):
            schema = self._declared or rows.schema
            self._publish(
                manifest,
                schema,
                self._write(rows, schema, observe),
                manifest["folders"],
                delivery,
            )

    def copy_from(self, rows: DataFrame, observe: Sequence = ()) -> None:
        """Overwrite this table with another table's rows, skipping the shuffle for large file-based inputs.

        This avoids shuffling every column, and leaves one sorted file per task and partition for `compact` to merge.
        Inputs that would produce small files are still shuffled. The input should be read under `use_small_splits`.
        """
        if not (self.partition_by and rows.inputFiles() and self._fills_files(rows)):
            self.overwrite(rows, observe=observe)
            return
        manifest = self._current()
        schema = self._declared or rows.schema
        rows = rows.to(schema).observe(*observe) if observe else rows.to(schema)
        self._publish(
            manifest,
            schema,
            self._write_as_dealt(rows, _BULK_WRITE),
            manifest["folders"],
        )

    def append_files(self, rows: DataFrame, delivery: MicroBatchId) -> None:
        """Append rows read directly from files, skipping the shuffle under the same conditions as `copy_from`."""
        manifest = self._current()
        schema = self._declared or rows.schema
        if (
            _is_new_batch(delivery, manifest)
            and self.partition_by
            and self._fills_files(rows)
        ):
            self._publish(
                manifest,
                schema,
                self._write_as_dealt(rows.to(schema), _BULK_WRITE),
                delivery=delivery,
            )
        else:
            self.append(rows, delivery)

    def replace_where(self, condition: Column, rows: DataFrame) -> None:
        """Delete the rows that match `condition` and insert `rows`, which may be empty.

        Folders with no matching rows are not rewritten. Non-matching rows in the affected folders are
        written to a separate folder, so repeating the call with the same condition does not copy them again.
        """
        manifest = self._current()
        affected_folders = []
        output_dfs = [rows]
        schema = self._declared or rows.schema
        if manifest["folders"]:
            matched_df = self._scan(manifest["folders"], schema).where(condition)
            affected_folders = [
                row[0] for row in matched_df.select("_folder").distinct().collect()
            ]
        if affected_folders:
            output_dfs.append(
                self._scan(affected_folders, schema)
                .where(~condition.eqNullSafe(True))
                .drop("_folder")
            )
        folders_per_write = run_concurrently(
            self.spark, lambda df: self._write(df, schema), output_dfs
        )
        self._publish(manifest, schema, sum(folders_per_write, []), affected_folders)

    def overwrite_partitions(
        self,
        rows: DataFrame,
        delivery: MicroBatchId | None = None,
        dropping: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in `rows`. Other partitions are kept unless listed in `dropping`."""
        manifest = self._current()
        if _is_new_batch(delivery, manifest):
            schema = self._declared or rows.schema
            new_folders = self._write(rows, schema)
            replaced_partitions = {*map(_parse_partition_name, new_folders), *dropping}
            stale_folders = [
                folder
                for folder in manifest["folders"]
                if _parse_partition_name(folder) in replaced_partitions
            ]
            self._publish(manifest, schema, new_folders, stale_folders, delivery)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        delivery: MicroBatchId | None = None,
    ) -> None:
        """Upsert `changes_df`, rewriting the affected partitions with `merge_fn` applied to their old and new rows."""
        self.overwrite_partitions(
            merge_fn(self.partitions_of(changes_df).unionByName(changes_df)), delivery
        )

    def partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the stored partitions that `rows` map to. Other partitions are pruned before file listing."""
        stored_partitions = self.partitions()
        if not (stored_partitions and self.partition_by):
            return self.read()
        partition_names_df = rows.select(self.partition_name(rows)).distinct()
        return self.read(
            skipping=stored_partitions.keys()
            - {name for (name,) in partition_names_df.collect()}
        )

    def compact(self, target_bytes: int = COMPACT_BYTES) -> None:
        """Merge each partition's folders smaller than `target_bytes` into one sorted folder. The data is unchanged.

        Spark chooses the output file sizes. Larger folders, and those with nothing to merge, are not rewritten.
        """
        manifest = self._current()
        if not manifest["folders"]:
            return
        schema = self._schema(manifest)
        partition_path = regexp_replace("_folder", "^[^/]*", "")
        files_df = self._files(manifest["folders"])
        folder_stats_df = files_df.groupBy("_folder").agg(
            F.sum("length").alias("size"), count("*").alias("files")
        )
        small_folders_df = folder_stats_df.where(col("size") < target_bytes)
        # A folder that was rebalanced on write gains nothing from being compacted on its own.
        is_rebalanced = lit(bool(self.partition_by)) & ~col("_folder").startswith(
            _BULK_WRITE
        )
        fragment_count = F.sum(when(is_rebalanced, 1).otherwise(col("files"))).over(
            Window.partitionBy(partition_path)
        )
        affected_folders = [
            row["_folder"]
            for row in small_folders_df.withColumn("pieces", fragment_count)
            .where("pieces > 1")
            .collect()
        ]
        if affected_folders:
            df = (
                self._scan(affected_folders, schema)
                .withColumn("_folder", partition_path)
                .hint("rebalance", "_folder")
            )
            self._publish(
                manifest,
                schema,
                self._write_as_dealt(df.drop("_folder")),
                affected_folders,
            )

    def retired_folders(self) -> list[str]:
        """Return the folders referenced only by earlier versions. Uncommitted writes are never included."""
        manifest = self._current()
        past_folders = {
            folder
            for version in range(manifest["version"])
            for folder in self._version(version)["folders"]
        }
        obsolete_folders = sorted(past_folders - set(manifest["folders"]))
        return [
            f"{self._data.path}/{folder}"
            for folder in obsolete_folders
            if self._data.exists(folder)
        ]

    def _current(self) -> dict:
        return self._version(self.version())

    def _version(self, version_number: int) -> dict:
        if version_number == 0:
            return {"version": 0, "folders": [], "applied": {}, "schema": None}
        return json.loads(self._versions.read(version_number))

    def _schema(self, manifest: dict) -> StructType:
        if self._declared is None and manifest["schema"] is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return self._declared or StructType.fromJson(manifest["schema"])

    def _publish(
        self,
        start: dict,
        schema: StructType,
        add: list[str],
        drop: Collection[str] = (),
        delivery: MicroBatchId | None = None,
    ) -> None:
        with self._publishing:
            latest_manifest = self._current()
            concurrent_changes = set(latest_manifest["folders"]) ^ set(start["folders"])
            if {*map(_parse_partition_name, concurrent_changes)} & {
                *map(_parse_partition_name, [*add, *drop])
            }:
                raise ConcurrentWrite(self.path)
            new_manifest = {
                "version": latest_manifest["version"] + 1,
                "folders": sorted(set(latest_manifest["folders"]) - set(drop)) + add,
                "applied": latest_manifest["applied"]
                | dict([delivery] if delivery else []),
                "schema": schema.jsonValue(),
            }
            self._versions.write(new_manifest["version"], json.dumps(new_manifest))

    def _write(
        self, rows: DataFrame, schema: StructType, observe: Sequence = ()
    ) -> list[str]:
        """Write a few well-sized files per partition instead of one per task. Large partitions still use many tasks."""
        rows = rows.to(schema) if self._declared else rows
        rows = rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        return self._write_as_dealt(rows.observe(*observe) if observe else rows)

    def _fills_files(self, rows: DataFrame) -> bool:
        """Return whether `rows` meets the bulk write thresholds. Only the partition columns are read."""
        file_rows_df = (
            rows.select(*self.partition_by)
            .groupBy(spark_partition_id(), *self.partition_by)
            .count()
        )
        return bool(
            file_rows_df.agg(
                (F.sum("count") >= BULK_ROWS) & (avg("count") >= BULK_FILE_ROWS)
            ).first()[0]
        )

    def _write_as_dealt(self, rows: DataFrame, prefix: str = _WRITE) -> list[str]:
        write_folder = f"{prefix}{uuid4().hex}"
        rows = self._with_folder_names(rows)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        rows.write.options(**self._options).partitionBy(*self.partition_by).parquet(
            f"{self._data.path}/{write_folder}"
        )
        return self._data.matching(
            "/".join([write_folder, *(f"{key}=*" for key in self.partition_by)])
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        """Read `folders`, adding a `_folder` column with each row's source folder."""
        if not folders:
            return (
                self.spark.range(0)
                .select()
                .to(schema.toNullable())
                .limit(0)
                .withColumn("_folder", lit(""))
            )
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(*(f"{self._data.path}/{folder}" for folder in folders))
        decoded_keys = {
            key: _decode_partition_value(key) for key in self._text_keys(schema)
        }
        return df.select(*schema.names, _source_folder_column()).withColumns(
            decoded_keys
        )

    def _files(self, folders: list[str]) -> DataFrame:
        """List the `_folder` and `length` of each data file in `folders` without opening the files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(
            [f"{self._data.path}/{folder}" for folder in folders]
        ).select(_source_folder_column(), "length")

    def _with_folder_names(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {key: _encode_partition_value(key) for key in self._text_keys(rows.schema)}
        )

    def _text_keys(self, schema: StructType) -> list[str]:
        return [
            key
            for key in self.partition_by
            if isinstance(schema[key].dataType, StringType)
        ]


def decode_partition_key(partition_name: str) -> str | None:
    """Decode a partition name to its key value, for a table partitioned by a single string column."""
    if partition_name == _NULL_PARTITION_NAME:
        return None
    return (
        bytes.fromhex(partition_name[1:]).decode(errors="replace")
        if partition_name.startswith("~")
        else partition_name
    )


def _is_new_batch(delivery: MicroBatchId | None, version: dict) -> bool:
    return delivery is None or delivery.number > version["applied"].get(
        delivery.stream, -1
    )


def _parse_partition_name(folder: str) -> str:
    return "/".join(segment.partition("=")[2] for segment in folder.split("/")[1:])


def _source_folder_column() -> Column:
    return regexp_extract("_metadata.file_path", ".*/(write_id=.*)/", 1).alias(
        "_folder"
    )


def _encode_partition_value(key: str) -> Column:
    """Keep path-safe values as is and hex-encode the rest; otherwise an empty string would be read back as null."""
    return expr(
        rf"if({key} RLIKE r'^[A-Za-z0-9][\w.-]*\z', {key}, concat('~', hex({key})))"
    )


def _decode_partition_value(key: str) -> Column:
    return expr(f"if(startswith({key}, '~'), string(unhex(substr({key}, 2))), {key})")
