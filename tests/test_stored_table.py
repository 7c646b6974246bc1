"""Tests for atomic writes to stored tables and for scratch tables on shared storage."""

from contextlib import nullcontext
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.runtime import run_concurrently
from shelfgap.scratch import materialize, get_shared_folder, short_lived_scratch
from shelfgap.sources.stored_table import ConcurrentWrite, MicroBatchId, StoredTable
from tests.builders import values

SCHEMA = "key string, amount int"
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "007",
    "a/b=c%20",
    "état",
    "~41",
    "x\n",
    "__HIVE_DEFAULT_PARTITION__",
    "plain-1",
]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), SCHEMA, partition_by=["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, SCHEMA)


def test_edge_case_partition_keys_round_trip_and_can_be_replaced(table, rows):
    table.overwrite(
        rows(*((key, amount) for key in EDGE_CASE_KEYS for amount in (1, 2)))
    )
    table.replace_where(col("amount") == 2, rows())
    assert values(table.read()) == values(rows(*((key, 1) for key in EDGE_CASE_KEYS)))


def test_partition_lookup_prunes_other_partitions(table, rows):
    table.overwrite(rows(*((key, 1) for key in EDGE_CASE_KEYS)))
    for key in EDGE_CASE_KEYS:
        matched_df = table.partitions_of(rows((key, 2), ("never stored", 2)))
        assert (values(matched_df), len(matched_df.inputFiles())) == ([(key, 1)], 1)
    assert values(table.partitions_of(rows())) == []


def test_partition_lookup_matches_on_composite_key(spark, tmp_path):
    schema = "day date, block int, amount int"
    days = [date(2024, 1, 2), date(987, 6, 5)]
    table = StoredTable(spark, str(tmp_path), schema, partition_by=["day", "block"])
    table.overwrite(
        create_small_dataframe(
            spark, [(day, block, 1) for day in days for block in (-1, 7)], schema
        )
    )
    lookup_df = create_small_dataframe(
        spark, [(days[0], -1, 1), (days[1], 7, 1)], schema
    )
    assert values(table.partitions_of(lookup_df)) == values(lookup_df)


def test_failed_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            rows(("b", 2), ("c", 0))
            .repartition(2)
            .withColumn("amount", expr("int(4 div amount)"))
        )
    assert (values(table.read()), table.version()) == ([("a", 1)], 1)


def test_readers_keep_their_snapshot_when_table_is_overwritten_from_itself(table, rows):
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("amount", col("amount") + 1))
    assert (values(snapshot_df), values(table.read())) == ([("a", 1)], [("a", 2)])


def test_replace_where_keeps_null_condition_rows_and_skips_unaffected_folders(
    table, rows
):
    table.overwrite(rows(("a", 1), ("a", None), ("b", 2)))
    unaffected_files = {file for file in table.read().inputFiles() if "key=b" in file}
    table.replace_where(col("amount") == 1, rows(("c", 3)))
    assert values(table.read()) == [("a", None), ("b", 2), ("c", 3)]
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_merge_is_idempotent_per_micro_batch(table, rows):
    def sum_by_key(combined_df):
        return combined_df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table.merge(rows(("a", 1), ("b", 1)), sum_by_key, MicroBatchId("stream", 0))
    for _ in range(2):
        table.merge(rows(("a", 5)), sum_by_key, MicroBatchId("stream", 1))
    table.append(rows(("c", 1)), MicroBatchId("another stream", 0))
    assert values(table.read()) == [("a", 6), ("b", 1), ("c", 1)]


@pytest.mark.parametrize(
    "other_key, expected", [("a", [("a", 1), ("a", 3)]), ("b", [("a", 2), ("b", 3)])]
)
def test_concurrent_writes_conflict_only_on_the_same_partition(
    table, rows, other_key, expected
):
    original_write = table._write
    concurrent_writer = StoredTable(table.spark, table.path, SCHEMA, ["key"])
    table.append(rows(("a", 1)))

    def write_after_concurrent_append(*args):
        concurrent_writer.append(rows((other_key, 3)))
        return original_write(*args)

    table._write = write_after_concurrent_append
    with pytest.raises(ConcurrentWrite) if other_key == "a" else nullcontext():
        table.overwrite_partitions(rows(("a", 2)))
    assert values(table.read()) == expected


def test_retired_folders_lists_exactly_the_unreferenced_folders_without_deleting_them(
    table, rows
):
    table.overwrite(rows(("old", 1)))
    table.overwrite(rows(("a", 1), ("b", 1)))
    table.overwrite_partitions(rows(("a", 2)))
    retired_files = {
        file
        for folder in table.retired_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert sorted(file.parent.name for file in retired_files) == ["key=a", "key=old"]
    active_files = {
        Path(unquote(urlparse(file).path)) for file in table.read().inputFiles()
    }
    assert set(Path(table.path).rglob("*.parquet")) - retired_files == active_files


def test_retired_folders_excludes_uncommitted_writes(table, rows):
    table.overwrite(rows(("a", 1)))
    original_write = table._write
    retired_before_commit = []

    def write_then_list_retired(*args):
        folders = original_write(*args)
        retired_before_commit.extend(table.retired_folders())
        return folders

    table._write = write_then_list_retired
    table.overwrite(rows(("a", 2)))
    assert retired_before_commit == [] and len(table.retired_folders()) == 1


def test_compaction_merges_small_folders_and_skips_compact_ones(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], ["amount"])
    batches = [[("a", 3), ("lone", 1), (None, 1)], [("a", 1), (None, 1)], [("a", 2)]]
    for batch in batches:
        table.append(rows(*batch))
    files_before = set(table.read().inputFiles())
    table.compact(target_bytes=10)
    assert table.version() == 3

    for _ in range(2):
        table.compact()
    files_after = set(table.read().inputFiles())
    assert (
        table.version(),
        len(files_after),
        ["lone" in file for file in files_before & files_after],
    ) == (4, 3, [True])
    assert values(table.read()) == values(rows(*sum(batches, [])))
    assert [row.amount for row in table.read().where("key = 'a'").collect()] == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("partition_by", [["key"], []])
def test_compaction_merges_all_small_folders_of_a_partition_in_one_pass(
    spark, tmp_path, rows, partition_by
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by, ["amount"])
    for amount in (3, 1, 2):
        table.append(rows(("a", amount)))
    folders = {file.parent for file in tmp_path.rglob("*.parquet")}
    max_folder_bytes = max(
        sum(file.stat().st_size for file in folder.glob("*.parquet"))
        for folder in folders
    )

    for _ in range(2):
        table.compact(target_bytes=max_folder_bytes + 1)
        assert (table.version(), len(table.read().inputFiles())) == (4, 1)
    assert [row.amount for row in table.read().collect()] == [1, 2, 3]


def test_finds_latest_of_many_versions(table):
    for version in range(1, 40):
        table._publish(table._current(), table.read().schema, [])
        assert StoredTable(table.spark, table.path).version() == version


def test_undeclared_schema_is_inferred_from_written_rows(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    StoredTable(spark, str(tmp_path)).append(rows(("a", 1)))
    assert values(StoredTable(spark, str(tmp_path)).read()) == [("a", 1)]


def test_create_is_noop_for_existing_table(table, rows):
    table.create()
    assert (table.version(), table.read().count()) == (1, 0)
    table.append(rows(("a", 1)))
    table.create()
    assert values(table.read()) == [("a", 1)]


def test_scratch_tables_use_shared_folder_and_can_be_cleaned_up_early(spark):
    def materialize_to_file(df) -> Path:
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    long_lived_file = materialize_to_file(spark.range(3))
    with short_lived_scratch(spark):
        (short_lived_file,) = run_concurrently(
            spark, materialize_to_file, [spark.range(3)]
        )
        assert short_lived_file.exists()
    assert long_lived_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert long_lived_file.exists() and not short_lived_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
