"""Tests that compaction is planned from file sizes, without reading any rows."""

from shelfgap.sources.stored_table import StoredTable
from tests.builders import corrupt_partition, values


def test_compaction_does_not_read_skipped_partitions(spark, tmp_path):
    schema = "run string, amount int"
    table = StoredTable(spark, str(tmp_path), schema, ["run"], ["amount"])
    table.append(spark.createDataFrame([("quiet", 1), ("a/b", 2)], schema))
    table.append(spark.createDataFrame([("a/b", 3)], schema))
    corrupt_partition(tmp_path, "run=quiet")
    table.compact()
    compacted_df = table.read(skipping=["quiet"])
    assert (len(compacted_df.inputFiles()), values(compacted_df)) == (
        1,
        [("a/b", 2), ("a/b", 3)],
    )
