"""Tests that a full load avoids shuffling a large table and that compaction merges its files."""

import pyarrow.parquet as pq
import pytest

from shelfgap.runtime import changed_settings
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from shelfgap.sources.schemas import TEXT, WHOLE, TableSpec, build_schema

LINES_SPEC = TableSpec(
    "lines",
    build_schema((TEXT, "run"), (WHOLE, "amount")),
    partition_by=("run",),
    sort_by=("amount",),
)


@pytest.mark.parametrize("runs, files", [(2, 8), (100, 100)])
def test_large_table_is_shuffled_only_to_avoid_small_files(
    spark, tmp_path, runs, files
):
    source_df = spark.range(600_000, numPartitions=4).selectExpr(
        f"string(nullif(id % {runs}, 0)) AS run", "-id AS amount"
    )
    source_df.write.parquet(LINES_SPEC.path_in(str(tmp_path)))
    raw = RawLayer(spark, str(tmp_path / "raw"), [LINES_SPEC])
    with changed_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        (result,) = replicate(FolderSource(spark, str(tmp_path)), raw, Mode.FULL)
    paths = (tmp_path / "raw/lines").rglob("*.parquet")
    amounts_per_file = [
        pq.ParquetFile(path).read()["AMOUNT"].to_pylist() for path in paths
    ]
    assert (result.progress.rows_loaded, len(amounts_per_file)) == (600_000, files)
    assert all(amounts == sorted(amounts) for amounts in amounts_per_file)

    raw.copies["lines"].compact()
    compacted_df = raw.read("lines")
    assert (
        len(compacted_df.inputFiles()),
        compacted_df.count(),
        source_df.exceptAll(compacted_df).count(),
    ) == (runs, 600_000, 0)
