"""Tests that a load requiring a shuffle sorts and writes its rows in small partitions."""

from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from shelfgap.sources.schemas import LISTING_HISTORY
from shelfgap.sources.stored_table import StoredTable
from tests.builders import make_listing_row, write_data_folder


def test_load_uses_small_shuffle_partitions_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    partition_sizes = []
    original_write = StoredTable._write

    def spy_write(*args):
        partition_sizes.append(spark.conf.get(conf_key, None))
        return original_write(*args)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    source = FolderSource(
        spark,
        write_data_folder(tmp_path / "source", listing_history=[make_listing_row()]),
    )
    (result,) = replicate(
        source, RawLayer(spark, str(tmp_path / "raw"), [LISTING_HISTORY]), Mode.FULL
    )
    assert (
        result.progress.rows_loaded,
        partition_sizes[0],
        spark.conf.get(conf_key, None),
    ) == (1, "32m", None)
