"""Tests that digests hash the null flags of many columns together while still distinguishing null patterns."""

from shelfgap.functions.columns import row_hash, wide_row_hash
from shelfgap.sources import digests
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from shelfgap.sources.schemas import ALLOC_HISTORY
from tests.builders import allocated, write_data_folder


def test_same_value_in_different_columns_hashes_differently(spark):
    df = spark.range(41).selectExpr(
        *(f"if(id = {index}, 0, NULL) AS c{index}" for index in range(40))
    )
    assert df.select(wide_row_hash(*df.columns)).distinct().count() == 41


def test_changing_hash_scheme_does_not_trigger_reload(spark, tmp_path, monkeypatch):
    source = FolderSource(
        spark, write_data_folder(tmp_path / "source", alloc_history=[allocated()])
    )
    raw = RawLayer(spark, str(tmp_path / "raw"), [ALLOC_HISTORY])

    def replicate_and_count_rows() -> int:
        return replicate(source, raw, Mode.CHANGED)[0].progress.rows_loaded

    with monkeypatch.context() as patch:
        patch.setattr(digests, "_HASHING", "each value with its null flag")
        patch.setattr(digests, "wide_row_hash", row_hash)
        assert (replicate_and_count_rows(), replicate_and_count_rows()) == (1, 0)
    assert replicate_and_count_rows() == 0
