"""Tests that a large batch of listings is written exactly once, without a shuffle."""

from shelfgap.plans.warehouse import Warehouse
from shelfgap.sources import stored_table
from shelfgap.sources.stored_table import MicroBatchId, StoredTable
from shelfgap.streaming.ingest import ListingIngest
from tests.builders import values


def test_large_batch_is_written_without_shuffle_and_skipped_on_replay(
    spark, tmp_path, monkeypatch
):
    landing_path = str(tmp_path / "landing")
    df = spark.range(stored_table.BULK_ROWS, numPartitions=2)
    df.selectExpr(
        "string(nullif(id % 2, 0)) AS session_id", "string(id % 5) AS werks"
    ).write.parquet(landing_path)
    monkeypatch.delattr(StoredTable, "_write")
    job = ListingIngest(Warehouse(spark, str(tmp_path / "warehouse")), landing_path)
    job.catch_up()
    assert values(job.result(), "session_id", "row_count", "store_count") == [
        (None, 250_000, 5),
        ("1", 250_000, 5),
    ]

    target_table = job.warehouse.raw.copies["listing_history"]
    (applied_batch,) = target_table._current()["applied"].items()
    job.store(spark.read.parquet(landing_path), MicroBatchId(*applied_batch))
    assert (
        target_table.version() == 1
        and spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    )
