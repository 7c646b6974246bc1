"""Test that the tasks that sort and write new alerts use small shuffle partitions, because alert rows are wide."""

import pytest

from shelfgap.alerts.table import AlertTable
from shelfgap.detectors.queries import unallocated_demand
from shelfgap.runtime import changed_settings
from tests.builders import make_listing_row, session, write_data_folder

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize(
    "own, used", [({}, "32m"), ({ADVISORY_PARTITION_SIZE_KEY: "5m"}, "5m")]
)
def test_alert_write_uses_small_advisory_partition_size_unless_overridden(
    spark, tmp_path, monkeypatch, own, used
):
    def raise_with_partition_size(*args):
        raise RuntimeError(f"parts of {spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)}")

    monkeypatch.setattr(AlertTable, "replace_where", raise_with_partition_size)
    with changed_settings(spark, own):
        with pytest.raises(RuntimeError, match=f"parts of {used}"):
            unallocated_demand(
                spark,
                write_data_folder(
                    tmp_path,
                    listing_sessions=[session()],
                    listing_history=[make_listing_row()],
                ),
            )
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) == own.get(
            ADVISORY_PARTITION_SIZE_KEY
        )
