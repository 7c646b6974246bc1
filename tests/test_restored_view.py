"""Test that restoring a replaced view does not rescan any session."""

from shelfgap.plans.warehouse import Warehouse
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from tests.builders import (
    TODAY,
    allocated,
    corrupt_partition,
    make_listing_row,
    session,
    values,
    write_data_folder,
)


def test_restoring_built_in_view_reuses_cached_results(spark, tmp_path):
    rows_by_table = {
        "listing_sessions": [session()],
        "listing_history": [make_listing_row()],
        "alloc_history": [allocated()],
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    replicate(
        FolderSource(spark, write_data_folder(tmp_path / "source", **rows_by_table)),
        warehouse.raw,
        Mode.FULL,
        rows_by_table,
    )

    def get_eligible_row_counts() -> list[tuple]:
        return values(warehouse.audit(TODAY).summary(7), "eligible_rows")

    assert get_eligible_row_counts() == [(1,)]
    warehouse.views.replace(
        "silver_listing",
        "SELECT * EXCEPT (elig_flag), 0L AS elig_flag FROM silver_listing",
    )
    assert get_eligible_row_counts() == [(None,)]
    warehouse.views.restore("silver_listing")
    corrupt_partition(f"{warehouse.root}/raw", "SESSION_ID=S")
    assert get_eligible_row_counts() == [(1,)]
