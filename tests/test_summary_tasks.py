"""Tests that session summary parallelism scales with the size of the history tables."""

import re

from shelfgap.silver.summary import session_summary
from shelfgap.sources.schemas import ALLOC_HISTORY, LISTING_HISTORY
from tests.plans import get_physical_plan


def test_shuffle_partitions_scale_linearly_with_row_count(spark):
    def get_partition_counts(num_rows: int) -> list[str]:
        history_df = spark.range(num_rows).selectExpr(
            "string(id % 3) AS session_id", "id AS gen_art_number"
        )
        plan = get_physical_plan(
            session_summary(
                history_df.to(LISTING_HISTORY.schema),
                history_df.to(ALLOC_HISTORY.schema),
            )
        )
        return re.findall(r"hashpartitioning\([^)]*gen_art_number[^)]*, (\d+)\)", plan)

    assert (get_partition_counts(40_000_000), get_partition_counts(400_000_000)) == (
        ["200"],
        ["2000"],
    )
