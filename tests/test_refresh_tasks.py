"""Test that task size is bounded for refresh steps that output about one row per listing or allocation row."""

import re

import pytest

from shelfgap.audit import Audit
from shelfgap.detectors.dc_stock_gap import _aggregate_article_demand
from shelfgap.detectors.size_mix_drift import (
    _aggregate_shipped_sizes,
    _aggregate_sold_sizes,
)
from shelfgap.marts.drill import _aggregate_listing_context
from shelfgap.sources.schemas import ALLOC_HISTORY, LISTING_HISTORY
from tests.builders import TODAY, write_data_folder
from tests.plans import get_physical_plan

STEPS = {
    "needs": lambda df: _aggregate_article_demand(df.to(LISTING_HISTORY.schema)),
    "sizes": lambda df: _aggregate_shipped_sizes(df.to(ALLOC_HISTORY.schema)),
    "drill": lambda df: _aggregate_listing_context(
        df.to(LISTING_HISTORY.schema), df.withColumnRenamed("werks", "store")
    ),
}


@pytest.mark.parametrize("step", STEPS)
def test_step_shuffles_once_with_one_partition_per_400000_rows(spark, step):
    string_exprs = [
        f"string(id % 3) AS {name}"
        for name in ("session_id", "werks", "rdc", "maj_cat", "sz")
    ]
    df = spark.range(8_000_000).selectExpr(
        *string_exprs, "id AS gen_art_number", "1D AS mj_req", "1D AS ship_qty"
    )
    assert re.findall(
        r"hashpartitioning\([^)]*gen_art_number[^)]*, (\d+)\)",
        get_physical_plan(STEPS[step](df)),
    ) == ["20"]


def test_product_master_is_not_broadcast_in_sales_join(spark, tmp_path):
    folder = write_data_folder(
        tmp_path, product_master=[{"article_number": "A", "maj_cat": "TEE", "sz": "S"}]
    )
    plan = get_physical_plan(
        _aggregate_sold_sizes(Audit.of_folder(spark, folder, TODAY), 7)
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
