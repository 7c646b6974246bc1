"""Approximate distinct counts in bounded memory using HyperLogLog (HLL) sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

from shelfgap.functions.columns import all_not_null

# 2^14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(*names: str) -> Column:
    """Aggregate distinct combinations of the columns into a mergeable HLL sketch, skipping rows with any null."""
    return hll_sketch_agg(when(all_not_null(*names), xxhash64(*names)), SKETCH_BITS)
