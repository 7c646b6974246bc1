"""Partition sizing that bounds task size in stages that sort.

Spark sizes tasks by compressed bytes or by a fixed partition count. The history tables are about forty times larger
in memory than in Parquet, so by default tasks would grow with the tables until they spill.
"""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from shelfgap.operators.reshape import union_all
from shelfgap.runtime import changed_settings

ROWS_PER_TASK = 400_000
SPLIT_SIZE = "16m"
SHUFFLE_READ_SIZE = "32m"

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_READ_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_ROWS_PER_TASK = 10_000


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the tasks needed for the combined rows of `dfs`. Smaller inputs are still spread over idle cores."""
    row_count = union_all(df.select() for df in dfs).count()
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(row_count / ROWS_PER_TASK),
        min(num_cores, row_count // _MIN_ROWS_PER_TASK),
        1,
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit input splits to a size one task can sort, unless the user has configured a size."""
    return _override_unless_set(spark, _SPLIT_SETTING, SPLIT_SIZE)


def use_small_shuffle_reads(spark: SparkSession) -> AbstractContextManager:
    """Like `use_small_splits`, but for the shuffle partitions of tasks that sort and write rebalanced rows."""
    return _override_unless_set(spark, _SHUFFLE_READ_SETTING, SHUFFLE_READ_SIZE)


def _override_unless_set(
    spark: SparkSession, config_key: str, size: str
) -> AbstractContextManager:
    return changed_settings(
        spark, {} if spark.conf.get(config_key, None) else {config_key: size}
    )
