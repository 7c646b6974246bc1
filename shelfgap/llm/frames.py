"""Shared DataFrame helpers for sampling training data, adding result columns and managing scratch storage."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfgap.scratch import new_scratch_path, short_lived_scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_HASH_RANGE = 1 << 53


def bounded_sample(df: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """Sample at most `limit` rows by hashing `key`, so the result is stable across retries and repartitioning.

    Rows are prefiltered by hash; otherwise every task would emit `limit` rows of its own.
    """
    sample_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return (
        df.where(sample_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(sample_hash)
        .limit(limit)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing columns with the same names and keeping the rest."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job, write its result to shared storage and clean up intermediate data.

    Each step's shuffle files are deleted as soon as the step is written, and intermediate tables are deleted at
    the end. The job therefore needs disk space for its largest shuffle rather than for all shuffles combined.
    """
    path = new_scratch_path(spark, "result")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_scratch(spark):
            result = job()
            result.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result.schema).parquet(path)
