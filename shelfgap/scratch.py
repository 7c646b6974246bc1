"""Intermediate tables, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfgap.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfgap-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).folder_until_exit("shelfgap")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so long-running streams do not leak storage."""
    with Folder(spark, get_shared_folder(spark)).temporary_folder("shelfgap") as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the enclosing `short_lived_scratch` or application exits."""
    folder = _scoped_scratch_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so joins broadcast the table if and only if it is small. If `folder` comes from an earlier
    `new_scratch_path` call, the table has the same lifetime as that folder.
    """
    path = (
        f"{folder}/{uuid4().hex}"
        if folder
        else new_scratch_path(df.sparkSession, "step")
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
