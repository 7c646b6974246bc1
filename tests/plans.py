"""Test helpers for inspecting physical plans and execution metrics."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfgap.runtime import changed_settings


@contextmanager
def without_jobs(spark: SparkSession) -> Iterator[None]:
    """Fail if the block starts a Spark job."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    yield
    assert scheduler.numTotalJobs() == jobs_before


def count_scanned_rows(df: DataFrame, folder: Path) -> int:
    """Execute `df` and count the rows output by Parquet scans under `folder`, before any downstream filter."""
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    matching_scans = [
        scan
        for scan in scans
        if str(folder) in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on `df`, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
