"""Builders for small test tables. All stores, articles and messages in the tests are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfgap.audit import Audit
from shelfgap.runtime import build_session
from shelfgap.sources.schemas import ALERT_HISTORY, MANIFEST, TABLE_SPECS
from shelfgap.sources.tables import Tables

TODAY = date(2024, 1, 30)

# Non-nullable columns. These tables have a unique key, so no duplicate rows are injected into them either.
NON_NULL_COLUMNS = {
    "listing_sessions": ("session_id",),
    "alert_history": ("alert_id", "rule_id"),
}


def create_spark_session() -> SparkSession:
    """Create a local session that retries failed tasks once. Results must not depend on its non-UTC time zone."""
    spark = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def to_epoch_nanos(timestamp: str) -> int:
    """Convert an ISO date or timestamp in UTC to epoch nanoseconds."""
    return (
        (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1))
        // timedelta(microseconds=1)
        * 1000
    )


def session(
    session_id: str = "S",
    days_ago: int = 0,
    at: str = "06:00",
    status: str | None = "SUCCESS",
) -> dict:
    """Build a `listing_sessions` row."""
    return {
        "session_id": session_id,
        "started_at": to_epoch_nanos(f"{TODAY - timedelta(days_ago)} {at}"),
        "status": status,
    }


def make_listing_row(**overrides) -> dict:
    """Build an eligible `listing_history` row."""
    keys = {"session_id": "S", "werks": "W", "maj_cat": "TEE", "gen_art_number": 1}
    return keys | {"mj_req": 100.0, "stk_ttl": 1.0, "listing": 1} | overrides


def allocated(ship_qty: float | None = 0.0, **overrides) -> dict:
    """Build an `alloc_history` row with the same default keys as `make_listing_row`."""
    keys = {"session_id": "S", "werks": "W", "maj_cat": "TEE", "gen_art_number": 1}
    return keys | {"ship_qty": ship_qty, "alloc_status": "ALLOCATED"} | overrides


def make_alert_rows(*rows: dict) -> list[dict]:
    """Build `alert_history` rows with sequential ids starting at 1."""
    return [
        {"alert_id": alert_id, "rule_id": "R1", "run_date": TODAY} | row
        for alert_id, row in enumerate(rows, 1)
    ]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    rows, schema = list(rows), TABLE_SPECS[name].schema
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{name} has no {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SPECS[name].schema)


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Build `Tables` from the given rows. Unspecified tables are empty."""
    return Tables(spark, lambda name: make_dataframe(spark, name, rows.get(name, [])))


def make_audit(spark: SparkSession, **rows: list[dict]) -> Audit:
    """Build an audit as of TODAY, defaulting to a single successful session."""
    return Audit(make_tables(spark, **{"listing_sessions": [session()]} | rows), TODAY)


def write_data_folder(folder: Path, **rows: list[dict]) -> str:
    """Write the given tables to a data folder and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in (*MANIFEST, ALERT_HISTORY):
        pq.write_table(
            make_arrow_table(spec.name, rows.get(spec.name, [])),
            spec.path_in(str(folder)),
        )
    return str(folder)


def write_dirty_copy(source: Path, target: Path) -> None:
    """Copy a data folder, nulling 2% of the values and duplicating 5% of the rows where constraints allow."""
    rng = np.random.default_rng(11)
    for spec in (*MANIFEST, ALERT_HISTORY):
        table = pq.read_table(spec.path_in(str(source)))
        for index, name in enumerate(table.column_names):
            if name not in NON_NULL_COLUMNS.get(spec.name, ()):
                null_mask = pa.array(rng.random(len(table)) < 0.02)
                table = table.set_column(
                    index, name, pc.if_else(null_mask, None, table[name])
                )
        if spec.name not in NON_NULL_COLUMNS:
            table = pa.concat_tables(
                [table, table.filter(pa.array(rng.random(len(table)) < 0.05))]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), spec.path_in(str(target))
        )


def corrupt_partition(root: str | Path, partition: str = "*") -> None:
    """Corrupt a test's own Parquet files in directories matching `partition`, to verify that they are not read."""
    files = list(Path(root).rglob(f"{partition}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"damaged on purpose")


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
