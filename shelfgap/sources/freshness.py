"""Freshness checks for tables with a watermark column. A stale feed silently suppresses the rules that read it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, datediff, lit

from shelfgap.functions.columns import alias_columns
from shelfgap.functions.time import nanos_to_date, to_nanos
from shelfgap.operators.reshape import union_all
from shelfgap.sources.schemas import MANIFEST, TableSpec
from shelfgap.sources.tables import Tables


def compute_freshness(tables: Tables, as_of: date, days: int = 7) -> DataFrame:
    """Report each watermarked table's latest date up to `as_of` and its coverage of the last `days` days.

    Rows with a null timestamp are counted because incremental loads miss them. Rows dated after `as_of`
    are counted because a bad timestamp would advance the watermark past rows that have yet to arrive.
    """

    def profile_table(spec: TableSpec) -> DataFrame:
        timestamps = tables[spec.name].select(
            to_nanos(spec.watermark, spec.schema[spec.watermark].dataType).alias("at")
        )
        counts_by_age = (
            timestamps.select(datediff(lit(as_of), nanos_to_date("at")).alias("age"))
            .groupBy("age")
            .count()
        )
        is_recent = col("age").between(0, days)
        return counts_by_age.withColumn("recent", is_recent).agg(
            *alias_columns(
                table_name=lit(spec.name),
                days_behind="min(age) FILTER (WHERE age >= 0)",
                recent_days="count_if(recent)",
                recent_rows=_rows("recent"),
                undated_rows=_rows("age IS NULL"),
                future_rows=_rows("age < 0"),
            )
        )

    profiles = union_all(profile_table(spec) for spec in MANIFEST if spec.watermark)
    latest_day = date_sub(lit(as_of), "days_behind").alias("latest_day")
    return profiles.select("table_name", latest_day, *profiles.columns[1:])


def _rows(condition: str) -> str:
    return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"
