"""Run a user's Spark SQL query over named DataFrames without leaving temporary views in the session."""

import re
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_user_query(
    spark: SparkSession,
    sql: str,
    loaders: Mapping[str, Callable[[], DataFrame]],
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Run `sql`, loading only the DataFrames it names. It is wrapped in a subquery to keep it read-only."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    referenced_dfs = {name: load() for name, load in loaders.items() if name in tokens}
    query = f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)"
    if not referenced_dfs:
        return spark.sql(query, args)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_dfs)
    return spark.sql(
        f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"),
        args,
        **referenced_dfs,
    )
