"""Unions, unpivots, rollup levels and small literal DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_count, elt, grouping_id, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Unioning two fact tables and grouping once does the work of a full outer join in one shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_dimensions(
    df: DataFrame, id_columns: Sequence[str], dimensions: Iterable[str], **measures: str
) -> DataFrame:
    """Unpivot in one scan to one row per input row and dimension, with `attr_dim`, `attr_val` and the measures.

    Each measure is an expression template in which `{dim}` is replaced by the dimension name, such as
    `{dim}_cont`. Null values are kept.
    """

    def build_struct_expr(dim: str) -> str:
        fields = [f"'{dim.upper()}' AS attr_dim", f"{dim} AS attr_val"]
        fields += [
            f"{measure.format(dim=dim)} AS {name}" for name, measure in measures.items()
        ]
        return f"struct({', '.join(fields)})"

    return df.selectExpr(
        *id_columns, f"inline(array({', '.join(map(build_struct_expr, dimensions))}))"
    )


def rollup_level_name(*levels: str) -> Column:
    """Return each rollup row's `level` name, given `levels` from the top down. Use inside the rollup's `agg`."""
    depth = len(levels) - bit_count(grouping_id())
    return elt(depth, *map(lit, levels)).alias("level")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
