"""Helpers for writing projections and aggregations as `name=expression` lists."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Convert `name=expression` pairs to aliased columns for `select`, `groupBy` or `agg`."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def total(value: str) -> Column:
    """Sum an expression, returning 0 when all values are null or there are no rows."""
    return expr(f"coalesce(sum({value}), 0)")


def totals(*names: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return alias_columns(**{name: f"coalesce(sum({name}), 0)" for name in names})


def zero_fill_columns(*names: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that replaces nulls, such as those from an unmatched join, with 0."""
    return {name: expr(f"coalesce({name}, 0)") for name in names}


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def is_in_null_safe(name: str, values: Collection) -> Column:
    """Check whether a column is in `values`, where None matches null. Supports predicate pushdown."""
    in_values = col(name).isin(sorted(value for value in values if value is not None))
    return in_values | isnull(name) if None in values else in_values


def checksum(hashes: str) -> Column:
    """Sum 64-bit hashes without overflow. The result is independent of row order but sensitive to duplicates."""
    return expr(f"sum(CAST({hashes} AS DECIMAL(20)))")


def row_hash(*names: str) -> Column:
    """Compute a 64-bit hash of the columns that, unlike plain `xxhash64`, also encodes which ones are null."""
    return expr(
        f"xxhash64({', '.join(f'{quoted(name)}, isnull({quoted(name)})' for name in names)})"
    )


def wide_row_hash(*names: str) -> Column:
    """Compute a null-aware hash like `row_hash`, using one null bitmask per 16 columns to roughly halve the work."""
    columns = [quoted(name) for name in names]
    null_masks = [
        " | ".join(
            f"if({column} IS NULL, {1 << bit}, 0)"
            for bit, column in enumerate(columns[start : start + 16])
        )
        for start in range(0, len(columns), 16)
    ]
    return expr(f"xxhash64({', '.join([*columns, *null_masks])})")
