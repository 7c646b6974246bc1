"""Conform a source extract to a typed raw table."""

import logging
import re
from collections import Counter
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    to_json,
    to_variant_object,
    try_variant_get,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from shelfgap.functions.columns import quoted
from shelfgap.functions.time import TIME_TYPES, to_nanos, timestamp_ntz_literal
from shelfgap.runtime import utc_now
from shelfgap.sources.stored_table import StoredTable

LOADED_AT = "_LOADED_AT"

# Variant column holding the source columns that are not in the declared schema. Values keep their source types.
UNDECLARED = "_UNDECLARED"

log = logging.getLogger(__name__)


def normalize_name(header: str) -> str:
    """Upper-case a header, replacing anything but ASCII letters and digits with `_` and prefixing a leading digit with `_`."""
    name = re.sub(r"\W", "_", header, flags=re.ASCII).upper()
    return re.sub(r"^(?=[0-9])", "_", name)


def normalize_names(headers: list[str]) -> list[str]:
    """Normalize a table's headers, raising ValueError if any normalized names collide."""
    names = [normalize_name(header) for header in headers]
    name_counts = Counter(names)
    colliding = [
        header for header, name in zip(headers, names) if name_counts[name] > 1
    ]
    if colliding:
        raise ValueError(f"headers collide after normalizing: {colliding}")
    return names


def normalize_columns(extract_df: DataFrame) -> DataFrame:
    """Return the extract with normalized column names."""
    return extract_df.toDF(*normalize_names(extract_df.columns))


def to_raw_schema(declared_schema: StructType) -> StructType:
    """Convert a declared schema to its raw layer schema: normalized names plus the load timestamp."""
    fields = [
        StructField(normalize_name(field.name), field.dataType)
        for field in declared_schema
    ]
    return StructType([*fields, StructField(LOADED_AT, TimestampNTZType())])


def conform_to_schema(
    extract_df: DataFrame,
    declared_schema: StructType,
    loaded_at: datetime,
    time_columns: Collection[str] = (),
) -> DataFrame:
    """Conform the extract to `to_raw_schema(declared_schema)`, followed by an `UNDECLARED` column.

    Missing declared columns are filled with nulls, and `UNDECLARED` is null if there are no extra columns.
    `time_columns` are converted to epoch nanoseconds, even if they arrive as strings.
    """
    target_schema, time_columns = to_raw_schema(declared_schema), {
        *map(normalize_name, time_columns)
    }
    normalized_df = normalize_columns(extract_df)
    casts = {
        field.name: _cast_field(
            field, target_schema[field.name].dataType, field.name in time_columns
        )
        for field in normalized_df.schema
        if field.name in target_schema.names
        and field.dataType != target_schema[field.name].dataType
    }
    extra_columns = [
        name for name in normalized_df.columns if name not in target_schema.names
    ]
    undeclared = (
        to_variant_object(struct(*extra_columns))
        if extra_columns
        else lit(None).cast(VariantType())
    )
    raw_df = normalized_df.withColumns(
        {**casts, LOADED_AT: timestamp_ntz_literal(loaded_at), UNDECLARED: undeclared}
    )
    return raw_df.to(target_schema.add(UNDECLARED, VariantType()))


def get_undeclared_column(header: str, data_type: str = "string") -> Column:
    """Extract an undeclared column from a raw table; null where it is missing or cannot be cast to `data_type`."""
    return try_variant_get(UNDECLARED, f"$.{normalize_name(header)}", data_type).alias(
        header
    )


def select_source_content(raw_df: DataFrame) -> DataFrame:
    """Drop the load timestamp from conformed or stored rows and serialize `UNDECLARED` for hashing and grouping."""
    content_df = raw_df.drop(LOADED_AT)
    return (
        content_df.withColumn(UNDECLARED, to_json(UNDECLARED))
        if UNDECLARED in raw_df.columns
        else content_df
    )


def _cast_field(field: StructField, target_type: DataType, is_time: bool) -> Column:
    if isinstance(target_type, LongType) and (
        is_time or isinstance(field.dataType, TIME_TYPES)
    ):
        return to_nanos(quoted(field.name), field.dataType)
    column = col(field.name)
    return (
        column.try_cast(target_type)
        if isinstance(target_type, DateType)
        else column.cast(target_type)
    )


def ingest_extract(
    extract_df: DataFrame,
    declared_schema: StructType,
    path: str,
    loaded_at: datetime | None = None,
) -> StoredTable:
    """Conform an extract and append it to the table at `path`, creating the table on the first load.

    Only the declared source columns are stored; any others are logged and dropped.
    """
    schema = to_raw_schema(declared_schema)
    conformed_df = conform_to_schema(
        extract_df, declared_schema, loaded_at or utc_now()
    )
    if undeclared := sorted({*normalize_names(extract_df.columns)} - {*schema.names}):
        log.warning("leaving out undeclared columns %s", undeclared)
    table = StoredTable(extract_df.sparkSession, path, schema)
    table.append(conformed_df)
    return table


def profile_columns(raw_df: DataFrame, headers: list[str]) -> DataFrame:
    """Return the source header, data type, non-null count and distinct count for each column of a raw table."""
    headers_by_name = {normalize_name(header): header for header in headers}
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(headers_by_name.get(name)).cast("string").alias("raw_name"),
            lit(data_type).alias("data_type"),
            count(name).alias("filled_rows"),
            count_distinct(name).alias("distinct_values"),
        )
        for name, data_type in raw_df.dtypes
    ]
    return raw_df.agg(array(*profiles).alias("columns")).select(inline("columns"))
