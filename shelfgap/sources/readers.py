"""Source readers for replication: a JDBC database or a folder of Parquet exports."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from shelfgap.functions.columns import quoted
from shelfgap.functions.time import TIME_TYPES, is_after, nanos_to_datetime, to_nanos
from shelfgap.sources.landing import normalize_name, normalize_names
from shelfgap.sources.schemas import TableSpec

SETTINGS_PREFIX = "spark.shelfgap.source."
TABLE_NAME_PREFIX = "table."
DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "numPartitions": "8",
    "preferTimestampNTZ": "true",
}

_DEFERRED_CAST_TYPES = (*TIME_TYPES, StringType)


class SchemaDrift(NamedTuple):
    """The missing and extra columns of a source, relative to its declared schema."""

    absent: tuple[str, ...] = ()
    undeclared: tuple[str, ...] = ()


class MissingColumnsError(ValueError):
    """Raised when a source is missing a required column."""

    def __init__(self, message: str, drift: SchemaDrift):
        super().__init__(message)
        self.drift = drift


def detect_schema_drift(headers: list[str], spec: TableSpec) -> SchemaDrift:
    """Compare a source's normalized column names with its declared schema."""
    source_columns = [name.lower() for name in normalize_names(headers)]
    return SchemaDrift(
        absent=tuple(name for name in spec.schema.names if name not in source_columns),
        undeclared=tuple(
            name for name in source_columns if name not in spec.schema.names
        ),
    )


class Source(Protocol):
    """Interface for reading the source tables in the manifest."""

    def read(self, spec: TableSpec, after: int | None = None) -> DataFrame:
        """Read all columns. If `after` (epoch nanoseconds) is given, return only rows with a strictly later watermark."""


@dataclass(frozen=True)
class FolderSource:
    """Reads Parquet exports from a data folder; `locations` overrides the path for tables stored elsewhere."""

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def read(self, spec: TableSpec, after: int | None = None) -> DataFrame:
        path = self.locations.get(spec.name) or spec.path_in(self.folder)
        source_schema = self.spark.read.parquet(path).schema
        declared_fields = _resolve_declared_fields(source_schema, spec)
        read_fields = {
            column.name: column
            for column in (*source_schema, *declared_fields.values())
        }
        df = self.spark.read.schema(StructType(list(read_fields.values()))).parquet(
            path
        )
        return (
            df
            if after is None
            else df.where(_watermark_filter(declared_fields[spec.watermark], after))
        )


@dataclass(frozen=True)
class JdbcSource:
    """Reads a relational database with partitioned JDBC queries. Table rows never pass through the driver.

    `options` are Spark's JDBC options, such as `url`, `user`, `password`, `fetchsize` and
    `numPartitions`. `table_names` maps manifest names to source table names where they differ.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "JdbcSource":
        """Build a source from the `spark.shelfgap.source.<option>` and `...source.table.<name>` settings."""
        settings = _settings_with_prefix(SETTINGS_PREFIX, spark.conf.getAll)
        if "url" not in settings:
            raise ValueError(f"set {SETTINGS_PREFIX}url to the source database")
        options = {
            key: value
            for key, value in settings.items()
            if not key.startswith(TABLE_NAME_PREFIX)
        }
        return cls(spark, options, _settings_with_prefix(TABLE_NAME_PREFIX, settings))

    def read(self, spec: TableSpec, after: int | None = None) -> DataFrame:
        table = self.table_names.get(spec.name, spec.name)
        declared_fields = _resolve_declared_fields(
            self._reader().option("dbtable", table).load().schema, spec
        )
        custom_schema = ", ".join(
            f"{quoted(column.name)} {column.dataType.simpleString()}"
            for column in declared_fields.values()
        )
        options = DEFAULT_OPTIONS | dict(self.options) | {"customSchema": custom_schema}
        predicates = None
        if spec.split_by in declared_fields:
            start_nanos = after if spec.split_by == spec.watermark else None
            predicates = self._ranges(
                table,
                declared_fields[spec.split_by],
                int(options["numPartitions"]),
                start_nanos,
            )
        df = self.spark.read.jdbc(
            options["url"], table, predicates=predicates, properties=options
        )
        return (
            self._up_to_now(df, table, declared_fields[spec.watermark], after)
            if spec.watermark
            else df
        )

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(**DEFAULT_OPTIONS)
            .options(**self.options)
        )

    def _extremes(self, table: str, column: StructField) -> DataFrame:
        """Return the column's minimum and maximum, computed in the database."""
        identifier = _quote_identifier(column)
        query = f"SELECT MIN({identifier}) AS lowest, MAX({identifier}) AS highest FROM {table}"
        return self._reader().option("query", query).load()

    def _ranges(
        self,
        table: str,
        column: StructField,
        num_partitions: int,
        start_nanos: int | None,
    ) -> list[str] | None:
        """Build partition predicates so that each row matches exactly one, evenly spaced from `start_nanos` if given.

        The outer ranges are unbounded and the first also includes nulls. Spark's own `partitionColumn`
        would do the same, but does not support timestamps without a time zone.
        """
        lower_bound, upper_bound = self._extremes(table, column).first()
        if (
            lower_bound is None
            or num_partitions < 2
            or not isinstance(column.dataType, (NumericType, *TIME_TYPES))
        ):
            return None
        if start_nanos is not None and isinstance(lower_bound, int | datetime):
            lower_bound = min(
                upper_bound,
                (
                    start_nanos
                    if isinstance(lower_bound, int)
                    else nanos_to_datetime(start_nanos)
                ),
            )
        boundaries = [
            _to_sql_literal(
                lower_bound + (upper_bound - lower_bound) * i // num_partitions
            )
            for i in range(1, num_partitions)
        ]
        identifier = _quote_identifier(column)
        inner_predicates = [
            f"{identifier} >= {low} AND {identifier} < {high}"
            for low, high in pairwise(boundaries)
            if low != high
        ]
        return [
            f"{identifier} < {boundaries[0]} OR {identifier} IS NULL",
            *inner_predicates,
            f"{identifier} >= {boundaries[-1]}",
        ]

    def _up_to_now(
        self, df: DataFrame, table: str, watermark_field: StructField, after: int | None
    ) -> DataFrame:
        """Filter to rows later than `after`, up to the source's current maximum watermark, pushing both bounds down.

        Tasks start at different times. Without a shared upper bound, a late task could read a row newer than
        one that an early task missed. The watermark would then advance past the missed row, skipping it permanently.
        """
        watermark_column = col(quoted(watermark_field.name))
        if isinstance(watermark_field.dataType, StringType):
            # The database cannot order string timestamps chronologically, so parse and compare them in Spark.
            watermark_column = to_nanos(
                quoted(watermark_field.name), watermark_field.dataType
            )
            max_nanos = df.agg(F.max(watermark_column)).first()[0]
        else:
            max_nanos = (
                self._extremes(table, watermark_field)
                .select(to_nanos("highest", watermark_field.dataType))
                .first()[0]
            )
        upper_bound_filter = watermark_column.isNull()
        if max_nanos is not None:
            upper_bound_filter |= ~_watermark_filter(watermark_field, max_nanos)
        df = df.where(upper_bound_filter)
        return (
            df if after is None else df.where(_watermark_filter(watermark_field, after))
        )


def _resolve_declared_fields(
    source_schema: StructType, spec: TableSpec
) -> dict[str, StructField]:
    """Map each declared column present in the source to a field with its source name and declared type.

    Timestamp and string columns keep their source type here and are cast when conformed to the raw schema.
    Raises MissingColumnsError if the source is missing the watermark column or a required column.
    """
    source_fields = dict(zip(normalize_names(source_schema.names), source_schema))
    resolved_fields = {
        declared_field.name: (
            source_field
            if isinstance(source_field.dataType, _DEFERRED_CAST_TYPES)
            else StructField(source_field.name, declared_field.dataType)
        )
        for declared_field in spec.schema
        if (source_field := source_fields.get(normalize_name(declared_field.name)))
    }
    if missing := [
        name
        for name in (spec.watermark, *spec.required)
        if name and name not in resolved_fields
    ]:
        raise MissingColumnsError(
            f"the source of {spec.name} lacks {', '.join(missing)}",
            detect_schema_drift(source_schema.names, spec),
        )
    if not resolved_fields:
        raise ValueError(f"the source of {spec.name} has none of its columns")
    return resolved_fields


def _watermark_filter(column: StructField, nanos: int) -> Column:
    return is_after(quoted(column.name), column.dataType, nanos)


def _quote_identifier(column: StructField) -> str:
    return '"' + column.name.replace('"', '""') + '"'


def _to_sql_literal(value: object) -> str:
    if isinstance(value, datetime):
        return f"'{value:%Y-%m-%d %H:%M:%S}'"
    return f"'{value}'" if isinstance(value, date) else str(value)


def _settings_with_prefix(prefix: str, settings: Mapping[str, str]) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }
