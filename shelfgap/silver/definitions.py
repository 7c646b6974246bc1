"""Versioned definitions of a warehouse's conformed views, which can be replaced without reloading data.

A definition is a single Spark SQL query over the raw tables. Within it, a view name resolves to the built-in view, so
`SELECT *, opt_req > msa_fnl_q AS is_short FROM silver_listing` adds a column. Readers, detectors and marts all
use the current definition. Previous versions are retained alongside it as numbered files.
"""

from collections.abc import Collection
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgap.files import VersionedTextFile
from shelfgap.operators.user_sql import run_user_query
from shelfgap.runtime import utc_now
from shelfgap.silver.views import VIEWS, conformed_view
from shelfgap.sources.landing import conform_to_schema
from shelfgap.sources.schemas import (
    ALERT_HISTORY,
    FULL_MANIFEST,
    TABLE_SPECS,
    TEXT,
    WHOLE,
    build_schema,
)
from shelfgap.sources.stored_table import StoredTable
from shelfgap.sources.tables import ALERT_FOLDER, RAW_FOLDER, Tables

# Maps tables to their row-level (1:1) views. If such a view is overridden, it is read instead of the table.
ROW_VIEWS = {
    "listing_sessions": "silver_sessions",
    "listing_history": "silver_listing",
    "alloc_history": "silver_alloc",
    "pending_allocs": "silver_pending",
}

_ELIGIBILITY_SCHEMA = build_schema((WHOLE, "elig_flag"), (TEXT, "elig_reason"))

# Columns required by the detectors, per view.
_REQUIRED_COLUMNS = {
    view: TABLE_SPECS[table].required for table, view in ROW_VIEWS.items()
} | {
    "silver_listing": (
        *TABLE_SPECS["listing_history"].required,
        *_ELIGIBILITY_SCHEMA.names,
    ),
    "silver_dc_stock": (
        "rdc",
        "gen_art_number",
        "stk_qty_total",
        "hold_qty_total",
        "var_art_count",
    ),
    "silver_requirement": (),
}


class InvalidDefinitionError(ValueError):
    """Raised when a view definition fails validation. The previous definition remains in effect."""


class ViewDefinitions:
    """Manages the view definitions stored in the warehouse at `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._histories = {
            name: VersionedTextFile(spark, f"{root}/views/{name}", "sql")
            for name in VIEWS
        }

    def publish(self) -> None:
        """Publish the built-in definition for each view that has none. Views are not materialized, so they reflect every load."""
        for name in VIEWS.keys() - self.current().keys():
            self.restore(name)

    def current(self) -> dict[str, str]:
        """Return the SQL of each published view, keyed by view name."""
        return {
            name: text
            for name, history in self._histories.items()
            if (text := history.read())
        }

    def replace(self, name: str, text: str) -> None:
        """Validate and replace a view's definition. Columns may be added or dropped, but required columns must remain."""
        if name not in VIEWS:
            raise InvalidDefinitionError(
                f"unknown view {name}; choose from {list(VIEWS)}"
            )
        # Validate in a new session, since later readers will not have the caller's temp views.
        tables = Tables.in_warehouse(self._spark.newSession(), self._root)
        default_schema = conformed_view(name, tables).schema
        required_schema = StructType(
            [
                field
                for field in default_schema
                if field.name in _REQUIRED_COLUMNS.get(name, default_schema.names)
            ]
        )
        try:
            view_df = _build_view_from_sql(text, tables)
            errors = [
                f"{column} is missing"
                for column in required_schema.names
                if column not in view_df.columns
            ]
            errors += [
                f"{column} is there twice"
                for column in {*view_df.columns}
                if view_df.columns.count(column) > 1
            ]
            if not errors:
                view_df.to(required_schema.toNullable())
        except AnalysisException as error:
            # Truncate the message, since Spark appends the full query plan.
            errors = [str(error).strip().splitlines()[0]]
        if errors:
            raise InvalidDefinitionError(
                f"{name} keeps its definition: {', '.join(errors)}"
            )
        self._histories[name].update(text)

    def restore(self, name: str) -> None:
        """Reset a view to its built-in definition."""
        self._histories[name].update(_default_view_sql(name))

    def applied_to(self, tables: Tables) -> Tables:
        """Return `tables` with the current view definitions applied, for use by the detectors and marts."""
        view_loaders = {
            name: partial(_build_view_from_sql, text, tables)
            for name, text in self._replaced().items()
        }

        def load_table(name: str) -> DataFrame:
            load_view = view_loaders.get(ROW_VIEWS.get(name))
            return (
                _conform_to_table_schema(name, load_view())
                if load_view
                else tables.with_day(name)
            )

        return (
            Tables(tables.spark, load_table, view_loaders) if view_loaders else tables
        )

    def influence_on(self, tables: Collection[str]) -> tuple:
        """Return the view overrides affecting `tables` and all table versions, or an empty tuple if no override applies."""
        overrides = {
            name: text
            for name, text in self._replaced().items()
            if set(VIEWS[name][1]) & set(tables)
        }
        return (
            (overrides, [self._version(spec.name) for spec in FULL_MANIFEST])
            if overrides
            else ()
        )

    def state_of(self, tables: Collection[str]) -> tuple:
        """Return a fingerprint that changes whenever the data read from `tables` may have changed."""
        return [*map(self._version, tables)], self.influence_on(tables)

    def _replaced(self) -> dict[str, str]:
        return {
            name: text
            for name, text in self.current().items()
            if text != _default_view_sql(name)
        }

    def _version(self, table: str) -> int:
        folder = (
            ALERT_FOLDER if table == ALERT_HISTORY.name else f"{RAW_FOLDER}/{table}"
        )
        return StoredTable(self._spark, f"{self._root}/{folder}").version()


def _default_view_sql(name: str) -> str:
    return f"SELECT * FROM {name}"


def _build_view_from_sql(text: str, tables: Tables) -> DataFrame:
    table_loaders = {
        spec.name: partial(tables.__getitem__, spec.name) for spec in FULL_MANIFEST
    }
    view_df = run_user_query(
        tables.spark,
        text,
        table_loaders | {name: partial(conformed_view, name, tables) for name in VIEWS},
    )
    return view_df.toDF(*map(str.lower, view_df.columns))


def _conform_to_table_schema(name: str, view_df: DataFrame) -> DataFrame:
    """Conform a view to its source table's schema. `listing_history` also retains the view's eligibility columns."""
    spec = TABLE_SPECS[name]
    schema = StructType(
        [*spec.schema, *(_ELIGIBILITY_SCHEMA if name == "listing_history" else ())]
    )
    projected_df = view_df.select(
        *(column for column in view_df.columns if column in schema.names)
    )
    return conform_to_schema(projected_df, schema, utc_now(), spec.times).select(
        *schema.names
    )
