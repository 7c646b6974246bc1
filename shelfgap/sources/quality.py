"""Data quality checks for the three large fact tables against the session and master tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, when, xxhash64
from pyspark.sql.types import StructType

from shelfgap.functions.columns import alias_columns, all_not_null
from shelfgap.operators.joins import lookup
from shelfgap.operators.reshape import union_all
from shelfgap.runtime import run_concurrently
from shelfgap.scratch import materialize
from shelfgap.sources.schemas import TABLE_SPECS
from shelfgap.sources.stored_table import StoredTable
from shelfgap.sources.tables import Tables

FAILURE_REASONS = (
    "null_key",
    "unknown_session",
    "unknown_store",
    "unknown_article",
    "repeated",
)

# Non-nullable key columns per table, with the store code first. Manually entered rows have no session.
REQUIRED_KEYS = {
    "listing_history": ("werks", "gen_art_number", "session_id"),
    "alloc_history": ("werks", "gen_art_number", "session_id"),
    "pending_allocs": ("st_cd", "gen_art_number"),
}

# Columns that, when present, distinguish rows with the same session, store and article.
_DETAIL_KEYS = ("var_art", "id")


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ValueError unless a table has exactly its declared columns and types, in any order."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    declared_types = {
        field.name: field.dataType.simpleString()
        for field in TABLE_SPECS[table_name].schema
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'absent')}, declared {declared_types.get(column, 'nowhere')}"
        for column in {**declared_types, **actual_types}
        if actual_types.get(column) != declared_types.get(column)
    ]
    if mismatches:
        raise ValueError(
            f"{table_name} does not follow its declared schema: {'; '.join(mismatches)}"
        )


def find_invalid_rows(tables: Tables, table_name: str) -> DataFrame:
    """Return a table's distinct invalid rows, each with its `verdict` and the number of rejected occurrences.

    The verdict is the first of `FAILURE_REASONS` that applies; among otherwise valid exact duplicates,
    one row passes. Only the keys are shuffled for the whole table, to find invalid or duplicate keys.
    The wide rows are shuffled and compared on all columns just for those candidates.
    """
    df = tables[table_name]
    keys = list(dict.fromkeys([*REQUIRED_KEYS[table_name], "session_id"]))
    hashed_df = df.withColumn(
        "_hash", xxhash64(*keys, *(key for key in _DETAIL_KEYS if key in df.columns))
    )
    candidates_df = _with_key_validation(
        hashed_df.groupBy("_hash", *keys).count(), tables, table_name
    )
    candidates_df = materialize(
        candidates_df.where("verdict IS NOT NULL OR count > 1").select("_hash")
    )

    distinct_df = (
        hashed_df.join(candidates_df, "_hash", "left_semi")
        .groupBy(*df.columns)
        .agg(*alias_columns(_copies="count(*)"))
    )
    validated_df = _with_key_validation(distinct_df, tables, table_name).select(
        *df.columns,
        *alias_columns(
            row_count="if(verdict IS NULL, _copies - 1, _copies)",
            verdict="coalesce(verdict, 'repeated')",
        ),
    )
    return validated_df.where("row_count > 0")


def _with_key_validation(df: DataFrame, tables: Tables, table_name: str) -> DataFrame:
    """Add a `verdict` column with the first failed null or foreign key check, or null if the keys are valid."""
    foreign_key_checks = {
        "_session_known": (
            "session_id",
            tables["listing_sessions"].select("session_id"),
        ),
        "_store_known": (
            REQUIRED_KEYS[table_name][0],
            tables["store_master"].select("st_cd"),
        ),
        "_article_known": (
            "gen_art_number",
            tables["product_master"].select("gen_art_number"),
        ),
    }
    for flag_column, (join_key, reference_df) in foreign_key_checks.items():
        df = lookup(
            df,
            reference_df.toDF(join_key).distinct().withColumn(flag_column, lit(True)),
            join_key,
        )
    verdict = when(~all_not_null(*REQUIRED_KEYS[table_name]), "null_key").otherwise(
        expr(
            """CASE WHEN _session_known IS NULL AND session_id IS NOT NULL THEN 'unknown_session'
                    WHEN _store_known IS NULL THEN 'unknown_store'
                    WHEN _article_known IS NULL THEN 'unknown_article' END"""
        )
    )
    return df.withColumn("verdict", verdict).drop(*foreign_key_checks)


def audit_quality(tables: Tables, reject_root: str) -> DataFrame:
    """Write each fact table's invalid rows under `reject_root` and return its row counts per verdict."""

    def audit_table(table_name: str) -> DataFrame:
        validate_schema(table_name, tables[table_name].schema)
        reject_table = StoredTable(tables.spark, f"{reject_root}/{table_name}")
        reject_table.overwrite(find_invalid_rows(tables, table_name))
        failure_counts_df = reject_table.read().agg(
            *alias_columns(
                **{
                    reason: f"coalesce(sum(row_count) FILTER (WHERE verdict = '{reason}'), 0)"
                    for reason in FAILURE_REASONS
                }
            )
        )
        valid_count = tables[table_name].agg(count("*")).scalar() - expr(
            " + ".join(FAILURE_REASONS)
        )
        counts_df = failure_counts_df.withColumns(
            {"ok": valid_count, "table_name": lit(table_name)}
        )
        return counts_df.unpivot("table_name", None, "verdict", "row_count")

    return union_all(run_concurrently(tables.spark, audit_table, REQUIRED_KEYS))
