"""Materialized results that persist across jobs, so a job recomputes only those whose inputs have changed.

A per-session or per-day result is stored as a partition named after a hash of all its dependencies. Validity can
therefore be checked from partition names alone, and an interrupted job cannot leave a stale result that looks current.
"""

from collections.abc import Callable, Collection, Mapping
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfgap import __version__
from shelfgap.files import VersionedTextFile
from shelfgap.operators.reshape import create_small_dataframe, union_all
from shelfgap.runtime import run_concurrently
from shelfgap.silver.definitions import ViewDefinitions
from shelfgap.sources.digests import DigestCache, PartitionDigest
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.schemas import ALLOC_HISTORY, LISTING_HISTORY, MANIFEST
from shelfgap.sources.stored_table import StoredTable, decode_partition_key
from shelfgap.sources.tables import RAW_FOLDER

HISTORY_TABLES = (LISTING_HISTORY.name, ALLOC_HISTORY.name)

# Builds the rows for the given sessions or days, which are passed as strings.
Builder = Callable[[Collection[str | None]], DataFrame]


def materialize_incrementally(
    spark: SparkSession,
    path: str,
    key_column: str,
    fingerprints: Mapping[str | None, object],
    build: Builder,
) -> DataFrame:
    """Return the output of `build` for each `key_column` value in `fingerprints`, cached in the table at `path`.

    `fingerprints` maps each value to a description of its inputs. Only values with a new fingerprint are built.
    Stored partitions that match no current fingerprint are dropped.
    """
    table = StoredTable(spark, path, partition_by=["input_hash"])
    expected = {
        sha256(repr((__version__, *item)).encode()).hexdigest()[:32]: item[0]
        for item in fingerprints.items()
    }
    stored_hashes = table.partitions().keys()
    if stored_hashes != expected.keys() or not table.version():
        missing = {
            input_hash: expected[input_hash]
            for input_hash in expected.keys() - stored_hashes
        }
        hashes_df = create_small_dataframe(
            spark, missing.items(), "input_hash string, _value string"
        )
        built_df = build(set(missing.values())).join(
            hashes_df, col(key_column).cast("string").eqNullSafe(col("_value"))
        )
        # A value that produces no rows still needs a partition, or it would be rebuilt on every run.
        output_df = union_all(
            [built_df, hashes_df.withColumn("_is_placeholder", lit(True))]
        )
        table.overwrite_partitions(
            output_df.drop("_value"), dropping=stored_hashes - expected.keys()
        )
    return (
        table.read()
        .where("_is_placeholder IS NULL")
        .drop("input_hash", "_is_placeholder")
    )


class MaterializedTable:
    """A fully materialized result at `path`, stored with the state of the inputs it was built from.

    The state is written after the data and includes its version, so a failure in between leaves the result stale.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(spark, path)
        self._built_from = VersionedTextFile(spark, f"{path}/built_from")

    def is_current(self, input_state: str) -> bool:
        """Return whether the stored data was built from inputs in the given state."""
        return self._built_from.read() == f"{self.stored.version()} {input_state}"

    def update(self, input_state: str, build: Callable[[], DataFrame]) -> None:
        """Overwrite the table with the output of `build`, unless it is already up to date."""
        if not self.is_current(input_state):
            self.stored.overwrite(build())
            self._built_from.update(f"{self.stored.version()} {input_state}")


class MaterializationSpec(NamedTuple):
    """Describes a materialized result: its name, its input tables, and the settings that affect its output."""

    name: str
    reads: tuple[str, ...] = HISTORY_TABLES
    recipe: str = ""


class MaterializationStore:
    """A warehouse's cache of results used by its rules, invalidated per session or when an input table changes.

    Create it before opening the input tables, so that no result is older than its recorded input state.
    An overridden view may read any table, so while one is active a change to any raw table invalidates the results.
    Per-session results for the built-in views are stored separately, so reverting an override rereads no sessions.

    With `by_content`, changed sessions are detected by digest, which reads every column of a newly stored session.
    Without it no data is read, and a session counts as changed if its folders change, even by a reload or compaction.
    """

    def __init__(self, spark: SparkSession, root: str, by_content: bool = True):
        self._spark, self._root = spark, root
        raw_layer = RawLayer(
            spark, f"{root}/{RAW_FOLDER}", [LISTING_HISTORY, ALLOC_HISTORY]
        )
        self._sides = (
            _get_session_digests(raw_layer)
            if by_content
            else _get_session_folders(raw_layer)
        )
        views = ViewDefinitions(spark, root)
        self._definitions = views.influence_on(raw_layer.specs)
        self._states = {spec.name: views.state_of([spec.name]) for spec in MANIFEST}

    def sessions_in(self, table_name: str) -> set[str | None]:
        """Return the session ids present in the given history table, including unknown ids and null."""
        return set(self._sides[table_name])

    def per_session(
        self,
        spec: MaterializationSpec,
        session_ids: Collection[str | None],
        build: Builder,
    ) -> DataFrame:
        """Return the result for `session_ids`, calling `build` only for new and changed sessions."""
        fingerprints = {
            session_id: (
                spec.recipe,
                self._definitions,
                [self._sides[table].get(session_id) for table in spec.reads],
            )
            for session_id in session_ids
        }
        name = f"{spec.name}_redefined" if self._definitions else spec.name
        return materialize_incrementally(
            self._spark,
            f"{self._root}/summaries/{name}",
            "session_id",
            fingerprints,
            build,
        )

    def whole(
        self, spec: MaterializationSpec, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a full-table result, calling `build` only if an input table or `spec.recipe` has changed."""
        table = MaterializedTable(self._spark, f"{self._root}/summaries/{spec.name}")
        table.update(
            repr(
                (__version__, spec.recipe, [self._states[name] for name in spec.reads])
            ),
            build,
        )
        return table.stored.read()


def _get_session_digests(
    raw_layer: RawLayer,
) -> dict[str, dict[str | None, PartitionDigest]]:
    cache = DigestCache(raw_layer)
    table_digests = run_concurrently(raw_layer.spark, cache.of, raw_layer.specs)
    cache.save()
    return {
        name: {digest.keys[0]: digest for digest in digests.values()}
        for name, digests in zip(raw_layer.specs, table_digests)
    }


def _get_session_folders(raw_layer: RawLayer) -> dict[str, dict[str | None, list[str]]]:
    return {
        name: {
            decode_partition_key(partition): folders
            for partition, folders in table.partitions().items()
        }
        for name, table in raw_layer.copies.items()
    }
