"""Replicate source tables into the raw layer with full, incremental or changed-partition loads."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr

from shelfgap.functions.columns import is_in_null_safe
from shelfgap.functions.time import nanos_to_timestamp
from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.operators.sizing import use_small_shuffle_reads, use_small_splits
from shelfgap.runtime import run_concurrently, utc_now
from shelfgap.sources.digests import DigestCache, digests_of
from shelfgap.sources.raw_layer import RawLayer, Watermark, watermark_aggregate
from shelfgap.sources.readers import (
    SchemaDrift,
    MissingColumnsError,
    Source,
    detect_schema_drift,
)
from shelfgap.sources.schemas import TableSpec
from shelfgap.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


class Mode(StrEnum):
    """Whether a load overwrites the target, appends new rows, or overwrites changed session and day partitions."""

    FULL = "full"
    INCREMENTAL = "incremental"
    CHANGED = "changed"


class LoadResult(NamedTuple):
    """The result of loading one table.

    `status` is ok, failed or skipped. `action` is full (full overwrite), append (from the stored watermark),
    resume (from the maximum watermark in the target) or compare (overwrite changed partitions). Timestamps are
    epoch nanoseconds.
    """

    table_name: str
    status: str
    action: str | None = None
    resumed_after: int | None = None
    progress: Watermark | None = None
    error: str | None = None
    drift: SchemaDrift = SchemaDrift()


def replicate(
    source: Source,
    raw_layer: RawLayer,
    mode: Mode | str | Mapping[str, Mode],
    tables: Collection[str] | None = None,
    loaded_at: datetime | None = None,
) -> list[LoadResult]:
    """Load the given tables (default: the whole manifest) concurrently and record their watermarks.

    `mode` is a single load mode or a mapping from table name to mode. Undeclared source columns are stored too.
    A table that fails to load, e.g. because a required column is missing, keeps its existing data and watermark
    and does not block the others. Returns one result for every table in the manifest.
    """
    modes = mode if isinstance(mode, Mapping) else dict.fromkeys(raw_layer.specs, mode)
    if not set(modes.values()) <= set(Mode):
        raise ValueError(f"mode must be one of {', '.join(Mode)}, not {mode!r}")
    selected_tables = set(raw_layer.specs if tables is None else tables)
    if unknown := sorted(selected_tables - set(raw_layer.specs)):
        raise ValueError(f"not in the manifest: {unknown}")
    loaded_at = loaded_at or utc_now()
    stored_watermarks = (
        raw_layer.progress() if Mode.INCREMENTAL in modes.values() else {}
    )
    digest_cache = DigestCache(raw_layer)

    def load_table(spec: TableSpec) -> LoadResult:
        if spec.name not in selected_tables:
            return LoadResult(spec.name, "skipped")
        target = raw_layer.copies[spec.name]
        try:
            action, after = _resolve_load_start(
                spec, target, modes[spec.name], stored_watermarks.get(spec.name)
            )
            source_df = source.read(spec, after)
            if action == "compare":
                watermark = _overwrite_changed_partitions(
                    raw_layer.prepare(spec.name, source_df, loaded_at),
                    spec,
                    target,
                    digest_cache,
                )
            elif after is not None and source_df.isEmpty():
                watermark = Watermark(spec.name, after, 0, target.version())
            else:
                watermark = _write_target(
                    raw_layer.prepare(spec.name, source_df, loaded_at),
                    spec,
                    target,
                    after,
                    modes[spec.name],
                )
        except Exception as error:
            log.error("could not load %s: %s", spec.name, error)
            drift = (
                error.drift if isinstance(error, MissingColumnsError) else SchemaDrift()
            )
            return LoadResult(
                spec.name,
                "failed",
                error=f"{type(error).__name__}: {error}",
                drift=drift,
            )
        log.info("%s: %s load of %d rows", spec.name, action, watermark.rows_loaded)
        if any(drift := detect_schema_drift(source_df.columns, spec)):
            log.warning("%s: the source lacks %s and adds %s", spec.name, *drift)
        return LoadResult(spec.name, "ok", action, after, watermark, drift=drift)

    with use_small_splits(raw_layer.spark), use_small_shuffle_reads(raw_layer.spark):
        results = run_concurrently(
            raw_layer.spark, load_table, raw_layer.specs.values()
        )
    raw_layer.record(result.progress for result in results if result.progress)
    digest_cache.save()
    return results


def _resolve_load_start(
    spec: TableSpec,
    target: StoredTable,
    mode: Mode | str,
    stored_watermark: Watermark | None,
) -> tuple[str, int | None]:
    """Return the load action and the exclusive lower bound for new rows. Raises if the target is unreadable."""
    if mode == Mode.CHANGED and target.version():
        return "compare", None
    if mode == Mode.FULL or spec.watermark is None or not target.version():
        return "full", None
    if stored_watermark and stored_watermark.describes(target):
        action = "append"
        after = stored_watermark.watermark_nanos
    else:
        action = "resume"
        after = target.read().agg(watermark_aggregate(spec)).first()[0]
    return ("full", None) if after is None else (action, after)


def _write_target(
    df: DataFrame,
    spec: TableSpec,
    target: StoredTable,
    after: int | None,
    mode: Mode | str,
) -> Watermark:
    """Overwrite or append to the target, observing metrics during the write so that the source is read only once."""
    observation = Observation()
    overwrite = target.copy_from if mode == Mode.FULL else target.overwrite
    write = overwrite if after is None else target.append
    write(
        df,
        observe=(
            observation,
            count("*").alias("rows"),
            watermark_aggregate(spec).alias("highest"),
        ),
    )
    max_nanos = observation.get["highest"]
    return Watermark(
        spec.name,
        after if max_nanos is None else max_nanos,
        observation.get["rows"],
        target.version(),
    )


def _overwrite_changed_partitions(
    df: DataFrame, spec: TableSpec, target: StoredTable, digest_cache: DigestCache
) -> Watermark:
    """Atomically sync the target with `df`, writing only the partitions whose content differs."""
    source_digests, target_digests = digests_of(df, spec, target), digest_cache.of(
        spec.name
    )
    changed_partitions = {
        partition
        for partition, digest in source_digests.items()
        if digest != target_digests.get(partition)
    }
    if stale_partitions := changed_partitions | (
        target_digests.keys() - source_digests.keys()
    ):
        for level, partition_column in enumerate(target.partition_by):
            df = df.where(
                is_in_null_safe(
                    partition_column,
                    {
                        source_digests[partition].keys[level]
                        for partition in changed_partitions
                    },
                )
            )
        target.overwrite_partitions(df, dropping=stale_partitions)
        # The source may have changed since the comparison, so take the metrics from the data actually written.
        target_digests = digest_cache.of(spec.name)
    max_nanos = max(
        (
            digest.highest
            for digest in target_digests.values()
            if digest.highest is not None
        ),
        default=None,
    )
    return Watermark(
        spec.name,
        max_nanos,
        sum(
            target_digests[partition].rows
            for partition in changed_partitions & target_digests.keys()
        ),
        target.version(),
    )


def build_load_report(raw_layer: RawLayer, results: Sequence[LoadResult]) -> DataFrame:
    """Join a run's load results with the current raw table row counts and watermarks."""
    results_df = create_small_dataframe(
        raw_layer.spark,
        [
            (
                result.table_name,
                result.status,
                result.action,
                result.resumed_after,
                result.error,
                *result.drift,
            )
            for result in results
        ],
        """table_name string, status string, action string, resumed_after bigint, error string,
           absent array<string>, undeclared array<string>""",
    )
    target_state_df = raw_layer.row_counts().join(
        raw_layer.watermarks.read(), "table_name", "left"
    )
    return target_state_df.join(results_df, "table_name").select(
        "table_name",
        "status",
        "action",
        nanos_to_timestamp("resumed_after").alias("resumed_after"),
        expr("if(status = 'ok', rows_loaded, NULL) AS rows_loaded"),
        "target_rows",
        nanos_to_timestamp("watermark_nanos").alias("watermark"),
        "error",
        "absent",
        "undeclared",
    )
