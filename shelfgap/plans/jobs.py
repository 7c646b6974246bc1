"""Scheduled jobs. Each depends only on persisted state and is safe to rerun after an interruption at any point."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from shelfgap import __version__
from shelfgap.audit import Audit
from shelfgap.detectors.base import Detector
from shelfgap.detectors.runner import run_detectors
from shelfgap.detectors.sql_rule import SqlRule
from shelfgap.files import VersionedTextFile
from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import utc_now
from shelfgap.scratch import short_lived_scratch
from shelfgap.silver.scope import Scope
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import Source
from shelfgap.sources.replication import LoadResult, Mode, replicate
from shelfgap.sources.schemas import ALLOC_HISTORY
from shelfgap.sources.session_reload import catch_up_sessions

log = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """Raised when one or more tables fail to load. Existing alerts are left unchanged."""


def refresh(
    warehouse: Warehouse, audit: Audit, detectors: Sequence[Detector] | None = None
) -> None:
    """Run the detectors (all nine by default), replace their alerts, and republish the marts.

    The marts are republished even if a rule fails, so they still reflect the results of the other rules.
    """
    try:
        run_detectors(warehouse.alerts, audit, detectors)
    finally:
        warehouse.publish_marts(audit.as_of, audit.tables)


def backfill(
    warehouse: Warehouse,
    audit: Audit,
    days: Iterable[date],
    detectors: Sequence[Detector] | None = None,
) -> None:
    """Run the refresh on the tables of `audit` for each past audit day, oldest first.

    Each day replaces the alerts of the sessions it reprocesses, so replaying days never creates duplicates.
    To resume an interrupted backfill, rerun it in full or from the day it stopped.
    """
    days = sorted(set(days))
    # The summary and store history are shared by all days, so they must outlive each day's scratch tables.
    audit = audit.for_many_days(days)
    audit.store_history()
    for day in days:
        with short_lived_scratch(audit.spark):
            refresh(warehouse, audit.on(day), detectors)
        log.info("backfilled %s", day)


def run_cycle(
    warehouse: Warehouse,
    source: Source,
    as_of: date,
    detectors: Sequence[Detector] | None = None,
    mode: Mode = Mode.CHANGED,
    reload_days: int | None = None,
) -> None:
    """Load source changes, publish the views over the raw tables, then refresh the alerts and marts.

    By default each raw table is synced with its source, which is fully scanned to find changed sessions and days.
    `Mode.INCREMENTAL` reduces source load: tables with a watermark fetch only the rows above it. `reload_days`
    does the same, and also limits the allocation load to recent and incomplete sessions (`catch_up_sessions`).

    The refresh is skipped after a failed load, because new listings without their allocations would all appear
    unallocated. It is also skipped if nothing has changed since the previous cycle's refresh.
    """
    last_cycle = VersionedTextFile(warehouse.spark, f"{warehouse.root}/last_cycle")
    with short_lived_scratch(warehouse.spark):
        _load_raw_layer(source, warehouse.raw, as_of, mode, reload_days)
        warehouse.views.publish()
        inputs = (
            __version__,
            as_of,
            detectors,
            warehouse.views.state_of(warehouse.raw.specs),
        )
        if last_cycle.read() != repr(
            (inputs, warehouse.audit_day.get(), warehouse.alerts.version())
        ):
            refresh(
                warehouse,
                warehouse.audit(as_of, by_content=mode != Mode.INCREMENTAL),
                detectors,
            )
            last_cycle.update(repr((inputs, as_of, warehouse.alerts.version())))


def _load_raw_layer(
    source: Source, raw: RawLayer, as_of: date, mode: Mode, reload_days: int | None
) -> None:
    if mode != Mode.INCREMENTAL and reload_days is None:
        raise_on_load_failure(replicate(source, raw, mode))
        return
    modes = {
        name: Mode.INCREMENTAL if spec.watermark else Mode.CHANGED
        for name, spec in raw.specs.items()
    }
    # Use a full load for the initial load: there is nothing to merge into, and it avoids shuffling large tables.
    modes |= {
        name: Mode.FULL for name, table in raw.copies.items() if not table.version()
    }
    if reload_days is None or not raw.copies[ALLOC_HISTORY.name].version():
        raise_on_load_failure(replicate(source, raw, modes))
    else:
        raise_on_load_failure(
            replicate(source, raw, modes, modes.keys() - {ALLOC_HISTORY.name})
        )
        catch_up_sessions(
            source,
            raw,
            Scope.trailing(
                raw.read("listing_sessions"), as_of, reload_days, status=None
            ),
        )


def bootstrap(
    warehouse: Warehouse,
    source: Source,
    as_of: date,
    detectors: Sequence[Detector] | None = None,
) -> None:
    """Initialize the warehouse: create the tables, run a full load, and build the views, alerts and marts."""
    warehouse.create()
    run_cycle(warehouse, source, as_of, detectors, Mode.FULL)


def run_rule_files(
    warehouse: Warehouse, audit: Audit, paths: Sequence[str], keep_going: bool = False
) -> dict[str, str | None]:
    """Run SQL rules (see `SqlRule`) in order, replace the alerts of those that succeed, and republish the marts.

    Stops at the first failure unless `keep_going` is set. Returns each executed rule's error, or None, by rule ID.
    """
    rules = [SqlRule.in_file(path) for path in paths]
    if len({rule.rule_id for rule in rules}) < len(rules):
        raise ValueError(f"two of {list(paths)} are named after the same rule")
    runs, errors = [], {}
    for rule in rules:
        try:
            runs.append(rule.run(audit))
            errors[rule.rule_id] = None
        except Exception as error:
            # Truncate the message, since Spark appends the full query plan.
            errors[rule.rule_id] = (
                f"{type(error).__name__}: {' '.join(str(error).splitlines()[:2])}"
            )
            log.error(
                "rule %s failed and keeps its old alerts: %s",
                rule.rule_id,
                errors[rule.rule_id],
            )
            if not keep_going:
                break
    warehouse.alerts.record(runs, utc_now())
    warehouse.publish_marts(audit.as_of, audit.tables)
    return errors


def raise_on_load_failure(results: Iterable[LoadResult]) -> None:
    """Raise `LoadFailed` if any table failed to load."""
    failures = [
        f"{result.table_name} ({result.error})"
        for result in results
        if result.status == "failed"
    ]
    if failures:
        raise LoadFailed(f"could not load {', '.join(failures)}")
