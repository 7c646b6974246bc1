"""Run detectors and write their findings to the alert table."""

import logging
from collections.abc import Sequence
from datetime import datetime

from shelfgap.alerts.table import AlertTable, RuleRun
from shelfgap.audit import Audit
from shelfgap.detectors.base import Detector
from shelfgap.detectors.registry import build_detectors
from shelfgap.runtime import run_concurrently, utc_now

log = logging.getLogger(__name__)


def run_detectors(
    alerts: AlertTable,
    audit: Audit,
    detectors: Sequence[Detector] | None = None,
    created_at: datetime | None = None,
) -> None:
    """Replace each detector's alerts for the sessions in its scope with its current findings.

    The detectors (all nine by default) run concurrently, and their alerts are then committed atomically. A failed
    detector keeps its existing alerts and does not stop the others; its exception is re-raised at the end.
    """
    detectors = build_detectors() if detectors is None else detectors
    audit = audit.for_many_rules() if len(detectors) > 1 else audit
    runs: dict[str, RuleRun] = {}

    def run_detector(detector: Detector) -> None:
        try:
            runs[detector.rule_id] = RuleRun.of(
                detector.rule_id, detector.scope(audit), detector.findings(audit)
            )
        except Exception:
            log.exception(
                "rule %s failed as of %s and keeps its old alerts",
                detector.rule_id,
                audit.as_of,
            )
            raise

    try:
        run_concurrently(audit.spark, run_detector, detectors)
    finally:
        alerts.record(
            [runs[rule_id] for rule_id in sorted(runs)], created_at or utc_now()
        )
