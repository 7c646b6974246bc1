"""Base classes that define a detector's lookback window, weight and output schema."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from operator import call
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from shelfgap.audit import Audit
from shelfgap.domain import SUCCESS
from shelfgap.functions.columns import alias_columns
from shelfgap.functions.scoring import coalesce_priority, recency_decay, severity
from shelfgap.priorities.categories import VARIANTS
from shelfgap.runtime import run_concurrently
from shelfgap.silver.kept import HISTORY_TABLES, MaterializationSpec
from shelfgap.silver.scope import Scope
from shelfgap.sources.schemas import FINDING_SCHEMA

PRIORITIES = ("store_priority", "majcat_priority")
SCORE_FACTORS = (*PRIORITIES, "recency_decay", "rule_weight")


@dataclass(frozen=True, kw_only=True)
class Detector(ABC):
    """Base class for a rule: `days` is the session lookback window and `weight` is the severity multiplier."""

    rule_id: ClassVar[str]
    # Only sessions with this status are evaluated; None disables the filter.
    session_status: ClassVar[str | None] = SUCCESS
    # Columns of `gaps` included in the JSON payload, before the score factors.
    evidence: ClassVar[tuple[str, ...]]
    # Payload field -> number of decimal places to round it to.
    payload_decimals: ClassVar[dict[str, int]] = {}

    days: int = 7
    weight: float = 1.0

    def scope(self, audit: Audit) -> Scope:
        """Return the sessions that this rule evaluates and whose stored alerts it replaces."""
        return audit.scope(self.days, self.session_status)

    @abstractmethod
    def gaps(self, audit: Audit) -> DataFrame:
        """Return one row per finding, with its evidence as top-level columns.

        `session_id`, `run_date`, `lost_qty`, `root_cause`, `fix_action` and the `evidence` columns
        are required. Subject columns (the store as `werks`) are optional and default to null.
        The two `PRIORITIES` are optional and default to the neutral priority.
        """

    def shared_steps(self, audit: Audit) -> list[Callable[[], DataFrame]]:
        """Return callables for the shared audit results that `gaps` depends on, so they can run concurrently."""
        return (
            [partial(audit.category_priority, self.rule_id)]
            if self.rule_id in VARIANTS
            else []
        )

    def findings(self, audit: Audit) -> DataFrame:
        """Return `scored_gaps` conformed to `FINDING_SCHEMA`."""
        return self.scored_gaps(audit).to(FINDING_SCHEMA)

    def scored_gaps(self, audit: Audit) -> DataFrame:
        """Return `gaps` with all evidence columns, plus the score factors, `severity` and `detail_json`."""
        steps = [partial(self.gaps, audit), *self.shared_steps(audit)]
        gaps = run_concurrently(audit.spark, call, steps)[0].withColumnRenamed(
            "werks", "store"
        )
        factors = {
            name: coalesce_priority(name if name in gaps.columns else "NULL")
            for name in PRIORITIES
        }
        factors["recency_decay"] = recency_decay("run_date", audit.as_of)
        factors["rule_weight"] = lit(float(self.weight))
        payload = {name: name for name in (*self.evidence, *SCORE_FACTORS)}
        payload |= {
            name: f"round({name}, {decimals})"
            for name, decimals in self.payload_decimals.items()
        }
        return gaps.withColumns(factors).withColumns(
            {
                "rule_id": lit(self.rule_id),
                "severity": severity(),
                "detail_json": to_json(struct(*alias_columns(**payload))),
            }
        )

    def dated_and_weighted(self, gaps: DataFrame, audit: Audit) -> DataFrame:
        """Add the session's `run_date` and this rule's `majcat_priority` to gaps that have a category."""
        priorities = audit.category_priority(self.rule_id).withColumnRenamed(
            "priority", "majcat_priority"
        )
        return self.scope(audit).with_run_date(gaps).join(priorities, "maj_cat", "left")


@dataclass(frozen=True, kw_only=True)
class SessionDetector(Detector):
    """Base class for rules that compute each session's gaps from only that session's listings and allocations.

    A warehouse materializes the unscored gaps. Refreshes are incremental: they process only new and changed
    sessions, then score the gaps of all sessions with the current priorities.
    """

    # History tables that `session_gaps` reads.
    reads: ClassVar[tuple[str, ...]] = HISTORY_TABLES

    @abstractmethod
    def session_gaps(self, audit: Audit, scope: Scope) -> DataFrame:
        """Return the gaps for the sessions in `scope`, without run date or priorities."""

    def with_store_priority(self, gaps: DataFrame, audit: Audit) -> DataFrame:
        """Add `store_priority`. A no-op by default; override in rules whose gaps have a store."""
        return gaps

    def gaps(self, audit: Audit) -> DataFrame:
        # Zero out `days` and `weight` in the cache key, since neither affects a session's gaps.
        spec = MaterializationSpec(
            self.rule_id, self.reads, recipe=repr(replace(self, days=0, weight=0))
        )
        unscored = audit.per_session(
            spec, self.scope(audit), partial(self.session_gaps, audit)
        )
        return self.dated_and_weighted(self.with_store_priority(unscored, audit), audit)
