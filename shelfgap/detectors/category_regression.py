"""R9: a category's allocation job failed immediately after a successful run."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from shelfgap.audit import Audit
from shelfgap.detectors.base import Detector
from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns, all_not_null, total
from shelfgap.functions.text import classify_text, contains_any, render_template
from shelfgap.operators.joins import lookup
from shelfgap.operators.sequences import with_previous_row
from shelfgap.silver.views import join_sessions_to_jobs

# Failure cause -> phrases to match in the job's error message. The first matching cause takes precedence.
CAUSE_PHRASES = {
    "timeout": ("timeout", "timed out"),
    "deadlock": ("deadlock",),
    "calc_error": ("divide by zero", "division by zero"),
    "data_gap": ("null", "missing"),
    "contention": ("lock", "blocked"),
}

# Narrower phrase lists that determine the fix action.
ESCALATE_PHRASES = ("timeout", "deadlock")
MANUAL_FORCE_PHRASES = ("divide by zero", "null", "missing")

PERSISTENT_ATTEMPTS = 3

# Maximum characters of an error message shown in a report. Classification uses the full message.
EXCERPT_LENGTH = 120

_JOB_RESULT_COLUMNS = (
    "status",
    "error_msg",
    "ship_qty",
    "hold_qty",
    "rows_affected",
    "attempts",
    "duration_sec",
)


@dataclass(frozen=True, kw_only=True)
class CategoryRegression(Detector):
    """Flag each job that went from DONE to FAILED, regardless of session status.

    `lost_qty` is the quantity shipped by the last successful run, falling back to the quantity allocated
    by the failing session. A job is escalated if it failed after at least `persistent_attempts` attempts
    or its success rate is below `min_success_rate`.
    """

    rule_id = "R9"
    session_status = None
    evidence = (
        "cause",
        "batch_id",
        "cur_session_id",
        "cur_created_at",
        *(f"cur_{name}" for name in _JOB_RESULT_COLUMNS),
        "cur_expected_ship",
        "prev_session_id",
        "prev_started_at",
        "prev_batch_id",
        "prev_status",
        "prev_ship_qty",
        "trend_7d_runs",
        "trend_7d_done",
        "trend_7d_failed",
        "trend_7d_success_rate",
        "allocation_mode",
    )

    weight: float = RULE_WEIGHTS["R9"]
    persistent_attempts: int = PERSISTENT_ATTEMPTS
    min_success_rate: float = 0.5

    def gaps(self, audit: Audit) -> DataFrame:
        scope = self.scope(audit)
        if read_view := audit.tables.replaced_views.get("silver_session_majcat"):
            jobs = scope.rows_of(read_view()).where(all_not_null("maj_cat"))
        else:
            jobs = join_sessions_to_jobs(
                scope.sessions,
                audit.tables["majcat_queue"].where(all_not_null("maj_cat")),
            )
        trends = jobs.groupBy("maj_cat").agg(
            *alias_columns(
                trend_7d_runs="count(*)",
                trend_7d_done="count_if(majcat_status = 'DONE')",
                trend_7d_failed="count_if(majcat_status = 'FAILED')",
                trend_7d_success_rate="count_if(majcat_status = 'DONE') / count(*)",
            )
        )
        allocated = (
            audit.allocated(self.days, self.session_status)
            .groupBy("session_id", "maj_cat")
            .agg(
                *alias_columns(cur_expected_ship=total("ship_qty") + total("hold_qty"))
            )
        )
        gaps = (
            lookup(
                lookup(_find_regressions(jobs), allocated, ["session_id", "maj_cat"]),
                trends,
                "maj_cat",
            )
            .withColumn("cause", self._cause())
            .select(
                "*",
                *alias_columns(
                    attr_dim="'MAJ_CAT'",
                    attr_val="maj_cat",
                    lost_qty="coalesce(prev_ship_qty, cur_expected_ship, 0)",
                    fix_action=self._fix_action(),
                    root_cause=render_template(
                        "The {maj_cat} job failed after a good run; kind of failure: {cause}."
                        " Attempts: {cur_attempts}; recent success rate: {trend_7d_success_rate:%};"
                        f" message: {{left(cur_error_msg, {EXCERPT_LENGTH})}}"
                    ),
                ),
            )
        )
        return self.dated_and_weighted(gaps, audit)

    def _is_persistent(self) -> Column:
        return col("cur_attempts") >= self.persistent_attempts

    def _is_unreliable(self) -> Column:
        return col("trend_7d_success_rate") < self.min_success_rate

    def _cause(self) -> Column:
        return coalesce(
            classify_text("cur_error_msg", CAUSE_PHRASES),
            when(self._is_persistent(), "persistent").when(
                self._is_unreliable(), "trend"
            ),
            expr("if(cur_error_msg IS NULL, 'no_message', 'other')"),
        )

    def _fix_action(self) -> Column:
        return (
            when(
                contains_any("cur_error_msg", ESCALATE_PHRASES) | self._is_persistent(),
                "escalate",
            )
            .when(contains_any("cur_error_msg", MANUAL_FORCE_PHRASES), "manual_force")
            .when(self._is_unreliable(), "escalate")
            .otherwise("investigate")
        )


def _find_regressions(jobs: DataFrame) -> DataFrame:
    jobs_with_previous = with_previous_row(
        jobs,
        key="maj_cat",
        period=["started_at", "session_id"],
        order=["majcat_created_at", "batch_id IS NULL", "batch_id"],
        carry=[
            "majcat_status",
            "majcat_ship_qty",
            "session_id",
            "started_at",
            "batch_id",
        ],
    )
    return jobs_with_previous.where(
        "majcat_status = 'FAILED' AND previous.majcat_status = 'DONE'"
    ).select(
        "session_id",
        "maj_cat",
        "batch_id",
        "allocation_mode",
        *alias_columns(
            cur_session_id="session_id",
            **{
                f"cur_{name}": f"majcat_{name}"
                for name in ("created_at", *_JOB_RESULT_COLUMNS)
            },
            prev_session_id="previous.session_id",
            prev_started_at="previous.started_at",
            prev_batch_id="previous.batch_id",
            prev_status="previous.majcat_status",
            prev_ship_qty="previous.majcat_ship_qty",
        ),
    )
