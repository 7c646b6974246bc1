"""Input tables for one audit day and the intermediate results shared across rules."""

from collections.abc import Callable, Iterable
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgap.domain import SUCCESS
from shelfgap.priorities import categories, stores
from shelfgap.priorities.categories import PRIORITY_DAYS, VARIANTS, CategorySource
from shelfgap.runtime import OnceCache
from shelfgap.scratch import materialize, new_scratch_path
from shelfgap.silver import summary
from shelfgap.silver.definitions import ViewDefinitions
from shelfgap.silver.kept import MaterializationSpec, MaterializationStore
from shelfgap.silver.scope import Scope
from shelfgap.sources.tables import Tables


class Audit:
    """A view of the input tables as of the audit day `as_of`.

    Summaries and priorities are computed once, on first use, and materialized to shared storage, so
    concurrent detectors do not rescan the history. With a materialization store (`kept`), per-session
    results persist across audits and are refreshed incrementally, reading only new and changed sessions.
    """

    def __init__(
        self, tables: Tables, as_of: date, kept: MaterializationStore | None = None
    ):
        self.spark = tables.spark
        self.tables = tables
        self.as_of = as_of
        self._kept = kept
        self._shares_summary = kept is not None
        self._once = OnceCache()
        self._once_for_all_days = OnceCache()
        self._common_summary: tuple[Scope, str] | None = None

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str, as_of: date) -> "Audit":
        """Create an audit of the tables in a data folder, applying its view definitions if it is a warehouse."""
        return cls(
            ViewDefinitions(spark, folder).applied_to(Tables.in_folder(spark, folder)),
            as_of,
        )

    def on(self, as_of: date) -> "Audit":
        """Return a copy for another day, sharing only the cached store history and any `for_many_days` summary."""
        clone = copy(self)
        clone.as_of, clone._once = as_of, OnceCache()
        return clone

    def for_many_rules(self) -> "Audit":
        """Return a copy in which rules use the shared `summary` even if they need only listings or only allocations."""
        clone = copy(self)
        clone._shares_summary = True
        return clone

    def for_many_days(self, days: Iterable[date]) -> "Audit":
        """Return a copy that summarizes each session once, even if the lookback windows of `days` overlap."""
        session_ids = set().union(
            *(self.on(day).scope(PRIORITY_DAYS, None).ids for day in days)
        )
        clone = copy(self)
        clone._common_summary = Scope(self.tables["listing_sessions"]).only(
            session_ids
        ), new_scratch_path(self.spark, "summary")
        return clone

    def scope(self, days: int | None, status: str | None = SUCCESS) -> Scope:
        """Return the sessions of the last `days` days with the given `status`. None disables either filter."""
        sessions = self.tables["listing_sessions"]
        cache_key = ("scope", days, status)
        return self._once(
            cache_key, lambda: Scope.trailing(sessions, self.as_of, days, status)
        )

    def listing(self, scope: Scope) -> DataFrame:
        """Return the listing rows for the sessions in `scope`."""
        return scope.rows_of(self.tables["listing_history"])

    def alloc(self, scope: Scope) -> DataFrame:
        """Return the allocation rows for the sessions in `scope`."""
        return scope.rows_of(self.tables["alloc_history"])

    def per_session(
        self,
        spec: MaterializationSpec,
        scope: Scope,
        build: Callable[[Scope], DataFrame],
    ) -> DataFrame:
        """Return `build(scope)`, where each session's rows must depend only on its own listings and allocations.

        With a materialization store, only changed sessions are rebuilt, or all sessions if the build logic has changed.
        """
        if self._kept is None:
            return build(scope)
        return self._kept.per_session(
            spec, scope.ids, lambda changed_ids: build(scope.only(changed_ids))
        )

    def until_changed(
        self, spec: MaterializationSpec, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Materialize `build()`. With a materialization store, reuse the result until its source tables change."""
        return (
            materialize(build())
            if self._kept is None
            else self._kept.whole(spec, build)
        )

    def summary(self, days: int, status: str | None = SUCCESS) -> DataFrame:
        """Return the `session_summary` for the sessions of the last `days` days.

        It is built for all statuses and at least `PRIORITY_DAYS` days, then filtered, so callers can share it.
        """
        window_days = max(days, PRIORITY_DAYS)

        def summarize(scope: Scope) -> DataFrame:
            return summary.session_summary(self.listing(scope), self.alloc(scope))

        def build() -> DataFrame:
            scope = self.scope(window_days, None)
            if self._common_summary and not self._kept:
                shared_scope, summary_path = self._common_summary
                if scope.ids <= shared_scope.ids:
                    summary_df = self._once_for_all_days(
                        summary_path,
                        lambda: materialize(summarize(shared_scope), summary_path),
                    )
                    return scope.rows_of(summary_df)
            summary_df = self.per_session(
                MaterializationSpec(f"last_{window_days}_days"), scope, summarize
            )
            return summary_df if self._kept else materialize(summary_df)

        full_summary = self._once(("summary", window_days), build)
        return (
            full_summary
            if (days, status) == (window_days, None)
            else self.scope(days, status).rows_of(full_summary)
        )

    def store_figures(self, days: int) -> DataFrame:
        """Return store metrics for recent successful sessions, using the full summary only if it is shared."""
        scope = self.scope(days)
        if self._shares_summary:
            return self.summary(days)
        return summary.store_figures(self.listing(scope), self.alloc(scope))

    def allocated(self, days: int, status: str | None = SUCCESS) -> DataFrame:
        """Return recent allocation metrics for the caller to sum. Listings are read only for a shared summary."""
        if self._shares_summary:
            return self.summary(days, status).where("alloc_rows > 0")
        return summary.select_allocation_metrics(self.alloc(self.scope(days, status)))

    def category_shares(self, category_source: CategorySource) -> DataFrame:
        """Return the category priorities for all rules that use `category_source`."""
        scope = self.scope(PRIORITY_DAYS, None)

        def build() -> DataFrame:
            if category_source is CategorySource.OWN:
                metrics = self.allocated(PRIORITY_DAYS, None)
            elif (
                category_source is CategorySource.SESSION_LISTING
                and not self._shares_summary
            ):
                metrics = summary.article_shipments(
                    self.listing(scope), self.alloc(scope)
                )
            else:
                metrics = self.summary(PRIORITY_DAYS, None)
            return materialize(
                categories.category_shares(metrics, scope, category_source)
            )

        return self._once(("category_shares", category_source), build)

    def category_priority(self, rule_id: str) -> DataFrame:
        """Return `maj_cat` and `priority` using the given rule's priority variant."""
        shares = self.category_shares(VARIANTS[rule_id].basis)
        return shares.where(col("rule_id") == rule_id).select("maj_cat", "priority")

    def session_rank_figures(self, days: int) -> DataFrame:
        """Return each store's relative rank in each successful session of the last `days` days."""

        def build() -> DataFrame:
            if self._shares_summary:
                return materialize(stores.session_rank_figures(self.summary(days)))
            return materialize(
                stores.session_rank_figures(
                    summary.select_listing_metrics(self.listing(self.scope(days)))
                )
            )

        return self._once(("session_rank_figures", days), build)

    def global_store_priority(self) -> DataFrame:
        """Return each store's priorities over the full listing history."""
        return stores.global_store_priority(self.store_history())

    def store_category_priority(self) -> DataFrame:
        """Return each store's mean category priority, weighted by its requested quantity."""
        return stores.weighted_category_priority(
            self.store_history(), self.category_priority("R10")
        )

    def store_history(self) -> DataFrame:
        """Aggregate the full listing history by store and category. The result does not depend on the audit day."""

        def aggregate_by_session(scope: Scope) -> DataFrame:
            return stores.store_history(self.listing(scope), "session_id")

        def build() -> DataFrame:
            if self._kept is None:
                return materialize(stores.store_history(self.tables["listing_history"]))
            full_scope = Scope(self.tables["listing_sessions"]).only(
                self._kept.sessions_in("listing_history")
            )
            session_totals = self.per_session(
                MaterializationSpec("store_history_by_session", ("listing_history",)),
                full_scope,
                aggregate_by_session,
            )
            return materialize(
                stores.merge_store_histories(session_totals.drop("session_id"))
            )

        return self._once_for_all_days("store_history", build)
