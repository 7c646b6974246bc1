"""Entry points that run the diagnostic reports on the tables in a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgap.audit import Audit
from shelfgap.detectors.stalled_despatch import StalledDespatch
from shelfgap.detectors.store_starvation import (
    StoreStarvation,
    fill_rate_sql,
    aggregate_store_fill,
)
from shelfgap.diagnostics import articles, despatch, jobs, listings, mixes, stock
from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.functions.columns import alias_columns
from shelfgap.functions.time import in_trailing_days, nanos_to_date
from shelfgap.operators.joins import semi_join_filter
from shelfgap.scratch import materialize, new_scratch_path
from shelfgap.silver.scope import Scope
from shelfgap.sources.colocated import ColocatedHistories
from shelfgap.sources.stored_table import StoredTable
from shelfgap.sources.tables import Tables, read_table


def eligibility_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count listing rows per session by eligibility and blocking reason."""
    return listings.build_eligibility_funnel(
        read_table(spark, folder, "listing_history")
    )


def eligibility_transitions(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return articles that were eligible at a store in one session and blocked the next time they were listed."""
    audit = Audit.of_folder(spark, folder, as_of)
    return listings.find_newly_blocked_articles(
        audit.tables["listing_history"], audit.scope(days=None)
    )


def orphan_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return allocations with no listing row for the same session, store and article."""
    tables = Tables.in_folder(spark, folder)
    return listings.find_orphan_allocations(
        tables["alloc_history"], tables["listing_history"]
    )


def approx_listing_coverage(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    windows: Sequence[int] = (1, 7, 30),
    summary_path: str | None = None,
    refresh_days: int | None = None,
) -> DataFrame:
    """Estimate distinct listed articles and store-article pairs per category and window from stored daily sketches.

    By default, every daily partition in the longest window is recomputed. With `refresh_days`, only that many
    trailing days and any missing partitions in the window are recomputed. All other partitions are preserved.
    """
    audit = Audit.of_folder(spark, folder, as_of)
    summary_table = StoredTable(
        spark,
        summary_path or new_scratch_path(spark, "coverage"),
        partition_by=["run_date"],
    )
    needs_refresh = in_trailing_days("run_date", as_of, max(windows))
    if refresh_days is not None and summary_table.version():
        has_summary = semi_join_filter(
            materialize(summary_table.read().select("run_date").distinct())
        )
        needs_refresh &= in_trailing_days(
            "run_date", as_of, refresh_days
        ) | ~has_summary.eqNullSafe(True)
    scope = Scope(
        audit.scope(max(windows))
        .sessions.withColumn("run_date", nanos_to_date("started_at"))
        .where(needs_refresh)
    )
    summary_table.replace_where(
        needs_refresh,
        listings.build_daily_coverage_sketches(audit.tables["listing_history"], scope),
    )
    return listings.estimate_trailing_coverage(summary_table.read(), as_of, windows)


def expected_size_mix(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, days: int = 7
) -> DataFrame:
    """Return the expected size mix per store and category from recent sales, falling back to the size plan."""
    return mixes.compute_expected_size_shares(
        Audit.of_folder(spark, folder, as_of), days
    )


def size_mix_detail(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, days: int = 7
) -> DataFrame:
    """Compare each shipped article's size mix with demand, including sizes that had demand but were not shipped."""
    return mixes.compare_sizes_to_demand(Audit.of_folder(spark, folder, as_of), days)


def attribute_mix_alignment(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, days: int = 7
) -> DataFrame:
    """Compare planned and shipped shares for every value of all eight attributes."""
    audit = Audit.of_folder(spark, folder, as_of)
    scope = audit.scope(days)
    return mixes.compare_all_attribute_shares(audit.listing(scope), audit.alloc(scope))


def cap_pressure(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY, days: int = 7
) -> DataFrame:
    """Return the demand clipped by each binding planned-share cap, aggregated across all stores."""
    audit = Audit.of_folder(spark, folder, as_of)
    return mixes.summarize_cap_impact(audit.listing(audit.scope(days)))


def despatch_backlog_stores(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the unconfirmed despatch backlog and the top stores by backlog, regardless of the alert threshold."""
    return StalledDespatch().backlog(read_table(spark, folder, "pending_allocs"), as_of)


def approvals_by_session_band(spark: SparkSession, folder: str) -> DataFrame:
    """Join despatch lines to sessions on a time range only, and count how often their session IDs match."""
    tables = Tables.in_folder(spark, folder)
    return despatch.count_approvals_near_sessions(
        tables["listing_sessions"], tables["pending_allocs"]
    )


def despatch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile units from allocation to delivery order, and flag the stage where each store and category stalls."""
    tables = Tables.in_folder(spark, folder)
    return despatch.reconcile_despatch_stages(
        tables["alloc_history"], tables["pending_allocs"]
    )


def queue_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed category jobs by the cause inferred from their error messages."""
    return jobs.summarize_failure_causes(read_table(spark, folder, "majcat_queue"))


def category_success_rates(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return the trailing job success rate per category and day."""
    audit = Audit.of_folder(spark, folder, as_of)
    sessions_df = audit.scope(days=None, status=None).sessions
    return jobs.compute_trailing_success_rates(
        sessions_df, audit.tables["majcat_queue"]
    )


def session_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each session's reported totals with its loaded allocation rows."""
    tables = Tables.in_folder(spark, folder)
    return jobs.reconcile_session_totals(
        tables["listing_sessions"], tables["alloc_history"]
    )


def approx_frequent_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles, stores and vendors that account for a large share of skipped allocations."""
    return jobs.find_frequent_skips(read_table(spark, folder, "alloc_history"))


def store_fill_by_session(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    days: int = StoreStarvation.days,
) -> DataFrame:
    """Return required, shipped and held units and fill rates per store for each recent session."""
    audit = Audit.of_folder(spark, folder, as_of)
    return aggregate_store_fill(audit, days).select(
        "session_id",
        *alias_columns(store="werks"),
        "run_date",
        "summed_req",
        "category_req",
        "ship_qty",
        "hold_qty",
        *alias_columns(
            summed_fill=fill_rate_sql("summed_req"),
            category_fill=fill_rate_sql("category_req"),
        ),
    )


def starvation_calendar_streaks(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Return each store's low-fill streaks in calendar days, counting each category's requirement once per session."""
    detector = StoreStarvation(per_day=True, dedupe_requirement=True)
    return detector.streaks(Audit.of_folder(spark, folder, as_of)).select(
        *alias_columns(
            store="werks",
            start_date="run_start",
            end_date="run_end",
            day_count="days_below",
            lost_qty="total_lost_qty",
            avg_fill="avg_fill_pct",
        )
    )


def network_stock_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's current stock across all distribution centres."""
    return stock.network_stock(read_table(spark, folder, "dc_stock"))


def stock_cover_by_rank(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Compute how much store demand each centre's stock covers, in rank order, for the latest successful session."""
    audit = Audit.of_folder(spark, folder, as_of)
    return stock.compute_stock_cover_by_rank(
        audit.listing(audit.scope(days=None).latest()), audit.tables["dc_stock"]
    )


def dc_transfer_plan(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Plan transfers of each article's surplus stock to centres with a shortfall in the latest successful session."""
    audit = Audit.of_folder(spark, folder, as_of)
    return stock.plan_stock_transfers(
        audit.listing(audit.scope(days=None).latest()), audit.tables["dc_stock"]
    )


def article_fill(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Compare required and shipped units per session and article, using bucketed copies written under `root`."""
    histories = ColocatedHistories(spark, root or new_scratch_path(spark, "colocated"))
    histories.write(Tables.in_folder(spark, folder))
    return articles.compute_article_fill(*histories.read())
