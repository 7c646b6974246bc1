"""The seven conformed views, each defined as a lazy transformation of raw tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, row_number

from shelfgap.functions.columns import alias_columns, all_not_null, total
from shelfgap.functions.eligibility import with_eligibility
from shelfgap.functions.scoring import linear_priority
from shelfgap.functions.time import nanos_to_date, nanos_to_timestamp
from shelfgap.operators.joins import join_time_band, lookup, lookup_matching_nulls
from shelfgap.operators.reshape import union_all
from shelfgap.silver.masters import get_article_details, get_store_details
from shelfgap.sources.tables import Tables

# Rows without a session id are matched to a session if they fall within this window around its start time.
JOB_WINDOW_BEFORE_START = timedelta(hours=1)
JOB_WINDOW_AFTER_START = timedelta(hours=6)

CENTRE_ARTICLE_KEYS = ["rdc", "gen_art_number"]

_JOB_METRIC_COLUMNS = "status error_msg ship_qty hold_qty rows_affected attempts duration_sec opt_count".split()
_JOB_TIME_COLUMNS = ("created_at", "picked_at", "completed_at")
_PLANNER_FLAGS = (
    "listing",
    "i_rod",
    "focus_w_cap",
    "focus_wo_cap",
    "core_flag",
    "auto_flag",
    "hh_art",
)
_STOCK_DESCRIPTORS = ("maj_cat", "gen_art_desc", "clr", "mrp", "ssn")
_STOCK_QUANTITIES = ("stk_qty", "hold_qty", "pend_qty", "alloc_pend", "fnl_q")


def _decode_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: nanos_to_timestamp(name) for name in columns})


def conform_sessions(sessions: DataFrame) -> DataFrame:
    """Decode the timestamps of allocator sessions and add their start date and hour."""
    return _decode_timestamps(sessions, "started_at", "completed_at").selectExpr(
        "session_id",
        "started_at",
        "completed_at AS finished_at",
        "date(started_at) AS run_date",
        "hour(started_at) AS run_hour",
        "status",
        "allocation_mode",
        "majcat_count",
        "alloc_rows",
        "ship_qty_total",
        "hold_qty_total",
        "bigint(NULL) AS failed_majcats",
        "string(NULL) AS parked_status",
    )


def _select_session_headers(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("_start", nanos_to_timestamp("started_at")).selectExpr(
        "session_id",
        "started_at AS _start_nanos",
        "_start AS started_at",
        "date(_start) AS run_date",
        "hour(_start) AS run_hour",
        "status AS session_status",
        "allocation_mode",
    )


def join_sessions_to_jobs(sessions: DataFrame, queue: DataFrame) -> DataFrame:
    """Range-join each session to the category jobs created around its start time.

    Jobs have no session id, so sessions that start close together match the same jobs.
    """
    jobs = queue.select(
        "maj_cat",
        "batch_id",
        *alias_columns(
            **{f"majcat_{name}": name for name in _JOB_METRIC_COLUMNS},
            **{
                f"majcat_{name}": nanos_to_timestamp(name) for name in _JOB_TIME_COLUMNS
            },
            majcat_worker_id="worker_id",
            _created_nanos="created_at",
        ),
    )
    joined = join_time_band(
        _select_session_headers(sessions),
        jobs,
        "_start_nanos",
        "_created_nanos",
        JOB_WINDOW_BEFORE_START,
        JOB_WINDOW_AFTER_START,
    )
    return joined.drop("_start_nanos", "_created_nanos")


def conform_session_jobs(sessions: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the output of `join_sessions_to_jobs`, plus a row with null job columns for each unmatched session."""
    matched = join_sessions_to_jobs(sessions, queue)
    matched_ids = matched.select("session_id").distinct()
    unmatched = (
        _select_session_headers(sessions)
        .drop("_start_nanos")
        .join(matched_ids, "session_id", "left_anti")
    )
    return union_all([matched, unmatched])


def conform_listing(
    listing: DataFrame, stores: DataFrame, products: DataFrame, use_fit: bool = False
) -> DataFrame:
    """Enrich listing rows with eligibility, store name and priority, and article price and season.

    The allocator does not plan by fit, so the fit columns are set to null unless `use_fit` is set.
    """
    fields_to_null = (
        []
        if use_fit
        else [field for field in listing.schema if field.name.split("_")[0] == "fit"]
    )
    store_names = get_store_details(stores).selectExpr("store AS werks", "store_name")
    with_article_details = lookup(
        listing, get_article_details(products, "mrp", "ssn"), "gen_art_number"
    )
    enriched = lookup(with_article_details, store_names, "werks").select(
        *listing.columns,
        "mrp",
        "ssn",
        *alias_columns(
            store_name="coalesce(store_name, werks)",
            store_priority=linear_priority("st_rank"),
            maj_cat_canon="maj_cat",
        ),
    )
    return _decode_timestamps(
        with_eligibility(enriched), "parked_at", "approved_at"
    ).withColumns(
        {field.name: lit(None).cast(field.dataType) for field in fields_to_null}
    )


def conform_alloc(alloc: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the session's run date to allocation rows. It is null when the session is unknown."""
    run_dates = sessions.select(
        "session_id", nanos_to_date("started_at").alias("run_date")
    )
    return alloc.join(run_dates, "session_id", "left").withColumn(
        "ssn", expr("string(NULL)")
    )


def conform_requirement(inputs: DataFrame) -> DataFrame:
    """Aggregate planner inputs per store and category: article and flag counts, average density and last upload."""
    return inputs.groupBy(*alias_columns(werks="st_cd"), "maj_cat").agg(
        *alias_columns(
            gen_art_count="count(DISTINCT ten_digit)",
            **{
                f"{flag.removesuffix('_flag')}_cnt": total(flag)
                for flag in _PLANNER_FLAGS
            },
            avg_manual_density="avg(manual_density)",
            last_upload_at=nanos_to_timestamp("max(upload_datetime)"),
        )
    )


def conform_pending(pending: DataFrame) -> DataFrame:
    """Decode the timestamps of despatch lines and add the store code under its standard name, `werks`."""
    lines = _decode_timestamps(
        pending, "approved_at", "last_bdc_at", "do_uploaded_at", "last_do_at"
    )
    return lines.withColumn("werks", col("st_cd"))


def get_latest_snapshots(stock: DataFrame) -> DataFrame:
    """Return the stock rows for the latest date per centre and article, or the undated rows if none has a date."""
    latest_dates = stock.groupBy(*CENTRE_ARTICLE_KEYS).agg(
        *alias_columns(_latest="max(stock_date)")
    )
    return (
        lookup_matching_nulls(stock, latest_dates, CENTRE_ARTICLE_KEYS)
        .where("stock_date <=> _latest")
        .drop("_latest")
    )


def conform_dc_stock(stock: DataFrame, latest_only: bool = False) -> DataFrame:
    """Aggregate stock per centre and article, across sizes and, unless `latest_only` is set, across snapshots."""
    group_keys = (
        [*CENTRE_ARTICLE_KEYS, "stock_date"] if latest_only else CENTRE_ARTICLE_KEYS
    )
    metrics = {
        # Sizes have low cardinality, so collect_set stays small.
        "size_count": "bigint(size(collect_set(sz)))",
        **{f"{name}_total": total(name) for name in _STOCK_QUANTITIES},
        "snapshot_date": "max(stock_date)",
    }
    aggregated = stock.groupBy(*group_keys).agg(
        *alias_columns(
            **{name: f"min({name})" for name in _STOCK_DESCRIPTORS}, **metrics
        )
    )
    if latest_only:
        newest_first = Window.partitionBy(*CENTRE_ARTICLE_KEYS).orderBy(
            desc_nulls_last("stock_date")
        )
        aggregated = aggregated.withColumn(
            "_age", row_number().over(newest_first)
        ).where("_age = 1")

    # Count variants separately, so the long descriptions are shuffled once per article rather than once per variant.
    variant_counts = stock.groupBy(*group_keys).agg(
        *alias_columns(var_art_count="count(DISTINCT article_number)")
    )
    return lookup_matching_nulls(aggregated, variant_counts, group_keys).select(
        *CENTRE_ARTICLE_KEYS, *_STOCK_DESCRIPTORS, "var_art_count", *metrics
    )


def aggregate_latest_stock(stock: DataFrame) -> DataFrame:
    """Return units on hand per non-null centre and article, in the latest dated snapshot and across all dated ones."""
    snapshots = (
        stock.where(all_not_null(*CENTRE_ARTICLE_KEYS, "stock_date"))
        .groupBy(*CENTRE_ARTICLE_KEYS, "stock_date")
        .agg(*alias_columns(units=total("stk_qty")))
    )
    return snapshots.groupBy(*CENTRE_ARTICLE_KEYS).agg(
        *alias_columns(
            stk_qty="max_by(units, stock_date)",
            snapshot_date="max(stock_date)",
            all_dates_qty="sum(units)",
        )
    )


# Maps each view name to its builder function and input tables.
VIEWS = {
    "silver_sessions": (conform_sessions, ["listing_sessions"]),
    "silver_session_majcat": (
        conform_session_jobs,
        ["listing_sessions", "majcat_queue"],
    ),
    "silver_listing": (
        conform_listing,
        ["listing_history", "store_master", "product_master"],
    ),
    "silver_alloc": (conform_alloc, ["alloc_history", "listing_sessions"]),
    "silver_requirement": (conform_requirement, ["requirement_inputs"]),
    "silver_pending": (conform_pending, ["pending_allocs"]),
    "silver_dc_stock": (conform_dc_stock, ["dc_stock"]),
}


def conformed_view(name: str, tables: Tables) -> DataFrame:
    """Build the named view in `VIEWS` from the given tables, or use the warehouse's override if there is one."""
    if name in tables.replaced_views:
        return tables.replaced_views[name]()
    build, input_tables = VIEWS[name]
    return build(*(tables[table] for table in input_tables))
