"""Compare each named query with its reference SQL on tables with injected nulls and duplicates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from shelfgap.catalog import get_named_queries
from shelfgap.sqltext import render_statement
from tests.comparison import assert_matches_sql, connect_duckdb_to_folder

QUERIES = get_named_queries()

# Approximate queries, iterative algorithms and parameterized requests are tested separately.
QUERIES_WITHOUT_SQL = {
    *(
        "approx_rule_daily_kpis",
        "approx_listing_coverage",
        "alert_incident_groups",
        "dc_transfer_plan",
    ),
    *("top_alerts", "list_sessions", "drill_store_category", "drill_navigation"),
}

# Free text, JSON, hashes and model outputs, which the reference SQL may omit.
UNCOMPARED_COLUMNS = {
    *(
        "root_cause",
        "detail_json",
        "row_json",
        "listing_json",
        "alloc_json",
        "finding_id",
    ),
    *("risk", "cluster_id", "centre", "sq_distance", "forecast_qty"),
}


@pytest.fixture(scope="module")
def database(dirty_folder):
    return connect_duckdb_to_folder(dirty_folder)


@pytest.fixture(scope="module")
def results(request, spark, dirty_folder):
    """Yield a future per selected query, running them concurrently because a single query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        name: pool.submit(
            lambda query: query(spark, dirty_folder).toArrow(), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    ["mart_alerts_top", "mart_drill_session", "week_over_week", "stock_cover_by_rank"],
)
def test_query_respects_as_of_date(spark, dirty_folder, database, name):
    as_of = date(2024, 1, 20)
    result = QUERIES[name](spark, dirty_folder, as_of=as_of).toArrow()
    assert len(result) > 0
    assert_matches_sql(result, database, render_statement(name, as_of))
