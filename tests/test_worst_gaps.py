"""Tests that tracing the worst gaps materializes only the rows on the drill-down path."""

from shelfgap.dashboard import requests
from shelfgap.scratch import materialize
from tests.builders import make_listing_row, session, make_tables, values


def test_rows_of_other_categories_are_not_materialized(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        requests,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    listing_rows = [
        make_listing_row(opt_req=9.0),
        *(
            make_listing_row(maj_cat="CAP", gen_art_number=article)
            for article in range(2, 500)
        ),
    ]
    result_df = requests.trace_worst_gaps(
        make_tables(spark, listing_sessions=[session()], listing_history=listing_rows)
    )
    assert values(
        result_df.where("level = 'majcat'"), "position", "maj_cat", "gap"
    ) == [(1, "TEE", 9), (2, "CAP", 0)]
    assert (
        values(result_df.where("level = 'store_article'"), "gen_art_number", "gap")
        == [(1, 9)] * 8
    )
    assert max(df.count() for df in materialized_dfs) == 8
