"""Tests that bulk leaf lookups filter out most unrequested rows before the shuffle."""

from shelfgap.dashboard.requests import get_leaf_rows
from shelfgap.operators.joins import bloom_prefilter
from shelfgap.runtime import changed_settings
from shelfgap.sources.schemas import LISTING_HISTORY
from tests.builders import make_tables, values


def get_max_shuffle_size(node) -> int:
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return max(
        [
            records_written,
            *(
                get_max_shuffle_size(node.children().apply(i))
                for i in range(node.children().size())
            ),
        ]
    )


def test_unrequested_rows_are_filtered_before_shuffle(spark):
    listing_df = spark.range(20_000).selectExpr(
        "'S' AS session_id", "string(id % 7) AS werks", "id AS gen_art_number"
    )
    tables = make_tables(spark).replacing(
        listing_history=listing_df.to(LISTING_HISTORY.schema)
    )
    requests_df = listing_df.where("gen_art_number % 100 = 0").withColumnRenamed(
        "werks", "store"
    )
    with changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result_df = get_leaf_rows(tables, requests_df)
        rows = result_df.collect()
    assert [(row.found, row.alloc_json) for row in rows] == [
        ("listing_only", None)
    ] * 200
    assert all(
        row.listing_json.startswith('[{"session_id":"S","werks":') for row in rows
    )
    assert (
        200
        <= get_max_shuffle_size(result_df._jdf.queryExecution().executedPlan())
        < 2_000
    )


def test_bloom_filter_has_no_false_negatives_when_saturated_or_key_type_is_narrower(
    spark,
):
    keys_df = spark.range(0, 3_000, 10).selectExpr("int(id) AS id")
    for num_words in (1, 1_000):
        assert set(values(keys_df)) <= set(
            values(bloom_prefilter(spark.range(3_000), keys_df, num_words))
        )
