"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest

from shelfgap.functions import eligibility, scoring, text, time
from shelfgap.operators.reshape import create_small_dataframe
from tests.builders import TODAY, to_epoch_nanos


def evaluate_column(spark, column, data_type: str, inputs: list) -> list:
    """Evaluate a column expression for each input value, supplied as column `x`."""
    return [
        row[0]
        for row in create_small_dataframe(
            spark, [[x] for x in inputs], f"x {data_type}"
        )
        .select(column)
        .collect()
    ]


def test_nanosecond_conversions_round_down(spark):
    just_before_midnight = to_epoch_nanos("2024-01-23") - 100
    inputs = [just_before_midnight, -1, None]
    assert evaluate_column(spark, time.nanos_to_timestamp("x"), "bigint", inputs) == [
        datetime(2024, 1, 22, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    assert evaluate_column(spark, time.nanos_to_date("x"), "bigint", inputs) == [
        date(2024, 1, 22),
        date(1969, 12, 31),
        None,
    ]


@pytest.mark.parametrize(
    "literal, expected",
    [
        ("DATE '2024-03-10'", to_epoch_nanos("2024-03-10")),
        # This time falls in a DST gap in the test session's time zone.
        (
            "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'",
            to_epoch_nanos("2024-03-10 02:30:00.000001"),
        ),
        ("TIMESTAMP '2024-03-10 02:30:00Z'", to_epoch_nanos("2024-03-10 02:30")),
        ("'2024-03-10 02:30:00'", to_epoch_nanos("2024-03-10 02:30")),
        ("'1706595516327519601'", 1706595516327519601),
        ("1706595516327519601L", 1706595516327519601),
    ],
)
def test_all_time_types_compare_as_epoch_nanos(spark, literal, expected):
    df = spark.sql(f"SELECT {literal} AS x")
    data_type = df.schema["x"].dataType
    result_df = df.select(
        time.to_nanos("x", data_type),
        time.is_after("x", data_type, expected - 1),
        time.is_after("x", data_type, expected),
    )
    assert tuple(result_df.first()) == (expected, True, False)


def test_trailing_window_starts_at_midnight_and_includes_audit_date(spark):
    boundaries = [
        to_epoch_nanos("2024-01-23") - 1,
        to_epoch_nanos("2024-01-23"),
        to_epoch_nanos("2024-01-31") - 1,
        to_epoch_nanos("2024-01-31"),
    ]
    assert evaluate_column(
        spark, time.nanos_in_trailing_days("x", TODAY, 7), "bigint", boundaries
    ) == [False, True, True, False]


@pytest.mark.parametrize(
    "priority, ranks, expected",
    [
        (
            lambda: scoring.linear_priority("x"),
            [0, 1, 11, 40, None],
            [1, 1, 0.5, 0.05, 0.05],
        ),
        (
            lambda: scoring.reciprocal_priority("x"),
            [1, 4, 0, None],
            [1, 0.25, 0.5, 0.5],
        ),
        (
            lambda: scoring.scaled_priority("x", "1", "5"),
            [1, 3, 5, None],
            [1, 0.5, 0, 0.5],
        ),
        (lambda: scoring.scaled_priority("x", "2", "2"), [2], [0.5]),
    ],
)
def test_store_priorities(spark, priority, ranks, expected):
    assert evaluate_column(spark, priority(), "bigint", ranks) == pytest.approx(
        expected
    )


def test_severity_bucket_lower_bounds_are_exclusive(spark):
    buckets = evaluate_column(
        spark,
        scoring.severity_bucket("x"),
        "double",
        [None, -3.0, 100.0, 1000.0, 5000.0, 5000.5],
    )
    assert buckets == ["LOW", "LOW", "LOW", "MEDIUM", "HIGH", "CRITICAL"]


def test_eligibility_flag_and_reason_can_disagree(spark):
    rows = [
        (0.0, 5.0, 1),
        (5.0, 0.0, 1),
        (5.0, 5.0, 0),
        (5.0, 5.0, None),
        (None, 5.0, 1),
        (5.0, 5.0, 1),
    ]
    listing_df = create_small_dataframe(
        spark, rows, "mj_req double, stk_ttl double, listing bigint"
    )
    result_df = eligibility.with_eligibility(listing_df).select(
        "elig_flag", "elig_reason", eligibility.is_eligible()
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (0, "NO_DEMAND", False),
        (0, "NO_STOCK", False),
        (1, "NOT_LISTED", False),
        (1, "NOT_LISTED", False),
        (0, "OK", False),
        (1, "OK", True),
    ]


def test_numbers_render_without_scientific_notation(spark):
    rendered = evaluate_column(
        spark,
        text.render_template("{x:n}"),
        "double",
        [12345678.0, 0.00005, -2.5, 1e21, None],
    )
    assert rendered == ["12345678", "0.00005", "-2.5", "1" + "0" * 21, "?"]
    assert evaluate_column(
        spark, text.render_template("held {x:%}."), "double", [0.4567]
    ) == ["held 45.7%."]


def test_classify_text_returns_first_matching_label_across_lines_ignoring_case(spark):
    label_col = text.classify_text("x", {"first": ["dead.lock"], "second": ["lock"]})
    messages = [
        "a lock\nthen a DEAD.LOCK",
        "dead-lock",
        "x" * 10_000 + "Lock",
        "fine",
        None,
    ]
    assert evaluate_column(spark, label_col, "string", messages) == [
        "first",
        "second",
        "second",
        None,
        None,
    ]


def test_timestamp_ntz_literal_preserves_wall_clock_time(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    assert (
        spark.range(1).select(time.timestamp_ntz_literal(timestamp)).first()[0]
        == timestamp
    )
