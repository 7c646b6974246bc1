"""Tests for the alert table and the analyses built on stored alerts."""

import random
from datetime import datetime, timedelta

import pytest

from shelfgap.alerts.follow_through import match_follow_up_despatches
from shelfgap.alerts.identity import identify_duplicate_findings
from shelfgap.alerts.incidents import group_into_incidents
from shelfgap.alerts.lifecycle import compute_daily_lifecycle
from shelfgap.alerts.rescoring import rescore
from shelfgap.alerts.table import AlertTable, RuleRun
from shelfgap.silver.scope import Scope
from tests import brute_force
from tests.builders import (
    TODAY,
    make_alert_rows,
    make_dataframe,
    to_epoch_nanos,
    session,
    values,
)
from tests.comparison import assert_same_rows


def history(spark, *rows: dict):
    return make_dataframe(spark, "alert_history", make_alert_rows(*rows))


def test_replace_scope_deletes_stale_alerts_and_preserves_out_of_scope_rows(
    spark, tmp_path
):
    table = AlertTable(spark, str(tmp_path))
    table.overwrite(
        history(
            spark,
            {"session_id": "still"},
            {"session_id": "cleared", "run_date": None},
            {"session_id": "old"},
            {"session_id": None},
            {"session_id": "cleared", "rule_id": "R2"},
        )
    )
    scope = Scope(
        make_dataframe(
            spark, "listing_sessions", [session("still"), session("cleared")]
        )
    )
    for _ in range(2):
        table.replace_scope(
            "R1", scope, history(spark, {"alert_id": 9, "session_id": "still"})
        )
        assert values(table.read(), "alert_id") == [(3,), (4,), (5,), (9,)]
    assert table.highest_id() == 9


def test_alert_ids_are_unique_and_increasing_across_tasks_rules_and_refreshes(
    spark, tmp_path
):
    table = AlertTable(spark, str(tmp_path))
    scope = Scope(make_dataframe(spark, "listing_sessions", [session()]))
    table.overwrite(history(spark, {"alert_id": 41, "run_date": TODAY - timedelta(40)}))
    original_files = table.read().inputFiles()
    findings = spark.range(1_000, numPartitions=7).selectExpr(
        "'S' AS session_id", f"DATE '{TODAY}' AS run_date"
    )
    runs = [
        RuleRun.of(rule, scope, findings.selectExpr("*", f"'{rule}' AS rule_id"))
        for rule in ("R1", "R2", "R3")
    ]
    max_id = 41
    for _ in range(2):
        table.record(runs, datetime(2024, 1, 30))
        original_id, *new_ids = [
            alert_id for (alert_id,) in values(table.read(), "alert_id")
        ]
        assert original_id == 41 and len(set(new_ids)) == len(new_ids) == 3_000
        assert (
            max_id < new_ids[0] and new_ids[-1] <= table.highest_id() < max_id + 3_100
        )
        max_id = new_ids[-1]
    assert set(original_files) <= set(table.read().inputFiles())


def test_finding_id_depends_only_on_identity_columns(spark):
    distinct_keys = [
        {},
        {"store": ""},
        {"store": "a"},
        {"store": "A"},
        {"store": "a "},
        {"maj_cat": "a"},
    ]
    escaping_cases = [{"store": 'a","maj_cat":"b'}, {"store": "a", "maj_cat": "b"}]
    result_df = identify_duplicate_findings(
        history(spark, *distinct_keys, *escaping_cases, {"store": "a", "severity": 3.0})
    )
    by_id = {row.alert_id: row for row in result_df.collect()}
    assert len({row.finding_id for row in by_id.values()}) == 8
    assert (by_id[9].finding_id, by_id[9].copies, by_id[9].first_alert_id) == (
        by_id[3].finding_id,
        2,
        3,
    )
    assert (
        identify_duplicate_findings(history(spark, {"store": "a"})).first().finding_id
        == by_id[3].finding_id
    )


def test_rescore_reads_only_top_level_numbers_from_valid_json_objects(spark):
    # Synthetic payloads, most of them deliberately invalid.
    expected_by_payload = {
        ' {"store_priority": 0.25} ': 0.25,
        '{"store_priority": 1}': 1.0,
        '{"store_priority": 2e-1}': 0.2,
        '{"store_priority": "0.25"}': 0.5,
        '{"store_priority": true}': 0.5,
        '{"store_priority": null}': 0.5,
        '{"nested": {"store_priority": 0.25}}': 0.5,
        '[{"store_priority": 0.25}]': 0.5,
        '{"store_priority": 0.25, "cut": "of': 0.5,
        '{"store_priority": 0.25} trailing': 0.5,
        '{"store_priority": 0.25},{}': 0.5,
        '{"store_priority": 0.25}]': 0.5,
        '{"store_priority": 0.9},"end"': 0.5,
        '{"store_priority": 0.9},{"end": ""}': 0.5,
        "{'store_priority': 0.9}": 0.5,
        '{"store_priority": 0.9, "nested": {"twice": 1, "twice": 2}}': 0.9,
        '{"store_priority": 0.9, "end": [1]}': 0.9,
        "": 0.5,
        None: 0.5,
    }
    rescored_df = rescore(
        history(spark, *({"detail_json": payload} for payload in expected_by_payload)),
        TODAY,
    )
    assert [
        priority for _, priority in values(rescored_df, "alert_id", "store_priority")
    ] == list(expected_by_payload.values())


def test_rescore_decays_older_alert_into_lower_severity_bucket(spark):
    alert = {
        "rule_id": "R8",
        "run_date": TODAY - timedelta(2),
        "lost_qty": 280.0,
        "severity": 105.0,
    }
    result = rescore(history(spark, alert), TODAY).first()
    assert (result.old_bucket, result.new_bucket) == ("MEDIUM", "LOW")
    assert result.new_severity == pytest.approx(105 * 0.95**2)


def test_lifecycle_skips_days_without_alerts(spark):
    first_day = TODAY - timedelta(5)
    alerts = history(
        spark,
        {"run_date": first_day},
        {"run_date": first_day, "store": "cleared"},
        {"run_date": first_day, "rule_id": "R2"},
        {},
        {},
        {"store": "new"},
    )
    assert values(compute_daily_lifecycle(alerts, TODAY)) == [
        (first_day, "R1", 2, 0, 0),
        (first_day, "R2", 1, 0, 0),
        (TODAY, "R1", 1, 1, 1),
        (TODAY, "R2", 0, 0, 1),
    ]


@pytest.mark.parametrize(
    "count, stores, articles", [(0, 1, 1), (500, 12, 25), (600, 3, 200)]
)
def test_incidents_match_brute_force_reference(spark, count, stores, articles):
    rng = random.Random(count)

    def maybe_null(value):
        return value if rng.random() < 0.85 else None

    rows = [
        {
            "alert_id": alert_id,
            "run_date": maybe_null(TODAY - timedelta(rng.randrange(25))),
            "store": maybe_null(f"W{rng.randrange(stores)}"),
            "maj_cat": maybe_null(rng.choice(["TEE", "tee", ""])),
            "gen_art_number": maybe_null(rng.randrange(articles)),
            "lost_qty": maybe_null(float(rng.randrange(-2, 9))),
        }
        for alert_id in rng.sample(range(-1_000, 1_000), count)
    ]
    assert_same_rows(
        group_into_incidents(history(spark, *rows)), brute_force.compute_incidents(rows)
    )


def test_follow_up_despatches_match_null_keys_as_wildcards_within_24_hours(spark):
    # This time falls in a DST gap in the test session's time zone.
    created_at = datetime(2024, 3, 10, 2, 30)
    base_alert = {
        "store": "W",
        "maj_cat": "TEE",
        "gen_art_number": 1,
        "created_at": created_at,
    }
    alerts = [
        base_alert | {"lost_qty": 6.0},
        base_alert | {"rule_id": "R5", "lost_qty": 6.0},
        {"created_at": created_at},
        {},
    ]

    def make_line(offset_nanos: int, qty: int | None, **overrides) -> dict:
        defaults = {
            "st_cd": "W",
            "maj_cat": "TEE",
            "gen_art_number": 1,
            "session_id": "S",
        }
        return (
            defaults
            | {
                "approved_at": to_epoch_nanos(str(created_at)) + offset_nanos,
                "qty": qty,
            }
            | overrides
        )

    day_nanos = 86_400 * 10**9
    lines = [
        make_line(999, 1),
        make_line(day_nanos + 999, 2),
        make_line(1_000, 4, gen_art_number=2, session_id=None),
        make_line(day_nanos + 1_000, 8),
    ]
    lines += [make_line(5_000, 16, st_cd=None), make_line(5_000, None, st_cd="w")] * 2
    result_df = match_follow_up_despatches(
        history(spark, *alerts), make_dataframe(spark, "pending_allocs", lines)
    )
    assert values(result_df.drop("rule_id", "lost_qty")) == [
        (1, 2, 6, 4, created_at + timedelta(microseconds=1), "covered"),
        (2, 1, 2, 0, created_at + timedelta(days=1), "partial"),
        (3, 6, 38, 4, created_at + timedelta(microseconds=1), "covered"),
        (4, 0, 0, 0, None, "none"),
    ]
