"""Tests for key-based synchronization, checked against row counts computed in plain Python."""

import random
from collections import Counter
from datetime import datetime

import pytest

from shelfgap.cli import main
from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.sources.keyed_sync import (
    diff_by_key,
    differing_ranges_filter,
    sync_by_key,
)
from shelfgap.sources.raw_layer import RawLayer
from shelfgap.sources.readers import FolderSource
from shelfgap.sources.replication import Mode, replicate
from shelfgap.sources.schemas import PENDING_ALLOCS, STORE_MASTER
from tests.builders import make_dataframe, to_epoch_nanos, values, write_data_folder


def test_diff_matches_reference_counts_with_null_keys_and_duplicates(spark):
    rng = random.Random(0)

    def make_random_row() -> tuple:
        return (
            rng.choice([None, "", "a"]),
            rng.choice([None, *range(400)]),
            rng.choice([None, 0, 1]),
        )

    common_rows = [make_random_row() for _ in range(1_500)]
    target_rows, source_rows = (
        common_rows + [make_random_row() for _ in range(80)] for _ in range(2)
    )
    changed_keys = {
        row[:2]
        for row in {*target_rows, *source_rows}
        if target_rows.count(row) != source_rows.count(row)
    }
    target_counts, source_counts = (
        Counter(row[:2] for row in rows) for rows in (target_rows, source_rows)
    )

    source_df, target_df = (
        create_small_dataframe(spark, rows, "a string, b int, value int")
        for rows in (source_rows, target_rows)
    )
    changes = diff_by_key(source_df, target_df, ["a", "b"], leaf_rows=1)
    change_types = {
        (False, True): "insert",
        (True, True): "update",
        (True, False): "delete",
    }
    expected = {
        (
            *key,
            change_types[key in target_counts, key in source_counts],
            target_counts[key],
            source_counts[key],
        )
        for key in changed_keys
    }
    assert set(values(changes.keys)) == expected and {
        row[2] for row in expected
    } == set(change_types.values())
    assert values(target_df.where(~changes.contains).union(changes.rows)) == values(
        source_df
    )


@pytest.mark.parametrize("rows", [20_000, 300_000])
def test_single_changed_row_yields_one_small_range_regardless_of_table_size(
    spark, rows
):
    target_df = spark.range(rows).selectExpr("id", "0 AS value")
    source_df = target_df.selectExpr("id", "int(id = 777) AS value")
    candidate_rows = values(
        source_df.where(
            differing_ranges_filter(source_df, target_df, ["id"], leaf_rows=64)
        )
    )
    assert (777, 1) in candidate_rows and len(candidate_rows) <= 64


def test_sync_applies_source_changes_and_preserves_unchanged_data(
    spark, tmp_path, monkeypatch, capsys
):
    def make_line(line_id, day, **fields) -> dict:
        return {
            "id": line_id,
            "approved_at": day and to_epoch_nanos(f"2024-01-{day}"),
        } | fields

    raw = RawLayer(spark, str(tmp_path / "raw"), [PENDING_ALLOCS, STORE_MASTER])
    initial_load_time = datetime(2020, 1, 1)
    initial_rows = [
        make_line(1, 10),
        make_line(2, 10),
        make_line(3, 30),
        make_line(4, 12),
    ]
    updated_rows = [
        make_line(1, 10),
        make_line(2, 10, is_closed=1),
        make_line(4, 20),
        make_line(5, 11),
        make_line(6, None),
        make_line(None, 11),
    ]
    sources = [
        FolderSource(
            spark,
            write_data_folder(
                tmp_path / name, pending_allocs=lines, store_master=[{"st_cd": "W"}]
            ),
        )
        for name, lines in (("first", initial_rows), ("later", updated_rows))
    ]
    replicate(sources[0], raw, Mode.FULL, loaded_at=initial_load_time)

    with monkeypatch.context() as patch:
        patch.setattr(RawLayer, "record", lambda *args: None)
        report_df = sync_by_key(
            sources[1], raw, {"pending_allocs": ["id"], "store_master": ["st_cd"]}
        )
    expected_changes = {
        None: "insert",
        2: "update",
        3: "delete",
        4: "update",
        5: "insert",
        6: "insert",
    }
    assert values(report_df, "id", "change") == list(expected_changes.items())
    assert values(raw.read("pending_allocs")) == values(
        make_dataframe(spark, "pending_allocs", updated_rows)
    )
    target_table = raw.copies["pending_allocs"]
    assert [
        line_id
        for line_id, loaded_at in values(target_table.read(), "id", "_LOADED_AT")
        if loaded_at == initial_load_time
    ] == [1]

    # The first sync did not record its watermark. The rerun finds no changes and writes no data, but records it.
    argv = ["sync", "pending_allocs", "--keys", "id", "--warehouse", str(tmp_path)]
    assert main([*argv, "--source-folder", sources[1].folder], spark) == 0
    assert "pending_allocs" not in capsys.readouterr().out
    assert [table.version() for table in raw.copies.values()] == [2, 1]
    progress = raw.progress()["pending_allocs"]
    assert progress.watermark_nanos == to_epoch_nanos(
        "2024-01-20"
    ) and progress.describes(target_table)


@pytest.mark.parametrize(
    "keys", [{"store_master": []}, {"store_master": ["id"]}, {"unknown": ["id"]}]
)
def test_sync_rejects_unknown_tables_and_invalid_keys(spark, tmp_path, keys):
    with pytest.raises(ValueError, match="manifest"):
        sync_by_key(
            FolderSource(spark, str(tmp_path)),
            RawLayer(spark, str(tmp_path), [STORE_MASTER]),
            keys,
        )
