"""Tests for streaming state retention and eviction."""

from pathlib import Path

import pytest

from hearthset.streaming import downloads, folder
from tests.odd_tables import fetch_row
from tests.support import assert_same_rows, at, append_table_file


def read_state_keys(spark, checkpoint_dir):
    return spark.read.format("statestore").load(checkpoint_dir).select("key.*")


def test_ids_evicted_from_state_are_still_deduplicated(spark, tmp_path, out):
    inbox = str(tmp_path / "in put%41")
    for hours in (0, 240, 480, 481):
        append_table_file(inbox, "image_fetches", [fetch_row(hours, "a", hours)] * 2)
    downloads.stream_hourly_fetch_outcomes(
        spark, inbox, output_dir=out, files_per_batch=3
    )
    assert_same_rows(
        read_state_keys(spark, f"{out}/checkpoints/hourly_outcomes").select("fetch_id"),
        [(480,), (481,)],
    )

    # Corrupt a file from an unrelated day so the job fails if it reads it.
    Path(inbox, "image_fetches.parquet/part-001.parquet").write_bytes(b"broken")
    rows_around_cutoff = [
        fetch_row(hours, "a", hours) for hours in (0, 408, 409, 410, 431, 432, 480)
    ]
    for _ in range(2):
        append_table_file(
            inbox, "image_fetches", [fetch_row(1, "b", 0), *rows_around_cutoff]
        )
    hourly_df = downloads.stream_hourly_fetch_outcomes(
        spark, inbox, output_dir=out, files_per_batch=1, remembered_days=30
    )
    single_fetch_hours = [
        (at(hours), 1) for hours in (240, 408, 409, 410, 431, 432, 480, 481)
    ]
    assert_same_rows(
        hourly_df.select("hour_start", "n_fetches"), [(at(0), 2), *single_fetch_hours]
    )


def test_late_row_is_counted_after_same_day_files_are_deleted(spark, inbox, out):
    append_table_file(
        inbox, "image_fetches", [fetch_row(1, "a", 0), fetch_row(2, "a", 500)]
    )
    append_table_file(inbox, "image_fetches", [])
    downloads.stream_hourly_fetch_outcomes(spark, inbox, output_dir=out)
    append_table_file(inbox, "image_fetches", [fetch_row(3, "a", 0)])
    Path(inbox, "image_fetches.parquet/part-000.parquet").unlink()
    hourly_df = downloads.stream_hourly_fetch_outcomes(spark, inbox, output_dir=out)
    assert_same_rows(
        hourly_df.select("hour_start", "n_fetches"), [(at(0), 2), (at(500), 1)]
    )


@pytest.mark.parametrize("files_per_batch", [1, 3, None])
def test_dedup_horizon_applies_within_a_batch(spark, inbox, out, files_per_batch):
    for event_hours in ([12, 59], [60, 61, 107], [252], [492]):
        append_table_file(
            inbox,
            "image_fetches",
            [fetch_row(hours, "a", hours) for hours in event_hours],
        )
    deduplicated_df = downloads.stream_dedup_within_horizon(
        spark, inbox, output_dir=out, files_per_batch=files_per_batch
    )
    assert_same_rows(deduplicated_df.select("fetch_id"), [(12,), (60,), (252,), (492,)])


def test_folder_stats_state_tracks_file_sizes_and_keeps_initial_layout(
    spark, inbox, out
):
    gb = 1024**3
    append_table_file(
        inbox, "stored_files", [(f"images/a_{i}.jpg", gb, at(1)) for i in range(600)]
    )
    folder.stream_folder_stats(spark, inbox, output_dir=out, expected_images=1)
    hot_key_rows = [
        ("images/a_0.jpg", gb * (hours % 5), at(hours)) for hours in range(20_000)
    ]
    append_table_file(
        inbox,
        "stored_files",
        [
            *hot_key_rows,
            ("images/a_1.jpg", 9 * gb, at(0)),
            ("images/a_2.jpg", 2 * gb, at(1)),
        ],
    )
    assert_same_rows(
        folder.stream_folder_stats(spark, inbox, output_dir=out), [("a", 600, 604.0)]
    )
    assert read_state_keys(spark, f"{out}/checkpoints/folder_stats").count() == 3
    assert {path.name for path in Path(out).iterdir()} == {
        "checkpoints",
        "folder_stats",
    }
