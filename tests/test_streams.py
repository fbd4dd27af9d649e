"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthset.sources.daily_table import DailyTable
from hearthset.sources.keyed_table import KeyedTable
from hearthset.sources.tables import table_path
from hearthset.streaming import downloads, folder, offers
from tests.brute_force import group_by
from tests.odd_tables import fetch_row
from tests.support import assert_same_rows, at, append_table_file, collect_rows


def get_table_rows(tables, table_name, order_by=None):
    rows = pq.read_table(table_path(tables.data_dir, table_name)).to_pylist()
    return sorted(rows, key=lambda row: row[order_by]) if order_by else rows


@pytest.fixture
def feed(spark, inbox, out):
    """Write each table as part files (three, in order, by default) and run the job after each group of parts."""

    def run(job, parts_per_run=([0, 1], [2]), files_per_batch=1, **tables):
        n_parts = len({part for parts in parts_per_run for part in parts})
        for parts in parts_per_run:
            for name, rows in tables.items():
                for part in parts:
                    append_table_file(
                        inbox,
                        name,
                        rows[
                            part
                            * len(rows)
                            // n_parts : (part + 1)
                            * len(rows)
                            // n_parts
                        ],
                    )
            result_df = job(
                spark, inbox, output_dir=out, files_per_batch=files_per_batch
            )
        return result_df

    return run


# Files arrive in order, or out of order with one file delivered twice.
ARRIVAL_SCENARIOS = [
    (([0, 1], [2]), 1),
    (([2, 0], [1, 2]), 1),
    (([4, 0, 3, 1], [2, 0]), 3),
    (([2], [1, 0, 2]), None),
]


def test_each_accepted_url_is_emitted_once(feed, given):
    first_seen_rows = collect_rows(
        feed(
            downloads.stream_first_seen_urls,
            image_fetches=get_table_rows(given, "image_fetches")[::-1] * 2,
        )
    )
    valid_fetches = {(*f.pair, f.fetch_id) for f in given.fetches if f.strict}
    assert set(first_seen_rows) <= valid_fetches
    assert sorted(row[:2] for row in first_seen_rows) == sorted(
        {row[:2] for row in valid_fetches}
    )


def test_each_unseen_gallery_photo_is_queued_once(feed, given, inbox):
    append_table_file(inbox, "photo_records", get_table_rows(given, "photo_records"))
    queued_rows = collect_rows(
        feed(
            offers.stream_gallery_queue,
            gallery_pages=get_table_rows(given, "gallery_pages"),
        )
    )
    unseen_photos = {
        (o.large, o.page.page_id)
        for o in given.gallery_offers
        if ("pexels", o.large) not in given.recorded
    }
    assert set(queued_rows) <= unseen_photos
    assert sorted(url for url, _ in queued_rows) == sorted(
        {url for url, _ in unseen_photos}
    )


@pytest.mark.parametrize(
    "job", [downloads.stream_validate_images, downloads.stream_new_images]
)
def test_late_and_replayed_downloads_do_not_change_results(feed, given, inbox, job):
    append_table_file(inbox, "photo_records", get_table_rows(given, "photo_records"))
    newest_first = get_table_rows(given, "image_fetches", "fetched_at")[::-1]
    assert_same_rows(
        feed(job, image_fetches=newest_first * 2), getattr(given, job.__name__)()
    )


@pytest.mark.parametrize("arrival", ARRIVAL_SCENARIOS)
def test_hourly_outcomes_count_late_rows_by_event_time(feed, given, arrival):
    fetch_rows = get_table_rows(given, "image_fetches", "landed_at")
    hourly_df = feed(
        downloads.stream_hourly_fetch_outcomes, *arrival, image_fetches=fetch_rows
    )
    assert_same_rows(hourly_df, given.stream_hourly_fetch_outcomes())


def test_late_file_adds_new_rows_and_drops_duplicates(spark, inbox, out):
    duplicated_row = fetch_row(1, "a", 0)
    recent_row = fetch_row(4, "a", 53)
    old_row = fetch_row(5, "a", 0)
    for rows in (
        [duplicated_row],
        [fetch_row(2, "a", 100)],
        [fetch_row(3, "a", 100)],
        [duplicated_row, recent_row, old_row],
    ):
        append_table_file(inbox, "image_fetches", rows)
    hourly_df = downloads.stream_hourly_fetch_outcomes(
        spark, inbox, output_dir=out, files_per_batch=1
    )
    assert_same_rows(
        hourly_df.select("hour_start", "n_fetches"),
        [(at(0), 2), (at(53), 1), (at(100), 2)],
    )


@pytest.mark.parametrize("arrival", ARRIVAL_SCENARIOS)
def test_offers_and_downloads_match_across_batches(feed, given, arrival):
    rows_by_table = {
        name: get_table_rows(given, name, "landed_at")
        for name in ("api_responses", "image_fetches")
    }
    assert_same_rows(
        feed(offers.stream_match_downloads, *arrival, **rows_by_table),
        given.stream_match_downloads(),
    )


def test_download_join_avoids_skew_on_hot_url(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    common_columns = (
        "0 AS pos",
        "'flickr' AS source",
        "'' AS photo_id",
        "'' AS caption",
        "timestamp_seconds(0) AS fetched_at",
    )
    offers_df = spark.range(30_000).selectExpr(
        "id AS response_id", "bigint(NULL) AS fetch_id", "id AS url", *common_columns
    )
    fetches_df = spark.range(30_000).selectExpr(
        "id AS fetch_id", "IF(id % 3 = 0, 0, id) AS url", *common_columns
    )
    rows_per_partition = Counter(
        collect_rows(
            offers.join_offers_to_downloads(offers_df, fetches_df).selectExpr(
                "spark_partition_id()"
            )
        )
    )
    assert (
        rows_per_partition.total() == 30_000
        and max(rows_per_partition.values()) < 1.3 * 30_000 / 8
    )


@pytest.mark.parametrize(
    "job", [downloads.stream_validate_images, downloads.stream_new_images]
)
def test_later_batches_do_not_reread_static_history_or_previous_output(
    spark, tmp_path, out, job
):
    inbox = str(tmp_path / "in put%41")
    append_table_file(
        inbox, "photo_records", [{"source": "pexels", "source_url": "known"}]
    )
    append_table_file(inbox, "image_fetches", [fetch_row(1, "a", 0)])
    job(spark, inbox, output_dir=out)
    # Corrupt these files so the job fails if it reads them.
    for file in [
        *Path(inbox).glob("photo_records.parquet/*"),
        *Path(out).glob("**/version=0/**/*.parquet"),
    ]:
        file.write_bytes(b"broken")
    append_table_file(
        inbox,
        "image_fetches",
        [fetch_row(1, "a", 0), fetch_row(2, "known", 1), fetch_row(3, "b", 1)],
    )
    job(spark, inbox, output_dir=out)
    (new_version_dir,) = Path(out).glob("*/version=1")
    expected = [(3,)] if job is downloads.stream_new_images else [(2,), (3,)]
    assert_same_rows(
        spark.read.parquet(str(new_version_dir)).select("fetch_id"), expected
    )


def test_downloads_match_late_arriving_offers(spark, odd, inbox, out):
    append_table_file(inbox, "image_fetches", get_table_rows(odd, "image_fetches"))
    for responses, expected in (
        ([], []),
        (get_table_rows(odd, "api_responses"), odd.stream_match_downloads()),
    ):
        append_table_file(inbox, "api_responses", responses)
        assert_same_rows(
            offers.stream_match_downloads(spark, inbox, output_dir=out), expected
        )


@pytest.mark.parametrize("direction", [1, -1])
def test_folder_stats_handles_overwrites_in_any_order(feed, given, direction):
    writes = get_table_rows(given, "stored_files", "modified_at")[::direction]
    assert_same_rows(
        feed(folder.stream_folder_stats, stored_files=writes),
        given.stream_folder_stats(),
    )


@pytest.mark.parametrize(
    ("job", "table", "n_columns"),
    [
        (folder.stream_folder_stats, "stored_files", 3),
        (downloads.stream_first_seen_urls, "image_fetches", 2),
        (downloads.stream_hourly_fetch_outcomes, "image_fetches", 7),
        (downloads.stream_validate_images, "image_fetches", 4),
    ],
)
def test_batch_replay_after_keyed_table_commit_is_idempotent(
    spark, odd, inbox, out, monkeypatch, job, table, n_columns
):
    rows = get_table_rows(odd, table, "landed_at" if table == "image_fetches" else None)
    append_table_file(inbox, table, rows[: len(rows) // 2])
    append_table_file(inbox, table, rows[len(rows) // 2 :])
    original_commit = KeyedTable.commit

    def commit_and_crash(self, batch, version):
        commit_result = original_commit(self, batch, version)
        if version == 1:
            raise RuntimeError("power cut")
        return commit_result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "commit", commit_and_crash)
        job(spark, inbox, output_dir=out, files_per_batch=1)
    restarted_df = job(spark, inbox, output_dir=out)
    baseline_df = job(spark, inbox)
    columns = restarted_df.columns[:n_columns]
    assert_same_rows(
        restarted_df.select(columns), collect_rows(baseline_df.select(columns))
    )


@pytest.mark.parametrize(
    "job", [downloads.stream_dedup_within_horizon, offers.stream_match_downloads]
)
def test_batch_replay_after_daily_table_commit_is_idempotent(
    spark, odd, inbox, out, monkeypatch, job
):
    for table in ("api_responses", "image_fetches"):
        append_table_file(inbox, table, get_table_rows(odd, table)[::2])
        append_table_file(inbox, table, get_table_rows(odd, table))
    original_commit = DailyTable.commit

    def commit_and_crash(self, rows, batch_id):
        original_commit(self, rows, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DailyTable, "commit", commit_and_crash)
        job(spark, inbox, output_dir=out, files_per_batch=1)
    assert_same_rows(
        job(spark, inbox, output_dir=out),
        collect_rows(job(spark, inbox, files_per_batch=1)),
    )


@pytest.mark.parametrize("arrival", ARRIVAL_SCENARIOS)
def test_deduplicates_downloads_per_url_within_horizon(feed, given, arrival):
    fetch_rows = get_table_rows(given, "image_fetches", "landed_at")
    deduplicated_rows = collect_rows(
        feed(downloads.stream_dedup_within_horizon, *arrival, image_fetches=fetch_rows)
    )
    successful_fetches = {
        (f.fetch_id, *f.pair, f.fetched_at) for f in given.fetches if f.ok
    }
    assert set(deduplicated_rows) <= successful_fetches
    assert {row[1:3] for row in deduplicated_rows} == {
        row[1:3] for row in successful_fetches
    }
    for group in group_by(deduplicated_rows, lambda row: row[1:3]).values():
        fetch_times = sorted(row[3] for row in group)
        assert all(
            later - earlier >= timedelta(hours=48)
            for earlier, later in pairwise(fetch_times)
        )


def test_urls_expire_after_dedup_horizon(spark, inbox, out):
    for fetch_id, (url, hours) in enumerate(
        [("a", 0), ("a", 47), ("b", 100), ("b", 100), ("a", 101)]
    ):
        append_table_file(inbox, "image_fetches", [fetch_row(fetch_id, url, hours)])
    deduplicated_df = downloads.stream_dedup_within_horizon(
        spark, inbox, output_dir=out, files_per_batch=1
    )
    assert_same_rows(deduplicated_df.select("fetch_id"), [(0,), (2,), (4,)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_missing_table_raises(spark, inbox):
    with pytest.raises(FileNotFoundError, match="image_fetches"):
        downloads.stream_validate_images(spark, inbox)
