"""Tests for fetch round deadlines, using simulated healthy, slow and unresponsive hosts."""

import json
import os
import time
from collections import Counter
from urllib.parse import urlsplit

import pyarrow as pa

from hearthset.operators import host_queues
from hearthset.operators.fetching import PolitenessPolicy, _fetch_partition
from hearthset.operators.host_queues import HostQueues
from hearthset.plans import crawls, fetching
from hearthset.sources.http import RequestNotSentError, Response
from hearthset.workspace import ScratchTables, glob_paths
from tests.odd_tables import VALID_JPEG
from tests.support import assert_same_rows, frame, append_table_file, collect_rows


def make_requests(**counts_by_host):
    return [
        (host, f"http://{host}/{i}")
        for host, count in counts_by_host.items()
        for i in range(count)
    ]


def run_fetch_round(requests, politeness, n_silences=0):
    """Fetch one partition and return its results and elapsed seconds. Hosts whose names start with "dead" time out."""

    def send(request, timeout):
        if request["host"].startswith("dead"):
            time.sleep(timeout)
            raise TimeoutError
        return Response(200, None, b"")

    null_fields = dict.fromkeys(["not_before", "stop_reason", "n_refusals"])
    rows = [
        {
            "host": host,
            "url": url,
            "n_silences": n_silences * host.startswith("dead"),
            **null_fields,
        }
        for host, url in requests
    ]
    start_time = time.time()
    results = list(
        _fetch_partition(iter([pa.RecordBatch.from_pylist(rows)]), send, politeness)
    )
    assert sorted(result["url"] for result in results) == sorted(
        url for _, url in requests
    )
    return results, time.time() - start_time


def test_unresponsive_host_does_not_extend_round():
    politeness = PolitenessPolicy(
        pause_seconds=0.1, timeout_seconds=0.5, requests_per_round=20
    )
    results, elapsed_seconds = run_fetch_round(
        make_requests(dead=20, healthy=15), politeness
    )
    sent_counts = Counter(
        result["host"] for result in results if result.get("fetched_at")
    )
    assert sent_counts == {"healthy": 15, "dead": 2} and elapsed_seconds < 2.2
    assert {result["error"] for result in results if not result.get("fetched_at")} == {
        None
    }


def test_unresponsive_hosts_do_not_starve_healthy_host_of_threads():
    politeness = PolitenessPolicy(
        pause_seconds=0.02, timeout_seconds=0.6, round_seconds=1.5, threads_per_task=4
    )
    requests = make_requests(**{f"dead{i}": 2 for i in range(30)}, healthy=20)
    results, _ = run_fetch_round(requests, politeness, n_silences=1)
    assert sum(result.get("status") == 200 for result in results) == 20


def test_cursors_advance_per_host_and_backlog_delays_only_new_hosts(spark, monkeypatch):
    monkeypatch.setattr(host_queues, "MAX_BACKLOG_ROUNDS", 0.01)
    requests = make_requests(stuck=16, quick=16, **{f"small{i}": 1 for i in range(12)})
    queues = HostQueues(
        ScratchTables(), frame(spark, "host string, url string", requests), "url", 4, 11
    )
    empty_hosts_df, completed = frame(spark, "host string", []), []
    for _ in range(4):
        batch_df = queues.take(empty_hosts_df)
        completed += collect_rows(
            batch_df.filter("host != 'stuck'").select("host", "url")
        )
        queues.carry_over(batch_df.filter("host = 'stuck'"))
    assert Counter(host for host, _ in completed)["quick"] == 16 and len(completed) < 28
    assert 0 < queues.never_taken().count() < 16
    while (batch_df := queues.take(empty_hosts_df)) is not None:
        completed += collect_rows(batch_df.select("host", "url"))
        queues.carry_over(batch_df.limit(0))
    assert_same_rows(completed, requests)


def test_slow_and_unresponsive_hosts_do_not_drop_requests_or_leak_scratch_tables(
    spark, own_shared_folder, out
):
    def transport(url, timeout):
        if urlsplit(url).netloc == "dead":
            time.sleep(timeout)
            raise TimeoutError
        return Response(
            200, None, b"", retry_after=0.4 * (urlsplit(url).netloc == "slow")
        )

    def list_scratch_tables():
        return set(glob_paths(spark, f"{own_shared_folder}/hearthset-scratch-*/rows"))

    requests = make_requests(dead=30, slow=5, healthy=20)
    tables_before = list_scratch_tables()
    politeness = PolitenessPolicy(
        0,
        timeout_seconds=0.3,
        silences_to_stop=3,
        requests_per_round=10,
        round_seconds=0.5,
    )
    results_df = fetching.download(
        frame(spark, "source string, url string", requests), out, politeness, transport
    )
    assert_same_rows(results_df.select("source", "url"), requests)
    assert Counter(collect_rows(results_df.select("source", "error"))) == {
        ("healthy", None): 20,
        ("slow", None): 5,
        ("dead", "TimeoutError"): 3,
        ("dead", "does not answer"): 27,
    }
    n_rounds = Counter(
        source
        for source, _ in set(
            collect_rows(results_df.select("source", "landed_at").dropna())
        )
    )
    assert n_rounds["healthy"] == 2 and n_rounds["slow"] >= n_rounds["dead"] == 3
    assert len(list_scratch_tables() - tables_before) == 1


def fill_quota(spark, data_dir, output_dir, transport):
    if not os.path.exists(data_dir):
        append_table_file(
            data_dir,
            "catalog_files",
            [(1, "a.json", json.dumps({"images": [{"id": n} for n in range(100)]}))],
        )
    options = {
        "output_dir": output_dir,
        "quota": 50,
        "politeness": PolitenessPolicy(0),
        "transport": transport,
    }
    rank_rows = collect_rows(
        crawls.download_catalog_until_quota(spark, data_dir, **options).filter(
            "is_accepted"
        )[["sample_rank"]]
    )
    return sorted(rank for (rank,) in rank_rows), spark.read.parquet(
        f"{output_dir}/pending/catalog_quota"
    )


def make_failing_transport(log_path, first_failing_call, last_failing_call):
    def transport(url, _):
        with log_path.open("a+") as log_file:
            print(url, file=log_file)
            log_file.seek(0)
            if first_failing_call <= len(log_file.readlines()) <= last_failing_call:
                raise RequestNotSentError("unknown host")
        return Response(200, None, image_bytes)

    image_bytes = VALID_JPEG
    return transport


def test_quota_crawl_continues_after_transient_send_failure(
    spark, inbox, out, tmp_path
):
    ranks, pending_df = fill_quota(
        spark, inbox, out, make_failing_transport(tmp_path / "log", 10, 10)
    )
    assert ranks == list(range(1, 51)) and pending_df.isEmpty()


def test_stopped_quota_crawl_resumes_pending_requests_on_next_run(
    spark, inbox, out, tmp_path
):
    transport = make_failing_transport(tmp_path / "log", 10, 12)
    ranks, pending_df = fill_quota(spark, inbox, out, transport)
    assert ranks == list(range(1, 10))
    assert_same_rows(
        pending_df.select("sample_rank", "error"),
        [(rank, "unknown host") for rank in range(10, 101)],
    )
    ranks, pending_df = fill_quota(spark, inbox, out, transport)
    assert ranks == list(range(1, 51)) and pending_df.isEmpty()
