"""Tests for the network jobs using stub transports. All API keys and responses are fake."""

import io
import socket
import time
from collections import Counter
from datetime import UTC, datetime
from email.utils import formatdate
from http.client import IncompleteRead
from itertools import pairwise
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from hearthset.operators.crawling import Crawler
from hearthset.operators.fetching import PolitenessPolicy, make_fetcher
from hearthset.plans import collectors, datasets, downloads, fetching, offers, searches
from hearthset.sources import http
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.http import RequestNotSentError, Response
from tests.brute_force import catalog_url, group_by
from tests.odd_tables import VALID_JPEG, TABLE_BUILDERS, unsplash_body, unsplash_photo
from tests.support import assert_same_rows, frame, append_table_file, collect_rows

NO_DELAY_POLITENESS = PolitenessPolicy(pause_seconds=0)


def run_fetch_round(spark, urls, send, politeness):
    """Run one crawl round and return its (url, status, error, fetched_at) rows."""
    crawler = Crawler(
        DatasetFolder(spark),
        "test",
        make_fetcher(send, politeness, ["url"]),
        politeness,
    )
    with crawler.round(frame(spark, "url string", zip(urls))) as (results_df, _):
        return collect_rows(results_df.select("url", "status", "error", "fetched_at"))


def make_queue_df(spark, n_urls):
    return frame(
        spark,
        "source string, url string",
        [("pexels", f"http://h.example/{n}") for n in range(n_urls)],
    )


def seconds_between_attempts(attempts):
    return [
        (later - earlier).total_seconds()
        for earlier, later in pairwise(sorted(row[-1] for row in attempts))
    ]


def test_throttles_each_host_while_fetching_hosts_concurrently(spark):
    urls = [f"http://host{host}.example/{n}" for host in range(40) for n in range(4)]
    attempts = run_fetch_round(
        spark,
        urls,
        lambda *_: Response(200, None, b""),
        PolitenessPolicy(pause_seconds=0.5),
    )
    assert all(
        min(seconds_between_attempts(group)) > 0.45
        for group in group_by(attempts, lambda row: urlsplit(row[0]).netloc).values()
    )
    assert sum(seconds_between_attempts(attempts)) < 20


@pytest.mark.parametrize("n_partitions", ["4", "32"])
def test_host_rate_limit_is_independent_of_partitions_and_connections(
    spark, settings, n_partitions
):
    def send(*_):
        time.sleep(0.08)
        return Response(200, None, b"")

    settings({"spark.sql.shuffle.partitions": n_partitions})
    urls = [f"http://large.example/{n}" for n in range(60)]
    attempts = run_fetch_round(
        spark, urls, send, PolitenessPolicy(pause_seconds=0.03, connections_per_host=8)
    )
    assert 0.03 * 56 <= sum(seconds_between_attempts(attempts)) < 0.08 * 56


def test_records_failures_as_attempts_and_backs_off_from_refusing_hosts(spark):
    def send(request, timeout):
        host = urlsplit(request["url"]).hostname
        if host == "silent" or (host == "recovering" and request["url"][-1] < "3"):
            raise TimeoutError(f"{request['url']} took {timeout}")
        if host == "unknown":
            raise RequestNotSentError("unknown host")
        throttle_responses = {
            "busy": Response(429, None, b""),
            "closed": Response(503, None, b"", 3600),
        }
        is_forbidden = host == "locked" or (
            host == "choosy" and not request["url"].endswith("0")
        )
        return throttle_responses.get(
            host, Response(403 if is_forbidden else 200, None, b"")
        )

    hosts = (
        "silent",
        "recovering",
        "unknown",
        "busy",
        "closed",
        "locked",
        "choosy",
        "tidy",
        "[broken",
    )
    results = run_fetch_round(
        spark,
        [f"http://{host}/{n}" for host in hosts for n in range(5)],
        send,
        NO_DELAY_POLITENESS,
    )
    assert Counter(row[1:3] for row in results if row[-1]) == {
        (None, "TimeoutError"): 5 + 3,
        (429, None): 3,
        (503, None): 1,
        (403, None): 3 + 4,
        (200, None): 2 + 1 + 5,
        (None, "malformed address"): 5,
    }
    unsent_counts = Counter(row[2] for row in results if row[-1] is None)
    assert unsent_counts == {
        "unknown host": 5,
        "too many requests": 2,
        "asked to come back later": 4,
        "access refused": 2,
    }


def test_restart_after_crash_keeps_completed_rounds_and_sends_remaining_requests(
    spark, out, tmp_path
):
    request_log = tmp_path / "requests"

    def download(fail_after):
        def transport(url, _):
            with request_log.open("a+") as file:
                file.seek(0)
                if len(file.readlines()) >= fail_after:
                    raise RuntimeError("power cut")
                print(url, file=file)
            return Response(200, None, b"")

        return fetching.download(
            make_queue_df(spark, 60),
            out,
            PolitenessPolicy(0, requests_per_round=20),
            transport,
        )

    with pytest.raises(PySparkException, match="power cut"):
        download(58)
    committed_urls = {
        url
        for (url,) in collect_rows(
            spark.read.parquet(f"{out}/image_fetches.parquet").select("url")
        )
    }
    assert 25 < len(committed_urls) < 58
    request_log.write_text("")
    attempts = collect_rows(download(60).select("url", "fetched_at", "landed_at"))
    assert (
        sorted([*committed_urls, *request_log.read_text().split()])
        == sorted(url for url, _, _ in attempts)
        and len(attempts) == 60
    )
    rounds = group_by(attempts, lambda row: row[2])
    assert all(
        max(row[1] for row in rows) < landed_at < datetime.now(UTC)
        for landed_at, rows in rounds.items()
    )


def test_long_retry_after_persists_across_rounds_and_runs_without_dropping_requests(
    spark, out
):
    def transport(*_):
        return Response(503, None, b"", 3600)

    for n_pending in (59, 60):
        result_df = fetching.download(
            make_queue_df(spark, 60),
            out,
            PolitenessPolicy(0, requests_per_round=20),
            transport,
        )
        assert Counter(collect_rows(result_df.select("status", "is_pending"))) == {
            (503, False): 1,
            (None, True): n_pending,
        }
    assert downloads.fetch_errors_by_host(spark, out).first().n_fetches == 1


def test_run_without_api_key_records_no_attempts(spark, inbox, monkeypatch):
    def transport(*_):
        return Response(200, None, unsplash_body(unsplash_photo("a")).encode())

    append_table_file(
        inbox,
        "search_terms",
        [(term_id, "unsplash", "tv", 2, None) for term_id in range(5)],
    )
    for api_key, expected_attempts in (("", [(0,)] * 10), ("made-up", [])):
        monkeypatch.setitem(
            spark.sparkContext.environment, "HEARTHSET_UNSPLASH_SECRET", api_key
        )
        fetching.fetch_search_results(
            spark,
            inbox,
            output_dir=inbox,
            politeness=NO_DELAY_POLITENESS,
            transport=transport,
        )
        assert_same_rows(
            searches.pending_api_requests(spark, inbox).select("n_attempts"),
            expected_attempts,
        )
    assert searches.api_paging_stops(spark, inbox).isEmpty()


def test_downloads_feed_collectors_and_only_failures_are_retried(spark, odd, out):
    def download(get_status):
        def transport(url, _):
            return Response(get_status(url), "image/jpeg", VALID_JPEG)

        return fetching.download_images(
            spark,
            odd.data_dir,
            output_dir=out,
            politeness=NO_DELAY_POLITENESS,
            transport=transport,
        )

    urls = {row[3] for row in TABLE_BUILDERS["url_lists"]() if row[3]}
    failing_url = "http://l.example/once"
    download(lambda url: 500 if url == failing_url else 200)
    attempts_df = download(lambda url: 200)
    assert_same_rows(
        attempts_df.select("url", "status"),
        [(failing_url, 500), *((url, 200) for url in urls)],
    )

    append_table_file(out, "url_lists", TABLE_BUILDERS["url_lists"]())
    assert collectors.collect_tv_list(spark, out).count() == 3


def test_searches_send_api_key_without_persisting_it(spark, odd, out, monkeypatch):
    # Dummy API key used only in this test.
    api_key = "made-up/key"
    monkeypatch.setitem(
        spark.sparkContext.environment, "HEARTHSET_UNSPLASH_SECRET", api_key
    )

    def transport(url, _):
        assert url.endswith("&client_id=made-up%2Fkey")
        body = f'{{"results": [{{"id": "1", "description": "{api_key}", "urls": {{"regular": "{url}"}}}}]}}'
        return Response(200, "application/json", body.encode())

    for _ in range(2):
        responses_df = fetching.fetch_search_results(
            spark,
            odd.data_dir,
            output_dir=out,
            politeness=NO_DELAY_POLITENESS,
            transport=transport,
        )
    assert "made-up" not in str(collect_rows(responses_df))
    planned = [row[:3] for row in odd.api_request_plan() if row[2] == "unsplash"]
    assert_same_rows(
        offers.api_photo_candidates(spark, out).select("term_id", "page", "source"),
        planned,
    )
    succeeded = collect_rows(
        responses_df.filter("status = 200")
        .orderBy("fetched_at")
        .select("term_id", "page", "source")
    )
    assert succeeded == sorted(planned)
    unsent = collect_rows(
        responses_df.filter("source = 'flickr'").selectExpr("IF(is_pending, error, '')")
    )
    assert unsent and all(
        "HEARTHSET_FLICKR_SECRET is not set" in error for (error,) in unsent
    )


def test_gallery_page_capture_is_idempotent(spark, odd, out):
    def transport(url, _):
        return Response(
            200, "text/html", f'<img class="photo-item" src="{url}">'.encode() + b"\xff"
        )

    for _ in range(2):
        fetching.capture_gallery_pages(
            spark,
            odd.data_dir,
            output_dir=out,
            politeness=NO_DELAY_POLITENESS,
            transport=transport,
        )
    candidates_df = offers.gallery_image_candidates(spark, out).select("term_id", "url")
    assert_same_rows(candidates_df, [row[:2] for row in odd.gallery_search_urls()])


def test_captured_pages_use_final_url_and_declared_charset(spark, odd):
    def transport(*_):
        return Response(
            200,
            "text/html",
            "<meta charset=latin1>télé".encode("latin-1"),
            final_url="http://g.example/",
        )

    pages_df = fetching.capture_gallery_pages(
        spark, odd.data_dir, politeness=NO_DELAY_POLITENESS, transport=transport
    )
    assert set(collect_rows(pages_df.select("url", "html"))) == {
        ("http://g.example/", "<meta charset=latin1>télé")
    }


def test_end_to_end_crawl_from_search_terms_to_dataset(spark, inbox, monkeypatch):
    monkeypatch.setitem(
        spark.sparkContext.environment, "HEARTHSET_UNSPLASH_SECRET", "made-up"
    )
    search_body = unsplash_body(unsplash_photo("good"), unsplash_photo("cut")).encode()
    images_by_url = {
        "http://u.example/good": VALID_JPEG,
        "http://u.example/cut": VALID_JPEG[:-9],
    }

    def transport(url, _):
        return Response(200, None, images_by_url.get(url, search_body))

    append_table_file(inbox, "search_terms", TABLE_BUILDERS["search_terms"]())
    for job in (fetching.fetch_search_results, fetching.download_offered_images):
        job(
            spark,
            inbox,
            output_dir=inbox,
            politeness=NO_DELAY_POLITENESS,
            transport=transport,
        )
    assert_same_rows(
        datasets.collect_api_dataset(spark, inbox).select("unsplash_id"), [("good",)]
    )


def test_download_and_collect_use_same_catalog_sample(spark, odd, inbox):
    def transport(*_):
        return Response(200, None, VALID_JPEG)

    append_table_file(inbox, "catalog_files", TABLE_BUILDERS["catalog_files"]())
    fetching.download_catalog_sample(
        spark,
        inbox,
        output_dir=inbox,
        sample_size=3,
        politeness=NO_DELAY_POLITENESS,
        transport=transport,
    )
    records_df = datasets.collect_catalog_sample(spark, inbox, sample_size=3)
    assert_same_rows(
        records_df.select("source_url"), zip(map(catalog_url, odd.catalog.shuffled[:3]))
    )


@pytest.fixture
def wire(monkeypatch):
    """Patch in a fake socket that serves ``replies`` in order and records sent data in ``requests``."""

    class FakeSocket:
        replies, requests = [], []

        def sendall(self, data):
            self.requests.append(data)

        def makefile(self, _):
            return io.BufferedReader(io.BytesIO(self.replies.pop(0)))

        def setsockopt(self, *_):
            pass

        def close(self):
            pass

    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(socket, "create_connection", lambda *_: FakeSocket())
    return FakeSocket


def test_http_follows_redirects_and_percent_encodes_urls(wire):
    wire.replies.append(b"HTTP/1.1 302 Found\r\nLocation: /new\r\n\r\n")
    wire.replies.append(b"HTTP/1.1 200 OK\r\nContent-Type: a/b\r\n\r\nbytes")
    expected = Response(200, "a/b", b"bytes", final_url="http://h.example/new")
    assert http.http_get(" http://h.example/é 1.jpg?w=1%2C#top ", 5) == expected
    assert [request.split()[1] for request in wire.requests] == [
        b"/%C3%A9%201.jpg?w=1%2C",
        b"/new",
    ]


def test_dns_failure_after_redirect_fails_only_that_request(wire, monkeypatch):
    def connect(address, *_):
        if address[0] == "gone.example":
            raise socket.gaierror
        return wire()

    monkeypatch.setattr(socket, "create_connection", connect)
    wire.replies.append(b"HTTP/1.1 302 Found\r\nLocation: http://gone.example/\r\n\r\n")
    with pytest.raises(OSError):
        http.http_get("http://h.example/", 5)
    with pytest.raises(RequestNotSentError):
        http.http_get("http://gone.example/", 5)


def test_http_error_status_is_returned_as_response(wire):
    wire.replies.append(
        b"HTTP/1.1 429 Slow down\r\nRetry-After: 7\r\nContent-Length: 2\r\n\r\nno"
    )
    assert http.http_get("http://h.example/", 5) == Response(429, None, b"no", 7)


def test_retry_after_accepts_http_date(wire):
    wire.replies.append(
        f"HTTP/1.1 503 Later\r\nRetry-After: {formatdate(time.time() + 100)}\r\n\r\n".encode()
    )
    assert http.http_get("http://h.example/", 5).retry_after == pytest.approx(
        100, abs=10
    )


def test_http_raises_on_truncated_or_slow_bodies_and_reports_oversized_ones(wire):
    wire.replies += [b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nshort"] * 3
    with pytest.raises(IncompleteRead):
        http.http_get("http://h.example/", 5)
    size_limited_transport = http.WebTransport(max_bytes=4)
    assert size_limited_transport("http://h.example/", 5) == Response(
        200, None, None, error="more than 4 bytes"
    )
    with pytest.raises(TimeoutError):
        http.http_get("http://h.example/", time.get_clock_info("monotonic").resolution)


@pytest.mark.parametrize("url", ["file:///etc/hostname", "data:,x", "h.example/a.jpg"])
def test_http_rejects_non_http_urls(url):
    with pytest.raises(ValueError):
        http.http_get(url, 5)
