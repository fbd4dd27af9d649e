"""Tests for crawls whose requests depend on earlier responses, using stub transports."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from hearthset.operators import ranking
from hearthset.operators.fetching import PolitenessPolicy
from hearthset.plans import collectors, crawls, fetching
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.http import Response
from tests.brute_force import catalog_url, md5, path_name
from tests.odd_tables import VALID_JPEG, HOMES_BASE_URL, card, property_url, img
from tests.support import assert_same_rows, append_table_file

NO_DELAY_POLITENESS = PolitenessPolicy(pause_seconds=0, requests_per_round=10)


def test_collects_listing_photos_from_locations_end_to_end(spark, out):
    page1_url, page2_url = (
        f"{HOMES_BASE_URL}/homes/Old-Town_rb/{page}_p/" for page in (1, 2)
    )
    search_html = card("a/") * 2 + card("gone/")
    redirect_url = f"{HOMES_BASE_URL}/homedetails/"
    detail_html = img("photo", "/1.jpg") + card("../b/")
    content_by_url = {
        page1_url: search_html.encode(),
        property_url("a"): detail_html.encode(),
        f"{HOMES_BASE_URL}/1.jpg": VALID_JPEG,
    }

    def transport(url, _):
        return Response(
            200 if url in content_by_url else 404,
            None,
            content_by_url.get(url, b""),
            final_url={page1_url: redirect_url}.get(url),
        )

    options = {
        "output_dir": out,
        "politeness": NO_DELAY_POLITENESS,
        "transport": transport,
    }
    for _ in range(2):
        attempts_df = crawls.capture_listing_pages(
            spark, out, locations=["Old Town"], page_count=2, **options
        )
    expected = [
        ("search", page1_url, 1, 1, 200, redirect_url, md5(search_html)),
        ("search", page2_url, 1, 2, 404, None, None),
        (
            "detail",
            property_url("a"),
            None,
            None,
            200,
            property_url("a"),
            md5(detail_html),
        ),
        ("detail", property_url("gone"), None, None, 404, None, None),
    ]
    assert_same_rows(attempts_df, expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/listing_pages.parquet").select("url"),
        [(redirect_url,), (property_url("a"),)],
    )
    assert json.loads(Path(out, "reports/property_links.json").read_text()) == {
        "n_links": 3,
        "n_homes": 2,
    }
    fetching.download_offered_images(spark, out, **options)
    assert_same_rows(
        collectors.collect_listing_photos(spark, out).select("property_url"),
        [(property_url("a"),)],
    )


def test_quota_is_filled_despite_rejects_and_interruption(spark, inbox, out):
    append_table_file(
        inbox,
        "catalog_files",
        [(1, "a.json", json.dumps({"images": [{"id": n} for n in range(100)]}))],
    )
    image_ids = sorted(range(100), key=lambda image_id: md5(f"42:{image_id}"))
    rank_by_url = {
        catalog_url(image_id): rank for rank, image_id in enumerate(image_ids, 1)
    }
    responses = [(200, VALID_JPEG), (404, VALID_JPEG), (200, VALID_JPEG[:-9])]

    def run_crawl(allowed_ranks):
        def transport(url, _):
            if rank_by_url[url] not in allowed_ranks:
                raise RuntimeError("power cut")
            status, content = responses[rank_by_url[url] % 3]
            return Response(status, None, content)

        options = {
            "output_dir": out,
            "politeness": NO_DELAY_POLITENESS,
            "transport": transport,
        }
        return crawls.download_catalog_until_quota(spark, inbox, quota=6, **options)

    with pytest.raises(PySparkException, match="power cut"):
        run_crawl(range(1, 8))
    assert DatasetFolder(spark, out).images().count() == 2
    expected = []
    for url, rank in list(rank_by_url.items())[:18]:
        image_fields = (
            (True, path_name("coco_sample", url), md5(VALID_JPEG))
            if rank % 3 == 0
            else (False, None, None)
        )
        expected.append(
            (image_ids[rank - 1], rank, url, responses[rank % 3][0], *image_fields)
        )
    assert_same_rows(run_crawl(range(7, 25)), expected)
    assert (
        DatasetFolder(spark, out).images().count(),
        DatasetFolder(spark, out).rejects().count(),
    ) == (6, 12)
    metadata_df = spark.read.json(f"{out}/metadata/json").select(
        "filename", "source", "category"
    )
    assert_same_rows(
        metadata_df,
        [(row[5], "coco_dataset", "tv_detection") for row in expected if row[4]],
    )


@pytest.mark.parametrize("max_top_rows", [2, 100])
def test_find_nth_smallest(spark, monkeypatch, max_top_rows):
    monkeypatch.setattr(ranking, "MAX_TOP_ROWS", max_top_rows)
    assert [
        ranking.find_nth_smallest(spark.range(3, 30, 3), "id", n) for n in (0, 4, 10)
    ] == [None, 12, None]
