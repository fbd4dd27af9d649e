"""Crawl jobs whose responses determine the next requests. A rerun resumes where the previous run stopped."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.functions.times import epoch_seconds
from hearthset.operators import wanted
from hearthset.operators.crawling import Crawler
from hearthset.operators.dedup import first_per_key, last_per_key
from hearthset.operators.fetching import PolitenessPolicy, make_fetcher
from hearthset.operators.ranking import with_sample_rank, find_nth_smallest
from hearthset.operators.searches import DEFAULT_PAGES, build_listing_requests
from hearthset.operators.validation import STRICT_LIMITS, validate_downloads
from hearthset.plans.catalog import SAMPLE_SEED, SAMPLE_SIZE
from hearthset.plans.datasets import publish_json
from hearthset.plans.fetching import PAGE_HTML, attempt_id
from hearthset.sites import SITES, Sites
from hearthset.sources.catalog import get_image_ids, image_url_sql
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.http import Transport, get_page, http_get
from hearthset.sources.pages import extract_search_links
from hearthset.sources.schemas import SCHEMAS, build_record_select_exprs
from hearthset.sources.tables import read_table, table_path
from hearthset.workspace import (
    observe_count,
    materialize,
    materialize_with_count,
    read_if_present,
)

_LISTING_ATTEMPT_SCHEMA = """kind string, request_url string, term_id bigint, page int, status int, final_url string,
    html_md5 string, error string, fetched_at timestamp"""
_QUOTA_COLLECTION = "catalog_quota"


def capture_listing_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    locations: Sequence[str] = (),
    page_count: int = DEFAULT_PAGES,
    politeness: PolitenessPolicy = PolitenessPolicy(pause_seconds=2),
    sites: Sites = SITES,
    transport: Transport = http_get,
) -> DataFrame:
    """Fetch property search pages and the detail pages they link to, and append them to ``listing_pages``.

    Requests ``page_count`` pages per location, falling back to ``search_terms`` if ``locations`` is empty.
    """
    if locations:
        rows = [
            (term_id, "zillow", location, page_count, None)
            for term_id, location in enumerate(locations, 1)
        ]
        terms = spark.createDataFrame(rows, SCHEMAS["search_terms"])
    else:
        terms = read_table(spark, data_dir, "search_terms")
    fetcher = make_fetcher(
        lambda request, timeout: get_page(transport, request["url"], timeout),
        politeness,
    )
    return crawl_listings(
        Crawler(DatasetFolder(spark, output_dir), "listing_pages", fetcher, politeness),
        terms,
        sites,
    )


def crawl_listings(
    crawler: Crawler, terms: DataFrame, sites: Sites = SITES
) -> DataFrame:
    """Request each search page once, then each linked detail page. Links on detail pages are not followed.

    Pages are stored with their final URL after redirects. Appends every attempt to ``listing_attempts``
    and returns the latest one per ``kind`` and ``request_url``.
    """
    dataset = crawler.dataset
    spark = dataset.spark
    attempts_path = dataset.path("listing_attempts")

    def read_attempts() -> DataFrame:
        return read_if_present(spark, attempts_path, _LISTING_ATTEMPT_SCHEMA)

    def write_results(results: DataFrame) -> None:
        final_url_expr = "IF(status < 400, coalesce(final_url, url), NULL)"
        responses = results.selectExpr(
            "*", f"{PAGE_HTML} AS html", f"{final_url_expr} AS address"
        )
        pages = responses.filter("html IS NOT NULL").selectExpr(
            f"{attempt_id('kind, url')} AS page_id",
            "kind",
            "term_id",
            "page",
            "address AS url",
            "html",
            "fetched_at",
        )
        pages.write.parquet(table_path(dataset.root, "listing_pages"), mode="append")
        request_exprs = ["kind", "url AS request_url", "term_id", "page"]
        outcome_exprs = [
            "status",
            "address AS final_url",
            "md5(html) AS html_md5",
            "error",
            "fetched_at",
        ]
        responses.selectExpr(*request_exprs, *outcome_exprs).write.parquet(
            attempts_path, mode="append"
        )

    def fetch_missing_pages(requests: DataFrame) -> DataFrame:
        completed = (
            read_attempts()
            .filter("html_md5 IS NOT NULL")
            .selectExpr("kind", "request_url AS url")
        )
        return crawler.work_off(
            requests.join(completed.hint("merge"), ["kind", "url"], "anti"),
            write_results,
        )

    search_requests = first_per_key(
        build_listing_requests(terms, sites).drop("url_without_commas"),
        ["url"],
        ["term_id", "page"],
    )
    pending_searches = fetch_missing_pages(
        search_requests.selectExpr("'search' AS kind", "url", "term_id", "page")
    )
    links = extract_search_links(
        read_table(spark, dataset.root, "listing_pages", missing_ok=True)
    )
    properties, n_properties = materialize_with_count(
        links.groupBy("property_url").count()
    )
    n_links = properties.selectExpr("coalesce(sum(count), 0)").first()[0]
    dataset.report_figures("property_links", n_links=n_links, n_homes=n_properties)
    detail_exprs = [
        "'detail' AS kind",
        "property_url AS url",
        "bigint(NULL) AS term_id",
        "int(NULL) AS page",
    ]
    crawler.keep_pending(
        pending_searches.union(
            fetch_missing_pages(properties.selectExpr(*detail_exprs))
        )
    )
    return last_per_key(read_attempts(), ["kind", "request_url"], ["fetched_at"]).drop(
        "error", "fetched_at"
    )


def download_catalog_until_quota(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    quota: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    politeness: PolitenessPolicy = PolitenessPolicy(pause_seconds=0.5),
    sites: Sites = SITES,
    transport: Transport = http_get,
) -> DataFrame:
    """Download catalog images in random order until ``quota`` valid ones are stored, then write their metadata."""
    fetcher = make_fetcher(
        lambda request, timeout: transport(request["url"], timeout),
        politeness,
        order=["sample_rank"],
    )
    crawler = Crawler(
        DatasetFolder(spark, output_dir), _QUOTA_COLLECTION, fetcher, politeness
    )
    return fill_quota(
        crawler, read_table(spark, data_dir, "catalog_files"), quota, seed, sites
    )


def fill_quota(
    crawler: Crawler,
    catalog_files: DataFrame,
    quota: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    sites: Sites = SITES,
) -> DataFrame:
    """Request catalog images once each in ascending ``sample_rank`` order, storing each batch as it completes.

    Returns one row per requested image, up to the one that fills the quota. Unsent requests are retried.
    The run ends early only if the crawler must back off from the host. In that case the metadata covers the
    images stored so far, and those not yet requested are saved as pending.
    """
    dataset = crawler.dataset
    ordered_ids = with_sample_rank(
        get_image_ids(catalog_files), "image_id", seed
    ).orderBy("sample_rank")
    ranked, n_images = materialize_with_count(
        ordered_ids.selectExpr("*", f"{image_url_sql('image_id', sites)} AS source_url")
    )

    def read_attempts() -> DataFrame:
        images = dataset.pictures(_QUOTA_COLLECTION, "status int")
        metadata = images.selectExpr(
            "* EXCEPT (content)",
            "outcome = 'accepted' AS is_accepted",
            "md5(content) AS md5",
        )
        return ranked.join(metadata, "source_url")

    n_requested, n_accepted = (
        read_attempts().selectExpr("count(*)", "count_if(is_accepted)").first()
    )
    remaining = (
        materialize(ranked.join(read_attempts().select("image_id"), "image_id", "anti"))
        if n_requested
        else ranked
    )
    start_rank = remaining.selectExpr(
        f"coalesce(min(sample_rank), {n_images + 1})"
    ).first()[0]
    remaining = remaining.selectExpr("*", "source_url AS url")
    stop_reason = None
    while n_accepted < quota and start_rank <= n_images and not stop_reason:
        # Estimate the requests needed to fill the quota from the acceptance rate so far.
        estimated_requests = math.ceil(
            (quota - n_accepted) * (n_requested + 1) / (n_accepted + 1)
        )
        end_rank = start_rank + min(
            estimated_requests, crawler.politeness.requests_per_round
        )
        with crawler.round(
            remaining.filter(
                f"sample_rank >= {start_rank} AND sample_rank < {end_rank}"
            )
        ) as (results, n_unsent):
            if n_unsent:
                unsent = results.filter("fetched_at IS NULL")
                end_rank, stop_reason = unsent.selectExpr(
                    "min(sample_rank)", "max(error)"
                ).first()
            n_accepted += _store_until_quota(
                dataset, results.filter(f"sample_rank < {end_rank}"), quota - n_accepted
            )
        start_rank, n_requested = end_rank, n_requested + end_rank - start_rank
    pending = remaining.filter(
        f"sample_rank >= {start_rank if n_accepted < quota else n_images + 1}"
    )
    crawler.keep_pending(
        pending.select(
            "image_id", "sample_rank", "url", F.lit(stop_reason or "").alias("error")
        )
    )
    attempts = materialize(read_attempts())
    cutoff_rank = find_nth_smallest(
        attempts.filter("is_accepted"), "sample_rank", quota
    )
    within_quota = attempts.filter(
        f"sample_rank <= {n_images if cutoff_rank is None else cutoff_rank} AND {quota} > 0"
    )
    publish_json(
        dataset,
        within_quota.filter("is_accepted").select(
            "filename", "source_url", "source", "category"
        ),
    )
    dataset.report_figures(
        _QUOTA_COLLECTION,
        n_accepted=min(n_accepted, quota),
        n_missing=max(0, quota - n_accepted),
    )
    return within_quota.selectExpr(
        "image_id",
        "sample_rank",
        "source_url",
        "status",
        "is_accepted",
        "IF(is_accepted, filename, NULL) AS filename",
        "md5 AS content_md5",
    )


def _store_until_quota(
    dataset: DatasetFolder, attempts: DataFrame, remaining_quota: int
) -> int:
    """Store accepted and rejected downloads up to the one that fills the quota, and return the accepted count."""
    validated = validate_downloads(attempts, STRICT_LIMITS)
    cutoff_rank = find_nth_smallest(
        validated.filter("is_valid"), "sample_rank", remaining_quota
    )
    records = wanted.as_catalog_samples(
        validated.filter(f"sample_rank <= {cutoff_rank}") if cutoff_rank else validated
    )
    images = records.selectExpr(
        *build_record_select_exprs(
            records.columns, downloaded_at=epoch_seconds("fetched_at")
        ),
        f"{attempt_id('url')} AS fetch_id",
        *("status", "message", "size_bytes", "width", "height"),
        "IF(is_valid, content, NULL) AS content",
        "IF(is_valid, 'accepted', 'rejected') AS outcome",
    )
    images, get_accepted_count = observe_count(images, "outcome = 'accepted'")
    dataset.add_pictures(_QUOTA_COLLECTION, images)
    return get_accepted_count()
