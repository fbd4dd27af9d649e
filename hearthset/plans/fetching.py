"""Jobs that process a queue of HTTP requests.

Each job appends its attempts, batch by batch, to a table in ``output_dir``. That table has the schema of the
input table of the same name, so other jobs can use the folder as input. Requests that already succeeded there
are skipped. Unsent requests do not count as attempts: they are saved to ``pending/`` for the next run.
Each job returns all landed attempts plus the pending requests, flagged by ``is_pending``.
A retried task resends its batch's requests but writes the results only once; keep speculative execution off.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import exprs
from hearthset.functions.times import time_ordered_id
from hearthset.operators import wanted
from hearthset.operators.crawling import Crawler
from hearthset.operators.dedup import exclude_downloaded
from hearthset.operators.fetching import RESULT_SCHEMA, PolitenessPolicy, make_fetcher
from hearthset.operators.searches import (
    build_api_requests,
    build_gallery_requests,
    find_unanswered_requests,
)
from hearthset.plans.catalog import SAMPLE_SEED, SAMPLE_SIZE
from hearthset.plans.offers import download_queue
from hearthset.sites import SITES, Sites
from hearthset.sources.api import parse_responses
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.http import Transport, get_page, get_with_key, http_get
from hearthset.sources.tables import read_table, table_path
from hearthset.workspace import empty_frame, read_if_present

# SQL expression that decodes the HTML of a page fetched by ``get_page``.
PAGE_HTML = "IF(status < 400, make_valid_utf8(string(content)), NULL)"


def download_images(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    politeness: PolitenessPolicy = PolitenessPolicy(),
    transport: Transport = http_get,
) -> DataFrame:
    """Download the images in the URL lists and append every attempt to ``image_fetches``."""
    listed_urls = read_table(spark, data_dir, "url_lists").filter("url != ''")
    queue = listed_urls.selectExpr(
        "IF(list_name = 'tv', 'coco_dataset', 'sample_dataset') AS source", "url"
    )
    return download(queue, DatasetFolder(spark, output_dir).root, politeness, transport)


def download_offered_images(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    politeness: PolitenessPolicy = PolitenessPolicy(),
    sites: Sites = SITES,
    transport: Transport = http_get,
) -> DataFrame:
    """Download the ``download_queue``: images found in pages and API responses but not yet in the dataset."""
    landing_dir = DatasetFolder(spark, output_dir).root
    queue = download_queue(spark, data_dir, output_dir=landing_dir, sites=sites)
    return download(queue, landing_dir, politeness, transport)


def download_catalog_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    politeness: PolitenessPolicy = PolitenessPolicy(pause_seconds=0.5),
    sites: Sites = SITES,
    transport: Transport = http_get,
) -> DataFrame:
    """Download the images that ``collect_catalog_sample`` selects for the same sample size and seed."""
    sample = wanted.from_catalog_sample(
        read_table(spark, data_dir, "catalog_files"), sample_size, seed, sites
    )
    queue = sample.selectExpr("source", "source_url AS url")
    return download(queue, DatasetFolder(spark, output_dir).root, politeness, transport)


def download(
    queue: DataFrame,
    landing_dir: str,
    politeness: PolitenessPolicy = PolitenessPolicy(),
    transport: Transport = http_get,
) -> DataFrame:
    """Download a queue of (source, url) rows into ``landing_dir``, deduplicated by URL."""
    existing_fetches = read_table(
        queue.sparkSession, landing_dir, "image_fetches", missing_ok=True
    )
    requests = exclude_downloaded(
        queue.groupBy("url").agg(*exprs("min(source) AS source")), existing_fetches
    )
    fetcher = make_fetcher(
        lambda request, timeout: transport(request["url"], timeout), politeness
    )
    crawler = Crawler(
        DatasetFolder(queue.sparkSession, landing_dir),
        "image_fetches",
        fetcher,
        politeness,
    )
    columns = [
        f"{attempt_id('url')} AS fetch_id",
        "source",
        "url",
        "status",
        "content_type",
        "content",
    ]
    return _fetch_and_land(crawler, requests, "image_fetches", columns)


def fetch_search_results(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    politeness: PolitenessPolicy = PolitenessPolicy(timeout_seconds=10),
    sites: Sites = SITES,
    transport: Transport = http_get,
) -> DataFrame:
    """Send the API searches that have no usable response yet and append the responses to ``api_responses``.

    Executors read API keys from their environment, so keys never appear in rows, query plans or logs.
    Requests whose API key is missing stay pending, with the reason in ``error``.
    """
    dataset = DatasetFolder(spark, output_dir)
    planned_requests = build_api_requests(
        read_table(spark, data_dir, "search_terms"), sites
    )
    existing_responses = parse_responses(
        read_table(spark, dataset.root, "api_responses", missing_ok=True)
    )
    fetcher = make_fetcher(
        lambda request, timeout: get_with_key(
            transport, request["source"], request["url"], timeout
        ),
        politeness,
        order=["term_id", "page"],
    )
    request_columns = [
        f"{attempt_id('term_id, page')} AS response_id",
        "source",
        "term_id",
        "term",
        "page",
    ]
    return _fetch_and_land(
        Crawler(dataset, "api_responses", fetcher, politeness),
        find_unanswered_requests(planned_requests, existing_responses).select(
            *planned_requests.columns
        ),
        "api_responses",
        [*request_columns, "status", "make_valid_utf8(string(content)) AS body"],
        together="term_id",
    )


def capture_gallery_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    politeness: PolitenessPolicy = PolitenessPolicy(pause_seconds=2),
    sites: Sites = SITES,
    transport: Transport = http_get,
) -> DataFrame:
    """Fetch each gallery term's search page and append its raw HTML and final URL to ``gallery_pages``."""
    dataset = DatasetFolder(spark, output_dir)
    existing_pages = read_table(spark, dataset.root, "gallery_pages", missing_ok=True)
    completed = existing_pages.filter("html IS NOT NULL").select("term_id").distinct()
    requests = build_gallery_requests(
        read_table(spark, data_dir, "search_terms"), sites
    ).join(completed, "term_id", "anti")
    fetcher = make_fetcher(
        lambda request, timeout: get_page(transport, request["url"], timeout),
        politeness,
    )
    request_columns = [
        f"{attempt_id('term_id')} AS page_id",
        "term_id",
        "term",
        "coalesce(final_url, url) AS url",
    ]
    columns = [*request_columns, "status", f"{PAGE_HTML} AS html"]
    return _fetch_and_land(
        Crawler(dataset, "gallery_pages", fetcher, politeness),
        requests,
        "gallery_pages",
        columns,
    )


def attempt_id(key_columns: str) -> str:
    """Build a SQL expression for an attempt ID from the request's ``key_columns``. Later attempts get higher IDs."""
    return time_ordered_id("unix_seconds(fetched_at)", f"{key_columns}, fetched_at")


def _fetch_and_land(
    crawler: Crawler,
    requests: DataFrame,
    table_name: str,
    columns: Sequence[str],
    together: str = "url",
) -> DataFrame:
    path = table_path(crawler.dataset.root, table_name)

    def to_landing_schema(results: DataFrame) -> DataFrame:
        landed_at = "IF(fetched_at IS NOT NULL, greatest(fetched_at, current_timestamp()), NULL) AS landed_at"
        return results.selectExpr(*columns, "fetched_at", landed_at, "error")

    unsent = crawler.work_off(
        requests,
        lambda attempts: to_landing_schema(attempts).write.parquet(path, mode="append"),
        together,
    )
    empty_results = empty_frame(requests.sparkSession, RESULT_SCHEMA)
    pending = to_landing_schema(
        crawler.keep_pending(unsent).unionByName(
            empty_results, allowMissingColumns=True
        )
    )
    landed = read_if_present(requests.sparkSession, path, pending.schema)
    return landed.union(pending).selectExpr("*", "fetched_at IS NULL AS is_pending")
