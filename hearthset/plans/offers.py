"""Jobs that extract candidate images from pages and API responses and queue them for download."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import exprs
from hearthset.operators.dedup import exclude_downloaded, exclude_recorded
from hearthset.sites import SITES, Sites
from hearthset.sources.api import (
    parse_distinct_responses,
    find_invalid_responses,
    extract_photos,
    parse_responses,
)
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.pages import (
    PHOTOS_PER_PAGE,
    extract_gallery_photos,
    extract_listing_photos,
    extract_search_links,
)
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize


def gallery_image_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    per_page: int = PHOTOS_PER_PAGE,
    sites: Sites = SITES
) -> DataFrame:
    """Return the displayed and large-size URLs of the first ``per_page`` photos on each gallery page."""
    return extract_gallery_photos(
        read_table(spark, data_dir, "gallery_pages"), per_page, sites
    ).drop("term")


def listing_property_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute property URLs on each listing search page, including duplicates."""
    return extract_search_links(read_table(spark, data_dir, "listing_pages"))


def listing_photo_candidates(
    spark: SparkSession, data_dir: str, *, per_page: int = PHOTOS_PER_PAGE
) -> DataFrame:
    """Return the absolute URLs of the first ``per_page`` photos on each property detail page."""
    return extract_listing_photos(
        read_table(spark, data_dir, "listing_pages"), per_page
    )


def api_photo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the usable photos from both APIs' responses, with ID, URL and caption in a common schema."""
    photos = extract_photos(
        parse_distinct_responses(read_table(spark, data_dir, "api_responses"))
    )
    return photos.select(
        "response_id", "pos", "source", "term_id", "page", "photo_id", "url", "caption"
    )


def api_response_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid API responses with their bodies and list each error; pos -1 marks a response-level error."""
    invalid_responses = find_invalid_responses(
        parse_responses(read_table(spark, data_dir, "api_responses"))
    )
    quarantined = DatasetFolder(spark, output_dir).quarantine(
        "api_responses", invalid_responses
    )
    errors = quarantined.selectExpr("response_id", "source", "inline(problems)")
    return errors.select("response_id", "pos", "source", "reason")


def download_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sites: Sites = SITES
) -> DataFrame:
    """Save the candidate URLs that have no record for their source and have not been downloaded by any source.

    URLs whose attempts all failed stay queued. Tables that do not exist yet early in a crawl are treated as empty.
    """
    records = read_table(spark, data_dir, "photo_records", missing_ok=True)
    fetches = read_table(spark, data_dir, "image_fetches", missing_ok=True)
    unrecorded = exclude_recorded(
        materialize(offered_urls(spark, data_dir, sites=sites)), records, "url"
    )
    queue = exclude_downloaded(unrecorded, fetches).select("source", "url", "n_offers")
    return DatasetFolder(spark, output_dir).save("download_queue", queue)


def search_offers(
    spark: SparkSession, data_dir: str, *, sites: Sites = SITES
) -> DataFrame:
    """Return the source and URL of every gallery or API search result so far."""
    gallery_photos = extract_gallery_photos(
        read_table(spark, data_dir, "gallery_pages", missing_ok=True), sites=sites
    )
    api_photos = extract_photos(
        parse_distinct_responses(
            read_table(spark, data_dir, "api_responses", missing_ok=True)
        )
    )
    return gallery_photos.selectExpr("'pexels' AS source", "large_url AS url").union(
        api_photos.select("source", "url")
    )


def offered_urls(
    spark: SparkSession, data_dir: str, *, sites: Sites = SITES
) -> DataFrame:
    """Count the occurrences of each (source, url) in search results and property pages, as ``n_offers``."""
    listing_photos = extract_listing_photos(
        read_table(spark, data_dir, "listing_pages", missing_ok=True)
    )
    candidates = search_offers(spark, data_dir, sites=sites).union(
        listing_photos.selectExpr("'zillow' AS source", "url")
    )
    return candidates.groupBy("source", "url").agg(*exprs("count(*) AS n_offers"))
