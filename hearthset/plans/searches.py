"""Jobs that plan the page and API requests for each search term."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.operators.searches import (
    build_api_requests,
    find_first_failures,
    build_gallery_requests,
    build_listing_requests,
    find_unanswered_requests,
)
from hearthset.sites import SITES, Sites
from hearthset.sources.api import parse_responses
from hearthset.sources.tables import read_table


def gallery_search_urls(
    spark: SparkSession, data_dir: str, *, sites: Sites = SITES
) -> DataFrame:
    """Build the search URL and filename prefix for each gallery term."""
    return build_gallery_requests(
        read_table(spark, data_dir, "search_terms"), sites
    ).drop("term")


def listing_search_urls(
    spark: SparkSession, data_dir: str, *, sites: Sites = SITES
) -> DataFrame:
    """Build the URL of every result page for each location, with and without the commas in its name."""
    return build_listing_requests(read_table(spark, data_dir, "search_terms"), sites)


def api_request_plan(
    spark: SparkSession, data_dir: str, *, tag_mode: str = "any", sites: Sites = SITES
) -> DataFrame:
    """Build one request URL per API term and page, without the API key. An empty ``tag_mode`` omits that parameter."""
    return build_api_requests(
        read_table(spark, data_dir, "search_terms"), sites, tag_mode
    ).drop("term")


def pending_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned API requests that have no usable response yet, for resuming an interrupted run."""
    planned_requests = build_api_requests(
        read_table(spark, data_dir, "search_terms")
    ).drop("term", "url")
    return find_unanswered_requests(
        planned_requests, parse_responses(read_table(spark, data_dir, "api_responses"))
    )


def api_paging_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API term's first failed page, where strict pagination stops, and the failure reason."""
    return find_first_failures(
        parse_responses(read_table(spark, data_dir, "api_responses"))
    )
