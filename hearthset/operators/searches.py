"""Building collector requests from search terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthset.functions.naming import gallery_prefix
from hearthset.functions.sql import exprs, quoted, quoted_list
from hearthset.functions.urls import form_urlencode
from hearthset.operators.dedup import first_per_key
from hearthset.operators.joins import salted_join
from hearthset.sites import SITES, Sites
from hearthset.sources.api import API_SOURCES

# Default result pages per term, and page sizes for the stock and album APIs. Each term can override them.
DEFAULT_PAGES = 5
STOCK_PER_PAGE = 30
ALBUM_PER_PAGE = 100


def build_gallery_requests(terms: DataFrame, sites: Sites = SITES) -> DataFrame:
    """Return term_id, term, the search page url and the filename prefix for each gallery term."""
    url_sql = f"concat({quoted(sites.gallery_search)}, replace(term, ' ', '%20'), '/')"
    return _filter_terms_by_source(terms, ["pexels"]).selectExpr(
        "term_id", "term", f"{url_sql} AS url", f"{gallery_prefix('term')} AS prefix"
    )


def build_listing_requests(terms: DataFrame, sites: Sites = SITES) -> DataFrame:
    """Return term_id, page, url and url_without_commas for each result page of each location."""

    def build_url_sql(location: str) -> str:
        return f"concat({quoted(sites.listing_search)}, replace({location}, ' ', '-'), '_rb/', page, '_p/')"

    without_commas_sql = build_url_sql("replace(term, ',', '')")
    return _explode_pages(_filter_terms_by_source(terms, ["zillow"])).selectExpr(
        "term_id",
        "page",
        f"{build_url_sql('term')} AS url",
        f"{without_commas_sql} AS url_without_commas",
    )


def build_api_requests(
    terms: DataFrame, sites: Sites = SITES, tag_mode: str | None = "any"
) -> DataFrame:
    """Return term_id, page, source, term and url for each API request. API keys are added only at send time."""
    encoded_term = form_urlencode("term")
    stock_url_sql = f"""concat({quoted(sites.stock_api)}, '?query=', {encoded_term},
        '&per_page=', coalesce(per_page, {STOCK_PER_PAGE}), '&page=', page)"""
    album_url_sql = f"""concat({quoted(sites.album_api)}, '?method=flickr.photos.search&tags=', {encoded_term},
        {quoted(f'&tag_mode={tag_mode}' if tag_mode else '')},
        '&media=photos&per_page=', coalesce(per_page, {ALBUM_PER_PAGE}), '&page=', page,
        '&format=json&nojsoncallback=1&extras=url_c%2Curl_b')"""
    return _explode_pages(_filter_terms_by_source(terms, API_SOURCES)).selectExpr(
        "term_id",
        "page",
        "source",
        "term",
        f"IF(source = 'unsplash', {stock_url_sql}, {album_url_sql}) AS url",
    )


def find_unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests that have no successful response, with ``n_attempts`` and ``last_status``."""
    request_keys = ["term_id", "page", "source"]
    attempts = responses.groupBy(*request_keys).agg(
        *exprs(
            "count(DISTINCT response_id) AS n_attempts",
            "max_by(status, struct(fetched_at, response_id)) AS last_status",
            "bool_or(failure IS NULL) AS is_answered",
        )
    )
    return (
        requests.join(attempts, request_keys, "left")
        .filter("is_answered IS NOT TRUE")
        .selectExpr(
            *requests.columns, "coalesce(n_attempts, 0) AS n_attempts", "last_status"
        )
    )


def find_first_failures(responses: DataFrame) -> DataFrame:
    """Return source, term_id, page, response_id and failure for each term's first failed response."""
    failed = responses.filter("failure IS NOT NULL").select(
        "source", "term_id", "page", "response_id", "failure"
    )
    return first_per_key(failed, ["source", "term_id"], ["page", "response_id"])


def take_until_first_failure(responses: DataFrame) -> DataFrame:
    """Return the responses before each term's first failure, as a fail-fast collector would read them."""
    cutoffs = find_first_failures(responses).selectExpr(
        "source", "term_id", "struct(page, response_id) AS stop"
    )
    with_cutoffs = salted_join(responses, cutoffs, ["source", "term_id"], "left")
    return with_cutoffs.filter("stop IS NULL OR struct(page, response_id) < stop").drop(
        "stop"
    )


def _filter_terms_by_source(terms: DataFrame, sources: Sequence[str]) -> DataFrame:
    return terms.filter(f"source IN ({quoted_list(sources)}) AND term != ''")


def _explode_pages(terms: DataFrame) -> DataFrame:
    last_page = f"coalesce(page_count, {DEFAULT_PAGES})"
    return terms.filter(f"{last_page} >= 1").selectExpr(
        "*", f"explode(sequence(1, {last_page})) AS page"
    )
