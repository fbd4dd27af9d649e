"""Extract photo URLs and property links from scraped pages. None of these transformations shuffle."""

from pyspark.sql import DataFrame

from hearthset.functions.markup import extract_attribute, extract_tags
from hearthset.functions.sql import let, quoted
from hearthset.functions.urls import resolve_url
from hearthset.sites import SITES, Sites

PHOTOS_PER_PAGE = 10

# HTML markers for photos and links on the gallery and listing sites, and the gallery's image size parameters.
GALLERY_PHOTO_CLASS = "photo-item"
LISTING_PHOTO_CLASS = "photo"
PROPERTY_LINK_MARKER = "property-card-link"
PROPERTY_PATH = "/homedetails/"
THUMBNAIL_SIZE = "?w=280&h=390"
LARGE_SIZE = "?w=800&h=600"


def extract_gallery_photos(
    pages_df: DataFrame, per_page: int = PHOTOS_PER_PAGE, sites: Sites = SITES
) -> DataFrame:
    """Extract photos from gallery pages as page_id, pos, term_id, term, url and large_url.

    Lazy-loaded photos have their URL in ``data-src``. The ``per_page`` limit applies to tags, so a tag
    without a URL still counts toward it.
    """
    url_expr = let(
        "src",
        extract_attribute("tag", "src"),
        f"IF(src = '', {extract_attribute('tag', 'data-src')}, src)",
    )
    explode_expr = _posexplode_tags_expr(
        _photo_tags_expr(GALLERY_PHOTO_CLASS, per_page), url_expr
    )
    resized_url_expr = f"replace(url, '{THUMBNAIL_SIZE}', '{LARGE_SIZE}')"
    large_url_expr = (
        f"IF(contains(url, {quoted(sites.gallery_domain)}), {resized_url_expr}, url)"
    )
    return (
        pages_df.selectExpr(
            "page_id", "term_id", "term", f"{explode_expr} AS (pos, url)"
        )
        .filter("url != ''")
        .selectExpr(
            "page_id", "pos", "term_id", "term", "url", f"{large_url_expr} AS large_url"
        )
    )


def extract_listing_photos(
    pages_df: DataFrame, per_page: int = PHOTOS_PER_PAGE
) -> DataFrame:
    """Extract photos from property detail pages as page_id, pos, property_url and the absolute url."""
    explode_expr = _posexplode_tags_expr(
        _photo_tags_expr(LISTING_PHOTO_CLASS, per_page), _absolute_url_expr("src")
    )
    return (
        pages_df.filter("kind = 'detail'")
        .selectExpr(
            "page_id", "url AS property_url", f"{explode_expr} AS (pos, photo_url)"
        )
        .filter("photo_url IS NOT NULL")
        .selectExpr("page_id", "pos", "property_url", "photo_url AS url")
    )


def property_links(pages_df: DataFrame) -> DataFrame:
    """Extract property links from pages of any kind as page_id, pos, kind, term_id, page_url and property_url."""
    card_tags_expr = f"filter({extract_tags('html', 'a')}, tag -> {extract_attribute('tag', 'data-test')} = '{PROPERTY_LINK_MARKER}')"
    explode_expr = _posexplode_tags_expr(card_tags_expr, _absolute_url_expr("href"))
    links_df = pages_df.selectExpr(
        "page_id",
        "kind",
        "term_id",
        "url AS page_url",
        f"{explode_expr} AS (pos, property_url)",
    )
    return links_df.filter(f"contains(property_url, '{PROPERTY_PATH}')")


def extract_search_links(pages_df: DataFrame) -> DataFrame:
    """Extract property links from search pages as page_id, pos, term_id and property_url."""
    return property_links(pages_df.filter("kind = 'search'")).select(
        "page_id", "pos", "term_id", "property_url"
    )


def _photo_tags_expr(class_substring: str, limit: int) -> str:
    is_photo = f"contains({extract_attribute('tag', 'class')}, '{class_substring}')"
    return (
        f"slice(filter({extract_tags('html', 'img')}, tag -> {is_photo}), 1, {limit})"
    )


def _absolute_url_expr(attribute: str) -> str:
    return let(
        "target",
        extract_attribute("tag", attribute),
        f"IF(target = '', NULL, {resolve_url('url', 'target')})",
    )


def _posexplode_tags_expr(tags_expr: str, value_expr: str) -> str:
    return f"posexplode(transform({tags_expr}, tag -> {value_expr}))"
