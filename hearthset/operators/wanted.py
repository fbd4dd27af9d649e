"""Candidate records for each collector: the metadata recorded for a URL if its download passes validation.

Duplicate URLs take their record from the first occurrence. Candidates are always ordered by
explicit columns, so the result does not depend on file layout or partitioning.
"""

from pyspark.sql import DataFrame

from hearthset.functions.naming import (
    gallery_prefix,
    file_name_from_url_path,
    file_name_from_full_url,
    sample_prefix,
)
from hearthset.functions.sql import quoted
from hearthset.operators.dedup import first_per_key
from hearthset.operators.joins import find_hot_keys, salted_join
from hearthset.operators.ranking import sample_rows, select_n_smallest
from hearthset.sites import SITES, Sites
from hearthset.sources.catalog import (
    count_boxes_per_image,
    get_image_ids,
    image_url_sql,
)

GALLERY_CANDIDATE_ORDER = ("term_id", "page_id", "pos")
API_CANDIDATE_ORDER = ("term_id", "page", "response_id", "pos")
LINK_ORDER = ("page_id", "pos")


def get_list_entries(url_lists: DataFrame, list_name: str) -> DataFrame:
    """Return entry_id, ordinal and source_url for the given list's entries that have a URL."""
    entries = url_lists.filter(f"list_name = {quoted(list_name)} AND url != ''")
    return entries.selectExpr("entry_id", "ordinal", "url AS source_url")


def from_sample_list(url_lists: DataFrame) -> DataFrame:
    """Build one record per URL in the sample list, deriving the filename prefix from its first ordinal."""
    first_entries = first_per_key(
        get_list_entries(url_lists, "sample"), ["source_url"], ["ordinal"]
    )
    return first_entries.selectExpr(
        _filename_from_path_sql(sample_prefix("ordinal")),
        "source_url",
        "'sample_dataset' AS source",
        "'living_room' AS category",
    )


def from_tv_list(url_lists: DataFrame) -> DataFrame:
    """Build one record per URL in the curated TV list, with ``has_tv`` set to true."""
    urls = get_list_entries(url_lists, "tv").select("source_url").distinct()
    return urls.selectExpr(
        _filename_from_path_sql("'coco_tv'"),
        "source_url",
        "'coco_dataset' AS source",
        "true AS has_tv",
        "'tv_detection' AS category",
    )


def from_catalog_sample(
    files: DataFrame, size: int, seed: int, sites: Sites = SITES
) -> DataFrame:
    """Build records for a deterministic random sample of catalog images."""
    sample = sample_rows(get_image_ids(files), "image_id", size, seed)
    return as_catalog_samples(
        sample.selectExpr(f"{image_url_sql('image_id', sites)} AS source_url")
    )


def as_catalog_samples(images: DataFrame) -> DataFrame:
    """Add the remaining record fields to sampled catalog images that have a ``source_url``."""
    labels = "'coco_dataset' AS source", "'tv_detection' AS category"
    return images.selectExpr(_filename_from_path_sql("'coco_sample'"), "*", *labels)


def from_catalog_category(files: DataFrame, category: str, limit: int) -> DataFrame:
    """Build records for the ``limit`` smallest catalog IDs annotated with ``category``, dropping any without a URL."""
    selected = select_n_smallest(
        count_boxes_per_image(files, category).filter("n_boxes > 0"), "image_id", limit
    )
    with_urls = selected.filter("coco_url != ''").selectExpr(
        "coco_url AS source_url", "image_id AS coco_id"
    )
    return with_urls.selectExpr(
        _filename_from_path_sql(quoted(f"coco_{category}")),
        "*",
        "'coco' AS source",
        f"{quoted(category)} AS category",
    )


def from_gallery(photos: DataFrame, large: bool) -> DataFrame:
    """Build one record per gallery photo URL (displayed or ``large`` size), named after its search term."""
    candidates = photos.selectExpr(
        f"{'large_url' if large else 'url'} AS source_url",
        "term",
        *GALLERY_CANDIDATE_ORDER,
    )
    return first_per_key(
        candidates, ["source_url"], GALLERY_CANDIDATE_ORDER
    ).selectExpr(
        _filename_from_path_sql(gallery_prefix("term")),
        "source_url",
        "'pexels' AS source",
        "term AS search_term",
    )


def from_apis(photos: DataFrame) -> DataFrame:
    """Build one record per API and photo URL, mapping the ID and caption to API-specific fields."""
    candidates = photos.selectExpr(
        "source",
        "url AS source_url",
        "term",
        "photo_id",
        "caption",
        *API_CANDIDATE_ORDER,
    )
    return first_per_key(
        candidates, ["source", "source_url"], API_CANDIDATE_ORDER
    ).selectExpr(
        f"{file_name_from_full_url('source', 'source_url')} AS filename",
        "source_url",
        "source",
        "term AS search_term",
        "IF(source = 'unsplash', photo_id, NULL) AS unsplash_id",
        "IF(source = 'unsplash', caption, NULL) AS description",
        "IF(source = 'flickr', photo_id, NULL) AS flickr_id",
        "IF(source = 'flickr', caption, NULL) AS title",
    )


def get_linked_properties(links: DataFrame) -> DataFrame:
    """Return each linked property_url with ``n_links`` and the page_id and pos of its first link."""
    link_positions = links.select("property_url", *LINK_ORDER)
    return first_per_key(
        link_positions, ["property_url"], LINK_ORDER, "count(*) AS n_links"
    )


def from_listings(properties: DataFrame, photos: DataFrame) -> DataFrame:
    """Build one record per photo, attributed to its earliest-linked property from ``get_linked_properties``."""
    urls = photos.selectExpr("property_url", "url AS source_url")
    candidates = salted_join(
        urls.distinct(),
        properties,
        ["property_url"],
        hot=find_hot_keys(urls, ["property_url"]),
    )
    first_candidates = first_per_key(candidates, ["source_url"], LINK_ORDER)
    return first_candidates.selectExpr(
        "source_url", "property_url", "'zillow' AS source"
    ).selectExpr(f"{file_name_from_full_url('source', 'source_url')} AS filename", "*")


def _filename_from_path_sql(prefix: str) -> str:
    return f"{file_name_from_url_path(prefix, 'source_url')} AS filename"
