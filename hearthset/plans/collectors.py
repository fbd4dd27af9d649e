"""Collector jobs, one per image source.

Each job selects candidate URLs, validates their downloads, stores accepted images under deterministic
filenames and rejected URLs with their reasons, and returns the records of the stored images.
Rerunning a job overwrites only its own collection in ``output_dir``.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.functions.sql import exprs
from hearthset.functions.text import INTERIOR_KEYWORDS, contains_any_keyword
from hearthset.operators import wanted
from hearthset.operators.collecting import (
    counts_by_term,
    match_downloads,
    expand_to_list_entries,
    replay_list,
)
from hearthset.operators.joins import prune_files
from hearthset.operators.searches import find_first_failures, take_until_first_failure
from hearthset.operators.validation import LOOSE_LIMITS, STRICT_LIMITS, ValidationLimits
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
from hearthset.sources.tables import read_table, table_path
from hearthset.workspace import (
    materialize,
    materialize_with_count,
    read_if_present,
    run_concurrently,
    size_in_bytes,
    temporary_folder,
)

API_FIELDS = (
    "filename",
    "source_url",
    "source",
    "unsplash_id",
    "description",
    "flickr_id",
    "title",
    "downloaded_at",
)
TYPICAL_FILE_BYTES = 128 * 2**20


def collect(
    dataset: DatasetFolder,
    data_dir: str,
    name: str,
    records: DataFrame,
    limits: ValidationLimits,
) -> DataFrame:
    """Store the images for the candidate ``records`` as collection ``name`` and return the accepted ones."""
    return dataset.store_pictures(name, _with_downloads(data_dir, records, limits))


@contextmanager
def matched_together(
    data_dir: str, records: Mapping[str, DataFrame], limits: ValidationLimits
) -> Iterator[dict[str, DataFrame]]:
    """Match several collections to their downloads in one pass. The yielded DataFrames are valid only inside the context."""
    tagged_dfs = [
        df.withColumn("collection", F.lit(name)) for name, df in records.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    images = _with_downloads(data_dir, combined, limits, "collection")
    spark = combined.sparkSession
    schema = images.drop("collection").schema
    with temporary_folder(spark) as temp_dir:
        images.write.parquet(f"{temp_dir}/pictures", partitionBy="collection")
        yield {
            name: read_if_present(
                spark, f"{temp_dir}/pictures/collection={name}", schema
            )
            for name in records
        }


def _with_downloads(
    data_dir: str, records: DataFrame, limits: ValidationLimits, *passthrough_cols: str
) -> DataFrame:
    spark = records.sparkSession
    records, n_records = materialize_with_count(records)
    fetches = read_table(spark, data_dir, "image_fetches")
    # Prune when the estimated file count exceeds the record count, since most files will have no matching URL.
    if size_in_bytes(
        spark, table_path(data_dir, "image_fetches")
    ) // TYPICAL_FILE_BYTES > max(1, n_records):
        fetches = prune_files(fetches, records.selectExpr("source_url AS url"), ["url"])
    return match_downloads(records, fetches, limits, n_records, passthrough_cols)


def collect_sample_list(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Collect the curated sample list, deduplicating by URL and naming each file by its first list position."""
    records = wanted.from_sample_list(read_table(spark, data_dir, "url_lists"))
    images = collect(
        DatasetFolder(spark, output_dir),
        data_dir,
        "sample_list",
        records,
        STRICT_LIMITS,
    )
    return images.select("filename", "source_url", "source", "category", "fetch_id")


def collect_tv_list(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Collect the curated TV list, storing each image once but returning one record per list entry."""
    url_lists = read_table(spark, data_dir, "url_lists")
    images = collect(
        DatasetFolder(spark, output_dir),
        data_dir,
        "tv_list",
        wanted.from_tv_list(url_lists),
        STRICT_LIMITS,
    )
    records = expand_to_list_entries(wanted.get_list_entries(url_lists, "tv"), images)
    return records.select(
        "entry_id", "filename", "source_url", "source", "has_tv", "category", "fetch_id"
    )


def retry_with_later_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sample list with one attempt per entry, so a failed URL is retried only if listed again."""
    entries = wanted.get_list_entries(
        read_table(spark, data_dir, "url_lists"), "sample"
    )
    return replay_list(
        entries, read_table(spark, data_dir, "image_fetches"), STRICT_LIMITS
    )


def collect_tv_category(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    category: str = "tv",
    limit: int = 50,
) -> DataFrame:
    """Collect the images with the ``limit`` lowest catalog IDs annotated with ``category`` (TV by default)."""
    records = wanted.from_catalog_category(
        read_table(spark, data_dir, "catalog_files"), category, limit
    )
    images = collect(
        DatasetFolder(spark, output_dir),
        data_dir,
        "catalog_category",
        records,
        STRICT_LIMITS,
    )
    return images.select(
        "filename", "source_url", "source", "coco_id", "category", "fetch_id"
    )


def collect_gallery_photos(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    per_page: int = PHOTOS_PER_PAGE,
) -> DataFrame:
    """Collect photos from gallery search pages at their displayed size, and report counts per search term."""
    return _collect_gallery(
        DatasetFolder(spark, output_dir), data_dir, per_page, SITES, large=False
    )


def collect_gallery_large_photos(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    per_page: int = PHOTOS_PER_PAGE,
    sites: Sites = SITES,
) -> DataFrame:
    """Collect the large variant of each gallery photo, treating a thumbnail and its large variant as duplicates."""
    return _collect_gallery(
        DatasetFolder(spark, output_dir), data_dir, per_page, sites, large=True
    )


def _collect_gallery(
    dataset: DatasetFolder, data_dir: str, per_page: int, sites: Sites, large: bool
) -> DataFrame:
    name = "gallery_large" if large else "gallery"
    pages = read_table(dataset.spark, data_dir, "gallery_pages")
    records = wanted.from_gallery(extract_gallery_photos(pages, per_page, sites), large)
    images = collect(dataset, data_dir, name, records, STRICT_LIMITS)
    dataset.report(
        f"{name}_by_term",
        counts_by_term(images, pages.selectExpr("'pexels' AS source", "term")),
    )
    return images.select("filename", "source_url", "source", "search_term", "fetch_id")


def collect_unsplash_photos(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Collect Unsplash API search results with their descriptions."""
    images = collect_from_apis(
        DatasetFolder(spark, output_dir), data_dir, "unsplash", ["unsplash"]
    )
    return images.select(
        "filename",
        "source_url",
        "unsplash_id",
        "description",
        "source",
        "downloaded_at",
    )


def collect_flickr_photos(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Collect Flickr API tag search results with their titles, using the large variant when available."""
    images = collect_from_apis(
        DatasetFolder(spark, output_dir), data_dir, "flickr", ["flickr"]
    )
    return images.select(
        "filename", "source_url", "flickr_id", "title", "source", "downloaded_at"
    )


def collect_api_until_error(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Collect from both APIs, discarding each search term's responses after its first failure."""
    dataset = DatasetFolder(spark, output_dir)
    responses = materialize(
        parse_distinct_responses(read_table(spark, data_dir, "api_responses")).drop(
            "problems", "body"
        )
    )
    records = wanted.from_apis(extract_photos(take_until_first_failure(responses)))
    images, _ = run_concurrently(
        spark,
        lambda: collect(dataset, data_dir, "apis_until_error", records, LOOSE_LIMITS),
        lambda: dataset.report("paging_stops", find_first_failures(responses)),
    )
    return images.select(*API_FIELDS)


def collect_from_apis(
    dataset: DatasetFolder, data_dir: str, name: str, sources: Sequence[str]
) -> DataFrame:
    """Collect the photos returned by ``sources``, quarantine invalid responses and report counts per search term."""
    responses = materialize(
        parse_responses(read_table(dataset.spark, data_dir, "api_responses"), sources)
    )
    images, _ = run_concurrently(
        dataset.spark,
        lambda: collect(
            dataset,
            data_dir,
            name,
            wanted.from_apis(extract_photos(responses)),
            LOOSE_LIMITS,
        ),
        lambda: dataset.quarantine(
            f"{name}_responses", find_invalid_responses(responses)
        ),
    )
    dataset.report(f"{name}_by_term", counts_by_term(images, responses))
    return images


def collect_listing_photos(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    per_page: int = PHOTOS_PER_PAGE,
) -> DataFrame:
    """Collect photos of the properties linked from search pages, and report counts per property."""
    photos = extract_listing_photos(
        read_table(spark, data_dir, "listing_pages"), per_page
    )
    return _collect_listings(
        DatasetFolder(spark, output_dir), data_dir, "listings", photos
    )


def collect_listing_interiors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    per_page: int = PHOTOS_PER_PAGE,
    words: Sequence[str] = INTERIOR_KEYWORDS,
) -> DataFrame:
    """Collect photos of linked properties, keeping only those whose URL contains an interior keyword."""
    photos = extract_listing_photos(
        read_table(spark, data_dir, "listing_pages"), per_page
    )
    interior_photos = photos.filter(contains_any_keyword("url", words))
    return _collect_listings(
        DatasetFolder(spark, output_dir), data_dir, "listing_interiors", interior_photos
    )


def _collect_listings(
    dataset: DatasetFolder, data_dir: str, name: str, photos: DataFrame
) -> DataFrame:
    links = extract_search_links(read_table(dataset.spark, data_dir, "listing_pages"))
    properties, materialized_photos = run_concurrently(
        dataset.spark,
        lambda: materialize(wanted.get_linked_properties(links)),
        lambda: materialize(photos),
    )
    images = collect(
        dataset,
        data_dir,
        name,
        wanted.from_listings(properties, materialized_photos),
        LOOSE_LIMITS,
    )
    accepted_counts = images.groupBy("property_url").agg(
        *exprs("count(*) AS n_accepted")
    )
    property_counts = properties.select("property_url", "n_links").join(
        accepted_counts, "property_url", "left"
    )
    dataset.report(f"{name}_by_property", property_counts.fillna(0))
    return images.select(
        "filename", "source_url", "property_url", "source", "downloaded_at"
    )
