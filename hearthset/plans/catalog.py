"""Jobs for reading, sampling and auditing the annotated image catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import quoted
from hearthset.operators.joins import salted_join
from hearthset.operators.ranking import sample_rows, sample_until_quota
from hearthset.operators.validation import summarise_url_outcomes
from hearthset.sites import SITES, Sites
from hearthset.sources.catalog import (
    count_boxes_per_image,
    count_by_category,
    get_image_ids,
    image_url_sql,
    parse_catalog,
)
from hearthset.sources.catalog_index import CatalogIndex, read_catalog_file
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.large_json import UnreadableFileError
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize, run_concurrently

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def catalog_images(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sites: Sites = SITES,
) -> DataFrame:
    """Load every catalog image entry with its download URL, and quarantine unreadable files."""
    files = parse_catalog(
        read_table(spark, data_dir, "catalog_files"), "images"
    ).selectExpr(
        "file_id",
        "path",
        "catalog.images",
        "IF(catalog IS NULL, 'unreadable_file', NULL) AS problem",
        "IF(catalog IS NULL, body, NULL) AS raw",
    )
    valid_files = DatasetFolder(spark, output_dir).save_checked("catalog", files)
    entries = valid_files.selectExpr(
        "file_id", "posexplode(images) AS (pos, image)"
    ).filter("image.id IS NOT NULL")
    return entries.selectExpr(
        "file_id",
        "pos",
        "image.id AS image_id",
        "image.file_name",
        "image.width",
        "image.height",
        f"{image_url_sql('image.id', sites)} AS url",
    )


def index_catalog_file(
    spark: SparkSession,
    path: str,
    *,
    output_dir: str | None = None,
    range_bytes: int | None = None,
    sites: Sites = SITES,
) -> DataFrame:
    """Load one annotation file of any size into tables and return a summary of each image's contents.

    Tasks read the file in splits of ``range_bytes`` and write ``catalog_index/images``, ``annotations`` and
    ``categories``. A truncated or invalid file leaves these tables unchanged: its path and error are recorded
    in ``quarantine/catalog_file``, and the job raises ``UnreadableFileError``.
    """
    dataset = DatasetFolder(spark, output_dir)
    try:
        index = read_catalog_file(spark, path, range_bytes, sites)
    except UnreadableFileError as error:
        dataset.quarantine(
            "catalog_file",
            spark.sql("SELECT ? AS path, ? AS problem", [path, str(error)]),
        )
        raise UnreadableFileError(f"{path} was not indexed: {error}") from None
    write_tasks = [
        partial(dataset.save, f"catalog_index/{name}", df)
        for name, df in index._asdict().items()
    ]
    return CatalogIndex(*run_concurrently(spark, *write_tasks)).contents()


def catalog_tv_images(
    spark: SparkSession, data_dir: str, *, category: str = "tv"
) -> DataFrame:
    """Return the catalog images annotated with ``category`` (TV by default) and their bounding box counts."""
    box_counts = count_boxes_per_image(
        read_table(spark, data_dir, "catalog_files"), category
    )
    return box_counts.filter("n_boxes > 0").select("image_id", "n_boxes")


def catalog_id_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a random sample of catalog IDs, deterministic for a given seed regardless of file layout."""
    return sample_rows(
        get_image_ids(read_table(spark, data_dir, "catalog_files")),
        "image_id",
        sample_size,
        seed,
    )


def catalog_fill_quota(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    sites: Sites = SITES,
) -> DataFrame:
    """Sample the catalog in random order until ``quota`` images have passed validation.

    Unlike a fixed-size sample, this replaces rejected and missing downloads.
    """
    image_ids = materialize(get_image_ids(read_table(spark, data_dir, "catalog_files")))
    images = image_ids.selectExpr(
        "image_id", f"{image_url_sql('image_id', sites)} AS url"
    )
    fetches = read_table(spark, data_dir, "image_fetches").filter(
        f"startswith(url, {quoted(sites.catalog_images)})"
    )
    accepted = images.join(
        summarise_url_outcomes(fetches).filter("passes_strict"), "url", "semi"
    )
    sampled = sample_until_quota(images, accepted, "image_id", quota, seed)
    return sampled.selectExpr("image_id", "sample_rank", "url AS source_url")


def catalog_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count annotations and images per category name, to show what selecting each category would yield."""
    parsed = parse_catalog(read_table(spark, data_dir, "catalog_files")).select(
        "file_id", "catalog"
    )
    return count_by_category(materialize(parsed))


def tv_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the collectors' unverified TV labels against the catalog annotations."""
    records = read_table(spark, data_dir, "photo_records")
    labelled_urls = (
        records.filter("category IN ('tv_detection', 'tv') OR has_tv")
        .select("source_url")
        .distinct()
    )
    image_id_expr = r"try_cast(regexp_extract(source_url, r'/([0-9]{1,18})\.jpg\z', 1) AS bigint) AS image_id"
    box_counts = count_boxes_per_image(
        read_table(spark, data_dir, "catalog_files"), "tv"
    ).drop("coco_url")
    verdict_expr = "CASE WHEN n_boxes > 0 THEN 'confirmed' WHEN n_boxes = 0 THEN 'no_tv' ELSE 'not_in_catalog' END"
    joined = salted_join(
        labelled_urls.selectExpr("*", image_id_expr), box_counts, ["image_id"], "left"
    )
    return joined.selectExpr("source_url", "image_id", f"{verdict_expr} AS verdict")
