"""End-to-end pipelines that turn landed input into a dataset folder of images, metadata and reports."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.text import CAPTION, contains_any_keyword
from hearthset.operators import annotations, inventory, wanted
from hearthset.operators.collecting import expand_to_list_entries
from hearthset.operators.dedup import last_per_key, exclude_recorded
from hearthset.operators.records import count_by_source
from hearthset.operators.validation import LOOSE_LIMITS, STRICT_LIMITS
from hearthset.plans import collectors
from hearthset.plans.catalog import SAMPLE_SEED, SAMPLE_SIZE
from hearthset.sites import SITES, Sites
from hearthset.sources.api import API_SOURCES, extract_photos, parse_responses
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.keyed_table import KeyedTable
from hearthset.sources.pages import extract_gallery_photos
from hearthset.sources.schemas import conform_to_record_schema
from hearthset.sources.tables import read_table
from hearthset.workspace import observe_count, materialize, run_concurrently

log = logging.getLogger(__name__)

KEYLESS_FIELDS = (
    "filename",
    "source_url",
    "source",
    "category",
    "search_term",
    "has_tv",
)


def collect_catalog_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    sites: Sites = SITES,
) -> DataFrame:
    """Build a dataset from a random catalog sample: images, rejected downloads, JSON metadata and counts.

    Sampled images that fail validation are not replaced; use ``download_catalog_until_quota`` for that.
    """
    dataset = DatasetFolder(spark, output_dir)
    sample = wanted.from_catalog_sample(
        read_table(spark, data_dir, "catalog_files"), sample_size, seed, sites
    )
    images = collectors.collect(
        dataset, data_dir, "catalog_sample", sample, STRICT_LIMITS
    )
    records = images.select("filename", "source_url", "source", "category", "fetch_id")
    return publish_json(dataset, records)


def collect_keyless_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sites: Sites = SITES,
) -> DataFrame:
    """Build one dataset from the sources that need no API key: sample list, gallery and TV list.

    Downloads are read once for all three, then each collection is written separately. If a collector fails
    or is interrupted, metadata for the completed collections is written before the error propagates.
    """
    dataset = DatasetFolder(spark, output_dir)
    url_lists = read_table(spark, data_dir, "url_lists")

    def collect_and_publish(**records_by_collection: DataFrame) -> DataFrame:
        completed_dfs = []
        with collectors.matched_together(
            data_dir, records_by_collection, STRICT_LIMITS
        ) as collections:
            try:
                for name, images in collections.items():
                    stored = dataset.store_pictures(name, images)
                    stored = (
                        expand_to_list_entries(
                            wanted.get_list_entries(url_lists, "tv"), stored
                        )
                        if name == "tv_list"
                        else stored
                    )
                    completed_dfs.append(stored.select(*KEYLESS_FIELDS))
            finally:
                metadata = (
                    publish_json(dataset, reduce(DataFrame.union, completed_dfs))
                    if completed_dfs
                    else None
                )
        return metadata

    samples = wanted.from_sample_list(url_lists)
    try:
        photos = extract_gallery_photos(
            read_table(spark, data_dir, "gallery_pages"), sites=sites
        )
        large_photos = materialize(wanted.from_gallery(photos, large=True))
    except Exception:
        collect_and_publish(sample_list=samples)
        raise
    return collect_and_publish(
        sample_list=samples,
        gallery_large=large_photos,
        tv_list=wanted.from_tv_list(url_lists),
    )


def collect_api_dataset(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build one dataset from both APIs: images, CSV metadata, annotation template and statistics.

    If no images are accepted, neither the metadata nor the template is written.
    """
    dataset = DatasetFolder(spark, output_dir)
    images = collectors.collect_from_apis(dataset, data_dir, "apis", API_SOURCES)
    records = images.select(*collectors.API_FIELDS)
    if records.isEmpty():
        log.warning("no pictures were accepted, so no metadata is written")
        return records
    file_sizes = images.select("filename", "size_bytes", "downloaded_at", "fetch_id")
    latest_files = last_per_key(file_sizes, ["filename"], ["downloaded_at", "fetch_id"])
    metadata, *_ = run_concurrently(
        spark,
        lambda: dataset.save_csv("metadata/csv", records),
        lambda: dataset.save_csv(
            "annotations/template", annotations.build_template_sheet(spark)
        ),
        lambda: dataset.report("folder_stats", inventory.stats_by_source(latest_files)),
    )
    return metadata


def resume_api_collection(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Collect from the APIs incrementally and return all metadata records added since the initial load.

    The table in ``output_dir`` is seeded from ``photo_records``. Each run stores its new images first, then
    appends their records in a single commit, so a restart repeats only the uncommitted run.
    """
    dataset = DatasetFolder(spark, output_dir)
    initial_records = conform_to_record_schema(
        read_table(spark, data_dir, "photo_records")
    )
    table = KeyedTable(
        spark,
        dataset.path("metadata/collected"),
        initial_records.schema,
        ["source", "source_url"],
    )
    table.start_with(initial_records)
    version = table.next_version()
    candidates = wanted.from_apis(
        extract_photos(parse_responses(read_table(spark, data_dir, "api_responses")))
    )
    new_records = exclude_recorded(materialize(candidates), table.history())
    images = collectors.collect(
        dataset, data_dir, f"apis_run_{version}", new_records, LOOSE_LIMITS
    )
    table.commit(
        conform_to_record_schema(images.select(*collectors.API_FIELDS)), version
    )
    return table.history().filter("version > 0").select(*collectors.API_FIELDS)


def curate_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    keywords: Sequence[str] = annotations.TARGETS,
) -> DataFrame:
    """Prepare a collected dataset for annotation and return a single-row summary.

    Writes the metadata as CSV, the filenames whose captions contain any of ``keywords``, the
    annotation template and the image folder's statistics. Missing input tables are treated as empty.
    """
    dataset = DatasetFolder(spark, output_dir)
    records = conform_to_record_schema(
        read_table(spark, data_dir, "photo_records", missing_ok=True)
    )
    file_writes = read_table(spark, data_dir, "stored_files", missing_ok=True)
    current_images = inventory.get_current_images(
        file_writes, inventory.COUNTED_EXTENSIONS
    )

    def write_metadata_and_selected_files() -> tuple[int, int]:
        metadata = dataset.save_csv("metadata/csv", records)
        captions, get_record_count = observe_count(
            metadata.selectExpr("filename", f"{CAPTION} AS caption")
        )
        selected, get_selected_count = observe_count(
            captions.filter(contains_any_keyword("caption", keywords)).select(
                "filename"
            )
        )
        dataset.save("selected_files", selected)
        return get_record_count(), get_selected_count()

    (n_records, n_selected), source_stats, _ = run_concurrently(
        spark,
        write_metadata_and_selected_files,
        lambda: dataset.report(
            "folder_stats", inventory.stats_by_source(current_images)
        ),
        lambda: dataset.save_csv(
            "annotations/template", annotations.build_template_sheet(spark)
        ),
    )
    return source_stats.selectExpr(
        f"{n_records}L AS n_records",
        f"{n_selected}L AS n_selected",
        "coalesce(max(total_images), 0) AS total_images",
        "coalesce(max(total_size_gb), 0) AS size_gb",
        "count(*) AS n_sources",
    )


def publish_json(dataset: DatasetFolder, records: DataFrame) -> DataFrame:
    """Overwrite the dataset's JSON metadata and per-source counts, and return the metadata as written."""
    metadata, _ = run_concurrently(
        dataset.spark,
        lambda: dataset.save_json("metadata/json", records),
        lambda: dataset.report("counts_by_source", count_by_source(records)),
    )
    return metadata
