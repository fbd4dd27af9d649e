"""Recovery of files missing from a dataset's image folder."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import exprs, quoted_list
from hearthset.operators.dedup import last_per_key
from hearthset.operators.inventory import get_current_images, reconcile
from hearthset.operators.joins import salted_join, prefilter_by_keys
from hearthset.operators.places import (
    ROW_LOCATION,
    filter_by_locations,
    with_row_locations,
)
from hearthset.operators.validation import (
    FETCH_ORDER,
    LOOSE_LIMITS,
    STRICT_LIMITS,
    measure,
)
from hearthset.sources.api import API_SOURCES
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.schemas import RECORD_FIELDS
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize, run_concurrently

# Sources whose images only need to meet the loose validation thresholds.
_LOOSE_SOURCES = (*API_SOURCES, "zillow")

_COLLECTION = "restored"


def restore_missing_images(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Restore recorded images whose files are missing or empty from landed downloads, and queue the rest.

    Each file is restored from the earliest download of its latest record's URL that meets its source's thresholds.
    The content is added to the ``restored`` collection; other images and the metadata are unchanged.
    URLs of files that remain 'rejected' or 'not_fetched' are saved to ``restore_queue``, as input for ``download``.
    """
    dataset = DatasetFolder(spark, output_dir)
    fetches = with_row_locations(read_table(spark, data_dir, "image_fetches"))
    missing_images = materialize(
        _with_downloads(materialize(_find_lost_records(spark, data_dir)), fetches)
    )
    already_restored = dataset.images(_COLLECTION).select("filename", "fetch_id")
    to_restore = materialize(
        missing_images.filter("outcome = 'restored'").join(
            already_restored, ["filename", "fetch_id"], "anti"
        )
    )
    images = salted_join(
        to_restore.hint("shuffle_hash"),
        filter_by_locations(fetches, to_restore).select(*ROW_LOCATION, "content"),
        ROW_LOCATION,
    ).selectExpr(
        *RECORD_FIELDS,
        "fetch_id",
        "size_bytes",
        "width",
        "height",
        "content",
        "'accepted' AS outcome",
    )
    to_download = missing_images.filter("outcome != 'restored'").selectExpr(
        "source", "source_url AS url"
    )
    queue = to_download.groupBy("url").agg(
        *exprs("coalesce(min(source), 'unknown') AS source")
    )
    run_concurrently(
        spark,
        lambda: dataset.add_pictures(_COLLECTION, images),
        lambda: dataset.save("restore_queue", queue),
    )
    content_stats = dataset.images(_COLLECTION).selectExpr(
        "filename",
        "fetch_id",
        "bigint(length(content)) AS size_bytes",
        "md5(content) AS content_md5",
    )
    report = missing_images.drop("size_bytes").join(
        content_stats.hint("merge"), ["filename", "fetch_id"], "left"
    )
    return report.select(
        "filename",
        "problem",
        "source_url",
        "outcome",
        "fetch_id",
        "size_bytes",
        "content_md5",
    )


def _find_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each missing or empty file, with the reason in ``problem``."""
    records = read_table(spark, data_dir, "photo_records")
    mismatches = reconcile(
        records, get_current_images(read_table(spark, data_dir, "stored_files"))
    )
    missing_images = mismatches.filter("problem != 'no_record'").select(
        "filename", "problem"
    )
    return last_per_key(records, ["filename"], ["record_id"]).join(
        missing_images, "filename"
    )


def _with_downloads(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each record's ``outcome``, plus the metadata and row location of the download that can restore it."""
    attempts = measure(
        prefilter_by_keys(
            fetches.withColumnRenamed("url", "source_url"), records, ["source_url"]
        )
    )
    download_struct = (
        f"struct({', '.join([*FETCH_ORDER, *ROW_LOCATION])}, size_bytes, width, height)"
    )
    earliest_downloads = attempts.groupBy("source_url").agg(
        *exprs(
            f"min(IF({STRICT_LIMITS.passed}, {download_struct}, NULL)) AS strict",
            f"min(IF({LOOSE_LIMITS.passed}, {download_struct}, NULL)) AS loose",
            "true AS was_fetched",
        )
    )
    outcome_expr = "CASE WHEN best IS NOT NULL THEN 'restored' WHEN was_fetched THEN 'rejected' ELSE 'not_fetched' END"
    return (
        salted_join(records, earliest_downloads, ["source_url"], "left")
        .selectExpr(
            "*", f"IF(source IN ({quoted_list(_LOOSE_SOURCES)}), loose, strict) AS best"
        )
        .selectExpr(*records.columns, f"{outcome_expr} AS outcome", "best.*")
    )
