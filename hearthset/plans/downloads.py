"""Jobs for naming, validating and storing landed downloads, and for diagnosing download failures."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.naming import (
    file_name_from_url_path,
    file_name_from_full_url,
    extract_image_extension,
)
from hearthset.functions.sql import exprs
from hearthset.functions.urls import extract_url_host
from hearthset.operators.collecting import resolve_final_files, with_content
from hearthset.operators.decoding import DecodingLimits, decode
from hearthset.operators.dedup import first_per_key
from hearthset.operators.places import ROW_LOCATION, with_row_locations
from hearthset.operators.validation import (
    FETCH_ORDER,
    LOOSE_LIMITS,
    STRICT_LIMITS,
    get_first_valid_fetches,
    validate_downloads,
    measure,
    summarise_url_outcomes,
    with_validation_results,
)
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize, run_concurrently


def image_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two deterministic filenames per requested URL, one derived from its path and one from the full URL."""
    urls = (
        read_table(spark, data_dir, "image_fetches").select("source", "url").distinct()
    )
    return urls.selectExpr(
        "*",
        f"{file_name_from_url_path('source', 'url')} AS path_name",
        f"{file_name_from_full_url('source', 'url')} AS whole_url_name",
    )


def validate_images_simple(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each download against the strict limits and write the results and messages, partitioned by outcome.

    Unlike the collectors, this accepts WebP images as well as JPEG and PNG.
    """
    validated = _validate_strict(
        read_table(spark, data_dir, "image_fetches"), accepts_webp=True
    ).distinct()
    results = validated.selectExpr(
        "*", "IF(is_valid, 'accepted', 'rejected') AS outcome"
    )
    stored = DatasetFolder(spark, output_dir).save(
        "verdicts", results, split_by="outcome"
    )
    return stored.select(
        "fetch_id", "is_valid", "message", "size_bytes", "width", "height"
    )


def validate_images_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each download against the API collectors' loose limits, flagging WebP as unsupported, not corrupt."""
    validated = validate_downloads(
        read_table(spark, data_dir, "image_fetches"), LOOSE_LIMITS
    )
    select_exprs = (
        "fetch_id",
        "is_valid",
        "format = 'webp' AS is_webp",
        "size_bytes",
        "width",
        "height",
    )
    return validated.selectExpr(*select_exprs).distinct()


def decode_downloaded_images(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    decoding: DecodingLimits = DecodingLimits(),
) -> DataFrame:
    """Fully decode each download and validate the orientation-corrected image against the strict limits.

    This is much slower than ``validate_images_simple``, but it rejects corrupt pixel data and measures rotated
    photos in their display orientation. Accepted and rejected downloads are written to ``decoded_verdicts``.
    """
    return validate_by_decoding(
        read_table(spark, data_dir, "image_fetches"),
        DatasetFolder(spark, output_dir),
        decoding,
    )


def validate_by_decoding(
    fetches: DataFrame,
    dataset: DatasetFolder,
    decoding: DecodingLimits = DecodingLimits(),
    size_col: str = "size_bytes",
) -> DataFrame:
    """Decode and validate downloads from any Parquet scan with ``fetch_id``, ``status`` and ``content`` columns.

    If the content was modified after download, ``size_col`` names the column holding its original size in bytes.
    """
    decoded = decode(with_row_locations(fetches), decoding).selectExpr(
        "* EXCEPT (size_bytes)", f"{size_col} AS size_bytes"
    )
    validated = (
        with_validation_results(decoded, STRICT_LIMITS)
        .drop(*ROW_LOCATION, "content_type", "landed_at")
        .distinct()
    )
    results = validated.selectExpr(
        "*", "IF(is_valid, 'accepted', 'rejected') AS outcome"
    )
    stored = dataset.save("decoded_verdicts", results, split_by="outcome")
    return stored.select(
        "fetch_id", "is_decoded", "width", "height", "brightness", "is_valid", "message"
    )


def store_accepted_images(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store one accepted image per filename, write the rejected downloads and return the stored files' metadata.

    Filename conflicts are resolved on the validation results alone; image content is loaded only afterwards.
    """
    fetches = with_row_locations(read_table(spark, data_dir, "image_fetches"))
    return _store_pictures(
        DatasetFolder(spark, output_dir), fetches, _validate_strict(fetches)
    )


def store_decoded_images(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    decoding: DecodingLimits = DecodingLimits(),
) -> DataFrame:
    """Store only images that decode fully, so that a corrupt file cannot crash a training run.

    Works like ``store_accepted_images`` with the validation of ``decode_downloaded_images``, so a corrupt download
    is replaced by the next valid attempt for its URL. Bytes and dimensions are stored without orientation correction.
    """
    fetches = with_row_locations(read_table(spark, data_dir, "image_fetches"))
    validated = with_validation_results(decode(fetches, decoding), STRICT_LIMITS).drop(
        "content_type", "landed_at"
    )
    return _store_pictures(DatasetFolder(spark, output_dir), fetches, validated)


def _store_pictures(
    dataset: DatasetFolder, fetches: DataFrame, validated: DataFrame
) -> DataFrame:
    validated = materialize(validated)
    stored, _ = run_concurrently(
        dataset.spark,
        lambda: dataset.save(
            "image_store",
            with_content(materialize(resolve_final_files(validated)), fetches),
        ),
        lambda: dataset.save(
            "rejected_downloads",
            validated.filter("NOT is_valid").drop("is_valid", *ROW_LOCATION).distinct(),
        ),
    )
    return stored.selectExpr(
        "filename",
        "source",
        "source_url",
        "fetch_id",
        "bigint(length(content)) AS size_bytes",
        "md5(content) AS content_md5",
    )


def first_accepted_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid download per source and URL, with counts of earlier failures and later duplicates."""
    return get_first_valid_fetches(
        read_table(spark, data_dir, "image_fetches"), ["source", "url"], STRICT_LIMITS
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloads, distinct URLs and bytes per source and validation reason, to show where bandwidth is wasted."""
    validated = _validate_strict(read_table(spark, data_dir, "image_fetches"))
    agg_exprs = exprs(
        "count(*) AS n_fetches",
        "count(DISTINCT url) AS n_urls",
        "sum(size_bytes) AS total_bytes",
    )
    reasons = validated.selectExpr(
        "fetch_id",
        "source",
        "url",
        "size_bytes",
        "split_part(message, ':', 1) AS reason",
    )
    return reasons.distinct().groupBy("source", "reason").agg(*agg_exprs)


def validation_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs per source that pass both strict and loose limits, only the loose limits, or neither."""
    url_outcomes = summarise_url_outcomes(
        read_table(spark, data_dir, "image_fetches"), ["source", "url"]
    )
    agg_exprs = exprs(
        "count(*) AS n_urls",
        "count_if(passes_strict) AS n_both",
        "count_if(passes_loose AND NOT passes_strict) AS n_loose_only",
        "count_if(NOT passes_loose) AS n_neither",
    )
    return url_outcomes.groupBy("source").agg(*agg_exprs)


def extension_format_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted URLs by stored file extension and detected image format, and flag mismatches."""
    valid_fetches = measure(read_table(spark, data_dir, "image_fetches")).filter(
        LOOSE_LIMITS.passed
    )
    first_fetches = first_per_key(
        valid_fetches.select("url", "format", *FETCH_ORDER), ["url"], FETCH_ORDER
    )
    return (
        first_fetches.selectExpr(
            f"{extract_image_extension('url')} AS extension", "format"
        )
        .groupBy("extension", "format")
        .agg(*exprs("count(*) AS n_urls"))
        .selectExpr(
            "*", "IF(extension = 'jpg', 'jpeg', extension) != format AS is_mismatch"
        )
    )


def fetch_errors_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s, other HTTP errors and requests with no response per host, and compute the error rate."""
    fetches = read_table(spark, data_dir, "image_fetches")
    agg_exprs = exprs(
        "count(*) AS n_fetches",
        "count_if(status = 404) AS n_not_found",
        "count_if(status >= 400 AND status != 404) AS n_other_errors",
        "count_if(status IS NULL) AS n_no_response",
    )
    return (
        fetches.selectExpr("fetch_id", f"{extract_url_host('url')} AS host", "status")
        .distinct()
        .groupBy("host")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            "(n_not_found + n_other_errors + n_no_response) / n_fetches AS error_rate",
        )
    )


def _validate_strict(fetches: DataFrame, accepts_webp: bool = False) -> DataFrame:
    """Validate against the strict limits and drop the image content, so redelivered rows are cheap to deduplicate."""
    return validate_downloads(
        fetches, replace(STRICT_LIMITS, accepts_webp=accepts_webp)
    ).drop("content", "content_type", "landed_at")
