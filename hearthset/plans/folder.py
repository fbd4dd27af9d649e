"""Jobs that inspect and export the image folder and reconcile it with the metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.operators.dedup import last_per_key
from hearthset.operators.inventory import (
    COUNTED_EXTENSIONS,
    get_current_images,
    reconcile,
    stats_by_extension,
    stats_by_source,
    with_source_stats,
)
from hearthset.operators.places import (
    ROW_LOCATION,
    filter_by_locations,
    with_row_locations,
)
from hearthset.operators.validation import measure
from hearthset.plans.downloads import store_accepted_images
from hearthset.sources.dataset import PICTURE_SCHEMA, DatasetFolder
from hearthset.sources.exports import CONTENT_STATS, FileExport
from hearthset.sources.folders import (
    IS_WRITABLE_NAME,
    decode_picture_files,
    read_picture_files,
)
from hearthset.sources.tables import read_table
from hearthset.workspace import observe_count, materialize


def folder_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    extensions: Sequence[str] = COUNTED_EXTENSIONS,
) -> DataFrame:
    """Return the count and size of the images in the image folder, per source and overall."""
    return stats_by_source(
        get_current_images(read_table(spark, data_dir, "stored_files"), extensions)
    )


def folder_stats_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image folder statistics by extension, including the files that ``folder_stats`` excludes."""
    return stats_by_extension(
        get_current_images(read_table(spark, data_dir, "stored_files"))
    )


def metadata_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose file is missing or empty, and orphaned files that have no record."""
    files = get_current_images(read_table(spark, data_dir, "stored_files"))
    return reconcile(read_table(spark, data_dir, "photo_records"), files)


def export_image_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the landed downloads, store the accepted ones, and export them as individual files to ``images``."""
    dataset = DatasetFolder(spark, output_dir)
    store_accepted_images(spark, data_dir, output_dir=dataset.root)
    return unpack_image_store(
        spark, dataset.path("image_store"), output_dir=dataset.root
    )


def unpack_image_store(
    spark: SparkSession,
    store_dir: str,
    *,
    output_dir: str | None = None,
    slash: str = "/",
) -> DataFrame:
    """Export a dataset's ``pictures`` or ``image_store`` as individual files to ``images``, for labelling tools.

    If two URLs map to the same filename, the latest download is written. Invalid filenames are reported in
    ``reports/unwritable_names``; to export those containing "/", pass a replacement string as ``slash``.
    Returns the files as read back, each with the statistics of its source and of the whole folder.

    A rerun writes only missing files. If it would have to delete or modify a file, it writes
    to a new folder under ``editions`` instead; ``manifests/images.json`` points to the current folder.
    """
    dataset = DatasetFolder(spark, output_dir)
    images = with_row_locations(
        spark.read.schema(PICTURE_SCHEMA).parquet(store_dir)
    ).filter("NOT outcome <=> 'rejected'")
    images = images.withColumn(
        "filename", F.replace("filename", F.lit("/"), F.lit(slash))
    )
    images = images.selectExpr("*", "concat('images/', filename) AS path")
    order_columns = ["downloaded_at", "fetch_id"]
    file_metadata = images.selectExpr(
        "filename", "path", *order_columns, *ROW_LOCATION, *CONTENT_STATS
    )
    latest_files = materialize(
        last_per_key(file_metadata, ["filename"], [*order_columns, "content_md5"])
    )
    unwritable, n_unwritable = observe_count(
        latest_files.filter(f"NOT {IS_WRITABLE_NAME}").select("filename", "fetch_id")
    )
    dataset.report("unwritable_names", unwritable)
    export = FileExport(dataset, "images", ["images/"])
    _, files = export.publish(
        latest_files.filter(IS_WRITABLE_NAME),
        lambda missing: filter_by_locations(images, missing),
    )
    files = files.selectExpr(
        "substring_index(path, '/', -1) AS filename", "size_bytes", "content_md5"
    )
    dataset.report_figures(
        "images", n_written=files.count(), n_unwritable=n_unwritable()
    )
    return with_source_stats(files)


def scan_image_folder(
    spark: SparkSession, folder: str, *, pattern: str = "*", depth: int = 0
) -> DataFrame:
    """Return the size, detected format and dimensions of each image file; corrupt files have null dimensions.

    Subfolders are scanned up to ``depth`` levels deep, and their files are identified by path.
    """
    files = measure(read_picture_files(spark, folder, pattern, depth))
    return files.select("file_name", "size_bytes", "format", "width", "height")


def decode_image_folder(
    spark: SparkSession, folder: str, *, pattern: str = "*"
) -> DataFrame:
    """Fully decode each image in a folder. Much slower than a scan, but also detects corrupt pixel data."""
    return decode_picture_files(spark, folder, pattern)
