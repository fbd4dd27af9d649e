"""Streaming jobs over writes to the image folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthset.operators.inventory import (
    BYTES_PER_GB,
    COUNTED_EXTENSIONS,
    SOURCE_OF_FILE,
    filter_image_writes,
)
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.keyed_table import KeyedTable
from hearthset.sources.tables import read_table, stream_table
from hearthset.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    get_or_create_state_param,
)
from hearthset.streaming.sizes import CHANGE_SCHEMA, compute_size_changes

FILES_PER_BUCKET = 256


def stream_folder_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    expected_images: int = 250_000,
) -> DataFrame:
    """Incrementally update ``folder_stats`` per source: new files add count and size, overwrites only a size delta.

    File sizes are kept in streaming state. The first call derives the bucket count from ``expected_images`` or the
    number of existing writes, whichever is larger. If the folder outgrows this, updates slow down but stay correct.
    """
    dataset = DatasetFolder(spark, output_dir)
    writes_df = filter_image_writes(
        stream_table(spark, data_dir, "stored_files", files_per_batch),
        COUNTED_EXTENSIONS,
    )

    def estimate_bucket_count() -> int:
        return (
            max(expected_images, read_table(spark, data_dir, "stored_files").count())
            // FILES_PER_BUCKET
            + 1
        )

    n_buckets = get_or_create_state_param(
        dataset, "folder_stats_buckets", estimate_bucket_count
    )
    changes_df = compute_size_changes(
        writes_df.selectExpr("*", f"{SOURCE_OF_FILE} AS source"), n_buckets
    )
    totals_table = KeyedTable(
        spark,
        dataset.path("folder_stats"),
        StructType.fromDDL(CHANGE_SCHEMA),
        ["source"],
    )
    for_each_batch(changes_df, dataset, "folder_stats", totals_table.add)
    return totals_table.current().selectExpr(
        "source", "n_images", f"n_bytes / {BYTES_PER_GB} AS size_gb"
    )
