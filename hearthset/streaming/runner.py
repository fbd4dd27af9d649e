"""Helpers for running a streaming query until all available files are processed."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hearthset.session import SQL_DEFAULTS, temporary_defaults
from hearthset.sources.dataset import DatasetFolder
from hearthset.workspace import is_local, glob_paths, write_text

FILES_PER_BATCH = 10_000

# Deduplication state can outgrow the heap, so use RocksDB unless the session configures another provider.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # State eviction can wait for the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_query_start_lock = threading.Lock()


def for_each_batch(
    stream_df: DataFrame,
    dataset: DatasetFolder,
    name: str,
    batch_handler: Callable[[DataFrame, int], object],
) -> None:
    """Pass each micro-batch's new or updated rows to ``batch_handler``, which must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_handler)
    writer = writer.option(
        "checkpointLocation", dataset.path(f"checkpoints/{name}")
    ).trigger(availableNow=True)
    with _apply_state_defaults(dataset.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_or_create_state_param(
    dataset: DatasetFolder, name: str, default_factory: Callable[[], int]
) -> int:
    """Return a persisted integer that streaming state depends on, initializing it with ``default_factory`` if unset."""
    folder = dataset.path(f"checkpoints/{name}")
    if marker_paths := glob_paths(dataset.spark, f"{folder}/[0-9]*"):
        return int(marker_paths[0].rpartition("/")[2])
    value = default_factory()
    write_text(dataset.spark, f"{folder}/{value}", "")
    return value


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a query starts and copies the session configuration."""
    defaults = SQL_DEFAULTS | STATE_DEFAULTS
    if is_local(spark):
        # Each shuffle partition has its own state store, so the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock, temporary_defaults(spark, defaults):
        yield
