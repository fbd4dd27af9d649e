"""Paginated listing of arbitrarily large folders.

Spark's built-in listing collects all entries on the driver and skips empty files and names starting
with ``_`` or ``.``. Here, no process holds more than one page in memory.

Mounted folders are listed on the executors. Scanning names is sequential but cheap, so each folder
or subfolder has one reader; the expensive ``stat`` calls are distributed across the cluster. Other stores
return names and sizes together, in pages that only the Hadoop client can request. Each page is written
directly to a scratch table.
"""

import os
import stat
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import quoted_list
from hearthset.workspace import (
    exists,
    list_folder_entries,
    materialize_with_count,
    qualify_path,
    read_if_present,
    create_scratch_folder,
    ship_package,
)

ENTRIES_PER_PAGE = 10_000

_ENTRY_SCHEMA = (
    "file_name string, is_folder boolean, length bigint, modified_at timestamp"
)
_ENTRY_TYPE = pa.struct(
    {
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)

# (path relative to the listed folder, is_folder, size in bytes, modification time in epoch microseconds)
Entry = tuple[str, bool, int, int]


def list_files(
    spark: SparkSession, folder: str, within: Sequence[str] = ("",), depth: int = 0
) -> DataFrame:
    """Return a materialized listing of file_name, length and modified_at, empty if the folder is missing.

    ``within`` specifies subfolders, each with a trailing "/", to list instead of the folder itself. The listing
    recurses up to ``depth`` levels below them. ``file_name`` is always relative to ``folder``.
    """
    address = qualify_path(spark, folder)
    if address.startswith("file:"):
        entries_df = _list_distributed(
            spark, address.removeprefix("file:"), within, depth
        )
    else:
        entries_df = _list_from_store(spark, address, within, depth)
    return entries_df.filter("NOT is_folder").drop("is_folder")


def name_pages(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pages of ``file_name`` values for the direct children of each ``subfolder`` of a mounted folder."""
    for subfolder in (
        name for batch in batches for name in batch["subfolder"].to_pylist()
    ):
        with suppress(FileNotFoundError), os.scandir(f"{root}/{subfolder}") as entries:
            for page in batched(
                (subfolder + entry.name for entry in entries), ENTRIES_PER_PAGE
            ):
                yield pa.record_batch({"file_name": page})


def _list_distributed(
    spark: SparkSession, root: str, within: Sequence[str], depth: int
) -> DataFrame:
    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(
                list(_stat_mounted_entries(root, batch["file_name"].to_pylist()))
            )
            for batch in batches
        )

    ship_package(spark)
    n_partitions = spark.sparkContext.defaultParallelism
    level_dfs = []
    subfolders_df = spark.range(0, len(within), 1, len(within))
    subfolders_df = subfolders_df.selectExpr(
        f"array({quoted_list(within)})[id] AS subfolder"
    )
    for _ in range(depth + 1):
        names_df = subfolders_df.mapInArrow(
            partial(name_pages, root), "file_name string"
        ).repartition(n_partitions, "file_name")
        entries_df, n_subfolders = materialize_with_count(
            names_df.mapInArrow(stat_batches, _ENTRY_SCHEMA), "is_folder"
        )
        level_dfs.append(entries_df)
        if n_subfolders == 0:
            break
        subfolders_df = entries_df.filter("is_folder").selectExpr(
            "concat(file_name, '/') AS subfolder"
        )
        subfolders_df = subfolders_df.repartition(n_partitions, "subfolder")
    return reduce(DataFrame.union, level_dfs)


def _stat_mounted_entries(root: str, names: Sequence[str]) -> Iterator[Entry]:
    """Stat each entry, following symlinks and skipping entries deleted since they were listed."""
    for name in names:
        with suppress(FileNotFoundError):
            file_stat = os.stat(f"{root}/{name}")
            if stat.S_ISDIR(file_stat.st_mode) or stat.S_ISREG(file_stat.st_mode):
                yield name, stat.S_ISDIR(
                    file_stat.st_mode
                ), file_stat.st_size, file_stat.st_mtime_ns // 1000


def _list_from_store(
    spark: SparkSession, address: str, within: Sequence[str], depth: int
) -> DataFrame:
    def walk(subfolder: str, remaining_depth: int) -> Iterator[Entry]:
        for name, is_folder, length, mtime_ms in list_folder_entries(
            spark, f"{address}/{subfolder}"
        ):
            yield subfolder + name, is_folder, length, 1000 * mtime_ms
            if is_folder and remaining_depth:
                yield from walk(f"{subfolder}{name}/", remaining_depth - 1)

    path = f"{create_scratch_folder(spark)}/entries"
    existing_subfolders = [
        subfolder for subfolder in within if exists(spark, f"{address}/{subfolder}")
    ]
    for page in batched(
        (
            entry
            for subfolder in existing_subfolders
            for entry in walk(subfolder, depth)
        ),
        ENTRIES_PER_PAGE,
    ):
        spark.createDataFrame(pa.table(_to_record_batch(page))).coalesce(
            1
        ).write.parquet(path, mode="append")
    return read_if_present(spark, path, _ENTRY_SCHEMA)


def _to_record_batch(entries: Sequence[Entry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_TYPE))
