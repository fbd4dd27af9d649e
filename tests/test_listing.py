"""Tests for paginated directory listing."""

import os
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from hearthset.plans.folder import scan_image_folder
from hearthset.sources import listing
from tests.support import assert_same_rows, at, collect_rows

SIZES = {
    "a.jpg": 3,
    "_x.jpg": 1,
    ".hidden": 2,
    "empty é%41.png": 0,
    "sub/b.jpg": 4,
    "sub/_deep/c.jpg": 5,
    "t/d.txt": 6,
}


@pytest.fixture
def tree(tmp_path):
    for name, size in SIZES.items():
        file = Path(tmp_path, "tree", name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(bytes(size))
        os.utime(file, (at(size).timestamp(),) * 2)
    return f"{tmp_path}/tree"


@pytest.fixture(params=["mounted", "store"])
def address(request, spark, tree, tmp_path, monkeypatch):
    """Return the test directory as a local path, or as a ViewFS URI that only the Hadoop client can open."""
    if request.param == "mounted":
        return tree
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 3)
    mount_table = f"store{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", f"file://{tmp_path}"
    )
    return f"viewfs://{mount_table}/in/tree"


def test_lists_files_to_given_depth(spark, address):
    for depth in (0, 1, 9):
        expected = [
            (name, size, at(size))
            for name, size in SIZES.items()
            if name.count("/") <= depth
        ]
        assert_same_rows(listing.list_files(spark, address, depth=depth), expected)
    subfolder_files_df = listing.list_files(spark, address, ["t/", "missing/", "sub/"])
    assert_same_rows(
        subfolder_files_df.select("file_name"), [("t/d.txt",), ("sub/b.jpg",)]
    )
    assert_same_rows(listing.list_files(spark, f"{address}/missing"), [])


def test_scan_reads_subfolders_and_skips_broken_symlinks(spark, tree):
    Path(tree, "dangling.jpg").symlink_to("nowhere")
    scanned_df = scan_image_folder(spark, tree, pattern="[!a]*.jpg", depth=2).select(
        "file_name", "size_bytes"
    )
    assert_same_rows(
        scanned_df, [("_x.jpg", 1), ("sub/b.jpg", 4), ("sub/_deep/c.jpg", 5)]
    )


def test_large_folder_listing_is_paginated_and_parallelized(
    spark, tmp_path, monkeypatch
):
    for i in range(20_000):
        Path(tmp_path, f"{i:0100d}.jpg").touch()
    rows_per_task = collect_rows(
        listing.list_files(spark, str(tmp_path)).groupBy("_metadata.file_name").count()
    )
    assert (
        sum(n for _, n in rows_per_task) == 20_000
        and len(rows_per_task) == spark.sparkContext.defaultParallelism
    )

    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 200)
    pages = listing.name_pages(
        str(tmp_path), iter([pa.record_batch({"subfolder": [""]})])
    )
    tracemalloc.start()
    page_sizes = [page.num_rows for page in pages]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert page_sizes == [200] * 100 and peak_bytes < 200_000
