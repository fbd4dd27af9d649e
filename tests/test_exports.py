"""Tests for file exports committed through a manifest."""

import json
from pathlib import Path

import pytest

from hearthset.plans import folder
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.exports import CONTENT_STATS, FileExport
from tests.brute_force import md5
from tests.support import assert_same_rows, frame


@pytest.fixture
def publish(spark, out):
    def run(files, load_contents=lambda missing_df: missing_df):
        files_df = frame(
            spark,
            "path string, content binary",
            [(f"f/{name}", data) for name, data in files.items()],
        )
        export = FileExport(DatasetFolder(spark, out), "test", ["f/"])
        edition, manifest_df = export.publish(
            files_df.selectExpr("*", *CONTENT_STATS), load_contents
        )
        assert_same_rows(
            manifest_df,
            [(f"f/{name}", len(data), md5(data)) for name, data in files.items()],
        )
        assert read_folder_files(out, read_manifest(out)["folders"][0]) == files
        return edition

    return run


def read_manifest(out, name="test"):
    return json.loads(Path(out, f"manifests/{name}.json").read_text())


def read_folder_files(*path_parts):
    return {file.name: file.read_bytes() for file in Path(*path_parts).iterdir()}


def test_incremental_export_writes_only_new_and_corrupt_files(spark, publish, out):
    publish({"a": b"1", "_b": b"22", ".c": b""})
    original_mtime = Path(out, "f/a").stat().st_mtime_ns
    # Corrupt the file without changing its size.
    Path(out, "f/_b").write_bytes(b"2x")
    assert publish({"a": b"1", "_b": b"22", ".c": b"", "d": b"4"}) == ""
    assert Path(out, "f/a").stat().st_mtime_ns == original_mtime
    assert read_manifest(out) == {
        "folders": ["f/"],
        "n_files": 4,
        "n_bytes": 4,
        "manifest": "manifests/test/version=1",
    }
    assert spark.read.parquet(f"{out}/manifests/test/version=1").count() == 4


def test_removed_or_changed_files_create_new_edition_and_preserve_previous_ones(
    publish, out
):
    editions = [
        publish(files)
        for files in ({"a": b"1", "b": b"2"}, {"a": b"1"}, {"a": b"9"}, {"a": b"9"})
    ]
    assert editions == ["", "editions/test-2/", "editions/test-3/", "editions/test-3/"]
    assert read_folder_files(out, "f") == {"a": b"1", "b": b"2"} and read_folder_files(
        out, "editions/test-2/f"
    ) == {"a": b"1"}


def test_unmanaged_file_is_not_overwritten_or_added_to_manifest(publish, out):
    Path(out, "f").mkdir(parents=True)
    Path(out, "f/a").write_bytes(b"mine")
    assert publish({"a": b"1"}) == "editions/test-2/"
    assert read_folder_files(out, "f") == {"a": b"mine"}


def test_partial_export_is_not_committed_and_completes_on_retry(publish, out):
    files = {"a": b"111", "b": b"222"}
    with pytest.raises(OSError, match="not committed"):
        publish(
            files,
            lambda missing_df: missing_df.selectExpr(
                "path", "substring(content, 1, 2) AS content"
            ),
        )
    assert not Path(out, "manifests/test.json").exists()
    assert publish(files) == ""


def test_empty_store_exports_no_rows_after_non_empty_export(spark, odd, empty, out):
    assert_same_rows(
        folder.export_image_files(spark, odd.data_dir, output_dir=out),
        odd.export_image_files(),
    )
    previous_files = read_folder_files(out, "images")
    assert_same_rows(
        folder.export_image_files(spark, empty.data_dir, output_dir=out), []
    )
    assert (
        read_folder_files(out, read_manifest(out, "images")["folders"][0]) == {}
        and read_folder_files(out, "images") == previous_files
    )
