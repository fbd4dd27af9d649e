"""Tests for jobs that read from or write to folders of plain files."""

from pathlib import Path

from hearthset.plans import annotations, catalog, collectors, datasets, folder, metadata
from tests.brute_force import BruteForce, path_name
from tests.odd_tables import VALID_JPEG, TABLE_BUILDERS, fetch_row
from tests.support import assert_same_rows, append_table_file, collect_rows


def write_files(root, files):
    for name, content in files:
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def test_image_folder_scan_detects_format_from_content(spark, odd, inbox):
    files = {f"picture {f.fetch_id} é%41.jpg": f for f in odd.fetches if f.content}
    write_files(inbox, [(name, f.content) for name, f in files.items()])
    expected = [
        (name, f.size, f.format, f.width, f.height) for name, f in files.items()
    ]
    assert_same_rows(folder.scan_image_folder(spark, inbox), expected)
    assert_same_rows(folder.scan_image_folder(spark, f"{inbox}/missing"), [])


def test_reads_catalog_and_metadata_from_plain_files(spark, odd, inbox):
    for table in ("catalog_files", "metadata_files"):
        write_files(
            Path(inbox, table),
            [
                (path, body.encode("utf-8-sig"))
                for _, path, body in TABLE_BUILDERS[table]()
            ],
        )
    assert_same_rows(catalog.catalog_tv_images(spark, inbox), odd.catalog_tv_images())
    union_df = metadata.union_metadata_files(spark, inbox).drop("file_id")
    assert_same_rows(union_df, [row[1:] for row in odd.union_metadata_files()])


def test_folder_stats_for_files_on_disk(spark, inbox):
    sizes = {
        "coco_tv_a.jpg": 1024,
        "coco_b.png": 1024,
        "zillow.jpg": 2048,
        "pexels_c.webp": 9,
    }
    write_files(
        Path(inbox, "images"), [(name, bytes(size)) for name, size in sizes.items()]
    )
    expected = [("coco", 2, 2**-19, 3, 2**-18), ("zillow.jpg", 1, 2**-19, 3, 2**-18)]
    assert_same_rows(folder.folder_stats(spark, inbox), expected)
    assert (
        folder.folder_stats(spark, inbox, extensions=["webp"]).first().source
        == "pexels"
    )


def test_empty_and_hidden_files_are_scanned_counted_and_audited(spark, inbox):
    files = {
        "a_1.jpg": b"",
        "a_2.jpg": VALID_JPEG,
        "_3.jpg": VALID_JPEG,
        ".4.png": b"x",
    }
    write_files(Path(inbox, "images"), [*files.items(), ("sub/a_5.jpg", VALID_JPEG)])
    append_table_file(inbox, "photo_records", [{"filename": name} for name in files])
    expected = [
        ("a_1.jpg", 0, "other", None),
        ("a_2.jpg", 6000, "jpeg", 800),
        ("_3.jpg", 6000, "jpeg", 800),
    ]
    assert_same_rows(
        folder.scan_image_folder(spark, f"{inbox}/images", pattern="*.{jpg,gif}").drop(
            "height"
        ),
        expected,
    )
    assert_same_rows(
        folder.folder_stats(spark, inbox).select("source", "n_images"),
        [("a", 2), ("", 1), (".4.png", 1)],
    )
    assert_same_rows(
        folder.metadata_file_audit(spark, inbox), [("a_1.jpg", "empty_file", 1, 0)]
    )


def test_unpacks_store_into_output_folder_with_escaped_filenames(spark, odd, out):
    records = collect_rows(
        collectors.collect_gallery_photos(spark, odd.data_dir, output_dir=out)
    )
    assert any("/" in filename for filename, *_ in records)
    for _ in range(2):
        files_df = folder.unpack_image_store(
            spark, f"{out}/pictures", output_dir=out, slash="%2F"
        )
        assert files_df.count() == len(records)
    written = {file.name: file.read_bytes() for file in Path(out, "images").iterdir()}
    assert written == {
        name.replace("/", "%2F"): odd.strict[url].content for name, url, *_ in records
    }


def test_export_preserves_valid_filenames_and_reports_unwritable_ones(
    spark, inbox, out
):
    writable = ["", ".dot", "a b\\%41*", "é" * 121]
    unwritable = ["../up", "nul\0", "é" * 122]
    append_table_file(
        inbox,
        "image_fetches",
        [
            fetch_row(n, "u", 0, source=name)
            for n, name in enumerate(writable + unwritable)
        ],
    )
    assert_same_rows(
        folder.export_image_files(spark, inbox, output_dir=out),
        BruteForce(inbox).export_image_files(),
    )
    written = {file.name: file.read_bytes() for file in Path(out, "images").iterdir()}
    assert written == {path_name(source, "u"): VALID_JPEG for source in writable}
    report_df = spark.read.parquet(f"{out}/reports/unwritable_names").select("filename")
    assert_same_rows(report_df, [(path_name(source, "u"),) for source in unwritable])


def test_end_to_end_collection_curation_and_annotation(spark, odd, out):
    records = collect_rows(
        datasets.collect_api_dataset(spark, odd.data_dir, output_dir=out)
    )
    first, second, *others = [filename for filename, *_ in records]
    assert datasets.curate_dataset(spark, out, output_dir=out).first()[:2] == (
        len(others) + 2,
        2,
    )
    assert (
        annotations.annotation_sheet(spark, out, output_dir=out).count()
        == len(others) + 2
    )

    sheet_csv = (
        "quality_score,filename,tv_present,fireplace_present,tv_bbox,room_type\r\n"
        f"2,{first},FALSE,FALSE,,office\r\n"
        f'4,{first},TRUE,FALSE,"1,2,3,4",Den\r\n'
        f"5,{second},TRUE,FALSE,1,2,3,4,quotes forgotten\r\n"
    )
    write_files(out, [("annotations/filled/monday.csv", sheet_csv.encode())])
    labels_df = annotations.merge_annotations(spark, out, output_dir=out)
    assert_same_rows(
        labels_df.drop("row_id"), [(first, True, False, [1, 2, 3, 4], None, "den", 4)]
    )
    assert_same_rows(
        annotations.check_annotations(spark, out).select("problem"),
        [("bad_score",), ("bad_tv_bbox",)],
    )
    assert_same_rows(
        annotations.annotation_sheet(spark, out).select("filename"),
        zip([second, *others]),
    )
