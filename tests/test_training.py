"""Tests for the train/validation split and the object detection dataset export."""

import json
import random
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest

from hearthset.operators import balancing
from hearthset.operators.splitting import STRATA, extend_split, split_groups
from hearthset.plans.training import export_detection_dataset, split_train_validation
from tests.brute_force import BruteForce, box, group_by, md5
from tests.support import (
    assert_same_rows,
    at,
    frame,
    jpeg,
    append_table_file,
    png,
    collect_rows,
)


def reference_groups(tables):
    """Yield (filename, group name, stratum) for each file, finding connected components by merging sets."""
    groups = {record.filename: {record.filename} for record in tables.records}
    for field in ("source_url", "property_url"):
        for url, records in group_by(
            tables.records, lambda record, field=field: getattr(record, field)
        ).items():
            merged = (
                set().union(*(groups[record.filename] for record in records))
                if url
                else ()
            )
            groups.update(dict.fromkeys(merged, merged))
    stratum_by_flags = {
        (True, True): "both",
        (True, False): "tv",
        (False, True): "fireplace",
        (False, False): "neither",
    }
    for filename, group in groups.items():
        label = tables.labels.get(filename)
        stratum = (
            stratum_by_flags[bool(label.tv_present), bool(label.fireplace_present)]
            if label
            else "unlabelled"
        )
        yield filename, min(group), stratum


def reference_bbox(bbox_text, width, height):
    x, y, w, h = box(bbox_text) or (0, 0, 0, 0)
    right = min(x + w, width)
    bottom = min(y + h, height)
    if right <= x or bottom <= y:
        return None
    return [
        (x + right) / 2 / width,
        (y + bottom) / 2 / height,
        (right - x) / width,
        (bottom - y) / height,
    ]


def reference_examples(tables, splits):
    for filename, label in tables.labels.items():
        image = tables.loose.get(tables.last_records[filename].source_url)
        objects = [
            (label.tv_present, label.tv_bbox),
            (label.fireplace_present, label.fireplace_bbox),
        ]
        boxes = [
            (
                reference_bbox(bbox_text, image.width, image.height)
                if is_present and image
                else None
            )
            for is_present, bbox_text in objects
        ]
        if image and all(
            is_present is False or bbox for (is_present, _), bbox in zip(objects, boxes)
        ):
            yield filename, "exported", splits[filename], *boxes, md5(image.content)
        else:
            yield filename, (
                "bad_label" if image else "no_picture"
            ), None, None, None, None


def split_deviations(rows, validation_share):
    """Yield (deviation from the target validation count, largest group size) per stratum of (..., group, stratum, split) rows."""
    assert all(
        len({row[-1] for row in group}) == 1
        for group in group_by(rows, lambda row: row[-3]).values()
    )
    for stratum_rows in group_by(rows, lambda row: row[-2]).values():
        n_validation = sum(row[-1] == "validation" for row in stratum_rows)
        yield abs(n_validation - validation_share * len(stratum_rows)), max(
            Counter(row[-3] for row in stratum_rows).values()
        )


def read_files_recursive(root_dir):
    files = (
        file
        for subdir in ("images", "labels")
        for file in Path(root_dir, subdir).rglob("*")
        if file.is_file()
    )
    return {str(file.relative_to(root_dir)): file.read_bytes() for file in files}


def test_split_is_stratified_without_group_leakage(spark, tables, out):
    rows = collect_rows(split_train_validation(spark, tables.data_dir, output_dir=out))
    assert_same_rows([row[:3] for row in rows], reference_groups(tables))
    assert all(
        deviation <= (0.5 if len(rows) > 1000 else 2.5 * max_group_size)
        for deviation, max_group_size in split_deviations(rows, 0.2)
    )
    report_df = spark.read.parquet(f"{out}/reports/split_counts").select(
        "stratum", "split", "n_files"
    )
    assert_same_rows(
        report_df, [(*key, n) for key, n in Counter(row[2:] for row in rows).items()]
    )


def test_split_is_deterministic_per_seed_and_groups_transitively(spark, tmp_path, out):
    chain = [(f"chain{n:03d}", f"u{n // 2}", f"p{(n + 1) // 2}") for n in range(150)]
    edge_cases = [
        ("￿", "same", None),
        ("😀", "same", ""),
        ("blank", "", ""),
        ("empty", "", None),
        ("other", "p1", None),
    ]
    fields = ("filename", "source_url", "property_url")
    records = [
        dict(zip(fields, row))
        for row in [
            *chain,
            *edge_cases,
            *((f"f{n}", f"f{n}", None) for n in range(345)),
        ]
    ]
    append_table_file(tmp_path / "tidy", "photo_records", records)
    for part in (records[::-2], records[::-1], records[:99]):
        append_table_file(tmp_path / "mixed", "photo_records", part)
    baseline_rows = collect_rows(
        split_train_validation(spark, f"{tmp_path}/tidy", output_dir=out)
    )
    assert_same_rows(
        split_train_validation(spark, f"{tmp_path}/mixed", output_dir=out),
        baseline_rows,
    )
    assert {
        name: n for name, n in Counter(row[1] for row in baseline_rows).items() if n > 1
    } == {"chain000": 150, "￿": 2}
    reseeded_rows = collect_rows(
        split_train_validation(spark, f"{tmp_path}/tidy", output_dir=out, seed=7)
    )
    assert set(reseeded_rows) != set(baseline_rows)
    assert [
        Counter(row[3] for row in rows) for rows in (baseline_rows, reseeded_rows)
    ] == [{"train": 400, "validation": 100}] * 2


def test_incremental_split_preserves_previous_assignments(spark, tmp_path, inbox, out):
    def build_records(pairs):
        return [{"filename": filename, "source_url": url} for filename, url in pairs]

    append_table_file(
        inbox,
        "photo_records",
        build_records((f"old{n}", f"old{n}") for n in range(100)),
    )
    previous_splits = {
        row[0]: row[3]
        for row in collect_rows(
            split_train_validation(spark, inbox, output_dir=f"{tmp_path}/first")
        )
    }
    train_files, validation_files = (
        [name for name in sorted(previous_splits) if previous_splits[name] == split]
        for split in ("train", "validation")
    )
    linked_files = [
        ("bridge", train_files[0]),
        ("bridge", validation_files[0]),
        *((f"copy{n}", validation_files[1]) for n in range(19)),
    ]
    append_table_file(
        inbox,
        "photo_records",
        build_records([*linked_files, *((f"new{n}", f"new{n}") for n in range(180))]),
    )

    rows = collect_rows(
        split_train_validation(
            spark, inbox, output_dir=out, seed=7, earlier_dir=f"{tmp_path}/first"
        )
    )
    splits = {row[0]: row[3] for row in rows}
    assert {name: splits[name] for name in previous_splits} == previous_splits | {
        validation_files[0]: "train"
    }
    assert (len(rows), splits["bridge"], splits["copy0"]) == (
        300,
        "train",
        "validation",
    )
    assert [deviation for deviation, _ in split_deviations(rows, 0.2)] == [0]
    assert collect_rows(spark.read.parquet(f"{out}/reports/moved_to_training")) == [
        (validation_files[0], "bridge")
    ]
    with pytest.raises(ValueError, match="new folder"):
        split_train_validation(spark, inbox, output_dir=out, earlier_dir=f"{out}/")


def test_new_files_rebalance_each_stratum_where_possible(spark):
    existing_files = [
        (f"{stratum}{n}", stratum)
        for stratum in ("tv", "both", "neither")
        for n in range(20)
    ]
    new_files = [
        (f"new {stratum}{n}", stratum)
        for stratum, size in (("tv", 30), ("both", 10))
        for n in range(size)
    ]
    previous_splits = [
        (name, "validation" if stratum == "both" else "train")
        for name, stratum in existing_files
    ]
    files_df = frame(
        spark, "filename string, stratum string", existing_files + new_files
    ).selectExpr("*", "filename AS group_name")
    previous_splits_df = frame(
        spark,
        "filename string, split string",
        [*previous_splits, *previous_splits[:5], ("gone", "validation")],
    )
    split_counts_df = (
        extend_split(files_df, previous_splits_df, STRATA, 0.2, 1)
        .groupBy("stratum", "split")
        .count()
    )
    expected_counts = {"tv": (40, 10), "both": (10, 20), "neither": (20,)}
    expected = [
        (stratum, *pair)
        for stratum, sizes in expected_counts.items()
        for pair in zip(("train", "validation"), sizes)
    ]
    assert_same_rows(split_counts_df, expected)


@pytest.mark.parametrize(
    ("share", "block_size"), [(0.2, 2000), (0.37, 25), (0, 25), (1, 25)]
)
def test_groups_with_distinct_profiles_are_balanced_in_blocks(
    spark, monkeypatch, share, block_size
):
    monkeypatch.setattr(balancing, "PROFILES_PER_BLOCK", block_size)
    rng = random.Random(1)
    rows = [
        (f"g{n}", stratum)
        for n in range(600)
        for stratum in STRATA
        for _ in range(rng.randint(1, 7))
    ]
    splits_df = split_groups(
        frame(spark, "group_name string, stratum string", rows), STRATA, share, 3
    )
    assert all(
        deviation <= 2.5 * max_group_size * (0 < share < 1)
        for deviation, max_group_size in split_deviations(
            collect_rows(splits_df), share
        )
    )


def test_flight_phase_preserves_stratum_totals_and_is_unbiased():
    rng = random.Random(2)
    profiles = {
        tuple(rng.choice([0, 0, 1, 2, 30]) for _ in range(4)) for _ in range(25)
    }
    initial_probs = [
        balancing.InclusionProbability(profile, Fraction(rng.randint(1, 4), 5))
        for profile in profiles
    ]
    prob_sums = Counter()
    for seed in range(300):
        updated_probs = balancing.run_flight_phase(initial_probs, seed)
        assert sum(0 < p < 1 for _, p in updated_probs) <= 4 and all(
            0 <= p <= 1 for _, p in updated_probs
        )
        for stratum in range(4):
            assert (
                len(
                    {
                        sum(profile[stratum] * p for profile, p in probs)
                        for probs in (updated_probs, initial_probs)
                    }
                )
                == 1
            )
        prob_sums.update(dict(updated_probs))
    assert all(abs(prob_sums[profile] / 300 - p) < 0.1 for profile, p in initial_probs)


def test_share_greater_than_one_raises(spark):
    with pytest.raises(ValueError, match="share"):
        balancing.sample_balanced(spark.range(1), "id", 20, 0)


def test_export_writes_images_and_bounding_boxes(spark, tables, out):
    rows = collect_rows(
        export_detection_dataset(spark, tables.data_dir, output_dir=out)
    )
    splits_df = spark.read.schema("filename string, split string").parquet(
        f"{out}/splits"
    )
    assert_same_rows(rows, reference_examples(tables, dict(collect_rows(splits_df))))
    files, examples = read_files_recursive(out), []
    for path in (Path(name) for name in files if name.startswith("images/")):
        label_lines = map(
            bytes.split,
            files[f"labels/{path.parent.name}/{path.stem}.txt"].splitlines(),
        )
        boxes = {
            int(class_id): list(map(float, coords)) for class_id, *coords in label_lines
        }
        examples.append(
            (path.parent.name, boxes.get(0), boxes.get(1), md5(files[str(path)]))
        )
    assert_same_rows(examples, [row[2:] for row in rows if row[1] == "exported"])
    assert len(files) == 2 * len(examples)
    expected_yaml = 'train: "images/train"\nval: "images/validation"\nnc: 2\nnames:\n  0: tv\n  1: fireplace\n'
    assert (
        Path(out, "data.yaml").read_text() == expected_yaml
        and Path(out, "images/validation").is_dir()
    )


def test_export_handles_edge_case_filenames_boxes_and_reruns(spark, inbox, out):
    filenames = [
        "a.jpg",
        "a.png",
        "A.jpg",
        "../up/a.jpg",
        "",
        ".",
        "é" * 300,
        "é" * 301,
        "nul\0.jpg",
    ]
    labels = [(name, False, False, "1,1,1,1", None) for name in filenames]
    labels += [
        ("clipped", True, True, "300,100,200,900", "0,0,0.004,30"),
        ("outside", True, False, "400,0,9,9", ""),
    ]
    labels += [
        ("unsure", None, False, "", ""),
        ("endless", False, True, "", f"0,0,{'9' * 400},30"),
    ]
    records = [
        {"record_id": n, "filename": row[0], "source_url": "u"}
        for n, row in enumerate(labels)
    ]
    append_table_file(
        inbox,
        "photo_records",
        [{"record_id": -1, "filename": "a.jpg", "source_url": "gone"}, *records],
    )
    append_table_file(
        inbox,
        "annotation_rows",
        [(n, *row, "", 3, at(0)) for n, row in enumerate(labels)],
    )
    attempts = enumerate([jpeg(800, 600)[:-2], png(400, 300), jpeg(800, 600)])
    append_table_file(
        inbox,
        "image_fetches",
        [
            (n, "flickr", "u", 200, None, content, at(n), at(n))
            for n, content in attempts
        ]
        * 2,
    )

    expected = list(
        reference_examples(BruteForce(inbox), {row[0]: "train" for row in labels})
    )
    assert_same_rows(export_detection_dataset(spark, inbox, output_dir=out), expected)
    files = read_files_recursive(out)
    assert (
        len({Path(name).stem.lower() for name in files})
        == len(files) / 2
        == len(filenames) + 2
    )
    (clipped_label_path,) = Path(out).glob("labels/train/clipped_*.txt")
    assert (
        clipped_label_path.read_text()
        == f"0 0.875 {2 / 3} 0.25 {2 / 3}\n1 0.000005 0.05 0.00001 0.1\n"
    )
    excluded_df = spark.read.parquet(f"{out}/reports/labels_left_out").select(
        "filename", "reason"
    )
    assert_same_rows(
        excluded_df,
        [("outside", "no tv box inside the picture"), ("unsure", "tv flag missing")],
    )

    # Truncate the file to simulate an interrupted write.
    clipped_label_path.write_text("0 0.8")
    assert_same_rows(export_detection_dataset(spark, inbox, output_dir=out), expected)
    assert read_files_recursive(out) == files

    export_detection_dataset(spark, inbox, output_dir=out, validation_share=1)
    assert read_files_recursive(out) == files
    validation_files = {
        name.replace("/train/", "/validation/"): content
        for name, content in files.items()
    }
    assert read_files_recursive(f"{out}/editions/detection-2") == validation_files
    assert (
        f"val: {json.dumps('editions/detection-2/images/validation')}"
        in Path(out, "data.yaml").read_text()
    )
