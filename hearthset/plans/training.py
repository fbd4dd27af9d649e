"""Jobs that build an object detection training dataset from labelled images."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.operators import annotations, detection
from hearthset.operators.places import with_row_locations
from hearthset.operators.splitting import (
    SPLITS,
    STRATA,
    extend_split,
    assign_groups_and_strata,
    split_counts,
    split_groups,
)
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.exports import FileExport
from hearthset.sources.folders import with_file_content
from hearthset.sources.tables import read_table
from hearthset.workspace import (
    materialize,
    materialize_with_count,
    qualify_path,
    run_concurrently,
    write_text,
)

VALIDATION_SHARE = 0.2
SPLIT_SEED = 42


def split_train_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    validation_share: float = VALIDATION_SHARE,
    seed: int = SPLIT_SEED,
    earlier_dir: str | None = None,
) -> DataFrame:
    """Split the collected images into training and validation sets, stratified by label.

    Images that share a URL, filename or listing, directly or transitively, are assigned to the same split, so
    that no room leaks from training into validation. Assignments are saved to ``splits`` and their counts to
    ``reports/split_counts``. The result is deterministic for a given seed and input data.

    If ``earlier_dir`` points to a previous split's output, images keep their assignments so that training can
    continue. Validation images that new records link to training are listed in ``reports/moved_to_training``.
    """
    dataset = DatasetFolder(spark, output_dir)
    if earlier_dir and qualify_path(spark, earlier_dir) == qualify_path(
        spark, dataset.root
    ):
        raise ValueError(
            "write to a new folder; a stop while replacing the earlier split would lose it"
        )
    files = assign_groups_and_strata(
        read_table(spark, data_dir, "photo_records"), _load_labels(spark, data_dir)
    )
    if earlier_dir:
        previous_splits = spark.read.schema("filename string, split string").parquet(
            f"{earlier_dir}/splits"
        )
        files = materialize(
            extend_split(files, previous_splits, STRATA, validation_share, seed)
        )
        dataset.report(
            "moved_to_training",
            files.filter("split != earlier_split").select("filename", "group_name"),
        )
        files = files.drop("earlier_split")
    else:
        files = split_groups(files, STRATA, validation_share, seed)
    splits = dataset.save("splits", files, split_by="split")
    dataset.report("split_counts", split_counts(splits))
    return splits


def export_detection_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    validation_share: float = VALIDATION_SHARE,
    seed: int = SPLIT_SEED,
    earlier_dir: str | None = None,
) -> DataFrame:
    """Export the labelled images and their bounding boxes as a training dataset for a TV and fireplace detector.

    ``data.yaml`` is written last and points to the folders of the completed export. Labels that are invalid or
    lack a valid image are listed in ``reports/labels_left_out``. Returns each label's outcome and, for exported
    labels, the bounding boxes and image checksum as read back from the files. Accepts the same options as
    ``split_train_validation``.
    """
    dataset = DatasetFolder(spark, output_dir)
    records = read_table(spark, data_dir, "photo_records")
    fetches = with_row_locations(read_table(spark, data_dir, "image_fetches"))
    options = {
        "output_dir": dataset.root,
        "validation_share": validation_share,
        "seed": seed,
    }
    splits, examples = run_concurrently(
        spark,
        lambda: split_train_validation(
            spark, data_dir, earlier_dir=earlier_dir, **options
        ).select("filename", "split"),
        lambda: materialize(
            detection.build_examples(_load_labels(spark, data_dir), records, fetches)
        ),
    )
    excluded = examples.filter("outcome != 'exported'").select(
        "filename", "row_id", "url", "outcome", "reason"
    )
    excluded = dataset.report("labels_left_out", excluded)
    exported = examples.filter("outcome = 'exported'").join(
        splits.hint("merge"), "filename"
    )
    pairs, n_pairs = materialize_with_count(detection.with_paths(exported))

    export = FileExport(
        dataset,
        "detection",
        [f"{kind}/{split}/" for kind in ("images", "labels") for split in SPLITS],
    )
    version_dir, files = export.publish(
        detection.plan_export_files(pairs),
        lambda missing: detection.load_file_contents(missing, fetches),
    )
    write_text(spark, dataset.path("data.yaml"), detection.description(version_dir))

    checksums = files.selectExpr("path AS image_path", "content_md5").hint("merge")
    written = pairs.select(
        "filename", "outcome", "split", "image_path", "label_path"
    ).join(checksums, "image_path")
    written = with_file_content(
        written, dataset.path(version_dir), "label_path", n_pairs
    )
    written = written.selectExpr(
        "filename",
        "outcome",
        "split",
        *detection.parse_label_boxes("string(content)"),
        "content_md5",
    )
    return written.unionByName(
        excluded.select("filename", "outcome"), allowMissingColumns=True
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations.labels(
        read_table(spark, data_dir, "annotation_rows", missing_ok=True)
    )
