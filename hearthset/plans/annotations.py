"""Manual annotation jobs: generate sheets, validate them, merge labels and track progress."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import quoted
from hearthset.operators import annotations
from hearthset.operators.dedup import last_per_key
from hearthset.operators.joins import salted_join
from hearthset.sites import SITES, Sites
from hearthset.sources.catalog import get_annotated_objects, image_url_sql
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.keyed_table import KeyedTable
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize, run_concurrently


def annotation_sheet(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the annotation template and a CSV sheet with a blank row for each unlabelled image."""
    dataset = DatasetFolder(spark, output_dir)
    records, annotation_rows = _read_records_and_annotations(spark, data_dir)
    blank_sheet = annotations.build_blank_sheet(
        annotations.find_unlabelled_files(records, annotation_rows)
    )
    sheet, _ = run_concurrently(
        spark,
        lambda: dataset.save_csv("annotations/sheet", blank_sheet),
        lambda: dataset.save_csv(
            "annotations/template", annotations.build_template_sheet(spark)
        ),
    )
    return sheet.fillna("")


def prefill_catalog_annotations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sites: Sites = SITES,
) -> DataFrame:
    """Write a CSV sheet for the collected catalog images, prefilled with the catalog's TV and fireplace boxes.

    Each filename resolves to the URL of its latest record. A presence flag is null if the catalog does not
    define the category. Unreadable annotation files are skipped.
    """
    records = read_table(spark, data_dir, "photo_records").select(
        "filename", "source_url", "record_id"
    )
    latest_records = last_per_key(records, ["filename"], ["record_id"])
    images = materialize(
        latest_records.filter(f"startswith(source_url, {quoted(sites.catalog_images)})")
    )
    objects = get_annotated_objects(
        read_table(spark, data_dir, "catalog_files"), annotations.TARGETS
    )
    matched = salted_join(
        images,
        objects.selectExpr("*", f"{image_url_sql('image_id', sites)} AS source_url"),
        ["source_url"],
    )
    label_cols = [
        f"{target}_{suffix}"
        for suffix in ("present", "box")
        for target in annotations.TARGETS
    ]
    catalog_labels = materialize(matched.select("filename", "image_id", *label_cols))
    DatasetFolder(spark, output_dir).save_csv(
        "annotations/prefilled", annotations.build_prefilled_sheet(catalog_labels)
    )
    return catalog_labels


def check_annotations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that are malformed, inconsistent or match no collected file; return one row per problem."""
    records, annotation_rows = _read_records_and_annotations(spark, data_dir)
    invalid_rows = DatasetFolder(spark, output_dir).quarantine(
        "annotation_rows", annotations.find_invalid_rows(annotation_rows, records)
    )
    return invalid_rows.selectExpr("row_id", "explode(problems) AS problem")


def merge_annotations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each collected image's latest completed annotation into the label table in ``output_dir``.

    A late-arriving row never overwrites a more recently saved label.
    """
    records, annotation_rows = _read_records_and_annotations(spark, data_dir)
    labels = annotations.labels(annotation_rows).join(
        annotations.get_collected_files(records), "filename"
    )
    path = DatasetFolder(spark, output_dir).path("annotations/labels")
    table = KeyedTable(spark, path, labels.schema, ["filename"])
    table.upsert(labels, annotations.LABEL_ORDER)
    return table.current().drop("saved_at")


def annotation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise labelled image counts, TV and fireplace counts, and image quality per source."""
    return annotations.summarise_progress(
        *_read_records_and_annotations(spark, data_dir)
    )


def _read_records_and_annotations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "photo_records"), read_table(
        spark, data_dir, "annotation_rows", missing_ok=True
    )
