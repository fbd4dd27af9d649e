"""Jobs that load, export, merge and audit metadata records."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.operators.dedup import last_per_key
from hearthset.operators.records import (
    find_filename_collisions,
    find_shared_urls,
    count_by_source,
    deduplicate_records,
)
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.keyed_table import KeyedTable
from hearthset.sources.metadata import parse_csv_files, parse_files, parse_json_files
from hearthset.sources.schemas import RECORD_FIELDS
from hearthset.sources.tables import read_table
from hearthset.workspace import run_concurrently

_RECORD_KEY = ("source", "source_url")


def read_metadata_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load incoming JSON metadata into the record schema; invalid files and records are quarantined."""
    parsed = parse_json_files(_delivered(spark, data_dir))
    valid_records = DatasetFolder(spark, output_dir).save_checked(
        "metadata/delivered_json", parsed
    )
    return valid_records.select("file_id", "pos", *RECORD_FIELDS)


def read_metadata_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load incoming CSV metadata into the record schema by header name; invalid records are quarantined."""
    parsed = parse_csv_files(_delivered(spark, data_dir))
    valid_records = DatasetFolder(spark, output_dir).save_checked(
        "metadata/delivered_csv", parsed
    )
    return valid_records.select("file_id", *RECORD_FIELDS)


def union_metadata_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union all incoming metadata files into one table without deduplicating."""
    records = _load_delivered(DatasetFolder(spark, output_dir), data_dir)
    return records.select("file_id", "file_format", *RECORD_FIELDS)


def export_metadata_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all records as JSON Lines and return them as read back; the round trip is lossless."""
    records = read_table(spark, data_dir, "photo_records").drop("run_id")
    return DatasetFolder(spark, output_dir).save_json("metadata/json", records)


def export_metadata_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all records as CSV for spreadsheets and return them as read back; empty strings become null."""
    records = read_table(spark, data_dir, "photo_records").drop("run_id")
    return DatasetFolder(spark, output_dir).save_csv("metadata/csv", records)


def upsert_metadata(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming metadata into a table with one current record per source and URL.

    The table in ``output_dir`` is seeded from ``photo_records``, and the latest incoming record takes precedence.
    ``origin`` indicates whether a record was 'kept', 'updated' or 'inserted' since the initial load.
    """
    dataset = DatasetFolder(spark, output_dir)
    records = read_table(spark, data_dir, "photo_records")
    initial = _get_latest_records(
        records, "named_struct('stage', 0, 'id', record_id, 'pos', 0)"
    )
    table = KeyedTable(
        spark, dataset.path("metadata/merged"), initial.schema, _RECORD_KEY
    )
    incoming, _ = run_concurrently(
        spark,
        lambda: _load_delivered(dataset, data_dir),
        lambda: table.start_with(initial),
    )
    table.upsert(
        _get_latest_records(
            incoming, "named_struct('stage', 1, 'id', file_id, 'pos', pos)"
        ),
        ["arrival"],
    )
    merged = last_per_key(
        table.history(), _RECORD_KEY, ["version"], "min(version) AS first_version"
    )
    origin_expr = "CASE WHEN version = 0 THEN 'kept' WHEN first_version = 0 THEN 'updated' ELSE 'inserted' END"
    return merged.selectExpr(*RECORD_FIELDS, f"{origin_expr} AS origin")


def drop_reemitted_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate records re-emitted by a run, save the result, and return each record with its copy count."""
    deduplicated = deduplicate_records(read_table(spark, data_dir, "photo_records"))
    stored = DatasetFolder(spark, output_dir).save("metadata/repaired", deduplicated)
    return stored.select(
        "record_id", "run_id", "filename", "source_url", "source", "n_copies"
    )


def counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count per source, along with the total."""
    return count_by_source(read_table(spark, data_dir, "photo_records"))


def filename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct URLs that share a filename. Filenames use a 32-bit hash, so large datasets have collisions."""
    return find_filename_collisions(read_table(spark, data_dir, "photo_records"))


def urls_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images stored more than once because multiple sources collected the same URL."""
    return find_shared_urls(read_table(spark, data_dir, "photo_records"))


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metadata_files", missing_ok=True)


def _load_delivered(dataset: DatasetFolder, data_dir: str) -> DataFrame:
    return dataset.save_checked(
        "metadata/delivered", parse_files(_delivered(dataset.spark, data_dir))
    )


def _get_latest_records(records: DataFrame, arrival_expr: str) -> DataFrame:
    """Return the latest record per key by ``arrival_expr``, which sorts incoming records after the initial load."""
    keyed_records = records.selectExpr(
        *RECORD_FIELDS, f"{arrival_expr} AS arrival"
    ).fillna({"source": "unknown"})
    return last_per_key(keyed_records, _RECORD_KEY, ["arrival"])
