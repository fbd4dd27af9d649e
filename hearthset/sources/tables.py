"""Readers for the landed input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

import logging
import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hearthset.sources.dataset import read_stored_records
from hearthset.sources.folders import read_documents, read_inventory, read_sheets
from hearthset.sources.schemas import SCHEMAS
from hearthset.workspace import empty_frame, exists

log = logging.getLogger(__name__)

# Maps a table name to its fallback folder under ``data_dir`` and that folder's reader.
FOLDER_SOURCES = {
    "annotation_rows": ("annotations/filled", read_sheets),
    "catalog_files": ("catalog_files", read_documents),
    "metadata_files": ("metadata_files", read_documents),
    "photo_records": ("pictures", read_stored_records),
    "stored_files": ("images", read_inventory),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema, falling back to its folder source.

    If neither exists, raise an error, or return an empty DataFrame when ``missing_ok`` is set.
    """
    path = table_path(data_dir, name)
    if not exists(spark, path):
        folder, read_folder = FOLDER_SOURCES.get(name, (None, None))
        if folder and exists(spark, f"{data_dir}/{folder}"):
            return read_folder(spark, f"{data_dir}/{folder}")
        if missing_ok:
            log.info("%s does not exist and counts as empty", path)
            return empty_frame(spark, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_files(spark: SparkSession, name: str, uris: Iterable[str]) -> DataFrame:
    """Read specific files of a table, given their URIs in ``_metadata.file_path`` format."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return spark.read.schema(SCHEMAS[name]).parquet(*escaped_paths)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, processing files in modification time order."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so use a glob to support single-file tables too.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
