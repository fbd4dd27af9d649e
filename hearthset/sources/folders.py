"""Read and write folders of plain files: images, incoming documents and annotation sheets.

Spark's readers skip empty files and names that start with ``_`` or ``.``, and its writers generate
their own file names. Image files are therefore read and written in tasks using PyArrow, which takes its
credentials from the executors' environment.
"""

import re
from collections.abc import Iterator
from fnmatch import translate
from itertools import batched, product

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.functions.times import time_ordered_id
from hearthset.sources.delimited import parse_csv_rows
from hearthset.sources.listing import list_files
from hearthset.sources.schemas import SHEET_FIELDS
from hearthset.workspace import empty_frame, exists, qualify_path, ship_package

# SQL predicate that checks whether ``filename`` is a valid file name.
IS_WRITABLE_NAME = (
    r"(filename NOT RLIKE r'[/\x00]|^\.{0,2}\z' AND octet_length(filename) <= 255)"
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ROW_NUMBER_BITS = 24
_FILES_PER_TASK = 1000
_FILES_PER_BATCH = 64


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI from ``qualify_path``, for use in a task."""
    return fs.FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://"))


def read_picture_files(
    spark: SparkSession, folder: str, pattern: str = "*", depth: int = 0
) -> DataFrame:
    """Read file_name, length, modified_at and content for the files in a folder; empty if it is missing.

    ``pattern`` is a glob such as ``*.{jpg,png}``. Files in subfolders are included up to ``depth``, and are
    named by their relative path. Files are opened only if ``content`` is selected.
    """
    alternatives = [
        part.split(",") if i % 2 else [part]
        for i, part in enumerate(re.split(r"\{(.*?)\}", pattern))
    ]
    regex = "|".join(translate("".join(parts)) for parts in product(*alternatives))
    matches_pattern = F.substring_index("file_name", "/", -1).rlike(rf"^(?:{regex})\z")
    files = list_files(spark, folder, depth=depth).filter(matches_pattern)
    return with_file_content(files, folder, "file_name", files.count())


def with_file_content(
    files: DataFrame, folder: str, path_col: str, n_files: int
) -> DataFrame:
    """Add the ``content`` of approximately ``n_files`` files. ``path_col`` holds paths relative to ``folder``."""
    folder_uri = qualify_path(files.sparkSession, folder)

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root = resolve_filesystem(folder_uri)

        def read(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as file:
                return file.read()

        for paths in batches:
            yield from (
                pa.array(map(read, chunk), pa.binary())
                for chunk in batched(paths.to_pylist(), _FILES_PER_BATCH)
            )

    ship_package(files.sparkSession)
    repartitioned = files.repartition(n_files // _FILES_PER_TASK + 1, path_col)
    return repartitioned.withColumn(
        "content", F.arrow_udf(read_batches, "binary")(path_col)
    )


def decode_picture_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Fully decode the images in a folder and return their file_name, is_decodable, width and height.

    This uses Spark's image reader, so the last three columns are null for names that start with ``_`` or ``.``.
    """
    decoded = spark.read.load(folder, "image", pathGlobFilter=pattern).selectExpr(
        "url_decode(replace(substring_index(image.origin, '/', -1), '+', '%2B')) AS file_name",
        "image.width",
        "image.height",
    )
    return (
        read_picture_files(spark, folder, pattern)
        .join(decoded.hint("merge"), "file_name", "left")
        .selectExpr(
            "file_name",
            "length > 0 AND width > 0 AS is_decodable",
            "nullif(width, -1) AS width",
            "nullif(height, -1) AS height",
        )
    )


def read_inventory(spark: SparkSession, image_folder: str) -> DataFrame:
    """List an image folder with the schema of the ``stored_files`` table."""
    return list_files(spark, image_folder).selectExpr(
        "concat('images/', file_name) AS path", "length AS size_bytes", "modified_at"
    )


def read_documents(
    spark: SparkSession, folder: str, pattern: str = "*.{json,csv}"
) -> DataFrame:
    """Recursively read UTF-8 files as file_id, path, body and modified_at. Newer files have higher ids."""
    if exists(spark, folder):
        files = spark.read.load(
            folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
        )
    else:
        files = empty_frame(spark, _BINARY_FILE_SCHEMA)
    return files.selectExpr(
        f"{time_ordered_id('unix_seconds(modificationTime)', 'path')} AS file_id",
        "path",
        r"trim(LEADING '\uFEFF' FROM make_valid_utf8(string(content))) AS body",
        "modificationTime AS modified_at",
    )


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read completed CSV annotation sheets with the ``annotation_rows`` schema.

    ``saved_at`` is the file's modification time. A row that cannot be fully parsed gets a null score, so
    it is reported as invalid and never becomes a label.
    """
    parsed = parse_csv_rows(read_documents(spark, folder, "*.csv"), SHEET_FIELDS)
    scored = parsed.withColumn(
        "quality_score", F.expr("IF(problem IS NULL, quality_score, NULL)")
    )
    row_id_sql = f"shiftleft(xxhash64(file_id), {_ROW_NUMBER_BITS}) + pos AS row_id"
    return scored.selectExpr(row_id_sql, *SHEET_FIELDS, "modified_at AS saved_at")


def write_picture_files(images: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``<folder>/<filename>`` using ``write_files``.

    File names are derived from search terms; those that fail ``IS_WRITABLE_NAME`` are skipped.
    """
    return write_files(
        images.filter(IS_WRITABLE_NAME).selectExpr("filename AS path", "content"),
        folder,
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``<folder>/<path>`` on the executors, and return the file count.

    Paths must be unique and their subfolders must exist. Writes are idempotent, so task retries are safe.
    """
    folder_uri = qualify_path(files.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(folder_uri)
        filesystem.create_dir(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with filesystem.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield pa.record_batch({"n": [batch.num_rows]})

    ship_package(files.sparkSession)
    return (
        files.select("path", "content")
        .mapInArrow(write, "n bigint")
        .selectExpr("coalesce(sum(n), 0)")
        .first()[0]
    )
