"""Statistics and audits of the image folder, derived from its file write log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs, quoted_list
from hearthset.operators.dedup import last_per_key
from hearthset.operators.joins import find_hot_keys, salted_join

# The standard statistics cover only these extensions (case-sensitive).
COUNTED_EXTENSIONS = ("jpg", "png")

WRITE_ORDER = ("modified_at", "size_bytes")
BYTES_PER_GB = 1024**3

SOURCE_OF_FILE = "substring_index(filename, '_', 1)"
_EXTENSION = "IF(contains(filename, '.'), substring_index(filename, '.', -1), '')"


def filter_image_writes(
    writes: DataFrame, extensions: Sequence[str] | None = None
) -> DataFrame:
    """Return filename, size_bytes and modified_at for writes to ``images/``, excluding subfolders."""
    image_writes = (
        writes.filter("startswith(path, 'images/')")
        .selectExpr(
            f"substring(path, {len('images/') + 1}) AS filename",
            "size_bytes",
            "modified_at",
        )
        .filter("NOT contains(filename, '/')")
    )
    return (
        image_writes.filter(f"{_EXTENSION} IN ({quoted_list(extensions)})")
        if extensions
        else image_writes
    )


def get_current_images(
    writes: DataFrame, extensions: Sequence[str] | None = None
) -> DataFrame:
    """Return the current state of the image folder by keeping the latest write for each file."""
    return last_per_key(
        filter_image_writes(writes, extensions), ["filename"], WRITE_ORDER
    )


def stats_by_source(files: DataFrame) -> DataFrame:
    """Compute file count and size per source (the filename prefix), along with overall totals."""
    source_stats = (
        files.selectExpr(f"{SOURCE_OF_FILE} AS source", "size_bytes")
        .groupBy("source")
        .agg(*exprs("count(*) AS n_images", "sum(size_bytes) AS n_bytes"))
    )
    totals = source_stats.selectExpr(
        "struct(sum(n_images) AS n_images, sum(n_bytes) AS n_bytes)"
    ).scalar()
    return source_stats.withColumn("total", totals).selectExpr(
        "source",
        "n_images",
        f"n_bytes / {BYTES_PER_GB} AS size_gb",
        "total.n_images AS total_images",
        f"total.n_bytes / {BYTES_PER_GB} AS total_size_gb",
    )


def with_source_stats(files: DataFrame) -> DataFrame:
    """Add ``source``, ``is_counted`` and the ``stats_by_source`` metrics, computed over counted files only."""
    is_counted = f"{_EXTENSION} IN ({quoted_list(COUNTED_EXTENSIONS)}) AS is_counted"
    flagged = files.selectExpr("*", f"{SOURCE_OF_FILE} AS source", is_counted)
    aggs = (
        "count_if(is_counted) AS n_images",
        f"sum(IF(is_counted, size_bytes, 0)) / {BYTES_PER_GB} AS size_gb",
    )
    with_totals = flagged.withColumn(
        "total", flagged.selectExpr(f"struct({', '.join(aggs)})").scalar()
    )
    source_stats = flagged.groupBy("source").agg(*exprs(*aggs))
    return salted_join(
        with_totals, source_stats, ["source"], hot=find_hot_keys(flagged, ["source"])
    ).selectExpr(
        *flagged.columns,
        "n_images",
        "size_gb",
        "total.n_images AS total_images",
        "total.size_gb AS total_size_gb",
    )


def stats_by_extension(files: DataFrame) -> DataFrame:
    """Compute file count and size per extension, and flag the extensions covered by the standard statistics."""
    aggs = exprs(
        "count(*) AS n_files",
        "count_if(size_bytes = 0) AS n_empty",
        "sum(size_bytes) AS total_bytes",
    )
    return (
        files.selectExpr(f"{_EXTENSION} AS extension", "size_bytes")
        .groupBy("extension")
        .agg(*aggs)
        .selectExpr(
            "*", f"extension IN ({quoted_list(COUNTED_EXTENSIONS)}) AS is_counted"
        )
    )


def reconcile(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return filenames that have a record but a missing or empty file, or a file but no record."""
    record_counts = records.groupBy("filename").agg(*exprs("count(*) AS n"))
    problem_sql = """CASE
        WHEN size_bytes IS NULL THEN 'missing_file'
        WHEN n IS NULL THEN 'no_record'
        WHEN size_bytes = 0 THEN 'empty_file' END"""
    return (
        record_counts.join(files, "filename", "full")
        .selectExpr(
            "filename",
            f"{problem_sql} AS problem",
            "coalesce(n, 0) AS n_records",
            "size_bytes",
        )
        .filter("problem IS NOT NULL")
    )
