"""Late materialization: selecting rows by their narrow columns, then reading only those rows in full.

A row's location is its file and row index. Locations distinguish even exact duplicates and fit in a bitmap
with one bit per row, so image bytes are never sorted and usually not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.functions.sql import exprs
from hearthset.operators.dedup import first_per_key
from hearthset.workspace import materialize

ROW_LOCATION = ("file_hash", "row_index")

# Broadcast limit in bitmap words, each covering 64 consecutive rows.
MAX_BROADCAST_WORDS = 2_000_000

_BITMAP_WORD = ("file_hash", "row_index div 64 AS word")
_BIT_MASK = "shiftleft(1L, int(row_index % 64))"


def with_row_locations(scan: DataFrame) -> DataFrame:
    """Add the ``ROW_LOCATION`` columns to a Parquet scan."""
    return scan.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS file_hash",
        "_metadata.row_index + 0 AS row_index",
    )


def filter_by_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows of ``df`` at ``locations``, which is read twice and should be cached or materialized."""
    bitmap = locations.groupBy(*exprs(*_BITMAP_WORD)).agg(
        *exprs(f"bit_or({_BIT_MASK}) AS bits")
    )
    bitmap = (
        F.broadcast(bitmap)
        if bitmap.count() <= MAX_BROADCAST_WORDS
        else bitmap.hint("shuffle_hash")
    )
    joined = df.selectExpr("*", _BITMAP_WORD[1]).join(bitmap, ["file_hash", "word"])
    return joined.filter(f"bits & {_BIT_MASK} != 0").select(df.columns)


def deduplicate_scan(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a Parquet scan like ``dropDuplicates``, but sort only keys and locations, never full rows."""
    with_locations = with_row_locations(scan)
    first_rows = first_per_key(
        with_locations.select(*keys, *ROW_LOCATION), keys, ROW_LOCATION
    )
    return filter_by_locations(
        with_locations, materialize(first_rows.select(*ROW_LOCATION))
    ).drop(*ROW_LOCATION)
