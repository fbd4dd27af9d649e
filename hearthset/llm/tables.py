"""Helpers for reading corpus tables and selecting a holdout fold by document id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` ids as held out from training, by the CRC32 of ``doc_id``. Null ids are never flagged."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
