"""Streaming history partitioned by day, so that each micro-batch reads only the days near its own."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthset.functions.times import utc_epoch_day
from hearthset.workspace import empty_frame, glob_paths


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table partitioned as ``day=<UTC day of fetched_at>/batch=<micro-batch>``.

    Unlike watermarked state, it gives the same results regardless of the order in which rows arrive.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: replaying the same rows does not create duplicates."""
        batch_df = df.selectExpr(
            *self.schema.names,
            f"{utc_epoch_day('fetched_at')} AS day",
            f"{batch_id}L AS batch",
        )
        writer = batch_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=["day", "batch"])

    def near(self, df: DataFrame, n_days: int, batch_id: int) -> DataFrame:
        """Read the rows from earlier micro-batches that fall within ``n_days`` of any day in ``df``."""
        days = (
            df.selectExpr(utc_epoch_day("fetched_at")).distinct().collect()
            if batch_id
            else []
        )
        days_to_read = {
            day + offset for (day,) in days for offset in range(-n_days, n_days + 1)
        }
        return (
            self._read(days_to_read)
            .filter(f"batch < {batch_id}")
            .select(self.schema.names)
        )

    def newest_day(self, batch_id: int) -> int | None:
        """Return the latest epoch day written by earlier micro-batches, if any."""
        folders = (
            glob_paths(self.spark, f"{self.path}/day=*/batch=*") if batch_id else []
        )
        partitions = [
            re.search(r"(-?\d+)/batch=(\d+)$", folder).groups() for folder in folders
        ]
        return max(
            (int(day) for day, batch in partitions if int(batch) < batch_id),
            default=None,
        )

    def everything(self) -> DataFrame:
        """Read all stored rows."""
        return self._read(None).select(self.schema.names)

    def _read(self, days: Collection[int] | None) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add("day", "integer").add("batch", "long")
        )
        folders = glob_paths(self.spark, f"{self.path}/day=*")
        folders = [
            folder
            for folder in folders
            if days is None or int(re.search(r"-?\d+$", folder)[0]) in days
        ]
        if not folders:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
