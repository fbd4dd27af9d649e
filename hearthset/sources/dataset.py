"""Read and write the tables in a job's output folder.

::

    pictures/collection=<name>/outcome=accepted/   the image store: records with their binary content
    pictures/collection=<name>/outcome=rejected/   candidate URLs with their rejection reasons
    metadata/                                      the records as JSON or CSV
    annotations/                                   template, sheet and labels
    quarantine/<name>/                             invalid input with its validation errors
    reports/                                       counts and statistics

A job overwrites only the individual tables it writes, never the output folder itself.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.times import time_ordered_id
from hearthset.sources.metadata import read_csv, read_json, write_csv, write_json
from hearthset.sources.schemas import RECORD_FIELDS, RECORD_SCHEMA
from hearthset.workspace import (
    observe_count,
    new_folder_path,
    read_if_present,
    write_text,
)

log = logging.getLogger(__name__)

PICTURE_SCHEMA = f"""{RECORD_SCHEMA}, fetch_id bigint, message string, size_bytes bigint, width int,
    height int, content binary, outcome string"""


class DatasetFolder:
    """Writes a job's tables and returns DataFrames that read them back from storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Overwrite a Parquet table, optionally partitioned by the ``split_by`` column."""
        df.write.parquet(self.path(name), mode="overwrite", partitionBy=split_by)
        log.info("wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def save_json(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a JSON Lines table and report its row count."""
        self.report_figures(name, n_saved=write_json(df, self.path(name)))
        return read_json(self.spark, self.path(name), df.schema)

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV table and report its row count."""
        self.report_figures(name, n_saved=write_csv(df, self.path(name)))
        return read_csv(self.spark, self.path(name), df.schema)

    def report_figures(self, report_name: str, **metrics: int) -> None:
        """Log metrics and write them to ``reports/<report_name>.json``."""
        metrics_json = json.dumps(metrics)
        log.info("%s in %s: %s", report_name, self.root, metrics_json)
        write_text(
            self.spark, self.path(f"reports/{report_name}.json"), f"{metrics_json}\n"
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table of counts or statistics."""
        return self.save(f"reports/{name}", df)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a quarantine table of invalid input."""
        return self.save(f"quarantine/{name}", df)

    def save_checked(self, name: str, df: DataFrame) -> DataFrame:
        """Write valid rows and quarantine those with a ``problem`` in one pass. Return the valid rows."""
        with_outcome = df.selectExpr(
            "*", "IF(problem IS NULL, 'loaded', 'quarantined') AS outcome"
        )
        return self.save(name, with_outcome, split_by="outcome").filter(
            "outcome = 'loaded'"
        )

    def store_pictures(self, collection: str, df: DataFrame) -> DataFrame:
        """Overwrite a collection, report its accepted and rejected counts, and return the accepted images."""
        df, n_accepted = observe_count(df, "outcome = 'accepted'")
        df, n_rejected = observe_count(df, "outcome = 'rejected'")
        df.write.parquet(
            self._pictures_path(collection), mode="overwrite", partitionBy="outcome"
        )
        self.report_figures(
            collection, n_accepted=n_accepted(), n_rejected=n_rejected()
        )
        return self.images(collection)

    def add_pictures(self, collection: str, df: DataFrame) -> None:
        """Append accepted and rejected rows to a collection."""
        df.write.parquet(
            self._pictures_path(collection), mode="append", partitionBy="outcome"
        )

    def images(self, collection: str | None = None) -> DataFrame:
        """Read the accepted images of one or all collections. Binary content is read only if selected."""
        return self.pictures(collection).filter("outcome = 'accepted'")

    def rejects(self, collection: str | None = None) -> DataFrame:
        """Read the rejected candidate URLs, with the rejection reason in ``message``."""
        return self.pictures(collection).filter("outcome = 'rejected'").drop("content")

    def pictures(self, collection: str | None, *extra_columns: str) -> DataFrame:
        """Read both accepted and rejected rows, including any collection-specific ``extra_columns``."""
        return read_if_present(
            self.spark,
            self._pictures_path(collection),
            ", ".join([PICTURE_SCHEMA, *extra_columns]),
        )

    def _pictures_path(self, collection: str | None) -> str:
        return self.path(
            f"pictures/collection={collection}" if collection else "pictures"
        )


def read_stored_records(spark: SparkSession, pictures_path: str) -> DataFrame:
    """Read an image store's records with the ``photo_records`` schema, treating each collection as a run."""
    df = spark.read.schema(f"{PICTURE_SCHEMA}, collection string").parquet(
        pictures_path
    )
    record_id_sql = time_ordered_id(
        "bigint(downloaded_at)", "collection, source, source_url, coco_id"
    )
    return df.filter("outcome = 'accepted'").selectExpr(
        f"{record_id_sql} AS record_id",
        "xxhash64(collection) AS run_id",
        *RECORD_FIELDS,
    )
