"""Spark session configuration, tuned for large rows that contain entire images and pages."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # With large images, the default of 4096 rows per batch would take gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Write the accepted and rejected partitions without sorting the image bytes first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Compressed pages and JSON are slow to parse, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # URLs compress so well that size estimates are unreliable, so broadcast only on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` take precedence over the defaults."""
    builder = SparkSession.builder.appName("hearthset").config(map=settings or {})
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply ``defaults`` for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply defaults as in ``set_defaults``, and unset them on exit."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
