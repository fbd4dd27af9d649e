"""Counting, deduplicating and auditing metadata records."""

from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs
from hearthset.operators.joins import find_hot_keys, salted_join
from hearthset.sources.schemas import RECORD_FIELDS


def count_by_source(records: DataFrame) -> DataFrame:
    """Return ``n_records`` per source ('unknown' if null), with ``total_records`` on every row."""
    counts = (
        records.fillna({"source": "unknown"})
        .groupBy("source")
        .agg(*exprs("count(*) AS n_records"))
    )
    return counts.withColumn(
        "total_records", counts.selectExpr("sum(n_records)").scalar()
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate each run's records on all record fields, and add ``n_copies``."""
    grouped = records.groupBy("run_id", *RECORD_FIELDS)
    deduplicated = grouped.agg(
        *exprs("min(record_id) AS record_id", "count(*) AS n_copies")
    )
    return deduplicated.select("record_id", "run_id", *RECORD_FIELDS, "n_copies")


def find_filename_collisions(records: DataFrame) -> DataFrame:
    """Return URLs that share a filename with another URL, flagging the one written last."""
    file_urls = records.groupBy("filename", "source_url").agg(
        *exprs("max(record_id) AS last_record_id")
    )
    collisions = (
        file_urls.groupBy("filename")
        .agg(*exprs("count(*) AS n_urls", "max(last_record_id) AS last_write"))
        .filter("n_urls > 1")
    )
    return salted_join(
        file_urls, collisions, ["filename"], hot=find_hot_keys(records, ["filename"])
    ).selectExpr(
        "filename",
        "source_url",
        "n_urls",
        "last_record_id",
        "last_record_id = last_write AS is_survivor",
    )


def find_shared_urls(records: DataFrame) -> DataFrame:
    """Return URLs recorded by multiple collectors, with their ``sources`` and file and record counts."""
    aggs = exprs(
        "array_sort(collect_set(lower(source))) AS sources",
        "count(DISTINCT filename) AS n_files",
        "count(*) AS n_records",
    )
    return (
        records.filter("source != ''")
        .groupBy("source_url")
        .agg(*aggs)
        .filter("size(sources) > 1")
    )
