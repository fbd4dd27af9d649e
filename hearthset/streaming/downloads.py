"""Streaming jobs over incoming image downloads."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthset.functions.naming import file_name_from_url_path, file_name_from_full_url
from hearthset.functions.sql import exprs
from hearthset.functions.times import epoch_seconds, utc_hour
from hearthset.operators.dedup import first_per_key
from hearthset.operators.joins import prefilter_by_keys
from hearthset.operators.places import (
    ROW_LOCATION,
    filter_by_locations,
    with_row_locations,
)
from hearthset.operators.validation import (
    FETCH_ORDER,
    LOOSE_LIMITS,
    STRICT_LIMITS,
    validate_downloads,
)
from hearthset.sources.daily_table import DailyTable
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.keyed_table import KeyedTable
from hearthset.sources.tables import read_files, read_table, stream_table
from hearthset.streaming.dedup import (
    deduplicate_keep_min,
    deduplicate_first_seen,
    stream_key_snapshot,
)
from hearthset.streaming.expiry import ExpiringSeenSet
from hearthset.streaming.runner import FILES_PER_BATCH, for_each_batch
from hearthset.workspace import cached, temporary

_HOURLY_SCHEMA = """source string, hour_start timestamp, n_fetches bigint, n_downloaded bigint, n_not_found bigint,
    n_other_failures bigint, total_bytes bigint"""

_KEY_COLUMNS = ("source", "url")
_MICROS_PER_MINUTE = 60 * 10**6


def stream_first_seen_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the seen URLs for each source, appending a URL once, on its first valid download."""
    dataset = DatasetFolder(spark, output_dir)
    valid_df = validate_downloads(
        stream_table(spark, data_dir, "image_fetches", files_per_batch), STRICT_LIMITS
    ).filter("is_valid")
    first_seen_df = deduplicate_first_seen(
        valid_df.select(*_KEY_COLUMNS, "fetch_id"), _KEY_COLUMNS
    )
    table = KeyedTable(
        spark, dataset.path("seen_urls"), first_seen_df.schema, _KEY_COLUMNS
    )
    for_each_batch(first_seen_df, dataset, "seen_urls", table.commit)
    return table.history().drop("version")


def stream_dedup_within_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    horizon_hours: int = 48,
) -> DataFrame:
    """Deduplicate downloads by source and URL, dropping those within ``horizon_hours`` of an emitted download.

    Each micro-batch reads only the emitted rows from nearby days, so older URLs expire. A download is emitted only
    if its entire fetch minute is at least one horizon away from those rows. Only the first download per minute
    therefore needs checking, even for hot URLs, and time-ordered input gives the same result at any batch size.
    """
    dataset = DatasetFolder(spark, output_dir)
    fetches_df = stream_table(spark, data_dir, "image_fetches", files_per_batch).filter(
        "status < 400"
    )
    fetches_df = fetches_df.select("fetch_id", *_KEY_COLUMNS, "fetched_at")
    emitted_table = DailyTable(
        spark, dataset.path("recent_downloads"), fetches_df.schema
    )
    horizon_micros = horizon_hours * 60 * _MICROS_PER_MINUTE

    def within_horizon_expr(new: str, old: str) -> str:
        return f"unix_micros({old}.fetched_at) - {new}.minute BETWEEN {1 - horizon_micros} AND {horizon_micros + _MICROS_PER_MINUTE - 2}"

    merge_expr = f"(kept, new) -> IF({within_horizon_expr('new', 'try_element_at(kept, -1)')}, kept, concat(kept, array(new)))"

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_minute_df = batch_df.selectExpr(
            "*",
            f"unix_micros(fetched_at) - pmod(unix_micros(fetched_at), {_MICROS_PER_MINUTE}) AS minute",
        )
        with cached(
            first_per_key(with_minute_df, [*_KEY_COLUMNS, "minute"], FETCH_ORDER)
        ) as candidates_df:
            emitted_df = prefilter_by_keys(
                emitted_table.near(
                    candidates_df, math.ceil(horizon_hours / 24), batch_id
                ),
                candidates_df,
                _KEY_COLUMNS,
            )
            is_duplicate = exprs(
                *(f"new.{key} = old.{key}" for key in _KEY_COLUMNS),
                within_horizon_expr("new", "old"),
            )
            eligible_by_key = (
                candidates_df.alias("new")
                .join(emitted_df.alias("old"), is_duplicate, "anti")
                .groupBy(*_KEY_COLUMNS)
            )
            sorted_df = eligible_by_key.agg(
                *exprs(
                    "sort_array(collect_list((minute, fetched_at, fetch_id))) AS free"
                )
            )
            deduplicated_df = sorted_df.selectExpr(
                *_KEY_COLUMNS,
                f"inline(aggregate(free, slice(free, 1, 0), {merge_expr}))",
            )
            emitted_table.commit(deduplicated_df, batch_id)

    for_each_batch(fetches_df, dataset, "recent_downloads", deduplicate_batch)
    return emitted_table.everything()


def stream_validate_images(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate incoming downloads, storing valid content with its filename and rejects with their error message.

    Both go to partitions of one table, so a single commit covers them. The stream reads only ids and row
    locations; the content of new rows is then copied directly from the source files to the table.
    """
    dataset = DatasetFolder(spark, output_dir)
    landing_df = with_row_locations(
        stream_table(spark, data_dir, "image_fetches", files_per_batch)
    )
    first_seen_df = deduplicate_first_seen(
        landing_df.select("fetch_id", *ROW_LOCATION, "_metadata.file_path"),
        ["fetch_id"],
    )
    table = KeyedTable(
        spark,
        dataset.path("validated"),
        _route_fetches(landing_df).schema,
        ["fetch_id"],
        split_by="destination",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary(batch_df) as locations_df:
            if paths := [
                path
                for (path,) in locations_df.select("file_path").distinct().collect()
            ]:
                fetches_df = with_row_locations(
                    read_files(batch_df.sparkSession, "image_fetches", paths)
                )
                table.commit(
                    _route_fetches(filter_by_locations(fetches_df, locations_df)),
                    batch_id,
                )

    for_each_batch(first_seen_df, dataset, "validated", write_batch)
    return table.history().select("fetch_id", "destination", "message", "filename")


def _route_fetches(fetches_df: DataFrame) -> DataFrame:
    return validate_downloads(fetches_df, STRICT_LIMITS).selectExpr(
        "fetch_id",
        *_KEY_COLUMNS,
        "message",
        f"IF(is_valid, {file_name_from_url_path('source', 'url')}, NULL) AS filename",
        "IF(is_valid, content, NULL) AS content",
        "IF(is_valid, 'accepted', 'rejected') AS destination",
    )


def stream_new_images(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the earliest download of each valid image not recorded by a previous run.

    Previous runs are represented by a snapshot of ``photo_records`` taken on the first call. A download
    replaces the stored one only if it was fetched earlier.
    """
    dataset = DatasetFolder(spark, output_dir)
    key_columns = ["source", "source_url"]
    validated_df = validate_downloads(
        stream_table(spark, data_dir, "image_fetches", files_per_batch), LOOSE_LIMITS
    )
    valid_df = validated_df.filter("is_valid").selectExpr(
        "source", "url AS source_url", *FETCH_ORDER
    )
    existing_keys = stream_key_snapshot(
        dataset,
        "new_images",
        valid_df[key_columns],
        lambda: read_table(spark, data_dir, "photo_records")[key_columns],
    )
    changes_df = deduplicate_keep_min(valid_df, key_columns, existing_keys).selectExpr(
        *key_columns,
        f"{file_name_from_full_url('source', 'source_url')} AS filename",
        "fetch_id",
        f"{epoch_seconds('fetched_at')} AS downloaded_at",
    )
    table = KeyedTable(
        spark, dataset.path("new_images"), changes_df.schema, key_columns
    )
    for_each_batch(changes_df, dataset, "new_images", table.commit)
    return table.current()


def stream_hourly_fetch_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    remembered_days: int = 2,
) -> DataFrame:
    """Aggregate fetch attempts, failures and bytes by source and hour to monitor a running crawl.

    Each attempt counts once, in its fetch hour, regardless of late or duplicate arrivals. Ids are evicted from state
    one day after ``remembered_days``, which is fixed on the first call; older ids are looked up in the source files.
    """
    dataset = DatasetFolder(spark, output_dir)
    schema = StructType.fromDDL(_HOURLY_SCHEMA)
    table = KeyedTable(
        spark, dataset.path("hourly_outcomes"), schema, ["hour_start", "source"]
    )
    outcome_exprs = [
        "source",
        f"{utc_hour('fetched_at')} AS hour_start",
        "1 AS n_fetches",
        "IF(status < 400, 1, 0) AS n_downloaded",
        "IF(status = 404, 1, 0) AS n_not_found",
        "IF(status < 400 OR status = 404, 0, 1) AS n_other_failures",
        "coalesce(length(content), 0) AS total_bytes",
    ]
    seen_fetches = ExpiringSeenSet(
        dataset, "hourly_outcomes", "image_fetches", "fetch_id", remembered_days
    )
    seen_fetches.for_each_batch(
        stream_table(spark, data_dir, "image_fetches", files_per_batch),
        outcome_exprs,
        table.add,
    )
    return table.current()
