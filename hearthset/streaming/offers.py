"""Streaming jobs over captured pages and API responses."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import exprs, quoted_list
from hearthset.functions.times import utc_epoch_day
from hearthset.operators.joins import salted_join, prefilter_by_keys
from hearthset.sources.api import API_SOURCES, extract_photos, parse_responses
from hearthset.sources.daily_table import DailyTable
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.keyed_table import KeyedTable
from hearthset.sources.pages import extract_gallery_photos
from hearthset.sources.tables import read_table, stream_table
from hearthset.streaming.dedup import deduplicate_first_seen, stream_key_snapshot
from hearthset.streaming.runner import FILES_PER_BATCH, for_each_batch
from hearthset.workspace import cached

_MATCH_COLUMNS = (
    "response_id",
    "pos",
    "fetch_id",
    "source",
    "url",
    "photo_id",
    "caption",
)
_MICROS_PER_DAY = 24 * 3600 * 10**6


def stream_gallery_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Queue each large gallery photo once as its page is captured, skipping photos recorded by previous runs.

    Previous runs are represented by a snapshot of ``photo_records`` taken on the first call.
    """
    dataset = DatasetFolder(spark, output_dir)
    photos_df = extract_gallery_photos(
        stream_table(spark, data_dir, "gallery_pages", files_per_batch)
    )
    offers_df = photos_df.selectExpr("large_url AS url", "page_id")

    def read_existing_urls() -> DataFrame:
        return (
            read_table(spark, data_dir, "photo_records")
            .filter("source = 'pexels'")
            .selectExpr("source_url AS url")
        )

    first_seen_df = deduplicate_first_seen(
        offers_df,
        ["url"],
        stream_key_snapshot(
            dataset, "gallery_queue", offers_df.select("url"), read_existing_urls
        ),
    )
    requests_df = first_seen_df.selectExpr("'pexels' AS source", "*")
    queue_table = KeyedTable(
        spark, dataset.path("gallery_queue"), requests_df.schema, ["url"]
    )
    for_each_batch(requests_df, dataset, "gallery_queue", queue_table.commit)
    return queue_table.history().select("url", "page_id")


def stream_match_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich each download with the photo id and caption of matching API offers from the preceding 24 hours.

    Offers (photos listed in API responses) and downloads are stored by day. Whichever side arrives last is
    joined to the other, so a micro-batch reads only its own rows' days and the adjacent ones.
    """
    dataset = DatasetFolder(spark, output_dir)
    offers_df = extract_photos(
        parse_responses(stream_table(spark, data_dir, "api_responses", files_per_batch))
    )
    downloads_df = (
        stream_table(spark, data_dir, "image_fetches", files_per_batch)
        .filter(f"status < 400 AND source IN ({quoted_list(API_SOURCES)})")
        .select("fetch_id", "source", "url", "fetched_at")
    )
    events_df = offers_df.drop("term_id", "term", "page").unionByName(
        downloads_df, allowMissingColumns=True
    )
    events_table = DailyTable(
        spark, dataset.path("checkpoints/matched_downloads_events"), events_df.schema
    )
    schema = events_df.select(*_MATCH_COLUMNS).schema
    matches_table = KeyedTable(
        spark, dataset.path("matched_downloads"), schema, _MATCH_COLUMNS[:3]
    )
    is_duplicate = exprs(*(f"new.{key} <=> old.{key}" for key in matches_table.keys))

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            history_df = prefilter_by_keys(
                events_table.near(incoming_df, 1, batch_id),
                incoming_df,
                ["source", "url"],
            )
            with cached(history_df) as old_df, cached(
                incoming_df.alias("new").join(old_df.alias("old"), is_duplicate, "anti")
            ) as new_df:
                matches_table.commit(
                    join_offers_to_downloads(new_df.union(old_df), new_df).union(
                        join_offers_to_downloads(new_df, old_df)
                    ),
                    batch_id,
                )
                events_table.commit(new_df, batch_id)

    for_each_batch(events_df, dataset, "matched_downloads", match_batch)
    return matches_table.history().drop("version")


def join_offers_to_downloads(
    left_events_df: DataFrame, right_events_df: DataFrame
) -> DataFrame:
    """Join offers in ``left_events_df`` to their downloads in ``right_events_df`` within the next 24 hours.

    Each download is compared with offers from the same day and the previous day. The join is salted
    to spread hot URLs across tasks.
    """
    day_expr = utc_epoch_day("fetched_at")
    offers_df = left_events_df.filter("fetch_id IS NULL").selectExpr(
        "* EXCEPT (fetch_id, fetched_at)",
        f"{day_expr} AS day",
        "unix_micros(fetched_at) AS offered",
    )
    downloads_df = right_events_df.filter("fetch_id IS NOT NULL").selectExpr(
        "fetch_id",
        "source",
        "url",
        "unix_micros(fetched_at) AS fetched",
        f"explode(array({day_expr}, {day_expr} - 1)) AS day",
    )
    joined_df = salted_join(downloads_df, offers_df, ["source", "url", "day"])
    return joined_df.filter(
        f"fetched - offered BETWEEN 0 AND {_MICROS_PER_DAY}"
    ).select(*_MATCH_COLUMNS)
