"""Approximate statistics from sketches, for queries that are expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.operators import sketches
from hearthset.operators.validation import measure
from hearthset.plans.offers import search_offers
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.tables import read_table

PERCENTS = (5, 25, 50, 75, 95)


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save a daily URL sketch per source, and estimate daily and cumulative distinct counts from the sketches."""
    daily_sketches = sketches.build_daily_url_sketches(
        read_table(spark, data_dir, "image_fetches")
    )
    return sketches.estimate_distinct_urls(
        DatasetFolder(spark, output_dir).save("sketches/daily_urls", daily_sketches)
    )


def approx_image_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size and shape percentiles of intact images per source, to help choose validation thresholds."""
    downloads = measure(
        read_table(spark, data_dir, "image_fetches").filter("status < 400")
    )
    intact_images = downloads.filter("width IS NOT NULL").select(
        "fetch_id", "source", "size_bytes", "width", "height"
    )
    return sketches.estimate_picture_quantiles(intact_images.distinct(), PERCENTS)


def approx_most_offered_urls(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Find promoted and popular images: URLs making up roughly ``min_share`` or more of a source's search results."""
    return sketches.find_frequent_urls(search_offers(spark, data_dir), min_share)


def approx_seen_filter(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save an approximate membership filter of all collected URLs, and probe it with every requested URL."""
    collected_urls = read_table(spark, data_dir, "photo_records").selectExpr(
        "source_url AS url"
    )
    seen_filter = DatasetFolder(spark, output_dir).save(
        "sketches/seen_urls", sketches.build_seen_filter(collected_urls)
    )
    return sketches.probe_seen_filter(
        read_table(spark, data_dir, "image_fetches"), seen_filter
    )
