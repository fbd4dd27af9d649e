"""Jobs that filter images by keywords in their captions and URLs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import evaluate_once, quoted_list
from hearthset.functions.text import INTERIOR_KEYWORDS, find_keywords
from hearthset.operators.annotations import (
    TARGETS,
    get_collected_files,
    labels,
    evaluate_selection,
)
from hearthset.operators.keywords import count_keyword_hits, find_keyword_hits
from hearthset.sources.tables import read_table


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword list, return the records whose description or title matches one of its keywords."""
    records = read_table(spark, data_dir, "photo_records")
    hits = find_keyword_hits(records, read_table(spark, data_dir, "filter_keywords"))
    return hits.select("list_name", "record_id", "filename")


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches each keyword contributes to its list, to identify ineffective or overly broad keywords."""
    records = read_table(spark, data_dir, "photo_records")
    return count_keyword_hits(records, read_table(spark, data_dir, "filter_keywords"))


def keyword_filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the 'tv' and 'fireplace' keyword lists against the manual labels."""
    records = read_table(spark, data_dir, "photo_records")
    keywords = read_table(spark, data_dir, "filter_keywords").filter(
        f"list_name IN ({quoted_list(TARGETS)})"
    )
    predictions = find_keyword_hits(records, keywords).selectExpr(
        "list_name AS target", "filename"
    )
    ground_truth = labels(read_table(spark, data_dir, "annotation_rows")).join(
        get_collected_files(records), "filename"
    )
    return evaluate_selection(predictions, ground_truth)


def interior_url_filter(
    spark: SparkSession, data_dir: str, *, words: Sequence[str] = INTERIOR_KEYWORDS
) -> DataFrame:
    """Return the distinct collected URLs that contain an interior keyword, with the matched keywords."""
    urls = read_table(spark, data_dir, "photo_records").select("source_url")
    matched = urls.selectExpr(
        "*", f"{evaluate_once(find_keywords('source_url', words))} AS matched_words"
    )
    return matched.filter("size(matched_words) > 0").distinct()
