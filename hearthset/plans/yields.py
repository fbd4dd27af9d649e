"""Search yield reports, used to decide how to allocate the request budget."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import exprs, quoted_list
from hearthset.operators import wanted
from hearthset.operators.collecting import counts_by_term
from hearthset.operators.cover import greedy_cover
from hearthset.operators.dedup import first_per_key
from hearthset.operators.validation import summarise_url_outcomes
from hearthset.plans.offers import offered_urls
from hearthset.sources.api import (
    API_SOURCES,
    parse_distinct_responses,
    extract_photos,
    parse_responses,
)
from hearthset.sources.pages import extract_gallery_photos
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize

# The gallery collector uses strict validation; the API and listing collectors use loose validation.
_IS_ACCEPTED = "IF(source = 'pexels', passes_strict, passes_loose)"


def accepted_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted images by the search term that first found them, per collector and overall."""
    pages = read_table(spark, data_dir, "gallery_pages")
    responses = read_table(spark, data_dir, "api_responses").filter(
        f"source IN ({quoted_list(API_SOURCES)})"
    )
    candidate_cols = ("source", "source_url AS url", "search_term")
    gallery_urls = wanted.from_gallery(
        extract_gallery_photos(pages), large=False
    ).selectExpr(*candidate_cols)
    api_urls = wanted.from_apis(extract_photos(parse_responses(responses))).selectExpr(
        *candidate_cols
    )
    outcomes = summarise_url_outcomes(read_table(spark, data_dir, "image_fetches"))
    accepted = (
        gallery_urls.union(api_urls)
        .join(outcomes.hint("merge"), "url")
        .filter(_IS_ACCEPTED)
    )
    searches = pages.selectExpr("'pexels' AS source", "term").union(
        responses.select("source", "term")
    )
    return counts_by_term(accepted, searches)


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates remaining at each funnel stage, from search result to new image, per collector."""
    outcomes = summarise_url_outcomes(read_table(spark, data_dir, "image_fetches"))
    records = read_table(spark, data_dir, "photo_records")
    recorded_urls = records.selectExpr(
        "source", "source_url AS url", "true AS is_recorded"
    ).distinct()
    stage_counts = exprs(
        "sum(n_offers) AS n_offers",
        "count(*) AS n_urls",
        "count(is_downloaded) AS n_attempted",
        "count_if(is_downloaded) AS n_downloaded",
        f"count_if({_IS_ACCEPTED}) AS n_accepted",
        f"count_if({_IS_ACCEPTED} AND is_recorded IS NULL) AS n_new",
    )
    urls = offered_urls(spark, data_dir).join(
        recorded_urls.hint("merge"), ["source", "url"], "left"
    )
    return (
        urls.join(outcomes.hint("merge"), "url", "left")
        .groupBy("source")
        .agg(*stage_counts)
    )


def search_page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previously unseen URLs per API and page number, to help choose the pagination depth."""
    responses = read_table(spark, data_dir, "api_responses").filter(
        f"source IN ({quoted_list(API_SOURCES)})"
    )
    photos = materialize(
        extract_photos(parse_distinct_responses(responses)).select(
            "source", "url", "term_id", "page"
        )
    )
    first_occurrences = first_per_key(photos, ["source", "url"], ["term_id", "page"])
    distinct_responses = responses.select("response_id", "source", "page").distinct()
    events = (
        distinct_responses.selectExpr("source", "page", "'response' AS kind")
        .union(photos.selectExpr("source", "page", "'offer'"))
        .union(first_occurrences.selectExpr("source", "page", "'first offer'"))
    )
    counts = exprs(
        "count_if(kind = 'response') AS n_responses",
        "count_if(kind = 'offer') AS n_offers",
        "count_if(kind = 'first offer') AS n_first_offers",
    )
    page_counts = events.groupBy("source", "page").agg(*counts)
    return page_counts.selectExpr(
        "*", "n_first_offers / n_responses AS new_per_response"
    )


def search_term_cover(
    spark: SparkSession, data_dir: str, *, n_terms: int = 20
) -> DataFrame:
    """Greedily select the API search terms that cover the most distinct images within a small quota."""
    return greedy_cover(
        extract_photos(parse_responses(read_table(spark, data_dir, "api_responses"))),
        n_terms,
    )
