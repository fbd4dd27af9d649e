"""Crawl coverage and graph analysis for the property listing site."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.sql import exprs
from hearthset.operators.graphs import connected_components, shortest_depths
from hearthset.operators.joins import salted_join
from hearthset.sources.pages import (
    extract_listing_photos,
    property_links,
    extract_search_links,
)
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links and the properties found, captured and captured with photos for each search location."""
    pages = read_table(spark, data_dir, "listing_pages")
    with_photos = (
        extract_listing_photos(pages)
        .selectExpr("property_url", "true AS has_photos")
        .distinct()
    )
    captured = _get_captured_properties(pages).join(with_photos, "property_url", "left")
    link_counts = materialize(
        extract_search_links(pages)
        .groupBy("term_id", "property_url")
        .agg(*exprs("count(*) AS n"))
    )
    aggregations = exprs(
        "sum(n) AS n_links",
        "count(*) AS n_properties",
        "count(is_captured) AS n_captured",
        "count(has_photos) AS n_with_photos",
    )
    coverage = (
        salted_join(link_counts, captured, ["property_url"], "left")
        .groupBy("term_id")
        .agg(*aggregations)
    )
    page_counts = (
        pages.filter("kind = 'search'")
        .groupBy("term_id")
        .agg(*exprs("count(*) AS n_search_pages"))
    )
    terms = read_table(spark, data_dir, "search_terms").filter("source = 'zillow'")
    locations = terms.selectExpr("term_id", "term AS location")
    return (
        locations.join(page_counts, "term_id", "left")
        .join(coverage, "term_id", "left")
        .fillna(0)
    )


def listing_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable property, its minimum link depth from a search page, and whether it was captured."""
    pages = read_table(spark, data_dir, "listing_pages")
    links = materialize(
        property_links(pages).selectExpr(
            "kind", "page_url AS origin", "property_url AS node"
        )
    )
    depths = shortest_depths(
        links.filter("kind = 'detail'"), links.filter("kind = 'search'")
    )
    properties = depths.withColumnRenamed("node", "property_url")
    return properties.join(
        _get_captured_properties(pages), "property_url", "left"
    ).fillna(False)


def listings_sharing_photos(
    spark: SparkSession, data_dir: str, *, promotion_above: int = 20
) -> DataFrame:
    """Group listings into connected components by shared photos, since a photo is attributed to only one listing.

    Photos on more than ``promotion_above`` listings are treated as ads and ignored. Every other photo
    links its listings to the one with the minimum URL, which connects them without generating all pairs.
    """
    pages = read_table(spark, data_dir, "listing_pages")
    listing_photos = materialize(
        extract_listing_photos(pages)
        .selectExpr("url", "property_url AS node")
        .distinct()
    )
    shared_photos = (
        listing_photos.groupBy("url")
        .agg(*exprs("count(*) AS n_listings", "min(node) AS origin"))
        .filter(f"n_listings BETWEEN 2 AND {promotion_above}")
    )
    components = connected_components(
        salted_join(listing_photos, shared_photos, ["url"])
    )
    listings = pages.filter("kind = 'detail'").selectExpr("url AS node").distinct()
    return listings.join(components, "node", "left").selectExpr(
        "node AS property_url",
        "coalesce(least_node, node) AS group_url",
        "coalesce(group_size, 1) AS group_size",
    )


def _get_captured_properties(pages: DataFrame) -> DataFrame:
    detail_pages = pages.filter("kind = 'detail' AND html IS NOT NULL")
    return (
        detail_pages.selectExpr("url AS property_url")
        .distinct()
        .selectExpr("*", "true AS is_captured")
    )
