"""Read a single catalog annotation file of any size into three flat tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.functions.sql import exprs, quoted_list
from hearthset.operators.joins import find_hot_keys, salted_join
from hearthset.sites import SITES, Sites
from hearthset.sources.catalog import parse_bbox_sql, image_url_sql, parse_catalog
from hearthset.sources.large_json import UnreadableFileError, read_fragments
from hearthset.workspace import materialize, materialize_with_count


class CatalogIndex(NamedTuple):
    """The file's three arrays as DataFrames, where ``pos`` is each element's index in the full array."""

    images: DataFrame
    annotations: DataFrame
    categories: DataFrame

    def contents(self) -> DataFrame:
        """Return ``images`` with each image id's ``n_annotations`` and sorted category names (``categories``)."""
        grouped_categories = self.categories.filter("name IS NOT NULL").groupBy(
            "category_id"
        )
        names = grouped_categories.agg(*exprs("collect_set(name) AS names")).hint(
            "shuffle_hash"
        )
        counts = (
            self.annotations.filter("image_id IS NOT NULL")
            .groupBy("image_id", "category_id")
            .count()
        )
        aggs = exprs(
            "sum(count) AS n",
            "array_sort(array_distinct(flatten(collect_set(names)))) AS names",
        )
        stats = salted_join(
            counts,
            names,
            ["category_id"],
            "left",
            find_hot_keys(self.annotations, ["category_id"]),
        )
        stats = stats.groupBy("image_id").agg(*aggs).hint("merge")
        return salted_join(self.images, stats, ["image_id"], "left").selectExpr(
            *self.images.columns,
            "coalesce(n, 0) AS n_annotations",
            "coalesce(names, array()) AS categories",
        )


def read_catalog_file(
    spark: SparkSession, path: str, range_bytes: int | None = None, sites: Sites = SITES
) -> CatalogIndex:
    """Parse an annotation file in byte ranges. Raise ``UnreadableFileError`` unless it is one valid JSON object.

    Images and categories without an integer id are skipped, as are annotations that reference neither.
    Any other field of the wrong type becomes null. For duplicate JSON keys, the last occurrence is used.
    """
    fragments = parse_catalog(
        read_fragments(spark, path, range_bytes), with_boxes=True
    ).drop("body")
    parsed, n_invalid = materialize_with_count(fragments, "catalog IS NULL")
    if n_invalid:
        error_offset = (
            parsed.filter("catalog IS NULL").selectExpr("min(start)").first()[0]
        )
        raise UnreadableFileError(
            f"it is no valid JSON object from byte {error_offset} on"
        )
    sizes_sql = ", ".join(
        f"array_size(catalog.{name})" for name in CatalogIndex._fields
    )
    chunks = parsed.filter(f"key IN ({quoted_list(CatalogIndex._fields)})")
    chunks = chunks.selectExpr(
        "start", "key", "member", f"coalesce({sizes_sql}, 0) AS n"
    )
    latest = chunks.join(
        chunks.groupBy("key").agg(*exprs("max(member) AS member")), ["key", "member"]
    )
    # The window is small: an array has at most one fragment per byte range, and that list already fit in one process.
    offsets = materialize(
        latest.selectExpr(
            "start", "sum(n) OVER (PARTITION BY key ORDER BY start) - n AS n_before"
        )
    )

    def explode_array(name: str, *columns: str) -> DataFrame:
        with_offsets = parsed.filter(f"key = '{name}'").join(
            F.broadcast(offsets), "start"
        )
        exploded = with_offsets.selectExpr(
            "n_before", f"posexplode(catalog.{name}) AS (place, element)"
        )
        return exploded.selectExpr("n_before + place AS pos", "element.*").selectExpr(
            "pos", *columns
        )

    images = explode_array(
        "images",
        "id AS image_id",
        "file_name",
        "width",
        "height",
        f"{image_url_sql('id', sites)} AS url",
    )
    box_sql = f"{parse_bbox_sql('to_json(bbox)')} AS box"
    annotations = explode_array(
        "annotations", "id AS annotation_id", "image_id", "category_id", box_sql
    )
    return CatalogIndex(
        images.filter("image_id IS NOT NULL"),
        annotations.filter("image_id IS NOT NULL OR category_id IS NOT NULL"),
        explode_array("categories", "id AS category_id", "name").filter(
            "category_id IS NOT NULL"
        ),
    )
