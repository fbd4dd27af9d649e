"""Parse and aggregate image catalog annotation files in COCO format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType, VariantType

from hearthset.functions.documents import parse_strict_json
from hearthset.functions.naming import zero_pad
from hearthset.functions.sql import exprs, evaluate_once, quoted
from hearthset.sites import SITES, Sites

_ELEMENT_SCHEMAS = {
    "images": (
        StructType()
        .add("id", "long")
        .add("file_name", "string")
        .add("coco_url", "string")
        .add("width", "integer")
        .add("height", "integer")
    ),
    "annotations": StructType().add("image_id", "long").add("category_id", "long"),
    "categories": StructType().add("id", "long").add("name", "string"),
}


def parse_catalog(
    files: DataFrame, *array_names: str, with_boxes: bool = False
) -> DataFrame:
    """Add a ``catalog`` struct of the named arrays (all three by default), null if the file cannot be parsed."""
    schema = StructType()
    for name in array_names or _ELEMENT_SCHEMAS:
        element_schema = StructType(list(_ELEMENT_SCHEMAS[name]))
        if with_boxes and name == "annotations":
            # A variant accepts any value, so a malformed bbox does not null out the annotation's other fields.
            element_schema.add("bbox", VariantType()).add("id", "long")
        schema.add(name, ArrayType(element_schema))
    return files.selectExpr(
        "*", f"{evaluate_once(parse_strict_json('body', schema))} AS catalog"
    )


def image_url_sql(image_id: str, sites: Sites = SITES) -> str:
    """Return SQL for the download URL of a catalog image."""
    return f"concat({quoted(sites.catalog_images)}, {zero_pad(image_id, 12)}, '.jpg')"


def parse_bbox_sql(bbox_json: str) -> str:
    """Return SQL that parses compact JSON as [x, y, width, height]; null unless it is an array of four numbers."""
    return rf"from_json(regexp_substr({bbox_json}, r'^\[([-+.0-9E]+,){{3}}[-+.0-9E]+\]\z'), 'array<double>')"


def get_image_ids(files: DataFrame) -> DataFrame:
    """Return the distinct image ids listed in the files that can be parsed."""
    image_ids = parse_catalog(files, "images").selectExpr(
        "explode(catalog.images.id) AS image_id"
    )
    return image_ids.filter("image_id IS NOT NULL").distinct()


def count_boxes_per_image(files: DataFrame, category: str) -> DataFrame:
    """Return each listed image_id with its ``n_boxes`` for ``category`` and the ``coco_url`` of its last entry.

    Category ids are scoped to a file, and an annotation is counted only if the same file lists the
    image. Image entries and annotations are therefore aggregated together by file and image, which
    parses each file once and avoids a join.
    """
    category_ids_sql = (
        f"filter(catalog.categories, entry -> entry.name = {quoted(category)}).id"
    )
    boxes_sql = "filter(catalog.annotations, box -> array_contains(category_ids, box.category_id))"
    image_refs_sql = f"""concat(
        transform(catalog.images, (image, pos) ->
            named_struct('image_id', image.id, 'pos', pos, 'coco_url', image.coco_url)),
        coalesce(transform({boxes_sql}, box ->
            named_struct('image_id', box.image_id, 'pos', int(NULL), 'coco_url', string(NULL))), array()))"""
    return (
        parse_catalog(files)
        .selectExpr("file_id", "catalog", f"{category_ids_sql} AS category_ids")
        .selectExpr("file_id", f"inline({image_refs_sql})")
        .filter("image_id IS NOT NULL")
        .groupBy("file_id", "image_id")
        .agg(
            *exprs(
                "count(pos) AS n_entries",
                "count_if(pos IS NULL) AS n",
                "max_by(coco_url, pos) AS url",
            )
        )
        .filter("n_entries > 0")
        .groupBy("image_id")
        .agg(*exprs("sum(n) AS n_boxes", "max_by(url, file_id) AS coco_url"))
    )


def get_annotated_objects(files: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return each listed image_id with ``<category>_present`` and ``<category>_box`` for each of ``categories``.

    Only files that list the image are considered. The presence flag is true if any of them annotates the object,
    false if the category is defined but not annotated, and null otherwise. The largest valid bounding box
    is selected, with ties broken by earliest file and position.
    """
    ids = [
        f"filter(catalog.categories, entry -> entry.name = {quoted(name)}).id AS {name}_ids"
        for name in categories
    ]
    is_defined = ", ".join(f"size({name}_ids) > 0" for name in categories)
    is_match = ", ".join(
        f"array_contains({name}_ids, note.category_id)" for name in categories
    )
    image_refs_sql = f"""concat(
        transform(catalog.images, image ->
            named_struct('image_id', image.id, 'pos', int(NULL), 'bbox', string(NULL), 'applies', array({is_defined}))),
        coalesce(filter(transform(catalog.annotations, (note, pos) ->
            named_struct('image_id', note.image_id, 'pos', pos, 'bbox', to_json(note.bbox), 'applies', array({is_match}))),
            note -> array_max(note.applies)), array()))"""
    box_sql = f"{parse_bbox_sql('bbox')} AS box"
    sort_key_sql = "IF(box[2] > 0 AND box[3] > 0, struct(-box[2] * box[3] AS area, file_id, pos, box), NULL)"
    file_aggs = ["count_if(pos IS NULL) AS n_entries"]
    image_aggs = []
    for i, name in enumerate(categories):
        file_aggs += [
            f"max(IF(applies[{i}], pos IS NOT NULL, NULL)) AS {name}_present",
            f"min(IF(applies[{i}], {sort_key_sql}, NULL)) AS {name}_best",
        ]
        image_aggs += [
            f"max({name}_present) AS {name}_present",
            f"min({name}_best).box AS {name}_box",
        ]
    return (
        parse_catalog(files, with_boxes=True)
        .selectExpr("file_id", "catalog", *ids)
        .selectExpr("file_id", f"inline({image_refs_sql})")
        .filter("image_id IS NOT NULL")
        .selectExpr("*", box_sql)
        .groupBy("file_id", "image_id")
        .agg(*exprs(*file_aggs))
        .filter("n_entries > 0")
        .groupBy("image_id")
        .agg(*exprs(*image_aggs))
    )


def count_by_category(parsed: DataFrame) -> DataFrame:
    """Count annotations and distinct images per category name in the output of ``parse_catalog``."""
    image_ids = parsed.selectExpr(
        "file_id", "explode(catalog.images.id) AS image_id"
    ).distinct()
    category_names = (
        parsed.selectExpr(
            "file_id", "inline(catalog.categories) AS (category_id, category)"
        )
        .filter("category IS NOT NULL")
        .distinct()
    )
    annotation_counts = (
        parsed.selectExpr("file_id", "inline(catalog.annotations)")
        .groupBy("file_id", "image_id", "category_id")
        .agg(*exprs("count(*) AS n"))
        .join(image_ids, ["file_id", "image_id"], "semi")
    )
    return (
        category_names.join(annotation_counts, ["file_id", "category_id"], "left")
        .groupBy("category")
        .agg(
            *exprs(
                "coalesce(sum(n), 0) AS n_annotations",
                "count(DISTINCT image_id) AS n_images",
            )
        )
    )
