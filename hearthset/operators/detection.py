"""Export labels in the YOLO training dataset layout.

::

    images/<split>/<stem>.jpg    the image, as downloaded
    labels/<split>/<stem>.txt    one line per object: class, centre x, centre y, width and height
"""

import json

from pyspark.sql import DataFrame

from hearthset.functions.boxes import normalize_box
from hearthset.operators.annotations import TARGETS
from hearthset.operators.dedup import first_per_key, last_per_key
from hearthset.operators.joins import salted_join, prefilter_by_keys
from hearthset.operators.places import ROW_LOCATION, filter_by_locations
from hearthset.operators.validation import FETCH_ORDER, LOOSE_LIMITS, measure
from hearthset.workspace import materialize, materialize_with_count

# A readable prefix plus a hash of the full filename, so stems are unique even on case-insensitive file systems.
_STEM = """concat(
    regexp_replace(left(regexp_replace(filename, r'\\.[^.]*\\z', ''), 64), '^[^A-Za-z0-9]|^$|[^A-Za-z0-9_-]', 'x'),
    '_', left(sha2(filename, 256), 32))"""

# Full floating-point precision, without scientific notation.
_DECIMAL_FORMAT = f"0.{'#' * 40}"


def build_examples(
    labels: DataFrame, records: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return each labelled ``filename`` with its image's row location, metadata, normalized boxes and ``outcome``.

    The image is the earliest valid download of the URL in the file's latest record; ``fetches`` must have row
    locations. The outcome is 'no_picture' if there is no such download, and 'bad_label' if a flag is missing or is
    set without a box inside the image; ``reason`` says which. All other rows are 'exported'.
    """
    urls = last_per_key(
        records.selectExpr("filename", "source_url AS url", "record_id"),
        ["filename"],
        ["record_id"],
    )
    labelled, n_labelled = materialize_with_count(labels.join(urls, "filename"))
    valid = measure(
        prefilter_by_keys(fetches.filter("status < 400"), labelled, ["url"], n_labelled)
    ).filter(LOOSE_LIMITS.passed)
    metadata_exprs = [
        "format",
        "width",
        "height",
        "size_bytes",
        "md5(content) AS content_md5",
    ]
    images = first_per_key(
        valid.selectExpr("url", *FETCH_ORDER, *ROW_LOCATION, *metadata_exprs),
        ["url"],
        FETCH_ORDER,
    )
    box_exprs = []
    error_cases = ["WHEN content_md5 IS NULL THEN 'no valid download'"]
    for target in TARGETS:
        box_exprs.append(
            f"IF({target}_present, {normalize_box(f'{target}_box', 'width', 'height')}, NULL) AS {target}_box"
        )
        error_cases.append(
            f"WHEN {target}_present IS NULL THEN '{target} flag missing'"
        )
        error_cases.append(
            f"WHEN {target}_present AND {target}_box IS NULL THEN 'no {target} box inside the picture'"
        )
    outcome_expr = "CASE WHEN content_md5 IS NULL THEN 'no_picture' WHEN reason IS NULL THEN 'exported' ELSE 'bad_label' END"
    return (
        salted_join(labelled, images, ["url"], "left")
        .selectExpr(
            f"* EXCEPT ({', '.join(f'{target}_box' for target in TARGETS)})", *box_exprs
        )
        .selectExpr("*", f"CASE {' '.join(error_cases)} END AS reason")
        .selectExpr("*", f"{outcome_expr} AS outcome")
    )


def with_paths(examples: DataFrame) -> DataFrame:
    """Add ``image_path`` and ``label_path`` to examples with a ``split``, using the detected format's extension."""
    return examples.selectExpr(
        "*",
        f"concat('images/', split, '/', {_STEM}, IF(format = 'png', '.png', '.jpg')) AS image_path",
        f"concat('labels/', split, '/', {_STEM}, '.txt') AS label_path",
    )


def plan_export_files(examples: DataFrame) -> DataFrame:
    """List the files to export: each image with its row location, and each label file with its ``text``."""
    line_exprs = [
        f"concat('{class_id} ', array_join(transform({target}_box, x -> format_number(x, '{_DECIMAL_FORMAT}')), ' '), '\\n')"
        for class_id, target in enumerate(TARGETS)
    ]
    label_files = examples.selectExpr(
        "label_path AS path", f"concat_ws('', {', '.join(line_exprs)}) AS text"
    )
    label_files = label_files.selectExpr(
        "*", "bigint(octet_length(text)) AS size_bytes", "md5(text) AS content_md5"
    )
    image_files = examples.selectExpr(
        "image_path AS path", "size_bytes", "content_md5", *ROW_LOCATION
    )
    return image_files.unionByName(label_files, allowMissingColumns=True)


def load_file_contents(export_plan: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return ``path`` and ``content`` for materialized ``plan_export_files`` rows, salting heavily reused images."""
    locations = export_plan.filter("text IS NULL").select("path", *ROW_LOCATION)
    image_files = salted_join(
        locations.hint("shuffle_hash"),
        filter_by_locations(fetches, locations).select(*ROW_LOCATION, "content"),
        ROW_LOCATION,
    )
    label_files = export_plan.filter("text IS NOT NULL").selectExpr(
        "path", "binary(text)"
    )
    return image_files.select("path", "content").union(label_files)


def parse_label_boxes(text_expr: str) -> list[str]:
    """Build select expressions that parse each target's box from label file text, or null if it has no line."""
    return [
        f"CAST(split(nullif(regexp_extract({text_expr}, '(?m)^{class_id} (.*)'), ''), ' ') AS array<double>) AS {target}_box"
        for class_id, target in enumerate(TARGETS)
    ]


def description(path_prefix: str) -> str:
    """Build the dataset YAML listing the classes and both split folders under ``path_prefix``."""
    folders = {
        "train": f"{path_prefix}images/train",
        "val": f"{path_prefix}images/validation",
    }
    lines = [f"{split}: {json.dumps(folder)}" for split, folder in folders.items()]
    lines += [
        f"nc: {len(TARGETS)}",
        "names:",
        *(f"  {class_id}: {target}" for class_id, target in enumerate(TARGETS)),
    ]
    return "".join(f"{line}\n" for line in lines)
