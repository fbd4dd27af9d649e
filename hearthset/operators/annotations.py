"""Generate and validate annotation sheets, and convert them to labels."""

from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.boxes import parse_box
from hearthset.functions.sql import exprs, evaluate_once, quoted_list
from hearthset.functions.text import is_blank
from hearthset.operators.dedup import last_per_key
from hearthset.operators.joins import find_hot_keys, salted_join

# The object classes to annotate, and the default values of the sheet columns that follow the filename.
TARGETS = ("tv", "fireplace")
SHEET_DEFAULTS = {
    "tv_present": "false",
    "fireplace_present": "false",
    "tv_bbox": "''",
    "fireplace_bbox": "''",
    "room_type": "''",
    "quality_score": "0",
}

LABEL_ORDER = ("saved_at", "row_id")

_IS_FINISHED = "quality_score BETWEEN 1 AND 5"


def build_blank_sheet(files: DataFrame) -> DataFrame:
    """Build a sheet with one row of default values per ``filename``."""
    return files.selectExpr(
        "filename", *(f"{value} AS {name}" for name, value in SHEET_DEFAULTS.items())
    )


def build_prefilled_sheet(known_labels: DataFrame) -> DataFrame:
    """Build a sheet with each ``filename``'s known flags and boxes, leaving room type and score at their defaults."""
    column_exprs = dict(SHEET_DEFAULTS)
    for target in TARGETS:
        column_exprs[f"{target}_present"] = f"{target}_present"
        column_exprs[f"{target}_bbox"] = (
            f"array_join(transform({target}_box, x -> format_number(x, '0.{'#' * 17}')), ',')"
        )
    return known_labels.selectExpr(
        "filename", *(f"{value} AS {name}" for name, value in column_exprs.items())
    )


def build_template_sheet(spark: SparkSession) -> DataFrame:
    """Build a sheet with a single default row and an empty filename, to show annotators the format."""
    return build_blank_sheet(spark.sql("SELECT '' AS filename"))


def get_collected_files(records: DataFrame) -> DataFrame:
    """Return the distinct filenames. They grow with the dataset, so a merge hint prevents broadcast joins."""
    return records.select("filename").distinct().hint("merge")


def find_unlabelled_files(records: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the filenames in ``records`` that have no completed annotation."""
    labelled_files = annotations.filter(_IS_FINISHED).select("filename").distinct()
    return get_collected_files(records).join(labelled_files, "filename", "anti")


def labels(annotations: DataFrame) -> DataFrame:
    """Return the latest completed annotation per filename, with parsed boxes and a normalised room type.

    An annotation is complete once it has a quality score from 1 to 5.
    """
    completed_df = annotations.filter(f"{_IS_FINISHED} AND filename IS NOT NULL")
    return last_per_key(completed_df, ["filename"], LABEL_ORDER).selectExpr(
        "filename",
        "row_id",
        "tv_present",
        "fireplace_present",
        f"{parse_box('tv_bbox')} AS tv_box",
        f"{parse_box('fireplace_bbox')} AS fireplace_box",
        "nullif(lower(trim(room_type)), '') AS room_type",
        "quality_score",
        "saved_at",
    )


def find_invalid_rows(annotations: DataFrame, records: DataFrame) -> DataFrame:
    """Return sheet rows that are malformed or reference an unknown file, with the failed checks in ``problems``."""
    checks = {
        "no_filename": is_blank("filename"),
        "unknown_file": f"NOT {is_blank('filename')} AND is_collected IS NULL",
        "missing_flag": "tv_present IS NULL OR fireplace_present IS NULL",
        "bad_score": f"({_IS_FINISHED}) IS NOT TRUE",
    }
    for target in TARGETS:
        bbox_col = f"{target}_bbox"
        checks[f"bad_{bbox_col}"] = (
            f"NOT {is_blank(bbox_col)} AND {parse_box(bbox_col)} IS NULL"
        )
        checks[f"{target}_mismatch"] = f"{target}_present = {is_blank(bbox_col)}"
    problems_sql = ", ".join(
        f"IF({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    collected_files = get_collected_files(records).selectExpr(
        "filename", "true AS is_collected"
    )
    return (
        salted_join(
            annotations.distinct(),
            collected_files,
            ["filename"],
            "left",
            find_hot_keys(annotations, ["filename"]),
        )
        .selectExpr(
            *annotations.columns,
            f"{evaluate_once(f'array_compact(array({problems_sql}))')} AS problems",
        )
        .filter("size(problems) > 0")
    )


def summarise_progress(records: DataFrame, annotations: DataFrame) -> DataFrame:
    """Aggregate file counts, label counts and mean quality score per source."""
    files = last_per_key(
        records.select("filename", "source", "record_id"), ["filename"], ["record_id"]
    )
    metrics = exprs(
        "count(*) AS n_files",
        "count(row_id) AS n_labelled",
        "count_if(tv_present) AS n_tv",
        "count_if(fireplace_present) AS n_fireplace",
        "avg(quality_score) AS mean_quality",
    )
    joined_df = files.fillna({"source": "unknown"}).join(
        labels(annotations), "filename", "left"
    )
    return joined_df.groupBy("source").agg(*metrics)


def evaluate_selection(selected_df: DataFrame, file_labels: DataFrame) -> DataFrame:
    """Compute confusion counts, precision and recall per target; ``selected_df`` holds targets and filenames."""
    stack_args = ", ".join(f"'{target}', {target}_present" for target in TARGETS)
    ground_truth = file_labels.selectExpr(
        "filename", f"stack({len(TARGETS)}, {stack_args}) AS (target, is_present)"
    )
    predictions = selected_df.selectExpr(
        "target", "filename", "true AS is_selected"
    ).distinct()
    targets = selected_df.sparkSession.sql(
        f"SELECT explode(array({quoted_list(TARGETS)})) AS target"
    )
    confusion_counts = exprs(
        "count_if(is_selected AND is_present) AS true_positives",
        "count_if(is_selected AND NOT is_present) AS false_positives",
        "count_if(is_selected IS NULL AND is_present) AS false_negatives",
        "count_if(is_selected IS NULL AND NOT is_present) AS true_negatives",
    )
    return (
        ground_truth.join(predictions, ["target", "filename"], "left")
        .unionByName(targets, allowMissingColumns=True)
        .groupBy("target")
        .agg(*confusion_counts)
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision",
            "try_divide(true_positives, true_positives + false_negatives) AS recall",
        )
    )
