"""Machine learning counterparts of the rule-based filters.

Each job saves its models under ``models/``, reloads them for scoring, and reports evaluation metrics
on a holdout set that is excluded from training.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from hearthset.functions.text import CAPTION, tokenize_caption, is_blank, tokenize_url
from hearthset.operators.annotations import labels
from hearthset.operators.classifier import (
    evaluate_holdout,
    is_holdout,
    train,
    with_probability,
)
from hearthset.operators.dedup import last_per_key
from hearthset.operators.validation import summarise_url_outcomes
from hearthset.sources.dataset import DatasetFolder
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize, run_concurrently


def learn_caption_filter(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train classifiers that predict the TV and fireplace labels from captions, and score every captioned file."""
    files = _load_labelled_files(spark, data_dir, f"{CAPTION} AS caption").filter(
        f"NOT {is_blank('caption')}"
    )
    examples = files.selectExpr(
        "filename",
        f"{is_holdout('filename')} AS is_holdout",
        f"{tokenize_caption('caption')} AS tokens",
        "tv_present",
        "fireplace_present",
    )
    score_columns = {"tv_present": "p_tv", "fireplace_present": "p_fireplace"}
    return _train_and_score(
        DatasetFolder(spark, output_dir), "caption_filter", examples, score_columns
    ).drop(*score_columns)


def learn_interior_urls(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the room type labels to identify interiors from URLs, and score every file."""
    examples = _load_labelled_files(spark, data_dir, "source_url").selectExpr(
        "filename",
        "source_url",
        f"{is_holdout('source_url')} AS is_holdout",
        f"{tokenize_url('source_url')} AS tokens",
        "room_type != 'exterior' AS is_interior",
    )
    score_columns = {"is_interior": "p_interior"}
    return _train_and_score(
        DatasetFolder(spark, output_dir), "interior_urls", examples, score_columns
    ).drop(*score_columns)


def learn_fetch_acceptance(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on past downloads to predict which URLs pass validation, so they can be prioritised."""
    examples = summarise_url_outcomes(
        read_table(spark, data_dir, "image_fetches")
    ).selectExpr(
        "url",
        f"{is_holdout('url')} AS is_holdout",
        "passes_strict AS accepted",
        f"{tokenize_url('url')} AS tokens",
    )
    return _train_and_score(
        DatasetFolder(spark, output_dir),
        "fetch_acceptance",
        examples,
        {"accepted": "p_accepted"},
    )


def _load_labelled_files(
    spark: SparkSession, data_dir: str, feature_expr: str
) -> DataFrame:
    """Return each filename with ``feature_expr`` from its latest record, and its label if it has one."""
    records = read_table(spark, data_dir, "photo_records").selectExpr(
        "filename", "record_id", feature_expr
    )
    files = last_per_key(records, ["filename"], ["record_id"])
    return files.join(
        labels(read_table(spark, data_dir, "annotation_rows")), "filename", "left"
    )


def _train_and_score(
    dataset: DatasetFolder,
    name: str,
    examples: DataFrame,
    score_columns: Mapping[str, str],
) -> DataFrame:
    scored = examples = materialize(examples)

    def train_and_reload(label: str) -> LogisticRegressionModel:
        # Reload the model so that its training summary, which references the session, is not serialized into tasks.
        path = dataset.path(f"models/{name}/{label}")
        train(examples, label).write().overwrite().save(path)
        return LogisticRegressionModel.load(path)

    models = run_concurrently(
        dataset.spark, *(partial(train_and_reload, label) for label in score_columns)
    )
    for score_column, model in zip(score_columns.values(), models):
        scored = with_probability(scored, model, score_column)
    dataset.report(f"{name}_holdout", evaluate_holdout(scored, score_columns))
    return scored.drop("tokens")
