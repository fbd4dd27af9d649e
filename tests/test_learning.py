"""Tests for the learned filters, evaluated on holdout labels."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from hearthset.operators import classifier
from hearthset.plans import learning
from tests.brute_force import BruteForce, blank, caption, md5
from tests.support import get_test_data_dir, collect_rows


@pytest.fixture(scope="module")
def large():
    return BruteForce(get_test_data_dir("sf0.1"))


def roc_area(pairs):
    """Compute the area under the ROC curve from (label, score) pairs."""
    negative_scores = sorted(score for label, score in pairs if label is False)
    wins = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for label, score in pairs
        if label
    ]
    assert min(len(wins), len(negative_scores)) >= 100
    return sum(wins) / len(wins) / len(negative_scores)


def held_out(key):
    return md5(key)[0] in "0123"


def test_caption_filter(spark, large, out):
    rows = collect_rows(
        learning.learn_caption_filter(spark, large.data_dir, output_dir=out)
    )
    captioned_files = [
        name
        for name, record in large.last_records.items()
        if not blank(caption(record))
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        (name, held_out(name)) for name in captioned_files
    )

    reported_auc = dict(
        collect_rows(
            spark.read.parquet(f"{out}/reports/caption_filter_holdout").select(
                "label", "roc_area"
            )
        )
    )
    holdout_rows = [row for row in rows if row[1] and row[0] in large.labels]
    for score_index, label in ((2, "tv_present"), (3, "fireplace_present")):
        auc = roc_area(
            [
                (getattr(large.labels[row[0]], label), row[score_index])
                for row in holdout_rows
            ]
        )
        assert auc > 0.8
        assert reported_auc[label] == pytest.approx(auc, abs=0.001)
        assert (
            LogisticRegressionModel.load(
                f"{out}/models/caption_filter/{label}"
            ).numClasses
            == 2
        )


def test_interior_urls(spark, large):
    rows = collect_rows(learning.learn_interior_urls(spark, large.data_dir))
    expected = [
        (name, record.source_url, held_out(record.source_url))
        for name, record in large.last_records.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)

    room_types = {
        row[0]: row[6]
        for row in large.merge_annotations()
        if row[0].startswith(("zillow_", "pexels_"))
    }
    labels_and_scores = [
        (room_types[name] != "exterior", p)
        for name, _, is_holdout, p in rows
        if is_holdout and room_types.get(name)
    ]
    assert roc_area(labels_and_scores) > 0.8


def test_fetch_acceptance(spark, large):
    rows = collect_rows(learning.learn_fetch_acceptance(spark, large.data_dir))
    expected = {(f.url, held_out(f.url), f.url in large.strict) for f in large.fetches}
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert roc_area([row[2:] for row in rows if row[1]]) > 0.58


@pytest.mark.parametrize("tables", ["odd", "empty"], indirect=True)
def test_returns_probabilities_with_few_or_no_labels(spark, tables):
    rows = collect_rows(learning.learn_caption_filter(spark, tables.data_dir))
    assert len(rows) == sum(
        not blank(caption(record)) for record in tables.last_records.values()
    )
    assert all(0 <= p <= 1 for row in rows for p in row[2:])


def test_training_excludes_holdout_rows_and_null_labels(spark):
    def fit_coefficients(n_rows, label_expr):
        columns = (
            "array(string(id % 5)) AS tokens",
            "id % 4 = 0 AS is_holdout",
            f"{label_expr} AS yes",
        )
        return classifier.train(
            spark.range(n_rows).selectExpr(*columns), "yes"
        ).coefficients.toArray()

    coefficients = fit_coefficients(
        300, "CASE WHEN is_holdout THEN true WHEN id < 200 THEN id % 5 < 2 END"
    )
    assert coefficients == pytest.approx(fit_coefficients(200, "id % 5 < 2"))
