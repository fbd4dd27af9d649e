import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearthset.llm import queries, toxicity
from hearthset.llm.rows import sample_distinct
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    read_test_rows,
    random_text,
)
from tests.support import frame, get_test_data_dir, collect_rows

# Synthetic words used as placeholders for insults.
INSULTS = ("zzyzx", "qwxjv", "vrxqz")


def make_labels_df(spark, rows):
    return frame(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic (doc_id, text) rows in which every fifth text is toxic."""
    rng = random.Random(0)
    words = random_text(0, 5000).split()
    texts = [" ".join(rng.choices(words, k=rng.randint(10, 200))) for _ in range(1500)]
    return [
        (id_, text + f" {rng.choice(INSULTS)}" * (id_ % 5 == 0))
        for id_, text in enumerate(texts)
    ]


def test_learns_from_positive_and_unlabelled_data_given_class_prior(spark, corpus):
    limits = toxicity.TrainingLimits(max_toxic=80, max_unlabelled=1000)
    classifier = toxicity.train(
        documents(spark, corpus[:500:5]), documents(spark, corpus), 0.2, limits
    )
    clean_texts = [random_text(seed, 100) for seed in range(1, 41)]
    toxic_texts = [
        f"{text} {INSULTS[i % 3].upper()}!!" for i, text in enumerate(clean_texts)
    ]
    scores = np.array(
        evaluate_on_texts(
            spark,
            toxicity.toxicity_score(classifier),
            toxic_texts + clean_texts + EDGE_CASE_TEXTS,
        )
    )
    assert (scores[:40] >= toxicity.THRESHOLD).all() and (scores <= 1).all()
    assert (scores[40:] < toxicity.THRESHOLD).all() and (scores >= 0).all()
    assert scores[80] == scores[81]


def test_predictive_features_get_high_weights_even_when_redundant():
    def make_examples(*groups):
        return pa.array(
            [
                {"n_words": 100, "cues": feature_ids}
                for n_texts, feature_ids in groups
                for _ in range(n_texts)
            ]
        )

    # Feature 0 alone explains every positive example, and feature 3 is common in non-toxic texts.
    toxic = make_examples((95, [0, 1, 2]), (5, [0, 3]))
    unlabelled = make_examples(
        (190, [0, 1, 2]), (10, [0, 3]), (10, [1, 2]), (90, [3]), (700, [])
    )
    weights = toxicity.fit_weights(toxic, unlabelled, n_cues=4, prior=0.2)
    assert min(weights[1:3]) >= np.log(0.8 / 0.2) > weights[3]


@pytest.mark.parametrize(("prior", "is_overfitted"), [(0.2, False), (0.9, True)])
def test_risk_and_gradient_match_reference(prior, is_overfitted):
    toxic = [{"n_words": 40, "cues": [0, 1]}, {"n_words": 900, "cues": [0]}]
    unlabelled = [
        *toxic,
        {"n_words": 7, "cues": [2]},
        *[{"n_words": 0, "cues": []}] * 4,
    ]
    weights = np.array([2.5, 0.4, 0.1, -0.3, -1.0])

    def mean_score(examples, params):
        logits = [
            sum(params[example["cues"]])
            + params[-2] * math.log(1 + example["n_words"] / 300)
            + params[-1]
            for example in examples
        ]
        return sum(1 / (1 + math.exp(-logit)) for logit in logits) / len(examples)

    def negative_class_risk(params):
        return mean_score(unlabelled, params) - prior * mean_score(toxic, params)

    def risk(params):
        return prior * (1 - mean_score(toxic, params)) + max(
            0, negative_class_risk(params)
        )

    def objective(params):
        return -negative_class_risk(params) if is_overfitted else risk(params)

    design_matrices = [
        toxicity._Design(pa.array(examples), len(weights))
        for examples in (toxic, unlabelled)
    ]
    actual_risk, gradient = toxicity._risk_and_gradient(
        *design_matrices, weights, prior
    )
    assert (
        negative_class_risk(weights) < 0
    ) == is_overfitted and actual_risk == pytest.approx(risk(weights))
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-8)


def test_document_at_score_threshold_is_flagged_and_dropped(spark, monkeypatch):
    monkeypatch.setattr(queries, "train_toxicity_classifier", lambda *_: None)
    score = F.when(F.col("doc_id") == 1, 0.7).otherwise(math.nextafter(0.7, 0))
    monkeypatch.setattr(toxicity, "toxicity_score", lambda _: score)
    assert collect_rows(
        queries.score_toxicity(spark, get_test_data_dir("sf0.001")).filter(
            "predicted = 1"
        )[["doc_id"]]
    ) == [(1,)]
    filtered_df = corpus_pipeline.drop_toxic(
        spark, documents(spark, [(1, "a"), (2, "b")]), get_test_data_dir("sf0.001")
    )
    assert collect_rows(filtered_df.select("doc_id")) == [(2,)]


def test_weights_do_not_depend_on_which_documents_are_labelled_negative(spark, corpus):
    docs_df = documents(spark, [*corpus, (None, None), (5, ""), corpus[10]])
    base_labels = [(id_, 1) for id_ in range(0, 500, 5)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (5, 0),
    ]
    negative_ids = [id_ for id_ in range(1500) if id_ % 5]
    first, second = (
        toxicity.train_from_labels(
            docs_df, make_labels_df(spark, base_labels + [(id_, 0) for id_ in subset])
        )
        for subset in (negative_ids[:400], negative_ids[-400:])
    )
    assert len(first.cues.hashes) > 0
    assert first.weights == pytest.approx(second.weights)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_near_zero_without_positive_labels(spark, labels):
    classifier = toxicity.train_from_labels(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))),
        make_labels_df(spark, labels),
    )
    assert (
        max(
            evaluate_on_texts(
                spark, toxicity.toxicity_score(classifier), EDGE_CASE_TEXTS
            )
        )
        < 1e-6
    )


def test_empty_input_returns_no_rows(spark):
    classifier = toxicity.train_from_labels(
        documents(spark, []), make_labels_df(spark, [(1, 1), (2, 0)])
    )
    assert evaluate_on_texts(spark, toxicity.toxicity_score(classifier), []) == []


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    values_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS value")
    first, second = (
        sorted(collect_rows(sample_distinct(values_df.repartition(n), 20)))
        for n in (1, 7)
    )
    assert first == second and 10 < len(set(first)) == len(first) <= 20


def test_job_is_accurate_on_held_out_labels(spark):
    predictions = {
        row.doc_id: row
        for row in queries.score_toxicity(spark, get_test_data_dir("sf0.1")).collect()
    }
    assert len(predictions) == len(read_test_rows("documents", "doc_id", scale="sf0.1"))
    for doc_id, row in predictions.items():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1,
            row.score >= 0.7,
        )
    labels = read_test_rows("labels", "doc_id", "toxic", scale="sf0.1")
    toxic_scores, clean_scores = (
        np.array(
            [
                predictions[doc_id].score
                for doc_id, label in labels
                if label == target_label and predictions[doc_id].held_out
            ]
        )
        for target_label in (1, 0)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.95
    assert np.mean(toxic_scores >= 0.7) > 0.8 and np.mean(clean_scores >= 0.7) < 0.01
