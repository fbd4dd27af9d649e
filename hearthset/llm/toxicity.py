"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic texts, but the rest are unverified. Unlabelled text is a mixture with a known
toxic fraction (the class prior), so the risk on non-toxic text is the risk on the mixture minus the
prior-weighted risk on toxic text. Training keeps this estimate non-negative (Kiryo, Niu, du Plessis
and Sugiyama, 2017), because an overfitting model would otherwise drive it below zero.

Rows are scored independently: texts are never truncated, duplicate rows get identical scores, no other
column is read, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthset.llm.rows import MAX_BROADCAST_ROWS, sample_distinct
from hearthset.llm.texts import (
    build_list_array,
    map_texts,
    sizes_to_parent_indices,
    sanitize_text,
    shared,
    build_struct_array,
    map_text_partitions,
)
from hearthset.llm.tokens import Tokens, tokenize_in_chunks, find_sorted_indices

THRESHOLD = 0.7

# Word prefixes of these lengths are also features, so a stem generalises to its inflected forms.
_STEM_LENGTHS = (4, 5, 6, 7)

# Minimum G statistic for a feature's association with toxic texts; about 1 in 400 reach it by chance.
_MIN_EVIDENCE = 8.0

_STEPS = 300
_LEARNING_RATE = 0.05
_FILTER_BITS = 20


@dataclass(frozen=True)
class TrainingLimits:
    """Maximum numbers of distinct toxic and unlabelled training texts. The number of features is not capped."""

    max_toxic: int = 20_000
    max_unlabelled: int = 30_000


@dataclass(frozen=True)
class FeatureVocabulary:
    """The sorted hashes of the words and stems used as classifier features."""

    hashes: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count (``n_words``) and distinct feature indices (``cues``)."""
        n_words = np.zeros(len(texts), np.int64)
        matches = []
        for tokens, text_offset, _ in tokenize_in_chunks(texts.to_pylist()):
            text_indices, hashes = _hash_words_and_stems(tokens)
            candidates = np.flatnonzero(
                self._filter.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
            )
            feature_indices = find_sorted_indices(self.hashes, hashes[candidates])
            matches.append(
                np.stack([text_indices[candidates] + text_offset, feature_indices])[
                    :, feature_indices >= 0
                ]
            )
            n_words += np.bincount(tokens.owners + text_offset, minlength=len(texts))
        text_indices, feature_indices = np.unique(np.hstack(matches), axis=1)
        return build_struct_array(
            n_words=n_words,
            cues=build_list_array(
                feature_indices.astype(np.int32), text_indices, len(texts)
            ),
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        bitmap = np.zeros(2**_FILTER_BITS, bool)
        bitmap[self.hashes >> (64 - _FILTER_BITS)] = True
        return bitmap


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model with one weight per vocabulary feature, followed by a log-length weight and a bias."""

    cues: FeatureVocabulary
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(_Design(self.cues(texts), len(self.weights)).times(self.weights))
        )


def toxicity_score(
    classifier: ToxicityClassifier, text: Column | str = "text"
) -> Column:
    """Return the probability that each full text is toxic. Null and empty texts score as texts without features."""
    shared_classifier = shared(classifier)
    return map_texts(lambda texts: shared_classifier.value(texts), text, "double")


def is_toxic(score: Column) -> Column:
    """Return whether a score is at or above the rejection ``THRESHOLD``."""
    return score >= THRESHOLD


def train_from_labels(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityClassifier:
    """Train on the ``docs`` marked toxic in ``labels`` (``doc_id``, ``toxic``), using all ``docs`` as unlabelled data.

    Labels of 0 are only used to estimate the class prior. Label rows containing a null are ignored, and an id
    with conflicting labels counts as toxic. If there are no toxic labels, every text scores about 0.
    """
    if limits.max_toxic > MAX_BROADCAST_ROWS:
        raise ValueError(
            f"at most {MAX_BROADCAST_ROWS} toxic examples can be looked up"
        )
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("is_toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
    prior = doc_labels.agg(F.avg(F.col("is_toxic").cast("int"))).first()[0] or 0.0
    toxic_ids = sample_distinct(
        doc_labels.filter("is_toxic").select("doc_id"), limits.max_toxic
    )
    return train(
        docs.join(F.broadcast(toxic_ids), "doc_id", "semi"), docs, prior, limits
    )


def train(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityClassifier:
    """Train on bounded samples of each DataFrame's ``text``; ``prior`` is the toxic fraction of ``unlabelled_df``.

    Word counting and feature selection run in Spark. Only the examples' feature lists are collected to the driver.
    """
    samples = [
        sample_distinct(docs.select(sanitize_text("text").alias("text")), size)
        for docs, size in (
            (toxic_df, limits.max_toxic),
            (unlabelled_df, limits.max_unlabelled),
        )
    ]
    vocabulary = _select_features(*samples, prior)
    features = map_texts(
        vocabulary, "text", "struct<n_words: bigint, cues: array<int>>"
    )
    examples = [
        sample.select(features).toArrow().column(0).combine_chunks()
        for sample in samples
    ]
    return ToxicityClassifier(
        vocabulary, fit_weights(*examples, len(vocabulary.hashes), prior)
    )


def fit_weights(
    toxic: pa.StructArray, unlabelled: pa.StructArray, n_cues: int, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss with Adam.

    Feature weights are non-negative, and strong features never drop below their initial weight. Otherwise training
    would discard an insult that always co-occurs with other features, and then miss it when it appears alone.
    """
    weights = np.zeros(n_cues + 2)
    weights[-1] = np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))
    if not (n_cues and len(toxic) and len(unlabelled)):
        return weights
    # Initialise feature weights to offset the prior, avoiding the flat optimum where nothing is predicted toxic.
    weights[:n_cues] = max(1, -weights[-1])
    x_toxic = _Design(toxic, len(weights))
    x_unlabelled = _Design(unlabelled, len(weights))
    sample_weight = prior * len(unlabelled) / len(toxic)
    min_weights = weights[:n_cues] * _are_strong_features(
        x_toxic.n_texts_by_cue(), x_unlabelled.n_texts_by_cue(), sample_weight
    )
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, _STEPS + 1):
        _, gradient = _risk_and_gradient(x_toxic, x_unlabelled, weights, prior)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-9)
        )
        weights[:n_cues] = weights[:n_cues].clip(min=min_weights)
    return weights


def _risk_and_gradient(
    x_toxic: "_Design", x_unlabelled: "_Design", weights: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and the gradient for the next descent step."""
    toxic_mean, toxic_grad = x_toxic.mean_score(weights)
    unlabelled_mean, unlabelled_grad = x_unlabelled.mean_score(weights)
    nontoxic_risk = unlabelled_mean - prior * toxic_mean
    nontoxic_grad = unlabelled_grad - prior * toxic_grad
    # A negative false positive estimate can only come from overfitting, so switch to gradient ascent on that term.
    gradient = (
        nontoxic_grad - prior * toxic_grad if nontoxic_risk >= 0 else -nontoxic_grad
    )
    return prior * (1 - toxic_mean) + max(0.0, nontoxic_risk), gradient


def _are_strong_features(
    n_toxic: np.ndarray, n_unlabelled: np.ndarray, sample_weight: float
) -> np.ndarray:
    """Return whether most texts with each feature are toxic, after reducing its toxic count by two standard errors.

    Each toxic example represents ``sample_weight`` unlabelled texts.
    """
    return sample_weight * (n_toxic - 2 * np.sqrt(n_toxic)) >= (n_unlabelled + 0.5) / 2


class _Design:
    """A sparse design matrix with one row per text."""

    def __init__(self, features: pa.StructArray, n_columns: int):
        self._n_rows = len(features)
        self._n_columns = n_columns
        self._columns = features.field("cues").flatten().to_numpy()
        self._rows = sizes_to_parent_indices(
            features.field("cues").value_lengths().to_numpy()
        )
        self._lengths = np.log1p(features.field("n_words").to_numpy() / 300)

    def n_texts_by_cue(self) -> np.ndarray:
        return np.bincount(self._columns, minlength=self._n_columns - 2)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self._rows, weights[self._columns], self._n_rows)
            + weights[-2] * self._lengths
            + weights[-1]
        )

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient with respect to ``weights``."""
        scores = _sigmoid(self.times(weights))
        logit_grads = scores * (1 - scores) / self._n_rows
        feature_grads = np.bincount(
            self._columns, logit_grads[self._rows], self._n_columns - 2
        )
        return scores.mean(), np.append(
            feature_grads, [(logit_grads * self._lengths).sum(), logit_grads.sum()]
        )


def _select_features(
    toxic_df: DataFrame, unlabelled_df: DataFrame, prior: float
) -> FeatureVocabulary:
    """Select words and stems that are overrepresented in toxic texts, by both significance and effect size."""
    n_toxic = max(1, toxic_df.count())
    n_unlabelled = max(1, unlabelled_df.count())
    doc_freqs = [
        map_text_partitions(
            _count_document_frequencies, docs, "hash bigint, n bigint", 2**20
        )
        for docs in (toxic_df, unlabelled_df)
    ]
    counts_df = (
        doc_freqs[0]
        .selectExpr("hash", "n AS a", "0L AS b")
        .union(doc_freqs[1].selectExpr("hash", "0L", "n"))
    )
    a, b = F.sum("a"), F.sum("b")
    pooled_rate = (a + b) / (n_toxic + n_unlabelled)
    g_statistic = 2 * (
        a * F.log(a / n_toxic / pooled_rate)
        + F.zeroifnull(b * F.log(b / n_unlabelled / pooled_rate))
    )
    toxic_share = prior * (a / n_toxic) / ((b + 0.5) / n_unlabelled)
    scored_df = counts_df.groupBy("hash").agg(
        g_statistic.alias("evidence"), toxic_share.alias("toxic_share")
    )
    selected_df = scored_df.filter(
        (F.col("evidence") >= _MIN_EVIDENCE) & (F.col("toxic_share") >= prior**0.5)
    )
    return FeatureVocabulary(
        np.sort(selected_df.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))
    )


def _count_document_frequencies(chunks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem, per chunk."""
    for texts in chunks:
        pairs_by_offset = {}
        for tokens, text_offset, _ in tokenize_in_chunks(texts.to_pylist()):
            text_indices, hashes = _hash_words_and_stems(tokens)
            pairs = np.stack([(text_indices + text_offset).astype(np.uint64), hashes])
            pairs = (
                np.hstack([pairs_by_offset[text_offset], pairs])
                if text_offset in pairs_by_offset
                else pairs
            )
            pairs_by_offset[text_offset] = pairs[
                :, np.unique(pairs[0] + pairs[1], return_index=True)[1]
            ]
        unique_hashes, counts = np.unique(
            np.concatenate([pairs[1] for pairs in pairs_by_offset.values()]),
            return_counts=True,
        )
        yield pa.record_batch({"hash": unique_hashes.view(np.int64), "n": counts})


def _hash_words_and_stems(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and stem. A stem hashes differently from an identical word."""
    text_indices = [tokens.owners]
    hashes = [tokens.hashes]
    lengths = tokens.ends - tokens.starts
    for length in _STEM_LENGTHS:
        token_indices = np.flatnonzero(lengths >= length)
        starts = tokens.starts[token_indices]
        text_indices.append(tokens.owners[token_indices])
        hashes.append(~tokens.hash_ranges(starts, starts + length))
    return np.concatenate(text_indices), np.concatenate(hashes)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
